"""Incident reports: response times, concurrent call load, duplicates and map coverage."""
