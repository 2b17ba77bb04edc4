"""Temporal, numeric and geometry column expressions that use only built-in Spark functions."""
