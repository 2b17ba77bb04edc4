"""Readers for the input tables, Parquet directories and GeoJSON road documents."""
