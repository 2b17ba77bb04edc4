"""Transformations shared across jobs. They take and return DataFrames and are independent of storage paths."""
