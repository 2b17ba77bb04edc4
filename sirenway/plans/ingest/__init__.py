"""Ingestion of the feeds into stored tables, with incremental updates as new batches arrive."""
