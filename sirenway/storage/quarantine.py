"""Quarantine and log rejected rows so that none are dropped silently."""

import logging

from pyspark.sql import DataFrame

from sirenway.storage.table import StoredTable

log = logging.getLogger(__name__)


def quarantine_rows(df: DataFrame, path: str, description: str) -> int:
    """Overwrite the table at `path` with `df`, log a warning if it has any rows, and return the row count."""
    table = StoredTable(df.sparkSession, path)
    table.replace(df)
    count = table.read().count()
    if count:
        log.warning("Set aside %d %s in %s", count, description, path)
    return count
