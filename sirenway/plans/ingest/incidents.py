"""Validate and load the incident file."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, when

from sirenway.operators.filters import with_date_hour, replace_nan_with_null
from sirenway.sources.schemas import INCIDENTS
from sirenway.storage.quarantine import quarantine_rows
from sirenway.storage.table import StoredTable


def with_status(incidents: DataFrame) -> DataFrame:
    """Add `date`, `hour` and a validation `status`, which is 'ok' unless the timestamp or segment ID is null."""
    status = (
        when(isnull("time_utc"), "no_time")
        .when(isnull("xdsegid"), "no_segment")
        .otherwise("ok")
    )
    cleaned = replace_nan_with_null(INCIDENTS.conform(incidents), "response_time_sec")
    return with_date_hour(cleaned, "time_utc").withColumn("status", status)


def load_incidents(incidents: DataFrame, path: str, quarantine_path: str) -> None:
    """Overwrite the date-partitioned table at `path` with valid incidents and the quarantine with invalid ones."""
    validated = with_status(incidents)
    is_valid = col("status") == "ok"
    quarantine_rows(
        validated.filter(~is_valid),
        quarantine_path,
        "incidents without a time or a segment",
    )
    StoredTable(incidents.sparkSession, path, split_by="date").replace(
        validated.filter(is_valid)
    )
