"""Entry points for the incident reports with default settings."""

from pyspark.sql import DataFrame, SparkSession

from sirenway.plans.response import audit, calls, repair, times
from sirenway.sources.tables import Tables


def response_by_hour_of_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate call volume and response times by county and local hour of the week, for shift planning."""
    tables = Tables(spark, data_dir)
    return times.response_by_hour_of_week(tables.incidents(), tables.roads())


def segment_rolling_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each segment's daily mean response time with its 21-day rolling mean and previous day with calls."""
    return times.segment_rolling_response(Tables(spark, data_dir).incidents())


def response_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find responses that were unusually slow for their segment."""
    return times.response_outliers(Tables(spark, data_dir).incidents())


def concurrent_call_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each call, count the other calls in its county that were still awaiting a response."""
    tables = Tables(spark, data_dir)
    return calls.concurrent_call_load(tables.incidents(), tables.roads())


def duplicate_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group incidents that are likely duplicate records of the same call."""
    grouped = calls.duplicate_calls(Tables(spark, data_dir).incidents())
    return grouped.select("incident_id", "first_incident_id", "group_size", "is_repeat")


def map_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents that are missing or incomplete on the maps, by date and reason."""
    tables = Tables(spark, data_dir)
    return audit.map_loss_audit(tables.incidents(), tables.weather(), tables.roads())


def repaired_daily_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily segment averages after snapping unmatched incidents to roads and deduplicating."""
    tables = Tables(spark, data_dir)
    return repair.repaired_daily_response(
        tables.incidents("latitude", "longitude"), tables.roads()
    )
