"""Estimate queries with default settings."""

from pyspark.sql import DataFrame, SparkSession

from sirenway.plans.estimates import bootstrap, sketches
from sirenway.sources.tables import Tables


def approx_speed_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate speed percentiles over the whole feed, per road class and hour of day."""
    tables = Tables(spark, data_dir)
    return sketches.speed_percentiles(tables.traffic(), tables.roads())


def approx_window_response_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and 90th percentile response time per county for every 21-day window."""
    tables = Tables(spark, data_dir)
    return sketches.window_response_percentiles(tables.incidents(), tables.roads())


def approx_reporting_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct segments with moving traffic on each day and in the 21 days around it."""
    return sketches.reporting_segments(Tables(spark, data_dir).traffic())


def approx_heavy_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the heavy-hitter segments in the traffic feed, with their row counts."""
    return sketches.heavy_segments(Tables(spark, data_dir).traffic())


def bootstrap_p90_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 90th percentile response time per weather condition, with a 95% confidence interval."""
    tables = Tables(spark, data_dir)
    return bootstrap.bootstrap_p90_by_weather(tables.incidents(), tables.weather())
