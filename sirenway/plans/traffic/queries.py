"""Entry points for the traffic reports with default settings."""

from pyspark.sql import DataFrame, SparkSession

from sirenway.plans.traffic import episodes, feed, incidents, slowdowns, speeds
from sirenway.sources.tables import Tables


def avg_congestion_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the network-wide mean congestion and reading count per date and hour."""
    return speeds.avg_congestion_by_hour(Tables(spark, data_dir).traffic())


def traffic_speed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return speed statistics per segment and local hour, for weekdays and weekends."""
    return speeds.traffic_speed_profile(Tables(spark, data_dir).traffic())


def traffic_speed_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean speed, relative speed and congestion by road class and weather label."""
    tables = Tables(spark, data_dir)
    return speeds.traffic_speed_by_weather(
        tables.traffic(), tables.weather(), tables.roads()
    )


def resample_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each segment's speed to five-minute intervals, interpolating short gaps."""
    return feed.resample_traffic(Tables(spark, data_dir).traffic())


def traffic_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report feed coverage: roads without readings, unmatched segments, duplicates and longest gaps."""
    tables = Tables(spark, data_dir)
    return feed.traffic_coverage(tables.traffic(), tables.roads())


def speed_around_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change in speed in the 30 minutes after each incident, and the time to minimum speed."""
    tables = Tables(spark, data_dir)
    return incidents.speed_around_incidents(tables.incidents(), tables.traffic())


def response_by_congestion_and_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean response time by weather label and congestion at the time of the incident."""
    tables = Tables(spark, data_dir)
    return incidents.response_by_congestion_and_weather(
        tables.incidents(), tables.weather(), tables.traffic()
    )


def unusual_slowdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return abnormally slow readings for their segment and hour, flagging those shortly after an incident."""
    tables = Tables(spark, data_dir)
    return slowdowns.unusual_slowdowns(tables.traffic(), tables.incidents())


def congestion_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's episodes of heavy congestion with their incident counts."""
    tables = Tables(spark, data_dir)
    return episodes.congestion_episodes(tables.traffic(), tables.incidents())
