"""Entry points for the matching jobs with default settings."""

from pyspark.sql import DataFrame, SparkSession

from sirenway.operators import traffic, weather
from sirenway.operators.filters import with_date_hour, replace_nan_with_null
from sirenway.operators.traffic import PAIR_COLUMNS, READING_COLUMNS
from sirenway.plans.matching import conditions, stations
from sirenway.sources.tables import Tables
from sirenway.storage.scratch import create_scratch_folder


def join_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each incident to all reports from the selected stations in the same clock hour."""
    tables = Tables(spark, data_dir)
    pairs = weather.join_weather(
        _prepare_incidents(tables.incidents()), tables.weather()
    )
    return pairs.select(
        "incident_id",
        "xdsegid",
        "response_time_sec",
        "date",
        "hour",
        "station_id",
        "timestamp_utc",
        "description",
    )


def join_traffic_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each incident to all moving-traffic readings for the same segment and clock hour."""
    tables = Tables(spark, data_dir)
    pairs = _prepare_incidents(
        traffic.join_traffic_hourly(tables.incidents(), tables.traffic())
    )
    return pairs.select(
        "incident_id",
        "xdsegid",
        "time_utc",
        "response_time_sec",
        "date",
        "hour",
        *READING_COLUMNS
    )


def join_traffic_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise all moving-traffic readings on each incident's segment up to five minutes after the incident."""
    tables = Tables(spark, data_dir)
    history = traffic.summarise_traffic_history(tables.incidents(), tables.traffic())
    return history.select(
        "incident_id", "xdsegid", "readings", "min_dt", "max_dt", "avg_speed"
    )


def join_traffic_first_in_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each incident to the first moving-traffic reading for the same segment and clock hour."""
    tables = Tables(spark, data_dir)
    matched = traffic.join_traffic_first_in_hour(
        tables.incidents(), tables.traffic().select("xd_id", *READING_COLUMNS)
    )
    return matched.select("incident_id", "xdsegid", "time_utc", *READING_COLUMNS)


def join_traffic_nearest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each incident to its segment's moving-traffic reading nearest in time, within five minutes."""
    tables = Tables(spark, data_dir)
    matched = traffic.join_traffic_nearest(
        tables.incidents(), tables.traffic().select("xd_id", *READING_COLUMNS)
    )
    return matched.select(
        "incident_id",
        "xdsegid",
        "time_utc",
        "measurement_tstamp",
        "dt",
        "speed",
        "congestion",
    )


def join_traffic_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each incident to its segment's moving-traffic readings from 15 minutes before to 5 minutes after."""
    tables = Tables(spark, data_dir)
    return traffic.join_traffic_band(tables.incidents(), tables.traffic()).select(
        *PAIR_COLUMNS
    )


def nearest_station_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each incident to the weather from the nearest station that reported in the same hour."""
    tables = Tables(spark, data_dir)
    incidents = tables.incidents("latitude", "longitude")
    return stations.nearest_station_weather(
        incidents, tables.weather(), tables.stations()
    )


def incident_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and read a table of incidents with road attributes and the latest preceding weather and traffic."""
    tables = Tables(spark, data_dir)
    inputs = tables.incidents(), tables.weather(), tables.traffic(), tables.roads()
    return conditions.backfill_conditions(
        *inputs, create_scratch_folder(spark, "incident-conditions")
    ).read()


def _prepare_incidents(incidents: DataFrame) -> DataFrame:
    return with_date_hour(
        replace_nan_with_null(incidents, "response_time_sec"), "time_utc"
    )
