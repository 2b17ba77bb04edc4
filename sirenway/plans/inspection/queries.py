"""Queries that inspect each input and stage of the map jobs in isolation, with default settings."""

from collections.abc import Callable
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, lit

from sirenway.defaults import MAP_DATE, WINDOW_DAYS
from sirenway.functions import temporal
from sirenway.functions.geometry import line_to_points
from sirenway.functions.numeric import positive_or_zero
from sirenway.operators import filters, inspection, markers
from sirenway.operators.lookup import filter_not_null
from sirenway.operators.traffic import READING_COLUMNS
from sirenway.plans.maps import averages, layers
from sirenway.sources.tables import Tables

_AVERAGE_COLUMN = "avg_response_time_sec"


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name, type and non-missing value count of every column in the four input tables."""
    return _describe_inputs(Tables(spark, data_dir), inspection.profile_columns)


def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each of the four input tables."""
    return _describe_inputs(Tables(spark, data_dir), inspection.count_rows)


def preview_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 traffic readings in deterministic order, with their date and hour."""
    readings = filters.rename_segment_key(Tables(spark, data_dir).traffic()).select(
        "xdsegid", *READING_COLUMNS
    )
    sort_cols = ["measurement_tstamp", "xdsegid", "speed", "congestion"]
    preview = inspection.preview(
        filters.replace_nan_with_null(readings, "speed", "congestion"), sort_cols
    )
    return filters.with_date_hour(preview, "measurement_tstamp")


def with_date_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all incidents with the UTC date and hour used to join them to weather and traffic."""
    incidents = (
        Tables(spark, data_dir).incidents().select("incident_id", "xdsegid", "time_utc")
    )
    return filters.with_date_hour(incidents, "time_utc")


def filter_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reports from the default weather stations."""
    reports = filters.filter_stations(Tables(spark, data_dir).weather())
    return reports.select("station_id", "timestamp_utc", "description")


def filter_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the county's roads with their map point counts (null for non-line geometries)."""
    roads = filters.filter_county(Tables(spark, data_dir).roads())
    return roads.select(
        "xdsegid",
        "county",
        "frc",
        "road_name",
        array_size(line_to_points()).alias("points"),
    )


def filter_moving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings of moving traffic, with the segment key renamed to match the incidents table."""
    moving = filters.rename_segment_key(
        filters.filter_moving(Tables(spark, data_dir).traffic())
    )
    return filters.replace_nan_with_null(moving, "congestion").select(
        "xdsegid", *READING_COLUMNS
    )


def filter_date_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily segment averages within the date map's default window, across all counties."""
    tables = Tables(spark, data_dir)
    date_range = MAP_DATE - timedelta(WINDOW_DAYS), MAP_DATE + timedelta(WINDOW_DAYS)
    daily_averages = averages.avg_response_by_segment_and_date(
        filters.filter_date_range(tables.incidents(), "time_utc", *date_range),
        filters.filter_date_range(tables.weather(), "timestamp_utc", *date_range),
    )
    return filters.filter_date_window(daily_averages, MAP_DATE).select(
        "xdsegid", "date", _AVERAGE_COLUMN
    )


def filter_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return segment averages for the weather map's default label, across all counties."""
    tables = Tables(spark, data_dir)
    label_averages = averages.avg_response_by_segment_and_label(
        tables.incidents(), tables.weather()
    )
    return filters.filter_weather(label_averages).select(
        "xdsegid", "description", _AVERAGE_COLUMN
    )


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct dates that have map points, each with its slider position and caption."""
    dates = inspection.distinct_values(
        filter_not_null(_build_daily_layer(spark, data_dir), "date"), "date"
    )
    epoch_sec = temporal.iso_to_epoch(temporal.date_to_label("date"))
    return dates.select(
        "date",
        epoch_sec.alias("epoch_sec"),
        temporal.epoch_to_label(epoch_sec).alias("caption"),
    )


def metric_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily layer's minimum and maximum average, for a colour scale shared by all dates."""
    return markers.metric_extent(_build_daily_layer(spark, data_dir), _AVERAGE_COLUMN)


def map_center(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the centroid of all points in the daily layer."""
    return markers.map_center(_build_daily_layer(spark, data_dir))


def min_max_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily segment averages with marker sizes min-max scaled across all dates and counties."""
    tables = Tables(spark, data_dir)
    daily_averages = averages.avg_response_by_segment_and_date(
        tables.incidents(), tables.weather()
    ).select("xdsegid", "date", _AVERAGE_COLUMN)
    scaled = markers.min_max_scale(daily_averages, _AVERAGE_COLUMN)
    return scaled.select(
        *daily_averages.columns, positive_or_zero("scaled").alias("marker_size")
    )


def _build_daily_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    return layers.daily_layer(tables.incidents(), tables.weather(), tables.roads())


def _describe_inputs(
    tables: Tables, describe: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    inputs = {
        "incidents": tables.incidents(),
        "weather": tables.weather(),
        "traffic": tables.traffic(),
        "roads": tables.roads(),
    }
    summaries = [
        describe(df).select(lit(name).alias("table_name"), "*")
        for name, df in inputs.items()
    ]
    return reduce(DataFrame.union, summaries)
