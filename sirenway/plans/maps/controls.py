"""Compute the options for the maps' date slider and weather label menu."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, explode, zeroifnull

from sirenway.defaults import COUNTY, STATIONS, WEATHER_LABELS, WINDOW_DAYS
from sirenway.functions.geometry import vertex_count
from sirenway.functions.temporal import (
    date_to_epoch,
    date_to_label,
    dates_between,
    event_date,
    window_bounds,
    window_dates,
)
from sirenway.operators.filters import filter_county
from sirenway.operators.lookup import filter_not_null
from sirenway.operators.markers import date_extent
from sirenway.operators.weather import weight_by_label
from sirenway.storage.scratch import materialize


def date_domain(
    incidents: DataFrame, roads: DataFrame, county: str = COUNTY
) -> DataFrame:
    """Return one row with the first and last dates that have plottable incidents, as labels and epoch seconds."""
    plottable_segments = (
        filter_county(roads, county).filter(vertex_count() > 0).select("xdsegid")
    )
    dates = incidents.join(plottable_segments, "xdsegid", "left_semi").select(
        event_date("time_utc").alias("date")
    )
    return date_extent(dates).select(
        date_to_label("min_date").alias("min_date"),
        date_to_label("max_date").alias("max_date"),
        date_to_epoch("min_date").alias("min_epoch"),
        date_to_epoch("max_date").alias("max_epoch"),
    )


def date_slider_frames(daily_layer: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """Return the window bounds, point count, colour range and map centre for each day in the layer's date range.

    The layer is pre-aggregated by date, so only one row per date is exploded into the overlapping windows.
    """
    daily_stats = materialize(
        filter_not_null(daily_layer, "date")
        .groupBy("date")
        .agg(
            count("*").alias("points"),
            F.min("avg_response_time_sec").alias("min_avg_sec"),
            F.max("avg_response_time_sec").alias("max_avg_sec"),
            F.sum("lat").alias("lat"),
            F.sum("lon").alias("lon"),
        )
    )
    window_stats = (
        daily_stats.withColumn("day", explode(window_dates("date", days)))
        .groupBy("day")
        .agg(
            F.sum("points").alias("points"),
            F.min("min_avg_sec").alias("min_avg_sec"),
            F.max("max_avg_sec").alias("max_avg_sec"),
            (F.sum("lat") / F.sum("points")).alias("center_lat"),
            (F.sum("lon") / F.sum("points")).alias("center_lon"),
        )
    )
    date_spine = date_extent(daily_stats).select(
        explode(dates_between("min_date", "max_date")).alias("day")
    )
    bounds = window_bounds("day", days)
    return date_spine.join(window_stats, "day", "left").select(
        date_to_label("day").alias("label"),
        date_to_epoch("day").alias("epoch_sec"),
        bounds["window_start"].alias("window_start"),
        bounds["window_end"].alias("window_end"),
        zeroifnull("points").alias("points"),
        "min_avg_sec",
        "max_avg_sec",
        "center_lat",
        "center_lon",
    )


def weather_label_options(
    incidents: DataFrame,
    weather: DataFrame,
    stations: Sequence[str] = STATIONS,
    menu_labels: Sequence[str] = WEATHER_LABELS,
) -> DataFrame:
    """Count incidents, segments and dates per weather label (including null) and flag the labels in the menu."""
    return (
        weight_by_label(incidents, weather, stations)
        .groupBy("description")
        .agg(
            count("*").alias("incidents"),
            count_distinct("xdsegid").alias("segments"),
            count_distinct(event_date("time_utc")).alias("dates"),
        )
        .withColumn("in_menu", col("description").isin(*menu_labels).eqNullSafe(True))
    )
