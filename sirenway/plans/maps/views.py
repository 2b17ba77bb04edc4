"""Compute the points, marker sizes and centre of a map for the selected filters."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col

from sirenway.defaults import CLEAR_SKY, COUNTY, MAP_DATE, STATIONS, WINDOW_DAYS
from sirenway.functions.numeric import nan_to_null
from sirenway.functions.temporal import event_hour
from sirenway.operators.filters import filter_county, filter_date_range, filter_weather
from sirenway.operators.lookup import filter_not_null
from sirenway.operators.markers import size_markers
from sirenway.operators.roads import join_road_points
from sirenway.plans.maps import layers


def response_map_by_date(
    incidents: DataFrame,
    weather: DataFrame,
    roads: DataFrame,
    day: date = MAP_DATE,
    days: int = WINDOW_DAYS,
    stations: Sequence[str] = STATIONS,
    county: str = COUNTY,
) -> DataFrame:
    """Return markers for each segment's daily mean response time on every date within `days` of `day`.

    Both inputs are filtered to the date range before the join to avoid scanning other dates.
    """
    date_range = day - timedelta(days), day + timedelta(days)
    incidents = filter_date_range(incidents, "time_utc", *date_range)
    weather = filter_date_range(weather, "timestamp_utc", *date_range)
    return response_markers(
        layers.daily_layer(incidents, weather, roads, stations, county), "date"
    )


def response_map_by_weather(
    incidents: DataFrame,
    weather: DataFrame,
    roads: DataFrame,
    description: str = CLEAR_SKY,
    stations: Sequence[str] = STATIONS,
    county: str = COUNTY,
) -> DataFrame:
    """Return markers for each segment's mean response time under the given weather label."""
    layer = layers.weather_layer(
        incidents, filter_weather(weather, description), roads, stations, county
    )
    return response_markers(filter_weather(layer, description), "description")


def congestion_map(
    traffic: DataFrame, roads: DataFrame, county: str = COUNTY
) -> DataFrame:
    """Return markers for each segment's mean congestion, scaled separately for each UTC hour of the day."""
    hourly_averages = (
        filter_not_null(traffic, "measurement_tstamp")
        .groupBy(
            event_hour("measurement_tstamp").alias("hour"),
            col("xd_id").alias("xdsegid"),
        )
        .agg(avg(nan_to_null("congestion")).alias("avg_congestion"))
    )
    points = join_road_points(
        hourly_averages, filter_county(roads, county).select("xdsegid", "geometry")
    )
    marker_points = points.select(
        "hour", "xdsegid", "vertex_idx", "lon", "lat", "avg_congestion"
    )
    return size_markers(marker_points, "avg_congestion", per="hour")


def response_markers(layer: DataFrame, dimension_col: str) -> DataFrame:
    """Compute marker sizes and the map centre for a filtered layer; `dimension_col` is 'date' or 'description'."""
    marker_points = layer.select(
        "xdsegid", "vertex_idx", "lon", "lat", dimension_col, "avg_response_time_sec"
    )
    return size_markers(marker_points, "avg_response_time_sec")
