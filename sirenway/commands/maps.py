"""Commands that build maps and their layers."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from sirenway.defaults import CLEAR_SKY, COUNTY, MAP_DATE, STATIONS, WINDOW_DAYS
from sirenway.plans.maps import export, from_files, views
from sirenway.plans.maps.layers import read_daily_layer, read_weather_layer
from sirenway.sources.geojson import is_geojson, scan_geojson
from sirenway.sources.parquet import list_part_files, scan_parquet, scan_parquet_parts
from sirenway.sources.schemas import INCIDENTS, ROADS, WEATHER


def map_by_date(
    spark: SparkSession,
    incidents: str,
    weather: str,
    roads: str,
    day: date = MAP_DATE,
    days: int = WINDOW_DAYS,
    stations: Sequence[str] = STATIONS,
    county: str = COUNTY,
) -> DataFrame:
    """Build map markers sized by each segment's daily mean response time in a window around a date."""
    return views.response_map_by_date(
        *_load_map_inputs(spark, incidents, weather, roads), day, days, stations, county
    )


def map_by_weather(
    spark: SparkSession,
    incidents: str,
    weather: str,
    roads: str,
    label: str = CLEAR_SKY,
    stations: Sequence[str] = STATIONS,
    county: str = COUNTY,
) -> DataFrame:
    """Build map markers sized by each segment's mean response time for one weather label."""
    return views.response_map_by_weather(
        *_load_map_inputs(spark, incidents, weather, roads), label, stations, county
    )


def build_layers(
    spark: SparkSession,
    incidents: str,
    weather_folder: str,
    road_files: str,
    output: str,
    stations: Sequence[str] = STATIONS,
    county: str = COUNTY,
) -> None:
    """Write the daily and weather map layers from an incident file, weather part files and GeoJSON road files."""
    from_files.build_map_layers(
        spark, incidents, weather_folder, road_files, output, stations, county
    )


def view_dates(
    spark: SparkSession, layers: str, day: date = MAP_DATE, days: int = WINDOW_DAYS
) -> DataFrame:
    """The date map from the output of `build-layers`, reading only the dates around a day."""
    date_range = day - timedelta(days), day + timedelta(days)
    return views.response_markers(
        read_daily_layer(spark, f"{layers}/daily_layer", date_range), "date"
    )


def view_weather(spark: SparkSession, layers: str, label: str = CLEAR_SKY) -> DataFrame:
    """The weather map from the output of `build-layers`, reading only one label."""
    return views.response_markers(
        read_weather_layer(spark, f"{layers}/weather_layer", label), "description"
    )


def export_geojson(
    spark: SparkSession,
    incidents: str,
    weather: str,
    roads: str,
    output: str,
    stations: Sequence[str] = STATIONS,
    county: str = COUNTY,
) -> str:
    """Export roads with their mean response time per weather label as GeoJSON and return the output directory."""
    features = export.weather_features(
        *_load_map_inputs(spark, incidents, weather, roads), stations, county
    )
    return export.export_features(features, output)


def _load_map_inputs(
    spark: SparkSession, incidents: str, weather: str, roads: str
) -> list[DataFrame]:
    """Read incidents, weather (only the part files, if there are any) and roads (GeoJSON or Parquet)."""
    scan_weather = (
        scan_parquet_parts if list_part_files(spark, weather) else scan_parquet
    )
    return [
        scan_parquet(spark, incidents, INCIDENTS.not_requiring("incident_id")),
        scan_weather(spark, weather, WEATHER),
        (
            scan_geojson(spark, roads)
            if is_geojson(spark, roads)
            else scan_parquet(spark, roads, ROADS)
        ),
    ]
