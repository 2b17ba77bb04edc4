"""Map jobs with default settings. Any output tables are written to scratch space."""

from pyspark.sql import DataFrame, SparkSession

from sirenway.plans.maps import averages, controls, export, layers, views
from sirenway.sources.tables import Tables
from sirenway.storage.scratch import create_scratch_folder


def response_map_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return map markers sized by each segment's daily mean response time in the default date window."""
    return views.response_map_by_date(*_read_map_inputs(spark, data_dir))


def response_map_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return map markers sized by each segment's mean response time in clear-sky weather."""
    return views.response_map_by_weather(*_read_map_inputs(spark, data_dir))


def congestion_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return map markers sized by each road's mean congestion for every hour of the day."""
    tables = Tables(spark, data_dir)
    return views.congestion_map(tables.traffic(), tables.roads())


def avg_response_by_segment_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's daily mean response time, both weighted by weather reports and unweighted."""
    tables = Tables(spark, data_dir)
    return averages.avg_response_by_segment_and_date(
        tables.incidents(), tables.weather()
    )


def avg_response_by_segment_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean response time per segment and weather label."""
    tables = Tables(spark, data_dir)
    return averages.avg_response_by_segment_and_label(
        tables.incidents(), tables.weather()
    )


def county_road_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the county's road vertices with their road attributes."""
    return layers.county_road_points(
        Tables(spark, data_dir).roads(), create_scratch_folder(spark, "non-line-roads")
    )


def daily_map_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily layer partitioned by date and read it back."""
    path = create_scratch_folder(spark, "daily-layer")
    layers.store_daily_layer(
        layers.daily_layer(*_read_map_inputs(spark, data_dir)), path
    )
    return layers.read_daily_layer(spark, path)


def weather_map_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the weather layer partitioned by label and read it back."""
    path = create_scratch_folder(spark, "weather-layer")
    layers.store_weather_layer(
        layers.weather_layer(*_read_map_inputs(spark, data_dir)), path
    )
    return layers.read_weather_layer(spark, path)


def date_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date slider's minimum and maximum dates."""
    tables = Tables(spark, data_dir)
    return controls.date_domain(tables.incidents(), tables.roads())


def date_slider_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the window bounds, point count, colour range and map centre for each date slider position."""
    return controls.date_slider_frames(
        layers.daily_layer(*_read_map_inputs(spark, data_dir))
    )


def weather_label_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weather labels matched to incidents, flagging those in the map's menu."""
    tables = Tables(spark, data_dir)
    return controls.weather_label_options(tables.incidents(), tables.weather())


def export_map_geojson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return GeoJSON features for the county's roads with their mean response time per label."""
    features = export.weather_features(*_read_map_inputs(spark, data_dir))
    export.export_features(features, create_scratch_folder(spark, "geojson-export"))
    return features


def _read_map_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    tables = Tables(spark, data_dir)
    return tables.incidents(), tables.weather(), tables.roads()
