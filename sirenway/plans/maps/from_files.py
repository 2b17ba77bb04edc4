"""Bootstrap job that builds both map layers from an incident file, a weather folder and raw road files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, isnull, lit, struct, when

from sirenway.defaults import COUNTY, STATIONS
from sirenway.plans.maps import layers
from sirenway.sources import geojson, schemas
from sirenway.sources.parquet import scan_parquet, scan_parquet_parts
from sirenway.storage.quarantine import quarantine_rows


def build_map_layers(
    spark: SparkSession,
    incidents_path: str,
    weather_folder: str,
    road_files_path: str,
    output_dir: str,
    stations: Sequence[str] = STATIONS,
    county: str = COUNTY,
) -> None:
    """Write the `daily_layer`, `weather_layer`, `unreadable_files` and `unusable_features` tables to `output_dir`.

    Each table is overwritten atomically, so an interrupted job is safe to rerun.
    """
    incidents = scan_parquet(
        spark, incidents_path, schemas.INCIDENTS.not_requiring("incident_id")
    )
    weather = scan_parquet_parts(spark, weather_folder, schemas.WEATHER)
    roads = geojson.scan_geojson(
        spark, road_files_path, quarantine_path=f"{output_dir}/unreadable_files"
    )

    reason = when(~col("geometry.type").eqNullSafe("LineString"), "not_a_line")
    rejected = roads.withColumn(
        "reason", reason.when(isnull("xdsegid"), "no_segment")
    ).dropna(subset="reason")
    quarantine_rows(
        rejected,
        f"{output_dir}/unusable_features",
        "features without a line or a segment id",
    )

    inputs = incidents, weather, roads, stations, county
    layers.store_daily_layer(layers.daily_layer(*inputs), f"{output_dir}/daily_layer")
    layers.store_weather_layer(
        layers.weather_layer(*inputs), f"{output_dir}/weather_layer"
    )


def summarise_layers(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the point count, distinct date or label count, and min/max average per stored layer and segment."""

    def summarise_layer(name: str, layer: DataFrame, group_col: str) -> DataFrame:
        return layer.groupBy(lit(name).alias("layer"), "xdsegid").agg(
            count("*").alias("points"),
            count_distinct(struct(group_col)).alias("group_count"),
            F.min("avg_response_time_sec").alias("min_avg_sec"),
            F.max("avg_response_time_sec").alias("max_avg_sec"),
        )

    daily_summary = summarise_layer(
        "date", layers.read_daily_layer(spark, f"{output_dir}/daily_layer"), "date"
    )
    return daily_summary.union(
        summarise_layer(
            "weather",
            layers.read_weather_layer(spark, f"{output_dir}/weather_layer"),
            "description",
        )
    )
