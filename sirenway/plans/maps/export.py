"""Export roads and their response times as GeoJSON for mapping tools."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, to_json, transform

from sirenway.defaults import COUNTY, STATIONS
from sirenway.functions.geometry import vertex_count
from sirenway.operators.filters import filter_county
from sirenway.operators.lookup import filter_not_null
from sirenway.plans.maps import averages
from sirenway.storage.versions import publishing


def weather_features(
    incidents: DataFrame,
    weather: DataFrame,
    roads: DataFrame,
    stations: Sequence[str] = STATIONS,
    county: str = COUNTY,
) -> DataFrame:
    """Build a single-line GeoJSON `feature` string for each county road and weather label with incidents."""
    label_averages = filter_not_null(
        averages.avg_response_by_segment_and_label(incidents, weather, stations),
        "description",
    )
    lines = (
        filter_county(roads, county)
        .filter(vertex_count() >= 2)
        .select("xdsegid", "road_name", "geometry")
    )
    coordinates_2d = transform(
        "geometry.coordinates", lambda position: F.slice(position, 1, 2)
    )
    feature = struct(
        lit("Feature").alias("type"),
        struct("geometry.type", coordinates_2d.alias("coordinates")).alias("geometry"),
        struct(
            col("xdsegid").alias("XDSegID"),
            col("road_name").alias("RoadName"),
            "description",
            "avg_response_time_sec",
        ).alias("properties"),
    )
    # Escape non-ASCII characters so Unicode line separators in road names cannot split a record across lines.
    feature_json = to_json(
        feature,
        {"ignoreNullFields": "false", "writeNonAsciiCharacterAsCodePoint": "true"},
    )
    return label_averages.join(lines, "xdsegid").select(
        "xdsegid", "description", "avg_response_time_sec", feature_json.alias("feature")
    )


def export_features(features: DataFrame, path: str) -> str:
    """Publish the features at `path` as newline-delimited UTF-8 text files and return the output folder."""
    with publishing(features.sparkSession, path) as folder:
        features.select("feature").write.text(folder)
    return folder
