"""Build, store and read map layers, which join a county's road vertices to their segment averages."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    left,
    lit,
    lower,
    regexp_replace,
    xxhash64,
)

from sirenway.defaults import COUNTY, STATIONS
from sirenway.operators.filters import filter_county
from sirenway.operators.roads import non_line_roads, join_road_points, road_points
from sirenway.plans.maps import averages
from sirenway.storage.quarantine import quarantine_rows
from sirenway.storage.table import StoredTable

_LAYER_COLUMNS = ("county", "frc", "road_name", "lon", "lat", "avg_response_time_sec")


def county_road_points(
    roads: DataFrame, quarantine_path: str, county: str = COUNTY
) -> DataFrame:
    """Explode the county's roads into points, writing those with non-line geometries to `quarantine_path`."""
    county_roads = filter_county(roads, county)
    quarantine_rows(
        non_line_roads(county_roads),
        quarantine_path,
        f"roads of {county} that are not lines",
    )
    return road_points(county_roads)


def daily_layer(
    incidents: DataFrame,
    weather: DataFrame,
    roads: DataFrame,
    stations: Sequence[str] = STATIONS,
    county: str = COUNTY,
) -> DataFrame:
    """Return one point per road vertex for each date with incidents on that road."""
    daily_averages = averages.avg_response_by_segment_and_date(
        incidents, weather, stations
    )
    points = join_road_points(daily_averages, _county_lines(roads, county))
    return points.select("xdsegid", "vertex_idx", "date", *_LAYER_COLUMNS)


def weather_layer(
    incidents: DataFrame,
    weather: DataFrame,
    roads: DataFrame,
    stations: Sequence[str] = STATIONS,
    county: str = COUNTY,
) -> DataFrame:
    """Return one point per road vertex for each weather label with incidents on that road."""
    label_averages = averages.avg_response_by_segment_and_label(
        incidents, weather, stations
    )
    points = join_road_points(label_averages, _county_lines(roads, county))
    return points.select("xdsegid", "vertex_idx", "description", *_LAYER_COLUMNS)


def store_daily_layer(layer: DataFrame, path: str) -> None:
    """Overwrite the stored daily layer, partitioned by date."""
    StoredTable(layer.sparkSession, path, split_by="date").replace(layer)


def read_daily_layer(
    spark: SparkSession, path: str, date_range: tuple[date, date] | None = None
) -> DataFrame:
    """Read the stored daily layer, pruning partitions to the inclusive `date_range` if given."""
    table = StoredTable(spark, path)
    if date_range is None:
        return table.read()
    start_date, end_date = date_range
    return table.read(
        start_date + timedelta(offset)
        for offset in range((end_date - start_date).days + 1)
    )


def store_weather_layer(layer: DataFrame, path: str) -> None:
    """Overwrite the stored weather layer, partitioned by label."""
    labelled = layer.withColumn("label", _label_partition_value(col("description")))
    StoredTable(layer.sparkSession, path, split_by="label").replace(labelled)


def read_weather_layer(
    spark: SparkSession, path: str, description: str | None = None
) -> DataFrame:
    """Read the stored weather layer, scanning only the partition for `description` if given."""
    layer = StoredTable(spark, path).read()
    if description is not None:
        layer = layer.filter(col("label") == _label_partition_value(lit(description)))
    return layer.drop("label")


def _county_lines(roads: DataFrame, county: str) -> DataFrame:
    return filter_county(roads, county).select(
        "xdsegid", "county", "frc", "road_name", "geometry"
    )


def _label_partition_value(description: Column) -> Column:
    """Build a readable partition value. The hash suffix distinguishes null, empty and differently cased labels."""
    slug = lower(regexp_replace(description, "[^A-Za-z0-9]+", "_"))
    return concat_ws("-", left(slug, lit(40)), F.hex(xxhash64(description)))
