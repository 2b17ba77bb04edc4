"""Road attribute lookups, and conversion of road geometries to map points."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, posexplode

from sirenway.functions.geometry import as_point, line_positions
from sirenway.operators.lookup import lookup_join


def with_road_columns(
    df: DataFrame, roads: DataFrame, *columns: str, split_hot_keys: bool = True
) -> DataFrame:
    """Left join the given road columns; they are null where `xdsegid` is null or unmatched."""
    return lookup_join(
        df,
        roads.select("xdsegid", *columns),
        ["xdsegid"],
        "left",
        split_hot_keys=split_hot_keys,
    )


def explode_vertices(roads: DataFrame) -> DataFrame:
    """Return one row per LineString vertex, replacing `geometry` with a zero-based `vertex_idx` and `point`."""
    other_cols = [name for name in roads.columns if name != "geometry"]
    vertices = roads.select(
        *other_cols, posexplode(line_positions()).alias("vertex_idx", "point")
    )
    return vertices.withColumn("point", as_point(col("point")))


def with_lon_lat(vertices: DataFrame) -> DataFrame:
    """Flatten the `point` struct into `lon` and `lat` columns."""
    return vertices.select("*", "point.lon", "point.lat").drop("point")


def road_points(roads: DataFrame) -> DataFrame:
    """Return one row per vertex, with the road's non-geometry columns, `vertex_idx`, `lon` and `lat`."""
    return with_lon_lat(explode_vertices(roads))


def join_road_points(segment_stats: DataFrame, roads: DataFrame) -> DataFrame:
    """Join per-segment statistics to every vertex of the matching road.

    Geometries are exploded after the join to avoid shuffling individual vertices.
    """
    return road_points(segment_stats.join(roads, "xdsegid"))


def non_line_roads(roads: DataFrame) -> DataFrame:
    """Return the roads that produce no points because their geometry type is not LineString."""
    return roads.filter(
        col("geometry").isNotNull() & ~col("geometry.type").eqNullSafe("LineString")
    )
