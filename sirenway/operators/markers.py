"""Marker sizes and map centers, computed over exactly the points shown on each map."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, struct, try_divide

from sirenway.defaults import MARKER_SIZES
from sirenway.functions.numeric import nan_to_null, positive_or_zero
from sirenway.operators.lookup import lookup_join, as_scalar_subquery


def date_extent(df: DataFrame) -> DataFrame:
    """Return a single row with `min_date` and `max_date`."""
    return df.agg(F.min("date").alias("min_date"), F.max("date").alias("max_date"))


def metric_extent(df: DataFrame, metric: str) -> DataFrame:
    """Return a single row with the metric's `min_value` and `max_value`, ignoring null and NaN."""
    return df.agg(*_extent_aggregates(metric))


def map_center(points: DataFrame) -> DataFrame:
    """Return a single row with the mean position of the points as `center_lat` and `center_lon`."""
    return points.agg(*_center_aggregates())


def min_max_scale(
    df: DataFrame, metric: str, size_range: tuple[float, float] = MARKER_SIZES
) -> DataFrame:
    """Add `scaled`, the metric min-max scaled to `size_range`, or null if all values are equal."""
    return df.withColumn(
        "scaled",
        _scale_metric(
            metric, as_scalar_subquery(metric_extent(df, metric)), size_range
        ),
    )


def size_markers(
    points: DataFrame,
    metric: str,
    per: str | None = None,
    size_range: tuple[float, float] = MARKER_SIZES,
) -> DataFrame:
    """Add `marker_size`, `center_lat` and `center_lon`, for a single map or one map per value of the `per` column.

    The size is 0 if the metric is missing, or if all values on the map are equal and cannot be scaled.
    """
    stats = [*_extent_aggregates(metric), *_center_aggregates()]
    if per is None:
        enriched = points.withColumn("_map", as_scalar_subquery(points.agg(*stats)))
    else:
        enriched = lookup_join(
            points,
            points.groupBy(per).agg(struct(*stats).alias("_map")),
            [per],
            match_nulls=True,
        )
    marker_size = positive_or_zero(_scale_metric(metric, col("_map"), size_range))
    return enriched.select(
        *points.columns,
        marker_size.alias("marker_size"),
        "_map.center_lat",
        "_map.center_lon"
    )


def _extent_aggregates(metric: str) -> list[Column]:
    return [
        F.min(nan_to_null(metric)).alias("min_value"),
        F.max(nan_to_null(metric)).alias("max_value"),
    ]


def _center_aggregates() -> list[Column]:
    return [avg("lat").alias("center_lat"), avg("lon").alias("center_lon")]


def _scale_metric(
    metric: str, extent: Column, size_range: tuple[float, float]
) -> Column:
    min_size, max_size = size_range
    normalized = try_divide(
        nan_to_null(metric) - extent["min_value"],
        extent["max_value"] - extent["min_value"],
    )
    return min_size + (max_size - min_size) * normalized
