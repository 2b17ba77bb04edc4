"""Aggregate and sample incidents on a latitude/longitude grid, for maps with too many points to render."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    greatest,
    lit,
    row_number,
    xxhash64,
)

from sirenway.functions.geometry import grid_index, has_valid_coordinates
from sirenway.functions.numeric import nan_to_null

_CELL_COLUMNS = ["cell_x", "cell_y"]


def response_grid(
    incidents: DataFrame, zoom_levels: Sequence[int] = (64, 256, 1024)
) -> DataFrame:
    """Return the incident count, mean response time and centroid per cell at each zoom level (`cells_per_degree`)."""
    return (
        incidents.filter(has_valid_coordinates())
        .withColumn("cells_per_degree", explode(lit(list(zoom_levels))))
        .groupBy("cells_per_degree", *_cell_indices(col("cells_per_degree")))
        .agg(
            count("*").alias("incidents"),
            avg(nan_to_null("response_time_sec")).alias("avg_response_time_sec"),
            avg("latitude").alias("center_lat"),
            avg("longitude").alias("center_lon"),
        )
    )


def sample_map_points(
    incidents: DataFrame,
    max_per_cell: int = 10,
    cells_per_degree: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Sample up to `max_per_cell` incidents per cell, with `weight` giving the number of incidents each represents.

    Incidents are ranked by a hash of their id and the seed, so the sample is deterministic regardless of row
    order or retries. Each task keeps only its local top `max_per_cell` rows per cell before the shuffle.
    """
    points = incidents.filter(has_valid_coordinates()).select(
        "incident_id", *_cell_indices(cells_per_degree), "latitude", "longitude"
    )
    sample_window = Window.partitionBy(*_CELL_COLUMNS).orderBy(
        xxhash64(lit(seed), "incident_id"), "incident_id"
    )
    sampled = points.withColumn("draw", row_number().over(sample_window)).filter(
        col("draw") <= max_per_cell
    )
    weights = points.groupBy(*_CELL_COLUMNS).agg(
        greatest(count("*") / max_per_cell, lit(1.0)).alias("weight")
    )
    return sampled.join(weights, _CELL_COLUMNS).select(*points.columns, "weight")


def _cell_indices(cells_per_degree: Column | int) -> list[Column]:
    axes = zip(_CELL_COLUMNS, ("longitude", "latitude"))
    return [
        grid_index(axis, cells_per_degree).cast("int").alias(name)
        for name, axis in axes
    ]
