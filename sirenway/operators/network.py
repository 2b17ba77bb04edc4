"""Propagate values across the road network.

Roads are adjacent if they share an exactly equal endpoint. Propagating values road by road would cost one
shuffle per hop. Instead, the network is partitioned into spatially compact blocks of bounded size. Each block
is solved locally, and only the values at block boundaries (gates) are exchanged until they converge.
"""

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    nullif,
    stack,
    struct,
)

from sirenway.functions.geometry import grid_index, line_end, line_start, vertex_count
from sirenway.functions.numeric import floor_div
from sirenway.kernels.graphs import solve_block_values, compute_shortest_distances
from sirenway.operators.lookup import lookup_join
from sirenway.storage.scratch import Scratch, materialize

MAX_ROADS_PER_BLOCK = 50_000
ENDPOINT_COLUMNS = ("a_lon", "a_lat", "b_lon", "b_lat")


def build_road_links(roads: DataFrame) -> DataFrame:
    """Keep roads with at least two vertices and add `ENDPOINT_COLUMNS` in a direction-independent order."""
    endpoints = {
        "a": least(line_start(), line_end()),
        "b": greatest(line_start(), line_end()),
    }
    # Adding zero normalizes -0.0 to 0.0, so equal coordinates have equal hashes.
    columns = {
        f"{name}_{axis}": point[axis] + 0.0
        for name, point in endpoints.items()
        for axis in ("lon", "lat")
    }
    return roads.where(vertex_count() >= 2).withColumns(columns)


def explode_endpoints() -> Column:
    """Return a generator column that emits a `lon`, `lat` row for each of a link's two endpoints."""
    return stack(lit(2), *ENDPOINT_COLUMNS).alias("lon", "lat")


def distance_to_sources(
    links: DataFrame, block_roads: int = MAX_ROADS_PER_BLOCK
) -> DataFrame:
    """Compute `distance_m`, each link's shortest-path distance to an `is_source` link, weighted by `length_m`.

    The distance is null if no source is reachable. Only blocks with an improved boundary distance are recomputed.
    """
    blocks = _assign_blocks(
        links.select("xdsegid", *ENDPOINT_COLUMNS, "length_m", "is_source"), block_roads
    )
    junction_window = Window.partitionBy("lon", "lat")
    scratch = Scratch()
    boundary = scratch.materialize(
        blocks.select("block", explode_endpoints())
        .distinct()
        .withColumn("sharing", count("*").over(junction_window))
        .where(col("sharing") > 1)
        .select(
            "block",
            "lon",
            "lat",
            lit(float("inf")).alias("distance_m"),
            lit(True).alias("improved"),
        )
    )

    def solve_boundary(
        roads: pd.DataFrame, block_boundary: pd.DataFrame
    ) -> pd.DataFrame:
        return block_boundary.assign(
            distance_m=compute_shortest_distances(roads, block_boundary)[1]
        )

    def solve_roads(roads: pd.DataFrame, block_boundary: pd.DataFrame) -> pd.DataFrame:
        return roads[["xdsegid"]].assign(
            distance_m=compute_shortest_distances(roads, block_boundary)[0]
        )

    while not boundary.where("improved").isEmpty():
        active = boundary.where("improved").select("block").distinct()
        active_blocks, active_boundary = (
            lookup_join(df, active, ["block"], "left_semi") for df in (blocks, boundary)
        )
        solved = _solve_blocks(
            active_blocks, active_boundary, solve_boundary, boundary.schema.toDDL()
        )
        min_distance = F.min("distance_m").over(junction_window)
        boundary = scratch.materialize(
            solved.unionByName(
                lookup_join(boundary, active, ["block"], "left_anti")
            ).withColumns(
                {
                    "improved": min_distance < col("distance_m"),
                    "distance_m": min_distance,
                }
            )
        )
        scratch.clear(keep_last=1)
    distances = _solve_blocks(
        blocks, boundary, solve_roads, "xdsegid long, distance_m double"
    )
    return distances.withColumn("distance_m", nullif("distance_m", lit(float("inf"))))


def smooth_with_neighbours(
    links: DataFrame, tolerance: float = 5e-4, block_roads: int = MAX_ROADS_PER_BLOCK
) -> DataFrame:
    """Solve `value = base + pull * mean(neighbour values)` and return each link's `value` and `neighbours` count.

    An isolated link uses its `fallback` as the mean. `base` must be positive and `pull` less than 1. Every value
    is within the relative `tolerance` of the exact solution. Neighbour pairs are never materialized: blocks
    exchange only the total of each boundary set, meaning the roads at a junction or between the same two junctions.
    """
    blocks = _assign_blocks(
        links.select("xdsegid", *ENDPOINT_COLUMNS, "base", "pull", "fallback"),
        block_roads,
    )
    a, b = ENDPOINT_COLUMNS[:2], ENDPOINT_COLUMNS[2:]
    road_sets = [
        struct(*[col(c).alias(name) for c, name in zip(cols, ENDPOINT_COLUMNS)])
        for cols in (a + a, b + b, a + b)
    ]
    boundary_window = Window.partitionBy(*ENDPOINT_COLUMNS)
    scratch = Scratch()
    outside_sums = {
        f"outside_{name}": F.sum(name).over(boundary_window) - col(name)
        for name in ("roads", "total")
    }
    initial_value = col("base") + col("pull") * col("fallback")
    boundary = scratch.materialize(
        blocks.select(
            "block",
            initial_value.alias("value"),
            inline(array_distinct(array(*road_sets))),
        )
        .groupBy("block", *ENDPOINT_COLUMNS)
        .agg(
            count("*").alias("roads"),
            F.sum("value").alias("total"),
            lit(float("inf")).alias("change"),
        )
        .withColumns(outside_sums)
        .where(col("outside_roads") > 0)
    )
    block_tolerance = max(tolerance * 1e-6, 1e-13)

    def solve_boundary(
        roads: pd.DataFrame, block_boundary: pd.DataFrame
    ) -> pd.DataFrame:
        totals = solve_block_values(roads, block_boundary, block_tolerance)[2]
        return block_boundary.assign(
            total=totals,
            change=abs(totals - block_boundary["total"]) / block_boundary["roads"],
        )

    def solve_roads(roads: pd.DataFrame, block_boundary: pd.DataFrame) -> pd.DataFrame:
        values, neighbours, _ = solve_block_values(
            roads, block_boundary, block_tolerance
        )
        return roads[["xdsegid"]].assign(neighbours=neighbours, value=values)

    if not boundary.isEmpty():
        # If boundary totals change by c per road, a road's residual is at most 3 * pull * c (one c for each of its
        # three sets) and the solution error at most residual / (1 - pull). The minimum base bounds all values below.
        min_base, max_pull = blocks.agg(F.min("base"), F.max("pull")).first()
        while 3 * max_pull * boundary.agg(F.max("change")).first()[
            0
        ] > tolerance * min_base * (1 - max_pull):
            solved = _solve_blocks(
                blocks, boundary, solve_boundary, boundary.schema.toDDL()
            )
            boundary = scratch.materialize(solved.withColumns(outside_sums))
            scratch.clear(keep_last=1)
    return _solve_blocks(
        blocks, boundary, solve_roads, "xdsegid long, neighbours long, value double"
    )


def _assign_blocks(links: DataFrame, block_roads: int) -> DataFrame:
    """Sort links by nested map tile and assign at most `block_roads` to each `block`, regardless of tile density."""
    tiles = [
        grid_index(axis, cells)
        for cells in (1, 4, 16, 64)
        for axis in ("a_lon", "a_lat")
    ]
    sorted_links = links.orderBy(*tiles, "xdsegid").withColumn(
        "place", monotonically_increasing_id()
    )
    return materialize(
        sorted_links.withColumn("block", floor_div("place", block_roads)).drop("place")
    )


def _solve_blocks(
    blocks: DataFrame, boundary: DataFrame, solver: Callable, schema: str
) -> DataFrame:
    return (
        blocks.groupBy("block")
        .cogroup(boundary.groupBy("block"))
        .applyInPandas(solver, schema)
    )
