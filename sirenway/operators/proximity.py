"""Great-circle distance searches that avoid all-pairs comparisons in dense areas.

Inputs have a `point` column from `functions.sphere.to_cartesian`. Points are compared pairwise only in sparse
grid cells. A dense cell is tested against its bounding box, and subdivided only when that test is
inconclusive.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    lit,
    sequence,
    stack,
    struct,
)

from sirenway.functions.numeric import floor_div
from sirenway.functions.sphere import (
    AXES,
    bounding_box,
    boxes_partly_within,
    boxes_wholly_within,
    grid_cell,
    point_box,
    points_within,
)
from sirenway.operators.lookup import lookup_join
from sirenway.operators.timeline import MergeableAggregate, aggregate_around
from sirenway.storage.scratch import materialize

# A grid cell with more points than this is treated as dense.
DENSE_CELL_THRESHOLD = 64


def explode_nearby_cubes(df: DataFrame, chord: float, side_m: float) -> DataFrame:
    """Replicate each row for every grid `cube` that could contain a point within `chord` of its own."""
    for axis in AXES:
        coordinate = col("point")[axis]
        indices = sequence(
            floor((coordinate - chord) / side_m), floor((coordinate + chord) / side_m)
        )
        df = df.withColumn(f"_{axis}", explode(indices))
    cube = struct(*[col(f"_{axis}").alias(axis) for axis in AXES])
    return df.withColumn("cube", cube).drop(*[f"_{axis}" for axis in AXES])


def join_nearby(sparse_df: DataFrame, other_df: DataFrame, chord: float) -> DataFrame:
    """Join each row of `sparse_df` to every row of `other_df` within `chord`, added as the struct `other`.

    `sparse_df` must have bounded point density, which keeps the cost linear in the size of `other_df`.
    """
    side_m = 3 * chord
    indexed = other_df.select(
        grid_cell("point", side_m).alias("cube"),
        struct(*other_df.columns).alias("other"),
    )
    # Force a sort-merge join: Spark's size estimate ignores the explode and could wrongly trigger a broadcast.
    candidates = explode_nearby_cubes(sparse_df, chord, side_m).join(
        indexed.hint("merge"), "cube"
    )
    return candidates.filter(points_within("point", "other.point", chord)).drop("cube")


def find_adjacent_groups(points: DataFrame, group_col: str, chord: float) -> DataFrame:
    """Return the pairs of groups, as `group_col` and `other_group`, that have points within `chord` of each other.

    Each group must be no wider than `chord`. Every iteration compares one sample point from each pair of nearby
    parts. A match marks the groups as adjacent, pairs with distant bounding boxes are pruned, and the remaining
    parts are subdivided at half the cell size.
    """
    # Each group starts as a single part in an unbounded grid cell.
    parts = points.select(
        col(group_col).alias("group"),
        "point",
        grid_cell("point", float("inf")).alias("part"),
    )
    pairs = _candidate_group_pairs(parts, chord)
    is_adjacent = points_within("outline.sample", "other_outline.sample", chord)
    matches = []
    while True:
        candidates = pairs.filter(
            boxes_partly_within("outline.box", "other_outline.box", chord)
        )
        checked = materialize(
            candidates.withColumn("touching", is_adjacent).drop(
                "outline", "other_outline"
            )
        )
        matches.append(
            checked.filter("touching").select("group", "other_group").distinct()
        )
        unresolved = lookup_join(
            checked, matches[-1], ["group", "other_group"], "left_anti"
        )
        if unresolved.isEmpty():
            return reduce(DataFrame.union, matches).withColumnRenamed(
                "group", group_col
            )

        both_sides = stack(lit(2), "group", "part", "other_group", "other_part").alias(
            "group", "part"
        )
        remaining = lookup_join(
            parts,
            unresolved.select(both_sides).distinct(),
            ["group", "part"],
            "left_semi",
        )
        child_cols = {
            "parent": col("part"),
            "part": grid_cell("point", chord / 2 ** len(matches)),
        }
        parts = materialize(remaining.withColumns(child_cols))
        pairs = _expand_to_child_pairs(unresolved, parts)


def _candidate_group_pairs(parts: DataFrame, chord: float) -> DataFrame:
    """Return the unique group pairs whose sample points are at most one chord plus two group widths apart."""
    columns = "group", "part", "outline"
    groups = (
        parts.groupBy("group", "part")
        .agg(_bounding_box_and_sample())
        .withColumn("point", col("outline.sample"))
    )
    return (
        join_nearby(groups, groups, 3 * chord)
        .select(
            *columns, *[col("other")[name].alias(f"other_{name}") for name in columns]
        )
        .filter(col("group") < col("other_group"))
    )


def _expand_to_child_pairs(pairs: DataFrame, parts: DataFrame) -> DataFrame:
    """Replace each pair of `parent` parts with all pairs of their child parts."""
    children = parts.groupBy("group", "parent", "part").agg(_bounding_box_and_sample())
    other_children = children.toDF(*[f"other_{name}" for name in children.columns])
    parents = pairs.withColumnsRenamed({"part": "parent", "other_part": "other_parent"})
    left_expanded = lookup_join(parents, children, ["group", "parent"])
    return lookup_join(
        left_expanded, other_children, ["other_group", "other_parent"]
    ).drop("parent", "other_parent")


def _bounding_box_and_sample() -> Column:
    """Return an aggregate expression for a part's bounding `box` and one `sample` point."""
    return struct(
        bounding_box("point").alias("box"), F.min("point").alias("sample")
    ).alias("outline")


def aggregate_recent_neighbours(
    points: DataFrame,
    key: str,
    chord: float,
    lag_range: tuple[int, int],
    aggs: Mapping[str, MergeableAggregate],
    dense_threshold: int = DENSE_CELL_THRESHOLD,
) -> DataFrame:
    """Aggregate each point's recent neighbours within `chord`, per `key`. Keys with no neighbours are omitted.

    With `lag_range = (min_lag, max_lag)`, a neighbour is recent if its `tick` precedes the point's by more than
    `min_lag` and at most `max_lag`.

    Every point is a target in one space-time cell and a probe in each cell within its search range. Sparse cells
    are joined pairwise. A dense cell entirely inside the search radius is aggregated over its timeline without
    generating pairs, and one that only partly overlaps it is subdivided for the next iteration.
    """
    min_lag, max_lag = lag_range
    period_ticks = max_lag - min_lag
    side_m = 8 * chord
    tick = col("tick")
    periods = sequence(
        floor_div(tick - max_lag, period_ticks),
        floor_div(tick - min_lag - 1, period_ticks),
    )
    probes = explode_nearby_cubes(
        points.withColumn("period", explode(periods)), chord, side_m
    )
    probes = probes.select(key, "point", "tick", _cell_key(col("cube"), col("period")))
    target_cell = _cell_key(grid_cell("point", side_m), floor_div(tick, period_ticks))
    targets = points.select(
        "point",
        "tick",
        target_cell,
        *[agg.value.alias(name) for name, agg in aggs.items()],
    )
    aggs = {name: agg._replace(value=col(name)) for name, agg in aggs.items()}

    results = []
    while True:
        cell_stats = targets.groupBy("cell").agg(
            count("*").alias("size"), bounding_box("point").alias("box")
        )
        dense = materialize(
            cell_stats.filter(col("size") > dense_threshold).drop("size")
        )
        results.append(
            _join_pairwise(
                probes,
                lookup_join(targets, dense, ["cell"], "left_anti"),
                chord,
                min_lag,
                max_lag,
            )
        )
        if dense.isEmpty():
            break

        dense_probes = materialize(_probe_dense_cells(probes, dense, chord))
        targets = materialize(lookup_join(targets, dense, ["cell"], "left_semi"))
        anchors = dense_probes.filter("whole").withColumn("tick", tick - min_lag)
        results.append(
            aggregate_around(anchors, targets, "cell", period_ticks, before=aggs)
        )
        boundary_probes = dense_probes.filter(~col("whole")).drop("whole")
        if boundary_probes.isEmpty():
            break
        side_m /= 4
        probes, targets = _subdivide_cells(boundary_probes, targets, side_m)

    partials = reduce(DataFrame.union, [df.select(key, *aggs) for df in results])
    final_aggs = [agg.aggregate(name).alias(name) for name, agg in aggs.items()]
    return partials.dropna(how="all", subset=list(aggs)).groupBy(key).agg(*final_aggs)


def _cell_key(cube: Column, period: Column) -> Column:
    return struct(cube.alias("cube"), period.alias("period")).alias("cell")


def _join_pairwise(
    probes: DataFrame, targets: DataFrame, chord: float, min_lag: int, max_lag: int
) -> DataFrame:
    pairs = probes.join(
        targets.withColumnsRenamed({"point": "place", "tick": "then"}).hint("merge"),
        "cell",
    )
    is_recent = (col("tick") - col("then")).between(min_lag + 1, max_lag)
    return pairs.filter(is_recent & points_within("point", "place", chord))


def _probe_dense_cells(
    probes: DataFrame, dense_cells: DataFrame, chord: float
) -> DataFrame:
    """Return the probes within `chord` of their dense cell's bounding box; `whole` flags full containment."""
    return (
        lookup_join(probes, dense_cells, ["cell"])
        .filter(boxes_partly_within(point_box("point"), "box", chord))
        .select(
            *probes.columns,
            boxes_wholly_within(point_box("point"), "box", chord).alias("whole"),
        )
    )


def _subdivide_cells(
    probes: DataFrame, targets: DataFrame, side_m: float
) -> tuple[DataFrame, DataFrame]:
    """Reassign targets to cells of side `side_m`, and replicate each probe to its cell's non-empty children."""
    child_cell = _cell_key(grid_cell("point", side_m), col("cell.period"))
    children = targets.select("cell", child_cell.alias("child")).distinct()
    child_probes = (
        lookup_join(probes, children, ["cell"])
        .drop("cell")
        .withColumnRenamed("child", "cell")
    )
    return child_probes, targets.withColumn("cell", child_cell)
