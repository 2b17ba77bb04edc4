"""Per-key event aggregates around or up to anchor times, computed without a range join.

A busy segment has many incidents and many readings, so joining them produces a per-key Cartesian product.
Instead, both are unioned into one timeline, reduced to one row per tick, and processed with running aggregates.
Windows are partitioned by key and time block, so each covers a single block however skewed the key is.

`anchors` and `events` share a key column and an integer `tick` column, in seconds or any finer unit.
"""

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    struct,
    when,
)

from sirenway.functions.numeric import ColumnLike, as_column, floor_div
from sirenway.operators.lookup import lookup_join, prefilter_by_keys, filter_not_null


class MergeableAggregate(NamedTuple):
    """An aggregate of `value` whose partial results can be re-aggregated or merged pairwise."""

    value: Column
    aggregate: Callable[[ColumnLike], Column]
    merge: Callable[[Column, Column], Column]


def total(value: ColumnLike) -> MergeableAggregate:
    return MergeableAggregate(
        as_column(value), F.sum, lambda a, b: coalesce(a + b, a, b)
    )


def min_aggregate(value: ColumnLike) -> MergeableAggregate:
    return MergeableAggregate(as_column(value), F.min, least)


def highest(value: ColumnLike) -> MergeableAggregate:
    return MergeableAggregate(as_column(value), F.max, greatest)


def aggregate_around(
    anchors: DataFrame,
    events: DataFrame,
    key: str,
    reach: int,
    before: Mapping[str, MergeableAggregate] | None = None,
    after: Mapping[str, MergeableAggregate] | None = None,
) -> DataFrame:
    """Add event aggregates to each anchor: `before` over `[tick - reach, tick)`, `after` over `[tick, tick + reach]`.

    An aggregate over an empty range is null. Blocks are `reach` ticks long, so each range is a suffix of one block
    plus a prefix of the next. Events are replicated to the adjacent block at the same offset, and a running
    aggregate in each direction then computes both parts.
    """
    before, after = before or {}, after or {}
    aggs = {**before, **after}
    shifts = {**dict.fromkeys(before, 1), **dict.fromkeys(after, -1)}
    position_cols = {
        "_block": floor_div("tick", reach),
        "_offset": pmod("tick", lit(reach)),
    }

    anchors = anchors.withColumns(position_cols)
    probes = filter_not_null(anchors, key, "tick").select(
        key, *position_cols, lit(True).alias("_probed")
    )
    shift = col("_shift")
    binned_events = events.withColumn("_block", position_cols["_block"])
    replicated = _replicate_to_probed_blocks(
        binned_events, probes, key, sorted({0, *shifts.values()})
    ).select(
        key,
        "_block",
        position_cols["_offset"].alias("_offset"),
        *[
            when(shift == 0, agg.value).alias(f"own_{name}")
            for name, agg in aggs.items()
        ],
        *[
            when(shift == shifts[name], agg.value).alias(f"guest_{name}")
            for name, agg in aggs.items()
        ],
    )
    partial_aggs = {
        f"{prefix}_{name}": agg
        for prefix in ("own", "guest")
        for name, agg in aggs.items()
    }
    timeline = _aggregate_events(
        replicated, probes, [key, *position_cols], partial_aggs
    )

    block_window = Window.partitionBy(key, "_block")
    preceding = block_window.orderBy("_offset").rowsBetween(
        Window.unboundedPreceding, -1
    )
    to_current = block_window.orderBy("_offset").rowsBetween(
        Window.unboundedPreceding, 0
    )
    from_current = block_window.orderBy(desc("_offset")).rowsBetween(
        Window.unboundedPreceding, 0
    )
    frames = {
        **dict.fromkeys(before, (preceding, from_current)),
        **dict.fromkeys(after, (from_current, to_current)),
    }
    exprs = {}
    for name, agg in aggs.items():
        own, adjacent = frames[name]
        exprs[name] = agg.merge(
            agg.aggregate(f"own_{name}").over(own),
            agg.aggregate(f"guest_{name}").over(adjacent),
        )
    summaries = (
        timeline.withColumns(exprs).filter("_probed").select(key, *position_cols, *aggs)
    )
    return lookup_join(anchors, summaries, [key, *position_cols], "left").drop(
        *position_cols
    )


def aggregate_until(
    anchors: DataFrame,
    events: DataFrame,
    key: str,
    block_ticks: int,
    aggs: Mapping[str, MergeableAggregate],
) -> DataFrame:
    """Add cumulative aggregates of the events up to and including each anchor's tick, or null if there are none.

    History is pre-aggregated to one row per key and block. Tick-level running aggregates are computed only for
    blocks that contain an anchor, each seeded with the aggregate of all earlier blocks.
    """
    block = floor_div("tick", block_ticks).alias("_block")
    probes = filter_not_null(anchors, key, "tick").select(
        key, block, "tick", lit(True).alias("_probed")
    )
    values = [agg.value.alias(name) for name, agg in aggs.items()]
    events = filter_not_null(events, key, "tick").select(key, block, "tick", *values)

    def accumulate(df: DataFrame, window: WindowSpec) -> DataFrame:
        exprs = {name: agg.aggregate(name).over(window) for name, agg in aggs.items()}
        return df.withColumns(exprs).filter("_probed").drop("_probed")

    earlier_blocks = (
        Window.partitionBy(key)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    initial_values = accumulate(
        _aggregate_events(events, probes, [key, "_block"], aggs), earlier_blocks
    )

    probed_events = lookup_join(
        events, probes.select(key, "_block").distinct(), [key, "_block"], "left_semi"
    )
    timeline = _aggregate_events(probed_events, probes, [key, "_block", "tick"], aggs)
    summaries = accumulate(
        timeline.unionByName(initial_values, allowMissingColumns=True),
        _running_window(key),
    )
    return lookup_join(anchors, summaries.drop("_block"), [key, "tick"], "left")


def join_asof(
    anchors: DataFrame,
    events: DataFrame,
    key: str,
    max_age: int,
    event: Column,
    name: str,
) -> DataFrame:
    """Add the latest `event` in `[tick - max_age, tick]` as column `name`, breaking ties by smallest value.

    Blocks are a third of `max_age` long. An anchor's block needs only the latest event of the three preceding
    blocks, so they are aggregated into a single row at its start.
    """
    block = floor_div("tick", max_age // 3 + 1).alias("_block")
    probes = filter_not_null(anchors, key, "tick").select(
        key, block, "tick", lit(True).alias("_probed")
    )
    latest_first = struct((-col("tick")).alias("minus_tick"), event.alias("event"))
    replicated = _replicate_to_probed_blocks(
        events.select("*", block), probes, key, [0, 1, 2, 3]
    ).select(
        key,
        "_block",
        when(col("_shift") == 0, col("tick")).alias("tick"),
        latest_first.alias(name),
    )
    timeline = _aggregate_events(
        replicated, probes, [key, "_block", "tick"], {name: min_aggregate(name)}
    )
    latest = col(name)
    summaries = (
        timeline.withColumn(name, F.min(latest).over(_running_window(key)))
        .filter(col("_probed") & (col("tick") + latest["minus_tick"] <= max_age))
        .select(key, "tick", latest["event"].alias(name))
    )
    return lookup_join(anchors, summaries, [key, "tick"], "left")


def _replicate_to_probed_blocks(
    events: DataFrame, probes: DataFrame, key: str, shifts: list[int]
) -> DataFrame:
    """Replicate each event to every probed `_block` equal to its own block plus one of `shifts`.

    Most events are far from any probe, so they are filtered out before the join to avoid shuffling them.
    """
    join_keys = [key, "_block"]
    source_blocks = probes.withColumn("_shift", explode(lit(shifts))).select(
        key, (col("_block") - col("_shift")).alias("_block"), "_shift"
    )
    replicated = lookup_join(
        prefilter_by_keys(events, source_blocks, join_keys),
        source_blocks.distinct(),
        join_keys,
    )
    return replicated.withColumn("_block", col("_block") + col("_shift"))


def _running_window(key: str) -> WindowSpec:
    """Return a cumulative window per key and block. The row for earlier blocks has a null tick and sorts first."""
    return (
        Window.partitionBy(key, "_block")
        .orderBy("tick")
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def _aggregate_events(
    events: DataFrame,
    probes: DataFrame,
    keys: list[str],
    aggs: Mapping[str, MergeableAggregate],
) -> DataFrame:
    """Aggregate events and probes by `keys`, with `_probed` flagging the groups that contain an anchor."""
    return (
        events.unionByName(probes, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            F.max("_probed").alias("_probed"),
            *[agg.aggregate(name).alias(name) for name, agg in aggs.items()],
        )
    )
