"""Detect episodes of heavy congestion per segment and count the associated incidents."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    lag,
    lead,
    lit,
    stack,
    unix_micros,
    when,
    zeroifnull,
)

from sirenway.defaults import HEAVY_CONGESTION
from sirenway.functions.numeric import ColumnLike, is_number
from sirenway.functions.temporal import MICROS_PER_SEC, time_slot
from sirenway.operators.lookup import lookup_join, filter_not_null
from sirenway.operators.timeline import aggregate_until, total
from sirenway.storage.scratch import materialize

_TIME_COLUMN = "measurement_tstamp"


def congestion_episodes(
    traffic: DataFrame,
    incidents: DataFrame,
    lookback_sec: int = 1800,
    level: float = HEAVY_CONGESTION,
    max_gap_sec: int = 600,
) -> DataFrame:
    """Return each episode with its segment's incident count from `lookback_sec` before its start to its end.

    The count is the difference between the segment's cumulative incident counts at the two boundaries.
    """
    episodes = materialize(find_episodes(traffic, level, max_gap_sec))
    exclusive_start = unix_micros("start_time") - lookback_sec * MICROS_PER_SEC - 1
    signed_bounds = stack(
        lit(2), exclusive_start, lit(-1), unix_micros("end_time"), lit(1)
    )
    boundaries = episodes.select("*", signed_bounds.alias("tick", "sign"))
    incident_events = incidents.select(
        col("xdsegid").alias("xd_id"), unix_micros("time_utc").alias("tick")
    )
    cumulative_counts = aggregate_until(
        boundaries,
        incident_events,
        "xd_id",
        max_gap_sec * MICROS_PER_SEC,
        {"calls": total(lit(1))},
    )
    return cumulative_counts.groupBy(*episodes.columns).agg(
        F.sum(col("sign") * zeroifnull("calls")).alias("incidents")
    )


def find_episodes(
    traffic: DataFrame, level: float = HEAVY_CONGESTION, max_gap_sec: int = 600
) -> DataFrame:
    """Find each segment's runs of consecutive readings with congestion >= `level`, at most `max_gap_sec` apart.

    Readings are deduplicated by segment and timestamp, keeping the highest congestion. Runs are first found within
    time blocks of `max_gap_sec`. Only runs at a block boundary (at most two per block) enter the segment-wide
    window partition to be merged.
    """
    interior_block = when(~col("opens_block") & ~col("closes_block"), col("block"))
    run_window = Window.partitionBy("xd_id", "inside_block").orderBy("start_time")
    is_adjacent = col("opens_block") & lag("closes_block").over(run_window)
    continues_episode = is_adjacent & _is_within_gap(
        lag("end_time").over(run_window), "start_time", max_gap_sec
    )
    return (
        _runs_within_blocks(traffic, level, max_gap_sec)
        .withColumn("inside_block", interior_block)
        .withColumn("begins", ~continues_episode.eqNullSafe(True))
        .withColumn("episode", count_if("begins").over(run_window))
        .groupBy("xd_id", "inside_block", "episode")
        .agg(*_run_aggregates("start_time", "end_time", "readings", "peak_congestion"))
        .drop("inside_block", "episode")
    )


def _runs_within_blocks(traffic: DataFrame, level: float, block_sec: int) -> DataFrame:
    """Find congested runs per segment and block, flagging those that contain the block's first or last reading."""
    readings = filter_not_null(traffic, "xd_id", _TIME_COLUMN).filter(
        is_number("congestion")
    )
    readings = readings.withColumn("block", time_slot(_TIME_COLUMN, block_sec))
    is_congested = col("congestion") >= level
    # An uncongested reading matters only between two congested ones within the gap, so it shares a block with one.
    congested_blocks = readings.filter(is_congested).select("xd_id", "block").distinct()
    block_window = Window.partitionBy("xd_id", "block").orderBy(_TIME_COLUMN)
    boundary_flags = {
        "begins": ~lag(is_congested, default=False).over(block_window),
        "opens_block": lag(_TIME_COLUMN).over(block_window).isNull(),
        "closes_block": lead(_TIME_COLUMN).over(block_window).isNull(),
    }
    return (
        lookup_join(readings, congested_blocks, ["xd_id", "block"], "left_semi")
        .groupBy("xd_id", "block", _TIME_COLUMN)
        .agg(F.max("congestion").alias("congestion"))
        .withColumns(boundary_flags)
        .filter(is_congested)
        .withColumn("run", count_if("begins").over(block_window))
        .groupBy("xd_id", "block", "run")
        .agg(
            *_run_aggregates(_TIME_COLUMN, _TIME_COLUMN, lit(1), "congestion"),
            F.max("opens_block").alias("opens_block"),
            F.max("closes_block").alias("closes_block"),
        )
    )


def _is_within_gap(earlier: ColumnLike, later: ColumnLike, max_gap_sec: int) -> Column:
    return unix_micros(later) - unix_micros(earlier) <= max_gap_sec * MICROS_PER_SEC


def _run_aggregates(
    start: ColumnLike,
    end: ColumnLike,
    reading_count: ColumnLike,
    congestion: ColumnLike,
) -> list[Column]:
    return [
        F.min(start).alias("start_time"),
        F.max(end).alias("end_time"),
        F.sum(reading_count).alias("readings"),
        F.max(congestion).alias("peak_congestion"),
    ]
