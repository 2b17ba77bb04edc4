"""Sessionization of events by inactivity gap."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, unix_micros

from sirenway.functions.temporal import MICROS_PER_SEC, time_slot


def aggregate_slot_spans(
    df: DataFrame, keys: Sequence[str], time_col: str, gap_sec: int, *aggs: Column
) -> DataFrame:
    """Return one span per key and `slot` of `gap_sec`, with `start_time`, `end_time` and the given aggregates.

    Events in the same slot are less than a gap apart, so they belong to the same session. Pre-aggregating them
    bounds a key's row count by the number of time slots, regardless of its event count.
    """
    return df.groupBy(*keys, time_slot(time_col, gap_sec).alias("slot")).agg(
        F.min(time_col).alias("start_time"), F.max(time_col).alias("end_time"), *aggs
    )


def assign_session_ids(
    spans: DataFrame, keys: Sequence[str], gap_sec: int
) -> DataFrame:
    """Add a per-key `session` ID, shared by spans that overlap or are at most `gap_sec` apart.

    Each key is sorted in a single task, so pass `aggregate_slot_spans` output or existing sessions, not raw events.
    """
    window = Window.partitionBy(*keys).orderBy("start_time", "end_time")
    latest_end = F.max("end_time").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = (
        unix_micros("start_time") - unix_micros(latest_end) > gap_sec * MICROS_PER_SEC
    )
    return spans.withColumn("session", is_new_session).withColumn(
        "session", count_if("session").over(window)
    )
