"""Concurrent call counts and duplicate call detection."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    rint,
    stack,
    struct,
    unix_micros,
    when,
    zeroifnull,
)

from sirenway.functions.numeric import clamp, is_above
from sirenway.functions.temporal import MICROS_PER_SEC, time_slot
from sirenway.operators.lookup import lookup_join, filter_not_null
from sirenway.operators.roads import with_road_columns
from sirenway.operators.sessions import aggregate_slot_spans, assign_session_ids
from sirenway.operators.timeline import aggregate_until, total

# Exceeds the gap between any two timestamps, but can be added to one without overflow.
_UNBOUNDED_WAIT_SEC = 1e12


def concurrent_call_load(incidents: DataFrame, roads: DataFrame) -> DataFrame:
    """For each call with a timestamp and county, count the other calls open in that county at that instant.

    Uses a running total per county: +1 when a call is made and -1 when responders arrive.
    """
    calls = filter_not_null(
        with_road_columns(incidents, roads, "county"), "time_utc", "county"
    )
    calls = calls.withColumn("tick", unix_micros("time_utc"))
    has_wait = is_above("response_time_sec", 0)
    wait_micros = rint(
        clamp("response_time_sec", 1 / MICROS_PER_SEC, _UNBOUNDED_WAIT_SEC)
        * MICROS_PER_SEC
    ).cast("long")
    open_close_events = stack(
        lit(2), col("tick"), lit(1), col("tick") + wait_micros, lit(-1)
    )
    deltas = calls.filter(has_wait).select(
        "county", open_close_events.alias("tick", "change")
    )

    with_load = aggregate_until(
        calls, deltas, "county", 60 * MICROS_PER_SEC, {"waiting": total("change")}
    )
    other_open_calls = zeroifnull("waiting") - when(has_wait, 1).otherwise(0)
    return with_load.select(
        "incident_id", "county", "time_utc", other_open_calls.alias("open_calls")
    )


def duplicate_calls(incidents: DataFrame, gap_sec: int = 120) -> DataFrame:
    """Flag likely duplicate calls by adding `first_incident_id`, `group_size` and `is_repeat`.

    Calls are sessionized per segment: a call joins the previous call's session if it came at most `gap_sec`
    later. A call with a null segment or timestamp forms its own group.
    """
    spans = aggregate_slot_spans(
        filter_not_null(incidents, "xdsegid", "time_utc"),
        ["xdsegid"],
        "time_utc",
        gap_sec,
        count("*").alias("calls"),
        F.min(struct("time_utc", "incident_id")).alias("first_call"),
    )
    session_window = Window.partitionBy("xdsegid", "session")
    session_stats = assign_session_ids(spans, ["xdsegid"], gap_sec).select(
        "xdsegid",
        col("slot").alias("_slot"),
        F.min("first_call").over(session_window)["incident_id"].alias("_first"),
        F.sum("calls").over(session_window).alias("_size"),
    )
    with_slot = incidents.withColumn("_slot", time_slot("time_utc", gap_sec))
    first_incident_id = coalesce("_first", "incident_id")
    return lookup_join(with_slot, session_stats, ["xdsegid", "_slot"], "left").select(
        *incidents.columns,
        first_incident_id.alias("first_incident_id"),
        coalesce("_size", lit(1)).alias("group_size"),
        (first_incident_id != col("incident_id")).alias("is_repeat"),
    )
