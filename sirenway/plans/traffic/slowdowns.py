"""Detect readings that are abnormally slow for their segment and hour."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, stack, unix_micros

from sirenway.functions.temporal import MICROS_PER_SEC, event_hour, time_slot
from sirenway.operators.filters import moving_readings
from sirenway.operators.lookup import lookup_join, filter_not_null
from sirenway.operators.percentiles import with_percentiles
from sirenway.operators.sessions import aggregate_slot_spans

_TIME_COLUMN = "measurement_tstamp"


def unusual_slowdowns(
    traffic: DataFrame,
    incidents: DataFrame,
    threshold_ratio: float = 0.5,
    min_readings: int = 10,
    lookback_sec: int = 1800,
) -> DataFrame:
    """Return readings below `threshold_ratio` times their segment's median speed for that UTC hour of the day.

    Readings are deduplicated by segment and timestamp, keeping the lowest speed. `after_incident` flags whether
    the segment had an incident in the `lookback_sec` up to and including the reading.
    """
    slow_readings = (
        _with_median_speed(traffic)
        .filter(
            (col("size") >= min_readings)
            & (col("speed") < threshold_ratio * col("usual_speed"))
        )
        .select("xd_id", _TIME_COLUMN, "speed", "usual_speed")
    )
    return _with_recent_call(slow_readings, incidents, lookback_sec)


def _with_median_speed(traffic: DataFrame) -> DataFrame:
    """Deduplicate readings and add the median speed and reading count for their segment and hour."""
    deduplicated = (
        moving_readings(traffic)
        .groupBy("xd_id", _TIME_COLUMN)
        .agg(F.min("speed").alias("speed"))
    )
    readings = deduplicated.withColumn("hour", event_hour(_TIME_COLUMN))
    return with_percentiles(readings, ["xd_id", "hour"], "speed", {"usual_speed": 0.5})


def _with_recent_call(
    readings: DataFrame, incidents: DataFrame, lookback_sec: int
) -> DataFrame:
    """Add the `after_incident` flag.

    Slots are as long as the lookback window, so it is enough to check the first incident in the reading's slot
    and the last incident in the previous slot.
    """
    incident_spans = aggregate_slot_spans(
        filter_not_null(incidents, "xdsegid", "time_utc"),
        ["xdsegid"],
        "time_utc",
        lookback_sec,
    )
    slot, null = col("slot"), lit(None)
    stacked_slots = stack(lit(2), slot, "start_time", null, slot + 1, null, "end_time")
    incident_lookup = (
        incident_spans.select(
            col("xdsegid").alias("xd_id"),
            stacked_slots.alias("slot", "first_here", "last_before"),
        )
        .groupBy("xd_id", "slot")
        .agg(
            F.max("first_here").alias("first_here"),
            F.max("last_before").alias("last_before"),
        )
    )
    with_slot = readings.withColumn("slot", time_slot(_TIME_COLUMN, lookback_sec))
    with_incidents = lookup_join(with_slot, incident_lookup, ["xd_id", "slot"], "left")
    is_within_lookback = (
        unix_micros(_TIME_COLUMN) - unix_micros("last_before")
        <= lookback_sec * MICROS_PER_SEC
    )
    after_incident = (
        (col("first_here") <= col(_TIME_COLUMN)) | is_within_lookback
    ).eqNullSafe(True)
    return with_incidents.select(
        *readings.columns, after_incident.alias("after_incident")
    )
