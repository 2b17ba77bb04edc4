"""Resampling and coverage metrics for the traffic feed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    avg,
    col,
    collect_set,
    count,
    explode,
    greatest,
    lag,
    lead,
    lit,
    sequence,
    size,
    sort_array,
    unix_seconds,
    when,
    zeroifnull,
    zip_with,
)

from sirenway.functions.temporal import clock_hour, slot_start, time_slot
from sirenway.operators.filters import moving_readings, rename_segment_key
from sirenway.operators.lookup import filter_not_null


def resample_traffic(
    traffic: DataFrame, slot_sec: int = 300, max_gap_slots: int = 5
) -> DataFrame:
    """Resample to the mean speed per segment and slot, linearly interpolating gaps of up to `max_gap_slots`.

    Interpolated slots have 0 `readings`. Aggregating first limits the window sort to one row per segment and slot.
    """
    slot_averages = (
        moving_readings(traffic)
        .groupBy("xd_id", time_slot("measurement_tstamp", slot_sec).alias("slot"))
        .agg(avg("speed").alias("speed"), count("*").alias("readings"))
    )
    segment_window = Window.partitionBy("xd_id").orderBy("slot")
    speed = col("speed")
    stride = col("stride")
    step = col("step")
    slots_to_fill = when(stride <= max_gap_slots + 1, stride - 1).otherwise(0)
    interpolated_speed = speed + (col("next_speed") - speed) * step / stride
    return (
        slot_averages.withColumns(
            {
                "stride": lead("slot").over(segment_window) - col("slot"),
                "next_speed": lead(speed).over(segment_window),
            }
        )
        .withColumn("step", explode(sequence(lit(0), slots_to_fill)))
        .select(
            "xd_id",
            slot_start(col("slot") + step, slot_sec).alias("slot_start"),
            when(step == 0, speed).otherwise(interpolated_speed).alias("speed"),
            when(step == 0, col("readings")).otherwise(0).alias("readings"),
        )
    )


def traffic_coverage(traffic: DataFrame, roads: DataFrame) -> DataFrame:
    """Return the row count, distinct timestamps, covered hours and longest gap for each segment in either input.

    Gaps are computed within each hour (at most 3,600 distinct seconds), then between a segment's hours.
    """
    time_column = "measurement_tstamp"
    hourly_stats = (
        rename_segment_key(filter_not_null(traffic, "xd_id"))
        .groupBy("xdsegid", time_column)
        .count()
        .groupBy("xdsegid", clock_hour(time_column).alias("clock_hour"))
        .agg(
            F.sum("count").alias("readings"),
            count(time_column).alias("times"),
            sort_array(collect_set(unix_seconds(time_column))).alias("seconds"),
        )
    )
    gaps = zip_with(
        F.slice("seconds", 2, size("seconds")),
        "seconds",
        lambda later, earlier: later - earlier,
    )
    summary_columns = {
        "inner_gap": array_max(gaps),
        "first": array_min("seconds"),
        "last": array_max("seconds"),
    }
    previous_last_sec = lag("last").over(
        Window.partitionBy("xdsegid").orderBy("clock_hour")
    )
    segment_stats = (
        hourly_stats.withColumns(summary_columns)
        .withColumn("gap", greatest("inner_gap", col("first") - previous_last_sec))
        .groupBy("xdsegid")
        .agg(
            F.sum("readings").alias("readings"),
            F.sum("times").alias("distinct_times"),
            count("clock_hour").alias("covered_hours"),
            when(F.sum("times") > 1, zeroifnull(F.max("gap"))).alias("longest_gap_sec"),
        )
    )
    mapped_segments = roads.select("xdsegid", lit(True).alias("on_map"))
    fill_values = {
        "on_map": False,
        "readings": 0,
        "distinct_times": 0,
        "covered_hours": 0,
    }
    return mapped_segments.join(segment_stats, "xdsegid", "full").fillna(fill_values)
