"""Joins between incidents and moving-traffic readings on the same segment.

`dt` is always the reading time minus the incident time, each first floored to a whole second. Results keep all
incident columns and add the reading's `measurement_tstamp`, `speed`, `congestion` and any extra columns.
Names that collide with an incident column, such as `received_at`, are prefixed with `traffic_`.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    isnull,
    least,
    lit,
    sequence,
    struct,
    unix_micros,
    unix_seconds,
    when,
)

from sirenway.functions.numeric import floor_div
from sirenway.functions.temporal import (
    DAY_SEC,
    HOUR_SEC,
    MICROS_PER_SEC,
    clock_hour,
    seconds_between,
    time_slot,
)
from sirenway.operators.filters import moving_readings, rename_segment_key
from sirenway.operators.lookup import lookup_join
from sirenway.operators.timeline import (
    highest,
    join_asof,
    min_aggregate,
    aggregate_around,
    aggregate_until,
    total,
)

READING_COLUMNS = ("measurement_tstamp", "speed", "congestion")
PAIR_COLUMNS = (
    "incident_id",
    "xdsegid",
    "measurement_tstamp",
    "dt",
    "speed",
    "congestion",
)


def select_segment_readings(
    traffic: DataFrame, further: Mapping[str, Column] | None = None
) -> DataFrame:
    """Select moving-traffic readings with the join key `xdsegid` and any extra columns in `further`."""
    extra_cols = [column.alias(name) for name, column in (further or {}).items()]
    return rename_segment_key(
        moving_readings(traffic).select("xd_id", *READING_COLUMNS, *extra_cols)
    )


def sortable_reading(*sort_keys: Column, further: Iterable[str] = ()) -> Column:
    """Pack a reading into a struct that sorts by `sort_keys`, timestamp, then speed and congestion (nulls last)."""
    return struct(
        *[column.alias(f"preference_{i}") for i, column in enumerate(sort_keys)],
        col("measurement_tstamp"),
        isnull("speed").alias("no_speed"),
        col("speed"),
        isnull("congestion").alias("no_congestion"),
        col("congestion"),
        *[f"`{name}`" for name in further],
    )


def to_timeline_inputs(
    incidents: DataFrame,
    traffic: DataFrame,
    further: Mapping[str, Column] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Convert incidents and readings to timeline anchors and events, with `tick` in epoch seconds."""
    return (
        incidents.withColumn("tick", unix_seconds("time_utc")),
        select_segment_readings(traffic, further).withColumn(
            "tick", unix_seconds("measurement_tstamp")
        ),
    )


def join_traffic_hourly(incidents: DataFrame, traffic: DataFrame) -> DataFrame:
    """Join each incident to every reading in the same clock hour."""
    readings = _readings_with_extra_columns(incidents, traffic).withColumn(
        "_hour", clock_hour("measurement_tstamp")
    )
    return (
        incidents.withColumn("_hour", clock_hour("time_utc"))
        .join(readings, ["xdsegid", "_hour"])
        .drop("_hour")
    )


def join_traffic_band(
    incidents: DataFrame,
    traffic: DataFrame,
    before_sec: int = 900,
    after_sec: int = 300,
) -> DataFrame:
    """Join each incident to every reading with `dt` in `[-before_sec, after_sec]`.

    The join key includes a time slot as wide as the band, so an incident matches at most two slots of readings.
    """
    width = before_sec + after_sec + 1
    if width < 1:
        raise ValueError(f"The band from {-before_sec} to {after_sec} seconds is empty")
    incident_sec = unix_seconds("time_utc")
    slots = sequence(
        floor_div(incident_sec - before_sec, width),
        floor_div(incident_sec + after_sec, width),
    )
    readings = _readings_with_extra_columns(incidents, traffic).withColumn(
        "_slot", time_slot("measurement_tstamp", width)
    )
    pairs = incidents.withColumn("_slot", explode(slots)).join(
        readings, ["xdsegid", "_slot"]
    )
    return (
        _with_dt(pairs).filter(col("dt").between(-before_sec, after_sec)).drop("_slot")
    )


def join_traffic_range(
    incidents: DataFrame, traffic: DataFrame, after_sec: int = 300
) -> DataFrame:
    """Join each incident to every reading with `dt <= after_sec`, with no lower bound.

    The result grows with incidents times readings per segment; use `summarise_traffic_history` if aggregates
    are enough. Including the day in the join key spreads a skewed segment across many tasks.
    """
    readings = _readings_with_extra_columns(incidents, traffic).withColumn(
        "_day", time_slot("measurement_tstamp", DAY_SEC)
    )
    incident_days = lookup_join(
        incidents, readings.select("xdsegid", "_day").distinct(), ["xdsegid"]
    )
    past_days = incident_days.filter(
        col("_day") * DAY_SEC <= unix_seconds("time_utc") + after_sec
    )
    return (
        _with_dt(past_days.join(readings, ["xdsegid", "_day"]))
        .filter(col("dt") <= after_sec)
        .drop("_day")
    )


def summarise_traffic_history(
    incidents: DataFrame, traffic: DataFrame, after_sec: int = 300
) -> DataFrame:
    """Compute `readings`, `min_dt`, `max_dt` and `avg_speed` for each incident that `join_traffic_range` matches."""
    anchors, readings = to_timeline_inputs(incidents, traffic)
    aggs = {
        "readings": total(lit(1)),
        "_speeds": total("speed"),
        "_first": min_aggregate("tick"),
        "_last": highest("tick"),
    }
    history = aggregate_until(
        anchors.withColumn("tick", col("tick") + after_sec),
        readings,
        "xdsegid",
        HOUR_SEC,
        aggs,
    )
    incident_sec = unix_seconds("time_utc")
    return history.filter(col("readings").isNotNull()).select(
        *incidents.columns,
        "readings",
        (col("_first") - incident_sec).alias("min_dt"),
        (col("_last") - incident_sec).alias("max_dt"),
        (col("_speeds") / col("readings")).alias("avg_speed"),
    )


def join_traffic_first_in_hour(incidents: DataFrame, traffic: DataFrame) -> DataFrame:
    """Left join each incident to the earliest reading in the same clock hour."""
    keys = ["xdsegid", "_hour"]
    anchors = incidents.withColumn("_hour", clock_hour("time_utc"))
    extra_cols = _extra_columns(incidents, traffic)
    readings = select_segment_readings(traffic, extra_cols).withColumn(
        "_hour", clock_hour("measurement_tstamp")
    )
    candidates = lookup_join(
        readings, anchors.select(*keys).distinct(), keys, "left_semi"
    )
    earliest = candidates.groupBy(*keys).agg(
        F.min(sortable_reading(further=extra_cols)).alias("_reading")
    )
    return _unpack_reading(
        lookup_join(anchors, earliest, keys, "left"),
        incidents,
        col("_reading"),
        extra_cols,
    )


def join_traffic_nearest(
    incidents: DataFrame, traffic: DataFrame, tolerance_sec: int = 300
) -> DataFrame:
    """Left join each incident to the reading with the smallest `abs(dt)`, up to `tolerance_sec`.

    Ties go to the earlier reading.
    """
    if tolerance_sec < 0:
        raise ValueError("The tolerance must not be negative")
    extra_cols = _extra_columns(incidents, traffic)
    matched = aggregate_around(
        *to_timeline_inputs(incidents, traffic, extra_cols),
        key="xdsegid",
        reach=max(tolerance_sec, 1),
        before={
            "_before": min_aggregate(sortable_reading(-col("tick"), further=extra_cols))
        },
        after={
            "_after": min_aggregate(sortable_reading(col("tick"), further=extra_cols))
        },
    )
    lag = seconds_between("_before.measurement_tstamp", "time_utc")
    lead = seconds_between("time_utc", "_after.measurement_tstamp")
    nearest = when(lag <= least(lead, lit(tolerance_sec)), col("_before"))
    return _with_dt(
        _unpack_reading(
            matched,
            incidents,
            nearest.when(lead <= tolerance_sec, col("_after")),
            extra_cols,
        )
    )


def join_latest_reading(
    incidents: DataFrame, traffic: DataFrame, max_age_sec: int = 900
) -> DataFrame:
    """Left join each incident to the latest reading at most `max_age_sec` before it, at microsecond precision.

    The output is used for model features, so only the reading's time, speed and congestion are added.
    """
    anchors = incidents.withColumn("tick", unix_micros("time_utc"))
    readings = select_segment_readings(traffic).withColumn(
        "tick", unix_micros("measurement_tstamp")
    )
    matched = join_asof(
        anchors,
        readings,
        "xdsegid",
        max_age_sec * MICROS_PER_SEC,
        sortable_reading(),
        "_reading",
    )
    return _unpack_reading(matched, incidents, col("_reading"))


def _with_dt(pairs: DataFrame) -> DataFrame:
    return pairs.withColumn("dt", seconds_between("time_utc", "measurement_tstamp"))


def _extra_columns(incidents: DataFrame, traffic: DataFrame) -> dict[str, Column]:
    """Return the extra traffic columns keyed by output name, prefixing name collisions with `traffic_`."""
    reserved_names = {name.lower() for name in (*incidents.columns, "dt", "tick")}
    names = [
        name for name in traffic.columns if name not in ("xd_id", *READING_COLUMNS)
    ]
    return {
        f"traffic_{name}" if name.lower() in reserved_names else name: col(f"`{name}`")
        for name in names
    }


def _readings_with_extra_columns(incidents: DataFrame, traffic: DataFrame) -> DataFrame:
    return select_segment_readings(traffic, _extra_columns(incidents, traffic))


def _unpack_reading(
    matched: DataFrame,
    incidents: DataFrame,
    reading: Column,
    further: Iterable[str] = (),
) -> DataFrame:
    return matched.select(
        *incidents.columns,
        *[reading[name].alias(name) for name in (*READING_COLUMNS, *further)],
    )
