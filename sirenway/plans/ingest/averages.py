"""Incrementally refresh stored response time averages by segment and weather label."""

from collections.abc import Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, every, lit, timestamp_micros, unix_micros

from sirenway.defaults import STATIONS
from sirenway.functions.numeric import hash_bucket
from sirenway.functions.temporal import event_date
from sirenway.operators.filters import filter_dates
from sirenway.operators.weather import (
    PAIR_SUMS,
    join_hourly,
    station_reports,
    weighted_response_sums,
    weight_by_label,
)
from sirenway.storage.scratch import Scratch
from sirenway.storage.table import MergeSpec, StoredTable

_SUMS_MERGE_SPEC = MergeSpec(["xdsegid", "description", "bucket"], summed=PAIR_SUMS)


def refresh_weather_averages(
    incidents: DataFrame,
    weather: DataFrame,
    path: str,
    received_before: datetime | None = None,
    stations: Sequence[str] = STATIONS,
    num_buckets: int = 8,
) -> StoredTable:
    """Process rows received since the last refresh and before `received_before` (default: all new rows).

    The table stores `pairs`, `timed_pairs` and `total_sec` per group. Data and watermark are committed
    atomically, so reruns and restarts are idempotent. Both feeds must be complete up to the new watermark.
    `stations` and `num_buckets` are fixed by the first refresh.

    Only deltas are appended. Previously processed rows are read only for dates with new incidents or reports.
    """
    table = StoredTable(
        incidents.sparkSession, path, split_by="bucket", merge=_SUMS_MERGE_SPEC
    )
    state = {
        "stations": list(stations),
        "buckets": num_buckets,
        "read_until": _to_epoch_micros(datetime.min),
    } | table.progress
    watermark = state["read_until"]
    new_watermark = (
        _to_epoch_micros(received_before)
        if received_before
        else _next_watermark(incidents, weather, watermark)
    )
    if table.exists and new_watermark <= watermark:
        return table

    new_incidents = _filter_received_between(incidents, watermark, new_watermark)
    new_report_dates = _collect_event_dates(
        station_reports(
            _filter_received_between(weather, watermark, new_watermark),
            state["stations"],
        ),
        "timestamp_utc",
    )
    affected_weather = filter_dates(
        _filter_received_between(weather, None, new_watermark),
        "timestamp_utc",
        new_report_dates | _collect_event_dates(new_incidents),
    )
    with Scratch() as scratch:
        reports = scratch.materialize(
            station_reports(affected_weather, state["stations"])
        )
        existing_incidents = filter_dates(
            _filter_received_between(incidents, None, watermark),
            "time_utc",
            new_report_dates,
        )
        changes = join_hourly(
            existing_incidents, _weight_deltas(reports, watermark)
        ).unionByName(
            weight_by_label(new_incidents, reports, state["stations"]).drop(
                "first_label"
            )
        )
        deltas = changes.withColumn(
            "bucket", hash_bucket("xdsegid", state["buckets"])
        ).groupBy(*_SUMS_MERGE_SPEC.keys)
        table.append(
            deltas.agg(*weighted_response_sums()),
            **state | {"read_until": new_watermark}
        )
    return table


def _filter_received_between(df: DataFrame, start: int | None, end: int) -> DataFrame:
    before_end = df.filter(~_is_received_since(end))
    return before_end if start is None else before_end.filter(_is_received_since(start))


def _is_received_since(micros: int) -> Column:
    return col("received_at") >= timestamp_micros(lit(micros))


def _collect_event_dates(df: DataFrame, time_col: str = "time_utc") -> set[date]:
    return {row[0] for row in df.select(event_date(time_col)).distinct().collect()} - {
        None
    }


def _weight_deltas(reports: DataFrame, watermark: int) -> DataFrame:
    """Return the `pairs` delta that new reports apply to existing incidents, by `clock_hour` and `description`.

    If an hour had no previous reports, also retract the one null-label pair of each incident in that hour.
    """
    is_new = _is_received_since(watermark)
    added_pairs = (
        reports.filter(is_new)
        .groupBy("clock_hour", "description")
        .agg(count("*").alias("pairs"))
    )
    newly_reported_hours = (
        reports.groupBy("clock_hour").agg(every(is_new).alias("first")).filter("first")
    )
    return added_pairs.unionByName(
        newly_reported_hours.select("clock_hour", lit(-1).alias("pairs")),
        allowMissingColumns=True,
    )


def _next_watermark(incidents: DataFrame, weather: DataFrame, watermark: int) -> int:
    arrivals = (
        incidents.select("received_at")
        .union(weather.select("received_at"))
        .filter(_is_received_since(watermark))
    )
    latest_micros = arrivals.agg(unix_micros(F.max("received_at"))).first()[0]
    return watermark if latest_micros is None else latest_micros + 1


def _to_epoch_micros(timestamp: datetime) -> int:
    """Convert a datetime to epoch microseconds, treating naive values as UTC."""
    aware = timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    return (aware - datetime(1970, 1, 1, tzinfo=UTC)) // timedelta(microseconds=1)
