"""Streaming jobs for the traffic feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    try_divide,
    unix_micros,
    unix_seconds,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import DataStreamWriter

from sirenway.defaults import HEAVY_CONGESTION
from sirenway.functions.numeric import is_above, is_at_least
from sirenway.functions.temporal import HOUR_SEC, clock_hour, event_date, slot_start
from sirenway.operators.filters import (
    filter_valid_key_readings,
    moving_readings,
    filter_missing_key_readings,
    replace_nan_with_null,
)
from sirenway.operators.lookup import prefilter_by_keys
from sirenway.operators.sessions import aggregate_slot_spans, assign_session_ids
from sirenway.operators.sums import sum_by_keys
from sirenway.operators.traffic import sortable_reading
from sirenway.storage.scratch import Scratch
from sirenway.storage.table import MergeSpec
from sirenway.streaming.batches import MicroBatch, for_each_batch, read_nearby_history

_TIME_COLUMN = "measurement_tstamp"
_DEDUP_KEYS = ("xd_id", _TIME_COLUMN, "speed", "congestion")


def ingest_traffic(traffic: DataFrame, output: str) -> DataStreamWriter:
    """Write deduplicated rows to `readings`, rows with missing keys to `quarantine`, and counts to `arrivals`.

    Rows with the same segment, event time, speed and congestion are duplicates, regardless of arrival time.
    """

    def process_batch(batch: MicroBatch) -> None:
        readings = batch.history("readings")
        incoming = filter_valid_key_readings(batch.rows)
        stored = read_nearby_history(
            readings, _to_stored_schema(incoming), incoming, _TIME_COLUMN
        )
        batch.append(readings, _deduplicate_readings(incoming, stored))
        batch.append(
            batch.table("quarantine", split_by=None),
            filter_missing_key_readings(batch.rows),
        )
        batch.append(
            batch.table("arrivals", split_by=None), incoming.groupBy("date").count()
        )

    return for_each_batch(
        replace_nan_with_null(traffic, "speed").withColumn(
            "date", event_date(_TIME_COLUMN)
        ),
        output,
        process_batch,
    )


def _deduplicate_readings(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the earliest arrival of each incoming reading that is not already stored.

    A single aggregation deduplicates both within the batch and against stored rows. Stored rows are prefiltered
    to roughly those being redelivered, so a small batch does not shuffle all the history for the hours it covers.
    """
    stored_hours = broadcast(stored.select("clock_hour").distinct())
    late_readings = _to_stored_schema(incoming).join(
        stored_hours, "clock_hour", "left_semi"
    )
    stored_keys = prefilter_by_keys(stored, late_readings, _DEDUP_KEYS).select(
        *_DEDUP_KEYS, lit(True).alias("known")
    )
    readings = (
        incoming.select(*_DEDUP_KEYS, "received_at")
        .unionByName(stored_keys, allowMissingColumns=True)
        .groupBy(*_DEDUP_KEYS)
        .agg(F.min("received_at").alias("received_at"), F.max("known").alias("known"))
    )
    return _to_stored_schema(readings.filter(isnull("known")))


def _to_stored_schema(readings: DataFrame) -> DataFrame:
    date_col = event_date(_TIME_COLUMN).alias("date")
    hour_col = clock_hour(_TIME_COLUMN).alias("clock_hour")
    return readings.select(*_DEDUP_KEYS, date_col, "received_at", hour_col)


def ingest_report(
    readings: DataFrame, quarantine: DataFrame, arrivals: DataFrame
) -> DataFrame:
    """Count stored, duplicate and rejected rows per date from the tables written by `ingest_traffic`."""
    combined = (
        readings.select("date", lit(1).alias("stored"))
        .unionByName(
            quarantine.select("date", lit(1).alias("rejected")),
            allowMissingColumns=True,
        )
        .unionByName(arrivals, allowMissingColumns=True)
    )
    return combined.groupBy("date").agg(
        count("stored").alias("stored_rows"),
        (zeroifnull(F.sum("count")) - count("stored")).alias("repeat_rows"),
        count("rejected").alias("rejected_rows"),
    )


def track_hourly_congestion(traffic: DataFrame, output: str) -> DataStreamWriter:
    """Maintain running sums per segment and hour in `hourly_sums`; `hourly_congestion` converts them to averages."""
    keys = ["xd_id", "hour_start", "date"]
    moving_speed = when(is_above("speed", 0), col("speed"))

    def process_batch(batch: MicroBatch) -> None:
        merge_spec = MergeSpec(
            keys, summed=[name for name in batch.rows.columns if name not in keys]
        )
        batch.append(
            batch.table("hourly_sums", merge=merge_spec), sum_by_keys(batch.rows, keys)
        )

    metrics = filter_valid_key_readings(traffic).select(
        "xd_id",
        slot_start(clock_hour(_TIME_COLUMN), HOUR_SEC).alias("hour_start"),
        event_date(_TIME_COLUMN).alias("date"),
        lit(1).cast("long").alias("readings"),
        isnotnull("congestion").cast("long").alias("congestion_readings"),
        col("congestion").alias("congestion_sum"),
        moving_speed.isNotNull().cast("long").alias("moving_readings"),
        moving_speed.alias("moving_speed_sum"),
    )
    return for_each_batch(metrics, output, process_batch, reads_once=True)


def hourly_congestion(hourly_sums: DataFrame) -> DataFrame:
    return hourly_sums.select(
        "xd_id",
        "hour_start",
        "readings",
        try_divide("congestion_sum", "congestion_readings").alias("avg_congestion"),
        try_divide("moving_speed_sum", "moving_readings").alias("avg_moving_speed"),
    )


def track_segment_state(traffic: DataFrame, output: str) -> DataStreamWriter:
    """Maintain each segment's moving-traffic reading count and latest such reading in `segments`.

    Readings are ordered by event time, so late data cannot overwrite newer state; ties go to the latest
    arrival. The state is only one row per segment, so this job uses Spark's built-in state store.
    """
    latest_first = sortable_reading(
        -unix_micros(_TIME_COLUMN), -unix_micros("received_at")
    )
    states = (
        moving_readings(traffic)
        .groupBy("xd_id")
        .agg(count("*").alias("readings"), F.min(latest_first).alias("latest"))
        .select(
            "xd_id",
            "readings",
            f"latest.{_TIME_COLUMN}",
            "latest.speed",
            "latest.congestion",
        )
    )

    def process_batch(batch: MicroBatch) -> None:
        batch.append(
            batch.table(
                "segments",
                split_by=None,
                merge=MergeSpec(["xd_id"], order=["readings"]),
            ),
            batch.rows,
        )

    return for_each_batch(states, output, process_batch, reads_once=True).outputMode(
        "update"
    )


def track_congestion_sessions(
    traffic: DataFrame, output: str, level: float = HEAVY_CONGESTION, gap_sec: int = 900
) -> DataStreamWriter:
    """Maintain heavy-congestion sessions per segment in `sessions`, merging them when a late reading fills the gap.

    Sessions are partitioned by end date, and the table metadata records each partition's time range. A batch
    reads and rewrites only the partitions it adds to or whose time range is within `gap_sec` of its readings.
    """

    def process_batch(batch: MicroBatch) -> None:
        sessions = batch.table("sessions")
        peak = F.max("congestion").alias("peak_congestion")
        extents = sessions.progress.get("extents", {})
        spans = aggregate_slot_spans(
            batch.rows,
            ["xd_id"],
            _TIME_COLUMN,
            gap_sec,
            count("*").alias("readings"),
            peak,
        ).drop("slot")
        affected_dates = _find_affected_dates(extents, _extents_by_date(spans), gap_sec)
        with Scratch() as scratch:
            stored = sessions.read(affected_dates, like=spans).drop("date")
            merged = scratch.materialize(
                _merge_sessions(stored.unionByName(spans), gap_sec)
            )
            extents = {
                day: extents[day] for day in extents.keys() - affected_dates
            } | _extents_by_date(merged)
            batch.replace_splits(
                sessions,
                merged.withColumn("date", event_date("end_time")),
                affected_dates,
                extents=extents,
            )

    congested_readings = filter_valid_key_readings(
        traffic.filter(is_at_least("congestion", level))
    )
    return for_each_batch(
        congested_readings.select("xd_id", _TIME_COLUMN, "congestion"),
        output,
        process_batch,
    )


def _merge_sessions(spans: DataFrame, gap_sec: int) -> DataFrame:
    return (
        assign_session_ids(spans, ["xd_id"], gap_sec)
        .groupBy("xd_id", "session")
        .agg(
            F.min("start_time").alias("start_time"),
            F.max("end_time").alias("end_time"),
            F.sum("readings").alias("readings"),
            F.max("peak_congestion").alias("peak_congestion"),
        )
        .drop("session")
    )


def _extents_by_date(spans: DataFrame) -> dict[str, tuple[int, int]]:
    """Group spans by end date and return each date's earliest start and latest end, in epoch seconds."""
    extents = spans.groupBy(event_date("end_time")).agg(
        unix_seconds(F.min("start_time")), unix_seconds(F.max("end_time"))
    )
    return {
        str(day): (min_start, max_end) for day, min_start, max_end in extents.collect()
    }


def _find_affected_dates(
    stored: dict[str, tuple[int, int]],
    incoming: dict[str, tuple[int, int]],
    gap_sec: int,
) -> set[str]:
    return {
        day
        for day, (min_start, max_end) in stored.items()
        if day in incoming
        or any(
            min_start - gap_sec <= end and start <= max_end + gap_sec
            for start, end in incoming.values()
        )
    }
