"""Enrich incidents with road attributes and the latest preceding weather and traffic observations."""

from collections.abc import Sequence
from datetime import date
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull

from sirenway.defaults import STATIONS
from sirenway.functions.numeric import nan_to_null
from sirenway.functions.temporal import event_date
from sirenway.operators.filters import filter_date_range, prune_date_partitions
from sirenway.operators.roads import with_road_columns
from sirenway.operators.traffic import join_latest_reading
from sirenway.operators.weather import join_latest_report
from sirenway.storage.table import StoredTable

MAX_REPORT_AGE_SEC = 7200
MAX_READING_AGE_SEC = 900
DATES_PER_STEP = 31


def incident_conditions(
    incidents: DataFrame,
    weather: DataFrame,
    traffic: DataFrame,
    roads: DataFrame,
    stations: Sequence[str] = STATIONS,
) -> DataFrame:
    """Return one row per incident with conditions as of the incident time. Stale observations yield nulls."""
    with_traffic = join_latest_reading(incidents, traffic, MAX_READING_AGE_SEC)
    with_weather = join_latest_report(
        with_traffic, weather, stations, MAX_REPORT_AGE_SEC
    )
    return with_road_columns(with_weather, roads, "county", "frc").select(
        "incident_id",
        event_date("time_utc").alias("date"),
        nan_to_null("response_time_sec").alias("response_time_sec"),
        "county",
        "frc",
        "weather_time",
        "description",
        col("measurement_tstamp").alias("reading_time"),
        "speed",
        "congestion",
    )


def backfill_conditions(
    incidents: DataFrame,
    weather: DataFrame,
    traffic: DataFrame,
    roads: DataFrame,
    path: str,
    first: date = date.min,
    last: date = date.max,
    dates_per_step: int = DATES_PER_STEP,
    stations: Sequence[str] = STATIONS,
) -> StoredTable:
    """Backfill a date-partitioned conditions table from `first` to `last`, including incidents with no timestamp.

    Dates are committed in batches, each reading only its own date range. Existing partitions are skipped,
    so a restarted job resumes where it stopped.
    """
    table = StoredTable(incidents.sparkSession, path, split_by="date")
    incident_date = event_date("time_utc")
    incidents = prune_date_partitions(incidents, first, last)
    source_dates = table.splits_of(incidents.select(incident_date.alias("date")))
    existing_partitions = set(table.splits)
    pending_dates = sorted(
        d
        for d in source_dates
        if d is not None and first <= d <= last and str(d) not in existing_partitions
    )
    null_partition_pending = None in source_dates and None not in existing_partitions

    batches = list(batched(pending_dates, dates_per_step))
    if not batches and (null_partition_pending or not table.exists):
        batches = [()]
    for batch_index, dates in enumerate(batches):
        batch_incidents = _filter_to_date_span(incidents, "time_utc", dates).filter(
            incident_date.isin(*dates)
        )
        if null_partition_pending and batch_index == 0:
            batch_incidents = batch_incidents.union(
                incidents.filter(isnull("time_utc"))
            )
        reports = _filter_to_date_span(
            weather, "timestamp_utc", dates, MAX_REPORT_AGE_SEC
        )
        readings = _filter_to_date_span(
            traffic, "measurement_tstamp", dates, MAX_READING_AGE_SEC
        )
        table.replace_splits(
            incident_conditions(batch_incidents, reports, readings, roads, stations)
        )
    return table


def _filter_to_date_span(
    df: DataFrame, time_col: str, dates: Sequence[date], lookback_sec: int = 0
) -> DataFrame:
    return (
        filter_date_range(df, time_col, dates[0], dates[-1], lookback_sec)
        if dates
        else df.limit(0)
    )
