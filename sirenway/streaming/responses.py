"""Streaming jobs for response-time averages and alerts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, window
from pyspark.sql.streaming import DataStreamWriter

from sirenway.defaults import COUNTY, STATIONS, TARGET_RESPONSE_SEC
from sirenway.functions.numeric import is_number
from sirenway.functions.temporal import event_date
from sirenway.operators.filters import filter_county
from sirenway.operators.lookup import filter_not_null
from sirenway.operators.roads import with_road_columns
from sirenway.operators.sums import sum_by_keys
from sirenway.operators.weather import (
    PAIR_SUMS,
    weighted_response_sums,
    weight_by_reports,
)
from sirenway.storage.table import MergeSpec
from sirenway.streaming.batches import MicroBatch, for_each_batch


def track_daily_response(
    incidents: DataFrame,
    weather: DataFrame,
    roads: DataFrame,
    output: str,
    stations: Sequence[str] = STATIONS,
    county: str = COUNTY,
) -> DataStreamWriter:
    """Maintain running sums in `daily_sums` for the date map's averages. `weather` and `roads` are static."""
    merge_spec = MergeSpec(["xdsegid", "date"], summed=PAIR_SUMS)

    def process_batch(batch: MicroBatch) -> None:
        county_incidents = filter_county(
            with_road_columns(batch.rows, roads, "county"), county
        )
        sums = (
            weight_by_reports(county_incidents, weather, stations)
            .groupBy(*merge_spec.keys)
            .agg(*weighted_response_sums())
        )
        batch.append(batch.table("daily_sums", merge=merge_spec), sums)

    valid_incidents = filter_not_null(incidents, "xdsegid", "time_utc")
    responses = valid_incidents.select(
        "xdsegid", "time_utc", "response_time_sec", event_date("time_utc").alias("date")
    )
    return for_each_batch(responses, output, process_batch, reads_once=True)


def track_slow_response_alerts(
    incidents: DataFrame,
    roads: DataFrame,
    output: str,
    window_hours: int = 3,
    min_incidents: int = 3,
    target_sec: float = TARGET_RESPONSE_SEC,
) -> DataStreamWriter:
    """Maintain a row in `alerts` for each county and window whose mean response time exceeds the target.

    Windows slide by one hour. Alerts are recomputed from `window_sums` for every date in a batch, which also
    retracts alerts that later incidents invalidate.
    """
    keys = ["county", "window_start", "window_end", "date"]

    def process_batch(batch: MicroBatch) -> None:
        window_sums = batch.table("window_sums")
        county_incidents = filter_not_null(
            with_road_columns(batch.rows, roads, "county"), "county"
        )
        sums = county_incidents.groupBy(*keys).agg(
            count("*").alias("incidents"), F.sum("response_time_sec").alias("total_sec")
        )
        batch.upsert(window_sums, sums, lambda df: sum_by_keys(df, keys))

        affected_dates = window_sums.splits_of(batch.rows)
        alerts = (
            window_sums.read(affected_dates)
            .select(
                *keys,
                "incidents",
                (col("total_sec") / col("incidents")).alias("avg_response_time_sec"),
            )
            .filter(
                (col("incidents") >= min_incidents)
                & (col("avg_response_time_sec") > target_sec)
            )
        )
        batch.replace_splits(batch.table("alerts"), alerts, affected_dates)

    windowed = (
        filter_not_null(incidents, "xdsegid", "time_utc")
        .filter(is_number("response_time_sec"))
        .select(
            "xdsegid",
            "response_time_sec",
            window("time_utc", f"{window_hours} hours", "1 hour"),
        )
        .select(
            "xdsegid",
            "response_time_sec",
            col("window.start").alias("window_start"),
            col("window.end").alias("window_end"),
            event_date("window.start").alias("date"),
        )
    )
    return for_each_batch(windowed, output, process_batch)
