"""Reporting commands that return results without persisting them."""

from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from sirenway import catalog
from sirenway.operators import traffic as traffic_joins
from sirenway.operators.filters import with_date_hour, replace_nan_with_null
from sirenway.sources.parquet import scan_parquet
from sirenway.sources.schemas import INCIDENTS, TRAFFIC


def query(spark: SparkSession, name: str, data: str) -> DataFrame:
    """Run a built-in query on a directory of input tables; use `list` to see the available queries."""
    queries = catalog.load_all_queries()
    if name not in queries:
        raise ValueError(f"There is no query named '{name}'")
    return queries[name](spark, data)


def match_traffic(
    spark: SparkSession,
    incidents: str,
    traffic: str,
    how: Literal[
        "hourly", "first-in-hour", "nearest", "band", "range", "range-summary"
    ] = "hourly",
    before_sec: int = 900,
    after_sec: int = 300,
) -> DataFrame:
    """Join incidents to moving-traffic readings by segment. 'nearest' uses `after-sec` as a symmetric tolerance."""
    calls = scan_parquet(spark, incidents, INCIDENTS.not_requiring("incident_id"))
    calls = with_date_hour(
        replace_nan_with_null(calls, "response_time_sec"), "time_utc"
    )
    readings = scan_parquet(spark, traffic, TRAFFIC)
    join_fn, *bounds = {
        "hourly": [traffic_joins.join_traffic_hourly],
        "first-in-hour": [traffic_joins.join_traffic_first_in_hour],
        "nearest": [traffic_joins.join_traffic_nearest, after_sec],
        "band": [traffic_joins.join_traffic_band, before_sec, after_sec],
        "range": [traffic_joins.join_traffic_range, after_sec],
        "range-summary": [traffic_joins.summarise_traffic_history, after_sec],
    }[how]
    return join_fn(calls, readings, *bounds)
