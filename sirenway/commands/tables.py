"""Commands that load, update and maintain stored tables."""

from collections.abc import Sequence
from datetime import date, datetime
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from sirenway.plans.ingest import averages as ingest_averages
from sirenway.plans.ingest import incidents as ingest_incidents
from sirenway.plans.ingest import roads as ingest_roads
from sirenway.plans.ingest import traffic as ingest_traffic
from sirenway.plans.matching import conditions
from sirenway.sources.parquet import scan_parquet, scan_prefix
from sirenway.sources.schemas import INCIDENTS, ROAD_FILES, ROADS, TRAFFIC, WEATHER
from sirenway.storage.table import StoredTable
from sirenway.streaming import matching as live_matching
from sirenway.streaming import responses as live_responses
from sirenway.streaming import traffic as live_traffic
from sirenway.streaming.batches import run_available_now, read_stream


def load_incidents(
    spark: SparkSession, incidents: str, table: str, quarantine: str
) -> None:
    """Validate the incident file, write valid rows partitioned by date and quarantine the rest."""
    ingest_incidents.load_incidents(
        scan_parquet(spark, incidents, INCIDENTS), table, quarantine
    )


def load_traffic(
    spark: SparkSession, traffic: str, table: str, dates: Sequence[date] | None = None
) -> None:
    """Load the traffic files under a prefix, overwriting only the date partitions being loaded."""
    ingest_traffic.load_traffic(
        scan_prefix(spark, traffic, TRAFFIC), table, dates or ()
    )


def merge_traffic(
    spark: SparkSession, delivery: str, delivery_id: int, table: str, quarantine: str
) -> None:
    """Upsert a delivery of new, late-arriving and corrected readings into the current readings table."""
    readings = scan_parquet(spark, delivery, TRAFFIC.requiring("received_at"))
    ingest_traffic.merge_corrections(readings, delivery_id, table, quarantine)


def merge_roads(
    spark: SparkSession,
    road_files: str,
    table: str,
    quarantine: str,
    base_map: str | None = None,
    buckets: int = ingest_roads.DEFAULT_BUCKETS,
) -> None:
    """Merge map vendor deliveries into the road table, seeding a new table from `base-map` with `buckets` buckets."""
    if base_map and not StoredTable(spark, table).exists:
        ingest_roads.store_base_map(
            scan_parquet(spark, base_map, ROADS), table, buckets
        )
    ingest_roads.merge_road_files(
        scan_parquet(spark, road_files, ROAD_FILES), table, quarantine
    )


def refresh_averages(
    spark: SparkSession,
    incidents: str,
    weather: str,
    table: str,
    received_before: datetime | None = None,
) -> None:
    """Incrementally refresh the stored averages per segment and weather label with newly received rows."""
    calls = scan_parquet(spark, incidents, INCIDENTS.requiring("received_at"))
    weather_reports = scan_parquet(spark, weather, WEATHER.requiring("received_at"))
    ingest_averages.refresh_weather_averages(
        calls, weather_reports, table, received_before
    )


def backfill_conditions(
    spark: SparkSession,
    incidents: str,
    weather: str,
    traffic: str,
    roads: str,
    table: str,
    first: date = date.min,
    last: date = date.max,
    dates_per_step: int = conditions.DATES_PER_STEP,
) -> None:
    """Backfill calls enriched with road, weather and traffic data. Completed dates are skipped on restart."""
    sources = zip(
        (incidents, weather, traffic, roads), (INCIDENTS, WEATHER, TRAFFIC, ROADS)
    )
    inputs = [scan_parquet(spark, path, schema) for path, schema in sources]
    conditions.backfill_conditions(*inputs, table, first, last, dates_per_step)


def stream(
    spark: SparkSession,
    job: Literal[
        "traffic-ingest",
        "hourly-congestion",
        "segment-state",
        "congestion-sessions",
        "daily-response",
        "slow-response-alerts",
        "incident-weather",
        "incident-traffic",
    ],
    output: str,
    incidents: str | None = None,
    weather: str | None = None,
    traffic: str | None = None,
    roads: str | None = None,
    every_sec: int | None = None,
) -> None:
    """Run a streaming job on file sources: process available data and stop, or run indefinitely with `every-sec`."""
    build_writer, stream_schemas, static_schemas = {
        "traffic-ingest": (live_traffic.ingest_traffic, [TRAFFIC], []),
        "hourly-congestion": (live_traffic.track_hourly_congestion, [TRAFFIC], []),
        "segment-state": (live_traffic.track_segment_state, [TRAFFIC], []),
        "congestion-sessions": (live_traffic.track_congestion_sessions, [TRAFFIC], []),
        "daily-response": (
            live_responses.track_daily_response,
            [INCIDENTS],
            [WEATHER, ROADS],
        ),
        "slow-response-alerts": (
            live_responses.track_slow_response_alerts,
            [INCIDENTS],
            [ROADS],
        ),
        "incident-weather": (live_matching.match_weather, [INCIDENTS, WEATHER], []),
        "incident-traffic": (live_matching.match_traffic, [INCIDENTS, TRAFFIC], []),
    }[job]
    paths = {
        "incidents": incidents,
        "weather": weather,
        "traffic": traffic,
        "roads": roads,
    }
    if missing := [
        schema.name
        for schema in stream_schemas + static_schemas
        if not paths[schema.name]
    ]:
        raise ValueError(f"{job} needs the location of {' and '.join(missing)}")
    writer: DataStreamWriter = build_writer(
        *[read_stream(spark, paths[schema.name], schema) for schema in stream_schemas],
        *[scan_parquet(spark, paths[schema.name], schema) for schema in static_schemas],
        output,
    )
    if every_sec is None:
        run_available_now(writer)
    else:
        writer.trigger(processingTime=f"{every_sec} seconds").start().awaitTermination()


def show(spark: SparkSession, table: str) -> DataFrame:
    """Read the current snapshot of a stored table."""
    return StoredTable(spark, table).read()


def compact(spark: SparkSession, table: str) -> str:
    """Compact a stored table's fragmented partitions and list the directories it no longer references."""
    stored_table = StoredTable(spark, table)
    stored_table.compact()
    return "\n".join(stored_table.unused_folders())
