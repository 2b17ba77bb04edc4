"""Run each streaming job with default settings on replayed archive data, writing to a scratch directory."""

from pyspark.sql import DataFrame, SparkSession

from sirenway.operators.weather import mean_from_sums
from sirenway.sources.parquet import scan_parquet
from sirenway.sources.schemas import INCIDENTS, TRAFFIC, WEATHER, InputSchema
from sirenway.sources.tables import Tables
from sirenway.storage.scratch import create_scratch_folder
from sirenway.storage.table import StoredTable
from sirenway.streaming import matching, responses, traffic
from sirenway.streaming.batches import run_available_now
from sirenway.streaming.replay import replay


def stream_traffic_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the traffic stream and return counts of stored, duplicate and quarantined readings per date."""
    output = create_scratch_folder(spark, "traffic-ingest")
    run_available_now(
        traffic.ingest_traffic(_replay_input(spark, data_dir, TRAFFIC), output)
    )
    return traffic.ingest_report(
        *[
            _read_output_table(spark, output, name)
            for name in ("readings", "quarantine", "arrivals")
        ]
    )


def stream_hourly_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute average congestion and speed per segment and hour."""
    output = create_scratch_folder(spark, "hourly-congestion")
    run_available_now(
        traffic.track_hourly_congestion(_replay_input(spark, data_dir, TRAFFIC), output)
    )
    return traffic.hourly_congestion(_read_output_table(spark, output, "hourly_sums"))


def stream_segment_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's latest moving-traffic reading by event time, even if rows arrive late."""
    output = create_scratch_folder(spark, "segment-state")
    run_available_now(
        traffic.track_segment_state(_replay_input(spark, data_dir, TRAFFIC), output)
    )
    return _read_output_table(spark, output, "segments")


def stream_congestion_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return heavy-congestion sessions per segment, merging sessions when a late reading fills the gap."""
    output = create_scratch_folder(spark, "congestion-sessions")
    run_available_now(
        traffic.track_congestion_sessions(
            _replay_input(spark, data_dir, TRAFFIC), output
        )
    )
    return _read_output_table(spark, output, "sessions").drop("date")


def stream_daily_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute the daily average response time per segment for the date map."""
    tables = Tables(spark, data_dir)
    output = create_scratch_folder(spark, "daily-response")
    incidents = _replay_input(spark, data_dir, INCIDENTS)
    run_available_now(
        responses.track_daily_response(
            incidents, tables.weather(), tables.roads(), output
        )
    )
    return _read_output_table(spark, output, "daily_sums").select(
        "xdsegid", "date", "pairs", mean_from_sums()
    )


def stream_slow_response_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active alerts for counties whose mean response time in a three-hour window exceeds eight minutes."""
    output = create_scratch_folder(spark, "slow-response-alerts")
    incidents = _replay_input(spark, data_dir, INCIDENTS)
    run_available_now(
        responses.track_slow_response_alerts(
            incidents, Tables(spark, data_dir).roads(), output
        )
    )
    return _read_output_table(spark, output, "alerts").drop("date")


def stream_incident_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join the incident stream to the weather stream by hour; unmatched incidents appear once."""
    output = create_scratch_folder(spark, "incident-weather")
    streams = [
        _replay_input(spark, data_dir, schema) for schema in (INCIDENTS, WEATHER)
    ]
    run_available_now(matching.match_weather(*streams, output))
    return matching.with_unmatched_calls(
        *[
            _read_output_table(spark, output, name)
            for name in ("matches", "calls", "feed")
        ]
    )


def stream_incident_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the incident and traffic streams by segment, matching readings within five minutes of each incident."""
    output = create_scratch_folder(spark, "incident-traffic")
    streams = [
        _replay_input(spark, data_dir, schema) for schema in (INCIDENTS, TRAFFIC)
    ]
    run_available_now(matching.match_traffic(*streams, output))
    return _read_output_table(spark, output, "matches").drop("date")


def _replay_input(spark: SparkSession, data_dir: str, schema: InputSchema) -> DataFrame:
    path = Tables(spark, data_dir).path(schema.name)
    return replay(scan_parquet(spark, path, schema.requiring("received_at")), schema)


def _read_output_table(spark: SparkSession, output: str, name: str) -> DataFrame:
    return StoredTable(spark, f"{output}/{name}").read()
