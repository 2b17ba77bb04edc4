"""Tests for streaming jobs with out-of-order input files and mid-batch restarts."""

import random
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from sirenway.operators.weather import mean_from_sums
from sirenway.sources.schemas import INCIDENTS, ROADS, TRAFFIC, WEATHER, SchemaError
from sirenway.sources.tables import Tables
from sirenway.storage.table import StoredTable
from sirenway.streaming import matching, queries, responses, traffic
from sirenway.streaming.batches import (
    MicroBatch,
    run_available_now,
    for_each_batch,
    read_stream,
)
from sirenway.streaming.replay import replay
from tests.support.tables import (
    make_arrow_table,
    utc_timestamp,
    append_input_file,
    make_dataframe,
)

# Maps each query to (job, streaming inputs, static inputs, tables committed per batch, result builder for those tables).
JOBS = {
    queries.stream_traffic_ingest: (
        traffic.ingest_traffic,
        [TRAFFIC],
        [],
        ["readings", "quarantine", "arrivals"],
        traffic.ingest_report,
    ),
    queries.stream_hourly_congestion: (
        traffic.track_hourly_congestion,
        [TRAFFIC],
        [],
        ["hourly_sums"],
        traffic.hourly_congestion,
    ),
    queries.stream_segment_state: (
        traffic.track_segment_state,
        [TRAFFIC],
        [],
        ["segments"],
        lambda segments: segments,
    ),
    queries.stream_congestion_sessions: (
        traffic.track_congestion_sessions,
        [TRAFFIC],
        [],
        ["sessions"],
        lambda sessions: sessions.drop("date"),
    ),
    queries.stream_daily_response: (
        responses.track_daily_response,
        [INCIDENTS],
        [Tables.weather, Tables.roads],
        ["daily_sums"],
        lambda sums: sums.select("xdsegid", "date", "pairs", mean_from_sums()),
    ),
    queries.stream_slow_response_alerts: (
        responses.track_slow_response_alerts,
        [INCIDENTS],
        [Tables.roads],
        ["window_sums", "alerts"],
        lambda _, alerts: alerts.drop("date"),
    ),
    queries.stream_incident_weather: (
        matching.match_weather,
        [INCIDENTS, WEATHER],
        [],
        ["matches", "calls", "feed"],
        matching.with_unmatched_calls,
    ),
    queries.stream_incident_traffic: (
        matching.match_traffic,
        [INCIDENTS, TRAFFIC],
        [],
        ["matches", "calls", "feed"],
        lambda matches, *_: matches.drop("date"),
    ),
}


def stored(spark, output_dir, table_name):
    return StoredTable(spark, f"{output_dir}/{table_name}").read()


def test_late_reading_merges_sessions_across_midnight(spark, tmp_path):
    def ingest_and_get_session_sizes(*timestamps):
        append_input_file(
            tmp_path / "feed",
            make_arrow_table(
                TRAFFIC, [(1, utc_timestamp(ts), 5.0, 0.9) for ts in timestamps]
            ),
        )
        run_available_now(
            traffic.track_congestion_sessions(
                read_stream(spark, str(tmp_path / "feed"), TRAFFIC), str(tmp_path)
            )
        )
        return sorted(
            row.readings for row in stored(spark, tmp_path, "sessions").collect()
        )

    assert ingest_and_get_session_sizes(
        "2017-01-01 23:50", "2017-01-02 00:20", "2017-01-02 00:35:00.000001"
    ) == [1, 1, 1]
    assert ingest_and_get_session_sizes("2017-01-02 00:05") == [1, 3]


def test_late_incident_retracts_alert(spark, tmp_path):
    roads = make_dataframe(spark, ROADS, [(1, "WILSON")])

    def ingest_and_count_alerts(*response_times):
        rows = [
            (int(seconds), 1, utc_timestamp("2017-01-01 01:30"), seconds)
            for seconds in response_times
        ]
        append_input_file(tmp_path / "feed", make_arrow_table(INCIDENTS, rows))
        incident_stream = read_stream(spark, str(tmp_path / "feed"), INCIDENTS)
        run_available_now(
            responses.track_slow_response_alerts(incident_stream, roads, str(tmp_path))
        )
        return stored(spark, tmp_path, "alerts").count()

    assert [
        ingest_and_count_alerts(500.0, 501.0),
        ingest_and_count_alerts(502.0),
        ingest_and_count_alerts(10.0),
    ] == [0, 3, 0]


def test_read_stream_rejects_schema_mismatch(spark, tmp_path):
    append_input_file(tmp_path, make_arrow_table(WEATHER, []))
    with pytest.raises(SchemaError, match="'xd_id'"):
        read_stream(spark, str(tmp_path), TRAFFIC)


def test_read_stream_accepts_nested_directories_and_batch_compatible_types(
    spark, tmp_path
):
    columns = {
        "XDSegID": [7.0],
        "measurement_tstamp": [datetime(2017, 1, 1)],
        "speed": [30],
        "congestion": [0.5],
    }
    for folder in ("feed", "feed/2017/01"):
        append_input_file(tmp_path / folder, pa.table(columns))
    run_available_now(
        traffic.track_segment_state(
            read_stream(spark, str(tmp_path / "feed"), TRAFFIC), str(tmp_path / "out")
        )
    )
    assert stored(spark, tmp_path / "out", "segments").select(
        "xd_id", "readings", "speed"
    ).collect() == [(7, 2, 30)]
    with pytest.raises(ValueError, match="is a stored table"):
        read_stream(spark, str(tmp_path / "out/segments"), TRAFFIC)


def test_append_rejects_table_ahead_of_checkpoint(spark, tmp_path):
    def append_batch(batch_id):
        batch = MicroBatch(spark.range(1), batch_id, spark, str(tmp_path))
        batch.append(batch.table("rows", split_by=None), batch.rows)

    append_batch(5)
    with pytest.raises(RuntimeError, match="ahead of its checkpoint"):
        append_batch(0)


def test_replay_emits_all_rows_across_micro_batches(spark, awkward_dir, tmp_path):
    source_df = Tables(spark, awkward_dir).traffic()
    batch_sizes = []
    run_available_now(
        for_each_batch(
            replay(source_df, TRAFFIC),
            str(tmp_path),
            lambda batch: batch_sizes.append(batch.rows.count()),
        )
    )
    assert len(batch_sizes) == 3 and sum(batch_sizes) == source_df.count()
