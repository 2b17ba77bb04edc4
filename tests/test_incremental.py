"""Tests that incremental job cost scales with the new rows or date window, not the full history.

To verify that a file is never read, these tests overwrite it with invalid Parquet bytes.
"""

from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from sirenway.operators.filters import filter_date_range, prune_date_partitions
from sirenway.plans.ingest import averages, roads
from sirenway.plans.maps.views import response_map_by_date
from sirenway.plans.matching.conditions import backfill_conditions
from sirenway.sources.parquet import scan_parquet
from sirenway.sources.schemas import INCIDENTS, ROAD_FILES, ROADS, TRAFFIC, WEATHER
from sirenway.storage.table import StoredTable
from sirenway.streaming import matching, traffic
from sirenway.streaming.batches import run_available_now, read_stream
from tests.support.plans import rows_read
from tests.support.tables import (
    make_arrow_table,
    utc_timestamp,
    make_feature_collection_json,
    append_input_file,
    feature,
    make_dataframe,
    make_line_string,
)

NOONS = [utc_timestamp("2017-01-01 12:00") + timedelta(day) for day in range(40)]
NOON = NOONS[5]
DAY = NOON.date()


def corrupt_other_date_partitions(root_dir: Path, margin_days: int = 0) -> None:
    for partition_dir in root_dir.rglob("date=*"):
        if (
            abs(date.fromisoformat(partition_dir.name.removeprefix("date=")) - DAY).days
            > margin_days
        ):
            for file in partition_dir.glob("*.parquet"):
                file.write_bytes(b"spoiled")


@pytest.fixture
def by_date(spark, tmp_path):
    """Return 40 days of incidents, weather and traffic, partitioned by date. One weather report arrives months late."""
    late_arrival = utc_timestamp("2017-06-01")
    feeds = {
        "incidents": (INCIDENTS, lambda noon: [(noon.toordinal(), 1, noon, 100.0)]),
        "weather": (
            WEATHER,
            lambda noon: [
                (
                    "KBNA",
                    noon,
                    "Snow",
                    *[None] * 4,
                    late_arrival if noon == NOON else noon,
                )
            ],
        ),
        "traffic": (TRAFFIC, lambda noon: [(1, noon, 30.0, 0.5)]),
    }
    for name, (schema, make_rows) in feeds.items():
        for noon in NOONS:
            (partition_dir := tmp_path / "in" / name / f"date={noon.date()}").mkdir(
                parents=True
            )
            pq.write_table(
                make_arrow_table(schema, make_rows(noon)),
                partition_dir / "part-0.parquet",
            )
    return [
        scan_parquet(spark, str(tmp_path / "in" / name), schema)
        for name, (schema, _) in feeds.items()
    ]


@pytest.fixture
def road(spark):
    return make_dataframe(
        spark, ROADS, [(1, "DAVIDSON", 3, "Main", make_line_string((0, 0), (1, 1)))]
    )


def test_date_range_queries_prune_partitions(by_date, road, tmp_path):
    corrupt_other_date_partitions(tmp_path / "in", margin_days=1)
    assert [
        row.date
        for row in response_map_by_date(*by_date[:2], road, DAY, days=0).collect()
    ] == [DAY, DAY]
    (row,) = (
        backfill_conditions(*by_date, road, str(tmp_path / "out"), DAY, DAY)
        .read()
        .collect()
    )
    assert (row.date, row.description, row.speed) == (DAY, "Snow", 30)


def test_partition_pruning_handles_local_dates_and_unbounded_ranges(spark):
    local_evening_df = make_dataframe(
        spark, TRAFFIC, [(1, utc_timestamp("2017-01-06 02:00"))]
    ).withColumn("date", lit(date(2017, 1, 5)))
    assert (
        filter_date_range(local_evening_df, "measurement_tstamp", DAY, DAY).count() == 1
    )
    assert prune_date_partitions(local_evening_df, date.min, date.max).count() == 1


def test_late_weather_report_rereads_only_same_day_incidents(spark, by_date, tmp_path):
    incidents_df, weather_df, path = *by_date[:2], str(tmp_path / "out")
    with rows_read(spark) as initial_metrics:
        files_before = set(
            averages.refresh_weather_averages(
                incidents_df, weather_df, path, utc_timestamp("2017-03-01")
            )
            .read()
            .inputFiles()
        )
    with rows_read(spark) as refresh_metrics:
        refreshed_df = averages.refresh_weather_averages(
            incidents_df, weather_df, path
        ).read()
    assert refreshed_df.select("description", "pairs").collect() == [
        ("Snow", 40)
    ] and files_before < set(refreshed_df.inputFiles())
    assert 0 < refresh_metrics.rows < len(NOONS) < initial_metrics.rows


def test_small_road_upsert_does_not_rewrite_existing_files(spark, tmp_path):
    path = str(tmp_path / "roads")
    roads.store_base_map(
        make_dataframe(
            spark, ROADS, [(segment_id, "WILSON") for segment_id in range(500)]
        ),
        path,
    )
    files_before = set(StoredTable(spark, path).read().inputFiles())
    geojson = make_feature_collection_json(
        *[
            feature(segment_id, make_line_string((0, 0), (1, 1)))
            for segment_id in range(40)
        ]
    )
    merged_df = roads.merge_road_files(
        make_dataframe(spark, ROAD_FILES, [(1, geojson)]), path, str(tmp_path / "aside")
    ).read()
    assert files_before < set(merged_df.inputFiles())
    assert dict(merged_df.groupBy("county").count().collect()) == {
        "DAVIDSON": 40,
        "WILSON": 460,
    }


@pytest.mark.parametrize(
    ("job", "table", "rows"),
    [
        (traffic.ingest_traffic, "readings", 2),
        (traffic.track_hourly_congestion, "hourly_sums", 1),
        (traffic.track_congestion_sessions, "sessions", 1),
        (matching.match_traffic, "matches", 2),
    ],
)
def test_late_reading_reads_and_writes_only_its_date_partition(
    spark, tmp_path, job, table, rows
):
    schemas = [INCIDENTS, TRAFFIC] if job is matching.match_traffic else [TRAFFIC]

    def run_job():
        run_available_now(
            job(
                *[
                    read_stream(spark, str(tmp_path / schema.name), schema)
                    for schema in schemas
                ],
                str(tmp_path / "out"),
            )
        )
        return StoredTable(spark, str(tmp_path / "out" / table))

    append_input_file(
        tmp_path / "incidents",
        make_arrow_table(INCIDENTS, [(noon.toordinal(), 1, noon) for noon in NOONS]),
    )
    append_input_file(
        tmp_path / "traffic",
        make_arrow_table(TRAFFIC, [(1, noon, 5.0, 0.9) for noon in NOONS]),
    )
    files_before = set(run_job().read().inputFiles())
    corrupt_other_date_partitions(tmp_path / "out")
    append_input_file(
        tmp_path / "traffic",
        make_arrow_table(TRAFFIC, [(1, NOON + timedelta(minutes=1), 5.0, 0.9)]),
    )
    updated_table = run_job()
    assert all(
        f"date={DAY}" in file
        for file in files_before ^ set(updated_table.read().inputFiles())
    )
    assert (
        updated_table.read([DAY]).count() == rows
        and set(updated_table.read([DAY]).inputFiles()) - files_before
    )


@pytest.mark.parametrize(
    "job", [traffic.track_segment_state, traffic.track_congestion_sessions]
)
def test_streaming_job_cleans_up_obsolete_files(spark, tmp_path, monkeypatch, job):
    monkeypatch.setattr("sirenway.streaming.batches.GRACE_COMMITS", 0)
    monkeypatch.setattr("sirenway.storage.table.MOST_FOLDERS_TO_MERGE", 2)
    for minute in range(6):
        append_input_file(
            tmp_path / "feed",
            make_arrow_table(
                TRAFFIC, [(1, NOON + timedelta(minutes=minute), 5.0, 0.9)]
            ),
        )
    run_available_now(
        job(
            read_stream(spark, str(tmp_path / "feed"), TRAFFIC, files_per_batch=1),
            str(tmp_path / "out"),
        )
    )
    write_dirs = list((tmp_path / "out").glob("*/_writes/*"))
    assert (
        len(write_dirs) <= 2
        and StoredTable(spark, str(write_dirs[0].parents[1])).read().first().readings
        == 6
    )
