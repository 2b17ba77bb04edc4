"""Test batch jobs that write tables for idempotency, failure recovery and independence from input batching."""

from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, to_json

from sirenway.operators.weather import mean_from_sums
from sirenway.plain_sql import get_plain_sql
from sirenway.plans.ingest import averages, incidents, roads, traffic
from sirenway.plans.ingest import queries as ingest
from sirenway.plans.maps import averages as map_averages
from sirenway.plans.maps import from_files
from sirenway.plans.matching import conditions
from sirenway.plans.matching import queries as matching
from sirenway.sources import schemas
from sirenway.sources.tables import Tables
from sirenway.storage.table import StoredTable
from tests.support.compare import assert_matches_sql, assert_same_frames
from tests.support.stops import stopped_at_commit
from tests.support.tables import (
    make_arrow_table,
    utc_timestamp,
    make_feature_collection_json,
    feature,
    make_dataframe,
    make_line_string,
)


@pytest.fixture
def tables(spark, awkward_dir):
    return Tables(spark, awkward_dir)


@pytest.fixture
def paths(tmp_path):
    return str(tmp_path / "table"), str(tmp_path / "quarantine")


def test_load_incidents_is_idempotent(spark, tables, paths):
    incidents_df = tables.incidents().withColumn("crew", lit("E9"))
    with stopped_at_commit(2):
        incidents.load_incidents(incidents_df, *paths)
    for _ in range(2):
        incidents.load_incidents(incidents_df, *paths)
    stored_df, quarantined_df = (StoredTable(spark, path).read() for path in paths)
    assert stored_df.count() + quarantined_df.count() == incidents_df.count()
    assert {row.status for row in quarantined_df.collect()} == {"no_time", "no_segment"}
    assert {(row.status, row.crew) for row in stored_df.collect()} == {("ok", "E9")}


def test_load_traffic_overwrites_only_requested_date_partition(tables, paths):
    day = date(2017, 1, 14)
    traffic_df = tables.traffic()
    before_df = traffic.load_traffic(traffic_df, paths[0]).read()
    after_df = traffic.load_traffic(
        traffic_df.filter("xd_id = 1"), paths[0], [day]
    ).read()
    expected_df = before_df.filter(~col("date").eqNullSafe(day) | (col("xdsegid") == 1))
    assert (
        after_df.exceptAll(expected_df).isEmpty()
        and after_df.count() == expected_df.count() < before_df.count()
    )
    assert all(
        f"date={day}" in file
        for file in set(after_df.inputFiles()) - set(before_df.inputFiles())
    )


def test_merge_corrections_is_idempotent_and_order_independent(
    spark, tables, awkward_dir, paths
):
    traffic_df = tables.traffic()

    def merge_batch(batch_id):
        return traffic.merge_corrections(
            traffic_df.filter(pmod(F.hash(*traffic_df.columns), 3) == batch_id),
            batch_id,
            *paths,
        )

    merge_batch(2)
    with stopped_at_commit(2):
        merge_batch(0)
    for batch_id in (0, 1, 2):
        table = merge_batch(batch_id)
    assert_matches_sql(
        table.read().drop("date"),
        awkward_dir,
        get_plain_sql(ingest.upsert_traffic_corrections),
    )
    null_key_df = traffic_df.filter("xd_id IS NULL OR measurement_tstamp IS NULL")
    assert StoredTable(spark, paths[1]).read().count() == null_key_df.count() > 0


def test_merge_corrections_changes_only_affected_partitions(spark, tables, paths):
    files_before = set(
        traffic.merge_corrections(tables.traffic(), 1, *paths).read().inputFiles()
    )
    corrections_df = make_dataframe(
        spark,
        schemas.TRAFFIC,
        [
            (
                1,
                utc_timestamp("2017-01-14 23:00"),
                33.0,
                0.1,
                utc_timestamp("2018-01-01"),
            )
        ],
    )
    files_after = set(
        traffic.merge_corrections(corrections_df, 2, *paths).read().inputFiles()
    )
    assert files_before != files_after and all(
        "date=2017-01-14" in file for file in files_before ^ files_after
    )


def test_merge_road_files_is_idempotent_and_order_independent(
    spark, tables, awkward_dir, paths
):
    files_df = tables.road_files()
    roads.store_base_map(tables.roads(), paths[0])
    with stopped_at_commit(2):
        roads.merge_road_files(files_df.filter("file_id >= 20"), *paths)
    assert_same_frames(
        StoredTable(spark, paths[0]).read().select("xdsegid", to_json("geometry")),
        tables.roads().select("xdsegid", to_json("geometry")),
    )
    for batch_df in (
        files_df.filter("file_id >= 20"),
        files_df.filter("file_id < 20"),
        files_df,
    ):
        table = roads.merge_road_files(batch_df, *paths)
    assert_matches_sql(
        roads.merge_outcomes(table.read()),
        awkward_dir,
        get_plain_sql(ingest.upsert_road_release),
    )

    rejected = (
        StoredTable(spark, paths[1])
        .read()
        .select("file_id", "feature_idx", "reason")
        .collect()
    )
    assert len(rejected) == len(set(rejected))
    assert {row.reason for row in rejected} == {
        "unreadable",
        "no_segment",
        "not_a_line",
    }


def test_incremental_averages_match_full_recompute(tables, paths):
    inputs = tables.incidents(), tables.weather()
    averages.refresh_weather_averages(*inputs, paths[0], utc_timestamp("2017-01-14"))
    with stopped_at_commit(1):
        averages.refresh_weather_averages(
            *inputs, paths[0], utc_timestamp("2017-01-16")
        )
    for received_before in (
        utc_timestamp("2017-01-16"),
        utc_timestamp("2017-01-15"),
        None,
        None,
    ):
        table = averages.refresh_weather_averages(*inputs, paths[0], received_before)
    refreshed_df = table.read().select(
        "xdsegid", "description", "pairs", mean_from_sums()
    )
    assert_same_frames(
        refreshed_df,
        map_averages.avg_response_by_segment_and_label(*inputs).drop("incidents"),
    )


def test_late_arriving_weather_removes_null_description_group(spark, paths):
    incidents_df = make_dataframe(
        spark, schemas.INCIDENTS, [(1, 7, utc_timestamp("2017-01-01 08:10"), 100.0)]
    )
    weather_df = make_dataframe(
        spark, schemas.WEATHER, [("KBNA", utc_timestamp("2017-01-01 08:00"), "Snow")]
    )
    late_weather_df = weather_df.withColumn(
        "received_at", lit(utc_timestamp("2017-01-03"))
    )
    before_df = averages.refresh_weather_averages(
        incidents_df, late_weather_df, paths[0], utc_timestamp("2017-01-02")
    ).read()
    after_df = averages.refresh_weather_averages(
        incidents_df, late_weather_df, paths[0]
    ).read()
    assert [
        [row.description for row in df.collect()] for df in (before_df, after_df)
    ] == [[None], ["Snow"]]


def test_backfill_resumes_without_reprocessing_completed_dates(
    spark, tables, awkward_dir, paths
):
    inputs = (
        tables.incidents(),
        tables.weather(),
        tables.traffic(),
        tables.roads(),
        paths[0],
    )
    table = conditions.backfill_conditions(
        *inputs, first=date(2017, 1, 12), last=date(2017, 1, 14)
    )
    assert table.splits == ["2017-01-12", "2017-01-14", None]
    with stopped_at_commit(2):
        conditions.backfill_conditions(*inputs, dates_per_step=2)
    committed_files = set(StoredTable(spark, paths[0]).read().inputFiles())

    stored_df = conditions.backfill_conditions(*inputs).read()
    assert committed_files < set(stored_df.inputFiles())
    assert_matches_sql(
        stored_df, awkward_dir, get_plain_sql(matching.incident_conditions)
    )


def test_build_map_layers_recovers_from_failure_and_reports_rejected_input(
    spark, tmp_path
):
    (tmp_path / "weather").mkdir()
    (tmp_path / "roads").mkdir()
    incidents_table = make_arrow_table(
        schemas.INCIDENTS,
        [(1, 7, utc_timestamp("2017-01-01 08:10"), 100.0), (2, 7, None, 300.0)],
    )
    pq.write_table(
        incidents_table.drop_columns("incident_id"), tmp_path / "calls.parquet"
    )
    weather_table = make_arrow_table(
        schemas.WEATHER, [("KBNA", utc_timestamp("2017-01-01 08:00"), "Snow")]
    )
    pq.write_table(weather_table, tmp_path / "weather/part-0.parquet")
    duplicate_id_features = feature(7, make_line_string((0, 0), (1, 1))), feature(
        7, make_line_string((2, 2))
    )
    (tmp_path / "roads/good.geojson").write_text(
        make_feature_collection_json(
            *duplicate_id_features,
            feature(8, None),
            feature(None, make_line_string((0, 0))),
        )
    )
    # Simulate a truncated document.
    (tmp_path / "roads/cut.geojson").write_text(
        make_feature_collection_json(*duplicate_id_features)[:-5]
    )

    job_args = [
        str(tmp_path / name) for name in ("calls.parquet", "weather", "roads", "output")
    ]
    with stopped_at_commit(4):
        from_files.build_map_layers(spark, *job_args)
    from_files.build_map_layers(spark, *job_args)

    summary = sorted(
        map(tuple, from_files.summarise_layers(spark, job_args[-1]).collect())
    )
    assert summary == [("date", 7, 6, 2, 100, 300), ("weather", 7, 6, 2, 100, 300)]
    unreadable_files_df = StoredTable(
        spark, str(tmp_path / "output/unreadable_files")
    ).read()
    unusable_features_df = StoredTable(
        spark, str(tmp_path / "output/unusable_features")
    ).read()
    assert [row.file.rpartition("/")[2] for row in unreadable_files_df.collect()] == [
        "cut.geojson"
    ]
    assert sorted(row.reason for row in unusable_features_df.collect()) == [
        "no_segment",
        "not_a_line",
    ]
