"""Test stored tables, published folders and scratch storage."""

from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException

from sirenway.operators.sums import sum_by_keys
from sirenway.storage.location import Location
from sirenway.storage.scratch import (
    CHECKPOINT_SETTING,
    Scratch,
    materialize,
    get_checkpoint_root,
)
from sirenway.storage.table import NULL_PARTITION, MergeSpec, StoredTable
from sirenway.storage.versions import VersionLog, get_published_folder, publishing
from tests.support.stops import stopped_at_commit

FIRST, SECOND = date(2017, 1, 1), date(2017, 1, 2)


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(list(values), "date date, amount long")


@pytest.fixture
def table(spark, tmp_path, rows):
    stored_table = StoredTable(spark, str(tmp_path), split_by="date")
    stored_table.replace(rows((FIRST, 1), (SECOND, 2), (None, 3)), step=1)
    return stored_table


def read_amounts(table, *partitions):
    return sorted(
        row.amount
        for row in StoredTable(table.spark, table.path).read(*partitions).collect()
    )


def input_files_exist(df):
    return all(Location(df.sparkSession, file).exists() for file in df.inputFiles())


def test_read_selects_partitions_and_preserves_schema(table):
    assert table.read().dtypes == [("date", "date"), ("amount", "bigint")]
    assert (
        read_amounts(table),
        read_amounts(table, [SECOND, None]),
        read_amounts(table, []),
    ) == ([1, 2, 3], [2, 3], [])


def test_partition_overwrite_preserves_other_partition_files(table, rows):
    original_files = table.read([SECOND]).inputFiles()
    table.replace_splits(rows((FIRST, 10)), [None])
    assert (
        read_amounts(table) == [2, 10]
        and table.read([SECOND]).inputFiles() == original_files
    )


def test_upsert_append_and_compact(table, rows):
    table.upsert(
        rows((FIRST, 10), (None, 10)),
        lambda combined_df: sum_by_keys(combined_df, ["date"]),
    )
    table.append(rows((SECOND, 5)), step=2)
    assert (read_amounts(table), table.progress) == ([2, 5, 11, 13], {"step": 2})
    assert [folder.rpartition("=")[2] for folder in table.unused_folders()] == [
        str(FIRST),
        NULL_PARTITION,
    ]
    table.compact()
    assert read_amounts(table) == [2, 5, 11, 13] and len(table.unused_folders()) == 2


def test_repeated_appends_trigger_compaction_and_preserve_progress(
    table, rows, monkeypatch
):
    monkeypatch.setattr("sirenway.storage.table.MOST_FOLDERS_PER_SPLIT", 2)
    for step in (2, 3):
        table.append(rows((FIRST, step)), step=step)
    assert (read_amounts(table, [FIRST]), table.progress) == ([1, 2, 3], {"step": 3})
    assert len(table.read([FIRST]).inputFiles()) == 1


def test_appended_changes_are_merged_on_read_and_on_compaction(spark, tmp_path, rows):
    table = StoredTable(
        spark,
        str(tmp_path),
        split_by="date",
        merge=MergeSpec(["date"], summed=["amount"]),
    )
    table.append(rows((FIRST, 1), (SECOND, 2)))
    table.append(rows((FIRST, 10), (SECOND, -2)))
    assert read_amounts(table) == [11]
    StoredTable(spark, str(tmp_path)).compact()
    assert read_amounts(table) == [11] and StoredTable(spark, str(tmp_path)).splits == [
        str(FIRST)
    ]


def test_direct_parquet_read_fails_instead_of_mixing_versions(spark, table):
    with pytest.raises(AnalysisException):
        spark.read.parquet(table.path)


def test_writer_deletes_only_its_own_replaced_files_after_grace_period(table, rows):
    other_writer_df = table.read()
    writer = StoredTable(table.spark, table.path)
    snapshots = []
    for amount in range(3):
        writer.replace(rows((FIRST, amount)))
        snapshots.append(writer.read())
        writer.remove_own_replaced_writes(grace_commits=1)
    assert [
        input_files_exist(snapshot_df) for snapshot_df in (other_writer_df, *snapshots)
    ] == [True, False, True, True]


def test_scratch_tables_are_deleted_on_clear_and_context_exit(spark):
    with Scratch() as scratch:
        first_df = scratch.materialize(spark.range(3))
        second_df = scratch.materialize(spark.range(3))
        scratch.clear(keep_last=1)
        assert (input_files_exist(first_df), input_files_exist(second_df)) == (
            False,
            True,
        )
    assert not input_files_exist(second_df)


def test_failed_commit_preserves_previous_version(table, rows):
    with stopped_at_commit(1):
        table.replace(rows((FIRST, 7)), step=2)
    assert read_amounts(table) == [1, 2, 3] and StoredTable(
        table.spark, table.path
    ).progress == {"step": 1}


def test_reads_have_snapshot_isolation(table, rows):
    snapshot_df = table.read()
    table.replace(rows())
    assert (snapshot_df.count(), read_amounts(table)) == (3, [])


def test_concurrent_write_is_rejected(table, rows):
    concurrent_writer = StoredTable(table.spark, table.path)
    table.append(rows((FIRST, 4)))
    with pytest.raises(FileExistsError):
        concurrent_writer.append(rows((FIRST, 5)))
    assert read_amounts(table) == [1, 2, 3, 4]


def test_version_log_returns_latest_commit(spark, tmp_path):
    for version in range(20):
        VersionLog(spark, str(tmp_path)).commit({"number": version})
        assert VersionLog(spark, str(tmp_path)).latest == {"number": version}


def test_failed_publish_is_not_visible_to_readers(spark, tmp_path):
    with publishing(spark, str(tmp_path)) as folder:
        pass
    with pytest.raises(ZeroDivisionError), publishing(spark, str(tmp_path)):
        raise ZeroDivisionError
    assert get_published_folder(spark, str(tmp_path)) == folder


def test_scratch_tables_are_written_under_checkpoint_root(spark):
    root = get_checkpoint_root(spark).removeprefix("file:")
    assert all(root in file for file in materialize(spark.range(3)).inputFiles())


def test_cluster_requires_explicit_checkpoint_root():
    # Stub a SparkSession running on a cluster; its addresses are placeholders.
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_checkpoint_root(cluster_session)
    cluster_session.conf[CHECKPOINT_SETTING] = "hdfs:///checkpoints"
    assert get_checkpoint_root(cluster_session) == "hdfs:///checkpoints"
