"""CLI tests, run in-process with the shared test Spark session."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from sirenway.catalog import load_all_queries
from sirenway.cli import main
from sirenway.storage.table import StoredTable
from sirenway.storage.versions import VersionLog
from tests.support.compare import assert_same_frames
from tests.support.tables import make_feature_collection_json, feature, make_line_string


@pytest.fixture
def run(spark, awkward_dir):
    def run_command(name, /, *inputs, **options):
        options |= {table: f"{awkward_dir}/{table}.parquet" for table in inputs}
        return main(
            [
                name,
                *[
                    f"--{option.replace('_', '-')}={value}"
                    for option, value in options.items()
                ],
            ]
        )

    return run_command


def test_list_describes_every_query(capsys):
    assert main(["list"]) == 0
    output = capsys.readouterr().out
    assert all(
        name in output and query.__doc__ in output
        for name, query in load_all_queries().items()
    )


def test_maps_from_stored_layers_match_maps_from_raw_files(
    spark, run, awkward_dir, tmp_path
):
    (tmp_path / "weather").mkdir()
    (tmp_path / "weather/part-0.parquet").write_bytes(
        Path(awkward_dir, "weather.parquet").read_bytes()
    )
    roads_path = tmp_path / "state.geojson"
    layers_dir = tmp_path / "layers"
    roads_path.write_text(
        make_feature_collection_json(
            *[
                feature(road, make_line_string((road, 36), (road, 37)))
                for road in range(1, 9)
            ]
        )
    )
    assert (
        run(
            "build-layers",
            "incidents",
            weather_folder=tmp_path / "weather",
            road_files=roads_path,
            output=layers_dir,
        )
        == 0
    )

    for view_command, map_command in (
        ("view-dates", "map-by-date"),
        ("view-weather", "map-by-weather"),
    ):
        assert (
            run(view_command, layers=layers_dir, save_as=tmp_path / view_command) == 0
        )
        assert (
            run(
                map_command,
                "incidents",
                "weather",
                roads=roads_path,
                save_as=tmp_path / map_command,
            )
            == 0
        )
        from_layers, from_files = (
            spark.read.parquet(str(tmp_path / name))
            for name in (view_command, map_command)
        )
        assert not from_layers.isEmpty()
        assert_same_frames(from_layers, from_files)


@pytest.mark.parametrize("how", ["hourly", "first-in-hour", "nearest", "band", "range"])
def test_match_traffic_preserves_extra_columns(spark, run, awkward_dir, tmp_path, how):
    feed = pq.read_table(f"{awkward_dir}/traffic.parquet")
    pq.write_table(
        feed.append_column("speed_again", feed["speed"]), tmp_path / "feed.parquet"
    )
    assert (
        run(
            "match-traffic",
            "incidents",
            traffic=tmp_path / "feed.parquet",
            how=how,
            save_as=tmp_path / "out",
        )
        == 0
    )
    matched = spark.read.parquet(str(tmp_path / "out")).filter("speed > 0")
    assert (
        matched.filter(
            "speed_again = speed AND traffic_received_at IS NOT NULL"
        ).count()
        == matched.count()
        > 0
    )


@pytest.mark.parametrize(
    "how", ["hourly", "first-in-hour", "nearest", "band", "range", "range-summary"]
)
def test_match_traffic_prints_rows_for_every_strategy(run, capsys, how):
    assert run("match-traffic", "incidents", "traffic", how=how) == 0
    assert "only showing top 20 rows" in capsys.readouterr().out


def test_query_export_and_merge_produce_output(run, awkward_dir, tmp_path, capsys):
    assert run("query", name="date_domain", data=awkward_dir) == 0
    assert "2016-12-21" in capsys.readouterr().out
    assert (
        run(
            "export-geojson",
            "incidents",
            "weather",
            "roads",
            output=tmp_path / "export",
        )
        == 0
    )
    assert list(Path(capsys.readouterr().out.strip()).glob("part-*"))
    table_paths = {"table": tmp_path / "readings", "quarantine": tmp_path / "rejected"}
    assert (
        run(
            "merge-traffic",
            delivery=f"{awkward_dir}/traffic.parquet",
            delivery_id=7,
            **table_paths,
        )
        == 0
    )
    assert run("show", table=table_paths["quarantine"]) == 0
    assert "delivery_id" in capsys.readouterr().out


def test_invalid_input_fails_with_descriptive_errors(run, awkward_dir, capsys):
    assert (
        run(
            "map-by-weather",
            "incidents",
            "roads",
            weather=f"{awkward_dir}/stations.parquet",
        )
        == 1
    )
    assert run("query", name="nothing", data=awkward_dir) == 1
    assert run("stream", job="incident-weather", output="unused") == 1
    errors = capsys.readouterr().err
    for message in (
        "required column 'timestamp_utc'",
        "no query named 'nothing'",
        "location of incidents and weather",
    ):
        assert message in errors


@pytest.mark.parametrize(
    ("command", "inputs", "sources"),
    [
        ("load-incidents", ["incidents"], {"quarantine": None}),
        ("load-traffic", ["traffic"], {}),
        ("merge-roads", ["road_files"], {"quarantine": None, "base_map": "roads"}),
        ("refresh-averages", ["incidents", "weather"], {}),
        ("backfill-conditions", ["incidents", "weather", "traffic", "roads"], {}),
    ],
)
def test_write_commands_populate_target_table(
    spark, run, awkward_dir, tmp_path, command, inputs, sources
):
    options = {
        name: f"{awkward_dir}/{table}.parquet" if table else tmp_path / name
        for name, table in sources.items()
    }
    assert run(command, *inputs, table=tmp_path / "table", **options) == 0
    assert run("compact", table=tmp_path / "table") == 0
    assert not StoredTable(spark, str(tmp_path / "table")).read().isEmpty()


def test_stream_processes_backlog_and_show_prints_output_table(
    run, awkward_dir, tmp_path, capsys
):
    (tmp_path / "feed").mkdir()
    (tmp_path / "feed/first.parquet").write_bytes(
        Path(awkward_dir, "traffic.parquet").read_bytes()
    )
    assert (
        run(
            "stream",
            job="hourly-congestion",
            traffic=tmp_path / "feed",
            output=tmp_path / "live",
        )
        == 0
    )
    assert run("show", table=tmp_path / "live/hourly_sums") == 0
    assert "congestion_sum" in capsys.readouterr().out


def test_trained_models_are_evaluated_and_reloaded_for_scoring(
    spark, run, awkward_dir, tmp_path
):
    models_dir = tmp_path / "models"
    assert run("train", data=awkward_dir, models=models_dir, cutoff="2017-01-13") == 0
    metrics = {
        model_dir.name: VersionLog(spark, str(model_dir / "evaluations")).latest
        for model_dir in models_dir.iterdir()
    }
    assert set(metrics["response_time"]) == {"mae_predicted_sec", "mae_baseline_sec"}
    assert 0 < metrics["slow_response"]["area_under_roc"] < 1

    assert (
        run("score", data=awkward_dir, models=models_dir, save_as=tmp_path / "scores")
        == 0
    )
    scores = spark.read.parquet(str(tmp_path / "scores"))
    assert (
        scores.filter("predicted_sec > 0 AND risk BETWEEN 0 AND 1").count()
        == scores.count()
        > 0
    )


@pytest.mark.parametrize(
    "arguments",
    [
        ["forecast-speed", "--first=2017-01-15"],
        ["forecast-calls", "--first=2017-01-15", "--last=2017-01-17"],
        ["find-unreported"],
    ],
)
def test_model_requires_initial_training_and_is_then_reused(
    spark, awkward_dir, tmp_path, capsys, arguments
):
    arguments = [*arguments, f"--data={awkward_dir}", f"--model={tmp_path / 'model'}"]
    assert (
        main(arguments) == 1 and "Nothing has been published" in capsys.readouterr().err
    )
    assert main([*arguments, "--retrain", f"--save-as={tmp_path / 'first'}"]) == 0
    assert main([*arguments, f"--save-as={tmp_path / 'again'}"]) == 0
    assert_same_frames(
        *[spark.read.parquet(str(tmp_path / name)) for name in ("first", "again")]
    )


@pytest.mark.parametrize("command", ["cluster-segments", "propose-sites"])
def test_clustering_commands_store_cluster_centres(
    spark, run, awkward_dir, tmp_path, command
):
    assert run(command, data=awkward_dir, table=tmp_path, count=3) == 0
    assert StoredTable(spark, str(tmp_path)).read().count() == 3
