"""Test the readers' schema validation, file selection and GeoJSON parsing. The malformed documents are synthetic."""

from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import explode, lit, unix_seconds
from pyspark.sql.types import StructType

from sirenway.plans.ingest import folders
from sirenway.sources import geojson, schemas
from sirenway.sources.parquet import scan_parquet, scan_parquet_parts, scan_prefix
from sirenway.sources.schemas import SchemaError
from sirenway.storage.table import StoredTable
from tests.support.plans import settings
from tests.support.tables import (
    NAN,
    make_arrow_table,
    utc_timestamp,
    make_feature_collection_json,
    feature,
    make_dataframe,
    make_line_string,
)

PARTS = [
    "part-0.parquet",
    "x-part-1.parquet.bak",
    "a.parquet.part-2",
    "part-[3] 100%.parquet",
]
OTHER_FILES = [
    "other.parquet",
    "sub/part-0.parquet",
    "part-folder.parquet/part-0.parquet",
    "sub/deep/other.parquet",
]


@pytest.fixture
def weather_folder(tmp_path):
    folder = tmp_path / "weather feed"
    for name in PARTS + OTHER_FILES:
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(
                schemas.WEATHER, [("KBNA", utc_timestamp("2017-01-01"), name)]
            ),
            folder / name,
        )
    for name in ("_SUCCESS", "part-9.parquet", "0-part-first.parquet"):
        (folder / name).touch()
    (folder / "empty").mkdir()
    return str(folder)


def collect_descriptions(df):
    return sorted(row.description for row in df.collect())


def test_scan_parquet_parts_reads_only_top_level_non_empty_part_files(
    spark, weather_folder
):
    assert collect_descriptions(
        scan_parquet_parts(spark, weather_folder, schemas.WEATHER)
    ) == sorted(PARTS)


def test_scan_parquet_parts_raises_without_part_files(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no Parquet part files"):
        scan_parquet_parts(spark, str(tmp_path), schemas.WEATHER)


def test_scan_parquet_discovers_partition_column(spark, tmp_path):
    for day in ("2017-01-01", "2017-01-02"):
        (tmp_path / f"date={day}").mkdir()
        pq.write_table(
            make_arrow_table(schemas.TRAFFIC, [(1, utc_timestamp(day))]),
            tmp_path / f"date={day}/part-0.parquet",
        )
    rows = scan_parquet(spark, str(tmp_path), schemas.TRAFFIC).collect()
    assert sorted(str(row.date) for row in rows) == ["2017-01-01", "2017-01-02"]


def test_scan_prefix_reads_recursively(spark, weather_folder):
    assert collect_descriptions(
        scan_prefix(spark, weather_folder, schemas.WEATHER)
    ) == sorted(PARTS + OTHER_FILES)


def test_scan_prefix_logs_skipped_hidden_data_paths(spark, tmp_path, caplog):
    for name in ("part-0.parquet", "_part-1.parquet", "2017/_late/part-0.parquet"):
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(make_arrow_table(schemas.TRAFFIC, [(1,)]), tmp_path / name)
    (tmp_path / "_SUCCESS").touch()
    assert scan_prefix(spark, str(tmp_path), schemas.TRAFFIC).count() == 1
    assert (
        "_part-1.parquet" in caplog.text
        and "2017/_late" in caplog.text
        and "_SUCCESS" not in caplog.text
    )


def test_read_station_report_parts_filters_by_station(spark, weather_folder):
    reports = folders.read_station_report_parts(spark, weather_folder).collect()
    assert [(str(row.date), row.hour) for row in reports] == [("2017-01-01", 0)] * len(
        PARTS
    )
    assert folders.read_station_report_parts(spark, weather_folder, ["KJWN"]).isEmpty()


def test_segment_totals_include_files_with_duplicate_names(spark, tmp_path):
    for folder, speed in (("a", 10.0), ("a/b", 30.0), ("c", NAN)):
        (tmp_path / folder).mkdir()
        pq.write_table(
            make_arrow_table(schemas.TRAFFIC, [(1, None, speed)]),
            tmp_path / folder / "readings.parquet",
        )
    (totals,) = folders.segment_totals_under_prefix(spark, str(tmp_path)).collect()
    assert tuple(totals) == (1, 3, None, None, 20)


@pytest.mark.parametrize("scan", [scan_parquet, scan_parquet_parts, scan_prefix])
def test_schema_error_lists_missing_and_mistyped_columns(spark, tmp_path, scan):
    pq.write_table(
        pa.table({"xd_id": ["7"], "speed": [1.0], "congestion": [0.5]}),
        tmp_path / "part-0.parquet",
    )
    with pytest.raises(
        SchemaError,
        match="traffic: column 'xd_id' is string.*'measurement_tstamp' .* is missing",
    ):
        scan(spark, str(tmp_path), schemas.TRAFFIC)


def test_scan_parquet_casts_compatible_columns_and_preserves_extra_columns(
    spark, tmp_path
):
    columns = {
        "incident_id": [1],
        "XDSegID": pa.array([7], pa.int32()),
        "time_utc": [datetime(2017, 3, 12, 2, 30)],
        "response_time_sec": [300],
        "crew": ["E9"],
    }
    pq.write_table(pa.table(columns), tmp_path / "calls.parquet")
    with settings(spark, {"spark.sql.session.timeZone": "America/Chicago"}):
        df = scan_parquet(spark, str(tmp_path), schemas.INCIDENTS)
        assert (
            df.select(unix_seconds("time_utc")).first()[0]
            == utc_timestamp("2017-03-12 02:30").timestamp()
        )
    expected_ddl = "incident_id long, xdsegid long, time_utc timestamp, response_time_sec double, crew string"
    assert df.schema == StructType.fromDDL(expected_ddl)
    with pytest.raises(SchemaError, match="'latitude'"):
        scan_parquet(spark, str(tmp_path), schemas.INCIDENTS.requiring("latitude"))


def test_conform_accepts_integral_double_ids_and_rejects_fractional_ids(spark):
    def conform_ids(*values):
        traffic_df = make_dataframe(spark, schemas.TRAFFIC, [()]).withColumn(
            "xd_id", explode(lit(list(values)))
        )
        return [row.xd_id for row in schemas.TRAFFIC.conform(traffic_df).collect()]

    assert conform_ids(4499581141.0, NAN, None) == [4499581141, None, None]
    with pytest.raises(Exception, match="not a whole number: 7.5"):
        conform_ids(7.5)


def test_malformed_feature_collections_are_rejected(spark):
    valid_json = make_feature_collection_json(
        feature(1, make_line_string((0, 0), (1, 1)))
    )
    reordered_json = '{"features": [null], "extra": [{}], "type": "FeatureCollection"}'
    valid_documents = [
        valid_json,
        f"\n {valid_json} \r\n",
        make_feature_collection_json(),
        reordered_json,
    ]
    malformed_documents = [
        None,
        "",
        "null",
        valid_json[:-1],
        valid_json + "}",
        valid_json + "]}",
        valid_json + valid_json,
        f"{valid_json},{valid_json}",
        f"[{valid_json}]",
        valid_json.replace('"', "'"),
        valid_json.replace("1.0]", "NaN]"),
        valid_json.replace("1.0]", "01]"),
        valid_json.replace("]}}]", "]}},]"),
        valid_json.replace("FeatureCollection", "Feature"),
        '{"type": "FeatureCollection"}',
        '{"type": "FeatureCollection", "features": {}}',
        '{"type": "FeatureCollection", "features": "[]"}',
    ]
    documents_df = spark.createDataFrame(
        list(enumerate(valid_documents + malformed_documents)),
        "file_id long, body string",
    )
    features_df, rejects_df = geojson.parse_features_and_rejects(documents_df)
    assert [
        row.body for row in rejects_df.sort("file_id").collect()
    ] == malformed_documents
    assert sorted(row.file_id for row in features_df.collect()) == [0, 1, 3]


def test_malformed_feature_does_not_affect_other_features(spark, tmp_path):
    multi_line_string = {"type": "MultiLineString", "coordinates": [[[0, 0], [1, 1]]]}
    high_precision_line = make_line_string((-86.12345678901234, 36.1, 7), (1e-7, -0.5))
    malformed_feature = {"properties": [], "geometry": 5}
    features = (
        feature(1, multi_line_string),
        feature(2, high_precision_line, name='Peña "\\"'),
        feature(3, None),
        malformed_feature,
    )
    (tmp_path / "roads.geojson").write_text(
        make_feature_collection_json(*features, indent=2)
    )

    rows = geojson.scan_geojson(spark, str(tmp_path)).sort("feature_idx").collect()
    assert [row.xdsegid for row in rows] == [1, 2, 3, None]
    assert [row.geometry and row.geometry.type for row in rows] == [
        "MultiLineString",
        "LineString",
        None,
        None,
    ]
    assert (rows[1].geometry.asDict(), rows[1].road_name) == (
        high_precision_line,
        'Peña "\\"',
    )


def test_empty_and_truncated_road_files_raise_unless_quarantined(spark, tmp_path):
    valid_json = make_feature_collection_json(
        feature(1, make_line_string((0, 0), (1, 1)))
    )
    folder = tmp_path / "road files"
    quarantine = tmp_path / "aside"
    folder.mkdir()
    for name, body in {
        "good 100% é.json": valid_json,
        "cut.json": valid_json[:-3],
        "empty.json": "",
    }.items():
        (folder / name).write_text(body)
    with pytest.raises(ValueError, match="cut.json"):
        geojson.scan_geojson(spark, str(folder))
    assert (
        geojson.scan_geojson(
            spark, str(folder), quarantine_path=str(quarantine)
        ).count()
        == 1
    )
    quarantined = StoredTable(spark, str(quarantine)).read().collect()
    assert sorted(row.file.rpartition("/")[2] for row in quarantined) == [
        "cut.json",
        "empty.json",
    ]


def test_geojson_parser_accepts_custom_properties_schema(spark):
    body = make_feature_collection_json(
        {"properties": {"Lanes": 4, "County": "WILSON"}}
    )
    documents_df = spark.createDataFrame([(body,)], "body string")
    features_df, _ = geojson.parse_features_and_rejects(
        documents_df, StructType.fromDDL("Lanes int, County string")
    )
    assert features_df.first().asDict() == {
        "feature_idx": 0,
        "Lanes": 4,
        "county": "WILSON",
        "geometry": None,
    }
