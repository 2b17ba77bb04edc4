"""Tests for maps and traffic joins on seven synthetic incidents, few enough to verify by hand."""

import json
from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pytest

from sirenway.operators import traffic as joins
from sirenway.operators.markers import size_markers
from sirenway.operators.weather import join_weather
from sirenway.plans.maps import averages, controls, export, layers, views
from sirenway.sources import schemas
from sirenway.storage.table import StoredTable
from sirenway.storage.versions import get_published_folder
from tests.support.plans import get_physical_plan, settings
from tests.support.tables import NAN, utc_timestamp, make_dataframe, make_line_string

INCIDENTS = [
    (1, 101, utc_timestamp("2017-01-01 08:10:00"), 100.0),
    (2, 101, utc_timestamp("2017-01-01 09:58:00"), 400.0),
    (3, 102, utc_timestamp("2017-01-11 23:59:59"), 600.0),
    (4, 102, utc_timestamp("2017-01-12 00:00:00"), 900.0),
    (5, 103, utc_timestamp("2017-01-05 12:00:00"), None),
    (6, 104, utc_timestamp("2017-01-01 08:30:00"), 5000.0),
    (7, None, utc_timestamp("2017-01-01 08:45:00"), 50.0),
]
WEATHER = [
    ("KBNA", utc_timestamp("2017-01-01 08:00"), "Clear Sky"),
    ("KJWN", utc_timestamp("2017-01-01 08:00"), "Clear Sky"),
    ("KBNA", utc_timestamp("2017-01-01 09:00"), "Clear Sky"),
    ("XQAL", utc_timestamp("2017-01-01 09:00"), "Heavy rain"),
    ("KJWN", utc_timestamp("2017-01-05 12:00"), "Snow"),
    ("KBNA", utc_timestamp("2017-01-11 23:00"), "Light rain"),
    ("KJWN", utc_timestamp("2017-01-11 23:00"), "Clear Sky"),
]
TRAFFIC = [
    (101, utc_timestamp("2016-12-31 08:00:00"), 60.0, 0.0),
    (101, utc_timestamp("2017-01-01 08:00:00"), 0.0, 1.0),
    (101, utc_timestamp("2017-01-01 08:05:00"), 40.0, 0.25),
    (101, utc_timestamp("2017-01-01 08:15:00"), 30.0, 0.5),
    (101, utc_timestamp("2017-01-01 08:15:01"), 20.0, 0.75),
    (101, utc_timestamp("2017-01-01 10:00:00"), 50.0, 0.25),
    (102, utc_timestamp("2017-01-11 23:55:00"), None, None),
    (102, utc_timestamp("2017-01-12 00:00:00"), 45.0, 0.5),
]
ROADS = [
    (
        101,
        "DAVIDSON",
        1,
        'The "Old"\\Pike\u2028',
        make_line_string((-86.75, 36.125), (-86.5, 36.25, 150), (-86.25, 36.375)),
    ),
    (102, "DAVIDSON", 3, "Peña Road", make_line_string((-87, 36), (-86.75, 36.125))),
    (103, "DAVIDSON", 5, None, make_line_string((-86.5, 36), (-86.5, 36.875))),
    (104, "WILSON", 2, None, make_line_string((-86, 36), (-86, 36.25))),
    (105, "DAVIDSON", 4, None, {"type": "MultiPoint", "coordinates": [[-87.0, 36.5]]}),
]


@pytest.fixture(scope="module")
def incidents(spark):
    return make_dataframe(spark, schemas.INCIDENTS, INCIDENTS)


@pytest.fixture(scope="module")
def weather(spark):
    return make_dataframe(spark, schemas.WEATHER, WEATHER)


@pytest.fixture(scope="module")
def traffic(spark):
    return make_dataframe(spark, schemas.TRAFFIC, TRAFFIC)


@pytest.fixture(scope="module")
def roads(spark):
    return make_dataframe(spark, schemas.ROADS, ROADS)


def values(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()), key=str)


def test_average_weights_incidents_by_weather_report_count(incidents, weather):
    assert join_weather(incidents, weather).count() == 11
    daily_avg_df = averages.avg_response_by_segment_and_date(incidents, weather).filter(
        "xdsegid = 101"
    )
    assert values(
        daily_avg_df, "pairs", "avg_response_time_sec", "unweighted_avg_sec"
    ) == [(3, 200, 250)]


def test_incident_counts_under_both_labels_when_stations_disagree(incidents, weather):
    label_avg_df = averages.avg_response_by_segment_and_label(
        incidents, weather
    ).filter("xdsegid = 102")
    avg_by_label = dict(values(label_avg_df, "description", "avg_response_time_sec"))
    assert avg_by_label == {"Clear Sky": 600, "Light rain": 600, None: 900}


@pytest.mark.parametrize("zone", ["UTC", "America/Chicago", "Asia/Kathmandu"])
def test_date_map_scales_to_selected_points_in_any_session_timezone(
    spark, incidents, weather, roads, zone
):
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        points = views.response_map_by_date(incidents, weather, roads)
        assert (
            values(points, "xdsegid", "marker_size")
            == [(101, 2)] * 3 + [(102, 10)] * 2 + [(103, 0)] * 2
        )
        assert values(points, "center_lat", "center_lon")[0] == pytest.approx(
            (36.25, -606.25 / 7)
        )


def test_date_map_filters_by_county_date_and_station(incidents, weather, roads):
    wilson_df = views.response_map_by_date(incidents, weather, roads, county="WILSON")
    assert values(wilson_df, "xdsegid") == [(104,)] * 2
    single_day_df = views.response_map_by_date(
        incidents, weather, roads, date(2017, 1, 1), days=0, stations=["XQAL"]
    )
    assert values(single_day_df, "xdsegid", "avg_response_time_sec") == [(101, 250)] * 3


def test_weather_map_marker_size_is_zero_when_all_averages_are_equal(
    incidents, weather, roads
):
    points = views.response_map_by_weather(incidents, weather, roads, "Light rain")
    assert (
        values(points, "marker_size", "center_lat", "center_lon")
        == [(0, 36.0625, -86.875)] * 2
    )


def test_empty_results_preserve_schema(incidents, weather, roads):
    for view, filter_value in (
        (views.response_map_by_date, date(2030, 1, 1)),
        (views.response_map_by_weather, "Hail"),
    ):
        empty_df = view(incidents, weather, roads, filter_value)
        assert (empty_df.collect(), empty_df.dtypes) == (
            [],
            view(incidents, weather, roads).dtypes,
        )


def test_null_and_nan_metrics_get_zero_size_and_are_excluded_from_scaling(spark):
    rows = [(value, 0.0, 0.0) for value in (1.0, 2.0, 5.0, NAN, None)]
    points = spark.createDataFrame(rows, "m double, lat double, lon double")
    assert sorted(row.marker_size for row in size_markers(points, "m").collect()) == [
        0,
        0,
        2,
        4,
        10,
    ]


def test_date_domain(incidents, roads):
    assert tuple(controls.date_domain(incidents, roads).first()) == (
        "2017-01-01",
        "2017-01-12",
        1483228800,
        1484179200,
    )


def test_non_line_geometries_are_quarantined_and_logged(spark, roads, tmp_path, caplog):
    assert layers.county_road_points(roads, str(tmp_path)).count() == 7
    assert values(StoredTable(spark, str(tmp_path)).read(), "xdsegid") == [(105,)]
    assert "1 roads of DAVIDSON that are not lines" in caplog.text


def test_date_range_filter_prunes_partitions(
    spark, incidents, weather, roads, tmp_path
):
    for _ in range(2):
        layers.store_daily_layer(
            layers.daily_layer(incidents, weather, roads), str(tmp_path)
        )
    assert layers.read_daily_layer(spark, str(tmp_path)).count() == 9
    week_df = layers.read_daily_layer(
        spark, str(tmp_path), (date(2017, 1, 2), date(2017, 1, 8))
    )
    assert week_df.count() == 2 and all(
        "date=2017-01-05" in file for file in week_df.inputFiles()
    )


def test_weather_label_filter_prunes_partitions(
    spark, incidents, weather, roads, tmp_path
):
    layers.store_weather_layer(
        layers.weather_layer(incidents, weather, roads), str(tmp_path)
    )
    clear_sky_df = layers.read_weather_layer(spark, str(tmp_path), "Clear Sky")
    assert values(clear_sky_df, "description") == [("Clear Sky",)] * 5
    assert (
        "= clear_sky-"
        in get_physical_plan(clear_sky_df, "formatted").partition("PartitionFilters")[2]
    )


def test_geojson_export_round_trips_and_is_overwritten_on_rerun(
    spark, incidents, weather, roads, tmp_path
):
    features = export.weather_features(incidents, weather, roads)
    export.export_features(features.limit(1), str(tmp_path))
    export.export_features(features, str(tmp_path))
    files = Path(urlparse(get_published_folder(spark, str(tmp_path))).path).glob(
        "part-*"
    )
    parsed = [
        json.loads(line)
        for file in files
        for line in file.read_text(encoding="utf-8").splitlines()
    ]

    roads_by_id = {road[0]: road for road in ROADS}
    properties = [feature["properties"] for feature in parsed]
    assert {
        (props["XDSegID"], props["description"], props["avg_response_time_sec"])
        for props in properties
    } == {
        (101, "Clear Sky", 200),
        (102, "Clear Sky", 600),
        (102, "Light rain", 600),
        (103, "Snow", None),
    }
    assert len(parsed) == 4
    for feature in parsed:
        *_, name, geometry = roads_by_id[feature["properties"]["XDSegID"]]
        assert (feature["type"], feature["properties"]["RoadName"]) == ("Feature", name)
        assert feature["geometry"] == make_line_string(
            *[position[:2] for position in geometry["coordinates"]]
        )


def test_hourly_join_matches_all_positive_speed_readings_in_hour(incidents, traffic):
    joined_df = joins.join_traffic_hourly(incidents, traffic)
    assert values(joined_df, "incident_id", "speed") == [
        (1, 20),
        (1, 30),
        (1, 40),
        (4, 45),
    ]


def test_first_in_hour_join_preserves_all_incidents(incidents, traffic):
    speeds = dict(
        values(
            joins.join_traffic_first_in_hour(incidents, traffic), "incident_id", "speed"
        )
    )
    assert speeds == dict.fromkeys(range(1, 8)) | {1: 40, 4: 45}


def test_range_join_has_no_lower_bound(incidents, traffic):
    expected = [(1, 3), (2, 5), (3, 1), (4, 1)]
    assert (
        values(
            joins.join_traffic_range(incidents, traffic).groupBy("incident_id").count(),
            "*",
        )
        == expected
    )
    assert (
        values(
            joins.summarise_traffic_history(incidents, traffic),
            "incident_id",
            "readings",
        )
        == expected
    )


def test_nearest_join_crosses_hour_and_day_boundaries_and_prefers_earlier_on_tie(
    incidents, traffic
):
    time_offsets = dict(
        values(joins.join_traffic_nearest(incidents, traffic), "incident_id", "dt")
    )
    assert time_offsets == dict.fromkeys(range(1, 8)) | {1: -300, 2: 120, 3: 1, 4: 0}
