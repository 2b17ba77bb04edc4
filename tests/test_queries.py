"""Test the catalog queries for parity with their plain SQL, empty-table handling and physical plan shape."""

import json

import pytest

from sirenway.catalog import load_all_queries
from sirenway.plain_sql import get_plain_sql
from tests.support.compare import assert_matches_sql, sql_rows
from tests.support.plans import get_physical_plan

QUERIES = load_all_queries()
WITH_SQL = [name for name, query in QUERIES.items() if get_plain_sql(query)]


@pytest.mark.parametrize("name", WITH_SQL)
def test_query_matches_plain_sql(spark, data_dir, name):
    result_df = QUERIES[name](spark, data_dir)
    assert_matches_sql(result_df, data_dir, get_plain_sql(QUERIES[name]))
    plan = get_physical_plan(result_df)
    assert not [
        node
        for node in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
        if node in plan
    ]


@pytest.mark.parametrize("name", QUERIES)
def test_query_accepts_empty_tables(spark, empty_dir, name):
    result_df = QUERIES[name](spark, empty_dir)
    if name in WITH_SQL:
        assert_matches_sql(result_df, empty_dir, get_plain_sql(QUERIES[name]))
    else:
        assert len(result_df.collect()) == (9 if name == "response_regression" else 0)


def test_geojson_export_round_trips_roads_and_averages(spark, data_dir):
    sql = f"""
        SELECT xdsegid, description, avg_response_time_sec, road_name, geometry.coordinates
        FROM ({get_plain_sql(QUERIES["avg_response_by_segment_weather"])}) JOIN roads USING (xdsegid)
        WHERE description IS NOT NULL AND county = 'DAVIDSON'
          AND geometry.type = 'LineString' AND len(geometry.coordinates) >= 2
    """
    exported = sorted(QUERIES["export_map_geojson"](spark, data_dir).collect())
    for row, (segment_id, description, average, road_name, positions) in zip(
        exported, sorted(sql_rows(data_dir, sql)), strict=True
    ):
        average = pytest.approx(average)
        assert row[:3] == (segment_id, description, average)
        assert json.loads(row.feature) == {
            "type": "Feature",
            "geometry": {
                "type": "LineString",
                "coordinates": [position[:2] for position in positions],
            },
            "properties": {
                "XDSegID": segment_id,
                "RoadName": road_name,
                "description": description,
                "avg_response_time_sec": average,
            },
        }
