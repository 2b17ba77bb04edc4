"""Test the shared operators against brute-force results, using parameters the queries do not cover."""

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as example_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, timestamp_micros

from sirenway.functions import temporal
from sirenway.functions.numeric import floor_div
from sirenway.operators import traffic as joins
from sirenway.operators.inspection import profile_columns
from sirenway.operators.lookup import lookup_join
from sirenway.operators.percentiles import compute_percentiles
from sirenway.operators.timeline import (
    highest,
    join_asof,
    min_aggregate,
    aggregate_around,
    aggregate_until,
    total,
)
from sirenway.plain_sql import get_plain_sql
from sirenway.plans.inspection import queries as inspection
from sirenway.plans.maps import queries as maps
from sirenway.plans.matching import queries as matching
from sirenway.plans.spatial import queries as spatial
from sirenway.plans.traffic.speeds import traffic_speed_profile
from sirenway.plans.weather import queries as weather
from sirenway.sources.tables import Tables
from tests.support.compare import assert_matches_sql
from tests.support.plans import get_physical_plan, settings
from tests.support.tables import NAN

few_examples = example_settings(
    max_examples=6, deadline=None, derandomize=True, database=None
)
event_keys = st.tuples(
    st.sampled_from([1, 1, 2, None]),
    st.one_of(st.integers(-30, 30), st.sampled_from([0, 7, None])),
)
timelines = st.lists(event_keys, min_size=25, max_size=60)


def make_timeline_df(spark, rows):
    return spark.createDataFrame(
        [(*row, index) for index, row in enumerate(rows)],
        "key long, tick long, value long",
    )


def values_between(events, anchor, low, high):
    if None in (anchor.key, anchor.tick):
        return []
    candidates = [
        (value, tick)
        for value, (key, tick) in enumerate(events)
        if key == anchor.key and tick is not None
    ]
    return [value for value, tick in candidates if low <= tick - anchor.tick <= high]


@few_examples
@given(anchors=timelines, events=timelines, reach=st.integers(1, 12))
def test_aggregate_around_matches_brute_force(spark, anchors, events, reach):
    before = {"sum_before": total("value"), "least": min_aggregate("value")}
    after = {"sum_after": total("value")}
    result = aggregate_around(
        make_timeline_df(spark, anchors),
        make_timeline_df(spark, events),
        "key",
        reach,
        before,
        after,
    ).collect()
    assert len(result) == len(anchors)
    for row in result:
        earlier = values_between(events, row, -reach, -1)
        later = values_between(events, row, 0, reach)
        assert (row.sum_before, row.least) == (
            (sum(earlier), min(earlier)) if earlier else (None, None)
        )
        assert row.sum_after == (sum(later) if later else None)


@few_examples
@given(anchors=timelines, events=timelines, block=st.integers(1, 12))
def test_aggregate_until_matches_brute_force(spark, anchors, events, block):
    aggregates = {"added": total("value"), "most": highest("value")}
    result = aggregate_until(
        make_timeline_df(spark, anchors),
        make_timeline_df(spark, events),
        "key",
        block,
        aggregates,
    ).collect()
    assert len(result) == len(anchors)
    for row in result:
        history = values_between(events, row, -1000, 0)
        assert (row.added, row.most) == (
            (sum(history), max(history)) if history else (None, None)
        )


@few_examples
@given(anchors=timelines, events=timelines, max_age=st.integers(0, 12))
def test_join_asof_returns_latest_event(spark, anchors, events, max_age):
    joined_df = join_asof(
        make_timeline_df(spark, anchors),
        make_timeline_df(spark, events),
        "key",
        max_age,
        col("value"),
        "latest",
    )
    result = joined_df.collect()
    assert len(result) == len(anchors)
    for row in result:
        recent = values_between(events, row, -max_age, 0)
        assert row.latest == min(
            recent, key=lambda value: (-events[value][1], value), default=None
        )


def test_percentiles_are_exact(spark):
    rng = np.random.default_rng(3)
    groups = {
        "spread": rng.normal(0, 1000, 900).tolist(),
        "ties": rng.integers(-2, 3, 400).astype(float).tolist(),
        "narrow": (50 + rng.random(300) * 1e-6).tolist(),
        "single": [7.0],
        None: [-0.0, 0.0, 1e300, -1e300] * 40,
    }
    rows = [
        (name, value)
        for name, values in groups.items()
        for value in [*values, None, NAN]
    ] + [("none", None)]
    levels = {"p0": 0.0, "p15": 0.15, "p50": 0.5, "p100": 1.0}
    df = spark.createDataFrame(rows, "name string, value double")
    result_df = compute_percentiles(
        df, ["name"], "value", levels, F.sum("ties").alias("rows")
    )

    expected = {
        name: [len(v) + 2, *np.quantile(v, list(levels.values()))]
        for name, v in groups.items()
    }
    by_name = {row[0]: list(row[1:]) for row in result_df.collect()}
    assert by_name.pop("none") == [1, None, None, None, None]
    assert by_name == {
        name: pytest.approx(values, rel=1e-12) for name, values in expected.items()
    }


def test_binned_median_of_large_group_exactly_matches_small_group(spark):
    def compute_median(num_rows):
        df = spark.range(num_rows).select(
            lit(0).alias("key"),
            ((col("id") - num_rows // 2) * 0.1 + 0.7).alias("value"),
        )
        return compute_percentiles(df, ["key"], "value", {"median": 0.5})

    large_group_df = compute_median(300_000)
    assert large_group_df.first() == compute_median(
        2
    ).first() and "percentile(" not in get_physical_plan(large_group_df)


def test_speed_profile_scans_traffic_once(spark, awkward_dir):
    traffic_df = Tables(spark, awkward_dir).traffic()
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    assert (
        traffic_speed_profile(
            traffic_df.mapInArrow(count_rows, traffic_df.schema)
        ).collect()
        and rows_scanned.value == traffic_df.count()
    )


@pytest.mark.parametrize("tolerance", [0, 1, 700])
def test_nearest_join_with_custom_tolerance(spark, awkward_dir, tolerance):
    tables = Tables(spark, awkward_dir)
    joined_df = joins.join_traffic_nearest(
        tables.incidents(), tables.traffic(), tolerance
    )
    sql = get_plain_sql(matching.join_traffic_nearest).replace(
        "<= 300", f"<= {tolerance}"
    )
    assert_matches_sql(
        joined_df.select("incident_id", "xdsegid", "time_utc", *joins.PAIR_COLUMNS[2:]),
        awkward_dir,
        sql,
    )


@pytest.mark.parametrize(("before", "after"), [(0, 0), (-60, 7200), (100_000, -1)])
def test_band_join_with_custom_bounds(spark, awkward_dir, before, after):
    tables = Tables(spark, awkward_dir)
    joined_df = joins.join_traffic_band(
        tables.incidents(), tables.traffic(), before, after
    )
    sql = get_plain_sql(matching.join_traffic_band).replace(
        "-900 AND 300", f"{-before} AND {after}"
    )
    assert_matches_sql(joined_df.select(*joins.PAIR_COLUMNS), awkward_dir, sql)


@pytest.mark.parametrize("after", [300, -7200])
def test_range_join_returns_full_history(spark, awkward_dir, after):
    tables = Tables(spark, awkward_dir)
    joined_df = joins.join_traffic_range(tables.incidents(), tables.traffic(), after)
    sql = get_plain_sql(matching.join_traffic_band).replace(
        "BETWEEN -900 AND 300", f"<= {after}"
    )
    assert_matches_sql(joined_df.select(*joins.PAIR_COLUMNS), awkward_dir, sql)


def test_lookup_join_supports_mixed_integer_keys_and_optional_null_matching(spark):
    df = spark.createDataFrame([(1,), (2,), (None,)], "KEY int")
    lookup_df = spark.createDataFrame(
        [(1, "one"), (2**32 + 2, "large"), (None, "none")], "key long, name string"
    )
    assert dict(lookup_join(df, lookup_df, ["key"], "left").collect()) == {
        1: "one",
        2: None,
        None: None,
    }
    assert dict(lookup_join(lookup_df, df, ["key"], match_nulls=True).collect()) == {
        1: "one",
        None: "none",
    }


def test_lookup_join_allows_aqe_skew_optimization(spark):
    skewed_df = spark.range(60_000, numPartitions=8).select(
        greatest(col("id") % 3000, lit(1000)).alias("key"), "id"
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, skew_join_conf):
        joined_df = (
            lookup_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
            .groupBy("key")
            .agg(F.sum("id"), F.max("count"))
        )
        assert len(joined_df.collect()) == 2000
        assert "skew=true" in get_physical_plan(joined_df)


def test_date_map_pushes_down_filters_and_prunes_columns(spark, sample_dir):
    plan = get_physical_plan(maps.response_map_by_date(spark, sample_dir), "formatted")
    for pushed_filter in (
        "LessThan(time_utc",
        "LessThan(timestamp_utc",
        "In(station_id",
        "EqualTo(county,DAVIDSON)",
    ):
        assert pushed_filter in plan
    assert "road_name" not in plan and "latitude" not in plan


def test_date_window_filter_is_pushed_down_to_both_scans(spark, sample_dir):
    plan = get_physical_plan(
        inspection.filter_date_window(spark, sample_dir), "formatted"
    )
    assert "LessThan(time_utc" in plan and "LessThan(timestamp_utc" in plan


def test_distinct_values_excludes_null_timestamps(spark, awkward_dir):
    assert all(
        None not in row
        for row in inspection.distinct_values(spark, awkward_dir).collect()
    )


@pytest.mark.parametrize(
    "query", [weather.slowest_segments_by_weather, spatial.sample_map_points]
)
def test_top_n_limit_is_applied_before_shuffle(spark, sample_dir, query):
    limit_nodes = [
        node
        for node in get_physical_plan(query(spark, sample_dir)).splitlines()
        if "WindowGroupLimit" in node
    ]
    assert any("Partial" in node for node in limit_nodes)


def test_timestamps_before_1970_and_after_2038(spark):
    timestamp = timestamp_micros(lit(-1))
    row = spark.range(1).select(
        temporal.date_to_label(temporal.event_date(timestamp)),
        temporal.event_hour(timestamp),
        temporal.seconds_between(timestamp, timestamp_micros(lit(0))),
        temporal.iso_to_epoch(lit("2040-01-01")),
        temporal.epoch_to_label(lit(2208988800)),
        floor_div(lit(2**60 - 1), 2**30),
    )
    assert tuple(row.first()) == (
        "1969-12-31",
        23,
        1,
        2208988800,
        "2040-01-01",
        2**30 - 1,
    )


def test_profile_columns_excludes_null_and_nan_from_value_counts(spark):
    rows = [(1.0, "", []), (NAN, None, None), (None, "x", [1])]
    df = spark.createDataFrame(rows, "A double, `b.c` string, d array<int>")
    assert [tuple(row) for row in profile_columns(df).collect()] == [
        ("a", "double", 3, 1),
        ("b.c", "string", 3, 2),
        ("d", "array<int>", 3, 2),
    ]
