"""Test exact percentiles and their shuffle volume for small and large groups. All data is synthetic."""

import numpy as np
import pytest
from pyspark.sql.functions import count, isnan, lit

from sirenway.operators import percentiles as exact
from sirenway.plans.traffic.slowdowns import unusual_slowdowns
from sirenway.plans.traffic.speeds import traffic_speed_profile
from sirenway.sources.schemas import INCIDENTS, TRAFFIC
from tests.support.feeds import START, WITHOUT_BROADCASTS, make_regular_traffic_feed
from tests.support.plans import get_physical_plan, rows_read, settings
from tests.support.tables import NAN, make_dataframe

LEVELS = {"p0": 0.0, "p15": 0.15, "p50": 0.5, "p100": 1.0}
GROUPS = {
    0: np.random.default_rng(0).normal(0, 1000, 300).tolist(),
    None: [float(i // 2) for i in range(400)],
    **{key: [float(i % 5 - key) for i in range(key)] for key in range(1, 12)},
}


@pytest.fixture
def mixed_groups(spark, monkeypatch):
    """Return two large and several small groups, each with a null and a NaN, plus one all-null group."""
    monkeypatch.setattr(exact, "MOST_ROWS_SORTED_WHOLE", 100)
    rows = [
        (key, value) for key, values in GROUPS.items() for value in [None, *values, NAN]
    ] + [(-1, None)]
    return spark.createDataFrame(rows, "key int, value double")


def test_with_percentiles_is_exact_for_small_and_large_groups(mixed_groups):
    result_df = exact.with_percentiles(mixed_groups, ["key"], "value", LEVELS)
    summaries = result_df.groupBy("key", "size", *LEVELS).agg(count("*")).collect()
    expected = {
        key: [len(v), *np.quantile(v, list(LEVELS.values())), len(v) + 2]
        for key, v in GROUPS.items()
    }
    by_key = {row[0]: list(row[1:]) for row in summaries}
    assert len(by_key) == len(summaries) and by_key.pop(-1) == [
        0,
        None,
        None,
        None,
        None,
        1,
    ]
    assert by_key == {
        key: pytest.approx(values, rel=1e-12) for key, values in expected.items()
    }
    assert "_bin" in get_physical_plan(result_df)


def test_slowdowns_shuffle_each_reading_twice(spark):
    traffic_df = make_regular_traffic_feed(spark, segments=10, slots=600).unionByName(
        make_dataframe(spark, TRAFFIC, [(3, START, 5.0)])
    )
    with settings(spark, WITHOUT_BROADCASTS), rows_read(spark) as metrics:
        result = unusual_slowdowns(
            traffic_df, make_dataframe(spark, INCIDENTS, [(1, 3, START)])
        ).collect()
    assert [(row.xd_id, row.speed, row.after_incident) for row in result] == [
        (3, 5.0, True)
    ]
    assert metrics.shuffled < 2.1 * 6000


def test_ranks_are_independent_of_large_group_threshold(mixed_groups, monkeypatch):
    def collect_ranks(threshold):
        monkeypatch.setattr(exact, "MOST_ROWS_SORTED_WHOLE", threshold)
        ranked_df = exact.rank_values(
            mixed_groups.filter(~isnan("value")), ["key"], "value", weight=lit(3)
        )
        return ranked_df.orderBy("key", "value").collect()

    assert collect_ranks(1) == collect_ranks(100) == collect_ranks(10_000)


def test_speed_profile_shuffles_each_reading_twice(spark):
    with settings(spark, WITHOUT_BROADCASTS), rows_read(spark) as metrics:
        profile = traffic_speed_profile(
            make_regular_traffic_feed(spark, segments=100, slots=600)
        ).collect()
    assert (
        sum(row.readings for row in profile) == 60_000
        and metrics.shuffled < 2.1 * 60_000
    )
