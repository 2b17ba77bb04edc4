"""Test the shuffle, sort and per-task costs of building time slot features. All readings are synthetic."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from sirenway.models import unreported
from sirenway.sources.schemas import INCIDENTS, ROADS, TRAFFIC, WEATHER
from tests.support.feeds import WITHOUT_BROADCASTS, make_regular_traffic_feed
from tests.support.plans import get_physical_plan, rows_read, settings
from tests.support.tables import utc_timestamp, make_dataframe


@pytest.fixture
def other_inputs(spark):
    noon = utc_timestamp("2017-01-02 12:00")
    return (
        make_dataframe(spark, INCIDENTS, [(1, 1, noon)]),
        make_dataframe(spark, WEATHER, [("KBNA", noon, "Snow")]),
        make_dataframe(spark, ROADS, [(1, "DAVIDSON", 1)]),
    )


def test_slots_are_shuffled_twice_and_sorted_three_times(spark, other_inputs):
    with settings(spark, WITHOUT_BROADCASTS):
        slots_df = unreported.build_slot_features(
            make_regular_traffic_feed(spark, segments=10, slots=500), *other_inputs
        )
        slot_sort_nodes = re.findall(
            r"Sort \[[^]]*,[^]]*\]", get_physical_plan(slots_df)
        )
        with rows_read(spark) as metrics:
            assert len(slots_df.collect()) == 4990
    assert len(slot_sort_nodes) == 3 and metrics.shuffled < 2.1 * 5000


def test_partition_size_stays_bounded_for_large_input(spark, other_inputs, monkeypatch):
    monkeypatch.setattr(unreported, "READINGS_PER_TASK", 500, raising=False)
    traffic_df = make_regular_traffic_feed(
        spark, segments=400 * spark.sparkContext.defaultParallelism, slots=5
    )
    partition_sizes_df = (
        unreported.build_slot_features(traffic_df, *other_inputs)
        .groupBy(spark_partition_id())
        .count()
    )
    assert partition_sizes_df.agg(F.max("count")).first()[0] < 750


def test_input_is_repartitioned_before_aggregation(spark, other_inputs):
    plan = get_physical_plan(
        unreported.build_slot_features(
            make_regular_traffic_feed(spark, segments=10, slots=50), *other_inputs
        )
    )
    nodes_above_scan = re.findall(
        r"HashAggregate|Exchange", plan[: plan.index("Union")]
    )
    assert nodes_above_scan[-1] == "Exchange"


def test_slot_average_weights_readings_equally_across_input_partitions(
    spark, other_inputs
):
    def make_partition(*speeds):
        timestamps = [
            utc_timestamp(f"2017-01-02 12:{minute:02d}") for minute in range(0, 30, 5)
        ]
        return make_dataframe(
            spark,
            TRAFFIC,
            [(1, timestamp, speed) for timestamp in timestamps for speed in speeds],
        ).coalesce(1)

    slots_df = unreported.build_slot_features(
        make_partition(10.0).unionByName(make_partition(40.0, 50.0, 60.0)),
        *other_inputs,
    )
    result = [
        (row.called, row.slowed_speed) for row in slots_df.orderBy("slot").collect()
    ]
    assert result == [(True, 40.0)] + [(False, 40.0)] * 4
