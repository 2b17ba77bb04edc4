"""Tests that compare sketch and bootstrap estimates with exact results."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_seconds

from sirenway.kernels.resampling import draw_ranks
from sirenway.plans.estimates import bootstrap, queries, sketches
from sirenway.sources.tables import Tables
from tests.support.compare import sql_rows

POSITIVE_SPEED_FILTER = (
    "if(isnan(speed), NULL, speed) > 0 AND measurement_tstamp IS NOT NULL"
)


def assert_quantile_ranks(values, estimates, probabilities):
    values = np.array(values)
    assert list(estimates) == sorted(estimates)
    for estimate, probability in zip(estimates, probabilities):
        assert (values < estimate).mean() <= probability + 0.01 and (
            values <= estimate
        ).mean() >= probability - 0.01


def assert_group_quantiles(result_df, groups, probabilities):
    values_by_group = {(key_a, key_b): values for key_a, key_b, values in groups}
    rows = result_df.collect()
    assert len(rows) == len(values_by_group) > 0
    for key_a, key_b, count, *estimates in rows:
        assert count == len(values_by_group[key_a, key_b])
        assert_quantile_ranks(values_by_group[key_a, key_b], estimates, probabilities)


def test_speed_percentiles(spark, data_dir):
    sql = f"""
        SELECT frc, hour(measurement_tstamp), list(speed)
        FROM traffic LEFT JOIN roads ON xdsegid = xd_id WHERE {POSITIVE_SPEED_FILTER} GROUP BY ALL
    """
    assert_group_quantiles(
        queries.approx_speed_percentiles(spark, data_dir),
        sql_rows(data_dir, sql),
        [0.15, 0.5, 0.85],
    )


def test_window_percentiles(spark, data_dir):
    sql = """
        WITH calls AS (
            SELECT county, time_utc::DATE AS date, response_time_sec FROM incidents JOIN roads USING (xdsegid)
            WHERE NOT isnan(response_time_sec)
        )
        SELECT d.county, d.date, list(response_time_sec)
        FROM (SELECT DISTINCT county, date FROM calls) d
        JOIN calls c ON c.county = d.county AND abs(c.date - d.date) <= 10
        GROUP BY ALL
    """
    assert_group_quantiles(
        queries.approx_window_response_percentiles(spark, data_dir),
        sql_rows(data_dir, sql),
        [0.5, 0.9],
    )


def test_window_percentiles_when_input_exceeds_sketch_capacity(spark):
    response_time = col("id").cast("double").alias("response_time_sec")
    incidents_df = spark.range(400_000).select(
        lit(1).alias("xdsegid"),
        timestamp_seconds("id").alias("time_utc"),
        response_time,
    )
    roads_df = spark.createDataFrame([(1, "WILSON")], "xdsegid int, county string")
    for row in sketches.window_response_percentiles(incidents_df, roads_df).collect():
        assert_quantile_ranks(range(400_000), [row.p50_sec, row.p90_sec], [0.5, 0.9])


def test_reporting_segments(spark, data_dir):
    sql = f"SELECT measurement_tstamp::DATE, list(xd_id) FROM traffic WHERE {POSITIVE_SPEED_FILTER} AND xd_id IS NOT NULL GROUP BY 1"
    segments_by_day = dict(sql_rows(data_dir, sql))
    expected = {}
    for day, segments in segments_by_day.items():
        window_segments = set().union(
            *[
                ids
                for other_day, ids in segments_by_day.items()
                if abs((other_day - day).days) <= 10
            ]
        )
        expected[day] = (
            len(segments),
            *[
                pytest.approx(len(ids), rel=0.03)
                for ids in (set(segments), window_segments)
            ],
        )
    assert {
        row[0]: tuple(row[1:])
        for row in queries.approx_reporting_segments(spark, data_dir).collect()
    } == expected


def test_segment_estimates_ignore_row_order_and_duplicates(spark):
    readings_df = spark.range(20_000, numPartitions=1).selectExpr(
        "id AS xd_id",
        "timestamp_seconds(id * 10) AS measurement_tstamp",
        "50d AS speed",
        "0d AS congestion",
    )
    variants = (
        readings_df,
        readings_df.sortWithinPartitions(F.hash("xd_id")),
        readings_df.union(readings_df).repartition(16),
    )
    baseline, *others = [
        sorted(sketches.reporting_segments(df).drop("readings").collect())
        for df in variants
    ]
    assert others == [baseline, baseline]
    assert baseline[0].window_segments == pytest.approx(20_000, rel=0.03)


def test_bootstrap_confidence_interval_is_within_expected_ranks(spark, data_dir):
    sql = """
        SELECT description, list(response_time_sec ORDER BY response_time_sec) FROM (
            SELECT DISTINCT incident_id, description, response_time_sec
            FROM incidents JOIN weather ON date_trunc('hour', timestamp_utc) = date_trunc('hour', time_utc)
            WHERE station_id IN ('KBNA', 'KJWN') AND description IS NOT NULL AND NOT isnan(response_time_sec)
        ) GROUP BY 1
    """
    response_times_by_label = dict(sql_rows(data_dir, sql))
    rows = queries.bootstrap_p90_by_weather(spark, data_dir).collect()
    assert len(rows) == len(response_times_by_label)
    for label, sample_size, p90, ci_lower, ci_upper in rows:
        response_times = response_times_by_label[label]
        rank_stddev = math.sqrt(0.09 * sample_size)
        assert (sample_size, p90) == (
            len(response_times),
            pytest.approx(np.quantile(response_times, 0.9)),
        )
        assert response_times[0] <= ci_lower <= ci_upper <= response_times[-1]
        if sample_size >= 200:
            for bound, (min_z, max_z) in (
                (ci_lower, (-3.5, -0.75)),
                (ci_upper, (0.75, 3.5)),
            ):
                assert (
                    response_times[
                        math.floor(0.9 * sample_size + min_z * rank_stddev) - 1
                    ]
                    <= bound
                )
                assert (
                    bound
                    <= response_times[
                        math.ceil(0.9 * sample_size + max_z * rank_stddev) - 1
                    ]
                )


def test_bootstrap_is_deterministic_for_fixed_seed(spark, sample_dir):
    tables = Tables(spark, sample_dir)

    def run_bootstrap(incidents_df, seed):
        return sorted(
            bootstrap.bootstrap_p90_by_weather(
                incidents_df, tables.weather(), seed=seed
            ).collect()
        )

    assert (
        run_bootstrap(tables.incidents(), 1)
        == run_bootstrap(tables.incidents().repartition(5), 1)
        != run_bootstrap(tables.incidents(), 2)
    )


def test_draw_ranks_matches_explicit_resampling_distribution():
    sample_size, num_resamples = 25, 40_000
    (draws,) = draw_ranks(
        [pd.DataFrame([("Snow", sample_size, 7)])], 0.9, num_resamples
    )
    actual_ranks = (draws["rank"] * draws["share"]).groupby(draws["resample"]).sum()
    expected_ranks = np.quantile(
        np.random.default_rng(8).integers(0, sample_size, (num_resamples, sample_size)),
        0.9,
        axis=1,
    )
    for bound in np.arange(12.1, sample_size, 0.5):
        assert (actual_ranks < bound).mean() == pytest.approx(
            (expected_ranks < bound).mean(), abs=0.015
        )
