"""Tests that compare regressions with NumPy, evaluate models on holdout data and recover known synthetic effects."""

import math
from datetime import timedelta

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, unix_seconds, when

from sirenway.models import clusters, metrics, queries, weather_effects
from sirenway.models.kmeans import find_centres
from sirenway.sources.schemas import WEATHER_MEASURES
from sirenway.sources.tables import Tables
from sirenway.storage.table import StoredTable
from tests.support.compare import TABLE_NAMES, run_sql, sql_rows
from tests.support.tables import utc_timestamp, make_line_string, write_tables

CUTOFF = "TIMESTAMPTZ '2017-01-16 00:00:00+00'"
POSITIVE_RESPONSE_TIME_FILTER = (
    "if(isnan(response_time_sec), NULL, response_time_sec) > 0"
)


def copy_tables_with_overrides(source, folder, **sql_overrides):
    """Copy the tables from `source` to `folder`, replacing each overridden table with its SQL query result."""
    for name in TABLE_NAMES:
        pq.write_table(
            run_sql(source, sql_overrides.get(name, f"FROM {name}")),
            folder / f"{name}.parquet",
        )
    return str(folder)


def to_indexed_pandas(df, *index_cols):
    return (
        df.toArrow()
        .to_pandas()
        .set_index(list(index_cols), verify_integrity=True)
        .sort_index()
    )


@pytest.fixture(scope="module")
def other_outcomes_dir(sample_dir, tmp_path_factory):
    incidents_sql = f"""
        SELECT * REPLACE (
            if(time_utc >= {CUTOFF}, 9999 - response_time_sec, response_time_sec) AS response_time_sec,
            if(time_utc >= {CUTOFF}, received_at - INTERVAL 30 DAY, received_at) AS received_at
        ) FROM incidents
    """
    return copy_tables_with_overrides(
        sample_dir, tmp_path_factory.mktemp("outcomes"), incidents=incidents_sql
    )


def test_regression_matches_numpy(spark, data_dir):
    avg_exprs = ", ".join(
        f"avg({name}) FILTER (NOT isnan({name})) AS {name}" for name in WEATHER_MEASURES
    )
    sql = f"""
        WITH hourly AS (
            SELECT date_trunc('hour', timestamp_utc) AS hour_start, {avg_exprs}
            FROM weather WHERE station_id IN ('KBNA', 'KJWN') GROUP BY 1
        )
        SELECT 1, temp_c, precip_mm, wind_mps, vis_km, frc = 2, frc = 3, frc = 4, frc = 5, response_time_sec
        FROM incidents JOIN roads USING (xdsegid) JOIN hourly ON hour_start = date_trunc('hour', time_utc)
        WHERE frc BETWEEN 1 AND 5 AND {POSITIVE_RESPONSE_TIME_FILTER}
    """
    rows = np.array(
        [row for row in sql_rows(data_dir, sql) if None not in row], dtype=float
    )
    design = rows[:, :-1]
    coefficients, (rss,), *_ = np.linalg.lstsq(design, np.log(rows[:, -1]))
    std_errors = np.sqrt(
        np.diag(np.linalg.inv(design.T @ design)) * rss / (len(rows) - 9)
    )
    terms = [
        "intercept",
        "temp_c",
        "precip_mm",
        "wind_mps",
        "vis_km",
        "frc_2",
        "frc_3",
        "frc_4",
        "frc_5",
    ]
    actual = {
        row[0]: tuple(row[1:])
        for row in queries.response_regression(spark, data_dir).collect()
    }
    assert actual == {
        term: pytest.approx((coefficient, std_error, len(rows)), rel=1e-8)
        for term, coefficient, std_error in zip(terms, coefficients, std_errors)
    }


def test_within_segment_effects_match_dummy_variable_regression(spark, data_dir):
    sql = f"""
        SELECT DISTINCT incident_id, xdsegid, hour(time_utc) AS hour, description, response_time_sec
        FROM incidents JOIN weather ON date_trunc('hour', timestamp_utc) = date_trunc('hour', time_utc)
        WHERE station_id IN ('KBNA', 'KJWN') AND description IS NOT NULL AND xdsegid IS NOT NULL AND {POSITIVE_RESPONSE_TIME_FILTER}
    """
    incidents_pdf = run_sql(data_dir, sql).to_pandas()
    design = pd.get_dummies(
        incidents_pdf[["xdsegid", "hour", "description"]].astype(str), dtype=float
    )
    effects = dict(
        zip(
            design,
            np.linalg.lstsq(design, np.log(incidents_pdf["response_time_sec"]))[0],
        )
    )
    expected = {
        label: (
            count,
            pytest.approx(
                math.exp(
                    effects[f"description_{label}"] - effects["description_Clear Sky"]
                )
            ),
        )
        for label, count in incidents_pdf["description"].value_counts().items()
    }
    actual = queries.weather_effect_within_segments(spark, data_dir).collect()
    assert {row[0]: tuple(row[1:]) for row in actual} == expected


def test_unidentifiable_effect_is_null(spark, tmp_path):
    labels = {1: "Clear Sky", 2: "Snow", 3: "Fog"}
    weather = [
        ("KBNA", utc_timestamp(f"2017-01-0{day} 08:00"), label)
        for day, label in labels.items()
    ]
    incidents = [
        (day, 9 if day == 3 else 7, utc_timestamp(f"2017-01-0{day} 08:30"), 100.0 * day)
        for day in labels
    ]
    result_df = queries.weather_effect_within_segments(
        spark, write_tables(tmp_path, incidents=incidents, weather=weather)
    )
    assert {row[0]: row[2] for row in result_df.collect()} == {
        "Clear Sky": 1,
        "Snow": pytest.approx(2),
        "Fog": None,
    }


def test_high_cardinality_label_effects_match_dense_regression(spark, tmp_path):
    rng = np.random.default_rng(2)
    num_labels = 2500
    num_segments = 150
    hours = np.repeat(np.arange(2 * num_labels + 300), 2)
    label_ids = np.concatenate(
        [rng.permutation(num_labels), rng.permutation(num_labels), np.zeros(300, int)]
    )[hours]
    segment_ids = rng.integers(num_segments, size=len(hours))
    log_response_times = (
        5 + np.sin(label_ids) / 3 + np.cos(segment_ids) + rng.normal(0, 0.2, len(hours))
    )
    label_names = [
        "Clear Sky",
        *(f"label {label_id}" for label_id in range(1, num_labels)),
    ]
    times = [
        utc_timestamp("2017-01-01") + timedelta(hours=hour) for hour in hours.tolist()
    ]
    incidents = list(
        zip(
            range(len(hours)),
            segment_ids.tolist(),
            times,
            np.exp(log_response_times).tolist(),
        )
    )
    weather = [
        ("KBNA", time, label_names[label_id])
        for time, label_id in zip(times, label_ids)
    ]
    incidents.append((-1, num_segments, utc_timestamp("2016-01-01"), 60.0))
    weather.append(("KBNA", utc_timestamp("2016-01-01"), "on a segment of its own"))

    design = np.hstack(
        [
            np.eye(num_labels)[label_ids, 1:],
            np.eye(24)[hours % 24, 1:],
            np.eye(num_segments)[segment_ids],
        ]
    )
    effects = [
        0,
        *np.linalg.solve(design.T @ design, design.T @ log_response_times)[
            : num_labels - 1
        ],
    ]
    result_df = queries.weather_effect_within_segments(
        spark, write_tables(tmp_path, incidents=incidents, weather=weather)
    )
    factors = dict(result_df.select("description", "delay_factor").collect())
    assert factors.pop("on a segment of its own") is None
    assert factors == pytest.approx(dict(zip(label_names, np.exp(effects))), rel=1e-6)


def test_traffic_delay_is_null_without_traffic_data(spark, tmp_path):
    weather = [
        ("KBNA", utc_timestamp("2017-01-01 08:00"), "Clear Sky"),
        ("KBNA", utc_timestamp("2017-01-02 08:00"), "Snow"),
    ]
    incidents = [
        (day, 7, utc_timestamp(f"2017-01-0{day} 08:30"), 100.0 * day) for day in (1, 2)
    ]
    result_df = queries.weather_delay_attribution(
        spark, write_tables(tmp_path, incidents=incidents, weather=weather)
    )
    delays_df = result_df.sort("incident_id").select(
        "direct_delay_sec", "traffic_delay_sec", "weather_delay_sec"
    )
    assert delays_df.collect() == [(0, 0, 0), (pytest.approx(100), None, None)]


def test_attribution_recovers_known_direct_and_traffic_effects(spark, tmp_path):
    rng = np.random.default_rng(9)
    incidents = []
    readings = []
    weather = []
    for hour in range(600):
        hour_start = utc_timestamp("2017-01-01") + timedelta(hours=hour)
        is_snow = rng.random() < 0.3
        weather.append(("KBNA", hour_start, "Snow" if is_snow else "Clear Sky"))
        for segment_id in range(3):
            congestion = 0.1 * segment_id + 0.2 * is_snow + 0.2 * rng.random()
            readings.append(
                (segment_id, hour_start + timedelta(minutes=20), 30.0, congestion)
            )
            response_time = (
                200 * (1 + segment_id) * math.exp(0.3 * is_snow + 0.5 * congestion)
            )
            incidents.append(
                (
                    len(incidents),
                    segment_id,
                    hour_start + timedelta(minutes=25),
                    response_time,
                )
            )
    incidents += [
        (-1, 0, None, 100.0),
        (-2, 0, utc_timestamp("2017-01-01 00:30"), -5.0),
    ]
    tables = Tables(
        spark,
        write_tables(tmp_path, incidents=incidents, traffic=readings, weather=weather),
    )
    inputs = tables.incidents(), tables.weather(), tables.traffic(), tables.roads()
    result_pdf = to_indexed_pandas(
        weather_effects.weather_delay_attribution(*inputs), "incident_id"
    )

    assert (
        len(result_pdf) == len(incidents)
        and result_pdf.loc[[-1, -2], "weather_delay_sec"].isna().all()
    )
    assert (
        result_pdf.loc[0:].query("description == 'Clear Sky'").filter(like="delay") == 0
    ).all(axis=None)
    snow_pdf = result_pdf.loc[0:].query("description == 'Snow'")
    assert np.allclose(
        snow_pdf["response_time_sec"] / snow_pdf["clear_sky_sec"],
        math.exp(0.4),
        rtol=0.01,
    )
    assert np.allclose(
        snow_pdf["traffic_delay_sec"] / snow_pdf["weather_delay_sec"], 0.25, atol=0.01
    )
    assert np.allclose(
        snow_pdf["direct_delay_sec"] + snow_pdf["traffic_delay_sec"],
        snow_pdf["weather_delay_sec"],
    )


def test_response_predictions_beat_median_baseline_without_target_leakage(
    spark, sample_dir, other_outcomes_dir
):
    predicted = to_indexed_pandas(
        queries.predict_response_time(spark, sample_dir), "incident_id"
    )["predicted_sec"]
    holdout_sql = f"SELECT incident_id, response_time_sec FROM incidents WHERE time_utc >= {CUTOFF}"
    train_median_sql = f"SELECT median(response_time_sec) FROM incidents WHERE time_utc < {CUTOFF} AND {POSITIVE_RESPONSE_TIME_FILTER}"
    actual = pd.Series(dict(sql_rows(sample_dir, holdout_sql)))
    median = sql_rows(sample_dir, train_median_sql)[0][0]
    assert set(predicted.index) == set(actual.index) and (predicted > 0).all()
    actual = actual[actual > 0]
    assert (predicted - actual).abs().mean() < 0.85 * (median - actual).abs().mean()
    perturbed_predictions = to_indexed_pandas(
        queries.predict_response_time(spark, other_outcomes_dir), "incident_id"
    )["predicted_sec"]
    assert np.allclose(predicted, perturbed_predictions, rtol=1e-9)


def test_risk_ranks_slow_responses_first_without_target_leakage(
    spark, sample_dir, other_outcomes_dir
):
    scored_df = queries.slow_response_risk(spark, sample_dir)
    scored_pdf = to_indexed_pandas(scored_df, "incident_id")
    slow_scores, fast_scores = (
        scored_pdf.loc[scored_pdf["was_slow"].isin([outcome]), "risk"].to_numpy()
        for outcome in (True, False)
    )
    auc = (np.sign(slow_scores[:, None] - fast_scores).mean() + 1) / 2
    assert scored_pdf["risk"].between(0, 1).all() and auc > 0.75
    assert metrics.area_under_roc(scored_df, "was_slow", "risk") == pytest.approx(auc)
    perturbed_pdf = to_indexed_pandas(
        queries.slow_response_risk(spark, other_outcomes_dir), "incident_id"
    )
    assert np.allclose(scored_pdf["risk"], perturbed_pdf["risk"], rtol=1e-8)


def test_speed_forecast_beats_segment_mean_without_lookahead(
    spark, sample_dir, tmp_path
):
    forecast_pdf = to_indexed_pandas(
        queries.forecast_segment_speed(spark, sample_dir), "hour_start", "xd_id"
    )
    sql = f"""
        WITH hours AS (
            SELECT date_trunc('hour', measurement_tstamp) AS hour_start, xd_id, avg(speed) AS actual_speed,
                   if(hour_start < {CUTOFF}, actual_speed, NULL) AS trained
            FROM traffic WHERE speed > 0 AND xd_id IS NOT NULL GROUP BY 1, 2
        )
        SELECT hour_start, xd_id, actual_speed,
               coalesce(avg(trained) OVER (PARTITION BY xd_id), avg(trained) OVER ()) AS baseline_speed
        FROM hours QUALIFY hour_start >= {CUTOFF} ORDER BY 1, 2
    """
    assert np.allclose(
        forecast_pdf[["actual_speed", "baseline_speed"]],
        [row[2:] for row in sql_rows(sample_dir, sql)],
    )
    mae = forecast_pdf.sub(forecast_pdf["actual_speed"], axis=0).abs().mean()
    assert mae["predicted_speed"] < 0.8 * mae["baseline_speed"]

    perturbation_start = "2017-01-20 15:00:00+00"
    sql_overrides = {
        "traffic": f"SELECT * REPLACE (if(measurement_tstamp >= '{perturbation_start}', speed / 3, speed) AS speed) FROM traffic",
        "weather": f"""
            SELECT * REPLACE (if(timestamp_utc >= '{perturbation_start}', 'Heavy snow', description) AS description) FROM weather
        """,
    }
    perturbed_dir = copy_tables_with_overrides(sample_dir, tmp_path, **sql_overrides)
    perturbed_pdf = to_indexed_pandas(
        queries.forecast_segment_speed(spark, perturbed_dir), "hour_start", "xd_id"
    )
    assert np.allclose(
        *[
            pdf.loc[: pd.Timestamp(perturbation_start), "predicted_speed"]
            for pdf in (forecast_pdf, perturbed_pdf)
        ],
        rtol=1e-9,
    )


def test_count_forecast_beats_mean_baseline_without_lookahead(
    spark, sample_dir, tmp_path
):
    forecast_pdf = to_indexed_pandas(
        queries.forecast_incident_counts(spark, sample_dir), "xdsegid", "date"
    )
    sql = f"""
        SELECT count(DISTINCT xdsegid), count(*) FILTER (time_utc >= {CUTOFF})
        FROM roads LEFT JOIN incidents USING (xdsegid)
    """
    ((road_count, incident_count),) = sql_rows(sample_dir, sql)
    actual = forecast_pdf["incidents"]
    assert (len(forecast_pdf), actual.sum()) == (14 * road_count, incident_count)

    def poisson_deviance(predicted):
        return (
            actual * np.log(np.maximum(actual, 1) / predicted) - actual + predicted
        ).sum()

    assert poisson_deviance(
        forecast_pdf["expected_incidents"]
    ) < 0.75 * poisson_deviance(actual.mean())
    train_only_dir = copy_tables_with_overrides(
        sample_dir, tmp_path, incidents=f"FROM incidents WHERE time_utc < {CUTOFF}"
    )
    train_only_forecast_pdf = to_indexed_pandas(
        queries.forecast_incident_counts(spark, train_only_dir), "xdsegid", "date"
    )
    assert np.allclose(
        forecast_pdf["expected_incidents"],
        train_only_forecast_pdf["expected_incidents"],
        rtol=1e-9,
    )


def test_days_without_incidents_lower_count_forecast(spark, tmp_path):
    incidents = [
        (day, 1, utc_timestamp("2017-01-16") - timedelta(day))
        for day in range(4, 29, 4)
    ]
    forecast_df = queries.forecast_incident_counts(
        spark, write_tables(tmp_path, incidents=incidents, roads=[(1, None, 3)])
    )
    assert forecast_df.agg(avg("expected_incidents")).first()[0] == pytest.approx(
        0.25, rel=0.05
    )


@pytest.mark.parametrize("history", ["awkward", "none", "one_row"])
@pytest.mark.parametrize(
    ("query", "column"),
    [
        (queries.predict_response_time, "predicted_sec"),
        (queries.slow_response_risk, "risk"),
        (queries.forecast_segment_speed, "predicted_speed"),
        (queries.forecast_incident_counts, "expected_incidents"),
    ],
)
def test_scores_are_finite_with_edge_case_training_data(
    spark, awkward_dir, tmp_path, query, column, history
):
    max_train_rows = {"awkward": 10**6, "none": 0, "one_row": 1}[history]
    sql_overrides = {
        name: f"FROM {name} WHERE {time_col} >= {CUTOFF} UNION ALL (FROM {name} WHERE {time_col} < {CUTOFF} LIMIT {max_train_rows})"
        for name, time_col in (
            ("incidents", "time_utc"),
            ("traffic", "measurement_tstamp"),
        )
    }
    scores = (
        query(spark, copy_tables_with_overrides(awkward_dir, tmp_path, **sql_overrides))
        .select(column)
        .toPandas()[column]
    )
    assert len(scores) and np.isfinite(scores).all()
    assert scores.between(0, 1).all() if column == "risk" else (scores > 0).all()


def test_training_handles_extreme_response_times(spark, tmp_path):
    incidents = [
        (1, 1, utc_timestamp("2017-01-01"), 1e300),
        (2, 1, utc_timestamp("2017-01-02"), 1e-300),
        (3, None, utc_timestamp("2017-01-20")),
    ]
    (row,) = queries.predict_response_time(
        spark, write_tables(tmp_path, incidents=incidents)
    ).collect()
    assert 0 < row.predicted_sec < math.inf


def test_segments_are_assigned_to_nearest_centroid(spark, sample_dir, tmp_path):
    bucket_mean_template = "coalesce(avg(congestion) FILTER (hour(measurement_tstamp) // 3 = {}), avg(congestion))"
    bucket_exprs = [bucket_mean_template.format(bucket) for bucket in range(8)]
    sql = f"""
        SELECT xd_id, count(*), {", ".join(bucket_exprs)} FROM traffic
        WHERE xd_id IS NOT NULL AND measurement_tstamp IS NOT NULL AND NOT isnan(congestion)
        GROUP BY 1 HAVING count(*) >= 50 ORDER BY 1
    """
    expected_rows = sql_rows(sample_dir, sql)
    actual_rows = sorted(
        clusters.cluster_segments_by_traffic(
            Tables(spark, sample_dir).traffic(), str(tmp_path)
        ).collect()
    )
    assert [row[:2] for row in actual_rows] == [row[:2] for row in expected_rows]

    profiles = np.array([row[2:] for row in expected_rows])
    cluster_ids = np.array([row.cluster_id for row in actual_rows])
    centroids = np.array(
        [profiles[cluster_ids == cluster_id].mean(axis=0) for cluster_id in range(4)]
    )
    assert np.allclose(
        centroids,
        [row[2:] for row in sorted(StoredTable(spark, str(tmp_path)).read().collect())],
    )
    assert (
        ((profiles[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == cluster_ids
    ).mean() >= 0.99
    assert ((profiles - centroids[cluster_ids]) ** 2).sum() < 0.7 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()


def test_incidents_are_assigned_to_nearest_staging_site(spark, sample_dir, tmp_path):
    tables = Tables(spark, sample_dir)
    assignments_pdf = to_indexed_pandas(
        clusters.staging_sites(tables.incidents(), tables.roads(), str(tmp_path)),
        "incident_id",
    )
    sql = """
        SELECT latitude, longitude * 0.81 FROM incidents JOIN roads USING (xdsegid)
        WHERE county = 'DAVIDSON' AND latitude <> 0 AND longitude <> 0 ORDER BY incident_id
    """
    coordinates = np.array(sql_rows(sample_dir, sql))
    sites_pdf = to_indexed_pandas(StoredTable(spark, str(tmp_path)).read(), "site_id")
    squared_distances = (
        (
            coordinates[:, None]
            - sites_pdf[["site_lat", "site_lon"]].to_numpy() * [1, 0.81]
        )
        ** 2
    ).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == assignments_pdf["site_id"]).all()
    assert list(sites_pdf["incidents"]) == list(
        np.bincount(assignments_pdf["site_id"], minlength=8)
    )
    assert (
        squared_distances.min(axis=1).sum()
        < 0.2 * ((coordinates - coordinates.mean(axis=0)) ** 2).sum()
    )


@pytest.mark.parametrize("distinct", [1, 3, 8, 9])
def test_centroid_count_is_min_of_k_and_distinct_points(spark, distinct):
    well_separated_x = when(col("id") < distinct, F.pow(10.0, "id")).otherwise(1.0)
    centroids = find_centres(
        spark.range(300).select(well_separated_x.alias("x"), lit(0.0).alias("y")),
        ["x", "y"],
        8,
    )
    assert len(set(centroids)) == min(distinct, 8)


def test_removed_incidents_are_detected_as_unreported(spark, sample_dir, tmp_path):
    removed_filter = "hash(xdsegid, time_utc::DATE) % 4 = 0"
    input_dir = copy_tables_with_overrides(
        sample_dir, tmp_path, incidents=f"FROM incidents WHERE NOT ({removed_filter})"
    )
    detections_df = queries.detect_unreported_incidents(spark, input_dir)
    detections = [
        (row.xdsegid, row.slot_start.timestamp()) for row in detections_df.collect()
    ]

    def compute_detection_rate(condition):
        sql = f"""
            SELECT DISTINCT xdsegid, epoch(time_utc) FROM incidents JOIN traffic ON xd_id = xdsegid
            WHERE {condition} AND epoch(measurement_tstamp) - epoch(time_utc) BETWEEN 600 AND 900
        """
        incidents = sql_rows(sample_dir, sql)
        return np.mean(
            [
                any(r == road and abs(t - time) <= 900 for r, t in detections)
                for road, time in incidents
            ]
        )

    slot_count = len(
        sql_rows(
            sample_dir,
            "SELECT DISTINCT xd_id, floor(epoch(measurement_tstamp) / 300) FROM traffic",
        )
    )
    assert (
        compute_detection_rate(removed_filter) > 0.35
        and compute_detection_rate(f"NOT ({removed_filter})") == 0
    )
    assert len(detections) < 0.02 * slot_count


def test_slowdown_is_flagged_once_unless_adjacent_road_has_incident(spark, tmp_path):
    def slot_to_timestamp(slot):
        return utc_timestamp("2017-01-01") + timedelta(minutes=5 * slot)

    mild = [45.0, 40.0, 45.0]
    severe = [20.0, 10.0, 20.0]
    slowdowns = {(1, slot): mild for slot in range(50, 500, 50)} | {
        (2, 100): severe,
        (2, 225): severe,
        (3, 100): severe,
    }
    speeds = {
        (road, slot + offset): speed
        for (road, slot), profile in slowdowns.items()
        for offset, speed in enumerate(profile, 1)
    }
    readings = [
        (road, slot_to_timestamp(slot), speeds.get((road, slot), 60.0))
        for road in (1, 2, 3)
        for slot in range(520)
    ]
    incidents = [
        (slot, road, slot_to_timestamp(slot)) for road, slot in slowdowns if road == 1
    ]
    geometries = {
        1: make_line_string((0, 0), (0, 1)),
        2: make_line_string((0, 2), (0, 1)),
        3: make_line_string((5, 5), (5, 6)),
    }
    roads = [(road, None, 3, None, geometry) for road, geometry in geometries.items()]
    input_dir = write_tables(
        tmp_path, incidents=incidents, traffic=readings, roads=roads
    )
    detections = sorted(queries.detect_unreported_incidents(spark, input_dir).collect())
    assert [(row.xdsegid, row.slot_start.timestamp()) for row in detections] == [
        (2, slot_to_timestamp(225).timestamp()),
        (3, slot_to_timestamp(100).timestamp()),
    ]


def test_only_non_recurring_congestion_is_flagged(spark, tmp_path):
    def slot_to_timestamp(slot):
        return utc_timestamp("2017-01-02 06:00") + timedelta(minutes=5 * slot)

    slots_per_day = 288
    mild = [45.0, 40.0, 45.0]
    severe = [20.0, 10.0, 20.0]
    slowdowns = {(1, slot): mild for slot in range(50, 5 * slots_per_day - 50, 50)}
    slowdowns |= {
        (2, slot): severe for slot in range(100, 5 * slots_per_day, slots_per_day)
    } | {(2, 2 * slots_per_day + 200): severe}
    speeds = {
        (road, slot + offset): speed
        for (road, slot), profile in slowdowns.items()
        for offset, speed in enumerate(profile, 1)
    }
    readings = [
        (road, slot_to_timestamp(slot), speeds.get((road, slot), 60.0))
        for road in (1, 2)
        for slot in range(5 * slots_per_day)
    ]
    incidents = [
        (slot, road, slot_to_timestamp(slot)) for road, slot in slowdowns if road == 1
    ]
    detections_df = queries.detect_unreported_incidents(
        spark, write_tables(tmp_path, incidents=incidents, traffic=readings)
    )
    assert detections_df.select("xdsegid", unix_seconds("slot_start")).collect() == [
        (2, slot_to_timestamp(2 * slots_per_day + 200).timestamp())
    ]


@pytest.mark.parametrize(
    "query",
    [
        queries.detect_unreported_incidents,
        queries.weather_delay_attribution,
        queries.staging_sites,
        queries.cluster_segments_by_traffic,
    ],
)
def test_edge_case_rows_produce_finite_values(spark, awkward_dir, query):
    values = [value for row in query(spark, awkward_dir).collect() for value in row]
    assert values and all(
        math.isfinite(value) for value in values if isinstance(value, float)
    )
