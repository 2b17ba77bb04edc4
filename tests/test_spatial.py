"""Test hotspots, secondary incidents, sampling and line simplification against brute-force results."""

import math
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import pairwise

import numpy as np
import pytest

from sirenway.operators.proximity import DENSE_CELL_THRESHOLD
from sirenway.plain_sql import get_plain_sql
from sirenway.plans.spatial import grid, hotspots, queries, secondary
from sirenway.sources.tables import Tables
from tests.support import brute_force
from tests.support.compare import assert_matches_sql, sql_rows
from tests.support.tables import utc_timestamp, make_line_string, write_tables

DEGREES_PER_METRE = 1 / 111195


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write dense synthetic incident clusters.

    Some are just inside or just outside each other's search radius; others are at the antimeridian and the North Pole.
    """
    rng = np.random.default_rng(4)

    def make_cluster(north_m, east_m, radius_m, size):
        offsets = (
            radius_m * np.sqrt(rng.random(size)) * np.exp(2j * np.pi * rng.random(size))
        )
        return [
            (
                0.5 + (north_m + o.imag) * DEGREES_PER_METRE,
                20 + (east_m + o.real) * DEGREES_PER_METRE,
            )
            for o in offsets
        ]

    locations = (
        make_cluster(0, 0, 6, 150)
        + make_cluster(42, 42, 6, 150)
        + make_cluster(86.5, 86.5, 6, 150)
    )
    locations += (
        make_cluster(300, 0, 20, 200)
        + make_cluster(1000, 0, 350, 700)
        + [(0.5, 20.0)] * 200
    )
    locations += (
        [(1.0, 179.9999)] * 6
        + [(1.0, -179.9999)] * 6
        + [(89.9999, 30.0 * step) for step in range(-5, 6)]
    )
    ids = rng.permutation(len(locations)).tolist()
    timestamps = [
        utc_timestamp("2017-01-01") + timedelta(seconds=int(second))
        for second in rng.integers(0, 9000, len(locations))
    ]
    incidents = [
        (incident_id, 1, timestamp, 60.0, float(lat), float(lon))
        for incident_id, timestamp, (lat, lon) in zip(ids, timestamps, locations)
    ]
    return write_tables(tmp_path_factory.mktemp("crowded"), incidents=incidents)


def read_valid_locations(folder):
    sql = "SELECT incident_id, latitude, longitude FROM incidents WHERE latitude + longitude IS NOT NULL"
    rows = sql_rows(folder, sql)
    return [
        (incident_id, lat, lon)
        for incident_id, lat, lon in rows
        if abs(lat) <= 90 and abs(lon) <= 180 and (lat or lon)
    ]


@pytest.mark.parametrize(
    ("folder", "crowd_size"),
    [
        ("sample_dir", DENSE_CELL_THRESHOLD),
        ("awkward_dir", DENSE_CELL_THRESHOLD),
        ("crowded_dir", DENSE_CELL_THRESHOLD),
        ("crowded_dir", 1),
    ],
)
def test_hotspots_match_brute_force_dbscan(spark, request, folder, crowd_size):
    folder = request.getfixturevalue(folder)
    ids, lat, lon = map(np.array, zip(*read_valid_locations(folder)))
    adjacency = brute_force.haversine_m(lat[:, None], lon[:, None], lat, lon) <= 50
    is_core = adjacency.sum(axis=1) >= 10
    hotspot_ids = np.zeros(len(ids), dtype=np.int64)
    for members in brute_force.components(
        np.flatnonzero(is_core), lambda index: np.flatnonzero(adjacency[index])
    ):
        hotspot_ids[list(members)] = ids[list(members)].min()
    expected = {}
    for index, incident_id in enumerate(ids):
        adjacent_hotspots = hotspot_ids[adjacency[index] & is_core]
        expected[incident_id] = (
            ("core" if is_core[index] else "border", adjacent_hotspots.min())
            if len(adjacent_hotspots)
            else ("noise", None)
        )

    result = hotspots.incident_hotspots(
        Tables(spark, folder).incidents(), crowd_size=crowd_size
    ).collect()
    assert (
        len(result) == len(expected)
        and {row[0]: tuple(row[1:]) for row in result} == expected
    )
    assert {point_type for point_type, _ in expected.values()} == {
        "core",
        "border",
        "noise",
    }


@pytest.mark.parametrize(
    ("folder", "crowd_size"),
    [("awkward_dir", 5), ("crowded_dir", DENSE_CELL_THRESHOLD)],
)
def test_secondary_incidents_match_sql_in_dense_cells(
    spark, request, folder, crowd_size
):
    folder = request.getfixturevalue(folder)
    result_df = secondary.secondary_incidents(
        Tables(spark, folder).incidents(), crowd_size=crowd_size
    )
    assert_matches_sql(result_df, folder, get_plain_sql(queries.secondary_incidents))


def test_sample_returns_up_to_ten_weighted_points_per_cell(spark, data_dir):
    locations = {
        incident_id: (math.floor(lon * 256), math.floor(lat * 256), lat, lon)
        for incident_id, lat, lon in read_valid_locations(data_dir)
    }
    cell_counts = Counter(location[:2] for location in locations.values())
    sample = queries.sample_map_points(spark, data_dir).collect()
    assert len({row.incident_id for row in sample}) == len(sample)
    assert Counter(row[1:3] for row in sample) == {
        cell: min(count, 10) for cell, count in cell_counts.items()
    }
    for row in sample:
        assert row[1:] == (
            *locations[row.incident_id],
            max(cell_counts[row[1:3]] / 10, 1),
        )


def test_sample_is_uniform_and_deterministic_per_seed(spark, crowded_dir):
    incidents_df = Tables(spark, crowded_dir).incidents()

    def sample_ids(df, seed):
        return sorted(
            row.incident_id
            for row in grid.sample_map_points(df, 150, seed=seed).collect()
        )

    baseline_ids = sample_ids(incidents_df, 1)
    assert (
        baseline_ids
        == sample_ids(incidents_df.repartition(5).sortWithinPartitions("latitude"), 1)
        != sample_ids(incidents_df, 2)
    )
    assert np.mean(baseline_ids) / incidents_df.count() == pytest.approx(0.5, abs=0.05)


def test_simplified_lines_stay_within_five_metres_with_no_extra_vertices(
    spark, data_dir
):
    lines = brute_force.read_road_lines(data_dir)
    retained_vertices = defaultdict(list)
    for segment_id, vertex_idx, lon, lat in sorted(
        queries.simplify_road_lines(spark, data_dir).collect()
    ):
        assert [lon, lat] == lines[segment_id][vertex_idx][:2]
        retained_vertices[segment_id].append(vertex_idx)
    for segment_id, positions in lines.items():
        points = brute_force.project_to_plane(positions)
        assert (
            retained_vertices[segment_id][0],
            retained_vertices[segment_id][-1],
        ) == (0, len(points) - 1)
        assert len(retained_vertices[segment_id]) == brute_force.douglas_peucker_size(
            points, 5
        )
        for start, end in pairwise(retained_vertices[segment_id]):
            for point in points[start:end]:
                assert (
                    brute_force.distance_to_edge(point, points[start], points[end])
                    <= 5.000001
                )
