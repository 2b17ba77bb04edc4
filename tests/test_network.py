"""Tests that compare road network jobs with brute-force graph algorithms, using single and multiple blocks."""

import math
import random

import numpy as np
import pytest

from sirenway.operators.components import (
    connected_components_from_edges,
    connected_components,
)
from sirenway.operators.network import MAX_ROADS_PER_BLOCK
from sirenway.plans.network import queries, roads
from sirenway.sources.tables import Tables
from tests.support import brute_force
from tests.support.compare import sql_rows
from tests.support.tables import make_line_string, write_tables

BLOCK_SIZE_CASES = [
    ("sample_dir", MAX_ROADS_PER_BLOCK),
    ("sample_dir", 60),
    ("awkward_dir", MAX_ROADS_PER_BLOCK),
    ("awkward_dir", 4),
    ("hub_dir", 7),
]


@pytest.fixture(scope="module")
def hub_dir(tmp_path_factory):
    """Write a 20-road star network with parallel edges, loops, a signed zero, a long chain and an isolated road."""
    geometries = [
        make_line_string((0, 0), (0.001 * (1 + i % 8), 0.001)) for i in range(20)
    ]
    geometries += [
        make_line_string((0.001, 0.001), (-0.0, 0.0)),
        make_line_string((0, 0), (0.001, 0), (0, 0)),
        make_line_string((5, 5), (5, 6)),
    ]
    geometries += [
        make_line_string((0, -i / 1000), (0, -(i + 1) / 1000)) for i in range(20)
    ]
    road_rows = [
        (i, None, 1 if i == len(geometries) - 1 else 4, None, geometry)
        for i, geometry in enumerate(geometries)
    ]
    incident_rows = [(i, i % 5, None, 60.0 * (i + 1)) for i in range(30)]
    return write_tables(
        tmp_path_factory.mktemp("hub"), roads=road_rows, incidents=incident_rows
    )


def collect_by_first_column(df):
    return {row[0]: tuple(row[1:]) for row in df.collect()}


@pytest.mark.parametrize("chunk_edges", [9, 59, 60, 100_000])
def test_components_from_edges_are_independent_of_chunk_size(spark, chunk_edges):
    edges_df = spark.range(60).selectExpr("id AS hub", "id + 2 AS node")
    rows = (
        connected_components_from_edges(edges_df, chunk_edges)
        .select("node", "component")
        .collect()
    )
    actual = dict(rows)
    assert len(rows) == len(actual)
    assert (
        actual == {node: actual[node % 2] for node in range(62)}
        and actual[0] != actual[1]
    )


@pytest.mark.parametrize("chunk_edges", [7, 100_000])
def test_components_of_chains_stars_and_isolated_nodes(spark, chunk_edges):
    rng = random.Random(2)
    random_ids = rng.sample(range(2**61, 2**62), 150)
    groups = [[node, node + 1] for node in range(-75, 75)]
    groups += [random_ids[i : i + 2] for i in range(149)]
    groups += [
        list(range(1000, 1200)),
        [5000],
        *[rng.sample(range(2000, 2200), 2) for _ in range(120)],
    ]
    rows = [(node, group_id) for group_id, nodes in enumerate(groups) for node in nodes]
    membership_df = spark.createDataFrame(rows, "node long, via long")

    actual = {}
    for node, component in connected_components(
        membership_df, ["via"], chunk_edges=chunk_edges
    ).collect():
        actual.setdefault(component, []).append(node)
    nodes = {node for group in groups for node in group}
    expected = brute_force.components(
        nodes, lambda node: [n for group in groups if node in group for n in group]
    )
    assert sorted(map(sorted, actual.values())) == sorted(map(sorted, expected))


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "hub_dir"])
def test_road_components(spark, request, folder):
    folder = request.getfixturevalue(folder)
    adjacency = brute_force.build_road_adjacency(brute_force.read_road_lines(folder))
    components = brute_force.components(adjacency, adjacency.get)
    expected = {
        road: (min(component), len(component))
        for component in components
        for road in component
    }
    assert collect_by_first_column(queries.road_components(spark, folder)) == expected


@pytest.mark.parametrize(("folder", "block_roads"), BLOCK_SIZE_CASES)
def test_distance_to_interstate(spark, request, folder, block_roads):
    folder = request.getfixturevalue(folder)
    lines = brute_force.read_road_lines(folder)
    adjacency = brute_force.build_road_adjacency(lines)
    interstates = {
        road for (road,) in sql_rows(folder, "SELECT xdsegid FROM roads WHERE frc = 1")
    }
    weights = {
        road: 0 if road in interstates else brute_force.line_length_m(lines[road])
        for road in lines
    }
    distances, previous = {
        road: 0 if road in interstates else math.inf for road in lines
    }, None
    while distances != previous:
        previous = distances
        distances = {
            road: min(
                [previous[road], *(previous[n] + weights[n] for n in adjacency[road])]
            )
            for road in lines
        }
    sql = "SELECT xdsegid, avg(response_time_sec) FROM incidents WHERE NOT isnan(response_time_sec) GROUP BY 1"
    mean_response_times = dict(sql_rows(folder, sql))

    tables = Tables(spark, folder)
    actual = collect_by_first_column(
        roads.distance_to_interstate(tables.roads(), tables.incidents(), block_roads)
    )
    assert actual == {
        road: pytest.approx(
            (
                None if math.isinf(distance_m) else distance_m,
                mean_response_times.get(road),
            )
        )
        for road, distance_m in distances.items()
    }


@pytest.mark.parametrize(("folder", "block_roads"), BLOCK_SIZE_CASES)
def test_smoothing_matches_linear_system_solution(spark, request, folder, block_roads):
    folder = request.getfixturevalue(folder)
    adjacency = brute_force.build_road_adjacency(brute_force.read_road_lines(folder))
    road_index = {road: i for i, road in enumerate(adjacency)}
    incident_counts, response_sums = np.zeros((2, len(road_index)))
    for road, response_time in sql_rows(
        folder, "SELECT xdsegid, response_time_sec FROM incidents"
    ):
        if road in road_index and response_time is not None and response_time > 0:
            incident_counts[road_index[road]] += 1
            response_sums[road_index[road]] += response_time
    global_mean = response_sums.sum() / incident_counts.sum()
    matrix = np.diag(incident_counts + 4)
    rhs = response_sums + global_mean
    for road, neighbours in adjacency.items():
        rhs[road_index[road]] += 0 if neighbours else 3 * global_mean
        for neighbour in neighbours:
            matrix[road_index[road], road_index[neighbour]] -= 3 / len(neighbours)
    solution = np.linalg.solve(matrix, rhs)

    tables = Tables(spark, folder)
    smoothed_df = roads.smooth_response_over_network(
        tables.roads(), tables.incidents(), block_roads=block_roads
    )
    assert collect_by_first_column(smoothed_df) == {
        road: (
            incident_counts[i],
            len(adjacency[road]),
            pytest.approx(solution[i], rel=5e-4),
        )
        for road, i in road_index.items()
    }


def test_smoothing_without_incidents_returns_only_neighbour_counts(spark, hub_dir):
    tables = Tables(spark, hub_dir)
    actual = collect_by_first_column(
        roads.smooth_response_over_network(tables.roads(), tables.incidents().limit(0))
    )
    adjacency = brute_force.build_road_adjacency(brute_force.read_road_lines(hub_dir))
    assert actual == {
        road: (0, len(neighbours), None) for road, neighbours in adjacency.items()
    }


def test_jam_clusters(spark, data_dir):
    adjacency = brute_force.build_road_adjacency(brute_force.read_road_lines(data_dir))
    congested_cells_sql = """
        SELECT floor(epoch(measurement_tstamp) / 300)::BIGINT, xd_id, max(congestion) FROM traffic
        WHERE if(isnan(congestion), NULL, congestion) >= 0.5 AND measurement_tstamp IS NOT NULL GROUP BY ALL
    """
    peak_by_cell = {
        (slot, road): peak
        for slot, road, peak in sql_rows(data_dir, congested_cells_sql)
        if road in adjacency
    }

    def get_neighbours(cell):
        slot, road = cell
        return [
            (slot - 1, road),
            (slot + 1, road),
            *((slot, neighbour) for neighbour in adjacency[road]),
        ]

    expected = []
    for cluster in brute_force.components(peak_by_cell, get_neighbours):
        (first_slot, first_road), (last_slot, _) = min(cluster), max(cluster)
        stats = (
            len({road for _, road in cluster}),
            len(cluster),
            max(map(peak_by_cell.get, cluster)),
        )
        expected.append((first_slot * 300, first_road, (last_slot + 1) * 300, *stats))
    actual = [
        (start.timestamp(), road, end.timestamp(), *stats)
        for start, road, end, *stats in queries.jam_clusters(spark, data_dir).collect()
    ]
    assert expected and sorted(actual) == sorted(expected)
