"""Brute-force reference implementations of the geometry and graph algorithms."""

import math
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable
from itertools import pairwise

import numpy as np

from tests.support.compare import sql_rows


def haversine_m(lat_a, lon_a, lat_b, lon_b):
    lat_a, lon_a, lat_b, lon_b = map(np.radians, (lat_a, lon_a, lat_b, lon_b))
    haversine = (
        np.sin((lat_b - lat_a) / 2) ** 2
        + np.cos(lat_a) * np.cos(lat_b) * np.sin((lon_b - lon_a) / 2) ** 2
    )
    return 2 * 6371000 * np.arcsin(np.sqrt(np.minimum(haversine, 1)))


def line_length_m(positions: list) -> float:
    return sum(haversine_m(p[1], p[0], q[1], q[0]) for p, q in pairwise(positions))


def components(
    nodes: Iterable[Hashable], neighbours: Callable[[Hashable], Iterable]
) -> list[set]:
    unvisited, connected_components = set(nodes), []
    while unvisited:
        queue = [unvisited.pop()]
        for node in queue:
            discovered = unvisited.intersection(neighbours(node))
            unvisited -= discovered
            queue.extend(discovered)
        connected_components.append(set(queue))
    return connected_components


def read_road_lines(data_dir: str) -> dict[int, list]:
    valid_line_filter = (
        "geometry.type = 'LineString' AND len(geometry.coordinates) >= 2"
    )
    return dict(
        sql_rows(
            data_dir,
            f"SELECT xdsegid, geometry.coordinates FROM roads WHERE {valid_line_filter}",
        )
    )


def build_road_adjacency(lines: dict[int, list]) -> dict[int, set]:
    roads_by_junction = defaultdict(set)
    for road, positions in lines.items():
        for endpoint in (positions[0], positions[-1]):
            roads_by_junction[endpoint[0], endpoint[1]].add(road)
    return {
        road: (roads_by_junction[*line[0][:2]] | roads_by_junction[*line[-1][:2]])
        - {road}
        for road, line in lines.items()
    }


def distance_to_edge(point: complex, start: complex, end: complex) -> float:
    fraction = (
        0 if start == end else min(1, max(0, ((point - start) / (end - start)).real))
    )
    return abs(point - start - fraction * (end - start))


def project_to_plane(positions: list) -> list[complex]:
    lon_scale = math.cos(math.radians(positions[0][1]))
    return [
        111195 * complex(position[0] * lon_scale, position[1]) for position in positions
    ]


def douglas_peucker_size(points: list[complex], tolerance: float) -> int:
    distances = [
        distance_to_edge(point, points[0], points[-1]) for point in points[1:-1]
    ]
    if max(distances, default=0) <= tolerance:
        return 2
    split = distances.index(max(distances)) + 1
    return (
        douglas_peucker_size(points[: split + 1], tolerance)
        + douglas_peucker_size(points[split:], tolerance)
        - 1
    )
