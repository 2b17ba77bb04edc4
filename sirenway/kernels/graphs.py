"""Graph algorithms that run on a single chunk of edges or block of roads."""

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd


def collapse_chunks(
    batches: Iterator[pd.DataFrame], chunk_edges: int, salt: int
) -> Iterator[pd.DataFrame]:
    """Find connected components within each chunk of `(hub, node)` edges, mapping every `node` to its `root`."""
    buffer, num_edges = [], 0
    for batch in batches:
        for start in range(0, len(batch), chunk_edges):
            buffer.append(batch.iloc[start : start + chunk_edges])
            num_edges += len(buffer[-1])
            if num_edges >= chunk_edges:
                yield _contract_edges(pd.concat(buffer), salt)
                buffer, num_edges = [], 0
    if buffer:
        yield _contract_edges(pd.concat(buffer), salt)


def _contract_edges(edges: pd.DataFrame, salt: int) -> pd.DataFrame:
    codes, nodes = pd.factorize(np.concatenate([edges["hub"], edges["node"]]))
    # Pick roots in salted hash order. In id order, a chain of ascending ids could shrink by only one node per pass.
    order = np.argsort(pd.util.hash_array(nodes ^ salt))
    nodes = nodes[order]
    a, b = np.split(np.argsort(order)[codes], 2)
    return pd.DataFrame(
        {"node": nodes, "root": nodes[union_components(np.arange(len(nodes)), a, b)]}
    )


def union_components(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the union-find roots after adding edges `(a, b)`. A root is the smallest node in its component."""
    root = root.copy()
    while (unmerged := root[a] != root[b]).any():
        a, b = root[a[unmerged]], root[b[unmerged]]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(compressed := root[root], root):
            root = compressed
    return root


def compute_shortest_distances(
    roads: pd.DataFrame, boundary: pd.DataFrame
) -> tuple[np.ndarray, np.ndarray]:
    """Return shortest distances to a block's roads and boundary junctions.

    Runs multi-source Dijkstra, seeded with the source roads and the known boundary distances.
    """
    a, b, boundary_idx, num_junctions = _index_junctions(
        roads, _places(boundary, "lon", "lat")
    )
    initial_distances = np.full(num_junctions, np.inf)
    initial_distances[boundary_idx] = boundary["distance_m"]
    is_source = roads["is_source"].to_numpy(dtype=bool)
    initial_distances[a[is_source]] = initial_distances[b[is_source]] = 0.0

    adjacency = [[] for _ in range(num_junctions)]
    for start, end, length in zip(a.tolist(), b.tolist(), roads["length_m"].tolist()):
        adjacency[start].append((end, length))
        adjacency[end].append((start, length))
    distances = initial_distances.tolist()
    frontier = sorted(
        (distance, junction)
        for junction, distance in enumerate(distances)
        if distance < np.inf
    )
    while frontier:
        distance, junction = heapq.heappop(frontier)
        if distance == distances[junction]:
            for neighbour, length in adjacency[junction]:
                if distance + length < distances[neighbour]:
                    distances[neighbour] = distance + length
                    heapq.heappush(frontier, (distances[neighbour], neighbour))
    final_distances = np.array(distances)
    return (
        np.minimum(final_distances[a], final_distances[b]),
        final_distances[boundary_idx],
    )


def solve_block_values(
    roads: pd.DataFrame, boundary: pd.DataFrame, tolerance: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Solve `value = base + pull * mean neighbour value` in a block by Jacobi iteration, holding other blocks fixed.

    Returns each road's value and neighbour count, and the block's total for each boundary row. Neighbour sums use
    inclusion-exclusion: roads at one endpoint, plus those at the other, minus those at both, minus the road itself.
    """
    a, b, endpoints, n = _index_junctions(
        roads, _places(boundary, "a_lon", "a_lat"), _places(boundary, "b_lon", "b_lat")
    )
    boundary_a, boundary_b = np.split(endpoints, 2)
    # Each group of roads is keyed by the two junctions they share, or by a single shared junction repeated.
    codes, keys = pd.factorize(
        np.concatenate([a, b, a, boundary_a]) * n
        + np.concatenate([a, b, b, boundary_b])
    )
    group_a, group_b, group_both, boundary_groups = np.split(
        codes, [len(a), 2 * len(a), 3 * len(a)]
    )
    non_loop = a != b
    member_groups = np.concatenate([group_a, group_b[non_loop], group_both[non_loop]])

    def sum_by_group(values: np.ndarray) -> np.ndarray:
        return np.bincount(
            member_groups,
            np.concatenate([values, values[non_loop], values[non_loop]]),
            len(keys),
        )

    def sum_neighbours(values: np.ndarray, external_totals: pd.Series) -> np.ndarray:
        sums = sum_by_group(values)
        sums[boundary_groups] += external_totals.to_numpy(dtype=float)
        return sums[group_a] + sums[group_b] - sums[group_both] - values

    num_neighbours = sum_neighbours(np.ones(len(roads)), boundary["outside_roads"])
    base, weight, fallback = (
        roads[name].to_numpy(dtype=float) for name in ("base", "pull", "fallback")
    )
    values = base + weight * fallback
    while True:
        neighbour_mean = sum_neighbours(values, boundary["outside_total"]) / np.maximum(
            num_neighbours, 1
        )
        values, previous = (
            base + weight * np.where(num_neighbours > 0, neighbour_mean, fallback),
            values,
        )
        if not (np.abs(values - previous) > tolerance * np.abs(values)).any():
            return (
                values,
                num_neighbours.astype(np.int64),
                sum_by_group(values)[boundary_groups],
            )


def _places(df: pd.DataFrame, lon_col: str, lat_col: str) -> np.ndarray:
    return df[lon_col].to_numpy(dtype=float) + 1j * df[lat_col].to_numpy(dtype=float)


def _index_junctions(
    roads: pd.DataFrame, *extra_points: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Index distinct coordinates. Return indices for both road endpoints and `extra_points`, and the distinct count."""
    points = [
        _places(roads, "a_lon", "a_lat"),
        _places(roads, "b_lon", "b_lat"),
        *extra_points,
    ]
    unique_points, indices = np.unique(np.concatenate(points), return_inverse=True)
    return *np.split(indices, [len(roads), 2 * len(roads)]), len(unique_points)
