"""Test tiled embedding comparison against the full cosine similarity matrix."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from sirenway.llm import queries
from sirenway.llm.embedding_duplicates import find_embedding_duplicates
from sirenway.llm.kernels.cosine import ProjectedVectors
from tests.llm.corpus import assert_query_matches_sql, with_clashing_columns

NAN, INFINITY = float("nan"), float("inf")


def clustered_vectors(count):
    """Generate loose clusters, dense near duplicates, exact duplicates and a ring where only neighbours are similar."""
    rng = np.random.default_rng(5)
    centroids = rng.normal(size=(count // 10, 24)) * np.linspace(3, 0.3, 24)
    clustered = centroids[rng.integers(len(centroids), size=count)] + rng.normal(
        0, 0.6, (count, 24)
    )
    near_duplicates = centroids[0] + rng.normal(0, 0.01, (count // 2, 24))
    angles = np.linspace(0, 2 * np.pi, 18, endpoint=False)
    ring = np.pad(np.stack([np.cos(angles), np.sin(angles)], axis=1), ((0, 0), (0, 22)))
    return rng.permutation(
        np.concatenate(
            [clustered, near_duplicates, clustered[:20], clustered[:5], ring]
        )
    ).astype(np.float32)


def to_embedding_table(vectors):
    return pa.table(
        {
            "vec_id": np.arange(len(vectors)),
            "embedding": pa.array(list(vectors), pa.list_(pa.float32())),
        }
    )


@pytest.mark.parametrize(
    ("count", "threshold", "block_bytes"), [(2500, 0.9, 1 << 24), (400, 0.97, 6000)]
)
def test_degrees_and_components_match_brute_force(spark, count, threshold, block_bytes):
    vectors = clustered_vectors(count)
    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    adjacency, labels = unit_vectors @ unit_vectors.T >= threshold, np.arange(
        len(vectors)
    )
    while not np.array_equal(
        next_labels := np.where(adjacency, labels, len(vectors)).min(axis=1), labels
    ):
        labels = next_labels
    actual = find_embedding_duplicates(
        spark.createDataFrame(to_embedding_table(vectors)), threshold, block_bytes
    )
    expected = [
        (row, adjacency[row].sum() - 1, labels[row], labels[row] == row)
        for row in range(len(vectors))
    ]
    assert sorted(actual.collect()) == expected


def test_components_match_reference_sql(spark, sample_dir, tmp_path):
    edge_cases = [
        None,
        [],
        [0.0] * 24,
        [NAN] * 24,
        [None] + [1.0] * 23,
        [1.0, 2.0],
        [2.0, 4.0],
    ]
    pq.write_table(
        to_embedding_table([*clustered_vectors(100).tolist(), *edge_cases]),
        tmp_path / "embeddings.parquet",
    )
    for data_dir in (sample_dir, str(tmp_path)):
        assert_query_matches_sql(
            spark, queries.embedding_components, data_dir, "embeddings"
        )


def test_prunes_dissimilar_vectors_before_exact_comparison():
    vectors = np.random.default_rng(1).normal(size=(200, 64))
    vectors[150] = vectors[7] + 0.1
    left, right = ProjectedVectors(pa.array(list(vectors)), np.eye(64), 0.9).survivors(
        np.arange(100), np.arange(100, 200)
    )
    assert (left.tolist(), right.tolist()) == ([7], [150])


@pytest.mark.parametrize(
    ("size", "width"), [(2, 2), (3, 8), (64, 64), (100, 16), (768, 768)]
)
def test_pruning_keeps_pairs_just_above_threshold(size, width):
    """The two vectors of a pair differ only in their leading dimensions, which makes every bound tight."""
    rng, num_pairs = np.random.default_rng(size), 300
    shared_dims = rng.normal(size=(num_pairs, size - 1))
    shared_dims *= np.sqrt(0.95 + 1e-12) / np.linalg.norm(
        shared_dims, axis=1, keepdims=True
    )
    vectors = np.concatenate(
        [np.insert(shared_dims, 0, sign * np.sqrt(0.05), axis=1) for sign in (1, -1)]
    )
    projected = ProjectedVectors(pa.array(list(vectors)), np.eye(width), 0.9)
    assert all(
        len(projected.pairs(row, row + num_pairs)[0]) == 1
        for row in np.arange(num_pairs)[:, None]
    )


def test_handles_edge_cases(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [0.0, -0.0],
        [NAN, 1.0],
        [NAN, 1.0],
        [INFINITY, 1.0],
        [None, 1.0],
    ]
    rows = [*enumerate(invalid_vectors), (None, [1.0, 0.0]), (20, [1.0, 0.0, 0.0])]
    rows += [(30, [0.0] * 99 + [1.0, 0.1]), (31, [0.0] * 99 + [1.0, 0.0])]
    rows += [
        (10, [1e300, 0.0]),
        (11, [1e-300, -0.0]),
        (12, [1.0, 0.1]),
        (12, [1.0, 0.1]),
        (13, [-1.0, 0.0]),
    ]
    embeddings = with_clashing_columns(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    )
    expected = [
        (vec_id, 0, vec_id, True)
        for vec_id in (*range(len(invalid_vectors)), None, 20, 13)
    ]
    expected += [(vec_id, 3, 10, vec_id == 10) for vec_id in (10, 11, 12, 12)]
    expected += [(30, 1, 30, True), (31, 1, 30, False)]
    assert sorted(
        map(tuple, find_embedding_duplicates(embeddings).collect()), key=str
    ) == sorted(expected, key=str)
    assert find_embedding_duplicates(embeddings.limit(0)).collect() == []
