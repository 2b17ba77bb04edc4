"""Check MinHash estimates against exact Jaccard similarity, and clusters against an all-pairs comparison."""

from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from sirenway.llm import banding, queries
from sirenway.llm.banding import SimilarityConfig
from sirenway.llm.kernels.arrays import hash_uint64
from sirenway.llm.kernels.jaccard import jaccard_matrix
from sirenway.llm.kernels.shingles import shingle_sets
from sirenway.llm.kernels.signatures import dart_minhash, minhash
from sirenway.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tests.llm.corpus import (
    documents,
    edited,
    jaccard,
    generate_text,
    read_sample_rows,
    shingles,
    brute_force_clusters,
    words,
)

ELEMENTS = hash_uint64(np.arange(3000, dtype=np.uint64))


def expected_clusters(rows):
    return brute_force_clusters({doc_id: shingles(text) for doc_id, text in rows})


@pytest.mark.parametrize(
    ("size", "scale"), [(1, 1.0), (3, 0.001), (40, 1.0), (40, 5000.0), (3000, 2.0)]
)
def test_dart_minhash_estimates_weighted_jaccard(size, scale):
    a, b = scale * np.random.default_rng(size).exponential(size=(2, size))
    signatures = dart_minhash(
        np.array([size, size]),
        np.tile(ELEMENTS[:size], 2),
        np.concatenate([a, b]),
        4000,
    )
    assert (signatures[0] == signatures[1]).mean() == pytest.approx(
        np.minimum(a, b).sum() / np.maximum(a, b).sum(), abs=0.03
    )
    (unbatched_signature,) = dart_minhash(np.array([size]), ELEMENTS[:size], b, 4000)
    assert np.isfinite(signatures).all() and np.array_equal(
        unbatched_signature, signatures[1]
    )


def test_minhash_estimates_jaccard():
    a, b = minhash(
        np.array([90, 90]), np.concatenate([ELEMENTS[:90], ELEMENTS[10:100]]), 4000
    )
    assert (a == b).mean() == pytest.approx(0.8, abs=0.03)


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.95])
def test_band_count_is_minimal_for_target_false_negative_rate(threshold):
    bands = SimilarityConfig(threshold).bands
    band_miss_probability = 1 - threshold**5
    assert band_miss_probability**bands <= 1e-4 < band_miss_probability ** (bands - 1)


def test_tiles_compute_exact_weighted_jaccard(monkeypatch):
    monkeypatch.setattr("sirenway.llm.kernels.jaccard.CELLS_PER_PRODUCT", 20_000)
    base = generate_text("base", 6000)
    texts = [
        base,
        edited(base, 1, 90),
        "a b c " * 9,
        "A  b\tc\n" * 5,
        "a b",
        "",
        " ",
        "é" * 17,
        "É" * 17,
        "a\x00",
        "a",
    ]
    indices = np.arange(len(texts))
    actual = jaccard_matrix(
        shingle_sets(pa.array(texts), 5, weighted=True), indices, indices
    )
    assert actual.tolist() == [
        [jaccard(shingles(a), shingles(b)) for b in texts] for a in texts
    ]


def test_sample_clusters_match_brute_force(spark, sample_dir):
    expected = expected_clusters(
        (row["doc_id"], row["text"]) for row in read_sample_rows(sample_dir)
    )
    actual = queries.near_duplicate_classes(spark, sample_dir).collect()
    assert {row.doc_id: row.class_id for row in actual} == expected and len(
        set(expected.values())
    ) < len(actual)
    class_ids = list(expected.values())
    assert all(
        (row.kept, row.class_size)
        == (row.doc_id == row.class_id, class_ids.count(row.class_id))
        for row in actual
    )


def test_dense_clusters_and_chains_stay_connected_across_tiles(spark):
    base = generate_text("crowd", 120)
    chain_words = words("chain", 400)
    boundary_words = words("border", 54)
    texts = [edited(base, seed, 1 + seed % 5) for seed in range(150)] + [
        edited(base, "copied", 4)
    ] * 80
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 9)]
    texts += [
        " ".join(boundary_words),
        " ".join(boundary_words[:44]),
        " ".join(boundary_words[11:]),
    ]
    rows = list(enumerate(texts))
    expected = expected_clusters(rows)
    actual = find_near_duplicates(documents(spark, rows), tile_texts=8)
    assert dict(actual.select("doc_id", "class_id").collect()) == expected
    assert [expected[doc_id] - rows[-3][0] for doc_id, _ in rows[-3:]] == [0, 0, 2]


def test_distinguishes_templated_pages_without_all_pairs_comparison(spark):
    template = generate_text("template", 100)
    rows = [
        (doc_id, f"{template} {generate_text(doc_id, 26)}") for doc_id in range(900)
    ]
    rows += [(1000 + doc_id, f"{text} again") for doc_id, text in rows[::3]]
    with patch("sirenway.llm.banding._in_tiles", wraps=banding._in_tiles) as tiling_spy:
        actual = find_near_duplicates(documents(spark, rows), tile_texts=8)
    assert dict(actual.select("doc_id", "class_id").collect()) == {
        doc_id: doc_id % 1000 for doc_id, _ in rows
    }
    assert tiling_spy.call_count <= 3


def test_edge_case_rows(spark):
    long_text = generate_text("long", 120_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "two words"),
        (5, "Two  words"),
        (6, "two"),
        (None, "two words"),
    ]
    rows += [
        (7, long_text),
        (8, edited(long_text, 8, 50)),
        (9, "again"),
        (9, "again", "en"),
        (9, "same id"),
        (None, "no id"),
    ]
    docs = documents(spark, rows)
    deduplicated = drop_near_duplicates(docs)
    expected = [
        (1, None),
        (4, "two words"),
        (6, "two"),
        (7, long_text),
        (9, "again"),
        (9, "same id"),
        (None, "no id"),
    ]
    assert (
        deduplicated.dtypes == docs.dtypes
        and sorted((row[:2] for row in deduplicated.collect()), key=str) == expected
    )


def test_empty_table(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []
