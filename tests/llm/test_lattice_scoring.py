"""Test lattice marginals against brute-force segmentation, and the unigram baseline against word counts."""

import math
import re
import zlib
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pytest

from sirenway.llm import queries
from sirenway.llm.kernels.lattice import Lattice, PieceTrie
from sirenway.llm.lattice_scoring import (
    WORD_END,
    fit_lattice_model,
    load_pieces,
    score_documents,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sample_rows,
    split_words,
)


@pytest.fixture(scope="module")
def pieces():
    return load_pieces()


def tokens(text):
    return [
        *split_words(re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")),
        WORD_END,
    ]


def segmentations(data, pieces):
    if not data:
        return [[]]
    prefixes = [
        data[:length] for length in range(1, len(data) + 1) if data[:length] in pieces
    ]
    return [
        [prefix, *rest]
        for prefix in prefixes
        for rest in segmentations(data[len(prefix) :], pieces)
    ]


def whole_text_marginal(text, log_weights):
    """Compute the log10 marginal by running the forward algorithm on the whole document rather than per word."""
    data = "".join(f" {token}" for token in tokens(text)).encode()
    max_piece_len = max(map(len, log_weights))
    log_alpha = [0.0]
    for stop in range(1, len(data) + 1):
        starts = [
            start
            for start in range(max(stop - max_piece_len, 0), stop)
            if data[start:stop] in log_weights
        ]
        log_alpha.append(
            np.logaddexp.reduce(
                [log_alpha[start] + log_weights[data[start:stop]] for start in starts]
            )
        )
    return log_alpha[-1] / math.log(10)


def test_piece_probabilities_sum_to_one_and_preserve_score_order(pieces):
    assert sum(pieces.values()) == pytest.approx(1)
    assert pieces[b" the"] > pieces[b" weather"] > pieces[b"\xff"] > 0


def test_marginals_and_expected_counts_match_brute_force(pieces):
    words = ["rain", "a", "ambulance", "über", "語", WORD_END]
    counts = np.array([1, 2, 3, 4, 5, 6])
    lattice = Lattice(PieceTrie(list(pieces)), pa.array(words))
    log_weights = np.log(list(pieces.values()))
    marginals, expected_counts = [], Counter()
    for word, count in zip(words, counts):
        weighted_paths = [
            (path, math.prod(map(pieces.get, path)))
            for path in segmentations(f" {word}".encode(), pieces)
        ]
        marginals.append(sum(weight for _, weight in weighted_paths))
        for path, weight in weighted_paths:
            for piece in path:
                expected_counts[piece] += count * weight / marginals[-1]
    assert np.allclose(lattice.log_marginals(log_weights), np.log(marginals))
    assert np.allclose(
        lattice.expected_uses(log_weights, counts),
        [expected_counts[piece] for piece in pieces],
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 1000, 10**6])
def test_edge_case_scores_match_reference_for_any_broadcast_limit(
    spark, pieces, broadcast_bytes
):
    train_rows = [
        (1, "It's the rain, the rain " * 9),
        (2, generate_text("train", 50)),
        (3, None),
        (None, "x"),
        (None, "x"),
    ]
    model = fit_lattice_model(
        documents(spark, train_rows), pieces, passes=1, broadcast_bytes=broadcast_bytes
    )
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text("train", 80), "THE rain"]),
        (None, "x"),
        (99, "the"),
        (99, "the"),
    ]
    actual = {
        row.doc_id: row
        for row in score_documents(documents(spark, rows), model).collect()
    }

    log_weights = dict(zip(pieces, model.log_weights))
    known_words = {word for _, text in train_rows for word in tokens(text)}
    assert set(actual) == {doc_id for doc_id, _ in rows}
    for doc_id, row in actual.items():
        texts = [text for input_id, text in rows if input_id == doc_id]
        assert row.score == pytest.approx(
            sum(whole_text_marginal(text, log_weights) for text in texts)
        )
        assert row.n_known == sum(
            word in known_words for text in texts for word in tokens(text)
        )


def test_sample_baseline_matches_smoothed_word_counts(spark, sample_dir):
    tokens_by_id = {
        row["doc_id"]: tokens(row["text"]) for row in read_sample_rows(sample_dir)
    }
    is_held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 1 for doc_id in tokens_by_id
    }
    counts = Counter(
        word
        for doc_id, words in tokens_by_id.items()
        if not is_held_out[doc_id]
        for word in words
    )
    total = counts.total()
    baseline_score = cache(
        lambda word: math.log10(
            (counts[word] + 0.5) / (total + 0.5 * (len(counts) + 1))
        )
    )
    actual = queries.lattice_scores(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in actual) == sorted(tokens_by_id)
    for row in actual:
        words = tokens_by_id[row.doc_id]
        assert row[1:5] == (
            is_held_out[row.doc_id],
            len(words),
            sum(word in counts for word in words),
            total,
        )
        assert (
            row.base_score == pytest.approx(sum(map(baseline_score, words)))
            and -math.inf < row.score < 0
        )


def test_training_improves_scores_for_unseen_prose_but_not_noise(
    spark, sample_dir, pieces
):
    texts = [row["text"] for row in read_sample_rows(sample_dir)]
    train_docs = documents(spark, enumerate(texts[:300]))
    held_out_docs = documents(
        spark, [(1, " ".join(texts[300:])), (2, generate_text("noise", 500))]
    )

    def score_per_token(passes):
        scored = score_documents(
            held_out_docs, fit_lattice_model(train_docs, pieces, passes)
        )
        return [row.score / row.n_tokens for row in sorted(scored.collect())]

    (prose_before, noise_before), (prose_after, noise_after) = score_per_token(
        0
    ), score_per_token(2)
    assert prose_after > prose_before + 1 and noise_after < noise_before < prose_after


def test_handles_empty_input(spark, pieces):
    model = fit_lattice_model(documents(spark, []), pieces)
    assert model.train_tokens == 0 and np.allclose(
        np.exp(model.log_weights), list(pieces.values())
    )
    assert score_documents(documents(spark, []), model).collect() == []
