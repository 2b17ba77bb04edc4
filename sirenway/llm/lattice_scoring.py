"""Document likelihood under a unigram subword model, marginalised over all segmentations.

A document is tokenized into words, with ASCII letters lowercased, followed by an end token. Pieces never cross a
space, so the document lattice is a chain of word lattices and its marginal is the product of theirs. The forward
algorithm therefore runs once per distinct word, and the log-probabilities are summed per document.
"""

import math
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    length,
    log10,
    octet_length,
    when,
)
from sentencepiece import SentencePieceProcessor

from sirenway.llm.documents import text_or_empty, vocabulary_path
from sirenway.llm.kernels.lattice import (
    WORD_END,
    WORDS_PER_LATTICE,
    Lattice,
    PieceTrie,
    count_piece_uses,
    split_tokens,
)
from sirenway.llm.tasks import map_column, share
from sirenway.operators.lookup import lookup_join
from sirenway.storage.scratch import materialize

DEFAULT_PIECES = "piece_bpe_32k.model"
PASSES = 2
BROADCAST_BYTES = 32 << 20

# Per-entry overhead in a broadcast hash table, excluding the bytes of the word itself.
ENTRY_BYTES = 96


@dataclass(frozen=True)
class LatticeModel:
    """Subword piece weights, plus the training `count` of each `word` for the word-level baseline.

    Words with a count of at least `frequent_from` are known to fit within the broadcast size limit.
    """

    trie: Broadcast
    log_weights: np.ndarray
    word_counts: DataFrame
    train_tokens: int
    distinct_tokens: int
    frequent_from: int


def load_pieces(model_file: str | Path | None = None) -> dict[bytes, float]:
    """Load a SentencePiece vocabulary and convert its piece scores to probabilities.

    Unigram vocabularies store log-probabilities. BPE vocabularies store only ranks, which are converted using
    Zipf's law. Fallback bytes and the end token get the minimum probability so that any text can be segmented.
    """
    model = SentencePieceProcessor(
        model_file=str(model_file or vocabulary_path(DEFAULT_PIECES))
    )
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_unused,
        model.is_byte,
    )
    piece_ids = [
        piece_id
        for piece_id in range(len(model))
        if not any(check(piece_id) for check in special_checks)
    ]
    scores = np.array([model.get_score(piece_id) for piece_id in piece_ids])
    scores_are_ranks = np.array_equal(scores, scores.round())
    weights = (
        1 / (1 + np.argsort(np.argsort(-scores, kind="stable")))
        if scores_are_ranks
        else np.exp(scores)
    )

    pieces = dict.fromkeys((bytes([byte]) for byte in range(256)), weights.min())
    pieces |= {
        model.id_to_piece(piece_id).replace("▁", " ").encode(): weight
        for piece_id, weight in zip(piece_ids, weights)
    }
    pieces = {
        piece: weight
        for piece, weight in pieces.items()
        if _is_single_word_piece(piece)
    }
    pieces[f" {WORD_END}".encode()] = weights.min()
    total = sum(pieces.values())
    return {piece: weight / total for piece, weight in pieces.items()}


def fit_lattice_model(
    docs: DataFrame,
    pieces: dict[bytes, float],
    passes: int = PASSES,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> LatticeModel:
    """Count words across all rows and fit the piece probabilities by expectation-maximisation.

    The vocabulary is fixed, and the input probabilities act as a prior with a total weight of one pseudocount
    per piece. With zero passes or no rows, the input probabilities are unchanged.
    """
    word_counts = materialize(_explode_tokens(docs).groupBy("word").count())
    trie = share(docs.sparkSession, PieceTrie(list(pieces)))
    prior = np.array(list(pieces.values()))
    log_weights = np.log(prior)
    for _ in range(passes):
        piece_counts = (
            _compute_expected_counts(word_counts, trie, log_weights)
            + len(prior) * prior
        )
        log_weights = np.log(piece_counts / piece_counts.sum())
    return LatticeModel(
        trie,
        log_weights,
        word_counts,
        *_summarise_word_counts(word_counts, broadcast_bytes),
    )


def score_documents(docs: DataFrame, model: LatticeModel) -> DataFrame:
    """Return `n_tokens`, `n_known` (tokens seen in training) and two log10 probabilities per `doc_id`.

    `score` is the lattice marginal. `base_score` comes from a word-level unigram model with add-0.5 smoothing and
    a single entry for all out-of-vocabulary words. An empty or null text consists of just the end token. Rows
    with the same id, including null, are scored as one sequence of texts.

    Frequent words would skew a shuffle join, so they are scored with a size-bounded broadcast join. The remaining
    words are scored with a lookup join, so the frequency threshold does not affect the results.
    """
    is_frequent = col("count") >= model.frequent_from
    frequent_scores = _score_words(model.word_counts.filter(is_frequent), model)
    metric_columns = ("n_known", "base_score", "score")
    partial_scores = materialize(
        _explode_tokens(docs, "doc_id")
        .join(broadcast(frequent_scores), "word", "left")
        .groupBy("doc_id", when(isnull("n_known"), col("word")).alias("word"))
        .agg(count("*").alias("n_tokens"), *_sums(*metric_columns))
    )
    unscored = partial_scores.filter(isnotnull("word")).drop(*metric_columns)
    rare_counts = (
        unscored.select("word")
        .distinct()
        .join(model.word_counts.filter(~is_frequent), "word", "left")
    )
    rare_scores = lookup_join(
        unscored, _score_words(rare_counts.fillna({"count": 0}), model), ["word"]
    ).withColumns({name: col(name) * col("n_tokens") for name in metric_columns})
    all_scores = partial_scores.filter(isnull("word")).unionByName(rare_scores)
    return all_scores.groupBy("doc_id").agg(*_sums("n_tokens", *metric_columns))


def _is_single_word_piece(piece: bytes) -> bool:
    stripped = piece.removeprefix(b" ")
    return b"".join(stripped.split()) == stripped


def _explode_tokens(docs: DataFrame, *passthrough_columns: str) -> DataFrame:
    tokens = map_column(text_or_empty(), split_tokens, "array<string>")
    return docs.select(*passthrough_columns, explode(tokens).alias("word"))


def _sums(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def _compute_expected_counts(
    word_counts: DataFrame, trie: Broadcast, log_weights: np.ndarray
) -> np.ndarray:
    partial_counts = word_counts.mapInArrow(
        lambda batches: count_piece_uses(batches, trie.value, log_weights),
        "piece long, uses double",
    )
    totals = partial_counts.groupBy("piece").agg(*_sums("uses")).toArrow()
    return np.bincount(
        totals["piece"].to_numpy(), totals["uses"].to_numpy(), len(log_weights)
    )


def _summarise_word_counts(
    word_counts: DataFrame, broadcast_bytes: int
) -> tuple[int, int, int]:
    """Return total tokens, distinct tokens and the lowest power-of-two count threshold that fits the broadcast."""
    log2_buckets = (
        word_counts.groupBy((length(F.bin("count")) - 1).alias("octave"))
        .agg(
            F.sum("count").alias("tokens"),
            count("*").alias("words"),
            F.sum(octet_length("word").cast("long") + ENTRY_BYTES).alias("bytes"),
        )
        .collect()
    )
    valid_exponents = (
        exp
        for exp in range(63)
        if sum(row.bytes for row in log2_buckets if row.octave >= exp)
        <= broadcast_bytes
    )
    return (
        sum(row.tokens for row in log2_buckets),
        sum(row.words for row in log2_buckets),
        1 << min(valid_exponents),
    )


def _score_words(word_counts: DataFrame, model: LatticeModel) -> DataFrame:
    trie, log_weights = model.trie, model.log_weights

    def compute_log10_marginals(words: pa.Array) -> pa.Array:
        return pa.array(
            Lattice(trie.value, words).log_marginals(log_weights) / math.log(10)
        )

    smoothed_total = model.train_tokens + 0.5 * (model.distinct_tokens + 1)
    return word_counts.select(
        "word",
        (col("count") > 0).cast("long").alias("n_known"),
        log10((col("count") + 0.5) / smoothed_total).alias("base_score"),
        map_column("word", compute_log10_marginals, "double", WORDS_PER_LATTICE).alias(
            "score"
        ),
    )
