"""Passage-level deduplication across documents.

Paragraphs are banded by MinHash, verified by exact Jaccard similarity and clustered into connected components.
Only the earliest document in each component keeps its paragraphs. This catches edited copies, but not passages
embedded in a paragraph or spread over several short ones. Each sliding window of `min_words` words is therefore
deduplicated too: it is banded by a single MinHash, and colliding windows must also match on a hash of all their words.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, posexplode, split, struct

from sirenway.llm.banding import SimilarityConfig, cluster_similar_texts
from sirenway.llm.kernels.passages import cut_words, single_windows, window_runs
from sirenway.llm.tasks import map_column, map_rows
from sirenway.operators.lookup import lookup_join, filter_not_null
from sirenway.storage.scratch import Scratch, materialize

MIN_WORDS = 50

# `version` distinguishes different texts with the same id.
_DOCUMENT_KEYS = ["doc_id", "version"]
_CONTENT_KEYS = ["bucket", "digest"]
_RUNS_SCHEMA = (
    "doc_id long, version int, first int, windows int, bucket long, digest long"
)
_REMOVAL_RESULT_SCHEMA = "struct<text: string, n_words: long, removed_words: long, removed_spans: array<struct<start: int, stop: int>>>"


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    similarity: SimilarityConfig = SimilarityConfig(),
) -> DataFrame:
    """Return `doc_id`, the deduplicated `text`, the original `n_words`, `removed_words` and `removed_spans` per row.

    Each line is a paragraph. It is removed if it has at least `min_words` words and is transitively similar to a
    paragraph in a document with a smaller id. Any `min_words` consecutive words that appear in a document with a
    smaller id are also removed, ignoring case and spacing. Spans are code point offsets into the original text.

    Duplicates within a document, or between rows with the same id, are kept. Null texts stay null, and rows with a
    null id are left unchanged and excluded from matching.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    texts = docs.select(
        col("doc_id").cast("long"),
        col("text").cast("string"),
        F.hash("text").alias("version"),
    )
    valid_texts = filter_not_null(texts, "doc_id", "text")
    annotated = texts.join(
        _find_repeated_paragraphs(valid_texts, min_words, similarity),
        _DOCUMENT_KEYS,
        "left",
    ).join(_find_repeated_windows(valid_texts, min_words), _DOCUMENT_KEYS, "left")
    removal_result = map_column(
        struct("text", "paragraphs", "runs"),
        partial(cut_words, window_words=min_words),
        _REMOVAL_RESULT_SCHEMA,
    )
    return annotated.select("doc_id", removal_result.alias("cut")).select(
        "doc_id", "cut.*"
    )


def _find_repeated_paragraphs(
    texts: DataFrame, min_words: int, similarity: SimilarityConfig
) -> DataFrame:
    """Return the indices of the `paragraphs` to remove from each document."""
    paragraphs = (
        texts.select(
            *_DOCUMENT_KEYS, posexplode(split("text", "\n")).alias("paragraph", "text")
        )
        .filter(col("text").rlike(rf"^\s*+(?:\S++\s++){{{min_words - 1}}}+\S"))
        .select(struct(*_DOCUMENT_KEYS, "paragraph").alias("key"), "text")
    )
    clustered = cluster_similar_texts(paragraphs, similarity, weighted=False).select(
        "key.*", "group"
    )
    duplicates = _with_first_document_flag(clustered, ["group"]).filter(
        ~col("is_owner")
    )
    return materialize(
        duplicates.groupBy(*_DOCUMENT_KEYS).agg(
            collect_set("paragraph").alias("paragraphs")
        )
    )


def _find_repeated_windows(texts: DataFrame, window_words: int) -> DataFrame:
    """Return the `runs` of consecutive windows to remove from each document.

    A run that appears verbatim in an earlier document is removed whole. Windows are compared individually only
    where different runs share a bucket, such as at passage boundaries, using the first occurrences of each run.
    """
    extract_runs, expand_runs = (
        partial(kernel, window_words=window_words)
        for kernel in (window_runs, single_windows)
    )
    with Scratch() as scratch:
        runs = scratch.materialize(map_rows(texts, extract_runs, _RUNS_SCHEMA))
        colliding_runs = scratch.materialize(
            _with_first_document_flag(runs, ["bucket"]).drop("is_owner")
        )
        flagged_runs = scratch.materialize(
            _with_first_document_flag(colliding_runs, _CONTENT_KEYS, "left")
        )
        scratch.clear(keep_last=1)

        candidate_runs = _with_first_document_flag(
            flagged_runs.filter("is_owner").drop("is_owner"), ["bucket"]
        )
        candidate_docs = lookup_join(
            texts,
            scratch.materialize(_collect_runs_per_document(candidate_runs, "bucket")),
            _DOCUMENT_KEYS,
        )
        windows = scratch.materialize(
            map_rows(candidate_docs, expand_runs, _RUNS_SCHEMA)
        )
        occurrences = flagged_runs.unionByName(
            _with_first_document_flag(windows, _CONTENT_KEYS)
        )
        return materialize(
            _collect_runs_per_document(occurrences.filter(~col("is_owner")))
        )


def _with_first_document_flag(
    occurrences: DataFrame, content_keys: list[str], how: str = "inner"
) -> DataFrame:
    """Add `is_owner`, true for each key's earliest document. An inner join keeps only keys shared across documents."""
    doc_id_ranges = occurrences.groupBy(*content_keys).agg(
        F.min("doc_id").alias("owner"), F.max("doc_id").alias("last")
    )
    shared_content = doc_id_ranges.filter(col("owner") < col("last")).drop("last")
    is_owner = col("doc_id") == coalesce("owner", "doc_id")
    return lookup_join(occurrences, shared_content, content_keys, how).select(
        *occurrences.columns, is_owner.alias("is_owner")
    )


def _collect_runs_per_document(runs: DataFrame, *extra_columns: str) -> DataFrame:
    """Collect each document's runs into an array, whose length is bounded by the document's word count."""
    return runs.groupBy(*_DOCUMENT_KEYS).agg(
        collect_set(struct("first", "windows", *extra_columns)).alias("runs")
    )
