"""Near-duplicate detection using DartMinHash signatures and weighted Jaccard similarity of word shingles."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from sirenway.llm.banding import TILE_TEXTS, SimilarityConfig, cluster_similar_texts
from sirenway.llm.documents import (
    document_key,
    mark_canonical_documents,
    keep_canonical_documents,
    text_or_empty,
)


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_texts: int = TILE_TEXTS,
) -> DataFrame:
    """Return `doc_id`, `class_id`, `class_size` and a `kept` flag for each document.

    A class is a connected component of near-duplicates. Its id is the smallest `doc_id` in it, and that document
    is the one kept. Shingles are lowercased and weighted by frequency. A text shorter than one shingle only matches
    texts with the same words, so all null, empty and blank texts form one class. Null and duplicate ids follow
    the rules in `documents`.
    """
    return _mark_near_duplicates(docs, similarity, tile_texts).select(
        "key.doc_id",
        col("keep_id").alias("class_id"),
        col("group_size").alias("class_size"),
        "kept",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate `docs`, keeping one row per class from `find_near_duplicates`."""
    return keep_canonical_documents(
        docs, _mark_near_duplicates(docs, similarity, TILE_TEXTS)
    )


def _mark_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig, tile_texts: int
) -> DataFrame:
    texts = docs.select(document_key().alias("key"), text_or_empty().alias("text"))
    return mark_canonical_documents(
        cluster_similar_texts(texts, similarity, weighted=True, tile_texts=tile_texts)
    )
