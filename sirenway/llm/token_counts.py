"""Incremental token counting that avoids re-encoding whole documents after edits.

Each document gets a segment tree whose leaves are runs of pre-tokens and whose nodes store character and token
counts. The trees are ordinary columns: store them alongside the texts and pass each batch of edits to `apply_edits`.
"""

import base64
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_set,
    lit,
    sort_array,
    struct,
)

from sirenway.llm.documents import text_or_empty, vocabulary_path
from sirenway.llm.kernels.token_trees import TokenCounter
from sirenway.llm.tasks import map_column, share
from sirenway.operators.lookup import lookup_join, filter_not_null

DEFAULT_RANKS = "byte_bpe_50k.tiktoken"
LEAF_CHARS = 128

_TREE_SCHEMA = "struct<char_sums: array<int>, token_sums: array<int>>"


def load_counter(
    ranks_file: str | Path | None = None, leaf_chars: int = LEAF_CHARS
) -> TokenCounter:
    """Load a token counter from a tiktoken rank file compatible with `kernels.token_trees.PRE_TOKEN_PATTERN`."""
    if leaf_chars < 1:
        raise ValueError("leaf_chars must be at least 1")
    lines = Path(ranks_file or vocabulary_path(DEFAULT_RANKS)).read_bytes().splitlines()
    return TokenCounter(
        {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)},
        leaf_chars,
    )


def build_token_trees(docs: DataFrame, counter: TokenCounter) -> DataFrame:
    """Return `doc_id`, `text`, `tree` and `n_tokens` for each row, including duplicates. Null texts become empty."""
    broadcast_counter = share(docs.sparkSession, counter)
    tree = map_column(
        "text", lambda texts: broadcast_counter.value.build(texts), _TREE_SCHEMA
    )
    trees = docs.select("doc_id", text_or_empty().alias("text")).withColumn(
        "tree", tree
    )
    return trees.withColumn("n_tokens", _root_token_count("tree"))


def apply_edits(trees: DataFrame, edits: DataFrame, counter: TokenCounter) -> DataFrame:
    """Apply a batch of edits, adding `n_tokens_before`, `n_edits` and `chars_encoded` (characters re-encoded).

    An edit replaces code points [`start`, `stop`) with `replacement` in every row with its `doc_id`; a null
    replacement deletes them. Offsets refer to the text before the batch and are clamped to its bounds. Edits apply
    in (start, stop, replacement) order, and an overlapping edit starts where the previous one ends. Identical edits
    are deduplicated, and edits with a null offset or a null or unknown id are ignored.
    """
    offsets = [col(name).cast("long").alias(name) for name in ("start", "stop")]
    edit = struct(*offsets, text_or_empty("replacement").alias("replacement"))
    valid_edits = filter_not_null(edits, "doc_id", "start", "stop")
    edits_by_doc = valid_edits.groupBy("doc_id").agg(
        sort_array(collect_set(edit)).alias("edits")
    )
    broadcast_counter = share(trees.sparkSession, counter)
    edit_result = map_column(
        struct("text", "tree", "edits"),
        lambda rows: broadcast_counter.value.edit(rows),
        f"struct<text: string, tree: {_TREE_SCHEMA}, chars_encoded: long>",
    )
    return (
        lookup_join(
            trees.select("doc_id", "text", "tree"), edits_by_doc, ["doc_id"], "left"
        )
        .withColumn("edited", edit_result)
        .select(
            "doc_id",
            "edited.text",
            "edited.tree",
            _root_token_count("edited.tree").alias("n_tokens"),
            _root_token_count("tree").alias("n_tokens_before"),
            coalesce(array_size("edits"), lit(0)).cast("long").alias("n_edits"),
            "edited.chars_encoded",
        )
    )


def _root_token_count(tree: str) -> Column:
    return col(f"{tree}.token_sums")[1].cast("long")
