"""Exact deduplication based on Karp-Miller-Rosenberg deterministic naming.

Texts are split into fixed-size blocks, and equal blocks get the same integer id. Adjacent ids are then repeatedly
paired and assigned new ids until one remains per document. Ids come from comparing contents directly, so two
documents get the same final id if and only if their texts are equal: hash collisions cannot merge them.
"""

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_replace,
    sequence,
    sha2,
    shiftright,
    struct,
    substring,
    transform,
    when,
)

from sirenway.llm.documents import (
    document_key,
    mark_canonical_documents,
    keep_canonical_documents,
    text_or_empty,
)
from sirenway.operators.lookup import lookup_join
from sirenway.storage.scratch import Scratch, materialize

BLOCK_BYTES = 2048

# Matches any run of ASCII whitespace except a single space, which is already normalized.
_IRREGULAR_SPACE = r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))"


def find_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and the normalized text's `text_sha256` for each document.

    Texts are compared after collapsing each run of ASCII whitespace to one space; null is treated as empty.
    The duplicate with the smallest id is kept. Null and duplicate ids follow the rules in `documents`.
    """
    keep_flags = mark_canonical_documents(assign_text_ids(docs, block_bytes))
    return keep_flags.select(
        "key.doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def drop_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return one row of `docs` for each group found by `find_exact_duplicates`."""
    return keep_canonical_documents(
        docs, mark_canonical_documents(assign_text_ids(docs, block_bytes))
    )


def assign_text_ids(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return each document's `key`, `text_sha256` and `group`, a struct of its final level and content id."""
    if block_bytes < 1:
        raise ValueError("block_bytes must be at least 1")
    blocks = _blocks(docs, block_bytes)
    level_results = []
    with Scratch() as scratch:
        for level in count():
            block_ids = scratch.materialize(_with_content_ids(blocks, scratch))
            group_id = struct(lit(level).alias("level"), "name").alias("group")
            level_results.append(
                block_ids.filter(col("last") == 0).select(
                    "key", "text_sha256", group_id
                )
            )
            pending = block_ids.filter(col("last") > 0)
            if pending.isEmpty():
                return materialize(
                    reduce(DataFrame.unionByName, level_results).distinct()
                )
            blocks = _pair_adjacent_ids(pending)


def _blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Split normalized texts into `content` blocks indexed by `place`, from 0 to `last`.

    An empty text produces one empty block.
    """
    normalized_bytes = regexp_replace(text_or_empty(), _IRREGULAR_SPACE, " ").cast(
        "binary"
    )
    last_index = (greatest(length("bytes") - 1, lit(0)) / block_bytes).cast("int")

    def extract_block(index: Column) -> Column:
        return substring("bytes", index * block_bytes + 1, block_bytes)

    return (
        docs.select(document_key().alias("key"), normalized_bytes.alias("bytes"))
        .select(
            "key",
            "bytes",
            sha2("bytes", 256).alias("text_sha256"),
            last_index.alias("last"),
        )
        .select(
            "*",
            posexplode(transform(sequence(lit(0), "last"), extract_block)).alias(
                "place", "content"
            ),
        )
        .drop("bytes")
    )


def _with_content_ids(blocks: DataFrame, scratch: Scratch) -> DataFrame:
    """Dictionary-encode each `content` as an integer id in the `name` column.

    Duplicate contents are sorted and given non-negative ids. Unique contents, usually the vast majority, need no
    dictionary entry and get negative ids. Both sets of ids are materialized before they are read, so a task retry
    cannot change an id that is in use.
    """
    duplicates = (
        blocks.groupBy("content")
        .count()
        .filter(col("count") > 1)
        .sortWithinPartitions("content")
    )
    dictionary = scratch.materialize(
        duplicates.select("content", monotonically_increasing_id().alias("name"))
    )
    block_ids = lookup_join(blocks, dictionary, ["content"], "left").withColumn(
        "own", -1 - monotonically_increasing_id()
    )
    return block_ids.select(
        "key", "text_sha256", "last", "place", coalesce("name", "own").alias("name")
    )


def _pair_adjacent_ids(block_ids: DataFrame) -> DataFrame:
    """Pair adjacent ids to form the next level's `content`. A leftover final id is paired with null."""
    pair_fields = [
        F.max(when(col("place") % 2 == side, col("name"))).alias(f"side_{side}")
        for side in (0, 1)
    ]
    parent_indices = [
        shiftright(column, 1).alias(column) for column in ("last", "place")
    ]
    return block_ids.groupBy("key", "text_sha256", *parent_indices).agg(
        struct(*pair_fields).alias("content")
    )
