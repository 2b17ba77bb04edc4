"""Conventions and helpers shared by all corpus operators.

- A document is a row with an integer `doc_id` and a `text`. A null text is treated as empty. Texts are never
  truncated, regardless of length.
- Words are separated by ASCII whitespace.
- Operators read only the columns they name, so extra columns may have any name. Operators that return input
  rows preserve all of their columns.
- An empty input produces an empty result with the usual schema.
- Ids should be unique and non-null. In operators that compare documents, rows with the same id and text are one
  document, rows that share only the id are distinct documents, and null ids sort last.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, crc32, lit, struct, xxhash64

from sirenway.operators.lookup import lookup_join
from sirenway.sources.tables import Tables

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(Tables(spark, data_dir).path(name))


def vocabulary_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in `directory` (default: $TOKENIZER_DIR). Executors never open it."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


def text_or_empty(column: str = "text") -> Column:
    return coalesce(col(column).cast("string"), lit(""))


def document_key() -> Column:
    """Build a non-null struct key that identifies a document and sorts by its `doc_id` field, nulls last."""
    doc_id = col("doc_id").cast("long")
    return struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("doc_id"),
        xxhash64(text_or_empty()).alias("version"),
    )


def in_fold(fold: int, num_folds: int = 5) -> Column:
    """Check whether the CRC-32 of the decimal `doc_id` modulo `num_folds` equals `fold`. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def mark_canonical_documents(members: DataFrame) -> DataFrame:
    """Add `keep_id`, `group_size` and a `kept` flag for the smallest `key` in each `group`. Keys must be distinct."""
    groups = members.groupBy("group").agg(
        F.min("key").alias("first"), count("*").alias("group_size")
    )
    canonical_columns = {
        "keep_id": col("first.doc_id"),
        "kept": col("key") == col("first"),
    }
    return (
        lookup_join(members, groups, ["group"])
        .withColumns(canonical_columns)
        .drop("first")
    )


def deduplicate_by_key(docs: DataFrame) -> DataFrame:
    """Return one `row` struct of all columns per document `key`, chosen deterministically."""
    non_text_columns = [
        _quote_identifier(name) for name in docs.columns if name.lower() != "text"
    ]
    keyed_docs = docs.select(
        document_key().alias("key"),
        struct("*").alias("row"),
        struct(*non_text_columns).cast("string").alias("rest"),
    )
    # Spark also applies this window limit before the shuffle, so a heavily duplicated row is shuffled once per task.
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("rest"))
    return (
        keyed_docs.withColumn("place", row_number)
        .filter(col("place") == 1)
        .select("key", "row")
    )


def keep_canonical_documents(docs: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Return one row of `docs` per `key`, dropping keys whose `kept` flag is false."""
    return (
        deduplicate_by_key(docs)
        .join(keep_flags.filter(~col("kept")).select("key"), "key", "left_anti")
        .select("row.*")
    )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
