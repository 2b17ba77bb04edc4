"""Five-stage pipeline that turns raw documents into a tokenised training mix.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All but the last return
rows of `docs` with the schema unchanged. See `sirenway.llm.documents` for how nulls, duplicate rows, extra columns
and empty inputs are handled.

    python corpus_pipeline.py DATA_DIR OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from sirenway.llm.bpe import load_vocabulary, round_trip
from sirenway.llm.documents import read_table
from sirenway.llm.exact_duplicates import drop_exact_duplicates
from sirenway.llm.language import fit_language_profiles, filter_known_languages
from sirenway.llm.mixing import mix_sources
from sirenway.llm.near_duplicates import drop_near_duplicates
from sirenway.session import build_session
from sirenway.storage.scratch import Scratch


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit language profiles on the labelled rows and drop documents that have no letters or match no profile.

    Unlabelled rows can still pass the filter. If no rows are labelled, every document containing a letter is kept.
    """
    return filter_known_languages(docs, fit_language_profiles(docs))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that are identical up to whitespace, keeping the row with the smallest id."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the row with the smallest id in each cluster."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to two times to match the target source proportions."""
    return mix_sources(docs)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, `ids`, `n_tokens` and the `decoded` text for every row of the mix, including duplicates."""
    return round_trip(docs, load_vocabulary())


STAGES = [
    ("language_id", filter_languages),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix),
    ("bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    scratch = Scratch()
    for _, stage in STAGES:
        docs = scratch.materialize(stage(spark, docs, sf_dir))
        scratch.clear(keep_last=1)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a tokenised training mix."
    )
    parser.add_argument("data_dir", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new Parquet folder for the result")
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
