"""Queries that run the corpus operators with default settings on a directory's `documents`, `embeddings` and `pages`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, sha2

from sirenway.llm.bpe import load_vocabulary, round_trip
from sirenway.llm.documents import in_fold, read_table
from sirenway.llm.embedding_duplicates import find_embedding_duplicates
from sirenway.llm.exact_duplicates import find_exact_duplicates
from sirenway.llm.language import fit_language_profiles, identify_languages
from sirenway.llm.lattice_scoring import fit_lattice_model, load_pieces, score_documents
from sirenway.llm.main_text import extract_main_text
from sirenway.llm.mixing import plan_mix
from sirenway.llm.near_duplicates import find_near_duplicates
from sirenway.llm.repeated_passages import remove_repeated_passages
from sirenway.llm.token_counts import build_token_trees, load_counter


def token_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with its token count and the segment tree used to update that count after edits."""
    return build_token_trees(read_table(spark, data_dir, "documents"), load_counter())


def lattice_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model fitted with 20% of the documents held out."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = in_fold(1)
    model = fit_lattice_model(docs.filter(~is_held_out), load_pieces())
    train_tokens = lit(model.train_tokens).cast("long").alias("train_tokens")
    return score_documents(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the near-duplicate class of each document."""
    return find_near_duplicates(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of copies of each document in a mix 1.5 times the size of the corpus."""
    return plan_mix(read_table(spark, data_dir, "documents"))


def bpe_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count with checksums of its token ids and decoded text."""
    return round_trip(
        read_table(spark, data_dir, "documents"), load_vocabulary()
    ).select(
        "doc_id",
        "n_tokens",
        sha2(concat_ws(" ", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document after removing passages that appear in an earlier document."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents"))


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count and connected component."""
    return find_embedding_duplicates(read_table(spark, data_dir, "embeddings"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles fitted with 20% of the documents held out."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = in_fold(0)
    predictions = identify_languages(
        docs, fit_language_profiles(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the first document with the same text, ignoring whitespace differences."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))
