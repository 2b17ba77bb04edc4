"""Language identification with hyperdimensional profiles.

Each letter maps to a random vector of +1 and -1. A trigram is encoded by binding its three letter vectors, each
permuted by position, and a text by bundling (summing) its trigrams. A language prototype bundles the trigrams of
all its training texts. Each text is assigned the language whose prototype has the highest cosine similarity.
"""

import logging
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, length, sqrt

from sirenway.llm.documents import text_or_empty
from sirenway.llm.kernels.hypervectors import (
    TEXTS_PER_BUNDLE,
    UNDETERMINED,
    bundle_languages,
    count_trigrams,
    nearest_language,
)
from sirenway.llm.tasks import map_column, map_rows
from sirenway.storage.scratch import Scratch

log = logging.getLogger(__name__)

DIMENSIONS = 2048

# The cosine similarity of unrelated 2,048-dimensional vectors has mean 0 and standard deviation 0.022.
MIN_SCORE = 0.08

# In any language, one or two words have too few trigrams to score above that noise floor.
MIN_CHARS_FOR_SCORING = 32

# Fits more languages than ISO 639 defines, so exceeding it means the column does not hold language labels.
PROTOTYPE_BYTES = 256 << 20


@dataclass(frozen=True)
class LanguageProfiles:
    """Sorted language labels and a unit-length prototype vector for each."""

    languages: list[str]
    prototypes: np.ndarray


def fit_language_profiles(
    docs: DataFrame, dimensions: int = DIMENSIONS
) -> LanguageProfiles:
    """Fit profiles on the `text` of all rows with a `lang`, including duplicates. Texts without letters are ignored.

    Trigrams are counted per language, and each distinct trigram is bundled once. It is weighted by the square
    root of its count so that the most frequent trigrams do not dominate the profile.
    """
    if dimensions < 64 or dimensions % 64:
        raise ValueError("dimensions must be a positive multiple of 64")
    labelled_docs = docs.select(
        col("lang").cast("string"), text_or_empty().alias("text")
    ).filter(isnotnull("lang"))
    # Round weights to integers so the sums do not depend on aggregation order.
    trigram_weights = (
        map_rows(labelled_docs, count_trigrams, "lang string, trigram long, count long")
        .groupBy("lang", "trigram")
        .agg(F.round(sqrt(F.sum("count"))).alias("weight"))
    )
    bundle = partial(bundle_languages, dimensions=dimensions)
    partial_sums = map_rows(
        trigram_weights.sortWithinPartitions("lang"),
        bundle,
        "lang string, dimension long, value double",
        4096,
    )
    with Scratch() as scratch:
        dimension_sums = scratch.materialize(
            partial_sums.groupBy("lang", "dimension").agg(F.sum("value").alias("value"))
        )
        if 8 * (count := dimension_sums.count()) > PROTOTYPE_BYTES:
            raise ValueError(
                f"lang has {count // dimensions} distinct values, which cannot all be languages"
            )
        table = dimension_sums.toArrow().sort_by(
            [("lang", "ascending"), ("dimension", "ascending")]
        )
    sums = table["value"].to_numpy().reshape(-1, dimensions)
    return LanguageProfiles(
        table["lang"].unique().to_pylist(),
        sums / np.linalg.norm(sums, axis=1, keepdims=True),
    )


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Return `doc_id`, `lang_pred` and a cosine similarity `score` from 0 to 1 for each row, using only its text.

    Null texts and texts without letters get `und` with score 0, as do all texts if the profiles are empty. Ties
    go to the first language in sort order.
    """
    prediction = _predict_language(docs.sparkSession, profiles)
    return docs.select("doc_id", prediction.alias("prediction")).select(
        "doc_id", "prediction.*"
    )


def filter_known_languages(
    docs: DataFrame,
    profiles: LanguageProfiles,
    min_score: float = MIN_SCORE,
    min_chars_for_scoring: int = MIN_CHARS_FOR_SCORING,
) -> DataFrame:
    """Filter to rows for which `identify_languages` predicts a known language with at least `min_score`.

    Texts shorter than `min_chars_for_scoring` only need to contain a letter, since their scores are unreliable. If
    the profiles are empty, this applies to all texts and a warning is logged, so an unlabelled corpus is not dropped.
    """
    if not profiles.languages:
        log.warning(
            "No language was learned, so only texts without a letter are dropped"
        )
        return docs.filter(text_or_empty().rlike(r"\p{L}"))
    prediction = _predict_language(docs.sparkSession, profiles)
    passes_score_check = (prediction["score"] >= min_score) | (
        length(text_or_empty()) < min_chars_for_scoring
    )
    return docs.filter((prediction["lang_pred"] != UNDETERMINED) & passes_score_check)


def _predict_language(spark: SparkSession, profiles: LanguageProfiles) -> Column:
    broadcast_profiles = spark.sparkContext.broadcast(
        (profiles.languages, profiles.prototypes)
    )
    return map_column(
        text_or_empty(),
        lambda texts: nearest_language(texts, *broadcast_profiles.value),
        "struct<lang_pred: string, score: double>",
        TEXTS_PER_BUNDLE,
    )
