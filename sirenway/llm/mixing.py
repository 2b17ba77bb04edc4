"""Weighted source mixing by Pareto order sampling (Rosén, 1997).

Each source's target is first filled with as many full copies of the source as fit. For the remainder, each
document gets an inclusion probability and is ranked by the odds of a uniform random number divided by the odds of
that probability. Documents are then selected in rank order up to a fixed word budget.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    log1p,
    log2,
    nanvl,
    regexp_count,
    row_number,
    sequence,
    shiftrightunsigned,
    spark_partition_id,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from sirenway.llm.documents import (
    WORD_PATTERN,
    document_key,
    deduplicate_by_key,
    text_or_empty,
)
from sirenway.operators.lookup import lookup_join
from sirenway.storage.scratch import Scratch, materialize

# Probabilities are clamped this far from 0 and 1 so that every document has a finite rank.
_MARGIN = 1e-15
_PREFERENCE_STEPS_PER_DOUBLING = 8


def favour_longer(size: Column) -> Column:
    """Return a preference that grows with log size, so very short documents are the least likely to be repeated."""
    return log1p(size)


@dataclass(frozen=True)
class MixConfig:
    """Target composition of the mix.

    `weights` maps sources to weights (0 if omitted); a sequence is assigned round-robin in code point order, nulls
    last. The total budget is `volume` times the corpus word count. Sources and documents are capped at `max_copies`,
    and any shortfall is redistributed to the other sources. Within a source, inclusion probabilities are proportional
    to `preference`, capped at 1. `preference` receives the word count and may reference any document column.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (3, 1, 2)
    volume: float = 1.5
    max_copies: int = 2
    preference: Callable[[Column], Column] = favour_longer
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(weights) < 0 or self.volume < 0 or self.max_copies < 1:
            raise ValueError(
                "A recipe needs weights and a volume that are not negative, and max_copies of at least 1"
            )


def plan_mix(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Return `doc_id`, `size`, `source_size`, `target`, `taken`, `source`, `copies` and `chance` per document.

    Sizes are word counts, and `taken` is `size` times `copies`. `chance` is the probability of one extra copy beyond
    the source's full copies. Each source is within half a document of its target, and results are deterministic for
    any partitioning. Null is treated as a regular source, and a null text has size 0. Null and duplicate ids follow
    the rules in `documents`; a document listed under several sources is assigned to the first in sort order.
    """
    plan = _sample_documents(docs, config).withColumn(
        "taken", col("size") * col("copies")
    )
    return plan.select(
        "key.doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "source",
        "copies",
        "chance",
    )


def mix_sources(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Replicate each document according to its `copies` in `plan_mix`. Copies keep the original id."""
    copy_counts = (
        _sample_documents(docs, config)
        .filter(col("copies") > 0)
        .select("key", "copies")
    )
    replicated = (
        deduplicate_by_key(docs)
        .join(copy_counts, "key")
        .select("row", explode(sequence(lit(1), "copies")))
    )
    return replicated.select("row.*")


def _sample_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    with Scratch() as scratch:
        doc_stats = scratch.materialize(_compute_document_stats(docs, config))
        preference_groups = scratch.materialize(
            doc_stats.groupBy("source", "preference").agg(
                F.sum("size").alias("words"), count("*").alias("docs")
            )
        )
        sources = preference_groups.groupBy("source").agg(
            F.sum("words").alias("source_size"), F.sum("docs").alias("source_docs")
        )
        weighted_sources = scratch.materialize(
            _with_weights(sources, config.weights, scratch)
        )
        quotas = scratch.materialize(
            _with_probability_scale(
                _with_targets(weighted_sources, config), preference_groups
            )
        )
        ranked_docs = scratch.materialize(
            _with_ranks(_join_on_source(doc_stats, quotas), config.seed)
        )
        is_sampled = col("words_ahead") + col("size") / 2 < col("remainder")
        plan = _with_preceding_word_count(ranked_docs).withColumn(
            "copies", col("whole_copies") + is_sampled.cast("long")
        )
        return materialize(
            plan.select(
                "key", "source", "size", "source_size", "target", "copies", "chance"
            )
        )


def _join_on_source(
    df: DataFrame, lookup_df: DataFrame, how: str = "inner"
) -> DataFrame:
    return lookup_join(df, lookup_df, ["source"], how, match_nulls=True)


def _compute_document_stats(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each document's `source`, `size` and `preference`. Preferences are quantised to limit cardinality."""
    size = regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long")
    stats = struct(
        col("source").cast("string").alias("source"),
        size.alias("size"),
        config.preference(size).cast("double").alias("preference"),
    )
    row_stats = docs.select(document_key().alias("key"), stats.alias("facts"))
    doc_stats = (
        row_stats.groupBy("key")
        .agg(F.min("facts").alias("facts"))
        .select("key", "facts.*")
    )
    clamped_preference = _clamp(nanvl("preference", lit(0.0)), _MARGIN, 1 / _MARGIN)
    steps = F.round(log2(clamped_preference) * _PREFERENCE_STEPS_PER_DOUBLING)
    return doc_stats.withColumn(
        "preference", F.pow(2.0, steps / _PREFERENCE_STEPS_PER_DOUBLING)
    )


def _with_weights(
    sources: DataFrame, weights: Mapping | Sequence, scratch: Scratch
) -> DataFrame:
    if isinstance(weights, Mapping):
        rows = [(source, float(weight)) for source, weight in weights.items()]
        source_weights = sources.sparkSession.createDataFrame(
            rows, "source string, weight double"
        )
        return _join_on_source(sources, source_weights, "left").fillna({"weight": 0.0})
    # Number the sources within range partitions so this scales to any number of sources.
    order = col("source").asc_nulls_last()
    partitioned = scratch.materialize(
        sources.repartitionByRange(order).withColumn("range", spark_partition_id())
    )
    offsets = (
        partitioned.groupBy("range")
        .count()
        .select("range", _exclusive_running_sum("count", [], ["range"]).alias("start"))
    )
    source_index = (
        col("start") + row_number().over(Window.partitionBy("range").orderBy(order)) - 1
    )
    weight = lit([float(weight) for weight in weights])[
        (source_index % len(weights)).cast("int")
    ]
    return partitioned.join(offsets, "range").select(
        *sources.columns, weight.alias("weight")
    )


def _with_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add `target`, the `whole_copies` of the source that fit in it, and the `remainder` in words.

    Uses water-filling: the words per unit of weight increase until no more sources reach their cap.
    """
    max_words = (config.max_copies * col("source_size")).cast("double")
    words_per_weight = 0.0
    while True:
        is_capped = col("weight") * words_per_weight >= max_words
        remaining_budget = F.sum("source_size") * config.volume - F.sum(
            when(is_capped, max_words).otherwise(0)
        )
        next_words_per_weight = sources.select(
            try_divide(remaining_budget, F.sum(when(~is_capped, col("weight"))))
        ).first()[0]
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            break
        words_per_weight = next_words_per_weight
    whole_copies = coalesce(floor(try_divide("target", "source_size")), lit(0))
    return (
        sources.withColumn("target", least(col("weight") * words_per_weight, max_words))
        .withColumn("whole_copies", whole_copies)
        .withColumn(
            "remainder", col("target") - col("whole_copies") * col("source_size")
        )
    )


def _with_probability_scale(
    sources: DataFrame, preference_groups: DataFrame
) -> DataFrame:
    """Add the `scale` at which sampling with probability min(1, scale * preference) is expected to fill the remainder.

    Each candidate scale assumes that the groups with a higher preference have probability 1. No candidate exceeds
    the true scale and the correct cutoff matches it, so the true scale is the maximum candidate.
    """
    capped_words = _exclusive_running_sum("words", ["source"], [desc("preference")])
    uncapped_window = Window.partitionBy("source").orderBy("preference")
    uncapped_weight = F.sum(col("words") * col("preference")).over(uncapped_window)
    scale = try_divide(col("remainder") - capped_words, uncapped_weight)
    candidates = _join_on_source(preference_groups, sources).withColumn("scale", scale)
    return candidates.groupBy(*sources.columns).agg(
        coalesce(F.max("scale"), lit(0.0)).alias("scale")
    )


def _with_ranks(docs: DataFrame, seed: int) -> DataFrame:
    """Add the inclusion probability (`chance`), log odds ratio (`rank`) and rank bucket (`stretch`).

    A source with n documents has on the order of sqrt(n) buckets, each with fewer than sqrt(n) documents.
    """
    uniform = shiftrightunsigned(xxhash64(lit(seed), "key"), 11) / 2.0**53
    return (
        docs.withColumn("chance", least(col("scale") * col("preference"), lit(1.0)))
        .withColumn("rank", _log_odds(uniform) - _log_odds(col("chance")))
        .withColumn("stretch", floor(col("rank") * sqrt("source_docs")))
    )


def _with_preceding_word_count(ranked_docs: DataFrame) -> DataFrame:
    """Add `words_ahead`, the words ranked before each document in its source, without sorting a source in one task."""
    bucket_keys = ["source", "stretch"]
    bucket_totals = ranked_docs.groupBy(*bucket_keys).agg(F.sum("size").alias("words"))
    offsets = bucket_totals.select(
        *bucket_keys,
        _exclusive_running_sum("words", ["source"], ["stretch"]).alias("start")
    )
    offset_in_bucket = _exclusive_running_sum("size", bucket_keys, ["rank", "key"])
    return lookup_join(ranked_docs, offsets, bucket_keys, match_nulls=True).withColumn(
        "words_ahead", col("start") + offset_in_bucket
    )


def _exclusive_running_sum(
    column: str, partition_by: list[str], order_by: list
) -> Column:
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum(column).over(window) - col(column)


def _clamp(value: Column, low: float, high: float) -> Column:
    return least(greatest(value, lit(low)), lit(high))


def _log_odds(probability: Column) -> Column:
    clamped = _clamp(probability, _MARGIN, 1 - _MARGIN)
    return log(clamped / (1 - clamped))
