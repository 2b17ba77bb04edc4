"""Check mixing targets against a reference allocation, and sampling rates against inclusion probabilities."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, lit

from sirenway.llm import queries
from sirenway.llm.documents import read_table
from sirenway.llm.mixing import MixConfig, mix_sources, plan_mix
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, read_sample_rows, split_words


def reference_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = {
        source: (3, 1, 2)[i % 3] for i, source in enumerate(sources)
    }, {}
    while weights:
        size_per_weight = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped = {
            source: 2 * sizes[source]
            for source in weights
            if size_per_weight * weights[source] > 2 * sizes[source]
        }
        targets |= capped or {
            source: size_per_weight * weight for source, weight in weights.items()
        }
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in targets
        }
    return targets


def assert_matches_reference_mix(plan, rows):
    doc_sizes = {doc_id: len(split_words(text)) for doc_id, text, _, _ in rows}
    source_sizes = Counter()
    for doc_id, _, _, source in rows:
        source_sizes[source] += doc_sizes[doc_id]
    assert sorted(row[:2] for row in plan) == sorted(doc_sizes.items())
    for source, target in reference_targets(source_sizes).items():
        source_rows = [row for row in plan if row.source == source]
        assert all(
            (row.source_size, row.target)
            == (source_sizes[source], pytest.approx(target))
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        assert all(
            row.taken == row.copies * row.size and 0 <= row.copies <= 2
            for row in source_rows
        )
        assert (
            max(row.copies for row in source_rows)
            - min(row.copies for row in source_rows)
            <= 1
        )


def test_sample_mix_meets_targets_regardless_of_partitioning(spark, sample_dir):
    plan = queries.source_mix(spark, sample_dir).collect()
    rows = [
        (row["doc_id"], row["text"], None, row["source"])
        for row in read_sample_rows(sample_dir)
    ]
    assert_matches_reference_mix(plan, rows)
    repartitioned_plan = plan_mix(
        read_table(spark, sample_dir, "documents").repartition(5)
    ).collect()
    assert sorted(repartitioned_plan) == sorted(plan)


def test_edge_case_texts_and_sources(spark):
    sources = [None, "", "Z", "a", "é", "～", "😀"]
    rows = [
        (doc_id, "word " * (1 + doc_id % 9), None, sources[doc_id % 7])
        for doc_id in range(100, 400)
    ]
    rows += [
        (doc_id, text, None, "a")
        for doc_id, text in enumerate([*EDGE_CASE_TEXTS, "word " * 1500])
    ]
    rows += [(50, None, None, "wordless"), (51, "single", None, "tiny")]
    assert_matches_reference_mix(
        plan_mix(documents(spark, rows + rows[:9])).collect(), rows
    )


def test_weighted_sampling_rates_match_inclusion_probabilities(spark):
    docs = spark.range(20_000).selectExpr(
        "id AS doc_id", "'a b' AS text", "'web' AS source", "id % 4 AS grade"
    )
    config = MixConfig(
        {"web": 1}, volume=1.5, preference=lambda size: lit([1, 2, 4, 64])[col("grade")]
    )
    grade_stats = (
        plan_mix(docs, config)
        .groupBy(col("doc_id") % 4)
        .agg(avg("chance"), avg("copies") - 1)
    )
    _, probabilities, sampling_rates = np.array(sorted(grade_stats.collect())).T
    assert np.allclose(probabilities, [1 / 7, 2 / 7, 4 / 7, 1]) and np.allclose(
        sampling_rates, probabilities, atol=0.02
    )
    assert sampling_rates[-1] == 1 and sampling_rates.sum() == pytest.approx(2)


def test_mix_upsamples_full_rows_and_excludes_unweighted_sources(spark):
    long_text = "word " * 200_000
    rows = [
        (1, long_text, "en", "books"),
        (1, long_text, "en", "books"),
        (None, "no id", None, None),
        (3, "spam", None, "spam"),
    ]
    docs = documents(spark, rows)
    mixed = mix_sources(docs, MixConfig({"books": 1, None: 1}, volume=9, max_copies=3))
    assert mixed.dtypes == docs.dtypes and Counter(
        row[:4] for row in mixed.collect()
    ) == {rows[0]: 3, rows[2]: 3}


def test_empty_table_and_invalid_config(spark):
    assert plan_mix(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="not negative"):
        MixConfig(weights=(1, -1))
