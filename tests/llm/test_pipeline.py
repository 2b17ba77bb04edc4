"""End-to-end tests of the corpus pipeline, with each stage reading the previous stage's output."""

from collections import Counter

import corpus_pipeline
from sirenway.storage.scratch import materialize
from tests.llm.corpus import documents, edited, generate_text


def test_every_stage_takes_effect_and_keeps_clean_documents(spark, tmp_path):
    clean = [
        (doc_id, generate_text(doc_id, 200), "en", ("a", "b", None)[doc_id % 3])
        for doc_id in range(30)
    ]
    clean += [
        (30, generate_text(30, 2000), None, "a"),
        (None, generate_text(31, 200), "en", "b"),
    ]
    unknown_language = [
        (40, None, "en", "a"),
        (41, "", None, None),
        (42, "123 456", "en", "a"),
    ]
    unknown_language += [(43, "этот текст написан на совсем ином языке", None, "a")]
    duplicates = [clean[0], (50, clean[1][1].replace(" ", "\t "), "en", "b")]
    near_duplicates = [
        (60, edited(clean[2][1], 60, 2), "en", "a"),
        (61, edited(clean[2][1], 61, 1), "en", "b"),
    ]
    documents(
        spark, clean + unknown_language + duplicates + near_duplicates
    ).write.parquet(f"{tmp_path}/documents.parquet")

    original = docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, str(tmp_path)))
        assert docs.dtypes == original.dtypes
        stage_outputs[name] = Counter(row[:4] for row in docs.collect())
    assert stage_outputs["language_id"] == Counter(clean + duplicates + near_duplicates)
    assert stage_outputs["exact_dedup"] == Counter(clean + near_duplicates)
    assert stage_outputs["near_dedup"] == Counter(clean)
    assert set(stage_outputs["mixing"]) <= set(clean) and set(
        stage_outputs["mixing"].values()
    ) == {1, 2}

    result = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert Counter(row.doc_id for row in result) == Counter(
        row[0] for row in stage_outputs["mixing"].elements()
    )
    texts = {doc_id: text for doc_id, text, *_ in clean}
    for row in result:
        assert row.n_tokens == len(row.ids)
        assert (
            row.decoded.replace(" ", "").replace("</w>", " ").strip()
            == texts[row.doc_id]
        )


def test_empty_table(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert (
        result.columns == ["doc_id", "ids", "n_tokens", "decoded"]
        and result.collect() == []
    )
