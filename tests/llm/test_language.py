"""Test hypervector encoding against its definition, and language predictions on held-out documents."""

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from sirenway.llm import queries
from sirenway.llm.kernels.hypervectors import (
    CODE_POINT_BITS,
    encode_texts,
    trigram_bits,
)
from sirenway.llm.language import (
    fit_language_profiles,
    identify_languages,
    filter_known_languages,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, read_sample_rows

# Synthetic test sentences.
ENGLISH = "the weather was bad that night and the crew thought that they would not reach the house in time"
GERMAN = "das Wetter war in dieser Nacht schlecht und die Mannschaft dachte sie würde das Haus nicht erreichen"
RUSSIAN = "погода в ту ночь была плохой и бригада думала что не успеет доехать до дома вовремя"


@pytest.fixture(scope="module")
def profiles(spark):
    valid_rows = [(1, ENGLISH, "en"), (2, GERMAN, "de"), (3, GERMAN, "de-AT")]
    invalid_rows = [(4, RUSSIAN, None), (5, "42", "zz"), (6, None, "zz")]
    return fit_language_profiles(documents(spark, valid_rows + invalid_rows))


def vector(trigram):
    letters = reversed(trigram.replace("_", "\0"))
    packed = sum(
        ord(letter) << (CODE_POINT_BITS * position)
        for position, letter in enumerate(letters)
    )
    return 1 - 2 * trigram_bits(np.array([packed]), 2048)[0].astype(int)


def test_encodes_text_as_sum_of_order_sensitive_trigram_vectors():
    actual = encode_texts(pa.array(["Abc, ab1É", None, "ab ab"]), 2048)
    assert np.array_equal(
        actual[0], sum(map(vector, ["_ab", "abc", "bc_", "_ab", "ab_", "_é_"]))
    )
    assert not actual[1].any() and np.array_equal(
        actual[2], 2 * (vector("_ab") + vector("ab_"))
    )
    assert all(
        abs(vector("abc") @ vector(other)) < 0.1 * 2048
        for other in ("acb", "cba", "abd", "aac")
    )


def test_classifies_held_out_documents_without_label_leakage(
    spark, sample_dir, tmp_path
):
    rows = read_sample_rows(sample_dir)
    predictions = sorted(queries.document_languages(spark, sample_dir).collect())
    labels = {row["doc_id"]: row["lang"] for row in rows}
    held_out_ids = {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    assert [row[:2] for row in predictions] == [
        (doc_id, doc_id in held_out_ids) for doc_id in sorted(labels)
    ]
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        > 0.97
    )
    assert all(0 <= row.score <= 1 for row in predictions)

    relabelled = [
        row | {"lang": "xx"} if row["doc_id"] in held_out_ids else row
        for row in reversed(rows)
    ]
    pq.write_table(pa.Table.from_pylist(relabelled), tmp_path / "documents.parquet")
    assert (
        sorted(queries.document_languages(spark, str(tmp_path)).collect())
        == predictions
    )


def test_handles_edge_cases_and_ties(spark, profiles):
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, "12 + 3 = ½ 😀", "die Nacht war schlecht " * 50_000]
        ),
        *[(None, "that night")] * 2,
    ]
    predictions = identify_languages(documents(spark, rows), profiles).collect()
    assert profiles.languages == ["de", "de-AT", "en"] and len(predictions) == len(rows)
    for row, (doc_id, text) in zip(predictions, rows):
        assert row.doc_id == doc_id and 0 <= row.score <= 1
        assert (row[1:] == ("und", 0)) == (not any(map(str.isalpha, text or "")))
    assert [row.lang_pred for row in predictions[-3:]] == ["de", "en", "en"]


def test_filter_keeps_known_languages_and_preserves_columns(spark, profiles):
    rows = [
        (1, "they thought that the house was not that bad"),
        (2, RUSSIAN, "en"),
        (3, None),
        (4, "Oh."),
        (5, "7"),
    ]
    docs = documents(spark, rows)
    assert (
        filter_known_languages(docs, profiles).collect()
        == docs.filter("doc_id IN (1, 4)").collect()
    )


def test_filter_on_unlabelled_corpus_drops_only_texts_without_letters(spark, caplog):
    docs = documents(
        spark,
        [(1, ENGLISH, None), (2, RUSSIAN, None), (3, None, None), (4, "12 + 3", None)],
    )
    assert (
        filter_known_languages(docs, fit_language_profiles(docs)).collect()
        == docs.filter("doc_id < 3").collect()
    )
    assert "No language was learned" in caplog.text


def test_handles_empty_input(spark, profiles):
    assert identify_languages(documents(spark, []), profiles).collect() == []
    empty_profiles = fit_language_profiles(documents(spark, []))
    assert identify_languages(
        documents(spark, [(1, ENGLISH)]), empty_profiles
    ).collect() == [(1, "und", 0)]
