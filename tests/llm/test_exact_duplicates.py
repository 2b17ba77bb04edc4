"""Test block-based exact deduplication against full-text comparison."""

import hashlib
import re
from itertools import product

import pytest

from sirenway.llm import queries
from sirenway.llm.exact_duplicates import drop_exact_duplicates, find_exact_duplicates
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_query_matches_sql,
    documents,
    generate_text,
)

LONG_TEXT = generate_text("long", 100_000)
ALL_SHORT_TEXTS = [
    "".join(letters)
    for length in range(6)
    for letters in product("aé \n", repeat=length)
]


def test_sample_groups_match_reference_sql(spark, sample_dir):
    assert_query_matches_sql(
        spark, queries.exact_duplicate_groups, sample_dir, "documents"
    )


@pytest.mark.parametrize(
    ("texts", "block_bytes"),
    [
        (ALL_SHORT_TEXTS, 1),
        (
            [
                *EDGE_CASE_TEXTS,
                *EDGE_CASE_TEXTS,
                LONG_TEXT,
                LONG_TEXT.replace(" ", "\r\n"),
                LONG_TEXT[:-1] + "!",
            ],
            100_000,
        ),
    ],
    ids=["short", "odd"],
)
def test_groups_documents_by_normalized_text(spark, texts, block_bytes):
    normalized = [re.sub(r"[\x20\x09-\x0D]+", " ", text or "") for text in texts]
    actual = find_exact_duplicates(documents(spark, enumerate(texts)), block_bytes)
    assert sorted(actual.collect()) == [
        (
            doc_id,
            normalized.index(text),
            normalized.count(text),
            normalized.index(text) == doc_id,
            sha256(text),
        )
        for doc_id, text in enumerate(normalized)
    ]


def test_keeps_one_row_per_text_with_null_and_duplicate_ids(spark):
    rows = [
        (None, "a b"),
        (5, "a  b"),
        (5, "a  b"),
        (6, "a b"),
        (7, "c", "fr"),
        (7, "c", "de"),
        (7, "d"),
        (None, "e"),
    ]
    docs = documents(spark, rows + [(None, "e")] * 500)
    deduplicated = drop_exact_duplicates(docs)
    expected = [(5, "a  b", None), (7, "c", "de"), (7, "d", None), (None, "e", None)]
    assert (
        deduplicated.dtypes == docs.dtypes
        and sorted((row[:3] for row in deduplicated.collect()), key=str) == expected
    )


def test_handles_empty_input(spark):
    assert find_exact_duplicates(documents(spark, [])).collect() == []


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()
