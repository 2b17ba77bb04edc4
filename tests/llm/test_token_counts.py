"""Check segment tree token counts against full-text tokenization."""

import base64

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from sirenway.llm.documents import read_table, vocabulary_path
from sirenway.llm.kernels.token_trees import PRE_TOKEN_PATTERN
from sirenway.llm.token_counts import (
    DEFAULT_RANKS,
    apply_edits,
    build_token_trees,
    load_counter,
)
from sirenway.storage.scratch import materialize
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, read_sample_rows

EDITS_SCHEMA = "doc_id long, start long, stop long, replacement string"

FRAGMENTS = [*" \n\xa0\x1c'sé語。7.😀", "  ", "ll", "re", "word"]

texts = st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join)
edit_batches = st.lists(
    st.tuples(st.integers(-2, 70), st.integers(-2, 12), texts), max_size=4
)


@pytest.fixture(scope="module")
def count():
    lines = map(bytes.split, vocabulary_path(DEFAULT_RANKS).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encoding = tiktoken.Encoding(
        "whole", pat_str=PRE_TOKEN_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: len(encoding.encode_ordinary(text or ""))


@pytest.fixture(scope="module")
def counter():
    return load_counter()


@pytest.fixture(scope="module", params=[1, 6])
def fine_counter(request):
    return load_counter(leaf_chars=request.param)


def reference_apply_edits(text, edits):
    result, cursor = "", 0
    for start, stop, replacement in edits:
        start = min(max(start, cursor), len(text))
        result = result + text[cursor:start] + replacement
        cursor = min(max(stop, start), len(text))
    return result + text[cursor:]


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(text=texts, batches=st.lists(edit_batches, min_size=1, max_size=3))
def test_tree_invariants_hold_after_arbitrary_edits(fine_counter, count, text, batches):
    tree = fine_counter.build(pa.array([text]))[0].as_py()
    for batch in batches:
        edits = sorted(
            (start, start + length, replacement) for start, length, replacement in batch
        )
        edit_records = [
            dict(zip(("start", "stop", "replacement"), edit)) for edit in edits
        ]
        result = fine_counter.edit(
            pa.array([{"text": text, "tree": tree, "edits": edit_records}])
        )[0].as_py()
        text = reference_apply_edits(text, edits)
        tree = result["tree"]
        assert (result["text"], tree["char_sums"][1], tree["token_sums"][1]) == (
            text,
            len(text),
            count(text),
        )
        for sums in tree.values():
            assert all(
                sums[node] == sums[2 * node] + sums[2 * node + 1]
                for node in range(1, len(sums) // 2)
            )


def test_sample_token_counts_match_full_text_tokenization(
    spark, sample_dir, counter, count
):
    actual = build_token_trees(
        read_table(spark, sample_dir, "documents"), counter
    ).select("doc_id", "n_tokens")
    assert dict(actual.collect()) == {
        row["doc_id"]: count(row["text"]) for row in read_sample_rows(sample_dir)
    }


def test_edits_to_long_stored_text_retokenize_only_nearby_characters(
    spark, counter, count
):
    text = generate_text("long", 150_000)
    trees = materialize(build_token_trees(documents(spark, [(1, text)]), counter))
    for edits in ([(5, 9, "'ll "), (700_000, 700_003, "\n\n")], [(1000, 900_000, "")]):
        batch = spark.createDataFrame([(1, *edit) for edit in edits], EDITS_SCHEMA)
        trees = materialize(apply_edits(trees, batch, counter))
        previous_text = text
        text = reference_apply_edits(text, edits)
        row = trees.first()
        assert row.text == text and (row.n_tokens_before, row.n_tokens) == (
            count(previous_text),
            count(text),
        )
        assert 0 < row.chars_encoded < 600


def test_counts_tokens_in_long_whitespace_runs(counter, count):
    newline_text = "a" + "\n" * 150_001 + "it's"
    trees = counter.build(pa.array([newline_text, " " * 1_200_000])).to_pylist()
    assert [tree["token_sums"][1] for tree in trees] == [
        count(newline_text),
        1200 * count(" " * 1000),
    ]


def test_edge_case_rows_and_edits(spark, counter, count):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (50, "twice over"),
        (50, "twice over"),
        (51, "untouched"),
    ]
    edits = [(doc_id, 1, 3, " new") for doc_id in range(len(EDGE_CASE_TEXTS))] * 2 + [
        (50, 0, 6, None),
        (50, 2, 7, "c"),
    ]
    ignored_edits = [
        (None, 0, 1, "x"),
        (51, None, 1, "x"),
        (51, 0, None, "x"),
        (99, 0, 1, "x"),
    ]
    trees = build_token_trees(documents(spark, rows), counter)
    actual = apply_edits(
        trees, spark.createDataFrame(edits + ignored_edits, EDITS_SCHEMA), counter
    ).collect()

    expected = [
        (doc_id, reference_apply_edits(text or "", [(1, 3, " new")]), 1)
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    expected += [
        (None, "no id", 0),
        (50, "cver", 2),
        (50, "cver", 2),
        (51, "untouched", 0),
    ]
    assert sorted(
        [(row.doc_id, row.text, row.n_edits) for row in actual], key=str
    ) == sorted(expected, key=str)
    assert all(
        row.n_tokens == count(row.text) and bool(row.chars_encoded) == bool(row.n_edits)
        for row in actual
    )


def test_empty_tables(spark, counter):
    trees = build_token_trees(documents(spark, []), counter)
    assert (
        apply_edits(trees, spark.createDataFrame([], EDITS_SCHEMA), counter).collect()
        == []
    )
