"""Test BPE encoding and decoding against the `tokenizers` library."""

import hashlib
import json

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sirenway.llm import queries
from sirenway.llm.bpe import DEFAULT_VOCABULARY, decode, encode, load_vocabulary
from sirenway.llm.documents import vocabulary_path
from sirenway.llm.kernels.bpe import merge_symbols
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, read_sample_rows
from tests.support.plans import get_physical_plan

fragments = st.one_of(
    st.text(max_size=6),
    st.sampled_from([" ", "\n", "\xa0", "\x1d", "'s", "the", "<|endoftext|>"]),
)


@pytest.fixture(scope="module", params=[DEFAULT_VOCABULARY, "byte_bpe_50k.json"])
def coders(request):
    path = vocabulary_path(request.param)
    return load_vocabulary(path), Tokenizer.from_file(str(path))


def reference_round_trip(tokenizer, text):
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return ids, tokenizer.decode(ids, skip_special_tokens=False)


def test_merges_by_rank_then_left_to_right_and_skips_stale_entries():
    ranks = [{}, {2: 1, 1: 2, 23: 3}, {3: 0}, *[{}] * 200]
    merged_ids = [23, 12, 11, 123]
    assert merge_symbols([1, 2, 3], ranks, merged_ids) == [123]
    assert merge_symbols([1, 1, 1, 1, 1], ranks, merged_ids) == [11, 11, 1]
    assert merge_symbols([], ranks, merged_ids) == []


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(text=st.lists(fragments, max_size=12).map("".join))
def test_round_trip_matches_reference_for_arbitrary_text(coders, text):
    vocabulary, tokenizer = coders
    ids = vocabulary.encoder(pa.array([text]))
    assert (ids[0].as_py(), vocabulary.decoder(ids)[0].as_py()) == reference_round_trip(
        tokenizer, text
    )


def test_encoding_matches_reference_for_code_points_below_u2100(coders):
    vocabulary, tokenizer = coders
    characters = map(chr, range(0x2100))
    texts = [f"a{c}b {c}{c}. 1{c} E\u0301{c}\u0323 '{c}" for c in characters]
    assert vocabulary.encoder(pa.array(texts)).to_pylist() == [
        reference_round_trip(tokenizer, text)[0] for text in texts
    ]


def test_handles_edge_cases(spark, coders):
    vocabulary, tokenizer = coders
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text("long", 300) * 500, "ab" * 40_000]),
        (None, "no id"),
        (3, "x"),
    ]
    actual = decode(encode(documents(spark, rows), vocabulary), vocabulary).select(
        "doc_id", "ids", "decoded"
    )
    expected = [
        (doc_id, *reference_round_trip(tokenizer, text)) for doc_id, text in rows
    ]
    assert sorted(map(tuple, actual.collect()), key=str) == sorted(expected, key=str)
    assert decode(encode(documents(spark, []), vocabulary), vocabulary).collect() == []


def test_byte_level_bpe_round_trips_and_skips_unknown_ids():
    vocabulary = load_vocabulary(vocabulary_path("byte_bpe_50k.json"))
    texts = EDGE_CASE_TEXTS[1:]
    assert vocabulary.decoder(vocabulary.encoder(pa.array(texts))).to_pylist() == texts
    assert vocabulary.decoder(
        pa.array([None, [], [64, None, -7, 10**6, 65]])
    ).to_pylist() == ["", "", "ab"]


def test_sample_digests_match_reference_without_shuffle(spark, sample_dir):
    tokenizer = Tokenizer.from_file(str(vocabulary_path(DEFAULT_VOCABULARY)))
    expected = []
    for row in read_sample_rows(sample_dir):
        ids, decoded = reference_round_trip(tokenizer, row["text"])
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (" ".join(map(str, ids)), decoded)
        ]
        expected.append((row["doc_id"], len(ids), *digests))
    result = queries.bpe_digests(spark, sample_dir)
    assert "Exchange" not in get_physical_plan(result) and sorted(
        result.collect()
    ) == sorted(expected)


def test_rejects_unsupported_tokenizer_options(tmp_path):
    config = json.loads(vocabulary_path(DEFAULT_VOCABULARY).read_text(encoding="utf-8"))
    config["model"]["dropout"] = 0.1
    (tmp_path / "dropout.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="dropout"):
        load_vocabulary(tmp_path / "dropout.json")
