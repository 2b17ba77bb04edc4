"""Byte-pair encoding and decoding using a byte-level vocabulary file from the `tokenizers` library.

Merges are applied from a priority queue over a linked list of symbols, and decoding concatenates vocabulary
strings (`kernels.bpe`). Rows are independent, so nothing is shuffled, and the only broadcast is the vocabulary.
"""

import json
from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import size
from tokenizers import Tokenizer

from sirenway.llm.documents import text_or_empty, vocabulary_path
from sirenway.llm.kernels.arrays import struct_array
from sirenway.llm.kernels.bpe import BYTE_ALPHABET, Decoder, Encoder, WordSplitter
from sirenway.llm.kernels.token_trees import PRE_TOKEN_PATTERN
from sirenway.llm.tasks import map_column, share

DEFAULT_VOCABULARY = "word_bpe_49k.json"

_MODEL_OPTIONS = ("dropout", "continuing_subword_prefix", "ignore_merges")
_ADDED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")

# Supported normalizers, in the order a tokenizer file must list them.
_NFC_NORMALIZER = {"type": "NFC"}
_WHITESPACE_NORMALIZER = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}
_LOWERCASE_NORMALIZER = {"type": "Lowercase"}


@dataclass(frozen=True)
class Vocabulary:
    encoder: Encoder
    decoder: Decoder


def load_vocabulary(tokenizer_file: str | Path | None = None) -> Vocabulary:
    """Load a BPE vocabulary, raising ValueError if the file uses unsupported options."""
    tokenizer_json = Path(
        tokenizer_file or vocabulary_path(DEFAULT_VOCABULARY)
    ).read_text(encoding="utf-8")
    config = json.loads(tokenizer_json)
    if unsupported := _find_unsupported_options(config):
        raise ValueError(f"Unsupported in a BPE vocabulary: {', '.join(unsupported)}")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    normalizers = _steps(config["normalizer"], "normalizers")
    splitter = WordSplitter(
        _get_pre_tokenizer_pattern(config),
        _NFC_NORMALIZER in normalizers,
        _LOWERCASE_NORMALIZER in normalizers,
        tokenizer.normalizer,
        tokenizer.pre_tokenizer,
    )
    model = config["model"]
    special_tokens = {token["content"]: token["id"] for token in config["added_tokens"]}
    return Vocabulary(
        Encoder(model, special_tokens, splitter),
        _build_decoder(model["vocab"], special_tokens, bool(config["decoder"])),
    )


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each text in full, returning `doc_id`, `ids` and `n_tokens` for every row.

    Duplicate rows and null ids are preserved. A null text has no tokens. Special tokens are never inserted, but
    any that appear literally in a text are mapped to their ids.
    """
    encoder = share(docs.sparkSession, vocabulary.encoder)
    ids = map_column(text_or_empty(), lambda texts: encoder.value(texts), "array<int>")
    return docs.select("doc_id", ids.alias("ids")).withColumn(
        "n_tokens", size("ids").cast("long")
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode `ids` into a `decoded` column, replacing any existing column of that name.

    A vocabulary with a byte-level decoder restores the encoded text; one without a decoder joins the token
    strings with spaces. Null and unknown ids are skipped, and a null list is treated as empty.
    """
    decoder = share(df.sparkSession, vocabulary.decoder)
    return df.withColumn(
        "decoded", map_column("ids", lambda ids: decoder.value(ids), "string")
    )


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return the result of `encode` followed by `decode`, using one Python worker per task instead of two."""
    codec = share(docs.sparkSession, (vocabulary.encoder, vocabulary.decoder))

    def encode_and_decode(texts: pa.Array) -> pa.StructArray:
        encoder, decoder = codec.value
        ids = encoder(texts)
        return struct_array(
            ids=ids, n_tokens=ids.value_lengths().cast(pa.int64()), decoded=decoder(ids)
        )

    result = map_column(
        text_or_empty(),
        encode_and_decode,
        "struct<ids: array<int>, n_tokens: long, decoded: string>",
    )
    return docs.select("doc_id", result.alias("coded")).select("doc_id", "coded.*")


def _steps(component: dict | None, sequence_key: str) -> list[dict]:
    return component.get(sequence_key, [component]) if component else []


def _get_pre_tokenizer_pattern(config: dict) -> str | None:
    """Return the regex the pre-tokenizer uses to match words, or None if the pre-tokenizer is unsupported."""
    match _steps(config["pre_tokenizer"], "pretokenizers"):
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return PRE_TOKEN_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]:
            return pattern
    return None


def _find_unsupported_options(config: dict) -> list[str]:
    model = config["model"]
    decoder = config["decoder"]
    pattern = _get_pre_tokenizer_pattern(config)
    normalizers = _steps(config["normalizer"], "normalizers")
    checks = {
        "its model": model["type"] != "BPE",
        "its normalizer": normalizers
        != [
            step
            for step in (_NFC_NORMALIZER, _WHITESPACE_NORMALIZER, _LOWERCASE_NORMALIZER)
            if step in normalizers
        ],
        "its pre-tokenizer": not pattern or regex.compile(pattern).groups,
        "squeezing white space that is kept": _WHITESPACE_NORMALIZER in normalizers
        and pattern
        and regex.search(pattern, " \n"),
        "its decoder": decoder and decoder["type"] != "ByteLevel",
        **{option: model.get(option) for option in _MODEL_OPTIONS},
        **{
            option: any(token[option] for token in config["added_tokens"])
            for option in _ADDED_TOKEN_OPTIONS
        },
    }
    return [option for option, is_unsupported in checks.items() if is_unsupported]


def _build_decoder(
    vocab: dict[str, int], special_tokens: dict[str, int], byte_level: bool
) -> Decoder:
    def token_to_bytes(token: str) -> bytes:
        return (
            bytes(map(BYTE_ALPHABET.index, token))
            if byte_level and token not in special_tokens
            else token.encode()
        )

    return Decoder(
        {
            token_id: token_to_bytes(token)
            for token, token_id in (vocab | special_tokens).items()
        },
        b"" if byte_level else b" ",
    )
