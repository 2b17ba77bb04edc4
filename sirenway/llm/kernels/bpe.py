"""Byte-pair encoding (BPE): per-word merging, text encoding and token decoding."""

import re
import unicodedata
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, lru_cache
from heapq import heapify, heappop, heappush
from itertools import pairwise
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers.normalizers import Normalizer
from tokenizers.pre_tokenizers import PreTokenizer

from sirenway.llm.kernels.arrays import list_array, list_items

WORD_CACHE_SIZE = 300_000
MAX_CACHED_WORD_LENGTH = 64

# Byte-level vocabularies map printable bytes to themselves and the rest, in order, to code points starting at 256.
_PRINTABLE = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
_UNPRINTABLE = [byte for byte in range(256) if byte not in _PRINTABLE]
BYTE_ALPHABET = "".join(
    chr(byte if byte in _PRINTABLE else 256 + _UNPRINTABLE.index(byte))
    for byte in range(256)
)

# Matches anything outside the ranges that are stable across Unicode versions: Latin, Greek, Cyrillic, general
# punctuation and currency symbols.
_UNICODE_VERSION_SENSITIVE = re.compile(r"[^\x00-\u052f\u1e00-\u206f\u20a0-\u20bf]")

# Sentinel for removed nodes and word boundaries. Used as an index, it selects the last rank table, which is empty.
NO_SYMBOL = -1


def merge_symbols(
    symbols: list[int], ranks: Sequence[Mapping[int, int]], merged_ids: Sequence[int]
) -> list[int]:
    """Apply BPE merges in O(n log n), replacing adjacent symbol pairs with `merged_ids[rank]`.

    The pair with the lowest `ranks[left][right]` is merged first, with ties broken left to right. Symbols are
    stored in a doubly linked list with a sentinel at each end. Heap entries invalidated by a merge are deleted
    lazily: they stay in the heap and are skipped when popped.
    """
    symbols = [NO_SYMBOL, *symbols, NO_SYMBOL]
    prev_nodes = list(range(-1, len(symbols) - 1))
    next_nodes = list(range(1, len(symbols) + 1))
    heap = [
        (ranks[a][b], node)
        for node, (a, b) in enumerate(pairwise(symbols))
        if b in ranks[a]
    ]
    heapify(heap)
    while heap:
        rank, node = heappop(heap)
        right_node = next_nodes[node]
        if ranks[symbols[node]].get(symbols[right_node]) != rank:
            continue
        symbol, prev_node, next_node = (
            merged_ids[rank],
            prev_nodes[node],
            next_nodes[right_node],
        )
        symbols[node], symbols[right_node] = symbol, NO_SYMBOL
        next_nodes[node], prev_nodes[next_node] = next_node, node
        if (rank := ranks[symbols[prev_node]].get(symbol)) is not None:
            heappush(heap, (rank, prev_node))
        if (rank := ranks[symbol].get(symbols[next_node])) is not None:
            heappush(heap, (rank, node))
    return [symbol for symbol in symbols if symbol != NO_SYMBOL]


@dataclass(frozen=True)
class WordSplitter:
    """Normalize and pre-tokenize a text into words, each of which is BPE-encoded independently.

    Outside the stable Unicode ranges, Python's Unicode tables may differ from those of the tokenizers library.
    Such texts fall back to the library's own `normalizer` and `splitter`, which are several times slower.
    """

    pattern: str
    composes: bool
    lowers: bool
    normalizer: Normalizer | None
    splitter: PreTokenizer

    def __call__(self, text: str) -> list[str]:
        if _UNICODE_VERSION_SENSITIVE.search(text):
            text = self.normalizer.normalize_str(text) if self.normalizer else text
            return [
                text[start:stop]
                for _, (start, stop) in self.splitter.pre_tokenize_str(text)
            ]
        if self.composes:
            text = unicodedata.normalize("NFC", text)
        if self.lowers:
            # Match the tokenizers library, which lowercases per character and so ignores the final-sigma rule.
            text = text.replace("Σ", "σ").lower()
        return regex.findall(self.pattern, text, concurrent=False)


class Encoder:
    """Encode texts as token IDs, using an LRU cache of each word's IDs packed as bytes."""

    def __init__(
        self, model: dict, special_tokens: dict[str, int], splitter: WordSplitter
    ):
        vocab = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        self._inner_symbols = [vocab[char] for char in BYTE_ALPHABET]
        self._last_symbols = [vocab[char + suffix] for char in BYTE_ALPHABET]
        self._ranks = [{} for _ in range(max(vocab.values()) + 2)]
        self._merged = []
        for rank, merge in enumerate(model["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            self._ranks[vocab[left]][vocab[right]] = rank
            self._merged.append(vocab[left + right])
        self._special = special_tokens
        self._split = splitter
        special_pattern = "|".join(
            map(re.escape, sorted(special_tokens, key=len, reverse=True))
        )
        self._around_special = re.compile(f"({special_pattern or '(?!)'})")

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        packed = [b"".join(self._encode_text(text or "")) for text in texts.to_pylist()]
        return list_array(
            np.array([len(ids) // 4 for ids in packed]),
            np.frombuffer(b"".join(packed), "<i4"),
        )

    def __getstate__(self) -> dict:
        return {
            name: value for name, value in vars(self).items() if name != "_remembered"
        }

    def _encode_text(self, text: str) -> Iterator[bytes]:
        encode_cached = self._remembered
        encode = self._encode_word
        for part in self._around_special.split(text):
            if part in self._special:
                yield pack("<i", self._special[part])
            else:
                words = self._split(part)
                yield b"".join(
                    [
                        (
                            encode_cached(w)
                            if len(w) <= MAX_CACHED_WORD_LENGTH
                            else encode(w)
                        )
                        for w in words
                    ]
                )

    @cached_property
    def _remembered(self) -> Callable[[str], bytes]:
        return lru_cache(WORD_CACHE_SIZE)(self._encode_word)

    def _encode_word(self, word: str) -> bytes:
        data = word.encode()
        symbols = [
            *map(self._inner_symbols.__getitem__, data[:-1]),
            self._last_symbols[data[-1]],
        ]
        ids = merge_symbols(symbols, self._ranks, self._merged)
        return pack(f"<{len(ids)}i", *ids)


class Decoder:
    """Decode token IDs to texts by joining each token's bytes. Out-of-vocabulary IDs are skipped."""

    def __init__(self, tokens: Mapping[int, bytes], separator: bytes):
        self._spellings = pa.array(
            [tokens.get(token_id) for token_id in range(max(tokens) + 1)], pa.binary()
        )
        self._known = np.append(
            self._spellings.is_valid().to_numpy(zero_copy_only=False), False
        )
        self._separator = separator

    def __call__(self, id_lists: pa.ListArray) -> pa.Array:
        sizes, ids = list_items(id_lists)
        ids = np.clip(ids.fill_null(-1).to_numpy(), -1, len(self._spellings))
        in_vocab = self._known[ids]
        sizes = np.diff(
            np.searchsorted(np.flatnonzero(in_vocab), np.cumsum(sizes)), prepend=0
        )
        joined = pc.binary_join(
            list_array(sizes, self._spellings.take(ids[in_vocab])), self._separator
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )
