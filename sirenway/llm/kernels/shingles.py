"""64-bit hashing of words and shingles. Words are split on ASCII whitespace and lowercased before hashing."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sirenway.llm.kernels.arrays import (
    GOLDEN_GAMMA,
    expand_list_indices,
    hash_uint64,
    sizes_to_offsets,
    utf8_bytes,
)


class Words:
    """Word offsets for a batch of texts. They index into `data`, which holds each text's bytes followed by a space."""

    def __init__(self, texts: pa.Array):
        padded = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", " "
        )
        self.data, self.text_offsets = utf8_bytes(padded)
        in_word = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        self.starts = boundaries[::2]
        self.stops = boundaries[1::2]
        self.first = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.first)


class HashedWords(Words):
    """Words with polynomial rolling-hash prefix sums, so any run of words can be hashed in constant time."""

    def __init__(self, texts: pa.Array):
        super().__init__(pc.utf8_lower(texts))
        num_words = len(self.starts)
        self._sums = np.zeros(num_words + 1, np.uint64)
        np.cumsum(
            self._word_hashes() * np.cumprod(np.full(num_words, GOLDEN_GAMMA)),
            out=self._sums[1:],
        )
        self._inverse_powers = np.cumprod(
            np.full(num_words + 1, pow(int(GOLDEN_GAMMA), -1, 1 << 64), np.uint64)
        )

    def run_hashes(
        self, first_word: np.ndarray, length: np.ndarray | int
    ) -> np.ndarray:
        """Hash the runs of `length` words starting at `first_word`, which indexes words across the whole batch."""
        return hash_uint64(
            (self._sums[first_word + length] - self._sums[first_word])
            * self._inverse_powers[first_word]
        )

    def _word_hashes(self) -> np.ndarray:
        """Hash each word in 8-byte chunks, shifting out any bytes past the end of the word."""
        uint64_view = np.ndarray(
            len(self.data), "<u8", np.pad(self.data, (0, 8)), strides=1
        )
        chunk_counts = (self.stops - self.starts + 7) >> 3
        word_idx, chunk_idx = expand_list_indices(chunk_counts)
        position = self.starts[word_idx] + 8 * chunk_idx
        remaining_bytes = self.stops[word_idx] - position
        values = uint64_view[position] << (8 * np.maximum(8 - remaining_bytes, 0)).view(
            np.uint64
        )
        return np.add.reduceat(
            hash_uint64(values, remaining_bytes), sizes_to_offsets(chunk_counts)[:-1]
        )


def shingle_multisets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's distinct shingle count, the shingle hashes, and their frequencies within that text.

    A text with fewer than `shingle_words` words, including an empty text, has a single shingle of all its words.
    """
    words = HashedWords(texts)
    counts = np.maximum(words.counts - shingle_words + 1, 1)
    text_idx, position = expand_list_indices(counts)
    hashes = words.run_hashes(
        words.first[text_idx] + position,
        np.minimum(words.counts, shingle_words)[text_idx],
    )
    for start, stop in pairwise(sizes_to_offsets(counts).tolist()):
        hashes[start:stop].sort()
    distinct_idx = np.flatnonzero((position == 0) | (hashes != np.roll(hashes, 1)))
    return (
        np.bincount(text_idx[distinct_idx]),
        hashes[distinct_idx],
        np.diff(distinct_idx, append=len(hashes)),
    )


def shingle_sets(
    texts: pa.Array, shingle_words: int, weighted: bool
) -> list[np.ndarray]:
    """Return the set of shingle hashes for each text.

    If `weighted`, each occurrence of a shingle gets its own hash, so plain Jaccard on the sets equals weighted Jaccard.
    """
    sizes, hashes, weights = shingle_multisets(texts, shingle_words)
    offsets = sizes_to_offsets(sizes)
    if weighted:
        shingle_idx, occurrence_idx = expand_list_indices(weights)
        hashes, offsets = (
            hash_uint64(hashes[shingle_idx], occurrence_idx),
            sizes_to_offsets(weights)[offsets],
        )
    return [hashes[start:stop] for start, stop in pairwise(offsets.tolist())]
