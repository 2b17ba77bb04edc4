"""Batched segmentation lattices, representing every way to split words into vocabulary pieces."""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from sirenway.llm.kernels.arrays import (
    expand_list_indices,
    list_array,
    list_items,
    pieces,
    utf8_bytes,
)

WORDS_PER_LATTICE = 4096

# Words never contain whitespace, so this token cannot collide with one.
WORD_END = "\n"


def split_tokens(texts: pa.Array) -> pa.ListArray:
    """Split each text into ASCII-lowercased words, followed by a single `WORD_END` token."""
    # Appending a space and trimming leading whitespace gives exactly one empty token per text, at the end.
    padded = pc.ascii_ltrim_whitespace(
        pc.binary_join_element_wise(pc.ascii_lower(texts.cast(pa.string())), "", " ")
    )
    sizes, tokens = list_items(pc.ascii_split_whitespace(padded))
    return list_array(sizes, pc.if_else(pc.equal(tokens, ""), WORD_END, tokens))


class PieceTrie:
    """A trie over the UTF-8 bytes of pieces. A space marks a word start and may only be a piece's first byte."""

    def __init__(self, vocabulary: Sequence[bytes]):
        children, terminal_nodes = {}, []
        for piece in vocabulary:
            node = 0
            for byte in piece:
                node = children.setdefault(node << 8 | byte, len(children) + 1)
            terminal_nodes.append(node)
        self._steps = pd.Index(list(children))
        self._piece_at = np.full(len(children) + 1, -1)
        self._piece_at[terminal_nodes] = np.arange(len(vocabulary))

    def matches(self, data: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the start offset, length and piece ID of every vocabulary match in `data`."""
        start = np.arange(len(data))
        node = np.zeros(len(data), np.int64)
        results = []
        data = np.append(data, np.uint8(ord(" ")))
        while len(start):
            node = self._steps.get_indexer(node << 8 | data[start + len(results)]) + 1
            start, node = start[node > 0], node[node > 0]
            piece_ids = self._piece_at[node]
            match_idx = np.flatnonzero(piece_ids >= 0)
            results.append(
                (
                    start[match_idx],
                    np.full(len(match_idx), len(results) + 1),
                    piece_ids[match_idx],
                )
            )
        return tuple(map(np.concatenate, zip(*results)))


class Lattice:
    """A segmentation lattice with a state at every byte boundary of each word and an edge per matching piece."""

    def __init__(self, trie: PieceTrie, words: pa.Array):
        data, offsets = utf8_bytes(
            pc.binary_join_element_wise("", words.cast(pa.string()), " ")
        )
        word_idx, depth = expand_list_indices(np.diff(offsets))
        start, self._length, self._piece = trie.matches(data)
        self._word = word_idx[start]
        self._depth = depth[start]
        self._source = start + self._word
        self._target = self._source + self._length
        self._first = offsets[:-1] + np.arange(len(words))
        self._last = offsets[1:] + np.arange(len(words))

    def log_marginals(self, log_weights: np.ndarray) -> np.ndarray:
        """Return the log of each word's total weight over all its segmentations."""
        return self._sweep(
            self._first, self._source, self._target, self._depth, log_weights
        )[self._last]

    def expected_uses(
        self, log_weights: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Compute expected piece counts by forward-backward, weighting segmentations by posterior probability."""
        forward = self._sweep(
            self._first, self._source, self._target, self._depth, log_weights
        )
        backward = self._sweep(
            self._last,
            self._target,
            self._source,
            -self._depth - self._length,
            log_weights,
        )
        edge_log_marginals = (
            forward[self._source] + log_weights[self._piece] + backward[self._target]
        )
        posteriors = np.exp(edge_log_marginals - forward[self._last][self._word])
        return np.bincount(
            self._piece, posteriors * word_counts[self._word], len(log_weights)
        )

    def _sweep(
        self,
        origins: np.ndarray,
        source: np.ndarray,
        target: np.ndarray,
        level: np.ndarray,
        log_weights: np.ndarray,
    ) -> np.ndarray:
        """Return the log of the total weight of all paths from an origin to each state.

        Edges are processed in `level` order. Edges at the same level must not share a target.
        """
        scores = np.full(self._last[-1] + 1, -np.inf)
        scores[origins] = 0.0
        order = np.argsort(level, kind="stable")
        for edges in np.split(order, np.flatnonzero(np.diff(level[order])) + 1):
            states = target[edges]
            scores[states] = np.logaddexp(
                scores[states], scores[source[edges]] + log_weights[self._piece[edges]]
            )
        return scores


def count_piece_uses(
    batches: Iterator[pa.RecordBatch], trie: PieceTrie, log_weights: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield the expected count (`uses`) of each `piece` in a partition, weighting each word by its `count`."""
    expected_counts = np.zeros(len(log_weights))
    for batch in pieces(batches, WORDS_PER_LATTICE):
        expected_counts += Lattice(trie, batch["word"]).expected_uses(
            log_weights, batch["count"].to_numpy()
        )
    piece_ids = np.flatnonzero(expected_counts)
    yield pa.record_batch({"piece": piece_ids, "uses": expected_counts[piece_ids]})
