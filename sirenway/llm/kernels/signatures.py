"""Batched MinHash signatures and LSH band keys.

Sets are passed as non-zero `sizes` plus flat arrays of hashed `elements` and positive `weights`.
"""

import math
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa

from sirenway.llm.kernels.arrays import (
    expand_list_indices,
    list_array,
    hash_uint64,
    sizes_to_offsets,
    hash_to_uniform,
)
from sirenway.llm.kernels.shingles import shingle_multisets

# Poisson(1) CDF: the probability that a unit-area cell contains at most 0, 1, 2, ... darts.
POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(15)])


def band_keys(
    texts: pa.Array, shingle_words: int, weighted: bool, bands: int, band_rows: int
) -> pa.ListArray:
    """Return one LSH key per band of each text's signature. Different bands never share a key."""
    sizes, elements, weights = shingle_multisets(texts, shingle_words)
    if weighted:
        signatures = dart_minhash(sizes, elements, weights, bands * band_rows).view(
            np.uint64
        )
    else:
        signatures = minhash(sizes, elements, bands * band_rows)
    keys = np.tile(np.arange(bands, dtype=np.uint64), len(texts))
    for values in signatures.reshape(-1, band_rows).T:
        keys = hash_uint64(hash_uint64(keys) ^ values)
    return list_array(np.full(len(texts), bands), keys.view(np.int64))


def minhash(sizes: np.ndarray, elements: np.ndarray, num_hashes: int) -> np.ndarray:
    """Compute MinHash signatures whose per-slot collision probability equals the sets' Jaccard similarity."""
    starts = sizes_to_offsets(sizes)[:-1]
    elements_u32 = elements.astype(np.uint32)
    multipliers = hash_uint64(np.arange(num_hashes, dtype=np.uint64)).astype(
        np.uint32
    ) | np.uint32(1)
    min_hashes = [
        np.minimum.reduceat(elements_u32 * multiplier, starts)
        for multiplier in multipliers
    ]
    return np.stack(min_hashes, axis=1).astype(np.uint64)


def dart_minhash(
    sizes: np.ndarray, elements: np.ndarray, weights: np.ndarray, num_hashes: int
) -> np.ndarray:
    """Compute signatures whose per-slot collision probability equals the sets' weighted Jaccard similarity.

    Implements DartMinHash (Christiani, 2020). Each element has a weight-by-rank plane with a hash-seeded Poisson
    process of one dart per unit area. A dart hits a set if it lies below the element's weight in that set. Each
    dart maps to one signature slot, which stores the minimum rank of its hits. About `num_hashes * log(num_hashes)`
    hits fill all slots; the few sets left with an empty slot are retried with double the rank limit.
    """
    set_idx = np.repeat(np.arange(len(sizes)), sizes)
    max_ranks = num_hashes * (math.log(num_hashes) + 2) / np.bincount(set_idx, weights)
    signatures = np.full((len(sizes), num_hashes), np.inf)
    while len(set_idx):
        for element_idx, darts, ranks in _generate_darts(
            elements, weights, max_ranks[set_idx]
        ):
            slots = (hash_to_uniform(darts) * num_hashes).astype(np.int64)
            np.minimum.at(
                signatures.reshape(-1), set_idx[element_idx] * num_hashes + slots, ranks
            )
        pending = np.isinf(signatures).any(axis=1)[set_idx]
        set_idx = set_idx[pending]
        elements = elements[pending]
        weights = weights[pending]
        max_ranks = 2 * max_ranks
    return signatures


def _generate_darts(
    elements: np.ndarray, weights: np.ndarray, max_ranks: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the element indices, hashes and ranks of the darts below each element's weight and rank limit.

    The plane is split into regions whose sides double away from the origin. Regions beyond the limits are skipped.
    """
    for weight_level in range(math.ceil(math.log2(1 + weights.max()))):
        width = 2**weight_level
        active_idx = np.flatnonzero(weights > width - 1)
        for rank_level in count():
            height = 2**rank_level
            active_idx = active_idx[max_ranks[active_idx] > height - 1]
            if not len(active_idx):
                break
            seeds = hash_uint64(elements[active_idx], weight_level << 16 | rank_level)
            region_limits = weights[active_idx] - (width - 1), max_ranks[active_idx] - (
                height - 1
            )
            element_idx, darts, ranks = _generate_region_darts(
                seeds, *region_limits, width, height
            )
            yield active_idx[element_idx], darts, ranks + (height - 1)


def _generate_region_darts(
    seeds: np.ndarray,
    weights: np.ndarray,
    max_ranks: np.ndarray,
    width: int,
    height: int,
) -> tuple[np.ndarray, ...]:
    """Generate one region's darts on a grid of `height` columns and `width` rows, so each cell has unit area."""
    x_limit = weights * (height / width)
    y_limit = max_ranks * (width / height)
    num_columns = np.minimum(np.ceil(x_limit), height).astype(np.int64)
    num_rows = np.minimum(np.ceil(y_limit), width).astype(np.int64)
    element_idx, position = expand_list_indices(num_columns * num_rows)
    row, column = np.divmod(position, num_columns[element_idx])
    cell_hashes = hash_uint64(seeds[element_idx], row * height + column)
    cell, dart_idx = expand_list_indices(
        np.searchsorted(POISSON_CDF, hash_to_uniform(cell_hashes))
    )
    element_idx = element_idx[cell]
    darts = hash_uint64(cell_hashes[cell], dart_idx)
    x = column[cell] + hash_to_uniform(hash_uint64(darts, 0))
    y = row[cell] + hash_to_uniform(hash_uint64(darts, 1))
    hit_idx = np.flatnonzero((x < x_limit[element_idx]) & (y < y_limit[element_idx]))
    return element_idx[hit_idx], darts[hit_idx], y[hit_idx] * (height / width)
