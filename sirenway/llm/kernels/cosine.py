"""Find the vector pairs in a tile whose cosine similarity meets a threshold."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from sirenway.kernels.graphs import union_components
from sirenway.llm.kernels.arrays import (
    expand_list_indices,
    list_items,
    sizes_to_offsets,
    pieces,
)

BATCH_ROWS = 512
PRUNING_STEPS = 4


def unit_vectors(vectors: pa.ListArray, width: int) -> np.ndarray:
    """L2-normalize non-zero, finite vectors, then truncate or zero-pad them to `width` components."""
    sizes, values = _rescale_vectors(vectors)
    row, column = expand_list_indices(sizes)
    normalized = values / np.sqrt(np.bincount(row, values * values))[row]
    matrix = np.zeros((len(vectors), width))
    matrix[np.arange(width) < sizes[:, None]] = normalized[column < width]
    return matrix


def second_moments(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Sum the outer products of a partition's unit vectors and yield one row per non-zero matrix cell."""
    total = np.zeros((width, width))
    for batch in pieces(batches, 8192):
        normalized = unit_vectors(batch["vector"], width)
        total += normalized.T @ normalized
    cells = np.flatnonzero(total)
    yield pa.record_batch({"cell": cells, "value": total.reshape(-1)[cells]})


class ProjectedVectors:
    """Vectors of equal dimension projected onto the principal axes, with suffix norms for each pruning step."""

    def __init__(self, vectors: pa.ListArray, axes: np.ndarray, threshold: float):
        width = len(axes)
        self._threshold = threshold
        self._exact = _rescale_vectors(vectors)[1].reshape(len(vectors), -1)
        self._squares = np.square(self._exact).sum(axis=1)
        leading = self._exact[:, :width]
        self._steps = list(
            _bound_terms(
                leading @ axes[: leading.shape[1]] / np.sqrt(self._squares[:, None])
            )
        )
        # Bounds are computed in float32, so allow a margin for rounding error.
        self._lowest_bound = threshold - 4 * (width + 4 * PRUNING_STEPS) * float(
            np.finfo(np.float32).eps
        )

    def pairs(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the matching pairs between two row batches, verified in float64 on the unprojected vectors."""
        left, right = self.survivors(left, right)
        cosines = (
            self._exact[left]
            @ self._exact[right].T
            / np.sqrt(self._squares[left, None] * self._squares[right])
        )
        a, b = np.nonzero(cosines >= self._threshold)
        return left[a], right[b]

    def survivors(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate rows, pruning a row as soon as none of its pairs can reach the threshold.

        Dot products are accumulated leading dimensions first. By the Cauchy-Schwarz inequality, the remaining
        dimensions add at most the product of their norms.
        """
        bounds = None
        for left_terms, right_terms in self._steps:
            delta = left_terms[left] @ right_terms[right].T
            bounds = delta if bounds is None else np.add(bounds, delta, out=delta)
            row_mask = bounds.max(axis=1) >= self._lowest_bound
            if not row_mask.any():
                return left[:0], right[:0]
            if not row_mask.all():
                left, bounds = left[row_mask], bounds[row_mask]
            column_mask = bounds.max(axis=0) >= self._lowest_bound
            # Filtering matrix columns is expensive, so it only pays off when most of them can be pruned.
            if column_mask.mean() < 0.5:
                right = right[column_mask]
                bounds = bounds.compress(column_mask, axis=1)
        return left, right


def find_tile_links(tile: pa.Table, axes: np.ndarray, threshold: float) -> pa.Table:
    """Compare the vectors of a tile's `low` block with those of its `high` block, which may be the same.

    Returns one row per matched `node`. `links` is its number of matches, weighted by their `copies`, and `hub`
    identifies its connected component within the tile.
    """
    node, copies, block, low, high = (
        tile[name].to_numpy() for name in ("node", "copies", "block", "low", "high")
    )
    projected = ProjectedVectors(tile["vector"].combine_chunks(), axes, threshold)
    link_counts = np.zeros(len(node), np.int64)
    roots = np.arange(len(node))
    same_block = low[0] == high[0]
    right_batches = _split_row_batches(block == high)
    for batch_idx, left in enumerate(_split_row_batches(block == low)):
        for right in right_batches[batch_idx:] if same_block else right_batches:
            a, b = projected.pairs(left, right)
            if not len(a):
                continue
            if same_block:
                a, b = a[a < b], b[a < b]
            np.add.at(link_counts, a, copies[b])
            np.add.at(link_counts, b, copies[a])
            roots = union_components(roots, a, b)
    linked = np.flatnonzero(link_counts)
    return pa.table(
        {"node": node[linked], "hub": node[roots[linked]], "links": link_counts[linked]}
    )


def _bound_terms(projected: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, per pruning step, the left and right terms whose dot product updates a pair's cosine upper bound.

    Expects projected unit vectors. A single dot product adds the step's dimensions and the product of the new
    suffix norms, and subtracts the product of the previous ones.
    """
    suffix_norm_sq = np.ones(len(projected))
    prev_suffix_norm = np.zeros(len(projected))
    for values in np.array_split(
        projected, min(PRUNING_STEPS, projected.shape[1]), axis=1
    ):
        suffix_norm_sq -= np.square(values).sum(axis=1)
        suffix_norm = np.sqrt(suffix_norm_sq.clip(0))
        left = np.column_stack([values, suffix_norm, prev_suffix_norm]).astype(
            np.float32
        )
        right = left.copy()
        right[:, -1] *= -1
        yield left, right
        prev_suffix_norm = suffix_norm


def _split_row_batches(mask: np.ndarray) -> list[np.ndarray]:
    rows = np.flatnonzero(mask)
    return [
        rows[start : start + BATCH_ROWS] for start in range(0, len(rows), BATCH_ROWS)
    ]


def _rescale_vectors(vectors: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return vector sizes and flattened components, scaled losslessly by powers of two to keep squares in range."""
    sizes, items = list_items(vectors)
    values = items.to_numpy()
    exponents = np.frexp(
        np.maximum.reduceat(np.abs(values), sizes_to_offsets(sizes)[:-1])
    )[1]
    return sizes, np.ldexp(values, -np.repeat(exponents, sizes))
