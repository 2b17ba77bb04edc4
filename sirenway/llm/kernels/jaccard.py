"""Exact Jaccard similarity between the texts in a tile."""

from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa

from sirenway.kernels.graphs import union_components
from sirenway.llm.kernels.arrays import pieces
from sirenway.llm.kernels.shingles import shingle_sets

CELLS_PER_PRODUCT = 1 << 21
EDGES_PER_BATCH = 10_000


def link_tiles(
    batches: Iterator[pa.RecordBatch],
    shingle_words: int,
    weighted: bool,
    threshold: float,
) -> Iterator[pa.RecordBatch]:
    """Compare every `probe` with every `target` in the same `tile`. Input rows must be sorted by tile.

    Yields `(hub, node)` edges between row labels. Each tile contributes a spanning forest, which connects all
    similar rows using fewer edges than there are rows.
    """

    def iter_rows() -> Iterator[tuple]:
        for batch in pieces(batches):
            columns = [
                batch[name].to_pylist() for name in ("tile", "label", "probe", "target")
            ]
            yield from zip(
                *columns, shingle_sets(batch["text"], shingle_words, weighted)
            )

    edges = set()
    for _, tile in groupby(iter_rows(), itemgetter(0)):
        _, labels, is_probe, is_target, sets = zip(*tile)
        probes = np.flatnonzero(is_probe)
        targets = np.flatnonzero(is_target)
        a, b = np.nonzero(jaccard_matrix(sets, probes, targets) >= threshold)
        roots = union_components(np.arange(len(sets)), probes[a], targets[b]).tolist()
        edges.update(
            (labels[root], label)
            for root, label in zip(roots, labels)
            if labels[root] != label
        )
        if len(edges) >= EDGES_PER_BATCH:
            yield _edge_batch(edges)
            edges = set()
    if edges:
        yield _edge_batch(edges)


def jaccard_matrix(
    sets: Sequence[np.ndarray], probes: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Compute pairwise Jaccard similarities between the sets indexed by `probes` and `targets`.

    Intersection sizes come from products of an incidence matrix restricted to elements in more than one set.
    """
    sizes = np.array([len(members) for members in sets])
    codes = pd.factorize(np.concatenate(sets))[0]
    is_shared = np.bincount(codes) > 1
    entries = np.flatnonzero(is_shared[codes])
    row = np.repeat(np.arange(len(sets)), sizes)[entries]
    column = (np.cumsum(is_shared) - 1)[codes[entries]]
    overlap = np.zeros((len(probes), len(targets)))
    num_shared = np.count_nonzero(is_shared)
    chunk_size = CELLS_PER_PRODUCT // len(sets) + 1
    for start in range(0, num_shared, chunk_size):
        in_chunk = (column >= start) & (column < start + chunk_size)
        incidence = np.zeros(
            (len(sets), min(chunk_size, num_shared - start)), np.float32
        )
        incidence[row[in_chunk], column[in_chunk] - start] = 1
        overlap += incidence[probes] @ incidence[targets].T
    return np.where(
        probes[:, None] == targets,
        1.0,
        overlap / (sizes[probes, None] + sizes[targets] - overlap),
    )


def shingle_rows(
    texts: pa.RecordBatch, shingle_words: int, weighted: bool
) -> pa.RecordBatch:
    """Explode each row into one row per `shingle`, replacing `text` with the `size` of its shingle set."""
    sets = shingle_sets(texts["text"], shingle_words, weighted)
    sizes = np.array([len(members) for members in sets])
    row_idx = np.repeat(np.arange(len(sets)), sizes)
    exploded = (
        texts.drop_columns("text")
        .take(row_idx)
        .append_column("size", pa.array(sizes[row_idx]))
    )
    return exploded.append_column(
        "shingle", pa.array(np.concatenate(sets).view(np.int64))
    )


def _edge_batch(edges: set[tuple[int, int]]) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array(endpoints, pa.int64()) for endpoints in zip(*edges)], ["hub", "node"]
    )
