"""Matrix products over one partition of a sparse design matrix."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def normal_products(
    batches: Iterator[pa.RecordBatch], terms: pa.Array, vectors: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield the non-zero cells of `sum(weight * x * (x . vectors))` over rows x stored as (term, value) `entries`."""
    total = np.zeros(vectors.shape)
    for batch in batches:
        entries = batch["entries"].flatten()
        weight = batch["weight"].to_numpy()
        row_idx = np.repeat(np.arange(len(batch)), batch["entries"].value_lengths())
        term_idx = pc.index_in(entries.field("term"), terms).to_numpy()
        values = entries.field("value").to_numpy()
        for col_idx, vector in enumerate(vectors.T):
            weighted_dot = weight * np.bincount(
                row_idx, values * vector[term_idx], len(batch)
            )
            total[:, col_idx] += np.bincount(
                term_idx, values * weighted_dot[row_idx], len(terms)
            )
    cells = np.flatnonzero(total)
    yield pa.record_batch({"cell": cells, "product": total.reshape(-1)[cells]})
