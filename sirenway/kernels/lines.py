"""Douglas-Peucker simplification, vectorised across all lines in an Arrow batch."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def simplify_batches(
    batches: Iterator[pa.RecordBatch], tolerance_m: float, metres_per_degree: float
) -> Iterator[pa.RecordBatch]:
    """Simplify batches of `(xdsegid, positions)`, yielding retained vertices as `(xdsegid, vertex_idx, lon, lat)`."""
    for batch in batches:
        sizes = pc.list_value_length(batch["positions"]).to_numpy()
        positions = batch["positions"].flatten()
        lon, lat = (pc.list_element(positions, axis).to_numpy() for axis in (0, 1))
        starts = np.cumsum(sizes) - sizes
        line_idx = np.repeat(np.arange(len(sizes)), sizes)
        origin = starts[line_idx]
        x = (lon - lon[origin]) * metres_per_degree * np.cos(np.radians(lat[origin]))
        y = (lat - lat[origin]) * metres_per_degree
        idx = _douglas_peucker(x, y, starts, starts + sizes - 1, tolerance_m)
        yield pa.record_batch(
            [
                batch["xdsegid"].take(line_idx[idx]),
                (idx - origin[idx]).astype(np.int32),
                lon[idx],
                lat[idx],
            ],
            names=["xdsegid", "vertex_idx", "lon", "lat"],
        )


def _douglas_peucker(
    x: np.ndarray, y: np.ndarray, first: np.ndarray, last: np.ndarray, tolerance: float
) -> np.ndarray:
    """Return the vertex indices to keep, splitting spans at their farthest vertex until all are within tolerance."""
    keep_mask = np.zeros(len(x), dtype=bool)
    keep_mask[first] = keep_mask[last] = True
    while (has_interior := last - first > 1).any():
        first = first[has_interior]
        last = last[has_interior]
        sizes = last - first - 1
        offsets = np.cumsum(sizes) - sizes
        span_idx = np.repeat(np.arange(len(sizes)), sizes)
        start, end = first[span_idx], last[span_idx]
        interior = start + 1 + np.arange(len(span_idx)) - offsets[span_idx]

        dx = x[end] - x[start]
        dy = y[end] - y[start]
        px = x[interior] - x[start]
        py = y[interior] - y[start]
        squared_length = dx * dx + dy * dy
        projection = np.clip(
            (px * dx + py * dy) / np.where(squared_length > 0, squared_length, 1), 0, 1
        )
        distance = np.hypot(px - projection * dx, py - projection * dy)

        max_distance = np.maximum.reduceat(distance, offsets)
        farthest = np.minimum.reduceat(
            np.where(distance == max_distance[span_idx], interior, len(x)), offsets
        )
        split = max_distance > tolerance
        keep_mask[farthest[split]] = True
        first = np.concatenate([first[split], farthest[split]])
        last = np.concatenate([farthest[split], last[split]])
    return np.flatnonzero(keep_mask)
