"""Arrow/NumPy conversions and vectorized operations on flattened list arrays."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
CHUNK_ROWS = 512

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
HASH_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def pieces(batches: Iterable, max_rows: int = CHUNK_ROWS) -> Iterator:
    """Split Arrow arrays or record batches into chunks of at most `max_rows` rows and about 1 MB, preserving order.

    An oversized row becomes its own chunk.
    """
    for batch in batches:
        if len(batch) > max_rows or (len(batch) > 1 and batch.nbytes > CHUNK_BYTES):
            midpoint = len(batch) // 2
            yield from pieces(
                [batch.slice(0, midpoint), batch.slice(midpoint)], max_rows
            )
        elif len(batch):
            yield batch


def hash_uint64(values: np.ndarray, salt: np.ndarray | int = 0) -> np.ndarray:
    """Hash unsigned 64-bit values. Different salts give independent hashes."""
    mixed = (
        values + (np.atleast_1d(salt).astype(np.uint64) + np.uint64(1)) * GOLDEN_GAMMA
    )
    for shift, multiplier in zip((30, 27), HASH_MULTIPLIERS):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    mixed ^= mixed >> np.uint64(31)
    return mixed


def hash_to_uniform(hashes: np.ndarray) -> np.ndarray:
    """Map hashes to uniform floats in [0, 1)."""
    return (hashes >> np.uint64(11)).view(np.int64) * 2.0**-53


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return each list's start offset in the flattened array, followed by the total length."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_list_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's parent list index and position within that list, given the list sizes."""
    parent_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        parent_indices,
        np.arange(len(parent_indices)) - sizes_to_offsets(sizes)[parent_indices],
    )


def list_array(sizes: np.ndarray, items: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), items
    )


def list_items(lists: pa.ListArray) -> tuple[np.ndarray, pa.Array]:
    """Return the list sizes (0 for null lists) and the flattened items."""
    return lists.value_lengths().fill_null(0).to_numpy(), lists.flatten()


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of `texts` and their offsets. Texts must be non-null."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]
