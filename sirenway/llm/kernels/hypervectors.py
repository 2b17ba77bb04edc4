"""Encode character trigrams as bipolar hypervectors.

A trigram is a lowercased letter and its two neighbors, packed into one integer. All non-letters map to the same
separator, so trigrams capture word boundaries.
"""

import numpy as np
import pandas as pd
import pyarrow as pa

from sirenway.llm.kernels.arrays import hash_uint64, struct_array

CODE_POINT_BITS = 21
TRIGRAMS_PER_PRODUCT = 512
TEXTS_PER_BUNDLE = 128
UNDETERMINED = "und"


def count_trigrams(docs: pa.RecordBatch) -> pa.RecordBatch:
    """Count the occurrences of each `trigram` per `lang`."""
    langs = docs["lang"].dictionary_encode()
    trigrams, trigram_idx, lang_idx, counts = _count_trigrams(
        docs["text"], langs.indices.to_numpy()
    )
    return pa.record_batch(
        {
            "lang": langs.dictionary.take(lang_idx),
            "trigram": trigrams[trigram_idx],
            "count": counts,
        }
    )


def bundle_languages(rows: pa.RecordBatch, dimensions: int) -> pa.RecordBatch:
    """Sum each language's trigram hypervectors, scaled by `weight`, into one `value` per `lang` and `dimension`."""
    langs = rows["lang"].dictionary_encode()
    trigrams = rows["trigram"].to_numpy()
    entries = np.arange(len(rows)), langs.indices.to_numpy(), rows["weight"].to_numpy()
    bundles = _bundle(trigrams, *entries, (len(langs.dictionary), dimensions))
    lang_idx, dimension = np.divmod(np.arange(bundles.size), dimensions)
    return pa.record_batch(
        {
            "lang": langs.dictionary.take(lang_idx),
            "dimension": dimension,
            "value": bundles.reshape(-1),
        }
    )


def encode_texts(texts: pa.Array, dimensions: int) -> np.ndarray:
    """Encode each text as the sum of its trigram hypervectors."""
    trigrams, trigram_idx, text_idx, counts = _count_trigrams(
        texts, np.arange(len(texts))
    )
    return _bundle(
        trigrams,
        trigram_idx,
        text_idx,
        counts.astype(np.float32),
        (len(texts), dimensions),
    )


def nearest_language(
    texts: pa.Array, languages: list[str], prototypes: np.ndarray
) -> pa.StructArray:
    """Predict each text's language by cosine similarity to unit-length prototypes, with scores clipped to [0, 1]."""
    vectors = encode_texts(texts, prototypes.shape[1])
    norms = np.linalg.norm(vectors, axis=1)
    best_idx = np.full(len(texts), len(languages))
    scores = np.zeros(len(texts))
    if languages:
        cosines = vectors[norms > 0] @ prototypes.T / norms[norms > 0, None]
        # Round off floating-point noise, which varies with the batch size of the matrix product.
        cosines = cosines.round(9)
        best_idx[norms > 0], scores[norms > 0] = cosines.argmax(axis=1), cosines.max(
            axis=1
        ).clip(0, 1)
    return struct_array(
        lang_pred=pa.array([*languages, UNDETERMINED]).take(best_idx), score=scores
    )


def trigram_bits(trigrams: np.ndarray, dimensions: int) -> np.ndarray:
    """Return each trigram's hypervector as bits, with 0 for +1 and 1 for -1, so XOR acts as multiplication.

    Each letter's pseudorandom vector is hashed from its code point and rotated by its position in the trigram.
    The three vectors are then bound by element-wise multiplication.
    """
    packed_bits = np.zeros((len(trigrams), dimensions // 8), np.uint8)
    for position in range(3):
        code_points = (trigrams >> (position * CODE_POINT_BITS)) & (
            (1 << CODE_POINT_BITS) - 1
        )
        letter_idx, distinct = pd.factorize(code_points)
        vectors = hash_uint64(
            hash_uint64(distinct.astype(np.uint64))[:, None],
            np.arange(dimensions // 64),
        ).view(np.uint8)
        packed_bits ^= np.roll(vectors, position, axis=1)[letter_idx]
    return np.unpackbits(packed_bits, axis=1)


def _count_trigrams(texts: pa.Array, groups: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the distinct trigrams and parallel (trigram index, group index, count) arrays sorted by trigram index."""
    texts = [text or "" for text in texts.to_pylist()]
    code_points = np.frombuffer(f" {' '.join(texts)}  ".encode("utf-32-le"), np.int32)
    observed = np.flatnonzero(np.bincount(code_points))
    normalized = [
        ord(char.lower()[0]) if char.isalpha() else 0 for char in map(chr, observed)
    ]
    alphabet, alphabet_idx = np.unique(normalized, return_inverse=True)
    # Dictionary-encode only the observed letters to keep the keys narrow and fast to sort. The separator is index 0.
    base = len(alphabet)
    num_groups = int(groups.max()) + 1
    letter_lookup = np.zeros(
        observed[-1] + 1, np.int32 if base**3 * num_groups < 2**31 else np.int64
    )
    letter_lookup[observed] = alphabet_idx
    letters = letter_lookup[code_points]
    keys = np.repeat(groups.astype(letters.dtype), [len(text) + 1 for text in texts])
    keys += ((letters[:-2] * base + letters[1:-1]) * base + letters[2:]) * num_groups
    unique_keys, counts = np.unique(keys[letters[1:-1] > 0], return_counts=True)
    trigram_keys, trigram_idx = np.unique(
        unique_keys // num_groups, return_inverse=True
    )
    first, middle, last = (
        alphabet[idx] for idx in np.unravel_index(trigram_keys, (base, base, base))
    )
    return (
        (first << CODE_POINT_BITS | middle) << CODE_POINT_BITS | last,
        trigram_idx,
        unique_keys % num_groups,
        counts,
    )


def _bundle(
    trigrams: np.ndarray,
    trigram_idx: np.ndarray,
    group_idx: np.ndarray,
    weights: np.ndarray,
    shape: tuple[int, int],
) -> np.ndarray:
    """Compute each group's weighted sum of trigram hypervectors from entries in `_count_trigrams` format and order."""
    negative_sums = np.zeros(shape)
    for start in range(0, len(trigrams), TRIGRAMS_PER_PRODUCT):
        bits = trigram_bits(trigrams[start : start + TRIGRAMS_PER_PRODUCT], shape[1])
        entries = slice(*np.searchsorted(trigram_idx, [start, start + len(bits)]))
        weight_matrix = np.zeros((shape[0], len(bits)), weights.dtype)
        weight_matrix[group_idx[entries], trigram_idx[entries] - start] = weights[
            entries
        ]
        negative_sums += weight_matrix @ bits.astype(weights.dtype)
    return np.bincount(group_idx, weights, shape[0])[:, None] - 2 * negative_sums
