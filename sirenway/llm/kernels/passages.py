"""Hash sliding word windows and remove passages from texts. A window is identified by its first word's index."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa

from sirenway.llm.kernels.arrays import expand_list_indices, list_items, struct_array
from sirenway.llm.kernels.shingles import HashedWords, Words

SPANS = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))


def window_runs(docs: pa.RecordBatch, window_words: int) -> pa.RecordBatch:
    """Bucket every window of each `text` by a single MinHash of its shingles, which are half a window long.

    Adjacent windows usually share a bucket, so the output is run-length encoded: each row represents `windows`
    consecutive windows starting at `first`. `digest` is a hash of all the words in the run.
    """
    words = HashedWords(docs["text"])
    shingle_words = (window_words + 1) // 2
    shingles = words.run_hashes(
        np.arange(len(words.starts) - shingle_words + 1), shingle_words
    )
    doc_idx, starts = expand_list_indices(
        np.maximum(words.counts - window_words + 1, 0)
    )
    keys = _sliding_minimum(shingles, window_words - shingle_words + 1)[
        words.first[doc_idx] + starts
    ]
    runs = np.flatnonzero((starts == 0) | (keys != np.roll(keys, 1)))
    lengths = np.diff(runs, append=len(keys))
    return _build_run_batch(
        docs,
        words,
        doc_idx[runs],
        starts[runs],
        lengths,
        keys[runs].view(np.int64),
        window_words,
    )


def single_windows(docs: pa.RecordBatch, window_words: int) -> pa.RecordBatch:
    """Explode each document's `runs` into one row per window."""
    words = HashedWords(docs["text"])
    run_counts, runs = list_items(docs["runs"])
    run, offset = expand_list_indices(runs.field("windows").to_numpy())
    doc_idx = expand_list_indices(run_counts)[0][run]
    first = runs.field("first").to_numpy()[run] + offset
    return _build_run_batch(
        docs,
        words,
        doc_idx,
        first,
        np.ones_like(first),
        runs.field("bucket").take(run),
        window_words,
    )


def cut_words(docs: pa.StructArray, window_words: int) -> pa.StructArray:
    """Remove from each `text` the words covered by its window `runs` or by the paragraph indices in `paragraphs`."""
    words = Words(docs.field("text"))
    drop_mask = _in_runs(words, docs.field("runs"), window_words) | _in_paragraphs(
        words, docs.field("paragraphs")
    )
    removed_words = np.diff(np.searchsorted(np.flatnonzero(drop_mask), words.first))
    texts = docs.field("text").to_pylist()
    spans = [[] for _ in range(len(docs))]
    for i in np.flatnonzero(removed_words):
        first = words.first[i]
        offset = words.text_offsets[i]
        boundaries = first + np.flatnonzero(
            np.diff(drop_mask[first : words.first[i + 1]], prepend=False, append=False)
        )
        byte_spans = zip(
            words.starts[boundaries[::2]] - offset,
            words.stops[boundaries[1::2] - 1] - offset,
        )
        texts[i], spans[i] = _remove_spans(texts[i].encode(), byte_spans)
    return struct_array(
        text=pa.array(texts, pa.string()),
        n_words=words.counts,
        removed_words=removed_words,
        removed_spans=pa.array(spans, SPANS),
    )


def _build_run_batch(
    docs: pa.RecordBatch,
    words: HashedWords,
    doc_idx: np.ndarray,
    first: np.ndarray,
    run_lengths: np.ndarray,
    bucket: np.ndarray | pa.Array,
    window_words: int,
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"].take(doc_idx),
            "version": docs["version"].take(doc_idx),
            "first": first.astype(np.int32),
            "windows": run_lengths.astype(np.int32),
            "bucket": bucket,
            "digest": words.run_hashes(
                words.first[doc_idx] + first, run_lengths + window_words - 1
            ).view(np.int64),
        }
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _in_runs(words: Words, runs: pa.ListArray, window_words: int) -> np.ndarray:
    counts, runs = list_items(runs)
    starts = np.repeat(words.first[:-1], counts) + runs.field("first").to_numpy()
    stops = starts + runs.field("windows").to_numpy() + window_words - 1
    size = len(words.starts) + 1
    return (
        np.cumsum(
            np.bincount(starts, minlength=size) - np.bincount(stops, minlength=size)
        )[:-1]
        > 0
    )


def _in_paragraphs(words: Words, paragraphs: pa.ListArray) -> np.ndarray:
    counts, paragraph_idx = list_items(paragraphs)
    ends = np.union1d(
        np.flatnonzero(words.data == ord("\n")), words.text_offsets[1:] - 1
    )
    first_paragraph = np.searchsorted(ends, words.text_offsets[:-1])
    return np.isin(
        np.searchsorted(ends, words.starts),
        np.repeat(first_paragraph, counts) + paragraph_idx.to_numpy(),
    )


def _remove_spans(
    text: bytes, byte_spans: Iterable[tuple[int, int]]
) -> tuple[str, list[tuple[int, int]]]:
    """Remove `byte_spans` and return the remaining text and the removed spans as code point offsets.

    Each span is extended over the preceding whitespace, or over the following whitespace if it starts a line,
    so the preceding line break is preserved.
    """
    segments = []
    spans = []
    byte_offset = 0
    char_offset = 0
    for start, stop in byte_spans:
        whitespace_start = byte_offset + len(text[byte_offset:start].rstrip())
        if whitespace_start and b"\n" not in text[whitespace_start:start]:
            start = whitespace_start
        else:
            while text[stop : stop + 1].isspace():
                stop += 1
        segments.append(text[byte_offset:start].decode())
        char_offset += len(segments[-1])
        spans.append((char_offset, char_offset + len(text[start:stop].decode())))
        byte_offset, char_offset = stop, spans[-1][1]
    return "".join(segments) + text[byte_offset:].decode(), spans
