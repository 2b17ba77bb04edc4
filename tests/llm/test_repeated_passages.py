"""Check passage deduplication against all-pairs paragraph comparison and exhaustive sliding-window matching."""

from collections import Counter

from sirenway.llm import queries
from sirenway.llm.repeated_passages import remove_repeated_passages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    edited,
    generate_text,
    read_sample_rows,
    shingles,
    brute_force_clusters,
    split_words,
)


def expected_remaining_words(rows, min_words=50):
    paragraphs = {}
    removed_positions = set()
    first_doc_by_window = {}
    for doc_id, text in sorted(rows):
        start, words = 0, split_words(text.lower())
        for line in text.split("\n"):
            stop = start + len(split_words(line))
            if stop - start >= min_words:
                paragraphs[doc_id, start, stop] = Counter(set(shingles(line)))
            start = stop
        for offset in range(len(words) - min_words + 1):
            if (
                first_doc_by_window.setdefault(
                    hash(tuple(words[offset : offset + min_words])), doc_id
                )
                < doc_id
            ):
                removed_positions.update(
                    (doc_id, position) for position in range(offset, offset + min_words)
                )
    for (doc_id, start, stop), (first_doc_id, *_) in brute_force_clusters(
        paragraphs
    ).items():
        if first_doc_id < doc_id:
            removed_positions.update(
                (doc_id, position) for position in range(start, stop)
            )
    return {
        doc_id: [
            word
            for position, word in enumerate(split_words(text))
            if (doc_id, position) not in removed_positions
        ]
        for doc_id, text in rows
    }


def test_sample_passage_removal_matches_brute_force(spark, sample_dir):
    texts = {row["doc_id"]: row["text"] or "" for row in read_sample_rows(sample_dir)}
    expected = expected_remaining_words(texts.items())
    actual = queries.texts_without_repeats(spark, sample_dir).collect()
    assert {row.doc_id: split_words(row.text) for row in actual} == expected
    assert 0 < sum(row.removed_words > 0 for row in actual) < len(actual) / 2
    for row in actual:
        text = texts[row.doc_id]
        assert (row.n_words, row.n_words - row.removed_words) == (
            len(split_words(text)),
            len(expected[row.doc_id]),
        )
        for start, stop in reversed(row.removed_spans):
            text = text[:start] + text[stop:]
        assert (row.text or "") == text


def test_removes_duplicate_passages_at_any_position_and_preserves_other_text(spark):
    passage = generate_text("passage", 50)
    short_passage = generate_text("short", 49)
    paragraph = generate_text("paragraph", 90).split()
    near_duplicate = " ".join([*paragraph[:45], "changed", *paragraph[46:]])
    unique_texts = [f"{i} {generate_text(i, 30)} {i}" for i in range(300)]
    cases = [
        (f"first {passage} one {short_passage} end\n{' '.join(paragraph)}", None),
        (f"Über {passage.upper()} {unique_texts[0]}", f"Über {unique_texts[0]}"),
        (f"{passage} {unique_texts[1]}", unique_texts[1]),
        (f"{unique_texts[2]} {passage}\nnext line", f"{unique_texts[2]}\nnext line"),
        ("above\n" + passage.replace(" ", "\n") + "\nbelow", "above\nbelow"),
        (passage, ""),
        (f"two {short_passage} three", None),
        (f"top\n{near_duplicate}\nbottom", "top\nbottom"),
        (edited(" ".join(paragraph), "heavily", 20), None),
        (f"{generate_text('own', 60)}\n{generate_text('own', 60)}", None),
        *[
            (f"{context} {passage} {context}", f"{context} {context}")
            for context in unique_texts[3:]
        ],
    ]
    actual = remove_repeated_passages(
        documents(spark, enumerate(text for text, _ in cases))
    )
    assert [row.text for row in sorted(actual.collect())] == [
        text if expected is None else expected for text, expected in cases
    ]


def test_edge_case_rows(spark):
    long_text = generate_text("long", 60_000)
    shared_text = generate_text("shared", 70)
    unchanged = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, long_text),
        (None, long_text),
        (30, shared_text),
        (30, shared_text),
        (31, "same id"),
    ]
    rows = [*unchanged, (21, f"{long_text} more"), (31, shared_text), (31, shared_text)]
    actual = [
        row[:2] for row in remove_repeated_passages(documents(spark, rows)).collect()
    ]
    assert sorted(actual, key=str) == sorted(
        [*unchanged, (21, ""), (31, ""), (31, "")], key=str
    )


def test_empty_table(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
