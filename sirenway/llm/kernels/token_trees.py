"""Segment trees over pre-tokens, used to update a text's token count incrementally after edits."""

from collections.abc import Iterator

import pyarrow as pa
import regex
import tiktoken

# Pre-tokenization pattern for byte-level vocabularies. Tokens never cross a pre-token boundary.
PRE_TOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Pre-token boundaries that depend only on the two adjacent characters, regardless of the remaining text.
SAFE_BOUNDARY_PATTERN = regex.compile(
    r"(?<=\P{White_Space})\p{White_Space}|(?<=[\p{L}\p{N}])\p{P}"
)

# tiktoken's pre-tokenizer overflows its stack on a million spaces, so leaves above this length are split first.
MAX_SAFE_LEAF_LENGTH = 100_000

SUMS_TYPE = pa.list_(pa.int32())
TREE_TYPE = pa.struct([("char_sums", SUMS_TYPE), ("token_sums", SUMS_TYPE)])
EDIT_RESULT_TYPE = pa.struct(
    [("text", pa.string()), ("tree", TREE_TYPE), ("chars_encoded", pa.int64())]
)


class SegmentTree:
    """Character and token counts per subtree. Node 1 is the root, and node n has children 2n and 2n + 1."""

    def __init__(self, char_sums: list[int], token_sums: list[int]):
        self.char_sums = char_sums
        self.token_sums = token_sums

    def locate(self, position: int) -> tuple[int, int]:
        """Return the index and start offset of the leaf containing the character at `position`."""
        node, start = 1, 0
        while 2 * node < len(self.char_sums):
            node *= 2
            if position >= start + self.char_sums[node]:
                node, start = node + 1, start + self.char_sums[node]
        return node, start

    def replace(
        self, first: int, last: int, char_counts: list[int], token_counts: list[int]
    ) -> None:
        """Replace the leaves from `first` to `last`, inclusive."""
        self.char_sums = _replace_leaves(self.char_sums, first, last, char_counts)
        self.token_sums = _replace_leaves(self.token_sums, first, last, token_counts)


class TokenCounter:
    """Builds and updates segment trees whose leaves each span about `leaf_chars` characters of whole pre-tokens."""

    def __init__(self, ranks: dict[bytes, int], leaf_chars: int):
        self._of_text = tiktoken.Encoding(
            "text", pat_str=PRE_TOKEN_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self._of_pre_token = tiktoken.Encoding(
            "pre-token", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={}
        )
        self._leaf_chars = leaf_chars

    def build(self, texts: pa.Array) -> pa.StructArray:
        return pa.array(
            [
                tuple(map(_build_sum_tree, self._leaves(text or "")))
                for text in texts.to_pylist()
            ],
            TREE_TYPE,
        )

    def edit(self, docs: pa.StructArray) -> pa.StructArray:
        return pa.array(
            [self._edit(**doc) for doc in docs.to_pylist()], EDIT_RESULT_TYPE
        )

    def _edit(self, text: str, tree: dict, edits: list[dict] | None) -> tuple:
        segment_tree = SegmentTree(**tree)
        parts = []
        prefix_end = len(text)
        chars_encoded = 0
        # Apply regions in reverse order so the offsets of earlier regions stay valid.
        for start, stop, new_text in reversed(
            list(_iter_edited_regions(text, segment_tree, edits or []))
        ):
            segment_tree.replace(
                segment_tree.locate(start)[0],
                segment_tree.locate(max(start, stop - 1))[0],
                *self._leaves(new_text),
            )
            parts += [text[stop:prefix_end], new_text]
            prefix_end = start
            chars_encoded = chars_encoded + len(new_text)
        return (
            text[:prefix_end] + "".join(reversed(parts)),
            (segment_tree.char_sums, segment_tree.token_sums),
            chars_encoded,
        )

    def _leaves(self, text: str) -> tuple[list[int], list[int]]:
        char_counts, token_counts, start = [], [], 0
        while start < len(text):
            boundary = SAFE_BOUNDARY_PATTERN.search(text, start + self._leaf_chars)
            stop = boundary.start() if boundary else len(text)
            char_counts.append(stop - start)
            token_counts.append(self._count(text[start:stop]))
            start = stop
        return char_counts, token_counts

    def _count(self, leaf: str) -> int:
        if len(leaf) <= MAX_SAFE_LEAF_LENGTH:
            return len(self._of_text.encode_ordinary(leaf))
        return sum(
            len(self._of_pre_token.encode_ordinary(pre_token))
            for pre_token in regex.findall(PRE_TOKEN_PATTERN, leaf)
        )


def _iter_edited_regions(
    text: str, tree: SegmentTree, edits: list[dict]
) -> Iterator[tuple[int, int, str]]:
    """Yield (start, stop, new text) for each leaf-aligned region affected by the sorted edits.

    A region extends at least one character past its edits on each side, so its boundaries remain valid.
    """
    parts = []
    region_start = 0
    region_end = 0
    cursor = 0
    for edit in edits:
        start = min(max(edit["start"], cursor), len(text))
        stop = min(max(edit["stop"], start), len(text))
        leaf_start = tree.locate(max(start - 1, 0))[1]
        if parts and leaf_start >= region_end > 0:
            yield region_start, region_end, "".join(parts) + text[cursor:region_end]
            parts = []
        if not parts:
            region_start = cursor = leaf_start
        parts += [text[cursor:start], edit["replacement"]]
        last_leaf, last_leaf_start = tree.locate(min(stop, len(text) - 1))
        cursor = stop
        region_end = last_leaf_start + tree.char_sums[last_leaf]
    if parts:
        yield region_start, region_end, "".join(parts) + text[cursor:region_end]


def _build_sum_tree(leaves: list[int]) -> list[int]:
    width = 1 << max(len(leaves) - 1, 0).bit_length()
    sums = [0] * width + leaves + [0] * (width - len(leaves))
    return _update_ancestors(sums, width, 2 * width - 1)


def _replace_leaves(
    sums: list[int], first: int, last: int, leaves: list[int]
) -> list[int]:
    """Replace a range of leaves, rebuilding the tree from its stored counts if the new leaves do not fit."""
    free_slots = last + 1 - first - len(leaves)
    if free_slots < 0:
        return _build_sum_tree(
            [
                leaf
                for leaf in sums[len(sums) // 2 : first] + leaves + sums[last + 1 :]
                if leaf
            ]
        )
    sums[first : last + 1] = leaves + [0] * free_slots
    return _update_ancestors(sums, first, last)


def _update_ancestors(sums: list[int], first: int, last: int) -> list[int]:
    while first > 1:
        first, last = first // 2, last // 2
        for node in range(first, last + 1):
            sums[node] = sums[2 * node] + sums[2 * node + 1]
    return sums
