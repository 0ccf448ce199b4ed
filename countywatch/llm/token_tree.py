"""A segment tree over a text's pre-tokens, used to update its token count incrementally."""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np

from countywatch.llm.byte_pairs import (
    LOOKAHEAD,
    PRE_TOKEN_PATTERN,
    Vocabulary,
    get_lengths,
)

LEAF_PIECES = 16
CHARS, TOKENS = 0, 1


class Edit(NamedTuple):
    """A replacement of the code points in the half-open range ``[start, end)``."""

    start: int
    end: int
    replacement: str


class TokenTree:
    """Character and token sums in heap order. Each leaf covers zero or more whole pre-tokens."""

    def __init__(self, sums: np.ndarray) -> None:
        self.sums = sums

    @classmethod
    def of(cls, text: str, vocabulary: Vocabulary) -> TokenTree:
        """Build a tree by encoding the full text."""
        pre_tokens = PRE_TOKEN_PATTERN.findall(text)
        return cls(
            _build_sum_tree(
                _build_leaves(
                    pre_tokens, -(-len(pre_tokens) // LEAF_PIECES), vocabulary
                )
            )
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> TokenTree:
        """Deserialize a tree written by ``to_bytes``."""
        return cls(np.frombuffer(data, "<i4").reshape(-1, 2).copy())

    def to_bytes(self) -> bytes:
        """Serialize the tree for storage in a binary column."""
        return self.sums.tobytes()

    @property
    def n_tokens(self) -> int:
        """The total token count of the text."""
        return int(self.sums[1, TOKENS])

    @property
    def leaves(self) -> np.ndarray:
        """A view of the tree's leaf nodes."""
        return self.sums[len(self.sums) // 2 :]

    def locate(self, position: int) -> tuple[int, int]:
        """Return the index and start offset of the leaf containing a character position."""
        node, start, first_leaf = 1, 0, len(self.leaves)
        while node < first_leaf:
            node *= 2
            if position >= (middle := start + int(self.sums[node, CHARS])):
                node, start = node + 1, middle
        return node - first_leaf, start

    def edit(
        self, text: str, edits: Sequence[Edit], vocabulary: Vocabulary
    ) -> tuple[str, int]:
        """Apply sorted, disjoint edits and return the new text and the re-encoded character count.

        The tree is updated in place. Re-encoding starts at the last leaf boundary that an edit
        cannot have moved, and stops at the first pre-token after the edit that ends on an existing
        leaf boundary.
        """
        edited_text = _apply_text_edits(text, edits)
        shifts = [
            0,
            *itertools.accumulate(
                len(replacement) - end + start for start, end, replacement in edits
            ),
        ]
        edit_idx = n_chars_encoded = 0
        while edit_idx < len(edits):
            first, start = self.locate(
                max(edits[edit_idx].start + shifts[edit_idx] - LOOKAHEAD, 0)
            )
            leaves = self.leaves
            scanner = PRE_TOKEN_PATTERN.finditer(edited_text, start)
            pre_tokens = []
            last = first
            old_end = start - shifts[edit_idx]
            scan_pos = start
            first_edit_idx = edit_idx
            while True:
                old_end += int(leaves[last, CHARS])
                last += 1
                while (
                    edit_idx < len(edits)
                    and edits[edit_idx].start < old_end + LOOKAHEAD
                ):
                    edit_idx += 1
                if edit_idx == first_edit_idx or edits[edit_idx - 1].end > old_end:
                    continue
                while scan_pos < old_end + shifts[edit_idx]:
                    pre_tokens.append(next(scanner)[0])
                    scan_pos += len(pre_tokens[-1])
                if scan_pos == old_end + shifts[edit_idx]:
                    break
            self._replace(first, last, pre_tokens, vocabulary)
            n_chars_encoded += scan_pos - start
        return edited_text, n_chars_encoded

    def _replace(
        self, first: int, last: int, pre_tokens: list[str], vocabulary: Vocabulary
    ) -> None:
        """Distribute the pre-tokens over the leaves in ``[first, last)`` and update their ancestors.

        If those leaves would exceed their capacity, allocate more and rebuild the tree.
        """
        if len(pre_tokens) > 2 * LEAF_PIECES * (last - first):
            new_leaves = _build_leaves(
                pre_tokens, len(pre_tokens) // LEAF_PIECES, vocabulary
            )
            leaves = np.concatenate(
                [self.leaves[:first], new_leaves, self.leaves[last:]]
            )
            self.sums = _build_sum_tree(leaves[leaves[:, CHARS] > 0])
        else:
            self.leaves[first:last] = _build_leaves(
                pre_tokens, last - first, vocabulary
            )
            _update_ancestors(self.sums, first, last)


def _build_leaves(
    pre_tokens: list[str], count: int, vocabulary: Vocabulary
) -> np.ndarray:
    """Split pre-tokens evenly into ``count`` leaves and return their character and token counts."""
    prefix_sums = np.zeros((len(pre_tokens) + 1, 2), np.int64)
    prefix_sums[1:, CHARS] = get_lengths(pre_tokens).cumsum()
    prefix_sums[1:, TOKENS] = vocabulary.counts(pre_tokens).cumsum()
    boundaries = prefix_sums[np.arange(count + 1) * len(pre_tokens) // max(count, 1)]
    return boundaries[1:] - boundaries[:-1]


def _build_sum_tree(leaves: np.ndarray) -> np.ndarray:
    width = 1 << max(len(leaves) - 1, 0).bit_length()
    sums = np.zeros((2 * width, 2), "<i4")
    sums[width : width + len(leaves)] = leaves
    _update_ancestors(sums, 0, width)
    return sums


def _update_ancestors(sums: np.ndarray, first: int, last: int) -> None:
    low = len(sums) // 2 + first
    high = len(sums) // 2 + last
    while low > 1:
        low, high = low // 2, (high + 1) // 2
        sums[low:high] = sums[2 * low : 2 * high : 2] + sums[2 * low + 1 : 2 * high : 2]


def _apply_text_edits(text: str, edits: Iterable[Edit]) -> str:
    parts, prev_end = [], 0
    for start, end, replacement in edits:
        parts += (text[prev_end:start], replacement)
        prev_end = end
    return "".join(parts) + text[prev_end:]
