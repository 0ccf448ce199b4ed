"""LSH Forest: prefix tries over MinHash labels, searched with progressively shorter prefixes.

Each trie is stored as its sorted labels: the leaves under a node are contiguous, and the common
prefix length of adjacent labels gives the depth at which they diverge. See Bawa, Condie and
Ganesan, "LSH Forest", WWW 2005; the stopping rule follows Aumüller et al., "PUFFINN", ESA 2019.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np

from countywatch.llm.shingles import DIGIT_BITS, LABEL_DIGITS


@dataclass(frozen=True)
class LSHForestConfig:
    """Jaccard similarity threshold and search parameters for the LSH Forest.

    ``recall`` is the target probability of finding *all* near-duplicates of a text in the worst
    case, where each has a similarity of exactly ``threshold``.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    trees: int = 32
    recall: float = 0.9999
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.miss_chance(1) > 1 - self.recall:
            raise ValueError("this threshold and recall need more trees")

    def miss_chance(self, depth: int) -> float:
        """Return the probability that a pair at the threshold collides in no tree at ``depth``."""
        return (1 - self.threshold**depth) ** self.trees

    @property
    def lone_depth(self) -> int:
        """The longest prefix that meets the target recall for a text with one near-duplicate."""
        depths = range(LABEL_DIGITS, 0, -1)
        return next(
            depth for depth in depths if self.miss_chance(depth) <= 1 - self.recall
        )

    def candidates(
        self,
        labels: np.ndarray,
        neighbourhood_fraction: float = 1,
        neighbours: np.ndarray | int = 1,
    ) -> np.ndarray:
        """Return a symmetric boolean matrix of candidate pairs that collide in at least one trie.

        The search starts at the leaves. A text with many candidates probably has many
        near-duplicates, and so more expected misses: it continues to shorter prefixes than a text
        with few. ``neighbourhood_fraction`` is the fraction of their neighbourhood that these texts
        represent, and ``neighbours`` is how many neighbours each may have in the full corpus.
        """
        sort_order = np.argsort(labels, axis=0)
        sorted_labels = np.take_along_axis(labels, sort_order, axis=0)
        adjacent_xor = sorted_labels ^ np.roll(sorted_labels, 1, axis=0)
        is_candidate = np.eye(len(labels), dtype=bool)
        active = np.arange(len(labels))
        neighbour_counts = np.maximum(neighbours, np.ones(len(labels)))
        for depth in range(LABEL_DIGITS, 0, -1):
            is_node_start = (
                adjacent_xor >> np.uint64(DIGIT_BITS * (LABEL_DIGITS - depth)) > 0
            )
            node_ids = np.empty(labels.shape, np.int32)
            np.put_along_axis(
                node_ids, sort_order, np.cumsum(is_node_start, axis=0), axis=0
            )
            is_candidate[active] |= (node_ids[active, None] == node_ids).any(axis=2)
            n_candidates = is_candidate[active].sum(axis=1) - 1
            expected_misses = np.maximum(
                n_candidates / neighbourhood_fraction, neighbour_counts[active]
            ) * self.miss_chance(depth)
            active = active[
                (expected_misses > 1 - self.recall) & (n_candidates < len(labels) - 1)
            ]
            if not len(active):
                break
        return is_candidate | is_candidate.T

    def similar(self, overlaps: np.ndarray) -> np.ndarray:
        """Flag pairs that meet the threshold, given ``Shingles.overlaps``, without rounding."""
        numerator, denominator = self._ratio
        sizes = np.diag(overlaps)
        union_sizes = sizes[:, None] + sizes - overlaps
        return overlaps * denominator >= union_sizes * numerator

    def like_pivot(
        self, pivot_size: int, n_missing: np.ndarray, n_added: np.ndarray
    ) -> np.ndarray:
        """Flag texts that meet the threshold against a pivot, given ``Shingles.differences``."""
        numerator, denominator = self._ratio
        return (pivot_size - n_missing) * denominator >= (
            pivot_size + n_added
        ) * numerator

    def surely_similar(
        self, pivot_size: int, n_missing: np.ndarray, n_added: np.ndarray
    ) -> np.ndarray:
        """Flag texts so close to a pivot that any two of them are guaranteed to meet the threshold.

        In the worst case, two texts are missing different pivot shingles and add different ones.
        """
        return self.like_pivot(pivot_size, 2 * n_missing, 2 * n_added)

    def out_of_reach(
        self, pivot_size: int, n_missing: np.ndarray, n_added: np.ndarray
    ) -> np.ndarray:
        """Flag texts too far from a pivot to match any of the pivot's near-duplicates.

        Jaccard distance obeys the triangle inequality, so two hops span at most twice the maximum
        distance of a single match.
        """
        numerator, denominator = self._ratio
        return (pivot_size - n_missing) * denominator < (pivot_size + n_added) * (
            2 * numerator - denominator
        )

    @cached_property
    def _ratio(self) -> tuple[int, int]:
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()
