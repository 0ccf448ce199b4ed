"""Word shingling for a batch of texts, with MinHash labels and exact intersection sizes.

Words are split on ASCII whitespace and compared without normalization. A text with too few words
for a shingle, including an empty text, uses its whole word sequence as its only shingle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from countywatch.llm.batches import (
    flatten_bytes,
    lengths_to_offsets,
    ranges,
    runs,
    mix64,
    split_words,
)

LABEL_DIGITS = 8
DIGIT_BITS = 8
MAX_CACHED_SHINGLES = 1 << 16
MAX_MATRIX_CELLS = 1 << 21


@dataclass(frozen=True)
class Shingles:
    """The shingles of a batch of texts, stored as positions in one flat array of word ids."""

    vocabulary: pa.Array
    words: np.ndarray
    word_offsets: np.ndarray
    width: int

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> Shingles:
        """Tokenize the texts and dictionary-encode the words."""
        words, offsets = split_words(texts)
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets, width)

    @property
    def counts(self) -> np.ndarray:
        """The number of shingles in each text, including duplicates."""
        return np.maximum(np.diff(self.word_offsets) - self.width + 1, 1)

    def labels(self, n_trees: int, seed: int) -> np.ndarray:
        """Pack ``LABEL_DIGITS`` independent MinHash values into a 64-bit label per text and tree.

        Two texts match on a digit with a probability of at least their Jaccard similarity.
        """
        hashes = self._hashes()
        offsets = lengths_to_offsets(self.counts)
        multipliers = np.random.default_rng(seed).integers(
            0, 2**32, n_trees * LABEL_DIGITS, np.uint32
        )
        minhashes = np.empty((len(multipliers), len(offsets) - 1), np.uint32)
        for start, end in runs(offsets[:-1] // MAX_CACHED_SHINGLES):
            block = hashes[offsets[start] : offsets[end]]
            block_offsets = offsets[start:end] - offsets[start]
            for minhash, multiplier in zip(minhashes, multipliers | 1):
                minhash[start:end] = np.minimum.reduceat(
                    block * multiplier, block_offsets
                )
        digits = mix64(minhashes.T.astype(np.uint64)) >> np.uint64(64 - DIGIT_BITS)
        return np.ascontiguousarray(digits, np.uint8).view("<u8")

    def overlaps(self) -> np.ndarray:
        """Return the pairwise intersection sizes of the shingle sets; the diagonal is set sizes."""
        n_texts, (shingle_ids, text_ids) = len(self.counts), self._sets()
        is_shared = np.bincount(shingle_ids) > 1
        cols = (np.cumsum(is_shared) - 1)[shingle_ids[is_shared[shingle_ids]]]
        rows = text_ids[is_shared[shingle_ids]]
        overlaps = np.zeros((n_texts, n_texts), np.int64)
        block_size = max(MAX_MATRIX_CELLS // n_texts, 1)
        for start, end in runs(cols // block_size):
            incidence = np.zeros((n_texts, cols[end - 1] % block_size + 1), np.float32)
            incidence[rows[start:end], cols[start:end] % block_size] = 1
            overlaps += (incidence @ incidence.T).astype(np.int64)
        np.fill_diagonal(overlaps, np.bincount(text_ids))
        return overlaps

    def differences(self) -> tuple[int, np.ndarray, np.ndarray]:
        """Return the first text's set size and each text's missing and extra shingle counts."""
        shingle_ids, text_ids = self._sets()
        set_sizes = np.bincount(text_ids)
        n_shared = np.bincount(
            text_ids[shingle_ids < set_sizes[0]], minlength=len(set_sizes)
        )
        return int(set_sizes[0]), set_sizes[0] - n_shared, set_sizes - n_shared

    def _sets(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (shingle id, text id) pairs in sorted order.

        Shingles are compared by their words, not by hash, and get ids in order of first occurrence.
        """
        n_texts = len(self.counts)
        shingle_ids = np.zeros(self.counts.sum(), np.int64)
        for word_ids in self._columns():
            shingle_ids = pd.factorize(
                shingle_ids * (len(self.vocabulary) + 1) + word_ids
            )[0]
        pair_keys = np.sort(
            shingle_ids * n_texts + np.repeat(np.arange(n_texts), self.counts)
        )
        return np.divmod(pair_keys[np.diff(pair_keys, prepend=-1) > 0], n_texts)

    def _columns(self) -> Iterator[np.ndarray]:
        """Yield every shingle's word id for each position in turn, or -1 past the end of a text."""
        starts = ranges(self.word_offsets[:-1], self.counts)
        ends = np.repeat(self.word_offsets[1:], self.counts)
        padded = np.append(self.words, np.full(self.width, -1))
        for position in range(self.width):
            yield np.where(starts + position < ends, padded[starts + position], -1)

    def _hashes(self) -> np.ndarray:
        """Return a 32-bit hash of every shingle, independent of the other texts in the batch."""
        data, offsets = flatten_bytes(self.vocabulary)
        byte_positions = ranges(np.zeros(len(offsets) - 1, np.int64), np.diff(offsets))
        byte_hashes = mix64(mix64((byte_positions * 256 + data + 1).astype(np.uint64)))
        word_hashes = np.append(
            np.add.reduceat(byte_hashes, offsets[:-1]), np.uint64(1)
        )
        hashes = np.uint64(0)
        for word_ids in self._columns():
            hashes = mix64(hashes + word_hashes[word_ids])
        return (hashes >> np.uint64(32)).astype(np.uint32)
