"""Byte-level BPE vocabulary, with pre-tokenization and byte pair merging."""

from __future__ import annotations

import base64
import functools
import heapq
from array import array
from collections.abc import Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import SparkSession

VOCABULARY_FILE = "byte_bpe_50k.tiktoken"

# The pre-tokenization pattern used to build the rank files. It has no lookbehind, its matches are
# contiguous, and the end of a match depends on at most LOOKAHEAD following characters.
PRE_TOKEN_PATTERN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
LOOKAHEAD = 2

MAX_CACHE_ENTRIES = 400_000
MAX_CACHED_PIECE_LENGTH = 64


class Vocabulary:
    """A BPE vocabulary parsed from ``<base64 token> <rank>`` lines. Must include all 256 bytes."""

    def __init__(self, rank_lines: bytes) -> None:
        entries = (line.split() for line in rank_lines.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        tokens_by_rank = {rank: token for token, rank in self.ranks.items()}
        self.tokens = pa.array(
            map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.binary()
        )
        self._packed_ids = _PreTokenCache(self)

    def encode(self, pieces: Iterable[str]) -> np.ndarray:
        """Encode a sequence of pre-tokens as a flat array of token ids."""
        return np.frombuffer(
            b"".join(map(self._packed_ids.__getitem__, pieces)), np.int32
        )

    def counts(self, pieces: Iterable[str]) -> np.ndarray:
        """Return the token count of each pre-token."""
        return get_lengths(map(self._packed_ids.__getitem__, pieces)) // 4

    def merge(self, piece: bytes) -> list[int]:
        """Apply BPE merges in O(n log n), lowest rank first with ties broken left to right."""
        get_rank, size = self.ranks.get, len(piece)
        if piece in self.ranks:
            return [self.ranks[piece]]
        ends = list(range(1, size + 2))
        prev_starts = list(range(-1, size))
        merge_heap = [
            (rank, i, i + 2)
            for i in range(size - 1)
            if (rank := get_rank(piece[i : i + 2])) is not None
        ]
        heapq.heapify(merge_heap)
        while merge_heap:
            _, start, end = heapq.heappop(merge_heap)
            middle = ends[start]
            if ends[middle] != end:
                continue
            # Set the merged right part's end to ``size`` to invalidate its remaining heap entries.
            ends[start], ends[middle], prev_starts[end] = end, size, start
            if (
                start
                and (rank := get_rank(piece[prev_starts[start] : end])) is not None
            ):
                heapq.heappush(merge_heap, (rank, prev_starts[start], end))
            if end < size and (rank := get_rank(piece[start : ends[end]])) is not None:
                heapq.heappush(merge_heap, (rank, start, ends[end]))
        token_ids, start = [], 0
        while start < size:
            token_ids.append(get_rank(piece[start : (start := ends[start])]))
        return token_ids


class _PreTokenCache(dict):
    """A bounded cache of packed token ids by pre-token. Cache hits run no Python code."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.merge = vocabulary.merge

    def __missing__(self, piece: str) -> bytes:
        packed_ids = array("i", self.merge(piece.encode())).tobytes()
        if len(self) >= MAX_CACHE_ENTRIES:
            # Evict the newest entries, since frequent pre-tokens tend to be cached early.
            for _ in range(MAX_CACHE_ENTRIES // 4):
                self.popitem()
        if len(piece) <= MAX_CACHED_PIECE_LENGTH:
            self[piece] = packed_ids
        return packed_ids


def get_lengths(items: Iterable) -> np.ndarray:
    """Return the length of each item."""
    return np.fromiter(map(len, items), np.int64)


def broadcast_ranks(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a rank file's contents so that executors do not need access to the path."""
    return spark.sparkContext.broadcast(Path(path).read_bytes())


@functools.lru_cache(maxsize=1)
def load_vocabulary(rank_lines: bytes) -> Vocabulary:
    """Load the vocabulary once per worker process, so its cache is reused across tasks."""
    return Vocabulary(rank_lines)
