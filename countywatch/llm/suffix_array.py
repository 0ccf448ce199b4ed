"""Suffix array construction by Lyndon grouping, and duplicate window detection built on it.

See Baier, "Linear-time suffix sorting: a new approach for suffix array construction", CPM 2016.
"""

from __future__ import annotations

import numpy as np

from countywatch.llm.batches import lengths_to_offsets, ranges

WORD_BYTES = 8


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the suffix start positions in sorted order. Non-recursive, linear after one sort."""
    order = np.argsort(symbols)
    group_ids = np.zeros(len(symbols) + 1, np.int64)
    group_ids[order] = np.searchsorted(symbols[order], symbols[order]) + 1
    # The empty suffix acts as the sentinel and is the only member of the lowest group.
    group_ids, prev_smaller = _build_lyndon_groups(
        np.append(len(symbols), order), group_ids
    )
    return np.array(_sort_within_groups(group_ids, prev_smaller)[1:], np.int64)


def _build_lyndon_groups(
    initial_order: np.ndarray, initial_groups: np.ndarray
) -> tuple[list[int], list[int]]:
    """Refine groups of equal first symbol into groups of equal longest Lyndon prefix.

    A group's id is its first index in the order. Groups are processed from highest to lowest.
    Each member points to its previous smaller suffix and extends that suffix's prefix, which moves
    that suffix to a new group just above its old one. Returns the group ids and those pointers.
    """
    order = initial_order.tolist()
    group_ids = initial_groups.tolist()
    rank = np.argsort(initial_order).tolist()
    group_sizes = np.bincount(group_ids, minlength=len(group_ids)).tolist()
    prev_smaller = [-1] * len(group_ids)

    def split_groups(suffixes: list[int]) -> None:
        for suffix in suffixes:
            old_group = group_ids[suffix]
            group_sizes[old_group] -= 1
            new_rank = old_group + group_sizes[old_group]
            old_rank = rank[suffix]
            order[old_rank] = swapped = order[new_rank]
            rank[swapped], rank[suffix], order[new_rank] = old_rank, new_rank, suffix
        for suffix in suffixes:
            group_ids[suffix] += group_sizes[group_ids[suffix]]
        for suffix in suffixes:
            group_sizes[group_ids[suffix]] += 1

    group_end = len(order)
    while group_end > 1:
        group_start = group_ids[order[group_end - 1]]
        child_counts: dict[int, int] = {}
        for suffix in sorted(order[group_start:group_end]):
            # Index -1 wraps around to the empty suffix, which sorts before all others.
            parent = suffix - 1
            while group_ids[parent] >= group_start:
                parent = prev_smaller[parent]
            prev_smaller[suffix] = parent
            if parent >= 0:
                child_counts[parent] = child_counts.get(parent, 0) + 1
        if len(child_counts) == group_end - group_start:
            split_groups(list(child_counts))
        else:
            # Parents whose prefix is extended more often move to higher groups.
            parents_by_count: dict[int, list[int]] = {}
            for parent, count in child_counts.items():
                parents_by_count.setdefault(count, []).append(parent)
            for count in sorted(parents_by_count, reverse=True):
                split_groups(parents_by_count[count])
        group_end = group_start
    return group_ids, prev_smaller


def _sort_within_groups(group_ids: list[int], prev_smaller: list[int]) -> list[int]:
    """Induce each group's order from the already sorted suffixes after its members' prefixes."""
    suffix_array = [len(group_ids) - 1] * len(group_ids)
    next_slot = list(range(len(group_ids)))
    for next_suffix in suffix_array:
        suffix = next_suffix - 1
        while group_id := group_ids[suffix]:
            suffix_array[next_slot[group_id]] = suffix
            next_slot[group_id] += 1
            group_ids[suffix], suffix = 0, prev_smaller[suffix]
    return suffix_array


def mark_duplicate_windows(
    data: np.ndarray, offsets: np.ndarray, anchor_offsets: np.ndarray, window_size: int
) -> np.ndarray:
    """Return a mask of the bytes that start a ``window_size`` window occurring more than once.

    ``offsets`` delimits the segments in ``data``, and ``anchor_offsets`` locates the anchor in each
    segment. Equal windows have their anchors at the same relative position, so once the anchors are
    aligned to machine words, only word-aligned suffixes need sorting: every window is a prefix of
    such a suffix plus up to seven preceding bytes.
    """
    sizes = np.diff(offsets)
    padding = -anchor_offsets % WORD_BYTES
    word_offsets = lengths_to_offsets(-(-(padding + sizes) // WORD_BYTES)) + 1
    starts = word_offsets[:-1] * WORD_BYTES + padding
    positions = ranges(starts, sizes)
    aligned = np.zeros(
        (word_offsets[-1] + window_size // WORD_BYTES + 1) * WORD_BYTES, np.uint8
    )
    aligned[positions] = data
    words = aligned.view(">u8").astype(np.uint64)
    is_window_start, is_duplicate = np.zeros((2, len(aligned)), bool)
    is_window_start[ranges(starts, sizes - window_size + 1)] = True

    suffix_array = build_suffix_array(words[: word_offsets[-1]])
    lcp = _compute_lcp_array(words, suffix_array, window_size)
    for prefix_len in range(WORD_BYTES):
        mask = is_window_start[suffix_array * WORD_BYTES - prefix_len]
        suffixes = suffix_array[mask]
        lcp_intervals = np.cumsum(lcp < window_size - prefix_len)[mask]
        prefixes = words[suffixes - 1] & np.uint64(256**prefix_len - 1)
        order = np.lexsort((prefixes, lcp_intervals))
        matches = np.flatnonzero(
            (np.diff(prefixes[order]) == 0) & (np.diff(lcp_intervals) == 0)
        )
        is_duplicate[
            suffixes[order[np.append(matches, matches + 1)]] * WORD_BYTES - prefix_len
        ] = True
    return is_duplicate[positions]


def _compute_lcp_array(
    words: np.ndarray, suffix_array: np.ndarray, limit: int
) -> np.ndarray:
    """Return each suffix's longest common prefix (LCP) length in bytes with the previous suffix.

    Comparison stops once at least ``limit`` bytes match.
    """
    lcp = np.full(len(suffix_array), limit)
    lcp[0] = 0
    byte_thresholds = 256 ** np.arange(WORD_BYTES, dtype=np.uint64)
    active = np.arange(1, len(suffix_array))
    for word_index in range(-(-limit // WORD_BYTES)):
        diff_bits = (
            words[suffix_array[active] + word_index]
            ^ words[suffix_array[active - 1] + word_index]
        )
        is_mismatch = diff_bits > 0
        unmatched_bytes = np.searchsorted(
            byte_thresholds, diff_bits[is_mismatch], "right"
        )
        lcp[active[is_mismatch]] = (word_index + 1) * WORD_BYTES - unmatched_bytes
        active = active[~is_mismatch]
    return lcp
