"""Character-level PII tagging of full texts with sliding windows and span overlap resolution."""

from __future__ import annotations

import bisect
import functools
import string
import sys
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from countywatch.llm.batches import lengths_to_offsets, ranges
from countywatch.llm.lstm_crf import BiLstmCrf, fit
from countywatch.llm.pii_patterns import PII_KINDS, Span, sort_spans, find_pattern_spans

# ASCII letters are lowercased. All digits map to "0", and all other letters to "é".
ALPHABET = " \n0" + string.ascii_lowercase + string.punctuation + "é"
EMBEDDING_SIZE = 8
BATCH_SIZE = 48
INFERENCE_BATCH_SIZE = 512

Example = tuple[str, Sequence[Span]]


class SpanCandidate(NamedTuple):
    """A span predicted in one window. ``cut`` means a window boundary may have truncated it."""

    span: Span
    score: float
    cut: bool


@dataclass(frozen=True)
class Tagger:
    """A BiLSTM-CRF with its PII kinds, shortest training span length and sliding window settings."""

    network: BiLstmCrf
    kinds: tuple[str, ...]
    shortest: int
    window: int = 384
    overlap: int = 48

    @classmethod
    def train(
        cls,
        examples: Sequence[Example],
        hidden_size: int = 16,
        steps: int = 500,
        seed: int = 0,
    ) -> Tagger:
        """Train a tagger on short texts and their labelled spans."""
        seq_len = max(len(text) for text, _ in examples) + 1
        char_ids = _encode_chars("".join(text.ljust(seq_len) for text, _ in examples))
        all_spans = [span for _, spans in examples for span in spans]
        kinds = (
            *PII_KINDS,
            *sorted({span.kind for span in all_spans} - set(PII_KINDS)),
        )
        tags = np.zeros((len(examples), seq_len), np.uint8)
        for row, (_, spans) in zip(tags, examples):
            for start, end, kind in spans:
                if not row[start:end].any():
                    row[start:end] = 2 * kinds.index(kind) + 2
                    row[start] -= 1
        network = BiLstmCrf.initial(
            len(ALPHABET), len(kinds), EMBEDDING_SIZE, hidden_size, seed
        )
        network = fit(
            network, char_ids.reshape(tags.shape).T, tags.T, steps, BATCH_SIZE, seed
        )
        return cls(
            network, kinds, min((end - start for start, end, _ in all_spans), default=1)
        )

    def find(self, texts: Sequence[str]) -> Iterator[tuple[list[Span], list[Span]]]:
        """For each text, yield its regex spans and the combined regex and model spans."""
        candidates = self.propose(texts)
        for text_idx, text in enumerate(texts):
            pattern_spans = find_pattern_spans(text)
            model_spans = resolve_overlaps(
                text, candidates.get(text_idx, []), pattern_spans, self.shortest
            )
            yield pattern_spans, sort_spans(pattern_spans + model_spans)

    def propose(self, texts: Sequence[str]) -> dict[int, list[SpanCandidate]]:
        """Decode every window of every text and return the candidate spans keyed by text index."""
        stride = self.window - self.overlap
        lengths = np.array([len(text) for text in texts])
        n_windows = np.maximum(-(-(lengths - self.overlap) // stride), 1)
        padded_lengths = n_windows * stride + self.overlap
        char_ids = _encode_chars("".join(map(str.ljust, texts, padded_lengths)))
        windows = np.lib.stride_tricks.sliding_window_view(char_ids, self.window)
        text_indices = np.repeat(np.arange(len(texts)), n_windows)
        starts = ranges(np.zeros_like(n_windows), n_windows) * stride
        global_starts = lengths_to_offsets(padded_lengths)[text_indices] + starts

        candidates = defaultdict(list)
        for batch_start in range(0, len(global_starts), INFERENCE_BATCH_SIZE):
            batch = windows[
                global_starts[batch_start : batch_start + INFERENCE_BATCH_SIZE]
            ]
            for i, (start, end, kind), score in self._spans(batch):
                text_idx = int(text_indices[batch_start + i])
                offset = int(starts[batch_start + i])
                span = Span(
                    offset + start, min(offset + end, len(texts[text_idx])), kind
                )
                margin = self.overlap // 2
                truncated = (offset > 0 and start < margin) or (
                    offset + self.window < len(texts[text_idx])
                    and end > self.window - margin
                )
                candidates[text_idx].append(SpanCandidate(span, score, truncated))
        return candidates

    def _spans(self, windows: np.ndarray) -> Iterator[tuple[int, Span, float]]:
        """Yield each span with its window index and its score gain over leaving it untagged."""
        scores = self.network.emissions(np.ascontiguousarray(windows.T, np.intp))
        tags = np.pad(self.network.decode(scores), ((0, 1), (0, 0)))
        for start, window_idx in np.argwhere(tags & 1).tolist():
            begin_tag = int(tags[start, window_idx])
            end = (
                start
                + 1
                + int(np.argmax(tags[start + 1 :, window_idx] != begin_tag + 1))
            )
            span_scores = scores[start:end, :, window_idx]
            gain = (
                span_scores[np.arange(end - start), tags[start:end, window_idx]]
                - span_scores[:, 0]
            )
            yield window_idx, Span(start, end, self.kinds[begin_tag // 2]), float(
                gain.sum()
            )


def resolve_overlaps(
    text: str,
    candidates: Sequence[SpanCandidate],
    fixed_spans: Sequence[Span],
    min_length: int = 1,
) -> list[Span]:
    """Select the best-scoring set of candidates that overlap neither each other nor ``fixed_spans``.

    A span near a window boundary was predicted with little context, so it needs an overlapping span
    of the same kind from the adjacent window; the two are merged if both are truncated. Spans that
    are shorter than ``min_length``, or that start or end inside a word, are dropped.
    """
    if not candidates:
        return []
    occupied = np.zeros(len(text), bool)
    for start, end, _ in fixed_spans:
        occupied[start:end] = True
    intervals = sorted(
        (span.end, score, span)
        for span, score in _merge_truncated_spans(candidates)
        if _is_plausible(text, span, min_length)
        and not occupied[span.start : span.end].any()
    )
    ends = [end for end, _, _ in intervals]
    predecessors = [bisect.bisect_right(ends, span.start) for _, _, span in intervals]
    best_scores = [0.0]
    for (_, score, _), predecessor in zip(intervals, predecessors):
        best_scores.append(max(best_scores[-1], best_scores[predecessor] + score))
    selected, i = [], len(intervals)
    while i:
        if best_scores[i] > best_scores[i - 1]:
            selected.append(intervals[i - 1][2])
            i = predecessors[i - 1]
        else:
            i -= 1
    return selected


def _merge_truncated_spans(
    candidates: Sequence[SpanCandidate],
) -> Iterator[tuple[Span, float]]:
    yield from ((span, score) for span, score, truncated in candidates if not truncated)
    for kind in {c.span.kind for c in candidates}:
        merged, total_score = None, 0.0
        for span, score, _ in sorted(
            c for c in candidates if c.cut and c.span.kind == kind
        ):
            if merged and span.start < merged.end:
                merged = merged._replace(end=max(merged.end, span.end))
                total_score = total_score + score
                yield merged, total_score
            else:
                merged, total_score = span, score


def _is_plausible(text: str, span: Span, min_length: int) -> bool:
    def is_inside_word(offset: int) -> bool:
        pair = text[max(offset - 1, 0) : offset + 1]
        return len(pair) == 2 and pair.isascii() and pair.isalnum()

    return span.end - span.start >= min_length and not any(
        map(is_inside_word, span[:2])
    )


def _encode_chars(text: str) -> np.ndarray:
    return _build_char_lookup()[np.frombuffer(text.encode("utf-32-le"), "<u4")]


@functools.cache
def _build_char_lookup() -> np.ndarray:
    table = np.full(sys.maxunicode + 1, ALPHABET.index("é"), np.uint8)
    for character in map(chr, range(1 << 16)):
        if character.isascii() and character.lower() in ALPHABET:
            table[ord(character)] = ALPHABET.index(character.lower())
        elif not character.isalpha():
            replacement = (
                "0" if character.isdigit() else " " if character.isspace() else "*"
            )
            table[ord(character)] = ALPHABET.index(replacement)
    return table
