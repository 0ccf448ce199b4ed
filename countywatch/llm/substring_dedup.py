"""Exact substring deduplication: remove long repeated byte strings using suffix arrays.

A corpus is too large to suffix-sort in one task, so it is partitioned to co-locate equal windows:

1. A window's *anchor* (minimizer) is its substring with the smallest hash, so it depends only on
   the window. Consecutive windows with the same anchor form a *segment*.
2. A segment with a unique anchor cannot contain a duplicate, so only the others are extracted.
3. Identical segments are deduplicated and counted. The distinct ones are partitioned by anchor, and
   each task builds suffix arrays over batches of a few hundred kilobytes.
4. Hot anchors, which have too many distinct segments for that, are reprocessed with longer anchors.
   The last pass uses whole windows as anchors, each of which has a single distinct segment.

Hashes only determine partitioning. Windows are compared for equality by their bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_distinct,
    inline,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    substr,
    when,
    xxhash64,
)

from countywatch.llm.batches import (
    Batches,
    flatten_bytes,
    ranges,
    find_run_starts,
    mix64,
    split_batches_by_size,
    align_batches_to_groups,
)
from countywatch.llm.corpus import (
    ROW_KEY,
    checkpoint,
    read_documents,
    row_key_columns,
    texts,
)
from countywatch.llm.suffix_array import WORD_BYTES, mark_duplicate_windows
from countywatch.operators.joins import salted_join
from countywatch.runtime import get_parallelism

ANCHOR_BATCH_BYTES = 1 << 16
READ_BATCH_BYTES = 1 << 22
SORT_BATCH_BYTES = 1 << 17
SEGMENT_KEY = ["segment_id", "segment_hash"]


def remove_duplicate_substrings(
    documents: DataFrame, min_bytes: int = 200, max_segments: int = 256
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the removed ``spans`` and the ``kept`` bytes for each row.

    A byte of the UTF-8 text is removed if it is part of a ``min_bytes``-long substring that also
    occurs elsewhere, in the same row or another. All occurrences are removed, including the first.
    Spans are maximal and sorted, and may split a multi-byte character. Null or empty text has zero
    bytes. Null ids are passed through, and duplicate rows count as duplicate text.

    ``max_segments`` limits the distinct segments per anchor that a task may receive. It affects
    only how the work is partitioned, never the result.
    """
    if min_bytes < WORD_BYTES:
        raise ValueError(f"repeats must have at least {WORD_BYTES} bytes")
    text_bytes = col("text").cast("binary").alias("bytes")
    rows_df = texts(documents).select("doc_id", *row_key_columns(), text_bytes)
    source_df = rows_df.select(*ROW_KEY, "bytes", lit(1).cast("long").alias("copies"))
    anchor_lengths = [min_bytes // 3, min_bytes]
    spans_df = _merge_overlapping_ranges(
        _find_duplicate_ranges(source_df, min_bytes, anchor_lengths, max_segments)
    )

    def remove_spans(batches: Batches) -> Batches:
        for batch in split_batches_by_size(batches, "bytes", READ_BATCH_BYTES):
            cleaned = []
            for data, spans in zip(
                batch["bytes"].to_pylist(), batch["spans"].to_pylist()
            ):
                bounds = [
                    0,
                    *(bound for span in spans for bound in span.values()),
                    len(data),
                ]
                retained_ranges = zip(bounds[::2], bounds[1::2])
                cleaned.append(
                    b"".join(data[start:end] for start, end in retained_ranges)
                )
            yield batch.drop_columns("bytes").append_column(
                "kept", pa.array(cleaned, pa.binary())
            )

    joined_df = rows_df.join(checkpoint(spans_df, "spans"), ROW_KEY, "left").select(
        "doc_id",
        length("bytes").cast("long").alias("n_bytes"),
        coalesce("spans", array()).alias("spans"),
        "bytes",
    )
    return joined_df.mapInArrow(
        remove_spans, joined_df.withColumnRenamed("bytes", "kept").schema.toNullable()
    )


def _find_duplicate_ranges(
    source_df: DataFrame, window_size: int, anchor_lengths: list[int], max_segments: int
) -> DataFrame:
    """Return possibly overlapping ``start``/``end`` ranges covering each row's duplicate bytes."""
    anchor_length, *remaining_lengths = anchor_lengths
    occurrences_df = checkpoint(
        _extract_segments(
            source_df, _find_candidate_segments(source_df, window_size, anchor_length)
        ),
        "cuts",
    )
    segments_df = (
        occurrences_df.groupBy(*SEGMENT_KEY, "anchor", "lead", "bytes")
        .agg(F.sum("copies").alias("copies"))
        .withColumnsRenamed(dict(zip(SEGMENT_KEY, ROW_KEY)))
    )

    hot_anchors_df = occurrences_df.groupBy("anchor").agg(
        count_distinct(*SEGMENT_KEY).alias("size")
    )
    hot_anchors_df = checkpoint(
        hot_anchors_df.filter(
            lit(bool(remaining_lengths)) & (col("size") > max_segments)
        ),
        "hot",
    )
    if hot_anchors_df.isEmpty():
        ranges_df = _sort_segments(segments_df, window_size)
    else:
        flagged_df = checkpoint(
            salted_join(segments_df, hot_anchors_df, ["anchor"], "row_id", "left"),
            "marked",
        )
        ranges_df = _sort_segments(
            flagged_df.filter(col("size").isNull()), window_size
        ).unionByName(
            _find_duplicate_ranges(
                flagged_df.filter(col("size").isNotNull()),
                window_size,
                remaining_lengths,
                max_segments,
            )
        )

    ranges_df = checkpoint(ranges_df, "repeats").toDF(*SEGMENT_KEY, "start", "end")
    offsets_df = occurrences_df.select(*ROW_KEY, *SEGMENT_KEY, "offset")
    return salted_join(
        offsets_df, ranges_df, SEGMENT_KEY, xxhash64(*ROW_KEY, "offset")
    ).select(
        *ROW_KEY,
        *((col(bound) + col("offset")).alias(bound) for bound in ("start", "end")),
    )


def _find_candidate_segments(
    source_df: DataFrame, window_size: int, anchor_length: int
) -> DataFrame:
    """Collect the ``segments`` of each source row whose anchor occurs more than once."""

    def compute_segments(batches: Batches) -> Batches:
        for batch in split_batches_by_size(batches, "bytes", READ_BATCH_BYTES):
            row_indices, segment_cols = find_segments(
                *flatten_bytes(batch["bytes"]), window_size, anchor_length
            )
            source_cols = {
                name: batch[name].take(row_indices) for name in [*ROW_KEY, "copies"]
            }
            yield pa.record_batch(source_cols | segment_cols)

    schema = "row_id long, row_hash long, copies long, anchor long, offset int, size int, lead int"
    segments_df = source_df.select(*ROW_KEY, "copies", "bytes").mapInArrow(
        compute_segments, schema
    )
    segments_df = checkpoint(segments_df, "anchors")
    anchor_counts_df = segments_df.groupBy("anchor").agg(F.sum("copies").alias("total"))
    shared_anchors_df = checkpoint(
        anchor_counts_df.filter(col("total") > 1).select("anchor"), "shared"
    )
    segment = struct("offset", "size", "lead", "anchor")
    candidates_df = (
        salted_join(
            segments_df, shared_anchors_df, ["anchor"], xxhash64(*ROW_KEY, "offset")
        )
        .groupBy(*ROW_KEY)
        .agg(sort_array(collect_set(segment)).alias("segments"))
    )
    return checkpoint(candidates_df, "segments")


def find_segments(
    data: np.ndarray, offsets: np.ndarray, window_size: int, anchor_length: int
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Return each segment's row index and its ``anchor``, ``offset``, ``size`` and ``lead``."""
    blocks = _iter_anchor_runs(data, window_size, anchor_length)
    run_starts, anchor_positions, hashes = map(np.concatenate, zip(*blocks))
    starts = np.union1d(run_starts[find_run_starts(anchor_positions)], offsets)
    starts, last_window_starts = starts[:-1], starts[1:] - 1
    row_indices = np.searchsorted(offsets, starts, "right") - 1
    sizes = (
        np.minimum(last_window_starts + window_size, offsets[row_indices + 1]) - starts
    )
    starts, row_indices, sizes = (
        column[sizes >= window_size] for column in (starts, row_indices, sizes)
    )
    run_indices = np.searchsorted(run_starts, starts, "right") - 1
    return row_indices, {
        "anchor": hashes[run_indices].view(np.int64),
        "offset": (starts - offsets[row_indices]).astype(np.int32),
        "size": sizes.astype(np.int32),
        "lead": (anchor_positions[run_indices] - starts).astype(np.int32),
    }


def _iter_anchor_runs(
    data: np.ndarray, window_size: int, anchor_length: int
) -> Iterator[tuple]:
    """Yield, per block, the windows where the anchor changes and each anchor's position and hash."""
    padded = np.append(data, np.zeros(window_size, np.uint8))
    for start in range(0, len(data) + 1, ANCHOR_BATCH_BYTES):
        block = padded[start : start + ANCHOR_BATCH_BYTES + window_size - 1].astype(
            np.uint64
        )
        hashes = _sliding_window_reduce(
            block, anchor_length, lambda a, b: mix64(mix64(a) + b)
        )
        # Pack the position into the low bits so that hash ties resolve to the leftmost anchor.
        packed = hashes << np.uint64(32) | np.arange(len(hashes), dtype=np.uint64)
        positions = _sliding_window_reduce(
            packed, window_size - anchor_length + 1, np.minimum
        ).astype(np.int32)
        run_starts = find_run_starts(positions)
        yield run_starts + start, positions[run_starts] + np.int64(start), hashes[
            positions[run_starts]
        ]


def _sliding_window_reduce(
    values: np.ndarray, width: int, combine: Callable
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, doubling the covered width on each pass."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values


def _extract_segments(source_df: DataFrame, candidates_df: DataFrame) -> DataFrame:
    """Return one row per candidate segment, with its bytes and a 128-bit key of bytes and lead.

    Duplicate rows are collapsed in the shuffle that the join already requires.
    """
    segments_df = (
        source_df.groupBy(*ROW_KEY)
        .agg(F.sum("copies").alias("copies"), any_value("bytes").alias("bytes"))
        .join(candidates_df, ROW_KEY)
        .select(*ROW_KEY, "copies", "bytes", inline("segments"))
        .withColumn("bytes", substr("bytes", col("offset") + 1, "size"))
    )
    return segments_df.withColumns(
        {
            "segment_id": xxhash64("bytes", "lead"),
            "segment_hash": xxhash64("anchor", "bytes"),
        }
    )


def _sort_segments(segments_df: DataFrame, window_size: int) -> DataFrame:
    """Suffix-sort the segments and return the range covered by each one's duplicate windows.

    The range is contiguous because every window in a segment contains the anchor.
    """

    def find_ranges(batches: Batches) -> Batches:
        for batch in align_batches_to_groups(
            split_batches_by_size(batches, "bytes", SORT_BATCH_BYTES), ["anchor"]
        ):
            data, offsets = flatten_bytes(batch["bytes"])
            is_duplicate = mark_duplicate_windows(
                data, offsets, batch["lead"].to_numpy(), window_size
            )
            has_copies = batch["copies"].to_numpy() > 1
            is_duplicate[
                ranges(
                    offsets[:-1][has_copies],
                    np.diff(offsets)[has_copies] - window_size + 1,
                )
            ] = True
            starts = np.flatnonzero(is_duplicate)
            bounds = np.searchsorted(starts, offsets)
            row_indices = np.flatnonzero(np.diff(bounds))
            yield pa.record_batch(
                {name: batch[name].take(row_indices) for name in ROW_KEY}
                | {
                    "start": starts[bounds[row_indices]] - offsets[row_indices],
                    "end": starts[bounds[row_indices + 1] - 1]
                    + window_size
                    - offsets[row_indices],
                }
            )

    return (
        segments_df.select(*ROW_KEY, "anchor", "lead", "copies", "bytes")
        .repartition(get_parallelism(segments_df.sparkSession), "anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(find_ranges, "row_id long, row_hash long, start long, end long")
    )


def _merge_overlapping_ranges(ranges_df: DataFrame) -> DataFrame:
    """Merge each source row's overlapping or adjacent ranges into a sorted ``spans`` array."""
    window_spec = Window.partitionBy(*ROW_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    span_start = when(col("start") > coalesce(prev_max_end, lit(-1)), col("start"))
    return (
        ranges_df.withColumn("opening", span_start)
        .withColumn("start", F.max("opening").over(window_spec))
        .groupBy(*ROW_KEY, "start")
        .agg(F.max("end").alias("end"))
        .groupBy(*ROW_KEY)
        .agg(sort_array(collect_list(struct("start", "end"))).alias("spans"))
    )


def repeats_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document removal stats for 200-byte duplicates and a digest of the kept bytes."""
    return remove_duplicate_substrings(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )
