"""An exact similarity self-join for Levenshtein distance up to 2.

Split the shorter of two strings into segments. Two edits affect at most two segments, so all the
others appear in the longer string, shifted by at most two positions. A string's *signatures* are
therefore its hashes with two segments omitted, and only strings that share a signature are
compared. With three segments this is Pass-Join (Li, Deng, Wang and Feng, VLDB 2012).

Strings with a common suffix fall into the same bucket, since they differ only in the omitted
segments. An oversized bucket is refined instead of compared: its two omitted segments are halved,
and its signatures are recomputed with only two of the four halves omitted. No pairs are lost,
because all strings in a bucket are refined together.

Each string has twelve signatures, most of which match nothing. Regular blocks are therefore
partitioned by block before signatures are generated, and only the signatures of hot blocks and
oversized buckets are shuffled.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    explode_outer,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    left,
    levenshtein,
    lit,
    pmod,
    sequence,
    struct,
    substr,
    when,
    xxhash64,
)

from countywatch.operators.ordered import MIN_HOT_ROWS
from countywatch.operators.reshape import union_all_by_name
from countywatch.runtime import materialize, get_parallelism, repartition_small_scan

MAX_DISTANCE = 2
INITIAL_SEGMENT_COUNT = MAX_DISTANCE + 1


def find_similar_pairs(
    df: DataFrame,
    blocking_key: str,
    text: str,
    max_bucket_size: int = 64,
    min_hot_rows: int = MIN_HOT_ROWS,
) -> DataFrame:
    """All pairs of different texts in the same block that are at most two edits apart.

    Returns ``block``, ``text_a`` before ``text_b``, and ``distance``. ``bucket_size`` and
    ``min_hot_rows`` affect only how the work is shared out, never the result.
    """
    texts_df = (
        df.select(col(blocking_key).alias("block"), col(text).alias("text"))
        .dropna()
        .distinct()
    )
    texts_df = materialize(texts_df, "texts")
    is_hot = col("block").isin(_find_hot_blocks(texts_df, min_hot_rows))
    local_results_df = materialize(
        _compare_within_blocks(texts_df.filter(~is_hot), max_bucket_size), "found"
    )
    deferred_df = local_results_df.filter(isnull("owner")).drop("owner")
    signatures_df = _build_initial_signatures(
        repartition_small_scan(texts_df.filter(is_hot), "text")
    ).unionByName(deferred_df)
    num_segments = INITIAL_SEGMENT_COUNT
    final_signature_dfs = []
    while True:
        oversized_df = materialize(
            _find_oversized_buckets(signatures_df, max_bucket_size), "crowded"
        )
        flagged_df = signatures_df.join(oversized_df, "signature", "left")
        # Once only single characters are omitted, an oversized bucket consists of true matches.
        is_splittable = isnotnull("shards") & (col("bucket_length") > num_segments)
        final_signature_dfs.append(flagged_df.filter(~is_splittable))
        if oversized_df.filter(is_splittable).isEmpty():
            break
        half_segments = [
            2 * col(segment) + half
            for segment in ("first", "second")
            for half in (0, 1)
        ]
        refined_df = _explode_segment_pairs(
            flagged_df.filter(is_splittable), half_segments
        ).distinct()
        num_segments *= 2
        signatures_df = _build_signatures(
            repartition_small_scan(materialize(refined_df, "guesses"), "text"),
            num_segments,
        )

    pairs_df = union_all_by_name(
        [
            local_results_df.select("block", "owner", "text").dropna(),
            _bucket_pairs(union_all_by_name(final_signature_dfs)),
        ]
    )
    distances_df = pairs_df.select(
        "block",
        least("owner", "text").alias("text_a"),
        greatest("owner", "text").alias("text_b"),
        _edit_distance_to_owner().alias("distance"),
    )
    return (
        distances_df.filter(col("distance") > 0)
        .distinct()
        .withColumnRenamed("block", blocking_key)
    )


def _get_block_partition_count(texts_df: DataFrame) -> int:
    """Return twice the usual partition count, since blocks distribute less evenly than rows."""
    return 2 * get_parallelism(texts_df.sparkSession)


def _find_hot_blocks(texts_df: DataFrame, min_hot_rows: int) -> list:
    """Return the largest blocks with at least ``min_hot_rows`` rows.

    Taking up to one per partition means no block past that limit exceeds an average partition.
    """
    counts_df = texts_df.groupBy("block").count().filter(col("count") >= min_hot_rows)
    return [
        row.block
        for row in counts_df.orderBy(desc("count")).take(
            _get_block_partition_count(texts_df)
        )
    ]


def _compare_within_blocks(texts_df: DataFrame, max_bucket_size: int) -> DataFrame:
    """Generate signatures and compare the strings of each block within a single task.

    Returns a signature row once for each ``owner`` in its bucket that it matches. Rows in an
    oversized bucket are all returned uncompared, with a null ``owner``.
    """
    bucket_window = Window.partitionBy("signature", "block")
    is_oversized = col("size") > max_bucket_size
    owners = collect_list(when(col("owns") & ~is_oversized, col("text"))).over(
        bucket_window
    )
    return (
        _build_initial_signatures(
            texts_df.repartition(_get_block_partition_count(texts_df), "block")
        )
        .withColumn("size", count("*").over(bucket_window))
        .filter(col("size") > 1)
        .withColumn("owners", owners)
        .withColumn("owner", explode_outer("owners"))
        .filter(is_oversized | (_edit_distance_to_owner() > 0))
        .drop("size", "owners")
    )


def _build_initial_signatures(texts_df: DataFrame) -> DataFrame:
    """Build the signatures for the initial segmentation, before any segment is halved."""
    # Each edit pattern assumes a string ``growth`` characters shorter was edited in two segments.
    with_growth_df = texts_df.withColumn(
        "growth", explode(sequence(lit(0), lit(MAX_DISTANCE)))
    )
    edit_patterns_df = _explode_segment_pairs(
        with_growth_df, [lit(segment) for segment in range(INITIAL_SEGMENT_COUNT)]
    )
    return _build_signatures(edit_patterns_df, INITIAL_SEGMENT_COUNT)


def _explode_segment_pairs(
    edit_patterns_df: DataFrame, segments: Sequence[Column]
) -> DataFrame:
    """Explode each row into one row per (``first``, ``second``) combination of ``segments``."""
    segment_pairs = [
        struct(first.alias("first"), second.alias("second"))
        for first, second in itertools.combinations(segments, 2)
    ]
    return edit_patterns_df.select(
        "block", "text", "growth", inline(array(*segment_pairs))
    )


def _build_signatures(edit_patterns_df: DataFrame, num_segments: int) -> DataFrame:
    """Build a signature for each possible shift of the substring between the two omitted segments.

    ``owns`` is true for the signatures with zero growth and zero shift.
    """
    first, second, shift, growth, length = map(
        col, ("first", "second", "shift", "growth", "length")
    )

    def get_offset(segment: Column) -> Column:
        return (segment.cast("bigint") * length / num_segments).cast("int")

    shifts = when(second > first + 1, sequence(growth - 1, lit(1))).otherwise(lit([0]))
    signature = xxhash64(
        "block",
        lit(num_segments),
        length,
        first,
        second,
        left("text", get_offset(first)),
        substr(
            "text",
            get_offset(first + 1) + shift + 1,
            get_offset(second) - get_offset(first + 1),
        ),
        substr("text", get_offset(second + 1) + growth + 1),
    )
    return (
        edit_patterns_df.withColumn("length", F.length("text") - growth)
        .withColumn("shift", explode(shifts))
        .withColumns({"signature": signature, "owns": (shift == 0) & (growth == 0)})
        .drop("shift")
    )


def _find_oversized_buckets(signed: DataFrame, max_bucket_size: int) -> DataFrame:
    """Return the oversized buckets that have an owner, with the number of ``shards`` each needs."""
    buckets_df = signed.groupBy("signature").agg(
        count("*").alias("size"),
        ceil(count_if("owns") / max_bucket_size).alias("shards"),
        F.max("length").alias("bucket_length"),
    )
    return buckets_df.filter(
        (col("size") > max_bucket_size) & (col("shards") > 0)
    ).drop("size")


def _bucket_pairs(signed: DataFrame) -> DataFrame:
    """Join each bucket's owners to its strings as candidate pairs, sharding oversized buckets."""
    num_shards = coalesce("shards", lit(1))
    owners_df = signed.filter("owns").select(
        "signature",
        "block",
        pmod(xxhash64("text"), num_shards).alias("shard"),
        col("text").alias("owner"),
    )
    probes_df = signed.select(
        "signature",
        "block",
        explode(sequence(lit(0), num_shards - 1)).alias("shard"),
        "text",
    )
    # Force a sort-merge join: Spark assumes one signature per string and might broadcast a side.
    pairs_df = owners_df.join(probes_df.hint("merge"), ["signature", "block", "shard"])
    return pairs_df.select("block", "owner", "text")


def _edit_distance_to_owner() -> Column:
    """Return the edit distance between ``owner`` and ``text``, or -1 if it is more than two.

    Equal-length strings are paired in both directions, so one direction returns null.
    """
    is_canonical_order = (col("owner") < col("text")) | (
        F.length("owner") < F.length("text")
    )
    return when(is_canonical_order, levenshtein("owner", "text", MAX_DISTANCE))
