"""Exact deduplication by merging sorted runs of digests over binomial trees.

Digests are partitioned evenly across ``fan_in ** rounds`` nodes, and each node sorts its partition
into a run. In round ``r``, nodes whose ids differ only in digit ``r`` exchange runs: each sends the
others one slice of its digest range and merges the slices it receives. Each range is thus reduced
over its own binomial tree, and no node, including the roots, holds more data than it started with.
Every merge deduplicates, so even a text with a billion copies reaches a node at most ``fan_in``
times.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    concat,
    lit,
    lower,
    lpad,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sha2,
    substring,
    unhex,
    when,
    xxhash64,
)

from countywatch.llm.batches import flatten_bytes, find_run_starts
from countywatch.llm.corpus import (
    ROW_KEY,
    checkpoint,
    select_rows_by_key,
    row_key_columns,
    texts,
)
from countywatch.operators.joins import salted_join
from countywatch.runtime import get_parallelism
from countywatch.sources.tables import read_table

DIGEST_BYTES = 32
FINGERPRINT_BYTES = DIGEST_BYTES + 16
ID_FIELDS = ["unnamed", "rank", "serial"]
ENTRY_DTYPE = np.dtype(
    [
        ("fingerprint", f"S{FINGERPRINT_BYTES}"),
        *((name, "i8") for name in [*ID_FIELDS, "size"]),
    ]
)


def sha256(text: Column) -> Column:
    """Return the SHA-256 digest of ``text`` as 32 raw bytes."""
    return unhex(sha2(text, 256))


def group_exact_duplicates(
    documents: DataFrame,
    keep_largest: bool = False,
    fan_in: int = 4,
    run_rows: int = 500_000,
    compare_texts: bool = True,
    digest: Callable[[Column], Column] = sha256,
) -> DataFrame:
    """Group rows with identical text and mark the one to keep in each group.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``digest`` and the ``ROW_KEY`` for
    every row. The row with the smallest id is kept, or the largest if ``keep_largest`` is set; null
    ids rank last either way. Null and empty texts are treated as equal. Duplicate rows are all
    counted and returned, and exactly one row per group is marked ``kept``.

    At every level, entries with equal digests are merged only if their length and an independent
    checksum also match. ``compare_texts`` adds a final byte-by-byte comparison of the duplicates
    and raises ``ValueError`` on a hash collision; it is the only step that shuffles text.
    """
    if fan_in < 2:
        raise ValueError("a merge needs at least two runs")
    text_df = texts(documents)

    def invert_if_keep_largest(value: Column) -> Column:
        return bitwise_not(value) if keep_largest else value

    entries = checkpoint(
        text_df.select(
            "doc_id",
            *row_key_columns(),
            _fingerprint(col("text"), digest).alias("fingerprint"),
            col("doc_id").isNull().cast("long").alias("unnamed"),
            invert_if_keep_largest(coalesce("doc_id", lit(0))).alias("rank"),
            monotonically_increasing_id().alias("serial"),
        ),
        "digests",
    )
    min_nodes = max(
        get_parallelism(text_df.sparkSession), entries.count() / run_rows, fan_in
    )
    canonical_df = _tree_merge(
        entries, fan_in, math.ceil(math.log(min_nodes, fan_in))
    ).select(
        "fingerprint",
        when(col("unnamed") == 0, invert_if_keep_largest(col("rank"))).alias("keep_id"),
        col("serial").alias("keep_serial"),
        col("size").alias("group_size"),
    )
    groups = checkpoint(
        salted_join(entries, canonical_df, ["fingerprint"], "serial"), "copies"
    )
    if compare_texts:
        _check_hash_collisions(text_df, groups)
    return groups.select(
        "doc_id",
        "keep_id",
        "group_size",
        (col("serial") == col("keep_serial")).alias("kept"),
        substring("fingerprint", 1, DIGEST_BYTES).alias("digest"),
        *ROW_KEY,
    )


def drop_exact_duplicates(documents: DataFrame, **options) -> DataFrame:
    """Return one full row per distinct text, as selected by ``group_exact_duplicates``."""
    return select_rows_by_key(
        documents, group_exact_duplicates(documents, **options).filter("kept")
    )


def merge_sorted_runs(runs: Sequence[np.ndarray]) -> np.ndarray:
    """Merge sorted runs into a single deduplicated run.

    An entry's merge position is the number of entries that precede it across all runs.
    """
    merged = np.empty(sum(map(len, runs)), ENTRY_DTYPE)
    keys = [np.ascontiguousarray(run["fingerprint"]) for run in runs]
    for run_index, run in enumerate(runs):
        positions = np.arange(len(run))
        for other_index, other_keys in enumerate(keys):
            if other_index != run_index:
                side = "right" if other_index < run_index else "left"
                positions += other_keys.searchsorted(keys[run_index], side)
        merged[positions] = run
    return _deduplicate_run(merged)


def _deduplicate_run(run: np.ndarray) -> np.ndarray:
    """Deduplicate a sorted run by fingerprint, keeping the smallest identifier and total size."""
    starts = find_run_starts(run["fingerprint"])
    group_ids = np.searchsorted(starts, np.arange(len(run)), "right")
    deduplicated = run[
        np.lexsort([*(run[name] for name in reversed(ID_FIELDS)), group_ids])[starts]
    ]
    deduplicated["size"] = np.add.reduceat(run["size"], starts)
    return deduplicated


def _tree_merge(entries: DataFrame, fan_in: int, rounds: int) -> DataFrame:
    """Return the smallest identifier and the entry count for each fingerprint."""
    n_nodes = fan_in**rounds

    def partition_run(node: int, run: np.ndarray, round_index: int) -> pa.Table:
        stride = fan_in ** (rounds - 1 - round_index)
        roots = (
            run["fingerprint"].astype("S4").view(">u4").astype(np.int64) * n_nodes >> 32
        )
        target_nodes = (
            node + (roots // stride % fan_in - node // stride % fan_in) * stride
        )
        starts = find_run_starts(target_nodes)
        parts = [part.tobytes() for part in np.split(run, starts[1:])]
        return pa.table({"node": target_nodes[starts], "run": parts})

    def merge_received_runs(table: pa.Table) -> np.ndarray:
        return merge_sorted_runs(
            [np.frombuffer(run, ENTRY_DTYPE) for run in table["run"].to_pylist()]
        )

    def sort_leaf(key, table):
        run = np.ones(len(table), ENTRY_DTYPE)
        fingerprints, _ = flatten_bytes(table["fingerprint"].combine_chunks())
        run["fingerprint"] = fingerprints.view(ENTRY_DTYPE["fingerprint"])
        for name in ID_FIELDS:
            run[name] = table[name].to_numpy()
        return partition_run(
            key[0].as_py(), _deduplicate_run(run[np.argsort(run["fingerprint"])]), 0
        )

    def make_merge_step(round_index: int) -> Callable:
        return lambda key, table: partition_run(
            key[0].as_py(), merge_received_runs(table), round_index
        )

    def merge_root(table):
        run = merge_received_runs(table)
        fingerprints = run["fingerprint"].astype(f"V{FINGERPRINT_BYTES}").tolist()
        return pa.table(
            {name: run[name] for name in ENTRY_DTYPE.names}
            | {"fingerprint": fingerprints}
        )

    leaf_node = pmod(xxhash64("serial"), lit(n_nodes)).alias("node")
    level_df = entries.select(leaf_node, "fingerprint", *ID_FIELDS)
    for step in [sort_leaf, *map(make_merge_step, range(1, rounds))]:
        level_df = level_df.groupBy("node").applyInArrow(step, "node long, run binary")
    return level_df.groupBy("node").applyInArrow(
        merge_root,
        "fingerprint binary, unnamed long, rank long, serial long, size long",
    )


def _fingerprint(text: Column, digest: Callable[[Column], Column]) -> Column:
    """Build the sort key: the digest, plus the byte length and a checksum to verify matches."""
    check_values = (octet_length(text), xxhash64(text))
    return concat(
        digest(text), *(unhex(lpad(F.hex(value), 16, "0")) for value in check_values)
    )


def _check_hash_collisions(text_df: DataFrame, groups: DataFrame) -> None:
    duplicate_keys = (
        groups.filter(col("group_size") > 1).select(*ROW_KEY, "keep_serial").distinct()
    )
    min_max_texts = (
        text_df.select(*row_key_columns(), "text")
        .join(duplicate_keys, ROW_KEY)
        .groupBy("keep_serial")
        .agg(F.min("text").alias("least"), F.max("text").alias("greatest"))
    )
    if min_max_texts.filter(col("least") != col("greatest")).count():
        raise ValueError("different texts share a digest, a length and a checksum")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document with its duplicate group, keeping the largest id in each group."""
    groups = group_exact_duplicates(
        read_table(spark, data_dir, "documents"), keep_largest=True
    )
    return groups.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        lower(F.hex("digest")).alias("text_sha256"),
    )
