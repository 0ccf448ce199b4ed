"""Deduplication to one row per key.

These operators use aggregations rather than window functions. Partial aggregation runs before the
shuffle, so even a key holding a third of all rows shuffles only one row per task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, min_by, struct

RowSelector = Callable[[DataFrame, Sequence[str], Column | str], DataFrame]


def first_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Column | str,
    also: Sequence[Column] = (),
) -> DataFrame:
    """Return the row with the lowest ``order`` per key, plus the per-key aggregates in ``also``."""
    return _select_row_per_key(rows, keys, order, min_by, also)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Column | str
) -> DataFrame:
    """Return the row with the highest ``order`` per key."""
    return _select_row_per_key(rows, keys, order, max_by)


def get_mode_per_key(
    rows: DataFrame, keys: Sequence[str], value_column: str, weight_column: str
) -> DataFrame:
    """Return the weighted mode of ``value_column`` per key, breaking ties by the smallest value.

    ``votes`` is the sum of ``weight_column`` for the mode, and ``all_votes`` the sum for the key.
    """
    weights_df = rows.groupBy(*keys, value_column).agg(
        F.sum(weight_column).alias("votes")
    )
    return weights_df.groupBy(*keys).agg(
        min_by(value_column, struct(-col("votes"), value_column)).alias(value_column),
        F.max("votes").alias("votes"),
        F.sum("votes").alias("all_votes"),
    )


def thin_out(rows: DataFrame) -> DataFrame:
    """Deduplicate within each Arrow batch, removing most duplicates without a shuffle.

    On a stream, ``dropDuplicates`` shuffles every row. Call this first to reduce hot-key skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.Table.from_batches([batch]).group_by(
                batch.schema.names, use_threads=False
            )
            yield from groups.aggregate([]).to_batches()

    return rows.mapInArrow(deduplicate_batches, rows.schema)


def _select_row_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Column | str,
    pick: Callable[[Column, Column | str], Column],
    also: Sequence[Column] = (),
) -> DataFrame:
    columns = rows.columns
    non_key_columns = [name for name in columns if name not in keys]
    aggregated_df = rows.groupBy(*keys).agg(
        pick(struct(*non_key_columns), order).alias("picked"), *also
    )
    output_columns = [name if name in keys else f"picked.{name}" for name in columns]
    return aggregated_df.select(
        *output_columns, *aggregated_df.columns[len(keys) + 1 :]
    )
