"""Order-dependent operators that avoid sorting a hot key or a whole table in a single task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    col,
    count,
    desc,
    explode,
    isnull,
    lag,
    lead,
    lit,
    map_from_arrays,
    max_by,
    min_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from countywatch.runtime import materialize, get_parallelism

# A key with fewer rows than this fits easily in one task, regardless of its share of the table.
MIN_HOT_ROWS = 10_000

# Slices are hash-partitioned, so several per partition are needed to balance the load.
SLICES_PER_PARTITION = 8


def add_global_row_number(
    df: DataFrame, order_columns: Sequence[str], output_column: str
) -> DataFrame:
    """Add a 1-based global row number, ordered by ``order_columns``.

    Rows are range-partitioned and numbered within each partition as they are written. Only the
    row count of each partition is collected to the driver, to compute the offsets.
    """
    # The low 33 bits of monotonically_increasing_id hold the row index within the partition.
    local_row_number = monotonically_increasing_id() % 2**33 + 1
    partitioned_df = df.repartitionByRange(*order_columns).sortWithinPartitions(
        *order_columns
    )
    partitioned_df = partitioned_df.withColumns(
        {"range": spark_partition_id(), output_column: local_row_number}
    )
    partitioned_df = materialize(partitioned_df, "ranges")
    partition_sizes = sorted(partitioned_df.groupBy("range").count().collect())
    offsets = map_from_arrays(
        lit([partition_id for partition_id, _ in partition_sizes]).cast("array<int>"),
        lit([0, *accumulate(size for _, size in partition_sizes)][:-1]).cast(
            "array<bigint>"
        ),
    )
    return partitioned_df.withColumn(
        output_column, col(output_column) + offsets[col("range")]
    ).drop("range")


def collapse_runs(
    df: DataFrame,
    keys: Sequence[str],
    order_column: str,
    value_columns: Sequence[str],
    min_hot_rows: int = MIN_HOT_ROWS,
) -> DataFrame:
    """Collapse each run of a key's consecutive rows with equal ``value_columns`` into one row.

    ``order_column`` must be numeric and unique within a key, and keys must not be null. Besides
    ``keys`` and ``value_columns``, the result has ``run``, numbered from 1 per key; ``length``, the
    run's row count; and the structs ``first``, ``last`` and ``next``, holding the remaining columns
    of the run's first row, its last row and the row after it.

    A regular key is processed as one window partition. A hot key is split into range slices of
    ``order_column`` that go to different tasks, and its runs are then merged using one summary row
    per slice.
    """
    hot_key_hashes = _find_hot_key_hashes(df, keys, min_hot_rows)
    if not hot_key_hashes:
        runs_df = _collapse_runs_per_window(df, keys, order_column, value_columns)
    else:
        sliced_df = _with_range_slice(
            df, order_column, xxhash64(*keys).isin(hot_key_hashes)
        )
        partial_runs_df = materialize(
            _collapse_runs_per_window(
                sliced_df, [*keys, "slice"], order_column, value_columns
            ),
            "runs",
        )
        complete_runs_df = partial_runs_df.filter(isnull("slice")).drop("slice")
        runs_df = complete_runs_df.unionByName(
            _merge_runs_across_slices(
                partial_runs_df.dropna(subset="slice"), keys, order_column
            )
        )
    return runs_df.select(*keys, "run", "value.*", "length", "first", "last", "next")


def _find_hot_key_hashes(
    df: DataFrame, keys: Sequence[str], min_hot_rows: int
) -> list[int]:
    """Return the hashes of the largest keys with at least ``min_hot_rows`` rows.

    Taking up to two per partition means any key past that limit fills at most half a partition.
    """
    counts_df = df.groupBy(xxhash64(*keys).alias("hash")).count()
    hot_keys_df = counts_df.filter(col("count") >= min_hot_rows).orderBy(desc("count"))
    return [row.hash for row in hot_keys_df.take(2 * get_parallelism(df.sparkSession))]


def _with_range_slice(df: DataFrame, order_column: str, is_hot: Column) -> DataFrame:
    """Add ``slice``: the approximate ``order_column`` quantile bucket for hot rows, else null."""
    num_slices = SLICES_PER_PARTITION * get_parallelism(df.sparkSession)
    probabilities = [i / num_slices for i in range(1, num_slices)]
    quantiles = set(
        df.filter(is_hot).approxQuantile(order_column, probabilities, 1 / num_slices)
    )
    splits = [float("-inf"), *sorted(quantiles), float("inf")]
    sliced_df = Bucketizer(
        splits=splits, inputCol=order_column, outputCol="slice"
    ).transform(df)
    return sliced_df.withColumn("slice", when(is_hot, col("slice").cast("int")))


def _collapse_runs_per_window(
    df: DataFrame, keys: Sequence[str], order_column: str, value_columns: Sequence[str]
) -> DataFrame:
    """Collapse runs per key. The three window steps share one sort, each on fewer rows."""
    other_columns = [name for name in df.columns if name not in (*keys, *value_columns)]
    packed_df = df.select(
        *keys,
        order_column,
        struct(*value_columns).alias("value"),
        struct(*other_columns).alias("first"),
    )
    window = Window.partitionBy(*keys).orderBy(order_column)
    boundaries_df = packed_df.withColumns(
        {
            "number": row_number().over(window),
            "starts": ~col("value").eqNullSafe(lag("value").over(window)),
            "ends": ~col("value").eqNullSafe(lead("value").over(window)),
        }
    ).filter(col("starts") | col("ends"))

    def get_run_end_value(column: str) -> Column:
        return when(col("ends"), col(column)).otherwise(lead(column).over(window))

    run_length = (get_run_end_value("number") - col("number") + 1).cast("bigint")
    runs_df = boundaries_df.withColumns(
        {"length": run_length, "last": get_run_end_value("first")}
    ).filter("starts")
    return runs_df.select(
        *keys,
        row_number().over(window).cast("bigint").alias("run"),
        "value",
        "length",
        "first",
        "last",
        lead("first").over(window).alias("next"),
    )


def _merge_runs_across_slices(
    partial_runs_df: DataFrame, keys: Sequence[str], order_column: str
) -> DataFrame:
    """Merge runs that span slice boundaries and renumber them per key."""
    with_offsets_df = partial_runs_df.join(
        _compute_slice_offsets(partial_runs_df, keys), [*keys, "slice"]
    )
    # Emit each partial run twice: for its own run, and as a ``next`` candidate for the previous run.
    exploded_df = with_offsets_df.withColumn("own", explode(lit([True, False])))
    is_own_run = col("own")
    start = col("first")[order_column]
    run_number = col("offset") + col("run") - (~is_own_run).cast("int")
    runs_df = exploded_df.groupBy(*keys, run_number.alias("run")).agg(
        any_value(when(is_own_run, col("value")), True).alias("value"),
        F.sum(when(is_own_run, col("length"))).alias("length"),
        min_by("first", when(is_own_run, start)).alias("first"),
        max_by("last", when(is_own_run, start)).alias("last"),
        min_by("first", when(~is_own_run, start)).alias("next"),
    )
    return runs_df.filter(col("run") > 0)


def _compute_slice_offsets(
    partial_runs_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the ``offset`` per key and slice that maps a slice-local ``run`` to a per-key one."""
    summaries_df = partial_runs_df.groupBy(*keys, "slice").agg(
        count("*").alias("pieces"),
        min_by("value", "run").alias("opening"),
        max_by("value", "run").alias("closing"),
    )
    window = Window.partitionBy(*keys).orderBy("slice")
    continues_previous_run = col("opening").eqNullSafe(lag("closing").over(window))
    new_run_counts_df = summaries_df.withColumn(
        "started", col("pieces") - continues_previous_run.cast("int")
    )
    offset = F.sum("started").over(window) - col("pieces")
    return new_run_counts_df.select(*keys, "slice", offset.alias("offset"))
