"""Cluster runtime helpers for shared storage, parallelism and concurrent actions."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave the setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_DIR_CONFIG_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="countywatch-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def write_table(rows: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write a Parquet table to ``path`` and return a DataFrame that reads it back."""
    rows.write.mode(mode).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def overwrite_table(rows: DataFrame, path: str) -> DataFrame:
    """Call ``write_table`` in overwrite mode, for job output that a rerun should replace."""
    return write_table(rows, path, "overwrite")


def write_bucketed_table(
    rows: DataFrame,
    path: str,
    buckets: int,
    keys: Sequence[str],
    partition_by: Sequence[str] = (),
) -> None:
    """Write bucketed Parquet files to a new directory.

    Spark supports bucketing only for catalog tables, so this writes through a temporary external
    table. Dropping an external table leaves its files in place.
    """
    temp_table = f"countywatch_inlet_{uuid.uuid4().hex}"
    writer = rows.write.bucketBy(buckets, *keys)
    writer.saveAsTable(
        temp_table, "parquet", partitionBy=list(partition_by) or None, path=path
    )
    rows.sparkSession.sql(f"DROP TABLE {temp_table}")


def new_part_name() -> str:
    """Return a unique subdirectory name for a single append to a table.

    Spark's append mode is avoided because it also commits whatever a killed job left in the
    table's ``_temporary`` directory, so a rerun would duplicate those rows.
    """
    return f"added-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Materialize ``rows`` as Parquet in the shared directory and read them back.

    This truncates the lineage, survives executor loss, and gives Spark accurate size statistics,
    so a later join broadcasts the result only if it is small.
    """
    return write_table(rows, new_scratch_path(rows.sparkSession, prefix))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse across several actions, and unpersist them on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily override SQL settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, str(value))
        yield
    finally:
        for name, value in previous_settings.items():
            spark.conf.set(name, value)


def get_parallelism(spark: SparkSession) -> int:
    """Return a partition count large enough to use every core and shuffle partition."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def repartition_small_scan(df: DataFrame, partition_column: str) -> DataFrame:
    """Repartition a scan with too few splits across all cores before expensive per-row work.

    Rows are hash-partitioned by ``partition_column``, which should have high cardinality. A scan
    with enough partitions to occupy half of the cores is returned unchanged.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.rdd.getNumPartitions() * 2 >= num_cores
        else df.repartition(num_cores, partition_column)
    )


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently, wait for all, and raise the first failure."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
