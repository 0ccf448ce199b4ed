"""List, read and write a directory tree as a DataFrame with one row per file.

Spark's built-in file sources list on a single machine and silently skip empty files and names
that start with ``_`` or ``.``. Every file in a landing directory must be accounted for, so the
executors traverse it directly.
"""

from __future__ import annotations

import posixpath
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substr, timestamp_micros

from countywatch.runtime import get_parallelism
from countywatch.sources import storage

ENTRY_SCHEMA = "path string, is_folder boolean, size bigint, modified_micros bigint"

RecordBatches = Iterator[pa.RecordBatch]


def resolve_filesystem(
    spark: SparkSession, directory: str
) -> tuple[arrow_fs.FileSystem, str]:
    """Return a PyArrow file system usable on executors, and the directory's path within it."""
    uri = re.sub(r"^s3[an]:", "s3:", storage.qualify_path(spark, directory))
    if uri.startswith("file:"):
        return arrow_fs.LocalFileSystem(), uri.removeprefix("file:")
    return arrow_fs.FileSystem.from_uri(uri)


def list_files(spark: SparkSession, directory: str, fanout_depth: int = 2) -> DataFrame:
    """List the relative ``file_path``, ``size`` and ``modified_at`` of files under ``directory``.

    Subdirectories in the first ``fanout_depth`` levels are distributed across all tasks, which
    then list them recursively. Increase it for trees that only branch at deeper levels.
    """
    file_system, root = resolve_filesystem(spark, directory)
    num_partitions = spark.sparkContext.defaultParallelism
    entries = spark.range(1, numPartitions=1).select(
        lit(root).alias("path"), lit(True).alias("is_folder")
    )
    for _ in range(fanout_depth):
        entries = entries.mapInArrow(
            _make_directory_expander(file_system, recursive=False), ENTRY_SCHEMA
        )
        entries = entries.repartition(num_partitions, "path")
    entries = entries.mapInArrow(
        _make_directory_expander(file_system, recursive=True), ENTRY_SCHEMA
    )
    return entries.filter(~col("is_folder")).select(
        substr("path", lit(len(root) + 2)).alias("file_path"),
        "size",
        timestamp_micros("modified_micros").alias("modified_at"),
    )


def read_files(
    spark: SparkSession,
    directory: str,
    fanout_depth: int = 2,
    should_read: Column | bool = True,
) -> DataFrame:
    """List files with ``list_files`` and add their contents with ``with_file_texts``."""
    return with_file_texts(
        list_files(spark, directory, fanout_depth), directory, should_read
    )


def with_file_texts(
    listing: DataFrame, directory: str, should_read: Column | bool = True
) -> DataFrame:
    """Add each file's UTF-8 content as ``file_text``, opening only ``should_read`` matches."""
    file_system, root = resolve_filesystem(listing.sparkSession, directory)
    target_batch_bytes = 32 * 2**20

    def read_text(path: str) -> str:
        with file_system.open_input_stream(
            f"{root}/{path}", compression=None
        ) as stream:
            return stream.read().decode("utf-8", errors="replace")

    def add_text(batches: RecordBatches) -> RecordBatches:
        for batch in batches:
            start, pending_bytes = 0, 0
            for end, size in enumerate(batch["size"].to_pylist(), start=1):
                pending_bytes += size
                if pending_bytes >= target_batch_bytes or end == batch.num_rows:
                    files = batch.slice(start, end - start)
                    texts = [
                        read_text(file["file_path"]) if file["wanted"] else None
                        for file in files.select(["file_path", "wanted"]).to_pylist()
                    ]
                    yield files.append_column("file_text", pa.array(texts, pa.string()))
                    start, pending_bytes = end, 0

    flagged_df = listing.withColumn("wanted", lit(should_read))
    repartitioned_df = flagged_df.repartition(
        get_parallelism(listing.sparkSession), "file_path"
    )
    files = repartitioned_df.mapInArrow(
        add_text, f"{flagged_df.schema.toDDL()}, file_text string"
    )
    return files.drop("wanted")


def write_files(files: DataFrame, directory: str) -> None:
    """Write each ``file_text`` to its ``file_path`` under ``directory`` from the executors.

    Paths must be unique. Existing files are overwritten, so task retries are idempotent.
    """
    file_system, root = resolve_filesystem(files.sparkSession, directory)
    file_system.create_dir(root)

    def write_partition(batches: RecordBatches) -> RecordBatches:
        for batch in batches:
            for file in batch.to_pylist():
                path = posixpath.normpath(f"{root}/{file['file_path']}")
                if not path.startswith(f"{root}/"):
                    raise ValueError(f"{file['file_path']} lies outside {directory}")
                file_system.create_dir(posixpath.dirname(path))
                with file_system.open_output_stream(path, compression=None) as stream:
                    stream.write(file["file_text"].encode())
            yield batch.select(["file_path"])

    written_df = files.select("file_path", "file_text").mapInArrow(
        write_partition, "file_path string"
    )
    written_df.write.format("noop").mode("append").save()


def _make_directory_expander(
    file_system: arrow_fs.FileSystem, recursive: bool
) -> Callable[[RecordBatches], RecordBatches]:
    """Build a ``mapInArrow`` function that expands directories and passes files through."""

    def expand_directories(batches: RecordBatches) -> RecordBatches:
        for batch in batches:
            files = batch.filter(
                [not is_dir for is_dir in batch["is_folder"].to_pylist()]
            )
            if files.num_rows:
                yield files
            for path in batch.filter(batch["is_folder"])["path"].to_pylist():
                entries = file_system.get_file_info(
                    arrow_fs.FileSelector(path, recursive=recursive)
                )
                if entries:
                    yield pa.record_batch(
                        {
                            "path": [entry.path for entry in entries],
                            "is_folder": [not entry.is_file for entry in entries],
                            "size": [entry.size or 0 for entry in entries],
                            "modified_micros": [
                                (entry.mtime_ns or 0) // 1000 for entry in entries
                            ],
                        }
                    )

    return expand_directories
