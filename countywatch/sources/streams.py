"""Streaming file sources with explicit schemas.

Spark processes files oldest first. A job that depends on record order therefore requires each
delivery to be complete before the next one is written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from countywatch.runtime import new_part_name
from countywatch.sources.endpoints import RESPONSE_SCHEMA
from countywatch.sources.feeds import Feed
from countywatch.sources.folders import list_files, with_file_texts
from countywatch.sources.tables import read_or_empty


def read_feed_stream(
    spark: SparkSession, directory: str, feed: Feed, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a feed's records from the Parquet files that arrive in a directory."""
    return _build_stream_reader(spark, feed.table_schema, files_per_batch).parquet(
        directory
    )


def read_response_stream(
    spark: SparkSession, directory: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the response log as a stream."""
    return _build_stream_reader(spark, RESPONSE_SCHEMA, files_per_batch).parquet(
        directory
    )


def read_landed_file_stream(
    spark: SparkSession, raw_dir: str, log_dir: str, file_filter: Column
) -> DataFrame:
    """Stream ``file_path`` and ``file_text`` for files under ``raw_dir`` matching ``file_filter``.

    Spark's built-in file source skips empty files and hidden directories. Instead, this call lists
    ``raw_dir`` and appends new paths to a log. The stream tails that log and reads the listed files.
    """
    listing = list_files(spark, raw_dir).filter(file_filter)
    logged_files = read_or_empty(
        spark, log_dir, listing.schema, recursiveFileLookup=True
    )
    listing.join(logged_files, "file_path", "left_anti").write.parquet(
        f"{log_dir}/{new_part_name()}"
    )
    return with_file_texts(
        _build_stream_reader(spark, listing.schema, None).parquet(log_dir), raw_dir
    )


def _build_stream_reader(
    spark: SparkSession, schema: StructType | str, files_per_batch: int | None
) -> DataStreamReader:
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )
