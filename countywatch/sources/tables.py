"""Parquet table readers. Each input table is stored in the data directory as ``<name>.parquet``."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from countywatch.operators.reshape import conform_to_schema
from countywatch.runtime import repartition_small_scan
from countywatch.sources import storage
from countywatch.sources.feeds import AIR_FEED, WATER_FEED, Feed, union_feeds
from countywatch.sources.wages import WageTables, unpivot_wage_files, unpivot_wage_sheet


def table_path(data_dir: str, name: str) -> str:
    """Return the table's path, which may be a single file or a directory of files."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table by name."""
    return spark.read.parquet(table_path(data_dir, name))


def read_air(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw air feed records."""
    return read_table(spark, data_dir, AIR_FEED.table)


def read_water(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw water feed records."""
    return read_table(spark, data_dir, WATER_FEED.table)


def read_for_cleaning(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read a feed's records, repartitioning small inputs across all cores."""
    return repartition_small_scan(read_table(spark, data_dir, feed.table), "record_id")


def read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the response log, repartitioning small inputs since each row is a document to parse."""
    return repartition_small_scan(
        read_table(spark, data_dir, "feed_responses"), "response_id"
    )


def read_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed files, one per row, repartitioning small inputs across all cores."""
    return repartition_small_scan(
        read_table(spark, data_dir, "landed_files"), "file_path"
    )


def read_wage_sheet(spark: SparkSession, data_dir: str) -> WageTables:
    """Read the wage sheet and unpivot it to long format."""
    return unpivot_wage_sheet(read_table(spark, data_dir, "wage_sheet"))


def read_landed_wages(spark: SparkSession, data_dir: str) -> WageTables:
    """Read all landed wage files and unpivot them to long format."""
    return unpivot_wage_files(read_table(spark, data_dir, "landed_files"))


def read_combined_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read both feeds and union them in their common schema."""
    return union_feeds(read_air(spark, data_dir), read_water(spark, data_dir))


def read_or_empty(
    spark: SparkSession, path: str, schema: StructType, **options: bool
) -> DataFrame:
    """Read the table at ``path``, or return an empty DataFrame if it does not exist yet."""
    return read_folders(
        spark, [path] if storage.exists(spark, path) else [], schema, **options
    )


def read_folders(
    spark: SparkSession, paths: Iterable[str], schema: StructType, **options: bool
) -> DataFrame:
    """Read the given Parquet directories, or return an empty DataFrame if there are none."""
    if paths := list(paths):
        return spark.read.schema(schema).parquet(*paths, **options)
    return conform_to_schema(spark.range(0).drop("id"), schema).limit(0)
