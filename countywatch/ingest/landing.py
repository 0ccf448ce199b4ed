"""Jobs that process a landing directory of raw JSON and CSV files.

The directory is represented as a DataFrame of ``file_path`` and ``file_text``, as read by
``sources.folders``, so the work is parallelized by file.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    concat,
    count,
    count_if,
    greatest,
    lit,
    octet_length,
    sha2,
    struct,
    when,
)

from countywatch.functions.counties import header_county
from countywatch.functions.csv_text import split_csv_records
from countywatch.functions.json_text import object_count
from countywatch.functions.paths import dataset_name, extension
from countywatch.ingest.cleaning import CLEANED_SUFFIX, clean_to_csv
from countywatch.runtime import materialize, overwrite_table, run_concurrently
from countywatch.sources.feeds import FEEDS, KNOWN_DATASETS, Feed
from countywatch.sources.folders import list_files, with_file_texts, write_files
from countywatch.sources.json_files import parse_json_records
from countywatch.sources.tables import read_landed_wages, read_table
from countywatch.sources.versions import VersionedDirectory

FILE_LINEAGE_COLUMNS = ("file_path", "position")

# Maps alternative feed file names to their canonical dataset names.
Aliases = Mapping[str, str] | None


@dataclass(frozen=True)
class CleaningResult:
    """The per-file report (``account``) and each feed's cleaned records from a cleaning run."""

    account: DataFrame
    records: dict[Feed, DataFrame]


def route_by_substring(path: Column) -> Column:
    """Route leniently on ``.csv`` or ``.json`` anywhere in the path, which also matches backups."""
    return when(path.contains(".csv"), "csv").when(path.contains(".json"), "json")


def route_by_extension(path: Column) -> Column:
    """Route strictly on the final file extension."""
    return when(path.endswith(".csv"), "csv").when(path.endswith(".json"), "json")


def dataset_from_path(path: Column | str, aliases: Aliases = None) -> Column:
    """Derive the dataset name from the file name, resolving any aliases."""
    if unknown_datasets := set((aliases or {}).values()) - set(KNOWN_DATASETS):
        raise ValueError(
            f"{sorted(unknown_datasets)} are not among the datasets {KNOWN_DATASETS}"
        )
    name = dataset_name(path)
    alias_matches = (
        when(name == alias, dataset) for alias, dataset in (aliases or {}).items()
    )
    return coalesce(*alias_matches, name)


def is_feed_file(aliases: Aliases = None) -> Column:
    """Return whether ``file_path`` is a JSON file of a known feed under strict routing."""
    path = col("file_path")
    return (route_by_extension(path) == "json") & dataset_from_path(path, aliases).isin(
        KNOWN_DATASETS
    )


def route_files(
    files_df: DataFrame, strict: bool = False, aliases: Aliases = None
) -> DataFrame:
    """Add each file's ``dataset`` and its ``route``: ``csv``, ``json`` or ``none``."""
    route = (route_by_extension if strict else route_by_substring)(col("file_path"))
    return files_df.withColumns(
        {
            "dataset": dataset_from_path("file_path", aliases),
            "route": coalesce(route, lit("none")),
        }
    )


def build_file_report(routed: DataFrame) -> DataFrame:
    """Build a report of each file's ``outcome``, ``rows_written`` and ``output_name``."""
    is_csv = col("route") == "csv"
    is_json = col("route") == "json"
    is_known_dataset = col("dataset").isin(KNOWN_DATASETS)
    csv_row_count = greatest(array_size(split_csv_records("file_text")) - 1, lit(0))
    record_count = when(is_csv & (col("file_text") != ""), csv_row_count).when(
        is_json & is_known_dataset, object_count("file_text")
    )
    is_readable = col("records").isNotNull()
    outcome = (
        when(~is_csv & ~is_json, "ignored")
        .when(is_json & ~is_known_dataset, "unknown_dataset")
        .when(~is_readable, "unreadable")
        .when(is_csv, "copied")
        .otherwise("cleaned")
    )
    return routed.withColumn("records", record_count).select(
        "file_path",
        "dataset",
        "route",
        outcome.alias("outcome"),
        coalesce("records", lit(0)).cast("bigint").alias("rows_written"),
        when(is_readable, concat("dataset", lit(CLEANED_SUFFIX))).alias("output_name"),
    )


def parse_feed_records(routed: DataFrame, feed: Feed) -> DataFrame:
    """Parse a feed's readable JSON files into raw records with ``file_path`` and ``position``."""
    feed_files_df = routed.filter(
        (col("route") == "json") & (col("dataset") == feed.dataset)
    )
    return parse_json_records(feed_files_df, "file_text", feed, keep=["file_path"])


def copy_csv_files(routed: DataFrame, folder: str) -> None:
    """Copy each CSV file to ``<file_path>/<output_name>``, dropping empty lines.

    Headers vary between files of the same dataset, so each file gets its own output. The copies are
    published together as a new ``VersionedDirectory`` version, so deleted source files leave no
    stale copies.
    """
    copies_df = routed.filter(
        (col("route") == "csv") & (col("file_text") != "")
    ).select(
        concat("file_path", lit("/"), "dataset", lit(CLEANED_SUFFIX)).alias(
            "file_path"
        ),
        concat(array_join(split_csv_records("file_text"), "\n"), lit("\n")).alias(
            "file_text"
        ),
    )
    with VersionedDirectory(routed.sparkSession, folder).publishing() as version_dir:
        write_files(copies_df, version_dir)


def clean_files(routed: DataFrame, clean_dir: str) -> CleaningResult:
    """Overwrite the cleaned outputs in ``clean_dir`` and report the outcome of every routed file.

    JSON records are cleaned into one output per feed, and CSV files are copied to ``copied``.
    Unusable files are listed in ``file_report`` and do not fail the job.
    """
    *cleaned_dfs, report_df, _ = run_concurrently(
        routed.sparkSession,
        *(
            partial(
                clean_to_csv,
                parse_feed_records(routed, feed),
                feed,
                clean_dir,
                FILE_LINEAGE_COLUMNS,
            )
            for feed in FEEDS
        ),
        partial(overwrite_table, build_file_report(routed), f"{clean_dir}/file_report"),
        partial(copy_csv_files, routed, f"{clean_dir}/copied"),
    )
    return CleaningResult(report_df, dict(zip(FEEDS, cleaned_dfs)))


def snapshot_folder(
    spark: SparkSession, raw_dir: str, strict: bool = False, aliases: Aliases = None
) -> DataFrame:
    """Route every file under ``raw_dir`` and read the contents of those that will be processed.

    The result is materialized so that all outputs see a consistent snapshot while new files
    arrive. Skipped files have no ``file_text``.
    """
    routed = route_files(list_files(spark, raw_dir), strict, aliases)
    route = col("route")
    should_read = (route == "csv") | (
        (route == "json") & col("dataset").isin(KNOWN_DATASETS)
    )
    return materialize(with_file_texts(routed, raw_dir, should_read), "files")


def clean_folder(
    spark: SparkSession, raw_dir: str, clean_dir: str, aliases: Aliases = None
) -> CleaningResult:
    """List ``raw_dir`` recursively and run ``clean_files`` on its files."""
    return clean_files(snapshot_folder(spark, raw_dir, aliases=aliases), clean_dir)


def build_inventory(files_df: DataFrame) -> DataFrame:
    """Aggregate file counts, bytes, distinct contents and the latest file by dataset and extension.

    Contents are compared by SHA-256 hash to avoid shuffling the file text.
    """
    size_bytes = octet_length("file_text")
    stats_by_hash_df = files_df.groupBy(
        dataset_name("file_path").alias("dataset"),
        extension("file_path").alias("extension"),
        sha2("file_text", 256),
    ).agg(
        count("*").alias("files"),
        F.sum(size_bytes).alias("bytes"),
        count_if(size_bytes == 0).alias("empty"),
        F.max(struct("modified_at", "file_path")).alias("newest"),
    )
    return stats_by_hash_df.groupBy("dataset", "extension").agg(
        F.sum("files").alias("files"),
        F.sum("bytes").alias("total_bytes"),
        F.sum("empty").alias("empty_files"),
        count("*").alias("distinct_texts"),
        F.max("newest")["file_path"].alias("newest_path"),
    )


def landing_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the landed files by dataset and extension."""
    return build_inventory(read_table(spark, data_dir, "landed_files"))


def unpivot_wage_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the landed wage files to long format, with one row per county cell."""
    cells_df = read_landed_wages(spark, data_dir).cells
    county = header_county("header").alias("county")
    return cells_df.select("line.*", "column_no", county, "year", "wage", "state_wage")
