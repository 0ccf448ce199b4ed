"""Build batches for the warehouse loader from each supported file source."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, when
from pyspark.sql.types import StructType

from countywatch.functions.csv_text import csv_fields, split_csv_records
from countywatch.ingest.cleaning import read_cleaned
from countywatch.ingest.extraction import RESPONSE_LINEAGE_COLUMNS
from countywatch.ingest.landing import (
    FILE_LINEAGE_COLUMNS,
    Aliases,
    build_file_report,
    clean_files,
    snapshot_folder,
)
from countywatch.runtime import overwrite_table
from countywatch.sources.csv_files import FILE_ORDER_COLUMNS, read_in_file_order
from countywatch.sources.feeds import FEEDS, Feed
from countywatch.sources.json_files import ORIGIN_SCHEMA
from countywatch.sources.wages import (
    STATEWIDE_HEADER,
    YEAR_HEADER,
    WageTables,
    has_wage_headers,
    unpivot_wage_files,
)
from countywatch.warehouse.loader import LoadBatch

log = logging.getLogger(__name__)


def build_batch_from_folder(
    spark: SparkSession,
    raw_dir: str,
    clean_dir: str,
    statewide_header: str = STATEWIDE_HEADER,
    aliases: Aliases = None,
) -> LoadBatch:
    """Clean a raw folder into ``clean_dir`` and batch its records and wages in file path order."""
    files_df = snapshot_folder(spark, raw_dir, strict=True, aliases=aliases)
    cleaned = clean_files(files_df, clean_dir)
    write_load_report(files_df, cleaned.account, clean_dir, statewide_header)
    return LoadBatch(
        cleaned.records,
        unpivot_wage_files(files_df, statewide_header),
        FILE_LINEAGE_COLUMNS,
    )


def read_wage_folder(
    spark: SparkSession,
    wage_dir: str,
    report_dir: str,
    statewide_header: str = STATEWIDE_HEADER,
) -> WageTables:
    """Read wages from the CSV files in ``wage_dir`` and write a load report to ``report_dir``."""
    files_df = snapshot_folder(spark, wage_dir, strict=True).filter(
        col("route") == "csv"
    )
    write_load_report(
        files_df, build_file_report(files_df), report_dir, statewide_header
    )
    return unpivot_wage_files(files_df, statewide_header)


def build_batch_from_extraction(
    spark: SparkSession, clean_dir: str, wages: WageTables
) -> LoadBatch:
    """Build a load batch from the cleaned CSV files of the daily extraction."""
    lineage_schema = StructType.fromDDL(ORIGIN_SCHEMA)
    lineage_schema = StructType(
        [lineage_schema[name] for name in RESPONSE_LINEAGE_COLUMNS]
    )
    cleaned_by_feed = {
        feed: read_cleaned(spark, clean_dir, feed, lineage_schema) for feed in FEEDS
    }
    return LoadBatch(cleaned_by_feed, wages, RESPONSE_LINEAGE_COLUMNS)


def build_batch_from_csv(
    spark: SparkSession, paths: Mapping[Feed, str], wages: WageTables
) -> LoadBatch:
    """Build a load batch from cleaned CSV files that have no record IDs, preserving line order."""
    cleaned_by_feed = {
        feed: read_in_file_order(spark, path) for feed, path in paths.items()
    }
    return LoadBatch(cleaned_by_feed, wages, FILE_ORDER_COLUMNS)


def write_load_report(
    files_df: DataFrame,
    file_report_df: DataFrame,
    report_dir: str,
    statewide_header: str,
) -> None:
    """Write ``load_report``: each file's status (``used``, ``skipped``, ``unreadable``) and reason.

    A skipped CSV file is often a wage file with an unexpected header, so a warning is also logged.
    """
    header = csv_fields(get(split_csv_records("file_text"), 0))
    csv_files_df = files_df.filter(col("route") == "csv").select(
        "file_path", has_wage_headers(header, statewide_header).alias("has_wages")
    )
    outcome = col("outcome")
    missing_header_reason = f"its header lacks {YEAR_HEADER} or {statewide_header}"
    reason = (
        when(outcome == "unreadable", "it is empty, or no JSON array of objects")
        .when(outcome == "ignored", "it is neither CSV nor JSON")
        .when(outcome == "unknown_dataset", "its name is that of no feed")
        .when(
            (outcome == "copied") & ~col("has_wages").eqNullSafe(True),
            missing_header_reason,
        )
    )
    status = when(outcome == "unreadable", outcome).when(reason.isNull(), "used")
    report_df = file_report_df.join(csv_files_df, "file_path", "left").select(
        "file_path", status.otherwise("skipped").alias("status"), reason.alias("reason")
    )
    path = f"{report_dir}/load_report"
    if (
        skipped_count := overwrite_table(report_df, path)
        .filter(col("reason") == missing_header_reason)
        .count()
    ):
        log.warning(
            "%d CSV files are skipped, each because %s; see %s",
            skipped_count,
            missing_header_reason,
            path,
        )
