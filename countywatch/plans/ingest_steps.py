"""Queries that expose the intermediate results of extraction and cleaning.

They apply the jobs' own operators to whole tables, to trace a value from raw to cleaned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, posexplode

from countywatch.functions.csv_text import csv_fields, split_csv_records
from countywatch.functions.facilities import (
    KEY_SEPARATOR,
    format_document_link,
    zip_number,
    extract_zip,
)
from countywatch.functions.paths import dataset_name, extension
from countywatch.ingest.cleaning import digest
from countywatch.ingest.extraction import classify_responses, is_valid_response
from countywatch.ingest.landing import parse_feed_records, route_files
from countywatch.operators.reshape import (
    combine_columns,
    name_split_columns,
    split_all_parts,
    union_all_by_name,
)
from countywatch.runtime import new_scratch_path
from countywatch.sources.csv_files import read_csv, write_csv
from countywatch.sources.feeds import AIR_FEED, FEEDS, LOCATION, WATER_FEED
from countywatch.sources.json_files import read_raw_json, write_raw_json
from countywatch.sources.tables import (
    read_air,
    read_landed_files,
    read_responses,
    read_water,
)
from countywatch.warehouse.loader import read_cleaned_feed
from countywatch.warehouse.schema import AIR
from countywatch.warehouse.store import StoredTables


def response_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each response's validation outcome: accepted, or the reason for rejection."""
    classified_df = classify_responses(read_responses(spark, data_dir))
    return classified_df.select(
        "response_id", "url", "status_code", "outcome", "records"
    )


def landed_water_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all valid responses, not just the latest, as raw JSON and read back water records."""
    raw_dir = new_scratch_path(spark, "raw")
    write_raw_json(read_responses(spark, data_dir).filter(is_valid_response()), raw_dir)
    return read_raw_json(spark, raw_dir, WATER_FEED.text_schema, WATER_FEED.dataset)


def file_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dataset name and extension parsed from each landed file's path."""
    return read_landed_files(spark, data_dir).select(
        "file_path",
        dataset_name("file_path").alias("dataset"),
        extension("file_path").alias("extension"),
    )


def file_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each landed file is processed as CSV, processed as JSON or ignored."""
    return route_files(read_landed_files(spark, data_dir)).select("file_path", "route")


def air_file_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the landed air files with their declared schema, before any cleaning."""
    return parse_feed_records(
        route_files(read_landed_files(spark, data_dir), strict=True), AIR_FEED
    )


def csv_file_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fields of every record in the landed CSV files. The header is record 0."""
    files_df = route_files(read_landed_files(spark, data_dir)).filter(
        col("route") == "csv"
    )
    records_df = files_df.select(
        "file_path", posexplode(split_csv_records("file_text"))
    )
    return records_df.select("file_path", "pos", csv_fields("col")).toDF(
        "file_path", "record_no", "fields"
    )


def stored_air_as_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored air table to CSV and read it back."""
    path = new_scratch_path(spark, "export")
    write_csv(StoredTables(spark, data_dir).read(AIR), path)
    return read_csv(spark, path, AIR.schema)


def numbered_location_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each water record's location into numbered columns: three, or more if needed."""
    locations_df = read_water(spark, data_dir).select("record_id", LOCATION)
    return split_all_parts(locations_df, LOCATION, ",")


def named_location_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split locations and name the first three parts, showing where an extra comma shifts them."""
    return name_split_columns(numbered_location_parts(spark, data_dir), LOCATION)


def air_facility_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the warehouse key built from each air record's facility ID and name."""
    facilities_df = read_air(spark, data_dir).select("record_id", "ai", "facility_name")
    return combine_columns(
        facilities_df, "ai", "facility_name", "ai_combined", KEY_SEPARATOR
    )


def air_zip_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each air record's raw ZIP code string and the numeric value it is stored as."""
    zip_codes_df = read_air(spark, data_dir).select(
        "record_id", extract_zip(LOCATION).alias("zip_text")
    )
    return zip_codes_df.withColumn("zip", zip_number("zip_text"))


def air_document_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each air record's nested document link in its stored string format."""
    air_df = read_air(spark, data_dir)
    return air_df.select(
        "record_id", format_document_link("documents.url").alias("documents")
    )


def cleaned_enforcements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the cleaned records of both feeds on their shared columns."""
    return union_all_by_name(
        digest(
            read_cleaned_feed(spark, data_dir, feed), feed, ["record_id"]
        ).withColumn("source", lit(feed.source))
        for feed in FEEDS
    )
