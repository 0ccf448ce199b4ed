"""Pre-load data quality checks for the feeds and the wage sheet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, max_by, min_by, struct

from countywatch.functions.counties import county_key
from countywatch.functions.dates import leading_year
from countywatch.functions.facilities import facility_key
from countywatch.functions.text import grouped_integer, quoted
from countywatch.ingest.cleaning import clean_records
from countywatch.operators.checks import (
    missing,
    not_integer,
    count_nulls,
    too_long,
    find_violations,
)
from countywatch.operators.reshape import (
    get_columns_after,
    union_all_by_name,
    with_costly_columns,
)
from countywatch.sources.feeds import FEEDS, Feed
from countywatch.sources.tables import read_landed_wages, read_table
from countywatch.warehouse.schema import (
    CLEANED_COLUMN_NAMES,
    FACT_TABLES,
    SHORT_TEXT_LENGTH,
)

WAGE_SHEET = "wage_sheet"


def find_feed_violations(records_df: DataFrame, feed: Feed) -> DataFrame:
    """Find feed values that exceed their warehouse column's maximum length after cleaning."""
    max_lengths = {"county": SHORT_TEXT_LENGTH} | {
        CLEANED_COLUMN_NAMES[feed].get(field.name, field.name): field.max_length
        for field in FACT_TABLES[feed].fields
        if field.max_length
    }
    cleaned_df = clean_records(records_df, feed).withColumnRenamed(
        "record_id", "row_id"
    )
    return find_violations(
        cleaned_df, [too_long(*limit) for limit in max_lengths.items()], ["row_id"]
    )


def find_sheet_violations(sheet_df: DataFrame) -> DataFrame:
    """Find missing years, missing or unparseable wages and over-length dates in the wage sheet."""
    rows_df = sheet_df.withColumnRenamed("line_no", "row_id")
    row_checks = [missing("wage_year"), too_long("date_created", SHORT_TEXT_LENGTH)]
    wage_columns = [
        quoted(name)
        for name in ("statewide", *get_columns_after(sheet_df, "statewide"))
    ]
    cells_df = rows_df.unpivot("row_id", wage_columns, "sheet_column", "figure")
    cell_checks = [missing("figure"), not_integer("figure", grouped_integer("figure"))]
    cell_violations_df = find_violations(
        cells_df, cell_checks, ["row_id", "sheet_column"]
    )
    return find_violations(rows_df, row_checks, ["row_id"]).unionByName(
        cell_violations_df.drop("column_name").withColumnRenamed(
            "sheet_column", "column_name"
        )
    )


def find_wage_conflicts(cells_df: DataFrame) -> DataFrame:
    """Find county-years with conflicting valid wages, with the first, last, min and max wage."""
    sort_key = struct("line", "column_no")
    return (
        with_costly_columns(cells_df, {"county": county_key("header")})
        .dropna(subset=["county", "year", "wage"])
        .groupBy("county", "year")
        .agg(
            count("*").alias("cells"),
            min_by("wage", sort_key).alias("first_wage"),
            max_by("wage", sort_key).alias("last_wage"),
            F.min("wage").alias("min_wage"),
            F.max("wage").alias("max_wage"),
        )
        .filter(col("min_wage") < col("max_wage"))
    )


def count_dedup_losses(records_df: DataFrame, feed: Feed) -> DataFrame:
    """Count a feed's records per year, before and after deduplicating by facility key."""
    distinct_df = (
        records_df.groupBy(*feed.fields)
        .agg(count("*").alias("copies"), F.min("record_id").alias("record_id"))
        .select(
            facility_key(feed.facility_id, feed.facility_name).alias("key"),
            leading_year(feed.counted_date).alias("year"),
            "copies",
            "record_id",
        )
    )
    key_year_counts_df = distinct_df.groupBy("key", "year").agg(
        F.sum("copies").alias("records"),
        count("*").alias("distinct_records"),
        F.min("record_id").alias("record_id"),
    )
    # Each key now has one row per year, so window partitions stay small even for skewed keys.
    key_window = Window.partitionBy("key")
    is_kept = col("record_id") == F.min("record_id").over(key_window)
    is_after_earliest_year = col("year") > F.min("year").over(key_window)
    return (
        key_year_counts_df.withColumns(
            {"kept": is_kept, "late": is_after_earliest_year}
        )
        .groupBy(lit(feed.source).alias("source"), "year")
        .agg(
            F.sum("records").alias("records"),
            F.sum("distinct_records").alias("distinct_records"),
            count_if("kept").alias("kept"),
            count_if(col("kept") & col("late")).alias("kept_not_earliest"),
        )
    )


def null_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values in every column of both feeds and the wage sheet."""
    table_names = [*(feed.table for feed in FEEDS), WAGE_SHEET]
    return union_all_by_name(
        _with_table_name(name, count_nulls(read_table(spark, data_dir, name)))
        for name in table_names
    )


def column_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every incoming value that violates a warehouse not-null, type or length constraint."""
    violations_by_table = {
        feed.table: find_feed_violations(read_table(spark, data_dir, feed.table), feed)
        for feed in FEEDS
    }
    violations_by_table[WAGE_SHEET] = find_sheet_violations(
        read_table(spark, data_dir, WAGE_SHEET)
    )
    return union_all_by_name(
        _with_table_name(name, df) for name, df in violations_by_table.items()
    )


def wage_release_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return conflicts in the landed wage files, where a load and an upsert would differ."""
    return find_wage_conflicts(read_landed_wages(spark, data_dir).cells)


def facility_key_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return record counts per feed and year, before and after deduplicating by facility key."""
    return union_all_by_name(
        count_dedup_losses(read_table(spark, data_dir, feed.table), feed)
        for feed in FEEDS
    )


def _with_table_name(table_name: str, df: DataFrame) -> DataFrame:
    return df.select(lit(table_name).alias("table_name"), "*")
