"""Data quality checks for the warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, isnull, lit, struct, when

from countywatch.functions.dates import leading_year
from countywatch.operators.checks import find_orphan_keys
from countywatch.operators.dedup import last_per_key
from countywatch.operators.reshape import empty_text_to_null, union_all_by_name
from countywatch.sources.feeds import AIR_FEED, Feed
from countywatch.warehouse.counties import with_county_name
from countywatch.warehouse.loader import to_fact_rows, read_cleaned_feed
from countywatch.warehouse.schema import CHILD_TABLES, COUNTIES, FACT_TABLES
from countywatch.warehouse.store import Store, StoredTables

ADDRESS_COLUMNS = ("address", "city", "zip_code")


def find_foreign_key_violations(store: Store) -> DataFrame:
    """Return each foreign key value that has no parent row, with its row count."""
    return union_all_by_name(
        find_orphan_keys(
            store.read(table), field.name, store.read(field.parent)
        ).select(
            lit(table.name).alias("table_name"),
            lit(field.name).alias("column_name"),
            "*",
        )
        for table in CHILD_TABLES
        for field in table.fields
        if field.parent
    )


def compute_overview_coverage(store: Store) -> DataFrame:
    """Count each source's rows included in the overview, and the rest by first exclusion reason."""
    facts_df = union_all_by_name(
        store.read(table).select(
            lit(feed.source).alias("source"),
            "county_id",
            isnull(feed.counted_date).alias("undated"),
            leading_year(feed.counted_date).isNull().alias("yearless"),
        )
        for feed, table in FACT_TABLES.items()
    )
    coverage_status = (
        when(isnull("county_id"), "no_county")
        .when(isnull("county"), "unknown_county")
        .when(col("undated"), "no_date")
        .when(col("yearless"), "unreadable_date")
        .otherwise("counted")
    )
    return (
        with_county_name(
            facts_df.groupBy(*facts_df.columns).count(), store.read(COUNTIES)
        )
        .groupBy("source", coverage_status.alias("fate"))
        .agg(F.sum("count").alias("stored_rows"))
    )


def detect_address_drift(store: Store, cleaned_df: DataFrame, feed: Feed) -> DataFrame:
    """Compare each stored facility's address, city and ZIP code with its latest feed record."""
    incoming_df = to_fact_rows(cleaned_df, feed, ["record_id"]).select(
        "ai_combined", "record_id", struct(*ADDRESS_COLUMNS).alias("delivered")
    )
    stored_df = empty_text_to_null(
        store.read(FACT_TABLES[feed]), but=["ai_combined"]
    ).select("ai_combined", struct(*ADDRESS_COLUMNS).alias("stored"))
    joined_df = last_per_key(incoming_df, ["ai_combined"], "record_id").join(
        stored_df, "ai_combined", "full"
    )
    changed_columns = [
        when(~col("delivered")[name].eqNullSafe(col("stored")[name]), name)
        for name in ADDRESS_COLUMNS
    ]
    is_changed = col("delivered") != col("stored")
    status = (
        when(isnull("stored"), "feed_only")
        .when(isnull("delivered"), "stored_only")
        .when(is_changed, "changed")
        .otherwise("same")
    )
    return joined_df.select(
        "ai_combined",
        status.alias("status"),
        when(is_changed, concat_ws(",", *changed_columns)).alias("changed_columns"),
        "record_id",
    )


def foreign_key_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored tables' foreign key violations, using on-disk table and column names."""
    table_names = {
        table.name: stored_name for table, stored_name in StoredTables.NAMES.items()
    }
    return (
        find_foreign_key_violations(StoredTables(spark, data_dir))
        .replace(table_names, subset="table_name")
        .replace(StoredTables.COLUMN_NAMES, subset="column_name")
    )


def overview_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the overview's total with the stored row count, broken down by exclusion reason."""
    return compute_overview_coverage(StoredTables(spark, data_dir))


def stored_air_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which stored air facilities differ from the air feed, and in which address columns."""
    cleaned_df = read_cleaned_feed(spark, data_dir, AIR_FEED)
    return detect_address_drift(StoredTables(spark, data_dir), cleaned_df, AIR_FEED)
