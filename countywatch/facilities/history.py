"""Facility change history and document index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, isnotnull, isnull

from countywatch.functions.dates import day_of
from countywatch.functions.facilities import document_url, facility_key
from countywatch.functions.text import normalize_text, has_text
from countywatch.operators.ordered import collapse_runs
from countywatch.runtime import new_scratch_path, write_table
from countywatch.sources.tables import read_air
from countywatch.warehouse.schema import AIR
from countywatch.warehouse.store import Store, StoredTables


def versions(air_df: DataFrame) -> DataFrame:
    """Return one SCD Type 2 row per run of a facility's records with the same name and address."""
    complete_df = air_df.filter(
        isnotnull("ai") & has_text("facility_name") & has_text("addressinfo")
    )
    normalized_df = complete_df.select(
        "ai",
        "record_id",
        day_of("fetched_at").alias("day"),
        normalize_text("facility_name").alias("name"),
        normalize_text("addressinfo").alias("address"),
    )
    return collapse_runs(
        normalized_df, ["ai"], "record_id", ["name", "address"]
    ).select(
        "ai",
        col("run").cast("int").alias("version"),
        "name",
        "address",
        col("first.day").alias("valid_from"),
        col("next.day").alias("valid_to"),
        col("length").alias("records"),
    )


def documents(air_df: DataFrame, store: Store) -> DataFrame:
    """Return the feed record count, first fetch date and stored flag per facility key and URL."""
    feed_df = air_df.select(
        facility_key("ai", "facility_name").alias("ai_combined"),
        "documents.url",
        day_of("fetched_at").alias("fetched"),
    )
    stored_df = store.read(AIR).select(
        "ai_combined", document_url("documents").alias("url")
    )
    return (
        feed_df.unionByName(stored_df, allowMissingColumns=True)
        .filter(col("url") != "")
        .groupBy("ai_combined", "url")
        .agg(
            count("fetched").alias("feed_records"),
            F.min("fetched").alias("first_fetched"),
            bool_or(isnull("fetched")).alias("is_stored"),
        )
    )


def facility_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the SCD Type 2 facility dimension to a scratch table and read it back."""
    return write_table(
        versions(read_air(spark, data_dir)), new_scratch_path(spark, "facility-history")
    )


def document_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all document URLs per facility from the air feed and the stored air table."""
    return documents(read_air(spark, data_dir), StoredTables(spark, data_dir))
