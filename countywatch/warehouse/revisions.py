"""Upsert the latest row per key to apply case closures and corrections to the warehouse.

The merged table is written as a new version, so an interrupted job never loses stored rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, max_by, struct, when

from countywatch.operators.dedup import last_per_key
from countywatch.operators.merge import upsert
from countywatch.sources.feeds import WATER_FEED, Feed
from countywatch.sources.tables import read_landed_wages
from countywatch.warehouse.loader import (
    Loader,
    build_wage_checks,
    read_cleaned_feed,
    build_header_match_check,
)
from countywatch.warehouse.profiles import CORRECTED
from countywatch.warehouse.schema import (
    COUNTIES,
    COUNTY_WAGES,
    FACT_TABLES,
    WATER,
    Table,
)
from countywatch.warehouse.store import LOAD_ID, create_working_copy


def upsert_feed(
    loader: Loader,
    cleaned: DataFrame,
    feed: Feed,
    arrival: Sequence[str] = ("record_id",),
) -> DataFrame:
    """Upsert the latest valid record for each facility.

    Returns the merged table, with each row's ``previous`` values and ``change`` type.
    """
    table = FACT_TABLES[feed]
    latest_df = loader.choose_records(cleaned, feed, arrival, last_per_key).accepted
    return _merge(
        loader,
        table,
        loader.warehouse.read(table),
        loader.locate_records(latest_df, feed),
    )


def upsert_county_wages(loader: Loader, cells_df: DataFrame) -> DataFrame:
    """Upsert the last valid wage cell for each county and year.

    Keys without an update keep only their highest stored wage. Cells with an unmatched header, no
    year or no valid wage are quarantined. Returns the merged table, with each row's ``previous``
    values and ``change`` type.
    """
    checks = [build_header_match_check(), *build_wage_checks("figure", "wage")]
    valid_df, _ = loader.screen(COUNTY_WAGES, loader.locate_cells(cells_df), checks)
    latest_df = valid_df.groupBy(*COUNTY_WAGES.key).agg(
        max_by("wage", struct("line", "column_no"))
        .cast("bigint")
        .alias("wage_for_county")
    )
    stored_df = last_per_key(
        loader.warehouse.read(COUNTY_WAGES), COUNTY_WAGES.key, "wage_for_county"
    )
    return _merge(loader, COUNTY_WAGES, stored_df, latest_df)


def _merge(
    loader: Loader, table: Table, stored_df: DataFrame, updates_df: DataFrame
) -> DataFrame:
    merged_df = upsert(stored_df, updates_df.select(*table.columns), table.key)
    preserved_load_id = when(col("change") == "unchanged", col("previous")[LOAD_ID])
    loader.warehouse.replace(
        table,
        merged_df.withColumn(LOAD_ID, preserved_load_id.otherwise(loader.load_id)),
    )
    return upsert(stored_df, loader.warehouse.read(table).drop(LOAD_ID), table.key)


def upsert_water_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored water facilities after upserting the water feed's latest records."""
    loader = Loader(create_working_copy(spark, data_dir, (COUNTIES, WATER)), CORRECTED)
    cleaned_df = read_cleaned_feed(spark, data_dir, WATER_FEED)
    return upsert_feed(loader, cleaned_df, WATER_FEED).drop("previous")


def revise_county_wages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored county wages after upserting the latest values from all landed releases."""
    loader = Loader(
        create_working_copy(spark, data_dir, (COUNTIES, COUNTY_WAGES)), CORRECTED
    )
    cells_df = read_landed_wages(spark, data_dir).cells
    return upsert_county_wages(loader, cells_df).select(
        "county_id",
        "year",
        col("wage_for_county").alias("wage"),
        col("previous.wage_for_county").alias("previous_wage"),
        "change",
    )
