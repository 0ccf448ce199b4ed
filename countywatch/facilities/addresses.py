"""Standardize facility addresses and impute missing location fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    isnotnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from countywatch.facilities.address_parts import parse_address, parse_location
from countywatch.functions.counties import county_key, strict_key
from countywatch.functions.facilities import five_digit_zip
from countywatch.functions.text import empty_to_null
from countywatch.operators.dedup import get_mode_per_key
from countywatch.operators.joins import salted_join
from countywatch.operators.reshape import with_costly_columns
from countywatch.runtime import materialize, repartition_small_scan
from countywatch.sources.feeds import LOCATION
from countywatch.sources.tables import read_combined_feeds

PLACE_COLUMNS = ("city", "state", "zip")
SITE_KEY = ("facility_id", "number", "street")


def standardize_records(records_df: DataFrame) -> DataFrame:
    """Return one parsed address per record.

    A missing city, state or ZIP is imputed from the most frequent complete location for the same
    facility and street address, unless that conflicts with the record's non-null values.
    ``is_filled`` flags the imputed records.
    """
    parsed_df = parse_location(parse_address(records_df)).select(
        "source",
        "record_id",
        *SITE_KEY,
        empty_to_null(concat_ws(", ", "unit", "spill")).alias("unit"),
        *PLACE_COLUMNS,
        "zip4",
        "remark",
    )
    parsed_df = materialize(parsed_df, "addresses")
    is_complete = isnotnull("city") & isnotnull("state") & isnotnull("zip")
    complete_df = parsed_df.filter(is_complete).withColumns(
        {"usual": struct(*PLACE_COLUMNS), "count": lit(1)}
    )
    mode_df = get_mode_per_key(complete_df, SITE_KEY, "usual", "count").select(
        *SITE_KEY, "usual"
    )

    merged_location = struct(
        *(coalesce(name, f"usual.{name}").alias(name) for name in PLACE_COLUMNS)
    )
    is_filled = col("is_filled")
    imputed_df = (
        salted_join(
            parsed_df.filter(~is_complete), mode_df, SITE_KEY, "record_id", "left"
        )
        .withColumn("is_filled", merged_location.eqNullSafe(col("usual")))
        .withColumns(
            {
                name: when(is_filled, col(f"usual.{name}")).otherwise(col(name))
                for name in PLACE_COLUMNS
            }
        )
        .drop("usual")
    )
    return (
        parsed_df.filter(is_complete)
        .withColumn("is_filled", lit(False))
        .unionByName(imputed_df)
    )


def impute_counties_by_zip(records_df: DataFrame) -> DataFrame:
    """For each record without a county, return the most frequent county in its ZIP code."""
    key_columns = {"zip": five_digit_zip(LOCATION), "county": county_key("county")}
    counts_df = with_costly_columns(
        records_df.groupBy(LOCATION, "county").count(), key_columns
    )
    mode_df = get_mode_per_key(counts_df.dropna(), ["zip"], "county", "count")
    missing_county_df = records_df.filter(
        coalesce(strict_key("county"), lit("")) == ""
    ).select("source", "record_id", key_columns["zip"].alias("zip"))
    missing_county_df = materialize(missing_county_df, "without-county")
    return salted_join(missing_county_df, mode_df, ["zip"], "record_id", "left").select(
        "source",
        "record_id",
        "zip",
        "county",
        zeroifnull("votes").alias("votes"),
        (col("votes") / col("all_votes")).alias("share"),
    )


def standardize_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the addresses in both feeds into number, street, unit, city, state and ZIP."""
    return standardize_records(
        repartition_small_scan(read_combined_feeds(spark, data_dir), "record_id")
    )


def fill_county_from_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing counties in both feeds from the ZIP code."""
    return impute_counties_by_zip(read_combined_feeds(spark, data_dir))
