"""The county dimension: name extraction, surrogate key assignment and lookups."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from countywatch.functions.counties import OUTSIDE_MARKER, header_county, state_of
from countywatch.operators.ordered import add_global_row_number
from countywatch.operators.reshape import union_all_by_name
from countywatch.warehouse.profiles import KeyFunction, LoadProfile


def get_feed_county_names(feed_dfs: Iterable[DataFrame]) -> DataFrame:
    """Return the distinct non-empty ``county_name`` values in the feeds, without normalization."""
    return _select_raw_county_names(feed_dfs).distinct()


def get_header_county_names(headers_df: DataFrame, profile: LoadProfile) -> DataFrame:
    """Extract ``county_name`` from the wage headers, including the last only if the profile allows."""
    included_df = (
        headers_df if profile.offers_last_header else headers_df.filter(~col("is_last"))
    )
    return included_df.select(header_county("header").alias("county_name"))


def get_incoming_county_names(
    feed_dfs: Iterable[DataFrame], headers_df: DataFrame, profile: LoadProfile
) -> DataFrame:
    """Return the distinct county names across the feeds and the wage headers."""
    return (
        _select_raw_county_names(feed_dfs)
        .unionByName(get_header_county_names(headers_df, profile))
        .distinct()
    )


def assign_new_county_ids(
    names_df: DataFrame, counties_df: DataFrame, outside_marker: str = OUTSIDE_MARKER
) -> DataFrame:
    """Build dimension rows for the distinct names not yet stored, with ids after the current max."""
    max_id = counties_df.agg(coalesce(F.max("county_id"), lit(0))).scalar()
    new_names_df = names_df.join(counties_df, "county_name", "left_anti")
    return add_global_row_number(new_names_df, ["county_name"], "number").select(
        (col("number") + max_id).alias("county_id"),
        "county_name",
        state_of("county_name", outside_marker).alias("state"),
    )


def build_county_lookup(counties_df: DataFrame, match_key_fn: KeyFunction) -> DataFrame:
    """Return the highest ``county_id`` and the number of ``candidates`` for each ``match_key``."""
    return counties_df.groupBy(match_key_fn("county_name").alias("match_key")).agg(
        F.max("county_id").alias("county_id"), count("*").alias("candidates")
    )


def with_county_id(
    df: DataFrame, join_key: Column, counties_df: DataFrame, match_key_fn: KeyFunction
) -> DataFrame:
    """Look up ``county_id`` by ``join_key``, using null if unmatched. Preserves the row count."""
    lookup_df = build_county_lookup(counties_df, match_key_fn).drop("candidates")
    keyed_df = df.drop("county_id").withColumn("match_key", join_key)
    return keyed_df.join(lookup_df, "match_key", "left").drop("match_key")


def with_county_name(df: DataFrame, counties_df: DataFrame) -> DataFrame:
    """Add the name for ``county_id`` as ``county``; null if the id is null or unknown."""
    names_df = counties_df.select("county_id", col("county_name").alias("county"))
    return df.join(names_df, "county_id", "left")


def _select_raw_county_names(feed_dfs: Iterable[DataFrame]) -> DataFrame:
    names_df = union_all_by_name(
        df.select(col("county").alias("county_name")) for df in feed_dfs
    )
    return names_df.filter(col("county_name") != "")
