"""Data quality checks for matching the feeds' county spellings to the stored counties."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit

from countywatch.functions.counties import HOME_STATE, county_key, loose_key, strict_key
from countywatch.operators.dedup import first_per_key
from countywatch.operators.reshape import with_costly_columns
from countywatch.operators.similarity import find_similar_pairs
from countywatch.runtime import materialize
from countywatch.sources.tables import read_combined_feeds
from countywatch.warehouse.counties import build_county_lookup
from countywatch.warehouse.schema import COUNTIES
from countywatch.warehouse.store import StoredTables


def compare_county_matches(records_df: DataFrame, counties_df: DataFrame) -> DataFrame:
    """Return the county id that each matching rule resolves to, per source and county spelling."""
    loose_lookup_df = build_county_lookup(counties_df, loose_key)
    strict_lookup_df = build_county_lookup(counties_df, strict_key)
    spellings_df = (
        records_df.dropna(subset="county").groupBy("source", "county").count()
    )
    return (
        spellings_df.join(
            loose_lookup_df.alias("raw"), col("county") == col("raw.match_key"), "left"
        )
        .join(
            loose_lookup_df.alias("loose"),
            loose_key("county") == col("loose.match_key"),
            "left",
        )
        .join(
            strict_lookup_df.alias("strict"),
            strict_key("county") == col("strict.match_key"),
            "left",
        )
        .select(
            "source",
            "county",
            col("count").alias("records"),
            col("loose.county_id").alias("loose_id"),
            col("strict.county_id").alias("strict_id"),
            col("raw.county_id").alias("raw_id"),
            coalesce("loose.candidates", lit(0)).alias("loose_candidates"),
        )
    )


def find_spelling_suggestions(
    records_df: DataFrame, counties_df: DataFrame
) -> DataFrame:
    """Fuzzy match each unmatched county spelling to the closest stored county.

    The suggestion is null if no county is within an edit distance of two. ``alternatives`` counts
    the other stored counties at the same distance; a suggestion is safe to apply without review
    only when that count is zero.
    """
    lookup_df = build_county_lookup(counties_df, strict_key)
    spellings_df = records_df.groupBy("county").agg(count("*").alias("records"))
    unmatched_df = with_costly_columns(
        spellings_df, {"match_key": county_key("county")}
    ).dropna()
    unmatched_df = materialize(
        unmatched_df.join(lookup_df, "match_key", "left_anti"), "unknown-counties"
    )

    keys_df = unmatched_df.select("match_key").union(lookup_df.select("match_key"))
    pairs_df = find_similar_pairs(
        keys_df.withColumn("state", lit(HOME_STATE)), "state", "match_key"
    )
    symmetric_pairs = expr(
        "stack(2, text_a, text_b, text_b, text_a) AS (misspelt, match_key)"
    )
    best_matches_df = (
        pairs_df.select("distance", symmetric_pairs)
        .join(lookup_df, "match_key")
        .groupBy(col("misspelt").alias("match_key"), "distance")
        .agg(
            F.max("county_id").alias("county_id"),
            (count("*") - 1).alias("alternatives"),
        )
        .transform(first_per_key, ["match_key"], "distance")
        .join(counties_df, "county_id")
    )
    return unmatched_df.join(best_matches_df, "match_key", "left").select(
        "county", "records", "county_id", "county_name", "distance", "alternatives"
    )


def county_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match every county spelling in the feeds against the stored counties under each rule."""
    counties_df = StoredTables(spark, data_dir).read(COUNTIES)
    return compare_county_matches(read_combined_feeds(spark, data_dir), counties_df)


def suggest_county_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest corrections for unmatched feed counties before a load inserts them as new ones."""
    counties_df = StoredTables(spark, data_dir).read(COUNTIES)
    return find_spelling_suggestions(read_combined_feeds(spark, data_dir), counties_df)
