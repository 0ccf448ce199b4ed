"""Duplicate detection and entity resolution for facility ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    greatest,
    least,
    lit,
    lower,
    regexp_replace,
    struct,
)

from countywatch.functions.facilities import five_digit_zip
from countywatch.functions.text import empty_to_null, normalize_text
from countywatch.operators.components import connected_components
from countywatch.operators.joins import salted_join
from countywatch.operators.similarity import find_similar_pairs
from countywatch.runtime import materialize
from countywatch.sources.feeds import LOCATION
from countywatch.sources.tables import read_combined_feeds


def normalize_name(name: Column | str) -> Column:
    """Lowercase a name and keep only letters and digits. Return null if none remain."""
    return empty_to_null(regexp_replace(lower(name), r"[^\p{L}\p{Nd}]+", ""))


def find_similar_names(records_df: DataFrame) -> DataFrame:
    """Return all pairs of facility ids in the same ZIP code with names within edit distance 2.

    Distinct names are compared rather than records, and the matches are then joined back to ids.
    """
    keyed_df = records_df.select(
        five_digit_zip(LOCATION).alias("zip"),
        normalize_name("facility_name").alias("key"),
        "facility_id",
    )
    names_df = materialize(keyed_df.distinct(), "names").dropna()
    exact_matches_df = (
        names_df.groupBy("zip", col("key").alias("text_a"))
        .count()
        .filter(col("count") > 1)
        .select(
            "zip", "text_a", col("text_a").alias("text_b"), lit(0).alias("distance")
        )
    )
    name_pairs_df = find_similar_pairs(names_df, "zip", "key").unionByName(
        exact_matches_df
    )
    with_left_id_df = name_pairs_df.join(
        names_df.toDF("zip", "text_a", "one"), ["zip", "text_a"]
    )
    id_pairs_df = salted_join(
        materialize(with_left_id_df, "name-pairs"),
        names_df.toDF("zip", "text_b", "other"),
        ["zip", "text_b"],
        spread_by="one",
    )
    return (
        id_pairs_df.filter(col("one") != col("other"))
        .groupBy(
            least("one", "other").alias("id_a"), greatest("one", "other").alias("id_b")
        )
        .agg(F.min(struct("distance", "zip")).alias("closest"))
        .select("id_a", "id_b", "closest.*")
    )


def resolve_entities(records_df: DataFrame) -> DataFrame:
    """Return each facility id with the minimum id and the size of its connected component.

    Ids are connected when they share a site (ZIP code and address). Each id gets an edge only to
    the site's minimum id, which connects them all without generating every pair.
    """
    addresses_df = records_df.dropna(subset="facility_id").select(
        "facility_id", "address", LOCATION
    )
    # The ZIP is fixed-width, so concatenating it with the address cannot cause key collisions.
    site_key = concat(
        five_digit_zip(LOCATION), empty_to_null(normalize_text("address"))
    ).alias("site")
    facility_sites_df = materialize(
        addresses_df.distinct().select("facility_id", site_key).distinct(), "sites"
    )
    valid_sites_df = facility_sites_df.dropna()
    shared_sites_df = (
        valid_sites_df.groupBy("site")
        .agg(F.min("facility_id").alias("hub"), count("*").alias("ids"))
        .filter(col("ids") > 1)
    )
    edges_df = salted_join(
        valid_sites_df, shared_sites_df, ["site"], "facility_id"
    ).select("facility_id", "hub")
    components_df = connected_components(
        edges_df.filter(col("facility_id") != col("hub"))
    )
    entities_df = components_df.groupBy("component").agg(
        F.min("node").alias("entity_id"), count("*").alias("entity_size")
    )
    node_entities_df = salted_join(components_df, entities_df, ["component"], "node")
    ids_df = facility_sites_df.select("facility_id").distinct()
    return ids_df.join(
        node_entities_df, col("facility_id") == col("node"), "left"
    ).select(
        "facility_id",
        coalesce("entity_id", "facility_id").alias("entity_id"),
        coalesce("entity_size", lit(1)).alias("entity_size"),
    )


def similar_facility_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate facility registrations by fuzzy name matching."""
    return find_similar_names(read_combined_feeds(spark, data_dir))


def resolve_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve facility ids into entities, following relocations and re-registrations transitively."""
    return resolve_entities(read_combined_feeds(spark, data_dir))
