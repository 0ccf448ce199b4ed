"""Infer each facility's operating company from its name.

A name such as ``Kaluvex Printing, LLC - North Plant`` consists of a brand, an industry suffix, a
legal form and a site. Facilities with the same brand are assumed to share an operator. Legal forms
come from a fixed list; industry suffixes are learned from the data, as the suffixes that have no
dominant preceding token.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    expr,
    get,
    initcap,
    isnotnull,
    lit,
    lower,
    max_by,
    min_by,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    size,
    struct,
    when,
    zeroifnull,
)

from countywatch.analytics.units import air_actions, water_cases
from countywatch.facilities.duplicates import normalize_name
from countywatch.functions.counties import county_key
from countywatch.functions.facilities import extract_city, five_digit_zip
from countywatch.functions.text import (
    empty_to_null,
    normalize_text,
    remove_accents,
    collapse_whitespace,
)
from countywatch.operators.joins import salted_join
from countywatch.operators.similarity import find_similar_pairs
from countywatch.runtime import materialize, run_concurrently
from countywatch.sources.feeds import LOCATION, union_feeds
from countywatch.sources.tables import read_air, read_water

# Tokens that denote a company's legal form.
LEGAL_FORMS = (
    "co company corp corporation inc incorporated limited llc llp lp ltd plc".split()
)


def tokenize_company_name(name: Column | str) -> Column:
    """Split a name into lowercase, unaccented tokens, stopping at its legal form or site suffix."""
    text = lower(remove_accents(collapse_whitespace(name)))
    text = regexp_replace(text, r"^the |['’]s\b|\.", "")
    text = regexp_replace(
        text, rf"(?: - | [\"(]|[ ,](?:{'|'.join(LEGAL_FORMS)})(?![\w-])).*", ""
    )
    return regexp_extract_all(text, lit(r"[\p{L}\p{Nd}]+"), 0)


def get_most_common_attributes(records_df: DataFrame) -> DataFrame:
    """Return each facility's name, county and location from their most frequent combination.

    An attribute that is null there falls back to the most frequent combination that has a value.
    """
    attributes = {
        "facility_name": empty_to_null(collapse_whitespace("facility_name")),
        "county": county_key("county"),
        LOCATION: empty_to_null(LOCATION),
    }
    counts_df = (
        records_df.dropna(subset="facility_id")
        .groupBy("facility_id", *attributes)
        .count()
    )
    return (
        counts_df.withColumns(attributes)
        .groupBy("facility_id")
        .agg(
            *(
                F.max(when(isnotnull(name), struct("count", name)))[name].alias(name)
                for name in attributes
            )
        )
    )


def find_industry_suffixes(facilities_df: DataFrame) -> DataFrame:
    """Return ``trade_at`` per facility: the start index of the longest industry suffix in ``words``.

    Counting distinct preceding tokens, a suffix is an industry suffix if no single preceding token
    has a majority, and the suffix accounts for most occurrences of its own first token. So
    ``Auto Body`` qualifies, while in ``Red Heron Dairy`` only ``Dairy`` does: ``Heron`` either
    follows only ``Red``, or precedes other industry suffixes too. Both thresholds are ratios, so
    they do not depend on data volume.
    """
    suffixes_df = facilities_df.select(
        "facility_id", "words", posexplode("words").alias("at", "word")
    ).withColumn(
        "ending", array_join(F.slice("words", col("at") + 1, size("words")), " ")
    )
    previous_token = get("words", col("at") - 1)
    occurrences_df = (
        suffixes_df.filter(col("at") > 0)
        .select("word", "ending", previous_token)
        .distinct()
    )
    suffix_counts_df = occurrences_df.groupBy("word", "ending").agg(
        count("*").alias("uses")
    )
    top_suffixes_df = suffix_counts_df.groupBy("word").agg(
        max_by("ending", "uses").alias("ending"),
        (1 / F.max("uses")).alias("tie_to_word_before"),
        (F.max("uses") / F.sum("uses")).alias("share_of_word"),
    )
    industries_df = top_suffixes_df.filter(
        (col("tie_to_word_before") <= 0.5) & (col("share_of_word") > 0.5)
    )
    return (
        salted_join(
            suffixes_df, industries_df.select("ending"), ["ending"], "facility_id"
        )
        .groupBy("facility_id")
        .agg(F.min("at").alias("trade_at"))
    )


def with_brand(facilities_df: DataFrame) -> DataFrame:
    """Add ``brand`` to each named facility: the tokens in ``words`` before the industry suffix.

    If that prefix is empty or equals the facility's own city or county, it is too generic to
    identify a company, so all tokens are used instead.
    """
    prefix = array_join(F.slice("words", 1, "trade_at"), " ")
    is_place_name = prefix.eqNullSafe(
        normalize_text(extract_city(LOCATION))
    ) | prefix.eqNullSafe(col("county"))
    brand = when((prefix != "") & ~is_place_name, prefix).otherwise(
        array_join("words", " ")
    )
    return (
        facilities_df.join(find_industry_suffixes(facilities_df), "facility_id", "left")
        .withColumn("brand", empty_to_null(brand))
        .drop("words", "trade_at")
    )


def correct_misspellings(
    branded_df: DataFrame, similar_pairs_df: DataFrame
) -> DataFrame:
    """Assign each facility the most common brand among similar names in its ZIP code.

    Unrelated brands can also differ by one letter, so similar spelling alone never merges them.
    """
    join_keys = ["zip", "key"]
    brand_counts_df = branded_df.groupBy("brand").agg(count("*").alias("size"))
    candidates_df = salted_join(
        branded_df.select(*join_keys, "brand").distinct(),
        brand_counts_df,
        ["brand"],
        "key",
    )
    symmetric_pairs = expr("stack(2, text_a, text_b, text_b, text_a) AS (taker, other)")
    corrections_df = (
        similar_pairs_df.select("zip", symmetric_pairs)
        .withColumn("key", explode(array("taker", "other")))
        .join(candidates_df, join_keys)
        .groupBy("zip", col("taker").alias("key"))
        .agg(min_by("brand", struct(-col("size"), "brand")).alias("adopted"))
    )
    joined_df = salted_join(
        branded_df, corrections_df, join_keys, "facility_id", "left"
    )
    return joined_df.withColumn("brand", coalesce("adopted", "brand"))


def operators(air_df: DataFrame, water_df: DataFrame) -> DataFrame:
    """Return one row per facility with its ``operator``, enforcement count and operator totals.

    Enforcements are air actions plus water cases. A facility with no name in any record has a null
    operator, and its totals cover only that facility.
    """
    facilities_df = get_most_common_attributes(
        union_feeds(air_df, water_df)
    ).withColumns(
        {
            "words": tokenize_company_name("facility_name"),
            "key": normalize_name("facility_name"),
            "zip": five_digit_zip(LOCATION),
        }
    )
    facilities_df = materialize(facilities_df, "facilities")
    enforcements_df = (
        air_actions(air_df)
        .select("ai")
        .union(water_cases(water_df, "ai_id").select("ai_id"))
    )
    branded_df, similar_pairs_df, counts_df = run_concurrently(
        air_df.sparkSession,
        lambda: materialize(with_brand(facilities_df), "brands"),
        lambda: materialize(
            find_similar_pairs(facilities_df, "zip", "key"), "look-alikes"
        ),
        lambda: materialize(enforcements_df.groupBy("ai").count(), "enforcements"),
    )
    assigned_df = (
        correct_misspellings(branded_df, similar_pairs_df)
        .join(counts_df.toDF("facility_id", "count"), "facility_id", "left")
        .select(
            initcap("brand").alias("operator"),
            "facility_id",
            "facility_name",
            "county",
            zeroifnull("count").alias("enforcements"),
        )
    )
    assigned_df = materialize(assigned_df, "operators")
    totals_df = assigned_df.groupBy("operator").agg(
        count("*").alias("facilities"),
        count_distinct("county").alias("counties"),
        F.sum("enforcements").alias("total"),
    )
    return salted_join(
        assigned_df, totals_df, ["operator"], "facility_id", "left"
    ).select(
        *assigned_df.columns,
        coalesce("facilities", lit(1)).alias("operator_facilities"),
        coalesce("counties", isnotnull("county").cast("int")).alias(
            "operator_counties"
        ),
        coalesce("total", "enforcements").alias("operator_enforcements"),
    )


def group_facilities_by_operator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each facility with its operating company and that company's totals across counties."""
    return operators(read_air(spark, data_dir), read_water(spark, data_dir))
