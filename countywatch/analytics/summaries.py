"""Single-pass summaries of the combined feeds. Shuffle size does not grow with the record count."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    when,
    xxhash64,
)

from countywatch.functions.aggregates import frequent_items
from countywatch.functions.counties import county_key
from countywatch.functions.dates import day_of, leading_date, leading_year
from countywatch.operators.reshape import with_costly_columns
from countywatch.runtime import new_scratch_path, write_table
from countywatch.sources.tables import read_combined_feeds

# 2**14 registers give a standard error of 0.8%.
SKETCH_LOG_SIZE = 14
DELAY_PERCENTILES = (50, 90, 99)


def facility_sketches(records: DataFrame) -> DataFrame:
    """Return the record count and a HyperLogLog ``sketch`` of facility ids per county and year."""
    keys = {"county": county_key("county"), "year": leading_year("counted_date_text")}
    df = with_costly_columns(records, keys).dropna(subset=[*keys, "facility_id"])
    # Hash the ids first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("facility_id"), SKETCH_LOG_SIZE)
    return df.groupBy("county", "year").agg(
        count("*").alias("records"), sketch.alias("sketch")
    )


def merge_facility_sketches(sketches: DataFrame) -> DataFrame:
    """Merge ``facility_sketches`` from one or more loads into distinct counts at four levels."""
    levels = {
        "county_year": ["county", "year"],
        "county": ["county"],
        "year": ["year"],
        "all": [],
    }
    estimates = sketches.groupingSets(list(levels.values()), "county", "year").agg(
        get(lit(list(levels)), grouping_id().cast("int")).alias("level"),
        F.sum("records").alias("records"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("facilities"),
    )
    return estimates.select("level", "county", "year", "records", "facilities")


def compute_delay_percentiles(records: DataFrame) -> DataFrame:
    """Compute percentiles of the days from action date to fetch date, per source and county.

    Delays are whole days, so their histogram is as compact as a quantile sketch and is exact.
    """
    delay = datediff(day_of("fetched_at"), leading_date("action_date_text"))
    delays = with_costly_columns(records, {"delay": delay}).dropna(subset="delay")
    histogram = delays.groupBy("source", "county", "delay").count()
    group_window = Window.partitionBy("source", "county")
    cumulative_counts = histogram.withColumn(
        "county", county_key("county")
    ).withColumns(
        {
            "reached": F.sum("count").over(group_window.orderBy("delay")),
            "records": F.sum("count").over(group_window),
        }
    )
    cumulative_pct = col("reached") * 100 / col("records")
    return cumulative_counts.groupBy("source", "county", "records").agg(
        *(
            F.min(when(cumulative_pct >= percent, col("delay"))).alias(f"p{percent}")
            for percent in DELAY_PERCENTILES
        )
    )


def find_heavy_hitters(records: DataFrame, min_share: float = 0.02) -> DataFrame:
    """Find the facilities that account for at least ``min_share`` of a county's records.

    The result includes every such facility and none below ``min_share / 2``. Each county's
    frequent-items sketch is sized for an error under ``min_share / 8``, and the filter threshold
    is ``0.75 * min_share``.
    """
    df = with_costly_columns(records, {"county": county_key("county")})
    top_items = frequent_items("facility_id", math.ceil(2 / min_share))
    return (
        df.dropna(subset=["county", "facility_id"])
        .groupBy("county")
        .agg(count("*").alias("county_records"), top_items.alias("top"))
        .select(
            "county", inline("top").alias("facility_id", "records"), "county_records"
        )
        .filter(col("records") >= col("county_records") * 0.75 * min_share)
    )


def approx_distinct_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct facilities per county and year, per county, per year and overall."""
    sketches = facility_sketches(read_combined_feeds(spark, data_dir))
    return merge_facility_sketches(
        write_table(sketches, new_scratch_path(spark, "facility-sketches"))
    )


def approx_reporting_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reporting delay percentiles in days, per source and county."""
    return compute_delay_percentiles(read_combined_feeds(spark, data_dir))


def frequent_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent facilities in each county's records."""
    return find_heavy_hitters(read_combined_feeds(spark, data_dir))
