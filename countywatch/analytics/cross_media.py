"""Analytics for facilities subject to both air and water enforcement."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    datediff,
    desc,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    stack,
    when,
    xxhash64,
)

from countywatch.analytics.units import CASE_KEY, air_actions, water_cases
from countywatch.runtime import materialize
from countywatch.sources.tables import read_air, read_water

CASE_COLUMNS = (CASE_KEY, "ai_id", "issued", "closed")

# Sort order for same-day events, which makes a case's date range inclusive at both ends.
ISSUE, ACTION, CLOSURE = range(3)


def find_shared_facilities(air: DataFrame, water: DataFrame) -> DataFrame:
    """Return facilities with both air actions and dated water cases, noting which came first."""
    air_stats = (
        air_actions(air)
        .groupBy(col("ai").alias("facility_id"))
        .agg(F.count("*").alias("air_actions"), F.min("action_date").alias("first_air"))
    )
    water_stats = (
        water_cases(water, "ai_id", "issued")
        .dropna(subset="issued")
        .groupBy(col("ai_id").alias("facility_id"))
        .agg(F.count("*").alias("water_cases"), F.min("issued").alias("first_water"))
    )
    gap = datediff("first_water", "first_air")
    return air_stats.join(water_stats, "facility_id").select(
        "facility_id",
        "air_actions",
        "water_cases",
        "first_air",
        "first_water",
        when(gap > 0, "air")
        .when(gap < 0, "water")
        .otherwise("both")
        .alias("first_source"),
    )


def summarize_actions_during_cases(
    air: DataFrame, water: DataFrame, shard_size: int = 10_000
) -> DataFrame:
    """Summarize the facility's air actions between each water case's issue and closure dates.

    To avoid a range join, case boundaries and actions are unioned into one timeline per facility.
    A case's action count is the difference between the running counts at its two boundaries.
    Facilities with more than ``shard_size`` cases are salted to handle skew: their cases are split
    across shards and their actions are replicated to every shard.
    """
    cases = water_cases(water, "ai_id", "issued", "closed")
    cases = materialize(cases.dropna(subset=["ai_id", "issued"]), "cases")
    shard_counts = cases.groupBy("ai_id").agg(
        ceil(F.count("*") / shard_size).alias("shards")
    )
    hot_keys = materialize(shard_counts.filter(col("shards") > 1), "hot-facilities")
    num_shards = coalesce("shards", lit(1))

    end_date = coalesce("closed", lit(datetime.date.max))
    case_events = cases.join(hot_keys, "ai_id", "left").select(
        *CASE_COLUMNS,
        pmod(xxhash64(CASE_KEY), num_shards).alias("shard"),
        stack(lit(2), lit(ISSUE), "issued", lit(CLOSURE), end_date).alias(
            "event", "day"
        ),
    )
    actions = air_actions(air).withColumnsRenamed({"ai": "ai_id", "action_date": "day"})
    action_events = actions.join(hot_keys, "ai_id", "left").select(
        "ai_id",
        explode(sequence(lit(0), num_shards - 1)).alias("shard"),
        lit(ACTION).alias("event"),
        "day",
    )

    def value_at(event: int, column: str) -> Column:
        return F.max(when(col("event") == event, col(column)))

    count = greatest(
        value_at(CLOSURE, "actions_so_far") - value_at(ISSUE, "actions_so_far"), lit(0)
    )
    return (
        _with_running_stats(
            case_events.unionByName(action_events, allowMissingColumns=True)
        )
        .filter(col("event") != ACTION)
        .groupBy(*CASE_COLUMNS, "shard")
        .agg(
            count.alias("air_actions"),
            when(count > 0, value_at(ISSUE, "next_action")).alias("first_action"),
            when(count > 0, value_at(CLOSURE, "latest_action")).alias("last_action"),
        )
        .drop("shard")
    )


def _with_running_stats(events: DataFrame) -> DataFrame:
    """Add the running action count and the latest and next action dates, per facility and shard."""
    window = Window.partitionBy("ai_id", "shard").rowsBetween(
        Window.unboundedPreceding, 0
    )
    asc_window = window.orderBy("day", "event")
    desc_window = window.orderBy(desc("day"), desc("event"))
    action_day = when(col("event") == ACTION, col("day"))
    return events.withColumns(
        {
            "actions_so_far": F.count(action_day).over(asc_window),
            "latest_action": F.max(action_day).over(asc_window),
            "next_action": F.min(action_day).over(desc_window),
        }
    )


def cross_media_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facilities present in both feeds, with their action and case counts."""
    return find_shared_facilities(
        read_air(spark, data_dir), read_water(spark, data_dir)
    )


def air_actions_during_water_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the air actions against the same facility while each water case was open."""
    return summarize_actions_during_cases(
        read_air(spark, data_dir), read_water(spark, data_dir)
    )
