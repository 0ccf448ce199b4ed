"""Per-facility event sequence analytics: payment lag, episodes, transitions and cohorts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    datediff,
    desc,
    isnotnull,
    lag,
    struct,
    when,
)

from countywatch.analytics.units import (
    FINE_ASSESSED,
    FINE_PAID,
    EPISODE_GAP_DAYS,
    REFERRAL,
    air_actions,
    with_next_action,
)
from countywatch.functions.dates import leading_date
from countywatch.sources.tables import read_air, read_combined_feeds


def match_fines_to_payments(actions: DataFrame) -> DataFrame:
    """Match each assessed fine to the facility's first payment on or after that date, if any.

    Backfilling the payment date with a descending window avoids a range join.
    """
    fines = actions.filter(col("code").isin(FINE_ASSESSED, FINE_PAID))
    backfill_window = Window.partitionBy("ai").orderBy(desc("action_date"))
    payment_date = when(col("code") == FINE_PAID, col("action_date"))
    fines_per_payment = count("*").over(Window.partitionBy("ai", "paid"))
    return (
        fines.withColumn("paid", F.min(payment_date).over(backfill_window))
        .filter(col("code") == FINE_ASSESSED)
        .select(
            "ai",
            col("action_date").alias("assessed"),
            "paid",
            datediff("paid", "action_date").alias("days_to_pay"),
            when(isnotnull("paid"), fines_per_payment).alias("fines_settled"),
        )
    )


def sessionize_actions(
    actions: DataFrame, max_gap_days: int = EPISODE_GAP_DAYS
) -> DataFrame:
    """Group each facility's actions into episodes, splitting on gaps over ``max_gap_days``."""
    facility_window = Window.partitionBy("ai").orderBy("action_date", "code")
    gap = datediff("action_date", lag("action_date").over(facility_window))
    episode = count_if(col("gap") > max_gap_days).over(facility_window) + 1
    sort_key = struct("action_date", "code")
    return (
        actions.withColumn("gap", gap)
        .withColumn("episode", episode.cast("int"))
        .groupBy("ai", "episode")
        .agg(
            F.min("action_date").alias("start_date"),
            F.max("action_date").alias("end_date"),
            F.min(sort_key)["code"].alias("first_code"),
            F.max(sort_key)["code"].alias("last_code"),
            count("*").alias("actions"),
            bool_or(col("code") == REFERRAL).alias("referred"),
        )
    )


def transitions(actions: DataFrame) -> DataFrame:
    """Compute the count, facility count, share and mean gap for each pair of consecutive codes."""
    transition_stats = (
        with_next_action(actions)
        .groupBy(
            "ai", col("code").alias("from_code"), col("next_code").alias("to_code")
        )
        .agg(count("*").alias("moves"), F.sum("days_to_next").alias("days"))
        .groupBy("from_code", "to_code")
        .agg(
            F.sum("moves").alias("transitions"),
            count("*").alias("facilities"),
            (F.sum("days") / F.sum("moves")).alias("mean_days"),
        )
    )
    share = col("transitions") / F.sum("transitions").over(
        Window.partitionBy("from_code")
    )
    return transition_stats.select(
        "from_code",
        "to_code",
        "transitions",
        "facilities",
        share.alias("share"),
        "mean_days",
    )


def build_recurrence_cohorts(records: DataFrame) -> DataFrame:
    """Group facilities into cohorts by first active year and count those active in later years."""
    year = F.year(leading_date("action_date_text")).alias("year")
    facility_years = records.select("facility_id", year).dropna().distinct()
    first_year = F.min("year").over(Window.partitionBy("facility_id"))
    counts = (
        facility_years.withColumn("cohort_year", first_year)
        .groupBy("cohort_year", (col("year") - col("cohort_year")).alias("years_later"))
        .agg(count("*").alias("facilities"))
    )
    cohort_size = F.max("facilities").over(Window.partitionBy("cohort_year"))
    return counts.withColumns(
        {"cohort_size": cohort_size, "share": col("facilities") / cohort_size}
    )


def fine_payment_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the days to payment for each air fine, or null if it is still unpaid."""
    return match_fines_to_payments(air_actions(read_air(spark, data_dir)))


def enforcement_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each facility's air actions into episodes separated by long periods of inactivity."""
    return sessionize_actions(air_actions(read_air(spark, data_dir)))


def action_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize transitions between consecutive air actions at the same facility."""
    return transitions(air_actions(read_air(spark, data_dir)))


def facility_recurrence_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how many of each year's newly cited facilities are cited again in either feed."""
    return build_recurrence_cohorts(read_combined_feeds(spark, data_dir))
