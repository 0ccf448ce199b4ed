"""County-level analytics for air actions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    lit,
    row_number,
    sqrt,
    year,
    zeroifnull,
)

from countywatch.analytics.units import get_actions_with_county
from countywatch.functions.dates import month_number, month_start
from countywatch.operators.series import cross_join_axis
from countywatch.runtime import materialize
from countywatch.sources.tables import read_air


def compute_restatements(actions: DataFrame) -> DataFrame:
    """Count actions per county and year as of year end, one year later and the latest data."""
    years_late = year("arrived") - year("action_date")
    return actions.groupBy("county", year("action_date").alias("year")).agg(
        count_if(years_late <= 0).alias("known_at_year_end"),
        count_if(years_late <= 1).alias("known_a_year_later"),
        F.count("*").alias("final_count"),
        F.max("arrived").alias("last_arrival"),
    )


def get_top_facilities(actions: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the top facilities by action count per county and year, with their share of the total.

    Spark limits each group to ``top_n`` rows within each task before the ranking shuffle, and the
    totals come from an aggregation, so a skewed county never ends up whole in a single task.
    """
    facility_counts = actions.groupBy(
        "county", year("action_date").alias("year"), "ai"
    ).agg(F.count("*").alias("actions"), F.max("action_date").alias("last_date"))
    facility_counts = materialize(facility_counts, "facility-years")
    totals = facility_counts.groupBy("county", "year").agg(
        F.sum("actions").alias("total")
    )
    rank_window = Window.partitionBy("county", "year").orderBy(
        desc("actions"), desc("last_date"), "ai"
    )
    return (
        facility_counts.withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= top_n)
        .join(totals, ["county", "year"])
        .withColumn("share", col("actions") / col("total"))
        .select("county", "year", "position", "ai", "actions", "last_date", "share")
    )


def compute_action_mix(actions: DataFrame) -> DataFrame:
    """Compare action counts per county and code with those expected under the statewide mix."""
    pair_counts = materialize(actions.groupBy("county", "code").count(), "mix")
    county_totals = pair_counts.groupBy("county").agg(F.sum("count").alias("in_county"))
    code_totals = pair_counts.groupBy("code").agg(F.sum("count").alias("with_code"))
    state_share = col("with_code") / pair_counts.agg(F.sum("count")).scalar()
    return (
        cross_join_axis(county_totals, pair_counts.select("code"))
        .join(code_totals, "code")
        .join(pair_counts, ["county", "code"], "left")
        .withColumn("actions", coalesce("count", lit(0)))
        .withColumn("expected", col("in_county") * state_share)
        .select(
            "county",
            "code",
            "actions",
            (col("actions") / col("in_county")).alias("share"),
            "expected",
            (col("actions") / col("expected")).alias("concentration"),
        )
    )


def detect_spikes(
    actions: DataFrame,
    baseline_months: int = 12,
    num_std: int = 3,
    min_actions: int = 5,
) -> DataFrame:
    """Return county-months more than ``num_std`` standard deviations above their baseline mean.

    The baseline covers the preceding calendar months, including those with no actions. The
    comparison uses exact integer arithmetic, so rounding cannot misclassify a month that lies
    exactly on the threshold.
    """
    monthly = actions.groupBy("county", month_start("action_date").alias("month")).agg(
        F.count("*").alias("actions")
    )
    baseline_window = (
        Window.partitionBy("county")
        .orderBy(month_number("month"))
        .rangeBetween(-baseline_months, -1)
    )
    count = col("actions").cast("decimal(15,0)")
    rolling_sums = monthly.withColumns(
        {
            "total": zeroifnull(F.sum(count).over(baseline_window)),
            "squares": zeroifnull(F.sum(count * count).over(baseline_window)),
        }
    )
    # Scale the excess over the mean by baseline_months, and the variance by baseline_months**2.
    excess = count * baseline_months - col("total")
    variance = col("squares") * baseline_months - col("total") * col("total")
    is_spike = (
        (count >= min_actions)
        & (excess > 0)
        & (excess * excess > variance * num_std**2)
    )
    return rolling_sums.filter(is_spike).select(
        "county",
        "month",
        "actions",
        (col("total").cast("double") / baseline_months).alias("baseline_mean"),
        (sqrt(variance) / baseline_months).alias("baseline_sd"),
    )


def late_record_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how late-arriving records change each county's air action count after year end."""
    return compute_restatements(get_actions_with_county(read_air(spark, data_dir)))


def top_facilities_per_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five facilities with the most air actions in each county and year."""
    return get_top_facilities(get_actions_with_county(read_air(spark, data_dir)))


def county_action_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each county's distribution of air action codes with the statewide distribution."""
    return compute_action_mix(get_actions_with_county(read_air(spark, data_dir)))


def monthly_action_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find months in which a county's air action count spiked relative to the prior 12 months."""
    return detect_spikes(get_actions_with_county(read_air(spark, data_dir)))
