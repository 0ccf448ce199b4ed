"""Water case analytics: affected media, durations, backlog and audit sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    desc,
    explode,
    explode_outer,
    expr,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    percentile,
    product,
    row_number,
    sequence,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    year,
    zeroifnull,
)

from countywatch.analytics.units import CASE_KEY, has_valid_dates, water_cases
from countywatch.functions.counties import county_key
from countywatch.functions.dates import day_of, month_start
from countywatch.functions.text import normalize_text, split_parts
from countywatch.operators.series import cross_join_axis
from countywatch.runtime import materialize
from countywatch.sources.tables import read_water


def parse_media_list(media: Column | str) -> Column:
    """Parse a comma-separated list into distinct, non-empty, trimmed, lowercase entries."""
    entries = transform(split_parts(media), lambda entry: normalize_text(entry))
    return array_distinct(array_remove(entries, ""))


def count_cases_by_medium(water: DataFrame) -> DataFrame:
    """Count cases and facilities per medium, program and year. A case counts once per medium."""
    cases = water_cases(water, "issued", "closed", "ai_id", "program", "media")
    return (
        cases.withColumn("medium", explode_outer(parse_media_list("media")))
        .groupBy("medium", "program", year("issued").alias("year"))
        .agg(
            count("*").alias("cases"),
            count("closed").alias("closed_cases"),
            count_distinct("ai_id").alias("facilities"),
        )
    )


def compute_duration_stats(water: DataFrame) -> DataFrame:
    """Compute exact statistics of days from issue to closure, per program and enforcement action.

    Cases are pre-aggregated into a duration histogram, so each percentile buffers a few thousand
    weighted values rather than every case in a large program.
    """
    group_cols = ("program", "enforcement_action")
    days = when(has_valid_dates(), datediff("closed", "issued")).alias("days")
    histogram = (
        water_cases(water, "issued", "closed", *group_cols)
        .groupBy(*group_cols, days)
        .agg(count("*").alias("count"), count_if(isnull("closed")).alias("open"))
    )
    duration_count = F.sum(when(isnotnull("days"), col("count")).otherwise(0))
    return histogram.groupBy(*group_cols).agg(
        F.sum("count").alias("cases"),
        F.sum("open").alias("open_cases"),
        duration_count.alias("timed_cases"),
        try_divide(F.sum(col("days") * col("count")), duration_count).alias(
            "mean_days"
        ),
        percentile("days", 0.5, col("count")).alias("median_days"),
        percentile("days", 0.9, col("count")).alias("p90_days"),
        F.max("days").alias("max_days"),
    )


def backlog(water: DataFrame, age_threshold_days: int = 365) -> DataFrame:
    """Count opened, closed, still-open and aged cases per county for each month of the feed.

    An open case is aged once it is older than ``age_threshold_days``. To avoid exploding a case
    into one row per open month, each case emits only its state-change events, and the monthly
    backlog counts are running sums of those deltas.
    """
    aged_month = month_start(date_add("issued", age_threshold_days + 1))
    closed_month = month_start("closed")
    becomes_aged = closed_month.isNull() | (closed_month > aged_month)
    event_months = {
        "opened": month_start("issued"),
        "closed": closed_month,
        "turned_old": when(becomes_aged, aged_month),
        "closed_old": when(becomes_aged, closed_month),
    }
    events = array(
        *(
            struct(lit(name).alias("event"), m.alias("month"))
            for name, m in event_months.items()
        )
    )
    deltas = (
        water_cases(water, "issued", "closed", "county")
        .filter(has_valid_dates())
        .select(county_key("county").alias("county"), inline(events))
        .dropna(subset="month")
        .groupBy("county", "month")
        .agg(*(count_if(col("event") == name).alias(name) for name in event_months))
    )
    deltas = materialize(deltas, "backlog")
    spine = cross_join_axis(
        deltas.select("county").distinct(), _build_month_spine(water)
    )
    monthly = (
        deltas.unionByName(
            spine.withColumn("shown", lit(True)), allowMissingColumns=True
        )
        .groupBy("county", "month")
        .agg(
            F.max("shown").alias("shown"),
            *(zeroifnull(F.sum(name)).alias(name) for name in event_months),
        )
    )
    running_window = Window.partitionBy("county").orderBy("month")
    running_totals = monthly.withColumns(
        {
            "backlog": F.sum(col("opened") - col("closed")).over(running_window),
            "over_a_year": F.sum(col("turned_old") - col("closed_old")).over(
                running_window
            ),
        }
    )
    return running_totals.filter("shown").drop("shown", "turned_old", "closed_old")


def estimate_survival_curve(water: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the share of cases still open, by program and case age.

    Cases that have not closed by the feed's last fetch date are right-censored at that date.
    """
    last_fetch_date = water.agg(day_of(F.max("fetched_at"))).scalar()
    as_of = col("today")
    durations = (
        water_cases(water, "issued", "closed", "program")
        .withColumn("today", last_fetch_date)
        .filter(has_valid_dates() & (col("issued") <= as_of))
        .groupBy("program", datediff(least("closed", as_of), "issued").alias("days"))
        .agg(
            count("*").alias("leaving"),
            count_if(col("closed") <= as_of).alias("closures"),
        )
    )
    window = Window.partitionBy("program")
    survival_rate = 1 - col("closures") / col("at_risk")
    return (
        durations.withColumn(
            "at_risk", F.sum("leaving").over(window.orderBy(desc("days")))
        )
        .filter(col("closures") > 0)
        .withColumn("still_open", product(survival_rate).over(window.orderBy("days")))
        .select("program", "days", "at_risk", "closures", "still_open")
    )


def sample_cases_by_county(
    water: DataFrame, size: int = 10, seed: int = 0
) -> DataFrame:
    """Draw a stratified sample of up to ``size`` cases per county, with sampling weights.

    The cases with the lowest hashes of their case number are selected, so the sample does not
    depend on row order, and each task shuffles only its local top ``size`` rows per county.
    """
    cases = water_cases(water, "county").select(
        CASE_KEY,
        "record_id",
        struct(county_key("county").alias("county")).alias("stratum"),
    )
    stratum_sizes = cases.groupBy("stratum").agg(count("*").alias("county_cases"))
    window = Window.partitionBy("stratum").orderBy(
        xxhash64(lit(seed), CASE_KEY), CASE_KEY
    )
    sampled = cases.withColumn("draw", row_number().over(window)).filter(
        col("draw") <= size
    )
    weight = col("county_cases") / least("county_cases", lit(size))
    return sampled.join(stratum_sizes, "stratum").select(
        CASE_KEY, "record_id", "stratum.county", "county_cases", weight.alias("weight")
    )


def _build_month_spine(water: DataFrame) -> DataFrame:
    """Return one row per ``month`` from the feed's first fetch to its last."""
    first, last = (
        month_start(day_of(agg_fn("fetched_at"))) for agg_fn in (F.min, F.max)
    )
    month_range = water.agg(
        sequence(first, last, expr("INTERVAL 1 MONTH")).alias("months")
    )
    return month_range.select(explode("months").alias("month"))


def water_cases_by_medium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count water cases and facilities by affected medium, program and year."""
    return count_cases_by_medium(read_water(spark, data_dir))


def water_case_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time-to-close statistics for water cases, by program and enforcement action."""
    return compute_duration_stats(read_water(spark, data_dir))


def open_case_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count opened, closed and still-open water cases per county and month."""
    return backlog(read_water(spark, data_dir))


def case_closure_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the share of each program's water cases still open, by days since issue."""
    return estimate_survival_curve(read_water(spark, data_dir))


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible random sample of up to ten water cases per county for manual audit."""
    return sample_cases_by_county(read_water(spark, data_dir))
