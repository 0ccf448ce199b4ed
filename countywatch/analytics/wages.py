"""Wage trends and the relationship between wages and enforcement.

All analyses here use one row per county and year, so window partitions are bounded by the number
of counties or years and do not grow with the number of enforcement rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    covar_pop,
    first,
    floor,
    lit,
    rank,
    regr_slope,
    row_number,
    stddev_pop,
    try_divide,
    when,
)

from countywatch.analytics.units import get_max_wages, build_wage_observations
from countywatch.warehouse.counties import with_county_name
from countywatch.warehouse.schema import COUNTIES, STATE_WAGES
from countywatch.warehouse.store import Store, StoredTables

SLOPE_UNIT = 1000


def growth(store: Store) -> DataFrame:
    """Compute each county's year-over-year and compound wage growth, state wage ratio and rank."""
    wage, year = col("wage"), col("year")

    def ratio_to(other: Column) -> Column:
        return when((wage > 0) & (other > 0), wage / other)

    window = Window.partitionBy("county_id").orderBy("year")
    prev_year_wage = F.max(wage).over(window.rangeBetween(-1, -1))
    cagr_exponent = try_divide(lit(1), year - first(year).over(window))
    wages = with_county_name(get_max_wages(store), store.read(COUNTIES))
    return wages.join(store.read(STATE_WAGES), "year", "left").select(
        "county_id",
        "year",
        "county",
        "wage",
        (ratio_to(prev_year_wage) - 1).alias("growth"),
        (F.pow(ratio_to(first(wage).over(window)), cagr_exponent) - 1).alias(
            "compound_growth"
        ),
        ratio_to(col("wage_that_year")).alias("state_ratio"),
        rank().over(Window.partitionBy("year").orderBy(wage.desc())).alias("wage_rank"),
    )


def compute_correlations(observations: DataFrame) -> DataFrame:
    """Compute yearly wage-enforcement correlations and the regression slope per 1,000 in wages."""
    wage, count = "wage", "total_enforcements"

    def mean_rank(column: str) -> Column:
        window = Window.partitionBy("year").orderBy(column)
        return (rank().over(window) + F.count("*").over(window)) / 2

    def has_variance(column: str) -> Column:
        return F.min(column) < F.max(column)

    def correlation(x: str, y: str) -> Column:
        sd_product = stddev_pop(x) * stddev_pop(y)
        return when(
            has_variance(x) & has_variance(y), try_divide(covar_pop(x, y), sd_product)
        )

    ranked = observations.withColumns(
        {"wage_rank": mean_rank(wage), "rank": mean_rank(count)}
    )
    return ranked.groupBy("year").agg(
        F.count("*").alias("counties"),
        correlation(wage, count).alias("pearson"),
        correlation("wage_rank", "rank").alias("spearman"),
        when(has_variance(wage), regr_slope(count, wage) * SLOPE_UNIT).alias("slope"),
    )


def compute_quartile_burden(observations: DataFrame) -> DataFrame:
    """Bucket counties into yearly wage quartiles and compute each quartile's enforcement share."""
    year_window = Window.partitionBy("year")
    row_index = row_number().over(year_window.orderBy("wage", "county_id")) - 1
    quartile = floor(4 * row_index / F.count("*").over(year_window)) + 1
    total = col("total_enforcements")
    return (
        observations.withColumn("quartile", quartile.cast("int"))
        .groupBy("year", "quartile")
        .agg(
            F.count("*").alias("counties"),
            F.min("wage").alias("min_wage"),
            F.max("wage").alias("max_wage"),
            F.sum(total).alias("total_enforcements"),
        )
        .withColumn("share", try_divide(total, F.sum(total).over(year_window)))
    )


def wage_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute wage trends per county, not adjusted for inflation."""
    return growth(StoredTables(spark, data_dir))


def wage_enforcement_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the yearly correlation between county wages and enforcement counts."""
    return compute_correlations(build_wage_observations(StoredTables(spark, data_dir)))


def enforcements_by_wage_quartile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute enforcement totals and shares by year and county wage quartile."""
    return compute_quartile_burden(
        build_wage_observations(StoredTables(spark, data_dir))
    )
