"""Forecasts of monthly air actions per county, based on prior years."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    make_date,
    month,
    sequence,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from countywatch.analytics.units import get_actions_with_county
from countywatch.runtime import materialize
from countywatch.sources.tables import read_air

FORECAST_YEAR = 2025

# Exponential decay factor: the weight of each historical year relative to the following year.
YEARLY_DECAY = 0.7

# Weighted action count at which a county's own seasonality gets the same weight as the state's.
SEASONAL_PRIOR_WEIGHT = 3000


def forecast_monthly_actions(
    actions: DataFrame, year: int = FORECAST_YEAR
) -> DataFrame:
    """Return forecast, actual and prior-year action counts per county and month of ``year``.

    Most counties have too few actions to estimate their own trend or seasonality. The forecast is
    the expected state total, times the county's recent share, times a seasonal profile that is
    shrunk toward the state's when the county has little history.
    """
    counts = actions.groupBy(
        "county",
        (year - F.year("action_date")).alias("age"),
        month("action_date").alias("month_no"),
    ).count()

    def sum_at_lag(lag_years: int) -> Column:
        return F.sum(when(col("age") == lag_years, col("count")).otherwise(0))

    is_historical = col("age") > 0
    weighted_count = when(
        is_historical, col("count") * F.pow(lit(YEARLY_DECAY), col("age") - 1)
    )
    county_months = counts.groupBy("county", "month_no").agg(
        sum_at_lag(0).alias("actual"),
        sum_at_lag(1).alias("last_year"),
        sum_at_lag(2).alias("year_before"),
        F.sum(weighted_count).alias("weight"),
    )
    county_months = materialize(county_months, "county-months")

    # Damp the trend: clamp last year's growth ratio and assume half of it (in log terms) continues.
    growth = coalesce(try_divide(F.sum("last_year"), F.sum("year_before")), lit(1.0))
    damped_growth = sqrt(least(greatest(growth, lit(0.5)), lit(2.0)))
    scale_factor = county_months.agg(
        try_divide(F.sum("last_year") * damped_growth, F.sum("weight"))
    ).scalar()
    state_months = county_months.groupBy("month_no").agg(
        F.sum("weight").alias("state_weight")
    )
    state_share = try_divide(
        "state_weight", county_months.agg(F.sum("weight")).scalar()
    )
    seasonal_share = (col("weight") + state_share * SEASONAL_PRIOR_WEIGHT) / (
        col("level") + SEASONAL_PRIOR_WEIGHT
    )

    county_levels = (
        county_months.groupBy("county").agg(F.sum("weight").alias("level")).dropna()
    )
    return (
        county_levels.withColumn("month_no", explode(sequence(lit(1), lit(12))))
        .join(county_months, ["county", "month_no"], "left")
        .join(state_months, "month_no", "left")
        .fillna(0)
        .select(
            "county",
            make_date(lit(year), "month_no", lit(1)).alias("month"),
            "actual",
            "last_year",
            zeroifnull(col("level") * scale_factor * seasonal_share).alias("forecast"),
        )
    )


def forecast_county_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return year-ahead forecasts of each county's monthly air actions alongside the actuals."""
    return forecast_monthly_actions(get_actions_with_county(read_air(spark, data_dir)))
