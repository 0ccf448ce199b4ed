"""Regressions on county wages."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    exp,
    expm1,
    lit,
    log,
    log1p,
    regr_slope,
    try_divide,
    when,
    zeroifnull,
)

from countywatch.analytics.units import get_max_wages, build_wage_observations
from countywatch.reports.filters import YEAR_RANGE
from countywatch.runtime import materialize, run_concurrently
from countywatch.warehouse.overview import count_by_county_id
from countywatch.warehouse.store import Store, StoredTables

# The year effects have converged once every year's mean residual is below this in absolute value.
TOLERANCE = 1e-13

# Log wage variance below this, after removing the fixed effects, is floating-point noise.
NOISE_VARIANCE = 1e-20


def fit_wage_elasticity(observations: DataFrame) -> DataFrame:
    """Fit ``ln(1 + count) = elasticity * ln(wage) + county effect + year effect`` exactly.

    Demeaning by county removes the county fixed effects. That leaves one small linear system for
    the year effects, and the elasticity is the slope between the residuals of the two variables
    (the Frisch-Waugh-Lovell theorem).
    """
    logs = observations.filter(col("wage") > 0).withColumns(
        {"x": log("wage"), "y": log1p("total_enforcements")}
    )
    logs = materialize(logs, "panel")
    residuals = logs.join(_estimate_year_effects(logs), "year").withColumns(
        {
            f"{name}_left": _demean_by_county(col(name) - col(f"{name}_effect"))
            for name in "xy"
        }
    )
    x_residual = col("x_left")
    y_residual = col("y_left")
    variance = avg(x_residual * x_residual)
    slope = when(
        variance > NOISE_VARIANCE, try_divide(avg(x_residual * y_residual), variance)
    )
    elasticity = residuals.agg(slope).first()[0]
    return residuals.select(
        "county_id",
        "year",
        "wage",
        "total_enforcements",
        exp(col("y") - y_residual + x_residual * (elasticity or 0.0)).alias(
            "fitted_level"
        ),
        lit(elasticity).cast("double").alias("elasticity"),
    )


def impute_missing_wages(store: Store, min_years: int = 3) -> DataFrame:
    """Impute missing wages for county-years with enforcements from each county's log-linear trend."""
    wages = get_max_wages(store).filter(col("wage") > 0)
    log_wage = log("wage")
    trends = wages.groupBy("county_id").agg(
        F.count("*").cast("int").alias("years"),
        when(F.count("*") >= min_years, regr_slope(log_wage, "year")).alias("slope"),
        avg("year").alias("mid_year"),
        avg(log_wage).alias("mid_level"),
    )
    missing_wages = (
        count_by_county_id(store)
        .filter(col("year").between(*YEAR_RANGE))
        .join(wages, ["county_id", "year"], "left_anti")
    )
    predicted_log_wage = col("mid_level") + col("slope") * (
        col("year") - col("mid_year")
    )
    return missing_wages.join(trends, "county_id", "left").select(
        "county_id",
        "year",
        "total_enforcements",
        zeroifnull("years").alias("years_used"),
        exp(predicted_log_wage).alias("estimated_wage"),
        expm1("slope").alias("yearly_growth"),
    )


def _demean_by_county(value: Column) -> Column:
    return value - avg(value).over(Window.partitionBy("county_id"))


def _estimate_year_effects(logs: DataFrame) -> DataFrame:
    """Estimate least-squares ``x_effect`` and ``y_effect`` per ``year``, controlling for county."""
    solvers = (partial(_solve_year_effects, logs, name) for name in "xy")
    x_effects, y_effects = run_concurrently(logs.sparkSession, *solvers)
    return x_effects.join(y_effects, "year")


def _solve_year_effects(logs: DataFrame, name: str) -> DataFrame:
    """Solve the normal equations by conjugate gradient, preconditioned by each year's row count.

    The solver is matrix-free. Each matrix-vector product is one pass over the panel: join each
    year's value to its observations, demean by county, and sum by year.
    """
    count, residual, direction, matvec = map(
        col, ("count", "residual", "direction", "image")
    )
    solver_state = (
        logs.withColumn("residual", _demean_by_county(col(name)))
        .groupBy("year")
        .agg(F.count("*").alias("count"), F.sum(residual).alias("residual"))
        .withColumns({"effect": lit(0.0), "direction": residual / count})
    )
    while True:
        product = logs.join(solver_state, "year").withColumn(
            "image", _demean_by_county(direction)
        )
        product = product.groupBy(*solver_state.columns).agg(
            F.sum(matvec).alias("image")
        )
        solver_state = materialize(product, "years")
        max_residual, residual_norm_sq, curvature, cross_term, matvec_norm_sq = (
            solver_state.agg(
                F.max(F.abs(residual) / count),
                F.sum(residual * residual / count),
                F.sum(direction * matvec),
                F.sum(residual * matvec / count),
                F.sum(matvec * matvec / count),
            ).first()
        )
        if max_residual is None or max_residual < TOLERANCE or curvature <= 0:
            return solver_state.select("year", col("effect").alias(f"{name}_effect"))
        alpha = residual_norm_sq / curvature
        beta = max(
            1 + alpha * (alpha * matvec_norm_sq - 2 * cross_term) / residual_norm_sq,
            0.0,
        )
        solver_state = solver_state.withColumns(
            {
                "effect": col("effect") + alpha * direction,
                "residual": residual - alpha * matvec,
                "direction": (residual - alpha * matvec) / count + beta * direction,
            }
        ).drop("image")


def wage_effect_on_enforcement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the wage elasticity of enforcement with county and year fixed effects."""
    return fit_wage_elasticity(build_wage_observations(StoredTables(spark, data_dir)))


def forecast_county_wages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate wages for the county-years that have enforcements but no published wage."""
    return impute_missing_wages(StoredTables(spark, data_dir))
