"""Water case models, trained on cases before a cutoff year and used to score the remaining cases."""

from __future__ import annotations

import datetime

from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    concat_ws,
    datediff,
    exp,
    expm1,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    log1p,
    min_by,
    percentile,
    posexplode,
    sequence,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from countywatch.analytics.cases import parse_media_list
from countywatch.analytics.units import CASE_KEY, has_valid_dates, water_cases
from countywatch.functions.aggregates import midpoint_quantile_levels
from countywatch.functions.dates import leading_year
from countywatch.models.forecast import FORECAST_YEAR
from countywatch.operators.joins import salted_join
from countywatch.runtime import materialize
from countywatch.sources.tables import read_water

# Residuals, in log days, are binned on a grid with this step size and step count either side of zero.
GRID_STEP = 0.02
GRID_STEPS = 500

# Cap reliability below 1 so that no feature is treated as a perfect predictor.
MAX_FEATURE_RELIABILITY = 0.99


def estimate_durations(water: DataFrame, year: int = FORECAST_YEAR) -> DataFrame:
    """Predict the duration of every case that had not closed by the start of ``year``.

    A linear regression fits ``ln(1 + days)`` on program and enforcement action, and its residuals
    give the error distribution. A case's duration cannot be less than its age at the cutoff, so
    the prediction is the median conditional on the duration exceeding that age.
    """
    cutoff_date = lit(datetime.date(year, 1, 1))
    feature_cols = ["program", "enforcement_action"]
    cases = water_cases(water, "issued", "closed", *feature_cols).filter(
        has_valid_dates()
    )
    cases = materialize(
        cases.withColumn("actual_days", datediff("closed", "issued")), "cases"
    )
    cases = FeatureHasher(
        inputCols=feature_cols, outputCol="features", numFeatures=512
    ).transform(cases)
    closed_before_cutoff = coalesce(col("closed") < cutoff_date, lit(False))
    training_df = cases.filter(closed_before_cutoff).withColumn(
        "label", log1p("actual_days")
    )
    scoring_df = cases.filter(~closed_before_cutoff)

    log_age = log1p(greatest(datediff(cutoff_date, "issued"), lit(0)))
    if training_df.isEmpty():
        log_days = log_age
    else:
        model = LinearRegression(solver="normal", regParam=1e-3).fit(training_df)
        tail_medians = _compute_tail_medians(model.transform(training_df))
        scoring_df = model.transform(scoring_df)
        min_step = ceil((log_age - col("prediction")) / GRID_STEP).cast("int")
        median_residual = get(tail_medians, greatest(min_step + GRID_STEPS, lit(0)))
        log_days = greatest(col("prediction") + median_residual, log_age)
    return scoring_df.select(
        CASE_KEY, "actual_days", expm1(log_days).alias("predicted_days")
    )


def impute_programs(water: DataFrame, year: int = FORECAST_YEAR) -> DataFrame:
    """Predict the program of every case that lacks one or was not issued before ``year``.

    Uses naive Bayes with three features: media, enforcement action and facility. The model is a
    table of counts joined to the cases, so it scales to any number of facilities.
    """
    cases = water_cases(
        water,
        "program",
        "media",
        "enforcement_action",
        "ai_id",
        "enforcement_action_issued",
    )
    is_training = isnotnull("program") & (
        leading_year("enforcement_action_issued") < year
    )
    media = concat_ws(",", parse_media_list("media"))
    # Feature 0 is constant across cases, so its counts give the class priors.
    features = array(lit(""), media, "enforcement_action", "ai_id")
    case_features = cases.select(
        CASE_KEY,
        "program",
        coalesce(is_training, lit(False)).alias("is_training"),
        posexplode(features).alias("clue", "value"),
    )
    case_features = materialize(case_features.dropna(subset="value"), "clues")

    counts = (
        case_features.filter("is_training").groupBy("clue", "value", "program").count()
    )
    weights = _compute_feature_weights(
        materialize(counts.withColumnRenamed("program", "candidate"), "counts")
    )
    scoring_df = case_features.filter(~col("is_training"))
    scores_by_case = (
        salted_join(scoring_df, weights, ["clue", "value"], CASE_KEY, "left")
        .groupBy(CASE_KEY, "program", "candidate")
        .agg(exp(F.round(F.sum("weight"), 9)).alias("odds"))
        .groupBy(CASE_KEY, "program")
    )
    sort_key = when(isnotnull("odds"), struct(-col("odds"), "candidate"))
    return scores_by_case.agg(
        min_by("candidate", sort_key).alias("predicted_program"),
        (F.max("odds") / F.sum("odds")).alias("confidence"),
    )


def _compute_feature_weights(counts: DataFrame) -> DataFrame:
    """Compute the log-odds weight of each observed feature (``clue``), value and candidate.

    A feature's reliability measures how much more often than chance two cases with the same value
    share a program. This is the method-of-moments estimate of a Dirichlet prior centered on the
    class priors, and it shrinks the weights of uninformative features toward zero.
    """
    count, prior = col("count"), col("prior")
    class_counts = counts.filter(col("clue") == 0)
    total = class_counts.agg(F.sum(count)).scalar()
    priors = materialize(
        class_counts.select("candidate", (count / total).alias("prior")), "priors"
    )
    chance_agreement = priors.agg(F.sum(prior * prior)).scalar()

    observed_agreement = try_divide(
        F.sum(count * (count - 1.0)), F.sum(count) * (F.sum(count) - 1.0)
    )
    reliability = zeroifnull(
        try_divide(col("agreeing") - chance_agreement, 1 - chance_agreement)
    )
    reliabilities = (
        counts.groupBy("clue", "value")
        .agg(observed_agreement.alias("agreeing"))
        .groupBy("clue")
        .agg(avg("agreeing").alias("agreeing"))
        .select(
            "clue",
            least(greatest(reliability, lit(0.0)), lit(MAX_FEATURE_RELIABILITY)).alias(
                "trust"
            ),
        )
    )
    log_lift = log1p(count / prior * col("trust") / (1 - col("trust")))
    weight = when(col("clue") == 0, log(prior)).otherwise(log_lift)
    # There is one reliability per feature, so only four rows are broadcast.
    return (
        counts.join(priors, "candidate")
        .join(broadcast(reliabilities), "clue")
        .select("clue", "value", "candidate", weight.alias("weight"))
    )


def _compute_tail_medians(predictions: DataFrame) -> Column:
    """Return an array holding, for each grid step, the median of the residuals at or above it."""
    # Binning leaves few distinct residuals, so exact quantiles are cheap to compute.
    residual = F.round((col("label") - col("prediction")) / GRID_STEP)
    quantiles_df = predictions.agg(
        percentile(residual, midpoint_quantile_levels(200)).alias("quantiles")
    )
    tails = transform(
        sequence(lit(-GRID_STEPS), lit(GRID_STEPS)),
        lambda step: F.filter("quantiles", lambda quantile: quantile >= step),
    )
    medians = transform(
        tails, lambda tail: get(tail, (array_size(tail) / 2).cast("int")) * GRID_STEP
    )
    return quantiles_df.select(medians).scalar()


def predict_case_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the duration of open and recently closed water cases."""
    return estimate_durations(read_water(spark, data_dir))


def predict_missing_program(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a water case's program from its other fields, for imputing missing values."""
    return impute_programs(read_water(spark, data_dir))
