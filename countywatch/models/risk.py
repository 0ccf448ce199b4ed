"""Repeat enforcement risk per facility. Features use only actions before the prediction year."""

from __future__ import annotations

import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    explode,
    floor,
    lit,
    log1p,
    struct,
    when,
    zeroifnull,
)

from countywatch.analytics.units import air_actions
from countywatch.models.forecast import FORECAST_YEAR
from countywatch.runtime import materialize
from countywatch.sources.tables import read_air


def predict_repeat_risk(actions: DataFrame, year: int = FORECAST_YEAR) -> DataFrame:
    """Predict the probability of an action in ``year`` for each facility with prior actions.

    A logistic regression is trained on the previous year's features and labels. If the training
    set lacks either class, every facility gets the Laplace-smoothed base rate instead.
    """
    histories = materialize(
        _summarize_histories(actions, [year - 1, year]), "histories"
    )
    features = _with_history_features(histories)
    training_df = features.filter(col("year") == year - 1)
    scoring_df = features.filter(col("year") == year)

    n_samples, n_positives = training_df.agg(count("*"), count_if("repeated")).first()
    if 0 < n_positives < n_samples:
        estimator = LogisticRegression(
            regParam=1 / n_samples**0.5, maxIter=50, tol=1e-5
        )
        model = estimator.fit(
            training_df.withColumn("label", col("repeated").cast("double"))
        )
        scoring_df = model.transform(scoring_df)
        probability = vector_to_array(col("probability"))[1]
    else:
        probability = lit((n_positives + 1) / (n_samples + 2))
    return scoring_df.select(
        "ai", "prior_actions", "repeated", probability.alias("probability")
    )


def _summarize_histories(actions: DataFrame, years: list[int]) -> DataFrame:
    """Aggregate history and the ``repeated`` label per ``year`` and facility with prior actions."""
    cutoff_dates = lit([datetime.date(year, 1, 1) for year in years])
    actions_with_age = actions.withColumn(
        "new_year", explode(cutoff_dates)
    ).withColumns(
        {"year": F.year("new_year"), "age": datediff("new_year", "action_date")}
    )
    age = when(col("age") > 0, col("age"))
    # Use a bitmask to count the active quarters in the last 15 years without a second shuffle.
    quarter_bit = when(age < 60 * 91, F.pow(2, floor(age / 91)).cast("bigint"))
    histories = actions_with_age.groupBy("ai", "year").agg(
        count(age).alias("prior_actions"),
        count_if(age <= 365).alias("in_last_year"),
        count_if(age <= 90).alias("in_last_quarter"),
        zeroifnull(bit_count(bit_or(quarter_bit))).alias("active_quarters"),
        F.min(age).alias("days_since_last"),
        F.max(age).alias("days_since_first"),
        F.max(when(age > 0, struct("action_date", "code")))["code"].alias("last_code"),
        bool_or(F.year("action_date") == col("year")).alias("repeated"),
    )
    return histories.filter(col("prior_actions") > 0)


def _with_history_features(histories: DataFrame) -> DataFrame:
    """Add a ``features`` vector of log-transformed counts and the hashed last code, if recent."""
    count_cols = (
        "prior_actions",
        "in_last_year",
        "in_last_quarter",
        "active_quarters",
        "days_since_last",
        "days_since_first",
    )
    log_features = {f"log_{name}": log1p(name) for name in count_cols}
    recent_code = when(col("in_last_quarter") > 0, col("last_code"))
    hasher = FeatureHasher(
        inputCols=["pending"], outputCol="pending_code", numFeatures=128
    )
    assembler = VectorAssembler(
        inputCols=[*log_features, "pending_code"], outputCol="features"
    )
    return assembler.transform(
        hasher.transform(histories.withColumns(log_features | {"pending": recent_code}))
    )


def predict_repeat_enforcement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each known facility's risk of another air action, to prioritize inspections."""
    return predict_repeat_risk(air_actions(read_air(spark, data_dir)))
