"""Clustering of facilities by their distribution of air action codes."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    collect_set,
    explode,
    lit,
    map_from_entries,
    map_keys,
    row_number,
    sort_array,
    sqrt,
    struct,
    transform,
    try_element_at,
    zeroifnull,
    zip_with,
)

from countywatch.analytics.units import air_actions
from countywatch.runtime import materialize, run_concurrently
from countywatch.sources.tables import read_air


def cluster_by_action_mix(
    actions: DataFrame, n_clusters: int = 4, min_actions: int = 5, n_init: int = 4
) -> DataFrame:
    """Run k-means on the action code shares of facilities with at least ``min_actions`` actions.

    Identical share vectors are deduplicated and weighted by their facility count. K-means can
    converge to a poor local optimum, so the best of ``n_init`` runs is kept.
    """
    facilities = (
        actions.groupBy("ai", "code")
        .count()
        .groupBy("ai")
        .agg(
            F.sum("count").alias("actions"),
            map_from_entries(collect_list(struct("code", "count"))).alias("counts"),
        )
        .filter(col("actions") >= min_actions)
    )
    facilities = materialize(facilities, "code-counts")
    used_codes = facilities.select(explode(map_keys("counts")).alias("code"))
    codes = used_codes.agg(sort_array(collect_set("code"))).first()[0]
    shares = transform(
        lit(codes).cast("array<string>"),
        lambda code: zeroifnull(try_element_at("counts", code)) / col("actions"),
    )
    profiles = facilities.select("ai", "actions", shares.alias("shares"))
    distinct_profiles = materialize(profiles.groupBy("shares").count(), "profiles")

    if distinct_profiles.count() > n_clusters:
        model = _fit_best_kmeans(
            _with_feature_vector(distinct_profiles), n_clusters, n_init
        )
        assignments = model.transform(_with_feature_vector(profiles))
    else:
        cluster_id = row_number().over(Window.orderBy("shares")) - 1
        assignments = _with_feature_vector(profiles).join(
            distinct_profiles.withColumn("cluster", cluster_id), "shares"
        )

    centroids = assignments.groupBy("cluster").agg(
        vector_to_array(Summarizer.mean(col("features"))).alias("mean")
    )
    squared_diffs = zip_with("shares", "mean", lambda share, mean: (share - mean) ** 2)
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    # There is one centroid per cluster, so at most ``n_clusters`` rows are broadcast.
    return assignments.join(broadcast(centroids), "cluster").select(
        "ai", "actions", "cluster", distance.alias("distance")
    )


def _with_feature_vector(profiles: DataFrame) -> DataFrame:
    return profiles.withColumn("features", array_to_vector(col("shares")))


def _fit_best_kmeans(
    weighted_profiles: DataFrame, n_clusters: int, n_init: int
) -> KMeansModel:
    def fit(seed: int) -> KMeansModel:
        return KMeans(
            k=n_clusters,
            seed=seed,
            weightCol="count",
            predictionCol="cluster",
            maxIter=200,
        ).fit(weighted_profiles)

    models = run_concurrently(
        weighted_profiles.sparkSession, *(partial(fit, seed) for seed in range(n_init))
    )
    return min(models, key=lambda model: model.summary.trainingCost)


def cluster_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group frequently cited facilities into four clusters by their mix of air actions."""
    return cluster_by_action_mix(air_actions(read_air(spark, data_dir)))
