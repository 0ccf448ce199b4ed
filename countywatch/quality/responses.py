"""Data quality checks for the endpoints, based on the response log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    inline,
    isnull,
    lit,
    max_by,
    posexplode,
    struct,
    when,
)

from countywatch.functions.json_text import key_types, split_json_records
from countywatch.ingest.extraction import classify_responses, is_valid_response
from countywatch.operators.ordered import collapse_runs
from countywatch.operators.reshape import union_all_by_name
from countywatch.runtime import materialize, get_parallelism
from countywatch.sources.feeds import FEEDS, KNOWN_DATASETS, Feed
from countywatch.sources.json_files import parse_json_records
from countywatch.sources.tables import read_responses

OUTCOMES = ("no_connection", "bad_status", "unreadable", "good")


def summarize_endpoint_status(responses_df: DataFrame) -> DataFrame:
    """Return each endpoint's outcome counts, latest valid response and whether that is stale."""
    valid_response_id = when(col("outcome") == "good", col("response_id"))
    return (
        classify_responses(responses_df)
        .groupBy("dataset", "url")
        .agg(
            count("*").alias("attempts"),
            *(
                count_if(col("outcome") == outcome).alias(outcome)
                for outcome in OUTCOMES
            ),
            F.max(valid_response_id).alias("last_good_id"),
            max_by("records", valid_response_id).alias("last_good_records"),
            (~F.max("response_id").eqNullSafe(F.max(valid_response_id))).alias(
                "is_stale"
            ),
        )
    )


def infer_observed_schema(responses_df: DataFrame) -> DataFrame:
    """List each dataset's keys and JSON types in valid responses, flagging the declared keys."""
    # Repartition first to avoid skew: one response body may hold a large share of all records.
    records_df = _extract_json_records(responses_df).repartition(
        get_parallelism(responses_df.sparkSession), "response_id", "position"
    )
    # Append a null entry per record to count all records in the same pass, even those with no keys.
    key_entries = array_append(key_types("record"), None)
    key_counts_df = (
        records_df.select("dataset", "response_id", inline(key_entries))
        .groupBy("dataset", "key_name", "json_type")
        .agg(
            count("*").alias("records"), F.min("response_id").alias("first_response_id")
        )
    )
    key_counts_df = materialize(key_counts_df, "keys")
    totals_df = key_counts_df.filter(isnull("key_name")).select(
        "dataset", col("records").alias("total")
    )
    is_declared = lit(False)
    for feed in FEEDS:
        is_declared |= (col("dataset") == feed.dataset) & col("key_name").isin(
            *feed.fields
        )
    return (
        key_counts_df.dropna(subset="key_name")
        .join(totals_df, "dataset")
        .select(
            "dataset",
            "key_name",
            "json_type",
            "records",
            (col("records") / col("total")).alias("share"),
            "first_response_id",
            is_declared.alias("declared"),
        )
    )


def diff_snapshots(responses_df: DataFrame) -> DataFrame:
    """Count the records added and removed per facility between consecutive valid responses.

    Snapshots are never joined to each other. Each record counts as +1 in its own snapshot's
    comparison and -1 in the next snapshot's, so identical records cancel out when aggregated.
    """
    known_responses_df = responses_df.filter(col("dataset").isin(KNOWN_DATASETS))
    snapshots_df = known_responses_df.select(
        col("response_id").alias("snapshot_id"), "dataset", "body"
    ).join(
        materialize(_build_snapshot_comparisons(known_responses_df), "comparisons"),
        "snapshot_id",
    )
    return union_all_by_name(_diff_feed_snapshots(snapshots_df, feed) for feed in FEEDS)


def _extract_json_records(responses_df: DataFrame) -> DataFrame:
    """Explode the valid responses into one row per ``record``, as a JSON string."""
    json_records = when(is_valid_response(), split_json_records("body"))
    return responses_df.select("dataset", "response_id", posexplode(json_records)).toDF(
        "dataset", "response_id", "position", "record"
    )


def _build_snapshot_comparisons(responses_df: DataFrame) -> DataFrame:
    """Return the one or two comparisons each ``snapshot_id`` belongs to, with its sign in each."""
    outcomes_df = classify_responses(responses_df).select(
        "dataset", "url", "response_id", "outcome"
    )
    snapshots_df = materialize(outcomes_df, "grades").filter(col("outcome") == "good")
    # Using the id as the run value makes each snapshot its own run, so ``next`` acts like lead().
    pairs_df = collapse_runs(
        snapshots_df.withColumn("previous_id", col("response_id")),
        ["dataset", "url"],
        "response_id",
        ["previous_id"],
    ).select("next.response_id", "previous_id")
    signed_pairs_df = pairs_df.dropna().withColumn("sign", explode(lit([1, -1])))
    snapshot_id = when(col("sign") > 0, col("response_id")).otherwise(
        col("previous_id")
    )
    return signed_pairs_df.groupBy(snapshot_id.alias("snapshot_id")).agg(
        collect_list(struct("response_id", "previous_id", "sign")).alias("comparisons")
    )


def _diff_feed_snapshots(snapshots_df: DataFrame, feed: Feed) -> DataFrame:
    feed_snapshots_df = snapshots_df.filter(col("dataset") == feed.dataset)
    records_df = parse_json_records(
        feed_snapshots_df, "body", feed, keep=["comparisons"]
    )
    count_delta = col("now") - col("before")
    facility_changes_df = (
        records_df.select(*feed.fields, inline("comparisons"))
        .groupBy("response_id", "previous_id", *feed.fields)
        .agg(
            count_if(col("sign") > 0).alias("now"),
            count_if(col("sign") < 0).alias("before"),
        )
        .groupBy(
            "response_id", col(feed.facility_id).alias("facility_id"), "previous_id"
        )
        .agg(
            F.sum(greatest(count_delta, lit(0))).alias("added"),
            F.sum(greatest(-count_delta, lit(0))).alias("removed"),
            when(F.sum("before") == 0, "appeared")
            .when(F.sum("now") == 0, "vanished")
            .otherwise("changed")
            .alias("change"),
        )
    )
    return facility_changes_df.filter(col("added") + col("removed") > 0)


def fetch_status_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each endpoint's failure counts and whether its landed data is stale."""
    return summarize_endpoint_status(read_responses(spark, data_dir))


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys and value types observed in endpoint responses, to detect schema drift."""
    return infer_observed_schema(read_responses(spark, data_dir))


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facilities added, removed or changed between consecutive daily snapshots."""
    return diff_snapshots(read_responses(spark, data_dir))
