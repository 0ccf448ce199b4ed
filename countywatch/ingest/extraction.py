"""Land endpoint responses as raw JSON and convert them to cleaned CSV.

The input is the response log written by ``sources.endpoints.fetch_into_log``. These jobs manage
``raw``, ``clean`` and ``reports`` under the output directory. Each is fully overwritten, so retries
are idempotent. ``grades`` stores the response outcomes and, like the log, is append-only.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when
from pyspark.sql.types import StringType, StructField, StructType

from countywatch.functions.json_text import object_count
from countywatch.ingest.cleaning import clean_to_csv, digest
from countywatch.operators.reshape import union_all_by_name
from countywatch.runtime import new_scratch_path, overwrite_table, run_concurrently
from countywatch.sources.endpoints import HTTP_OK, Transport, fetch_into_log
from countywatch.sources.feeds import FEEDS, KNOWN_DATASETS, LOCATION, Feed
from countywatch.sources.json_files import read_raw_json, write_raw_json
from countywatch.sources.tables import read_folders, read_responses
from countywatch.sources.versions import VersionedDirectory

RESPONSE_LINEAGE_COLUMNS = ("dataset", "url", "position")


def is_valid_response() -> Column:
    """Whether a response has status 200 and a well-formed JSON array of objects as its body."""
    return (col("status_code") == HTTP_OK) & object_count("body").isNotNull()


def classify_responses(responses_df: DataFrame) -> DataFrame:
    """Replace each response's body with its record count (``records``) and its ``outcome``.

    The outcome is ``no_connection``, ``bad_status``, ``unreadable`` or ``good``. The record count
    is null unless the outcome is ``good``.
    """
    status = col("status_code")
    outcome = (
        when(status.isNull(), "no_connection")
        .when(status != HTTP_OK, "bad_status")
        .when(col("records").isNull(), "unreadable")
        .otherwise("good")
    )
    counted_df = responses_df.withColumn(
        "records", when(status == HTTP_OK, object_count("body"))
    )
    return counted_df.withColumn("outcome", outcome).drop("body")


def update_response_outcomes(
    responses_df: DataFrame, outcome_store: VersionedDirectory
) -> DataFrame:
    """Classify and store only the responses added since the last call, and return all outcomes."""
    spark = responses_df.sparkSession
    schema = classify_responses(responses_df).schema
    existing_df = read_folders(spark, outcome_store.published(), schema)
    last_id = (
        existing_df.agg(F.max("response_id")).first()[0]
        if outcome_store.current()
        else None
    )
    new_df = (
        responses_df
        if last_id is None
        else responses_df.filter(col("response_id") > last_id)
    )
    return existing_df.union(outcome_store.publish(classify_responses(new_df)))


def land_responses(responses_df: DataFrame, output_dir: str) -> DataFrame:
    """Write each endpoint's latest valid response to ``raw`` and report failed responses.

    The latest responses are selected from the stored outcomes, so incremental runs only scan the
    log from the oldest selected response onward. Returns the outcome of every response.
    """
    outcome_store = VersionedDirectory(
        responses_df.sparkSession, f"{output_dir}/grades"
    )
    is_incremental = outcome_store.current() is not None
    outcomes_df = update_response_outcomes(responses_df, outcome_store)
    is_valid = col("outcome") == "good"
    latest_ids_df = (
        outcomes_df.filter(is_valid)
        .groupBy("dataset", "url")
        .agg(F.max("response_id").alias("newest"))
    )
    if is_incremental:
        responses_df = responses_df.filter(
            col("response_id") >= latest_ids_df.agg(F.min("newest")).first()[0]
        )
    latest_df = responses_df.join(
        latest_ids_df, col("response_id") == col("newest"), "left_semi"
    )
    run_concurrently(
        responses_df.sparkSession,
        partial(write_raw_json, latest_df, f"{output_dir}/raw"),
        partial(
            overwrite_table,
            outcomes_df.filter(~is_valid),
            f"{output_dir}/reports/failed_responses",
        ),
    )
    return outcomes_df


def extract_responses(
    responses_df: DataFrame, output_dir: str
) -> dict[Feed, DataFrame]:
    """Land the responses, then clean the known datasets from the landed files into ``clean``.

    Unknown datasets are landed and reported, but not cleaned. Returns each feed's cleaned output.
    """
    spark = responses_df.sparkSession
    outcomes_df = land_responses(responses_df, output_dir)
    unknown_df = (
        outcomes_df.filter(~col("dataset").isin(KNOWN_DATASETS))
        .groupBy("dataset", "url")
        .count()
    )

    def clean_feed(feed: Feed) -> DataFrame:
        raw_df = read_raw_json(
            spark, f"{output_dir}/raw", feed.text_schema, feed.dataset
        )
        return clean_to_csv(
            raw_df, feed, f"{output_dir}/clean", RESPONSE_LINEAGE_COLUMNS
        )

    *cleaned_dfs, _ = run_concurrently(
        spark,
        *(partial(clean_feed, feed) for feed in FEEDS),
        partial(overwrite_table, unknown_df, f"{output_dir}/reports/unknown_datasets"),
    )
    return dict(zip(FEEDS, cleaned_dfs))


def extract_endpoints(
    endpoints_df: DataFrame, output_dir: str, transport: Transport | None = None
) -> dict[Feed, DataFrame]:
    """Run the daily job: fetch every ``(dataset, url)``, then log, land and clean the responses.

    If an endpoint fails, the records from its last valid response are retained.
    """
    responses_df = fetch_into_log(endpoints_df, f"{output_dir}/responses", transport)
    return extract_responses(responses_df, output_dir)


def fetch_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the logged responses and return each record's lineage, facility and location."""
    output_dir = new_scratch_path(spark, "fetch")
    land_responses(read_responses(spark, data_dir), output_dir)
    id_columns = [feed.facility_id for feed in FEEDS]
    name_columns = [feed.facility_name for feed in FEEDS]
    fields = [
        StructField(name, StringType())
        for name in (*id_columns, *name_columns, "county", LOCATION)
    ]
    return read_raw_json(spark, f"{output_dir}/raw", StructType(fields)).select(
        "response_id",
        "position",
        "dataset",
        "url",
        coalesce(*id_columns).alias("facility_id"),
        coalesce(*name_columns).alias("facility_name"),
        "county",
        LOCATION,
    )


def daily_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land and clean the logged responses, and return the cleaned records of both feeds."""
    responses_df = read_responses(spark, data_dir)
    cleaned_by_feed = extract_responses(
        responses_df, new_scratch_path(spark, "extraction")
    )
    return union_all_by_name(
        digest(df, feed, RESPONSE_LINEAGE_COLUMNS)
        for feed, df in cleaned_by_feed.items()
    )
