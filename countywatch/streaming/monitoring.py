"""Streaming monitors for delivery volume, cross-feed facility matches and endpoint outages."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    expr,
    floor,
    isnull,
    lit,
    sequence,
    timestamp_seconds,
    unix_date,
    window,
)

from countywatch.functions.counties import county_key
from countywatch.functions.dates import day_of, leading_date
from countywatch.operators.dedup import first_per_key, thin_out
from countywatch.operators.ordered import collapse_runs
from countywatch.sources.endpoints import HTTP_OK
from countywatch.sources.feeds import AIR_FEED, WATER_FEED, Feed, union_feeds
from countywatch.sources.tables import read_or_empty
from countywatch.streaming.batches import (
    BatchTable,
    run_available_now,
    run_foreach_batch,
)
from countywatch.streaming.state import StateTable

STALE_DAYS = 90
SECONDS_PER_DAY = 86_400

FAILURE_RUN_SCHEMA = (
    "first_response_id bigint, dataset string, url string, start_day date, failures bigint, "
    "last_status int, recovered_id bigint"
)


def count_records_per_window(
    records_df: DataFrame,
    window_duration: str = "28 days",
    slide_duration: str = "7 days",
) -> DataFrame:
    """Count total, undated and stale records per source, county and sliding fetch-time window."""
    age_days = datediff(day_of("fetched_at"), leading_date("action_date_text"))
    return (
        records_df.withColumns({"county": county_key("county"), "age": age_days})
        .groupBy(
            "source", "county", window("fetched_at", window_duration, slide_duration)
        )
        .agg(
            count("*").alias("records"),
            count_if(isnull("age")).alias("undated"),
            count_if(col("age") > STALE_DAYS).alias(f"older_than_{STALE_DAYS}"),
        )
        .withColumn("window", day_of("window.start"))
        .withColumnRenamed("window", "window_start")
    )


def monitor_deliveries(air: DataFrame, water: DataFrame, output_dir: str) -> DataFrame:
    """Upsert the windowed record counts of both streams into ``windows`` and return that table.

    There is no watermark, so late records are never dropped. The state holds one row per source,
    county and week, regardless of input volume.
    """
    spark = air.sparkSession
    counts_df = count_records_per_window(union_feeds(air, water))
    schema = counts_df.schema.toNullable().toDDL()
    keys = ["window_start"]
    updates_table = BatchTable(spark, f"{output_dir}/window_updates", schema)
    open_state = partial(StateTable, spark, f"{output_dir}/windows", schema, keys)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        windows_state = open_state(batch_id)
        updates_df = updates_table.write(batch_df, batch_id)
        combined_df = updates_df.withColumn("age", lit(0)).unionByName(
            windows_state.matching(updates_df).withColumn("age", lit(1))
        )
        windows_state.replace(
            first_per_key(combined_df, ["source", "county", *keys], "age")
        )

    run_foreach_batch(
        counts_df, process_batch, f"{output_dir}/checkpoint", output_mode="update"
    )
    return open_state().read()


def match_sightings(
    air: DataFrame, water: DataFrame, output_dir: str, max_gap_days: int = 7
) -> DataFrame:
    """Append to ``matches`` whenever both streams report a facility within ``max_gap_days``.

    Each stream must be in ``fetched_at`` order. State is evicted by the slower stream's watermark,
    so the faster stream may run ahead by any amount. Returns all matches.
    """

    def to_time_bin(day: Column) -> Column:
        return floor(unix_date(day) / (2 * max_gap_days + 1))

    # Add a time bin to the join key so each row is compared with nearby rows, not the full history.
    bin_bounds = [
        to_time_bin(date_add("water_day", days))
        for days in (-max_gap_days, max_gap_days)
    ]
    air_df = _deduplicate_daily_facilities(air, AIR_FEED).withColumn(
        "air_period", to_time_bin(col("air_day"))
    )
    water_df = _deduplicate_daily_facilities(water, WATER_FEED).withColumn(
        "water_period", explode(sequence(*bin_bounds))
    )
    # Event times are whole days apart; the extra hours allow for DST in the session time zone.
    max_gap = expr(f"INTERVAL {max_gap_days} DAYS 12 HOURS")
    join_conditions = [
        col("air_id") == col("water_id"),
        col("air_period") == col("water_period"),
        col("water_time").between(col("air_time") - max_gap, col("air_time") + max_gap),
    ]
    matches_df = air_df.join(water_df, join_conditions).select(
        col("air_id").alias("facility_id"),
        "air_day",
        "water_day",
        datediff("water_day", "air_day").alias("gap_days"),
    )
    path = f"{output_dir}/matches"
    run_available_now(
        matches_df.writeStream.format("parquet").option("path", path),
        f"{output_dir}/checkpoint",
    )
    return read_or_empty(air.sparkSession, path, matches_df.schema)


def failure_runs(responses_df: DataFrame, open_runs_df: DataFrame) -> DataFrame:
    """Find runs of consecutive failures per endpoint, extending the earlier ``open_runs_df``."""
    status = col("status_code")
    attempts_df = responses_df.select(
        "dataset", "url", "response_id", day_of("fetched_at"), status, lit(1)
    ).union(
        open_runs_df.select(
            "dataset",
            "url",
            "first_response_id",
            "start_day",
            "last_status",
            "failures",
        )
    )
    attempts_df = attempts_df.toDF(
        "dataset", "url", "response_id", "day", "status_code", "stands_for"
    )
    runs_df = collapse_runs(
        attempts_df.withColumn("failed", ~status.eqNullSafe(HTTP_OK)),
        ["dataset", "url"],
        "response_id",
        ["failed"],
    )
    return runs_df.filter("failed").select(
        col("first.response_id").alias("first_response_id"),
        "dataset",
        "url",
        col("first.day").alias("start_day"),
        (col("length") - 1 + col("first.stands_for")).alias("failures"),
        col("last.status_code").alias("last_status"),
        col("next.response_id").alias("recovered_id"),
    )


def detect_outages(
    responses_df: DataFrame, output_dir: str, min_failures: int = 2
) -> DataFrame:
    """Incrementally update the ``outages`` table from a stream in ``response_id`` order and return it.

    Each batch carries all open failure runs forward, so it only reads the previous batch's output.
    """
    spark = responses_df.sparkSession
    keys = ["first_response_id"]
    runs_table = BatchTable(spark, f"{output_dir}/failure_runs", FAILURE_RUN_SCHEMA)
    open_state = partial(
        StateTable, spark, f"{output_dir}/outages", FAILURE_RUN_SCHEMA, keys
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        open_runs_df = runs_table.read_batch(batch_id - 1).filter(
            isnull("recovered_id")
        )
        runs_df = runs_table.write(failure_runs(batch_df, open_runs_df), batch_id)
        open_state(batch_id).replace(runs_df.filter(col("failures") >= min_failures))

    run_foreach_batch(
        responses_df.drop("body"), process_batch, f"{output_dir}/checkpoint"
    )
    return open_state().read()


def _deduplicate_daily_facilities(records_df: DataFrame, feed: Feed) -> DataFrame:
    """Return one row per facility and day, with columns ``<source>_id``, ``_day`` and ``_time``."""
    id_col, day_col, time_col = (
        f"{feed.source}_{suffix}" for suffix in ("id", "day", "time")
    )
    return (
        records_df.select(
            col(feed.facility_id).alias(id_col), day_of("fetched_at").alias(day_col)
        )
        .dropna()
        .transform(thin_out)
        .withColumn(
            time_col,
            timestamp_seconds(unix_date(day_col).cast("bigint") * SECONDS_PER_DAY),
        )
        .withWatermark(time_col, "1 day")
        .dropDuplicates([id_col, time_col])
    )
