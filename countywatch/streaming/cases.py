"""Streaming job that tracks the current status of each water case."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, lit, max_by, when

from countywatch.analytics.units import CASE_KEY
from countywatch.functions.dates import leading_date
from countywatch.operators.ordered import collapse_runs
from countywatch.runtime import materialize
from countywatch.streaming.batches import BatchTable, run_foreach_batch
from countywatch.streaming.state import StateTable

STATUS_SCHEMA = (
    f"{CASE_KEY} string, status string, closed_date date, last_record_id bigint, program string, "
    "deliveries bigint, closings bigint, reopenings bigint"
)


def to_status_updates(water: DataFrame) -> DataFrame:
    """Map each case record to a status row with one delivery and no closings or reopenings."""
    closed_date = leading_date("case_closed")
    return water.dropna(subset=CASE_KEY).select(
        CASE_KEY,
        when(closed_date.isNull(), "open").otherwise("closed").alias("status"),
        closed_date.alias("closed_date"),
        col("record_id").alias("last_record_id"),
        "program",
        lit(1).alias("deliveries"),
        lit(0).alias("closings"),
        lit(0).alias("reopenings"),
    )


def merge_status_updates(statuses_df: DataFrame) -> DataFrame:
    """Merge each case's stored status, if any, and newer ``to_status_updates`` rows into one row."""
    order_col = "last_record_id"
    runs_df = collapse_runs(
        statuses_df.select(CASE_KEY, order_col, "status", "closings"),
        [CASE_KEY],
        order_col,
        ["status"],
    )
    is_closed = col("status") == "closed"
    # A closed run that starts with the stored status is already counted in that row's closings.
    transitions_df = runs_df.groupBy(CASE_KEY).agg(
        count_if(is_closed & (col("first.closings") == 0)).alias("closings"),
        count_if(~is_closed & (col("run") > 1)).alias("reopenings"),
    )
    return (
        statuses_df.unionByName(transitions_df, allowMissingColumns=True)
        .groupBy(CASE_KEY)
        .agg(
            max_by("status", order_col).alias("status"),
            max_by("closed_date", order_col).alias("closed_date"),
            F.max(order_col).alias(order_col),
            max_by("program", when(isnotnull("program"), col(order_col))).alias(
                "program"
            ),
            *(
                F.sum(name).alias(name)
                for name in ("deliveries", "closings", "reopenings")
            ),
        )
    )


def track_cases(
    water: DataFrame, output_dir: str, buckets: int | None = None
) -> DataFrame:
    """Upsert one row per case into ``cases`` from a stream in ``record_id`` order and return it.

    Each batch rewrites only the buckets of the affected cases, and writes those cases to the
    ``case_updates`` changelog for downstream consumers. Case state is never evicted.
    """
    spark = water.sparkSession
    updates_table = BatchTable(spark, f"{output_dir}/case_updates", STATUS_SCHEMA)
    open_state = partial(
        StateTable, spark, f"{output_dir}/cases", STATUS_SCHEMA, [CASE_KEY]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        cases_state = open_state(batch_id, buckets)
        statuses_df = materialize(
            batch_df.unionByName(cases_state.matching(batch_df)), "statuses"
        )
        cases_state.replace(
            updates_table.write(merge_status_updates(statuses_df), batch_id)
        )

    run_foreach_batch(
        to_status_updates(water), process_batch, f"{output_dir}/checkpoint"
    )
    return open_state().read()
