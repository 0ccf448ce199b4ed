"""Streaming deduplication of air actions and repeat-action alerting.

The feed can redeliver an action years after its first delivery, so a watermark cannot safely evict
state. Seen action keys are stored in a ``StateTable`` rather than in executor memory.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    concat,
    count,
    datediff,
    element_at,
    posexplode,
    sort_array,
    struct,
    unix_date,
    when,
)

from countywatch.analytics.units import ACTION_KEY, with_action_key
from countywatch.functions.dates import day_of
from countywatch.operators.checks import missing, screen
from countywatch.operators.dedup import first_per_key
from countywatch.runtime import materialize, run_concurrently
from countywatch.streaming.batches import BatchTable, run_foreach_batch
from countywatch.streaming.state import StateTable

ACTION_KEY_SCHEMA = "ai string, code string, action_date date"
ANNOUNCEMENT_SCHEMA = f"{ACTION_KEY_SCHEMA}, record_id bigint, county string, fetch_day date, delay_days int"
DAILY_ACTION_COUNT_SCHEMA = "ai string, day date, actions bigint"
ALERT_SCHEMA = "ai string, alert_day date, alert_no int, recent_actions bigint"


def announce_actions(
    air: DataFrame, output_dir: str, buckets: int | None = None
) -> DataFrame:
    """Append each distinct action to ``actions`` exactly once, and return the full table.

    The stream must be in ``record_id`` order. Records missing an id, code or date are written to
    ``quarantine``.
    """
    spark = air.sparkSession
    actions_table = BatchTable(spark, f"{output_dir}/actions", ANNOUNCEMENT_SCHEMA)
    quarantine_table = BatchTable(
        spark, f"{output_dir}/quarantine", f"{air.schema.toDDL()}, reason string"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        valid_df, rejected_df = screen(batch_df, [*map(missing, ACTION_KEY)])
        incoming_df = valid_df.select(
            *ACTION_KEY, "record_id", "county", day_of("fetched_at").alias("fetch_day")
        )
        seen_state = StateTable(
            spark,
            f"{output_dir}/seen",
            ACTION_KEY_SCHEMA,
            ACTION_KEY,
            batch_id,
            buckets,
        )
        new_df = seen_state.unknown(first_per_key(incoming_df, ACTION_KEY, "record_id"))
        with_delay_df = new_df.withColumn(
            "delay_days", datediff("fetch_day", "action_date")
        )
        run_concurrently(
            spark,
            lambda: seen_state.append(actions_table.write(with_delay_df, batch_id)),
            partial(quarantine_table.write, rejected_df, batch_id),
        )

    run_foreach_batch(with_action_key(air), process_batch, f"{output_dir}/checkpoint")
    return actions_table.read()


def detect_repeat_alerts(
    daily_counts_df: DataFrame,
    min_actions: int = 3,
    window_days: int = 90,
    cooldown_days: int = 365,
) -> DataFrame:
    """Compute alerts from the number of new ``actions`` per ``ai`` and ``day``.

    A day triggers an alert if its trailing ``window_days`` window has at least ``min_actions`` and
    the facility's previous alert is more than ``cooldown_days`` old. Each alert depends on the
    previous one, so a facility's candidate days are collected into an array and folded in date
    order. The array holds at most one element per calendar day.
    """
    trailing_window = (
        Window.partitionBy("ai")
        .orderBy(unix_date("day"))
        .rangeBetween(1 - window_days, 0)
    )
    candidate_days_df = (
        daily_counts_df.groupBy("ai", "day")
        .agg(F.sum("actions").alias("actions"))
        .withColumn("recent_actions", F.sum("actions").over(trailing_window))
        .filter(col("recent_actions") >= min_actions)
        .groupBy("ai")
        .agg(sort_array(collect_list(struct("day", "recent_actions"))).alias("days"))
    )

    def append_if_cooldown_elapsed(acc: Column, candidate: Column) -> Column:
        cooldown_elapsed = (
            datediff(candidate["day"], element_at(acc, -1)["day"]) > cooldown_days
        )
        return when(cooldown_elapsed, concat(acc, array(candidate))).otherwise(acc)

    alerts = aggregate("days", F.slice("days", 1, 1), append_if_cooldown_elapsed)
    return candidate_days_df.select(
        "ai", posexplode(alerts).alias("index", "alert")
    ).select(
        "ai",
        col("alert.day").alias("alert_day"),
        (col("index") + 1).alias("alert_no"),
        "alert.recent_actions",
    )


def raise_repeat_alerts(
    air: DataFrame, output_dir: str, buckets: int | None = None
) -> DataFrame:
    """Incrementally update the ``alerts`` table from a stream in ``fetched_at`` order and return it.

    Only facilities with a new action are recomputed. An alert is published immediately, and is
    updated if a later batch contains more actions for the same day.
    """
    spark = air.sparkSession

    def open_state(
        name: str, schema: str, keys: Sequence[str], batch_id: int | None
    ) -> StateTable:
        return StateTable(
            spark, f"{output_dir}/{name}", schema, keys, batch_id, buckets
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        seen_state = open_state("seen", ACTION_KEY_SCHEMA, ACTION_KEY, batch_id)
        counts_state = open_state(
            "arrivals", DAILY_ACTION_COUNT_SCHEMA, ["ai"], batch_id
        )
        alerts_state = open_state("alerts", ALERT_SCHEMA, ["ai"], batch_id)
        new_df = materialize(
            seen_state.unknown(first_per_key(batch_df, ACTION_KEY, "day")), "actions"
        )
        daily_counts_df = new_df.groupBy("ai", "day").agg(count("*").alias("actions"))
        alerts_df = detect_repeat_alerts(
            counts_state.matching(new_df).unionByName(daily_counts_df)
        )
        run_concurrently(
            spark,
            partial(seen_state.append, new_df),
            partial(counts_state.append, daily_counts_df),
            lambda: alerts_state.replace(materialize(alerts_df, "alerts")),
        )

    actions_df = with_action_key(air).select(
        *ACTION_KEY, day_of("fetched_at").alias("day")
    )
    run_foreach_batch(actions_df.dropna(), process_batch, f"{output_dir}/checkpoint")
    return open_state("alerts", ALERT_SCHEMA, ["ai"], None).read()
