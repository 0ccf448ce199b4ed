"""Units of analysis: air actions, water cases and county-year observations.

The feeds contain duplicates, so analyses first reduce records to these grains using aggregations
that combine map-side. A facility has at most one air action per code and day, so the size of a
per-facility window partition is bounded by the date range, regardless of the raw record count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, datediff, lead, min_by, substring

from countywatch.functions.counties import county_key
from countywatch.functions.dates import day_of, leading_date
from countywatch.operators.dedup import last_per_key
from countywatch.operators.reshape import with_costly_columns
from countywatch.warehouse.overview import count_by_county_id
from countywatch.warehouse.schema import COUNTY_WAGES
from countywatch.warehouse.store import Store

ACTION_KEY = ("ai", "code", "action_date")
CASE_KEY = "enforcement_action_no"

# Action codes referenced by the analyses.
FINE_ASSESSED = "FA"
FINE_PAID = "FP"
REFERRAL = "RF"

# A facility's next action starts a new episode after a gap of more than this many days.
EPISODE_GAP_DAYS = 180


def with_action_key(air: DataFrame) -> DataFrame:
    """Add each air record's two-character ``code`` and its ``action_date``; both may be null."""
    with_code = air.withColumn("code", substring("action_description", 1, 2))
    return with_costly_columns(
        with_code, {"action_date": leading_date("achieved_date")}
    )


def air_actions(air: DataFrame) -> DataFrame:
    """Return the distinct ``(ai, code, action_date)`` rows that contain no nulls."""
    return with_action_key(air).select(*ACTION_KEY).dropna().distinct()


def get_actions_with_county(air: DataFrame) -> DataFrame:
    """Return air actions whose first record has a ``county``, with the date they ``arrived``."""
    actions = (
        with_action_key(air)
        .dropna(subset=ACTION_KEY)
        .groupBy(*ACTION_KEY)
        .agg(
            min_by("county", "record_id").alias("county"),
            day_of(F.min("fetched_at")).alias("arrived"),
        )
    )
    return with_costly_columns(actions, {"county": county_key("county")}).dropna(
        subset="county"
    )


def with_next_action(actions: DataFrame) -> DataFrame:
    """Add ``next_code`` and ``days_to_next``; both are null for a facility's last action."""
    window = Window.partitionBy("ai").orderBy("action_date", "code")
    return actions.withColumns(
        {
            "next_code": lead("code").over(window),
            "days_to_next": datediff(lead("action_date").over(window), "action_date"),
        }
    )


def water_cases(water: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` of each case's latest record; ``issued``/``closed`` are parsed dates."""
    with_dates = water.withColumns(
        {
            "issued": leading_date("enforcement_action_issued"),
            "closed": leading_date("case_closed"),
        }
    )
    records = with_dates.dropna(subset=CASE_KEY).select(CASE_KEY, "record_id", *columns)
    return last_per_key(records, [CASE_KEY], "record_id")


def has_valid_dates() -> Column:
    """Check that a case has an issue date and did not close before it."""
    return coalesce("closed", "issued") >= col("issued")


def get_max_wages(store: Store) -> DataFrame:
    """Return the maximum stored ``wage`` per ``county_id`` and ``year``."""
    grouped_wages = store.read(COUNTY_WAGES).groupBy("county_id", "year")
    return grouped_wages.agg(F.max("wage_for_county").alias("wage"))


def build_wage_observations(store: Store) -> DataFrame:
    """Left-join ``get_max_wages`` to each county-year's ``total_enforcements``, defaulting to 0."""
    joined = get_max_wages(store).join(
        count_by_county_id(store), ["county_id", "year"], "left"
    )
    return joined.fillna(0, subset="total_enforcements")
