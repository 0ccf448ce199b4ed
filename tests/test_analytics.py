"""Tests for analytics boundary conditions and the accuracy of approximate aggregations."""

import math

import pytest
from pyspark.sql.functions import col, lit, when

from countywatch.analytics.cases import (
    backlog,
    estimate_survival_curve,
    sample_cases_by_county,
)
from countywatch.analytics.county_actions import detect_spikes
from countywatch.analytics.cross_media import summarize_actions_during_cases
from countywatch.analytics.sequences import sessionize_actions, match_fines_to_payments
from countywatch.analytics.summaries import (
    merge_facility_sketches,
    facility_sketches,
    find_heavy_hitters,
)
from countywatch.analytics.units import air_actions, get_actions_with_county
from countywatch.analytics.wages import compute_correlations
from countywatch.definitions import load_sql_definition
from countywatch.operators.reshape import union_all_by_name
from countywatch.sources.feeds import AIR_FEED, FEEDS, WATER_FEED
from countywatch.sources.tables import read_combined_feeds
from tests.samples import make_air_action, create_feed_df, on_day
from tests.support import assert_same_rows, get_data_dir, create_df, run_sql


def make_water_case(case_number, issued, closed=None, **overrides):
    return {
        "enforcement_action_no": case_number,
        "ai_id": "1",
        "enforcement_action_issued": str(on_day(issued)),
        "case_closed": None if closed is None else str(on_day(closed)),
        **overrides,
    }


def test_gap_equal_to_session_timeout_does_not_end_episode(spark):
    air_df = create_feed_df(
        spark, AIR_FEED, [make_air_action("1", "NV", day) for day in (0, 180, 180, 361)]
    )
    result_df = sessionize_actions(air_actions(air_df)).select("episode", "actions")
    assert_same_rows(result_df.collect(), [(1, 2), (2, 1)])


def test_payment_settles_all_fines_on_or_before_its_date(spark):
    events = [("FP", 0), ("FA", 1), ("FA", 5), ("FP", 5), ("FA", 6)]
    air_df = create_feed_df(
        spark, AIR_FEED, [make_air_action("1", *event) for event in events]
    )
    result_df = match_fines_to_payments(air_actions(air_df)).select(
        "days_to_pay", "fines_settled"
    )
    assert_same_rows(result_df.collect(), [(4, 2), (0, 2), (None, None)])


def test_monthly_count_equal_to_threshold_is_not_a_spike(spark):
    # Six months of 4 and six of 0 have mean 2 and standard deviation 2, so the threshold is 8.
    baseline = [(f"2020-0{month}-15", 4) for month in range(1, 7)]
    records = [
        {
            "ai": f"{county}{n}",
            "action_description": "NV",
            "achieved_date": date,
            "county": county,
        }
        for county, peak in (("on", 8), ("over", 9))
        for date, count in [*baseline, ("2021-01-31", peak)]
        for n in range(count)
    ]
    spikes_df = detect_spikes(
        get_actions_with_county(create_feed_df(spark, AIR_FEED, records))
    )
    assert_same_rows(spikes_df.collect(), [("over", on_day(0), 9, 2.0, 2.0)])


@pytest.mark.parametrize("shard_size", [1, 10], ids=["sharded", "whole"])
def test_case_date_range_is_inclusive(spark, shard_size):
    air_df = create_feed_df(
        spark, AIR_FEED, [make_air_action("1", "NV", day) for day in (9, 10, 20, 21)]
    )
    intervals = {
        "both": (10, 20),
        "open": (11, None),
        "none": (11, 19),
        "backwards": (21, 9),
    }
    water_df = create_feed_df(
        spark,
        WATER_FEED,
        [make_water_case(name, *interval) for name, interval in intervals.items()],
    )
    assert_same_rows(
        summarize_actions_during_cases(air_df, water_df, shard_size)
        .drop("ai_id", "issued", "closed")
        .collect(),
        [
            ("both", 2, on_day(10), on_day(20)),
            ("open", 2, on_day(20), on_day(21)),
            ("none", 0, None, None),
            ("backwards", 0, None, None),
        ],
    )


def test_backlog_includes_cases_issued_before_first_fetch(spark):
    cases = [
        make_water_case("365 days old at the end of January", -335),
        make_water_case("366 days old at the end of January", -336, closed=31),
        make_water_case("closed before it was issued", 5, closed=4, day=40),
    ]
    assert_same_rows(
        backlog(create_feed_df(spark, WATER_FEED, cases)).collect(),
        [(None, on_day(0), 0, 0, 2, 1), (None, on_day(31), 0, 1, 1, 1)],
    )


def test_merged_sketches_are_within_five_percent_of_exact_counts(spark):
    data_dir = get_data_dir("sf0.1")
    records_df = read_combined_feeds(spark, data_dir)
    sketch_dfs = [
        facility_sketches(records_df.filter(col("source") == feed.source))
        for feed in FEEDS
    ]
    estimates = {
        (row.county, row.year): row
        for row in merge_facility_sketches(union_all_by_name(sketch_dfs)).collect()
    }
    _, exact_counts = run_sql(
        f"""SELECT county_key, counted_year, count(*), count(DISTINCT facility_id)
            FROM ({load_sql_definition("pooled_records")})
            WHERE county_key IS NOT NULL AND counted_year IS NOT NULL AND facility_id IS NOT NULL
            GROUP BY CUBE (county_key, counted_year)""",
        data_dir,
    )
    assert len(estimates) == len(exact_counts)
    for county, year, record_count, facility_count in exact_counts:
        row = estimates[county, year]
        level = (
            "_".join(name for name in ("county", "year") if row[name] is not None)
            or "all"
        )
        assert (row.level, row.records) == (level, record_count)
        assert abs(row.facilities - facility_count) <= max(0.05 * facility_count, 2)


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = col("id") % 1000
    facility_id = (
        when(bucket < 300, "dominant")
        .when(bucket < 320, "")
        .when(bucket < 329, "too rare")
    ).otherwise(col("id").cast("string"))
    records_df = spark.range(100_000).withColumns(
        {"county": lit("Wold"), "facility_id": facility_id}
    )
    heavy_hitters = {
        row.facility_id: row for row in find_heavy_hitters(records_df).collect()
    }
    assert heavy_hitters.keys() == {"dominant", ""}
    assert abs(heavy_hitters["dominant"].records - 30_000) <= 1000
    assert abs(heavy_hitters[""].records - 2000) <= 1000
    assert heavy_hitters[""].county_records == 100_000


def test_stratified_sample_is_uniform_weighted_and_independent_of_row_order(spark):
    county_sizes = {None: 25, "tiny": 3} | {f"place {i}": 40 for i in range(40)}
    cases = [
        make_water_case(f"{county}-{i:03d}", 0, county=county)
        for county, size in county_sizes.items()
        for i in range(size)
    ]
    water_df = create_feed_df(spark, WATER_FEED, cases * 2)
    sampled_rows = sample_cases_by_county(water_df).collect()

    assert_same_rows(
        sample_cases_by_county(water_df.repartition(7)).collect(), sampled_rows
    )
    for county, size in county_sizes.items():
        weights = [row.weight for row in sampled_rows if row.county == county]
        assert len(weights) == min(size, 10) and math.isclose(sum(weights), size)
    quantiles = [
        (int(row.enforcement_action_no[-3:]) + 0.5) / row.county_cases
        for row in sampled_rows
    ]
    assert abs(sum(quantiles) / len(quantiles) - 0.5) <= 1.2 / math.sqrt(len(quantiles))


def test_survival_curve_censors_open_cases(spark):
    # As of day 10, two cases closed after 2 days and one after 6; two are censored at 3 and 10 days.
    intervals = [(0, 2), (1, 3), (0, 6), (7, None), (0, 11), (5, 4), (11, None)]
    records = [
        {
            "enforcement_action_no": str(case_number),
            "enforcement_action_issued": str(on_day(issued)),
            "case_closed": closed and str(on_day(closed)),
            "day": 10,
        }
        for case_number, (issued, closed) in enumerate(intervals)
    ]
    curve_df = estimate_survival_curve(create_feed_df(spark, WATER_FEED, records))
    assert_same_rows(curve_df.collect(), [(None, 2, 5, 2, 0.6), (None, 6, 2, 1, 0.3)])


def test_correlations_match_hand_computed_values(spark):
    rows = [
        (2020, 1000, 0),
        (2020, 2000, 0),
        (2020, 6000, 3),
        (2021, 1000, 5),
        (2021, 2000, 5),
    ]
    observations_df = create_df(
        spark, rows, "year int, wage bigint, total_enforcements bigint"
    )
    assert_same_rows(
        compute_correlations(observations_df).collect(),
        [(2020, 3, 9 / 84**0.5, 3**0.5 / 2, 9 / 14), (2021, 2, None, None, 0.0)],
    )
