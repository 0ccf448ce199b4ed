"""Test report arguments, sort order and data sources."""

import pytest

from countywatch.analytics.totals import build_enforcement_cube, compute_county_trends
from countywatch.operators.reshape import conform_to_schema
from countywatch.reports import listings
from countywatch.reports.request_log import (
    validate_requests,
    build_overview_responses,
    build_summary_responses,
)
from countywatch.reports.statements import FACILITY_SEARCH_SQL, run_statement
from countywatch.sources.feeds import AIR_FEED, WATER_FEED
from countywatch.warehouse.overview import get_current_overview, refresh
from countywatch.warehouse.schema import (
    COUNTIES,
    COUNTY_WAGES,
    FACT_TABLES,
    OVERVIEW,
    STATE_WAGES,
)
from countywatch.warehouse.store import Warehouse
from tests.support import assert_same_rows, create_df

REQUEST_SCHEMA = (
    "request_id bigint, report string, county_text string, year_filter int, "
    "source_filter string, row_limit int"
)


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("reports")))
    counties = [
        (1, "Wold", "MD"),
        (2, "Harlow", "MD"),
        (3, "Harlow", "MD"),
        (4, "ash", "MD"),
    ]
    warehouse.replace(COUNTIES, create_df(spark, counties, COUNTIES.schema))
    county_wages = [(20, 2021, 2), (10, 2021, 2), (30, 2022, 4), (40, 2020, 99)]
    warehouse.replace(COUNTY_WAGES, create_df(spark, county_wages, COUNTY_WAGES.schema))
    state_wages = [(year, 1, None) for year in (2019, 2021, 2022, 2023)]
    warehouse.replace(STATE_WAGES, create_df(spark, state_wages, STATE_WAGES.schema))
    facts = {
        AIR_FEED: [
            ("a's", 2, "2021-02-30"),
            ("b", 3, "2021"),
            ("c", 99, "2021"),
            ("d", 1, "soon"),
        ],
        WATER_FEED: [("a's", 2, "2021-01-01"), ("e", 1, "2022-01-01"), ("f", 1, None)],
    }
    for feed, table in FACT_TABLES.items():
        schema = f"ai_combined string, county_id bigint, {feed.counted_date} string"
        warehouse.replace(
            table,
            conform_to_schema(create_df(spark, facts[feed], schema), table.schema),
        )
    return warehouse


def collect_report_rows(report_df):
    return [tuple(row) for row in report_df.drop("position").collect()]


def test_counties_are_sorted_by_code_point_then_id(store):
    assert [
        row[0] for row in collect_report_rows(listings.counties(store, name=""))
    ] == [2, 3, 1, 4]
    assert collect_report_rows(listings.counties(store, "L_", limit=1)) == [
        (2, "Harlow", "MD")
    ]


def test_wages_sort_unknown_counties_last(store):
    assert [row[2] for row in collect_report_rows(listings.wages(store))] == [
        10.0,
        20.0,
        30.0,
        40.0,
    ]
    assert collect_report_rows(listings.wages(store, "A", 2022)) == [
        ("ash", 2022, 30.0)
    ]


@pytest.mark.parametrize(
    ("filters", "expected"),
    [
        ({}, [("Harlow", 2021, 3, "air"), ("Wold", 2022, 1, "water")]),
        ({"source": "WATER", "year": 2021}, [("Harlow", 2021, 1, "water")]),
        ({"source": "soil"}, []),
    ],
)
def test_summary_filters_before_aggregating(store, filters, expected):
    assert collect_report_rows(listings.summary(store, **filters)) == expected


@pytest.mark.parametrize(
    "report", [listings.wages, listings.summary, listings.overview]
)
@pytest.mark.parametrize(
    "bad", [{"year": 1899}, {"year": 2101}, {"limit": 0}, {"limit": 10_001}]
)
def test_reports_reject_out_of_range_arguments(store, report, bad):
    with pytest.raises(ValueError, match=f"{next(iter(bad))} must be from"):
        report(store, **bad)


def test_materialized_overview_matches_live_query_and_is_used_even_when_empty(
    spark, store, tmp_path
):
    expected = [
        ("Harlow", 2021, 3, 10.0, 3),
        ("Harlow", 2021, 3, 20.0, 3),
        ("Wold", 2022, 1, None, 3),
    ]
    assert collect_report_rows(listings.overview(store, "l")) == expected

    serving_store = Warehouse(spark, str(tmp_path))
    refresh(serving_store, store)
    assert collect_report_rows(listings.overview(serving_store, "l")) == expected
    serving_store.replace(OVERVIEW, None)
    assert tuple(
        listings.build_response_envelope(listings.overview(serving_store)).first()
    ) == ([], 0)


def test_statement_parameters_prevent_sql_injection(store):
    def count_matches(search_term):
        parameters = {"needle": search_term, "first_year": 2021, "last_year": 2021}
        return run_statement(store, FACILITY_SEARCH_SQL, parameters).count()

    assert count_matches("'s") == 2
    # Simulated SQL injection attempt.
    assert count_matches("x') OR ('1'='1") == 0


def test_statements_resolve_overview_and_reject_unknown_tables(store):
    assert run_statement(store, "SELECT * FROM {overview}").count() == 5
    assert run_statement(store, "SELECT '{{}}'").first()[0] == "{}"
    with pytest.raises(ValueError, match="nowhere"):
        run_statement(store, "SELECT * FROM {nowhere}")


def test_request_log_responses_match_individual_report_calls(spark, store, tmp_path):
    request_params = [
        (None, None, None),
        ("%", None, 10_000),
        ("", 2020, 5),
        ("r_o", 2021, 1),
        ("z", None, 1),
    ]
    log_rows = [
        (request_id, "overview", text, year, None, limit)
        for request_id, (text, year, limit) in enumerate(
            [*request_params, (None, 1899, 0)]
        )
    ]
    rejected_path = str(tmp_path / "refused")
    requests_df = validate_requests(
        create_df(spark, log_rows * 2, REQUEST_SCHEMA), "overview", rejected_path
    )

    expected = [
        (
            request_id,
            *listings.build_response_envelope(
                listings.overview(store, text, year, limit or 1000)
            ).first(),
        )
        for request_id, (text, year, limit) in enumerate(request_params)
    ]
    assert_same_rows(build_overview_responses(requests_df, store).collect(), expected)
    assert_same_rows(
        spark.read.parquet(rejected_path).select("request_id", "reason").collect(),
        [(5, "year_filter: out_of_range; row_limit: out_of_range")],
    )


def test_stale_overview_is_served_and_falls_back_to_live_query_when_corrupt(
    spark, store, tmp_path
):
    serving_store = Warehouse(spark, str(tmp_path))
    serving_store.create_tables(source=store)
    stale_rows = [("Wold", 1999, 7, None)]
    serving_store.replace(OVERVIEW, create_df(spark, stale_rows, OVERVIEW.schema))
    assert_same_rows(get_current_overview(serving_store).collect(), stale_rows)

    for path in tmp_path.glob("overview/**/*.parquet"):
        path.write_bytes(b"damage that is made up for the test")
    assert_same_rows(
        get_current_overview(serving_store).collect(),
        get_current_overview(store).collect(),
    )


def test_summary_responses_apply_row_limit_per_request(spark, store):
    request_params = [
        (None,) * 4,
        (None, None, None, 1),
        ("l", 2021, "WATER", 9),
        ("z", None, None, 9),
    ]
    log_df = create_df(
        spark,
        [(i, "enforcements", *params) for i, params in enumerate(request_params)],
        REQUEST_SCHEMA,
    )
    assert_same_rows(
        build_summary_responses(
            validate_requests(log_df, "enforcements"), store
        ).collect(),
        [
            (0, 1, "Harlow", 2021, 3, "air"),
            (0, 2, "Wold", 2022, 1, "water"),
            (1, 1, "Harlow", 2021, 3, "air"),
            (2, 1, "Harlow", 2021, 1, "water"),
        ],
    )


def test_cube_counts_distinct_keys_across_sources_and_separates_nulls_from_subtotals(
    store,
):
    assert_same_rows(
        build_enforcement_cube(store).filter("level IN (1, 6, 7)").collect(),
        [
            (1, "Harlow", 2021, None, 3, 2),
            (1, None, 2021, None, 1, 1),
            (1, "Wold", None, None, 2, 2),
            (1, "Wold", 2022, None, 1, 1),
            (6, None, None, "air", 4, 4),
            (6, None, None, "water", 3, 3),
            (7, None, None, None, 7, 6),
        ],
    )


def test_county_trends_fill_gaps_and_rank_ties_equally(store):
    assert_same_rows(
        compute_county_trends(store).filter("county = 'Harlow'").collect(),
        [
            ("Harlow", 2019, 0, None, 0.0, 0, 1),
            ("Harlow", 2021, 3, 3, 1.5, 3, 1),
            ("Harlow", 2022, 0, -3, 1.0, 3, 2),
            ("Harlow", 2023, 0, 0, 1.0, 3, 1),
        ],
    )
