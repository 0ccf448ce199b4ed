"""Tests for address parsing, entity resolution and operators, using synthetic names and addresses."""

import pytest

from countywatch.facilities.address_parts import parse_address, parse_location
from countywatch.facilities.addresses import standardize_records
from countywatch.facilities.companies import operators
from countywatch.facilities.duplicates import resolve_entities, find_similar_names
from countywatch.sources.feeds import AIR_FEED, WATER_FEED, select_common_fields
from tests.samples import make_air_action, create_feed_df
from tests.support import assert_same_rows, create_df


def create_air_df(spark, columns, rows):
    return create_feed_df(spark, AIR_FEED, [dict(zip(columns, row)) for row in rows])


def test_parse_address_splits_components_and_expands_abbreviations(spark):
    expected = [
        ("19121 Abskel Court", "19121", "Abskel Court", None, None),
        (" 13 KALTEK  AVE., SUITE 133 ", "13", "Kaltek Avenue", "Suite 133", None),
        ("12 Dov Dr c\\o site office", "12", "Dov Drive", None, "c\\o site office"),
        (
            "7 Hov Street, Ste. 3\r\nRear gate",
            "7",
            "Hov Street",
            "Suite 3",
            "Rear gate",
        ),
        ("100 N. Corl St #4b", "100", "North Corl Street", "Unit 4B", None),
        ("5 West Street", "5", "West Street", None, None),
        ("9 Court St", "9", "Court Street", None, None),
        ("8 St. Orrin St NW", "8", "St. Orrin Street Northwest", None, None),
        ("1 Flint Road", "1", "Flint Road", None, None),
        ("12b Ferry Landing, Dock 3", "12B", "Ferry Landing", None, "Dock 3"),
        ("PO Box 12", None, None, "PO Box 12", None),
        ("3 Hov Rd, p.o. box 7", "3", "Hov Road", "PO Box 7", None),
        ("4 MCHENRY ST, Stes 113-120", "4", "McHenry Street", "Suites 113-120", None),
        ("Suite 5", None, None, "Suite 5", None),
        ("", None, None, None, None),
        (None, None, None, None, None),
    ]
    addresses_df = create_df(spark, [row[:1] for row in expected], "address string")
    assert_same_rows(parse_address(addresses_df).collect(), expected)


def test_parse_location_parses_right_to_left(spark):
    expected = [
        ("Lark,MD,21075-1234", None, "Lark", "MD", "21075", "1234"),
        ("LARK, md, 02134\xa0", None, "Lark", "MD", "02134", None),
        (
            "Dock B,Gate 3,Lark,MD,35246.0",
            "Dock B, Gate 3",
            "Lark",
            "MD",
            "35246",
            None,
        ),
        ("New Lark MD 35246", None, "New Lark", "MD", "35246", None),
        ("Open land near Lark,MD,35d", None, "Lark", "MD", None, None),
        ("Lark,MD,21075,USA", None, "Lark", "MD", "21075", None),
        ("McHenry, MD, United States", None, "McHenry", "MD", None, None),
        ("Lark,MD,", None, "Lark", "MD", None, None),
        ("Lark,,21201", None, "Lark", None, "21201", None),
        (",MD,21201", None, None, "MD", "21201", None),
        ("Lark", None, "Lark", None, None, None),
        (None, None, None, None, None, None),
    ]
    parsed_df = parse_location(
        create_df(spark, [row[:1] for row in expected], "city_state_zip string")
    )
    columns = ("city_state_zip", "spill", "city", "state", "zip", "zip4")
    assert_same_rows(parsed_df.select(*columns).collect(), expected)


def test_missing_location_is_imputed_only_from_non_conflicting_records_of_same_site(
    spark,
):
    rows = [
        ("1", "5 Hov Road", "Lark,MD,20723"),
        ("1", "5 HOV RD", None),
        ("1", "5 Hov Road", "Unit 7,Lark,MD"),
        ("1", "5 Hov Road", "Ridge,MD"),
        ("2", "5 Hov Road", None),
    ]
    air_df = create_air_df(spark, ("ai", "addressinfo", "city_state_zip"), rows)
    result_df = standardize_records(select_common_fields(air_df, AIR_FEED))
    assert_same_rows(
        result_df.select("record_id", "unit", "city", "zip", "is_filled").collect(),
        [
            (1, None, "Lark", "20723", False),
            (2, None, "Lark", "20723", True),
            (3, "Unit 7", "Lark", "20723", True),
            (4, None, "Ridge", None, False),
            (5, None, None, None, False),
        ],
    )


def test_entity_resolution_links_across_address_changes_but_not_on_blank_addresses(
    spark,
):
    rows = [
        ("9", "1 Hov Road", "a,MD,11111"),
        ("10", " 1 HOV ROAD", "b,MD,11111-2"),
        ("10", "2 Dov Lane", "a,MD,11111"),
        ("11", "2 Dov Lane", "a,MD,11111"),
        ("12", "2 Dov Lane", "a,MD,22222"),
        ("13", " ", "a,MD,11111"),
        ("14", " ", "a,MD,11111"),
        (None, "1 Hov Road", "a,MD,11111"),
    ]
    air_df = create_air_df(spark, ("ai", "addressinfo", "city_state_zip"), rows)
    assert_same_rows(
        resolve_entities(select_common_fields(air_df, AIR_FEED)).collect(),
        [(linked_id, "10", 3) for linked_id in ("9", "10", "11")]
        + [(singleton_id, singleton_id, 1) for singleton_id in ("12", "13", "14")],
    )


def test_operators_are_matched_across_industries_spellings_and_counties(spark):
    expected = {
        (
            "1",
            "Kaluvex Printing, LLC - North Plant",
            "Wold",
            "Lark,MD,11111",
        ): "Kaluvex",
        ("2", "KALUVÉX'S DAIRY INC.", "Harlow", "Elm,MD,22222"): "Kaluvex",
        ("3", "Kalvex Printing, LLC - North Plant", "Wold", "Lark,MD,11111"): "Kaluvex",
        ("4", "Kalivex Printing Co", "Wold", "Lark,MD,33333"): "Kalivex",
        ("5", "The Red Heron Dairy", "Wold", "Lark,MD,11111"): "Red Heron",
        ("6", "Red Heron Printing L.P.", "Wold", "Lark,MD,11111"): "Red Heron",
        ("7", "Lark Dairy", "Wold", "Lark,MD,11111"): "Lark Dairy",
        ("8", "Lark Printing", "Wold", "Lark,MD,11111"): "Lark Printing",
        ("9", None, None, None): None,
    }
    columns = ("ai", "facility_name", "county", "city_state_zip")
    records = [
        make_air_action(row[0], "NV", 0) | dict(zip(columns, row)) for row in expected
    ]
    water_df = create_feed_df(
        spark, WATER_FEED, [{"ai_id": "1", "enforcement_action_no": "W-1"}] * 3
    )
    result_df = operators(create_feed_df(spark, AIR_FEED, records * 2), water_df)
    rows_by_facility = {row.facility_id: row for row in result_df.collect()}

    assert {row: rows_by_facility[row[0]].operator for row in expected} == expected
    assert rows_by_facility["1"][-4:] == (2, 3, 2, 4)
    assert rows_by_facility["9"][-4:] == (1, 1, 0, 1)


@pytest.mark.parametrize(
    "unrelated",
    [
        [],
        [
            "Blue Heron Bakery",
            "Grey Heron Bakery",
            "Old Oak Quarry",
            "White Oak Marina",
        ],
    ],
)
def test_unrelated_names_do_not_reclassify_brand_token_as_industry_term(
    spark, unrelated
):
    names = [
        "Red Heron Dairy",
        "Red Oak Dairy",
        "Tovex Auto Body",
        "Dalmo Auto Body",
        *unrelated,
    ]
    air_df = create_air_df(spark, ("ai", "facility_name"), zip("12345678", names))
    result_rows = (
        operators(air_df, create_feed_df(spark, WATER_FEED, []))
        .orderBy("facility_id")
        .collect()
    )
    assert [row.operator for row in result_rows[:4]] == [
        "Red Heron",
        "Red Oak",
        "Tovex",
        "Dalmo",
    ]


def test_find_similar_names_skips_incomplete_rows_and_deduplicates(spark):
    rows = [
        ("1", "Alpha, Inc.", "Elm,MD,21075"),
        ("1", "ALPHA INC", "Elm, MD, 21075-1234"),
        ("2", "alpha inc", "Oak,MD,21075"),
        ("3", "Alfa Inc", "Elm,MD,21075"),
        ("4", "Alpha Inc", "Elm,MD,21076"),
        ("5", "Alpha Inc", "Elm,MD"),
        ("6", "Alpha Inc", None),
        ("7", None, "Elm,MD,21075"),
        ("8", "--", "Elm,MD,21075"),
        ("9", "", "Elm,MD,21075"),
        (None, "Alpha Inc", "Elm,MD,21075"),
    ]
    air_df = create_air_df(spark, ("ai", "facility_name", "city_state_zip"), rows * 2)
    records_df = select_common_fields(air_df, AIR_FEED)
    assert_same_rows(
        find_similar_names(records_df).collect(),
        [("1", "2", 0, "21075"), ("1", "3", 2, "21075"), ("2", "3", 2, "21075")],
    )
    assert find_similar_names(records_df.limit(0)).collect() == []
