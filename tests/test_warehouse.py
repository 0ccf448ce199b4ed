"""Tests for warehouse loading, restart recovery, upserts and exports."""

from dataclasses import replace
from functools import partial

import pytest
from pyspark.sql.functions import raise_error

from countywatch.ingest.cleaning import clean_records
from countywatch.operators.merge import anti_join_stored
from countywatch.plans.overview_jobs import rebuild_warehouse, update_warehouse
from countywatch.quality.stored import find_foreign_key_violations
from countywatch.runtime import materialize
from countywatch.sources.feeds import AIR_FEED, WATER_FEED, select_common_fields
from countywatch.sources.wages import unpivot_wage_files
from countywatch.warehouse.action_table import publish_actions
from countywatch.warehouse.loader import Loader, load_air
from countywatch.warehouse.overview import (
    compute_live_overview,
    refresh,
    refresh_incrementally,
)
from countywatch.warehouse.profiles import COMPAT, CORRECTED
from countywatch.warehouse.revisions import upsert_feed
from countywatch.warehouse.schema import (
    AIR,
    COUNTIES,
    COUNTY_WAGES,
    OVERVIEW,
    STATE_WAGES,
)
from countywatch.warehouse.store import Warehouse
from tests.samples import (
    AIR_RECORDS,
    EXPECTED_COMPAT_OVERVIEW,
    EXPECTED_CORRECTED_OVERVIEW,
    WATER_RECORDS,
    make_air_action,
    create_feed_df,
    create_files_df,
    make_sample_delivery,
)
from tests.support import (
    disable_broadcast_and_coalesce,
    assert_same_rows,
    with_read_counter,
    get_data_dir,
    create_df,
    get_downstream_operators,
    get_physical_plan,
)


@pytest.fixture
def warehouse(spark, tmp_path):
    empty_warehouse = Warehouse(spark, str(tmp_path / "ware house"))
    empty_warehouse.create_tables()
    return empty_warehouse


def create_cleaned_df(spark, feed, records):
    return clean_records(create_feed_df(spark, feed, records), feed)


def simulate_uncommitted_job(table_dir):
    """Move part files into `_temporary` to simulate a crash between task commit and job commit."""
    for path in list(table_dir.rglob("part-*.parquet")):
        staged_path = (
            table_dir
            / "_temporary/0/task_1_0001_m_000000"
            / path.relative_to(table_dir)
        )
        staged_path.parent.mkdir(parents=True, exist_ok=True)
        path.rename(staged_path)


def test_uncommitted_files_from_killed_load_are_ignored(spark, warehouse, tmp_path):
    cleaned_df = create_cleaned_df(spark, AIR_FEED, AIR_RECORDS)
    Loader(warehouse, COMPAT, "one").load_feed(cleaned_df, AIR_FEED)
    simulate_uncommitted_job(next(tmp_path.glob(f"*/{AIR.name}/v*")))
    assert warehouse.read(AIR).count() == 0

    Loader(warehouse, COMPAT, "one").load_feed(cleaned_df, AIR_FEED)
    assert (
        warehouse.read(AIR).count() == spark.table(warehouse.sql_name(AIR)).count() == 6
    )


def test_uncommitted_files_from_killed_publish_are_ignored(spark, tmp_path):
    records_df = select_common_fields(
        create_feed_df(spark, AIR_FEED, [make_air_action("1", "FA", 0)]), AIR_FEED
    )
    publish_actions(records_df, str(tmp_path), "one")
    simulate_uncommitted_job(tmp_path / "actions")
    assert publish_actions(records_df, str(tmp_path), "one").count() == 1


def test_compat_profile_reproduces_known_overview_defects(spark, warehouse):
    overview_df = update_warehouse(warehouse, make_sample_delivery(spark), COMPAT)
    assert_same_rows(overview_df.collect(), EXPECTED_COMPAT_OVERVIEW)


def test_interrupted_load_resumes_and_reload_is_idempotent(
    spark, warehouse, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    delivery = make_sample_delivery(spark)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Loader, "load_county_wages", raise_interrupted)
        update_warehouse(warehouse, delivery, CORRECTED, "first")
    assert not warehouse.has(OVERVIEW)

    restarted_loader = Loader(Warehouse(spark, warehouse.location), CORRECTED, "first")
    assert_same_rows(
        restarted_loader.account(restarted_loader.load_all(delivery)).collect(),
        [
            ("counties", 0, 6, 0, 0, 6, 6, 0),
            ("state_wages", 0, 2, 0, 0, 2, 2, 0),
            ("air_enforcements", 0, 7, 0, 1, 6, 6, 1),
            ("water_enforcements", 0, 3, 0, 0, 3, 3, 0),
            ("county_wages", 0, 10, 0, 0, 10, 10, 0),
        ],
    )
    second_loader = Loader(warehouse, CORRECTED, "second")
    assert {
        row.inserted
        for row in second_loader.account(second_loader.load_all(delivery)).collect()
    } == {0}
    assert_same_rows(refresh(warehouse).collect(), EXPECTED_CORRECTED_OVERVIEW)
    assert find_foreign_key_violations(warehouse).collect() == []
    assert spark.table(warehouse.sql_name(AIR)).count() == 6


def test_bucketed_warehouse_gives_same_result_without_shuffling_stored_keys(
    spark, tmp_path
):
    delivery = make_sample_delivery(spark)
    overview_df = update_warehouse(
        Warehouse(spark, str(tmp_path), buckets=4), delivery, CORRECTED
    )
    assert_same_rows(overview_df.collect(), EXPECTED_CORRECTED_OVERVIEW)

    reopened_warehouse = Warehouse(spark, str(tmp_path))
    with disable_broadcast_and_coalesce(spark):
        merged_df = upsert_feed(
            Loader(reopened_warehouse, CORRECTED), delivery.cleaned[AIR_FEED], AIR_FEED
        )
        assert [
            row[0] for row in merged_df.filter("change <> 'unchanged'").collect()
        ] == ["1 - Alpha"]
        new_rows_df = anti_join_stored(
            delivery.cleaned[AIR_FEED], reopened_warehouse.read(AIR), AIR.key
        )
        assert get_physical_plan(new_rows_df).count(") Exchange") == 1
        assert new_rows_df.collect() == []
    with pytest.raises(ValueError, match="created with 4 buckets"):
        Warehouse(spark, str(tmp_path), buckets=8)


def test_rebuild_reads_each_cleaned_record_once(spark, warehouse):
    delivery = make_sample_delivery(spark)
    read_counter = spark.sparkContext.accumulator(0)
    cleaned_by_feed = {
        feed: with_read_counter(df, read_counter)
        for feed, df in delivery.cleaned.items()
    }
    overview_df = rebuild_warehouse(
        warehouse, replace(delivery, cleaned=cleaned_by_feed)
    )
    assert_same_rows(overview_df.collect(), EXPECTED_CORRECTED_OVERVIEW)
    assert read_counter.value == len(AIR_RECORDS) + len(WATER_RECORDS)


def test_rebuild_keeps_counties_from_duplicate_and_rejected_records(spark, warehouse):
    records = [
        {"ai": "1", "county": county} for county in (None, "", "Later", "y" * 51)
    ]
    records += [{"ai": "2", "county": "Rejected", "city_state_zip": "x" * 51}]
    missing_key_df = create_df(
        spark, [(9, "Twin"), (9, "Other Twin")], "record_id long, county string"
    )
    cleaned_by_feed = {
        AIR_FEED: create_cleaned_df(spark, AIR_FEED, records).unionByName(
            missing_key_df, True
        ),
        WATER_FEED: create_cleaned_df(spark, WATER_FEED, []),
    }
    rebuild_warehouse(
        warehouse, replace(make_sample_delivery(spark), cleaned=cleaned_by_feed)
    )

    county_names = {row.county_name for row in warehouse.read(COUNTIES).collect()}
    wage_header_counties = {"Benton City", "Benton", "Harlow", "St. Anne's", "Wold"}
    assert county_names == wage_header_counties | {
        "Later",
        "Rejected",
        "Twin",
        "Other Twin",
    }
    stored_df = warehouse.read(AIR).select("ai_combined", "county_id")
    assert_same_rows(stored_df.collect(), [("1 - nan", None)])
    quarantined_counties_df = spark.read.parquet(warehouse.quarantine_path(COUNTIES))
    assert_same_rows(
        quarantined_counties_df.collect(),
        [("y" * 51, "county_name: too_long", "rebuild")],
    )
    quarantined_air_df = spark.read.parquet(warehouse.quarantine_path(AIR))
    assert {*quarantined_air_df.columns} - {*AIR.columns} == {
        "record_id",
        "county",
        "reason",
        "load_id",
    }
    assert_same_rows(
        quarantined_air_df.select("record_id", "ai_combined", "reason").collect(),
        [(5, "2 - nan", "city: too_long"), (9, None, "ai_combined: missing")],
    )


def test_new_county_ids_continue_from_max_stored_id(spark, warehouse):
    warehouse.replace(
        COUNTIES, create_df(spark, [(9, "Harlow", "MD")], COUNTIES.schema)
    )
    county_names = ["harlow", "Harlow", "Outside of State", "x" * 51]
    loader = Loader(warehouse, COMPAT)
    load_result = loader.load_counties(
        create_df(spark, zip(county_names), "county_name string")
    )
    assert_same_rows(
        loader.read_back(COUNTIES).collect(),
        [
            (9, "Harlow", "MD", False),
            (10, "Outside of State", "N/A", True),
            (11, "harlow", "MD", True),
        ],
    )
    assert_same_rows(
        load_result.rejected.collect(), [("x" * 51, "county_name: too_long")]
    )


def test_rejected_records_are_all_quarantined_and_excluded_from_deduplication(
    spark, warehouse
):
    locations = ["x" * 51, "x" * 51, "x" * 50, "later"]
    records = [{"ai": "1", "city_state_zip": location} for location in locations]
    Loader(warehouse, COMPAT, "one").load_feed(
        create_cleaned_df(spark, AIR_FEED, records), AIR_FEED
    )
    assert [row.city for row in warehouse.read(AIR).collect()] == ["x" * 50]
    quarantined_df = spark.read.parquet(warehouse.quarantine_path(AIR))
    assert_same_rows(
        quarantined_df.select("record_id", "reason", "load_id").collect(),
        [(1, "city: too_long", "one"), (2, "city: too_long", "one")],
    )


def test_append_fails_on_foreign_key_violation(spark, warehouse):
    warehouse.replace(
        COUNTIES, create_df(spark, [(1, "Harlow", "MD")], COUNTIES.schema)
    )
    warehouse.replace(
        STATE_WAGES, create_df(spark, [(2021, 1, None)], STATE_WAGES.schema)
    )
    county_wages_df = create_df(
        spark, [(10, 2021, 1), (20, 2021, 2)], COUNTY_WAGES.schema
    )
    with pytest.raises(Exception, match="county_id: no_parent"):
        warehouse.append(COUNTY_WAGES, county_wages_df)
    assert warehouse.read(COUNTY_WAGES).count() == 0


def test_failed_replace_leaves_table_unchanged(spark, warehouse):
    counties_df = create_df(spark, [(1, "Harlow", "MD")], COUNTIES.schema)
    warehouse.replace(COUNTIES, counties_df)
    failing_df = warehouse.read(COUNTIES).withColumn("state", raise_error("stopped"))
    with pytest.raises(Exception, match="stopped"):
        warehouse.replace(COUNTIES, failing_df)
    assert warehouse.read(COUNTIES).count() == 1

    warehouse.replace(COUNTIES, counties_df.union(counties_df))
    assert spark.table(warehouse.sql_name(COUNTIES)).count() == 2
    warehouse.recreate_tables()
    assert spark.table(warehouse.sql_name(COUNTIES)).count() == 0


def test_upsert_replaces_entire_row_with_latest_record(spark, warehouse):
    open_case = {"ai_id": "1", "ai_name": "Eta", "program": "Dams"}
    closed_case = {"ai_id": "1", "ai_name": "Eta", "case_closed": "2022-01-01"}
    loader = Loader(warehouse, CORRECTED)
    loader.load_feed(
        create_cleaned_df(spark, WATER_FEED, [open_case, {"ai_id": "2"}]), WATER_FEED
    )
    updates_df = create_cleaned_df(spark, WATER_FEED, [open_case, closed_case])
    for expected_change in ("updated", "unchanged"):
        merged_df = upsert_feed(loader, updates_df, WATER_FEED)
        assert_same_rows(
            merged_df.select(
                "ai_combined", "program", "case_closed", "change"
            ).collect(),
            [
                ("1 - Eta", None, "2022-01-01", expected_change),
                ("2 - nan", None, None, "unchanged"),
            ],
        )


def test_publishing_overlapping_batches_deduplicates_actions(spark, tmp_path):
    air_actions = [
        make_air_action("1", "FA", 0, county="Harlow County"),
        make_air_action("1", "FA", 0, county="Wold"),
        make_air_action("1", "FA", 400),
        make_air_action(None, "FA", 0),
    ]
    records_df = select_common_fields(
        create_feed_df(spark, AIR_FEED, air_actions), AIR_FEED
    )
    publish_actions(records_df.filter("record_id = 1"), str(tmp_path), "a")
    published_df = publish_actions(records_df, str(tmp_path), "b")
    assert_same_rows(
        published_df.select("record_id", "county", "year").collect(),
        [(1, "harlow", 2021), (3, None, 2022)],
    )
    assert {path.name for path in tmp_path.glob("actions/year=*")} == {
        "year=2021",
        "year=2022",
    }
    quarantined_df = spark.read.parquet(f"{tmp_path}/quarantine").select(
        "record_id", "reason"
    )
    assert_same_rows(quarantined_df.collect(), [(4, "facility_id: missing")])


def test_reading_missing_table_raises_error_with_table_name(warehouse):
    with pytest.raises(FileNotFoundError, match="no table overview"):
        warehouse.read(OVERVIEW)


def test_quarantine_rejects_path_traversal_in_load_id(spark, warehouse):
    with pytest.raises(ValueError, match="load id"):
        warehouse.quarantine(AIR, "x/../../counties", spark.range(1))


def test_load_air_does_not_shuffle_stored_keys(spark, monkeypatch):
    downstream_operators = set()

    def materialize_spy(df, label):
        downstream_operators.update(get_downstream_operators(df, AIR.name))
        return materialize(df, label)

    monkeypatch.setattr("countywatch.warehouse.loader.materialize", materialize_spy)
    with disable_broadcast_and_coalesce(spark):
        load_air(spark, get_data_dir("sf0.001"))
    assert (
        "SortMergeJoin" in downstream_operators
        and "Exchange" not in downstream_operators
    )


def test_corrected_profile_quarantines_wages_with_unmatched_county(spark, warehouse):
    wages = unpivot_wage_files(
        create_files_df(spark, {"w.csv": f"Year,STATEWIDE,{'x' * 51}\n2021,1,2"})
    )
    loader = Loader(warehouse, CORRECTED)
    loader.load_state_wages(wages.lines)
    rejected_df = loader.load_county_wages(wages.cells).rejected
    assert_same_rows(
        rejected_df.select("wage", "reason").collect(), [(2, "header: unmatched")]
    )


def test_incremental_refresh_reads_only_new_rows_unless_table_was_replaced(
    spark, warehouse, monkeypatch
):
    counties = [(1, "Harlow", "MD"), (2, "Benton", "MD")]
    warehouse.replace(COUNTIES, create_df(spark, counties, COUNTIES.schema))
    original_read_parts = warehouse.read_parts
    row_counts = []

    def read_parts_spy(table, parts):
        row_counts.append((df := original_read_parts(table, parts)).count())
        return df

    monkeypatch.setattr(warehouse, "read_parts", read_parts_spy)
    loader = Loader(warehouse, CORRECTED)
    upsert = partial(upsert_feed, loader)
    for load_fn, num_records in (
        (loader.load_feed, 1),
        (loader.load_feed, 4),
        (upsert, 2),
    ):
        load_fn(create_cleaned_df(spark, AIR_FEED, AIR_RECORDS[:num_records]), AIR_FEED)
        refresh_incrementally(warehouse)
        assert_same_rows(
            warehouse.read(OVERVIEW).collect(),
            compute_live_overview(warehouse).collect(),
        )
    assert row_counts[::2] == [1, 2, 3]
