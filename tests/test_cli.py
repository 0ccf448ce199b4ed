"""End-to-end CLI tests, from endpoints and raw files through to reports."""

import json

import pytest

from countywatch.cli import FEED_STREAMS, main
from countywatch.definitions import load_sql_definition
from countywatch.sources.feeds import AIR_FEED, FEEDS
from tests.samples import (
    EXPECTED_CORRECTED_OVERVIEW,
    WAGE_CSV,
    make_air_action,
    create_feed_df,
    make_folder,
    make_sample_files,
)
from tests.support import assert_matches_sql, assert_same_rows, get_data_dir

pytestmark = pytest.mark.usefixtures("spark")


def fetch_overview_items(warehouse, capsys):
    capsys.readouterr()
    main(["report", warehouse, "overview"])
    response = json.loads(capsys.readouterr().out)
    assert response["count"] == len(response["items"])
    return response["items"]


def test_extract_load_and_report_end_to_end(tmp_path, capsys):
    file_overrides = {"static/wages.csv": WAGE_CSV.replace("STATEWIDE", "ALL")}
    make_folder(tmp_path, make_sample_files() | file_overrides)
    endpoints = [
        f"{path.stem}={path.as_uri()}" for path in tmp_path.glob("day-1/*.json")
    ]
    warehouse = f"{tmp_path}/warehouse"
    input_dirs = [f"{tmp_path}/out/clean", f"{tmp_path}/static"]

    main(["extract", f"{tmp_path}/out", *endpoints])
    main(["load", warehouse, "--cleaned", *input_dirs, "--statewide-header", "ALL"])
    assert_same_rows(
        fetch_overview_items(warehouse, capsys), EXPECTED_CORRECTED_OVERVIEW
    )

    main(
        [
            "sql",
            warehouse,
            "SELECT county_name FROM {counties} WHERE state = :code",
            "code=N/A",
        ]
    )
    assert "Outside of State" in capsys.readouterr().out


def test_rebuild_from_raw_files_overwrites_existing_data(tmp_path, capsys):
    warehouse = f"{tmp_path}/warehouse"
    main(["create", warehouse, "--tables", get_data_dir("sf0.001")])
    main(
        [
            "load",
            warehouse,
            "--raw",
            make_folder(tmp_path / "raw", make_sample_files()),
            "--rebuild",
        ]
    )
    assert_same_rows(
        fetch_overview_items(warehouse, capsys), EXPECTED_CORRECTED_OVERVIEW
    )


def test_invalid_argument_exits_with_error_message(tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(["report", str(tmp_path), "overview", "--year", "1899"])
    assert "year must be from 1900 to 2100" in capsys.readouterr().err


def test_runs_query_by_name(spark, tmp_path):
    data_dir = get_data_dir("sf0.001")
    output_dir = f"{tmp_path}/result"
    main(["query", "analytics.wages.wage_growth", data_dir, "--output", output_dir])
    assert_matches_sql(
        spark.read.parquet(output_dir), load_sql_definition("wage_growth"), data_dir
    )


def test_stream_reads_feed_from_subdirectory(spark, tmp_path):
    air_df = create_feed_df(spark, AIR_FEED, [make_air_action("1", "NV", 0)] * 2)
    air_df.write.parquet(f"{tmp_path}/inbox/air_feed")
    main(["stream", "actions", f"{tmp_path}/inbox", f"{tmp_path}/output"])
    assert spark.read.parquet(f"{tmp_path}/output/actions").count() == 1


@pytest.mark.parametrize("job", ["clean", "load", "outages", *FEED_STREAMS])
def test_stream_exits_cleanly_on_empty_input(tmp_path, job):
    for feed in FEEDS:
        (tmp_path / "inbox" / feed.table).mkdir(parents=True)
    main(["stream", job, f"{tmp_path}/inbox", f"{tmp_path}/output"])
    assert list(tmp_path.glob("output/checkpoint*"))
