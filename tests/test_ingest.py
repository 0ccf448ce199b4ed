"""Tests for extraction, landing and cleaning. Malformed response bodies and files are synthetic."""

import json
import random
import urllib.error
import urllib.request
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from countywatch.ingest.cleaning import clean_records
from countywatch.ingest.extraction import extract_endpoints, extract_responses
from countywatch.ingest.landing import clean_folder, snapshot_folder
from countywatch.plans.deliveries import build_batch_from_folder
from countywatch.plans.ingest_steps import named_location_parts, numbered_location_parts
from countywatch.quality.responses import diff_snapshots
from countywatch.sources.csv_files import read_csv, write_csv
from countywatch.sources.endpoints import make_http_transport, read_response_log
from countywatch.sources.feeds import AIR_FEED, WATER_FEED
from countywatch.sources.folders import read_files, write_files
from countywatch.sources.versions import VersionedDirectory
from countywatch.sources.wages import unpivot_wage_files
from tests.samples import (
    AIR_RECORDS,
    WAGE_CSV,
    WATER_RECORDS,
    create_feed_df,
    create_files_df,
    make_folder,
    create_response_df,
)
from tests.support import assert_same_rows, create_df


def test_cleaning_splits_location_and_builds_composite_key(spark):
    cleaned_df = clean_records(create_feed_df(spark, AIR_FEED, AIR_RECORDS), AIR_FEED)
    assert_same_rows(
        cleaned_df.select("ai_combined", "city", "state", "zip").collect(),
        [
            ("1 - Alpha", "Elm", "MD", 21075),
            ("1 - Alpha", "Elm", "MD", 21075),
            ("2 - Beta, Inc", "Benton", " MD", 21201),
            ("3 - Gamma", "Tow", "MD", 0),
            ("4 - Delta", "East", "MD", 0),
            ("5 - nan", "Far", "MA", 2134),
            ("6 - Zeta", "Unit 4", "Lark", 0),
        ],
    )


@pytest.mark.parametrize("column", ["ai_id", "ai_name", "city_state_zip"])
def test_cleaning_raises_on_missing_required_column(spark, column):
    records_df = create_feed_df(spark, WATER_FEED, WATER_RECORDS).drop(column)
    with pytest.raises(ValueError, match=rf"absent: \['{column}'\]"):
        clean_records(records_df, WATER_FEED)


def test_cleaning_fills_missing_optional_columns_with_null(spark):
    records_df = create_feed_df(spark, AIR_FEED, AIR_RECORDS).drop(
        "documents", "addressinfo"
    )
    cleaned_df = clean_records(records_df, AIR_FEED).select("documents", "addressinfo")
    assert_same_rows(cleaned_df.distinct().collect(), [(None, None)])


def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path):
    rng = random.Random(6)
    tokens = [*',"\\\n\r\t #é😀\x00\ufeff\u2028', "\r\n", "null", '""']
    texts = ["".join(rng.choices(tokens, k=rng.randint(1, 6))) for _ in range(3000)]
    rows = [(text, i, text) for i, text in enumerate([*texts, None, "x" * 2_000_000])]
    schema = "first string, number int, last string"
    write_csv(create_df(spark, rows, schema), str(tmp_path))
    assert_same_rows(read_csv(spark, str(tmp_path), schema).collect(), rows)


def test_extraction_lands_latest_valid_response_and_reports_failures(spark, tmp_path):
    responses_df = create_response_df(
        spark,
        [
            ("air_enforcement", "a", 200, '[{"ai": "old"}]'),
            (
                "air_enforcement",
                "a",
                200,
                '[\n{"ai": 7, "extra": {"k": [1]}},\n{"documents": 3}]',
            ),
            ("air_enforcement", "a", 200, '[{"ai": "cut o'),
            ("air_enforcement", "a", 202, '[{"ai": "early"}]'),
            ("water_enforcement", "w", 200, '[{"ai_id": "gone"}]'),
            ("water_enforcement", "w", 200, "[]"),
            ("water_enforcement", "w", None, None),
            ("waste/é", "x", 200, '[{"ai": "other"}]'),
        ],
    )
    for _ in range(2):
        cleaned_by_feed = extract_responses(responses_df, str(tmp_path))
        keys = (
            cleaned_by_feed[AIR_FEED]
            .select("position", "ai_combined", "documents")
            .collect()
        )
        assert_same_rows(keys, [(0, "7 - nan", None), (1, "nan - nan", None)])
        assert cleaned_by_feed[WATER_FEED].count() == 0

    lines = b"".join(
        path.read_bytes() for path in tmp_path.glob("raw/*/part*")
    ).splitlines()
    assert len(lines) == 3
    assert {"ai": 7, "extra": {"k": [1]}} in [
        json.loads(line)["record"] for line in lines
    ]
    failed_df = spark.read.parquet(f"{tmp_path}/reports/failed_responses")
    assert_same_rows(
        failed_df.select("url", "status_code", "outcome").collect(),
        [
            ("a", 200, "unreadable"),
            ("a", 202, "bad_status"),
            ("w", None, "no_connection"),
        ],
    )
    unknown_df = spark.read.parquet(f"{tmp_path}/reports/unknown_datasets")
    assert_same_rows(unknown_df.collect(), [("waste/é", "x", 1)])


def test_failing_endpoint_is_retried_and_keeps_last_valid_records(spark, tmp_path):
    source_path = tmp_path / "air.json"
    source_path.write_text(json.dumps(AIR_RECORDS))
    endpoints_df = create_df(
        spark, [("air_enforcement", source_path.as_uri())], "dataset string, url string"
    )
    output_dir = str(tmp_path / "output")

    extract_endpoints(endpoints_df, output_dir)
    cleaned_by_feed = extract_endpoints(
        endpoints_df, output_dir, transport=lambda url: (503, None)
    )

    assert cleaned_by_feed[AIR_FEED].count() == len(AIR_RECORDS)
    log_rows = (
        read_response_log(spark, f"{output_dir}/responses")
        .orderBy("response_id")
        .collect()
    )
    assert [row.status_code for row in log_rows] == [200, 503, 503]


def test_unreachable_endpoint_returns_no_status_code(tmp_path):
    assert make_http_transport()((tmp_path / "absent.json").as_uri()) == (None, None)
    assert make_http_transport()("not a url") == (None, None)


@pytest.mark.parametrize("shared_levels", [0, 2])
def test_read_files_includes_empty_hidden_and_nested_files(
    spark, tmp_path, shared_levels
):
    files = {
        "top": "é",
        "a/.hidden": "x",
        "a/_b/c d/[e]:%20.gz": "y\r\n",
        "f/empty.json": "",
    }
    files_df = read_files(
        spark, make_folder(tmp_path / "raw files", files), shared_levels
    )
    assert_same_rows(
        files_df.select("file_path", "file_text", "size").collect(),
        [(path, text, len(text.encode())) for path, text in files.items()],
    )


def test_write_files_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(Exception, match="lies outside"):
        write_files(
            create_files_df(spark, {"../escaped": "x"}), str(tmp_path / "inner")
        )
    assert not (tmp_path / "escaped").exists()


def test_clean_folder_reports_outcome_for_every_file(spark, tmp_path):
    files = {
        "1/air_enforcement.json": '[{"ai": "1"}, {"ai": "1"}]',
        "2/air_enforcement.json.bak": '[{"ai": "2"}]',
        "2/air_enforcement.json": '[{"ai": "3"}]',
        "3/air_enforcement.json": '[{"ai": ',
        "3/water_enforcement.json": "",
        "3/AIR_ENFORCEMENT.JSON": "[]",
        "1/wages.csv": 'a,b\r\n"1,5","x\ny"\r\n\r\n',
        "2/wages.csv": "c\n2\n3",
    }
    result = clean_folder(
        spark, make_folder(tmp_path / "raw", files), str(tmp_path / "clean")
    )
    assert_same_rows(
        result.account.select("file_path", "outcome", "rows_written").collect(),
        [
            ("1/air_enforcement.json", "cleaned", 2),
            ("2/air_enforcement.json.bak", "unknown_dataset", 0),
            ("2/air_enforcement.json", "cleaned", 1),
            ("3/air_enforcement.json", "unreadable", 0),
            ("3/water_enforcement.json", "unreadable", 0),
            ("3/AIR_ENFORCEMENT.JSON", "ignored", 0),
            ("1/wages.csv", "copied", 1),
            ("2/wages.csv", "copied", 2),
        ],
    )
    assert result.records[AIR_FEED].count() == 3
    copies = sorted(path.read_bytes() for path in tmp_path.rglob("wages_cleaned.csv"))
    assert copies == [b'a,b\n"1,5","x\ny"\n', b"c\n2\n3\n"]


def test_each_wage_file_is_parsed_with_its_own_header(spark):
    files = {
        "a.csv": '\ufeffYear,STATEWIDE,"St. Anne\'s County",Côte\n2020,1,2\n\n20x0,3,4,5,6\n',
        "b.csv": "STATEWIDE,Wold,Year\n7,8,2021",
        "header only.csv": "Year,STATEWIDE,Lone",
        "no year.csv": "STATEWIDE,Wold\n1,2",
        "c.CSV": "Year,STATEWIDE,Wold\n2020,1,2",
        "empty.csv": "",
    }
    tables = unpivot_wage_files(create_files_df(spark, files))
    assert_same_rows(
        tables.cells.select(
            "line.*", "year", "statewide", "header", "figure"
        ).collect(),
        [
            ("a.csv", 1, 2020, "1", "St. Anne's County", "2"),
            ("a.csv", 1, 2020, "1", "Côte", None),
            ("a.csv", 2, None, "3", "St. Anne's County", "4"),
            ("a.csv", 2, None, "3", "Côte", "5"),
            ("b.csv", 1, 2021, "7", "Wold", "8"),
            ("b.csv", 1, 2021, "7", "Year", "2021"),
        ],
    )
    assert tables.headers.filter("header = 'Lone'").count() == 1


def test_diff_snapshots_compares_multisets_regardless_of_json_formatting(spark):
    bodies = [
        '[{"ai": 1, "county": "é"}, {"ai": "2"}, {"ai": "3"}]',
        "cut off",
        '[{"county": "\\u00e9", "ai": "1", "addressinfo": null, "new": 1},'
        ' {"ai": "2"}, {"ai": "2"}, {"ai": "2"}, {}]',
    ]
    responses_df = create_response_df(
        spark, [("air_enforcement", "a", 200, body) for body in bodies]
    )
    assert_same_rows(
        diff_snapshots(responses_df).collect(),
        [
            (3, "2", 1, 2, 0, "changed"),
            (3, "3", 1, 0, 1, "vanished"),
            (3, None, 1, 1, 0, "appeared"),
        ],
    )


def test_splitting_long_location_preserves_all_parts(spark, tmp_path):
    water_df = create_feed_df(
        spark, WATER_FEED, [{"city_state_zip": "a,b,c,d,Lark,MD,21075"}]
    )
    water_df.write.parquet(f"{tmp_path}/water_feed.parquet")
    for query in (numbered_location_parts, named_location_parts):
        assert (
            ",".join(query(spark, str(tmp_path)).first()[1:]) == "a,b,c,d,Lark,MD,21075"
        )


def test_cleaning_with_keep_all_preserves_extra_columns(spark):
    records_df = create_feed_df(spark, AIR_FEED, AIR_RECORDS[-1:]).withColumn(
        "inspector", lit("Kim")
    )
    row = clean_records(records_df, AIR_FEED, keep_all=True).first()
    assert (row.inspector, row.city_state_zip_4) == ("Kim", "20723")


def test_ingest_preserves_numeric_literals_and_accepts_any_dataset_name(
    spark, tmp_path
):
    body = (
        '[{"ai": 7.10, "facility_name": "s 1.50, \\"2.0]"},'
        ' {"ai": 12345678.0, "facility_name": 1e3}]'
    )
    responses = [
        ("air_enforcement", "a", 200, body),
        ("漢" * 300, "b", 200, '[{"k": [-0, 1.0]}]'),
    ]
    cleaned_by_feed = extract_responses(
        create_response_df(spark, responses), str(tmp_path / "out")
    )
    files = {
        "air_enforcement.json": body,
        "bad/air_enforcement.json": '[{"ai": 01.5}, {1.5: 2.0}]',
    }
    folder_result = clean_folder(
        spark, make_folder(tmp_path / "raw", files), str(tmp_path / "clean")
    )
    for records_by_feed in (cleaned_by_feed, folder_result.records):
        keys = records_by_feed[AIR_FEED].select("ai_combined").collect()
        assert_same_rows(keys, [('7.10 - s 1.50, "2.0]',), ("12345678.0 - 1e3",)])
    landed_bytes = b"".join(
        path.read_bytes() for path in tmp_path.glob("out/raw/*/part*")
    )
    assert b'{"ai":7.10,' in landed_bytes and b'{"k":[-0,1.0]}' in landed_bytes


def test_incremental_run_does_not_reprocess_old_response_bodies(spark, tmp_path):
    bodies = ['[{"ai": "1"}]', "cut off", '[{"ai": "3"}]']
    log_df = create_response_df(
        spark, [("air_enforcement", "a", 200, body) for body in bodies]
    )
    log_df.write.parquet(f"{tmp_path}/log")
    extract_responses(log_df.filter("response_id <= 2"), f"{tmp_path}/out")
    fail_on_reread = when(col("response_id") <= 2, raise_error("read again")).otherwise(
        col("body")
    )
    guarded_df = spark.read.parquet(f"{tmp_path}/log").withColumn(
        "body", fail_on_reread
    )
    assert (
        extract_responses(guarded_df, f"{tmp_path}/out")[AIR_FEED].first().ai_combined
        == "3 - nan"
    )
    assert spark.read.parquet(f"{tmp_path}/out/reports/failed_responses").count() == 1


def test_http_error_preserves_status_code(monkeypatch):
    def raise_http_error(url, timeout):
        raise urllib.error.HTTPError(url, 429, "slow down", None, None)

    monkeypatch.setattr(urllib.request, "urlopen", raise_http_error)
    assert make_http_transport()("https://example.org/feed") == (429, None)


def test_stale_csv_copy_is_dropped_when_source_becomes_empty(spark, tmp_path):
    for text in ("a\n1\n", ""):
        raw_dir = make_folder(tmp_path / "raw", {"w.csv": text, "x.csv": "b\n"})
        clean_folder(spark, raw_dir, str(tmp_path / "clean"))
    current_dir = Path(VersionedDirectory(spark, f"{tmp_path}/clean/copied").current())
    assert [path.name for path in current_dir.rglob("*_cleaned.csv")] == [
        "x_cleaned.csv"
    ]


def test_load_report_records_outcome_and_reason_per_file(spark, tmp_path, caplog):
    expected = {
        "wages.csv": (WAGE_CSV, "used", None),
        "other.csv": (
            "Year,ALL,Wold\n",
            "skipped",
            "its header lacks Year or STATEWIDE",
        ),
        "luft.json": ("[{}]", "used", None),
        "water_enforcement.json": (
            "{",
            "unreadable",
            "it is empty, or no JSON array of objects",
        ),
        "soil.json": ("[]", "skipped", "its name is that of no feed"),
        "dump.bin": ("huge", "skipped", "it is neither CSV nor JSON"),
    }
    raw_dir = make_folder(
        tmp_path / "raw", {path: row[0] for path, row in expected.items()}
    )
    batch = build_batch_from_folder(
        spark, raw_dir, f"{tmp_path}/clean", aliases={"luft": "air_enforcement"}
    )
    report = spark.read.parquet(f"{tmp_path}/clean/load_report").collect()
    assert_same_rows(report, [(path, *row[1:]) for path, row in expected.items()])
    assert "1 CSV files are skipped" in caplog.text
    assert batch.cleaned[AIR_FEED].count() == 1

    unread_files = (
        snapshot_folder(spark, raw_dir)
        .filter("file_text IS NULL")
        .select("file_path")
        .collect()
    )
    assert_same_rows(unread_files, [("luft.json",), ("soil.json",), ("dump.bin",)])
