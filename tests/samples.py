"""Small sample inputs for the tests. All facilities, places and figures are fictional."""

from __future__ import annotations

import datetime
import json
from collections.abc import Iterable, Mapping
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from countywatch.ingest.cleaning import clean_records
from countywatch.sources.endpoints import RESPONSE_SCHEMA
from countywatch.sources.feeds import AIR_FEED, WATER_FEED, Feed
from countywatch.sources.wages import unpivot_wage_files
from countywatch.warehouse.loader import LoadBatch
from tests.support import create_df

FIRST_FETCH_TIME = datetime.datetime(2021, 1, 1, 6)

AIR_RECORDS = [
    dict(
        zip(
            ("ai", "facility_name", "county", "achieved_date", "city_state_zip"), values
        )
    )
    for values in [
        ("1", "Alpha", "Harlow", "2021-03-01T00:00:00.000", "Elm,MD,21075-1234"),
        ("1", "Alpha", "Harlow", "2020-05-01T00:00:00.000", "Elm,MD,21075"),
        (
            "2",
            "Beta, Inc",
            "Benton City",
            "2021-07-01T00:00:00.000",
            "Benton, MD, 21201",
        ),
        ("3", "Gamma", "Benton", "2021-08-01T00:00:00.000", "Tow,MD"),
        ("4", "Delta", None, "2021-09-01T00:00:00.000", "East,MD,12d"),
        ("5", None, "Outside of State", "2025-01-01T00:00:00.000", "Far,MA,02134"),
        ("6", "Zeta", "Harlow", "03/01/2021", "Unit 4,Lark,MD,20723"),
    ]
]
WATER_RECORDS = [
    dict(zip(("ai_id", "ai_name", "county", "case_closed", "city_state_zip"), values))
    for values in [
        ("10", "Eta", "Harlow", "2021-11-01T00:00:00.000", "Lark,MD,20723"),
        ("11", "Theta", "Harlow", None, "Lark,MD,20723"),
        ("12", "Iota", "St. Anne's", "2022-02-01T00:00:00.000", "Ridge,MD,20680"),
    ]
]
WAGE_CSV = (
    "Date created,Year,STATEWIDE,Benton City,Benton County,Harlow County,St. Anne's County,"
    "Wold County\n"
    '01/15/2023,2021,"70,000","75,000","65,000","80,000","76,000","40,000"\n'
    '01/15/2023,2022,"72,000","77,000","67,000","80,000","79,000","42,000"\n'
)

# Expected overview rows for the three inputs above, calculated by hand.
EXPECTED_CORRECTED_OVERVIEW = [
    ("Benton", 2021, 1, 65000.0),
    ("Benton", 2022, 0, 67000.0),
    ("Benton City", 2021, 1, 75000.0),
    ("Benton City", 2022, 0, 77000.0),
    ("Harlow", 2021, 2, 80000.0),
    ("Harlow", 2022, 0, 80000.0),
    ("Outside of State", 2025, 1, None),
    ("St. Anne's", 2021, 0, 76000.0),
    ("St. Anne's", 2022, 1, 79000.0),
    ("Wold", 2021, 0, 40000.0),
    ("Wold", 2022, 0, 42000.0),
]
EXPECTED_COMPAT_OVERVIEW = [
    ("Benton City", 2021, 2, 65000.0),
    ("Benton City", 2022, 0, 67000.0),
    ("Harlow", 2021, 1, 80000.0),
    ("Outside of State", 2025, 1, None),
    ("St. Anne's", 2021, 0, 76000.0),
    ("St. Anne's", 2022, 0, 79000.0),
]


def create_feed_df(
    spark: SparkSession, feed: Feed, records: Iterable[Mapping]
) -> DataFrame:
    """Create sequentially numbered feed rows, each fetched ``day`` days after the first fetch."""
    rows = []
    for row_number, record in enumerate(records, start=1):
        fetched_at = FIRST_FETCH_TIME + datetime.timedelta(days=record.get("day", 0))
        rows.append((row_number, fetched_at, *map(record.get, feed.fields)))
    return create_df(spark, rows, feed.table_schema)


def create_response_df(spark: SparkSession, responses: Iterable[tuple]) -> DataFrame:
    """Create a numbered response log from ``(dataset, url, status_code, body)``, one per day."""
    rows = [
        (i + 1, FIRST_FETCH_TIME + datetime.timedelta(days=i), *response)
        for i, response in enumerate(responses)
    ]
    return create_df(spark, rows, RESPONSE_SCHEMA)


def create_files_df(spark: SparkSession, files: Mapping[str, str]) -> DataFrame:
    """Create a DataFrame with the path and contents of each file."""
    return create_df(spark, files.items(), "file_path string, file_text string")


def on_day(number: int) -> datetime.date:
    """Return the date ``number`` days after the first fetch."""
    return FIRST_FETCH_TIME.date() + datetime.timedelta(days=number)


def make_air_action(
    facility_id: str | None, action_code: str, day_offset: int, **extra_fields: object
) -> dict:
    """Build an air feed record for an action dated ``day_offset`` days after the first fetch."""
    return {
        "ai": facility_id,
        "action_description": action_code,
        "achieved_date": str(on_day(day_offset)),
        **extra_fields,
    }


def make_sample_delivery(spark: SparkSession) -> LoadBatch:
    """Build a load batch from the cleaned sample records and wages."""
    records_by_feed = {AIR_FEED: AIR_RECORDS, WATER_FEED: WATER_RECORDS}
    cleaned_by_feed = {
        feed: clean_records(create_feed_df(spark, feed, rows), feed)
        for feed, rows in records_by_feed.items()
    }
    return LoadBatch(
        cleaned_by_feed,
        unpivot_wage_files(create_files_df(spark, {"wages.csv": WAGE_CSV})),
    )


def make_sample_files() -> dict[str, str]:
    """Return the sample records and wages as raw file contents, keyed by relative path."""
    return {
        "day-1/air_enforcement.json": json.dumps(AIR_RECORDS, indent=4),
        "day-1/water_enforcement.json": json.dumps(WATER_RECORDS, indent=4),
        "static/wages.csv": WAGE_CSV,
    }


def make_folder(folder: Path, files: Mapping[str, str]) -> str:
    """Write the files under ``folder`` and return its path."""
    for relative_path, text in files.items():
        path = folder / relative_path
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())
    return str(folder)
