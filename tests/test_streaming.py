"""Test streaming jobs on incremental input, removing the last checkpoint commit between runs."""

import collections
import datetime
import itertools
import json
import random

import pytest

from countywatch.analytics.units import CASE_KEY
from countywatch.sources.feeds import AIR_FEED, WATER_FEED
from countywatch.sources.streams import read_feed_stream, read_response_stream
from countywatch.streaming.actions import announce_actions, raise_repeat_alerts
from countywatch.streaming.cases import track_cases
from countywatch.streaming.loading import (
    _load_in_one_query,
    clean_new_files,
    load_arriving_records,
)
from countywatch.streaming.monitoring import (
    detect_outages,
    match_sightings,
    monitor_deliveries,
)
from countywatch.warehouse.counties import get_incoming_county_names
from countywatch.warehouse.loader import Loader
from countywatch.warehouse.profiles import CORRECTED, PROFILES
from countywatch.warehouse.schema import FACT_TABLES
from countywatch.warehouse.store import Warehouse
from tests.samples import (
    AIR_RECORDS,
    EXPECTED_CORRECTED_OVERVIEW,
    WATER_RECORDS,
    make_air_action,
    create_feed_df,
    make_folder,
    on_day,
    create_response_df,
    make_sample_delivery,
    make_sample_files,
)
from tests.support import assert_same_rows, with_read_counter


def remove_last_checkpoint_commit(base_dir):
    """Simulate a crash after the last batch wrote its output but before it was committed."""
    last_commit = max(base_dir.rglob("commits/[0-9]*"), key=lambda path: int(path.name))
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def run_incrementally(spark, base_dir, job, *inputs):
    """Run ``job`` after each input batch. Each input is ``(feed, records, split_points)``."""
    batch_ranges = [
        zip([0, *splits], [*splits, len(records)]) for _, records, splits in inputs
    ]
    for run_index, ranges in enumerate(zip(*batch_ranges)):
        streams = []
        for (feed, records, _), (start, end) in zip(inputs, ranges):
            batch_df = create_feed_df(spark, feed, records[:end]).filter(
                f"record_id > {start}"
            )
            batch_df.coalesce(1).write.mode("append").parquet(
                f"{base_dir}/{feed.table}"
            )
            streams.append(read_feed_stream(spark, f"{base_dir}/{feed.table}", feed))
        if run_index:
            remove_last_checkpoint_commit(base_dir)
        result_df = job(*streams, f"{base_dir}/output")
    return result_df.collect()


def test_files_are_cleaned_exactly_once_and_unreadable_files_reported(spark, tmp_path):
    raw_dir = tmp_path / "raw files"
    output_dir = tmp_path / "output"
    # The truncated JSON file is synthetic test data.
    make_folder(
        raw_dir, make_sample_files() | {"day 0/air_enforcement.json": '[{"ai": '}
    )
    clean_new_files(spark, str(raw_dir), str(output_dir))
    remove_last_checkpoint_commit(output_dir)
    new_files = {
        "2/air_enforcement.json": json.dumps(AIR_RECORDS[:1]),
        "2/water_enforcement.json": "",
    }
    hidden_files = {f"{folder}/air_enforcement.json": "[{}]" for folder in ("_b", ".c")}
    cleaned_dfs = clean_new_files(
        spark, make_folder(raw_dir, new_files | hidden_files), str(output_dir)
    )

    assert_same_rows(
        cleaned_dfs[AIR_FEED].groupBy("file_path").count().collect(),
        [
            ("day-1/air_enforcement.json", 7),
            *((path, 1) for path in [*hidden_files, min(new_files)]),
        ],
    )
    assert cleaned_dfs[WATER_FEED].count() == 3
    unreadable_files = (
        spark.read.parquet(f"{output_dir}/unreadable").select("file_path").collect()
    )
    assert_same_rows(
        unreadable_files,
        [("day 0/air_enforcement.json",), ("2/water_enforcement.json",)],
    )


def test_streaming_load_produces_same_overview_as_batch_load(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "output"), buckets=2)
    warehouse.create_tables()
    delivery = make_sample_delivery(spark)
    loader = Loader(warehouse, CORRECTED)
    county_names = get_incoming_county_names(
        delivery.cleaned.values(), delivery.wages.headers, CORRECTED
    )
    loader.load_counties(county_names)

    def run_job(air_stream, water_stream, _):
        return load_arriving_records(
            {AIR_FEED: air_stream, WATER_FEED: water_stream}, warehouse
        )

    inputs = (AIR_FEED, AIR_RECORDS, [1]), (WATER_FEED, WATER_RECORDS, [0])
    expected = [(*row[:3], None) for row in EXPECTED_CORRECTED_OVERVIEW if row[2]]
    assert_same_rows(run_incrementally(spark, tmp_path, run_job, *inputs), expected)


@pytest.mark.parametrize("rules", PROFILES)
def test_micro_batch_is_loaded_without_caching(spark, tmp_path, monkeypatch, rules):
    warehouse = Warehouse(spark, str(tmp_path / "output"), buckets=2)
    original_load_feed, plans = Loader.load_feed, {}

    def spy_load_feed(loader, cleaned_df, feed):
        plans[feed] = cleaned_df._jdf.queryExecution().executedPlan().toString()
        return original_load_feed(loader, cleaned_df, feed)

    def run_job(air_stream, water_stream, _):
        streams = {AIR_FEED: air_stream, WATER_FEED: water_stream}
        return load_arriving_records(streams, warehouse, profile=PROFILES[rules])

    monkeypatch.setattr(Loader, "load_feed", spy_load_feed)
    inputs = (AIR_FEED, AIR_RECORDS, []), (WATER_FEED, WATER_RECORDS, [])
    run_incrementally(spark, tmp_path, run_job, *inputs)

    for feed, facility_count in ((AIR_FEED, 6), (WATER_FEED, 3)):
        assert warehouse.read(FACT_TABLES[feed]).count() == facility_count
        assert "InMemoryRelation" not in plans[feed]


def test_streamed_records_are_read_once_even_if_empty_or_invalid(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "output"), buckets=2)
    read_count = spark.sparkContext.accumulator(0)

    def run_job(air_stream, water_stream, _):
        streams = {
            AIR_FEED: with_read_counter(air_stream, read_count),
            WATER_FEED: with_read_counter(water_stream, read_count),
        }
        return load_arriving_records(streams, warehouse)

    records = [{}, {}, {"ai": "1", "ai_id": "1", "city_state_zip": "x" * 256}]
    inputs = (AIR_FEED, records, []), (WATER_FEED, records, [])
    assert run_incrementally(spark, tmp_path, run_job, *inputs) == []
    for table in FACT_TABLES.values():
        assert [row.ai_combined for row in warehouse.read(table).collect()] == [
            "nan - nan"
        ]
        rejected_rows = spark.read.parquet(warehouse.quarantine_path(table)).collect()
        assert [(row.ai_combined, row.reason) for row in rejected_rows] == [
            ("1 - nan", "city: too_long")
        ]
    assert read_count.value == 2 * len(records)


def test_load_resumes_from_combined_feed_checkpoint_without_reprocessing(
    spark, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path / "output"), buckets=2)
    warehouse.create_tables()
    streams = {}
    for feed, records in ((AIR_FEED, AIR_RECORDS), (WATER_FEED, [])):
        create_feed_df(spark, feed, records).write.parquet(
            f"{tmp_path}/{feed.table}/first"
        )
        streams[feed] = read_feed_stream(spark, f"{tmp_path}/{feed.table}", feed)
    checkpoint_path = f"{warehouse.location}/checkpoints/stream"
    _load_in_one_query(streams, warehouse, "stream", CORRECTED, checkpoint_path)

    create_feed_df(spark, WATER_FEED, WATER_RECORDS).write.parquet(
        f"{tmp_path}/water_feed/second"
    )
    air_read_count = spark.sparkContext.accumulator(0)
    streams[AIR_FEED] = with_read_counter(streams[AIR_FEED], air_read_count)
    load_arriving_records(streams, warehouse)
    assert [warehouse.read(table).count() for table in FACT_TABLES.values()] == [6, 3]
    assert air_read_count.value == 0


def test_announce_actions_drops_arbitrarily_late_duplicates(spark, tmp_path):
    records = [
        make_air_action("1", "FA", 5, county="first"),
        make_air_action("1", "FA - Fine Assessed", 5, county="second"),
        make_air_action(None, "FA", 5),
        make_air_action("1", "FA", 5, day=2000),
        make_air_action("1", "FP", 5, day=2000),
    ]
    assert_same_rows(
        run_incrementally(spark, tmp_path, announce_actions, (AIR_FEED, records, [3])),
        [
            ("1", "FA", on_day(5), 1, "first", on_day(0), -5),
            ("1", "FP", on_day(5), 5, None, on_day(2000), 1995),
        ],
    )
    quarantined_df = spark.read.parquet(f"{tmp_path}/output/quarantine").select(
        "record_id", "reason"
    )
    assert_same_rows(quarantined_df.collect(), [(3, "ai: missing")])


def test_repeat_alerts_respect_window_and_cooldown_when_day_spans_batches(
    spark, tmp_path
):
    arrivals = [("a", 0), ("b", 0), ("a", 1), ("b", 1), ("a", 89), ("a", 89), ("b", 90)]
    arrivals += [("a", 454)] * 3 + [("a", 455)]
    records = [
        make_air_action(ai, "NV", i, day=day) for i, (ai, day) in enumerate(arrivals)
    ]
    records.append(records[0] | {"day": 455})
    assert_same_rows(
        run_incrementally(
            spark, tmp_path, raise_repeat_alerts, (AIR_FEED, records, [5, 8])
        ),
        [("a", on_day(89), 1, 4), ("a", on_day(455), 2, 4)],
    )


def test_case_status_matches_sequential_replay_of_updates(spark, tmp_path):
    rng = random.Random(7)
    records = [
        {
            "enforcement_action_no": rng.choice(
                ["hot", None, f"case-{rng.randrange(30)}"]
            ),
            "case_closed": rng.choice([None, "2021-02-30", "2021-03-01", "2021-04-01"]),
            "program": rng.choice([None, None, "Dams", "Wells"]),
        }
        for _ in range(300)
    ]
    expected = {}
    for record_id, record in enumerate(records, start=1):
        case_id = record["enforcement_action_no"]
        _, previous_status, _, _, program, deliveries, closings, reopenings = (
            expected.get(case_id, (None, "open", None, None, None, 0, 0, 0))
        )
        is_closed = record["case_closed"] in ("2021-03-01", "2021-04-01")
        expected[case_id] = (
            case_id,
            "closed" if is_closed else "open",
            datetime.date.fromisoformat(record["case_closed"]) if is_closed else None,
            record_id,
            record["program"] or program,
            deliveries + 1,
            closings + (is_closed and previous_status == "open"),
            reopenings + (not is_closed and previous_status == "closed"),
        )
    del expected[None]
    statuses = run_incrementally(
        spark, tmp_path, track_cases, (WATER_FEED, records, [100, 200])
    )
    assert_same_rows(statuses, expected.values())


def test_delivery_windows_count_late_records(spark, tmp_path):
    air_records = [
        make_air_action("1", "NV", 0, day=day, county=" Wold")
        for day in (90, 91, 900, 91)
    ]
    water_records = [{"day": 3, "county": ""}, {"day": 3}]
    expected_counts = collections.defaultdict(collections.Counter)
    for source, county, records in (
        ("air", "wold", air_records),
        ("water", None, water_records),
    ):
        for record in records:
            for window_start in map(
                on_day, range(record["day"] - 27, record["day"] + 1)
            ):
                if (window_start - datetime.date(1970, 1, 1)).days % 7 == 0:
                    expected_counts[source, county, window_start].update(
                        records=1,
                        undated=int(source == "water"),
                        stale=int(record["day"] > 90),
                    )
    inputs = (AIR_FEED, air_records, [3]), (WATER_FEED, water_records, [1])
    assert_same_rows(
        run_incrementally(spark, tmp_path, monitor_deliveries, *inputs),
        [(*key, *counts.values()) for key, counts in expected_counts.items()],
    )


def test_stream_join_keeps_all_matches_when_one_stream_lags(spark, tmp_path):
    rng = random.Random(8)

    def make_random_records(key_column):
        days = sorted(rng.choices(range(150), k=120))
        return [
            {key_column: rng.choice(["1", "01", "2", None]), "day": day} for day in days
        ]

    air_records = make_random_records("ai")
    water_records = make_random_records("ai_id")
    expected = {
        (air["ai"], on_day(air["day"]), on_day(water["day"]), water["day"] - air["day"])
        for air, water in itertools.product(air_records, water_records)
        if air["ai"]
        and air["ai"] == water["ai_id"]
        and abs(water["day"] - air["day"]) <= 7
    }
    inputs = (AIR_FEED, air_records, [90, 100]), (WATER_FEED, water_records, [0, 61])
    assert_same_rows(
        run_incrementally(spark, tmp_path, match_sightings, *inputs), expected
    )


def test_outages_span_batches_and_are_updated_on_recovery(spark, tmp_path):
    statuses = [500, 200, 503, None, 404, 200, 202, None]
    responses_df = create_response_df(
        spark, [("air", "a", status, None) for status in statuses]
    )
    for run_index, id_filter in enumerate(["<= 3", "= 4", "> 4"]):
        responses_df.filter(f"response_id {id_filter}").write.mode("append").parquet(
            f"{tmp_path}/log"
        )
        if run_index:
            remove_last_checkpoint_commit(tmp_path)
        outages_df = detect_outages(
            read_response_stream(spark, f"{tmp_path}/log"), f"{tmp_path}/output"
        )
    assert_same_rows(
        outages_df.collect(),
        [
            (3, "air", "a", on_day(2), 3, 404, 6),
            (7, "air", "a", on_day(6), 2, None, None),
        ],
    )


def test_single_run_processes_backlog_in_order_one_file_per_batch(spark, tmp_path):
    closed_dates = [None, "2021-03-01", None]
    water_df = create_feed_df(
        spark, WATER_FEED, [{CASE_KEY: "W", "case_closed": day} for day in closed_dates]
    )
    for record_id in (1, 2, 3):
        batch_df = water_df.filter(f"record_id = {record_id}").coalesce(1)
        batch_df.write.mode("append").parquet(f"{tmp_path}/inbox")
    stream = read_feed_stream(spark, f"{tmp_path}/inbox", WATER_FEED, files_per_batch=1)

    statuses_df = track_cases(stream, f"{tmp_path}/output")
    assert_same_rows(statuses_df.collect(), [("W", "open", None, 3, None, 3, 1, 1)])
    assert len(list(tmp_path.glob("output/case_updates/batch=*"))) == 3
