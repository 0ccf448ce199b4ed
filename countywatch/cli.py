"""Run the jobs and reports from a shell or a scheduler."""

from __future__ import annotations

import argparse
import dataclasses
import importlib
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct, to_json

from countywatch.functions.counties import OUTSIDE_MARKER
from countywatch.ingest.extraction import extract_endpoints
from countywatch.ingest.landing import clean_folder
from countywatch.plans.deliveries import (
    build_batch_from_csv,
    build_batch_from_extraction,
    build_batch_from_folder,
    read_wage_folder,
)
from countywatch.plans.overview_jobs import revise_warehouse, update_warehouse
from countywatch.reports import listings
from countywatch.reports.statements import run_statement
from countywatch.session import build_session
from countywatch.sources.feeds import AIR_FEED, FEEDS, WATER_FEED, Feed
from countywatch.sources.streams import read_feed_stream, read_response_stream
from countywatch.sources.wages import STATEWIDE_HEADER
from countywatch.streaming.actions import announce_actions, raise_repeat_alerts
from countywatch.streaming.cases import track_cases
from countywatch.streaming.loading import clean_new_files, load_arriving_records
from countywatch.streaming.monitoring import (
    detect_outages,
    match_sightings,
    monitor_deliveries,
)
from countywatch.warehouse.database import Database, export_warehouse
from countywatch.warehouse.loader import LoadBatch, read_delivery
from countywatch.warehouse.overview import refresh
from countywatch.warehouse.profiles import PROFILES
from countywatch.warehouse.store import Store, StoredTables, Warehouse

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], None]

# Report name -> (report function, option types).
REPORTS = {
    "counties": (listings.counties, {"name": str, "limit": int}),
    "wages": (listings.wages, {"county": str, "year": int, "limit": int}),
    "enforcements": (
        listings.summary,
        {"county": str, "year": int, "source": str, "limit": int},
    ),
    "overview": (listings.overview, {"county": str, "year": int, "limit": int}),
}

# Streaming job name -> (job function, input feeds).
FEED_STREAMS = {
    "actions": (announce_actions, (AIR_FEED,)),
    "alerts": (raise_repeat_alerts, (AIR_FEED,)),
    "cases": (track_cases, (WATER_FEED,)),
    "windows": (monitor_deliveries, FEEDS),
    "matches": (match_sightings, FEEDS),
}
# Streaming jobs whose state grows with the number of records.
RECORD_KEYED_STREAMS = ("actions", "alerts", "cases")


def extract_command(spark: SparkSession, args: Arguments) -> None:
    """Fetch the endpoints, land their records and write the cleaned CSV files."""
    endpoints_df = spark.createDataFrame(args.endpoints, "dataset string, url string")
    extract_endpoints(endpoints_df, args.output)


def clean_command(spark: SparkSession, args: Arguments) -> None:
    """Clean every file below a raw folder."""
    result = clean_folder(spark, args.raw, args.output, dict(args.aliases))
    result.account.groupBy("outcome").count().show()


def create_command(spark: SparkSession, args: Arguments) -> None:
    """Create the warehouse's missing tables, empty or from the stored tables of a data folder."""
    source = StoredTables(spark, args.tables) if args.tables else None
    Warehouse(spark, args.warehouse, args.namespace, args.buckets).create_tables(
        source=source
    )


def load_command(spark: SparkSession, args: Arguments) -> None:
    """Load feeds and wages into the warehouse and refresh its overview."""
    warehouse = _open_warehouse(spark, args)
    batch = _read_delivery(spark, args, f"{warehouse.location}/clean")
    if args.rebuild:
        warehouse.recreate_tables()
    profile = dataclasses.replace(
        PROFILES[args.profile], outside_marker=args.outside_marker
    )
    job = revise_warehouse if args.newest_wins else update_warehouse
    job(warehouse, batch, profile, args.load_id)


def refresh_command(spark: SparkSession, args: Arguments) -> None:
    """Recompute the stored overview."""
    refresh(_open_warehouse(spark, args))


def report_command(spark: SparkSession, args: Arguments) -> None:
    """Print a report as JSON. The warehouse may be the JDBC URL of an export."""
    report, options = REPORTS[args.report]
    report_kwargs = {
        name: getattr(args, name) for name in options if getattr(args, name) is not None
    }
    response_df = listings.build_response_envelope(
        report(_open_store(spark, args), **report_kwargs)
    )
    print(
        response_df.select(to_json(struct("*"), {"ignoreNullFields": "false"})).first()[
            0
        ]
    )


def sql_command(spark: SparkSession, args: Arguments) -> None:
    """Run a statement in which {table} is a warehouse table and :name a parameter."""
    result_df = run_statement(
        _open_store(spark, args), args.statement, dict(args.parameters)
    )
    _write_or_show(result_df, args.output)


def export_command(spark: SparkSession, args: Arguments) -> None:
    """Copy the warehouse into a relational database."""
    warehouse = _open_warehouse(spark, args)
    database = Database(spark, args.url, dict(args.properties), args.connections)
    export_warehouse(warehouse, database, f"{warehouse.location}/export_quarantine")


def stream_command(spark: SparkSession, args: Arguments) -> None:
    """Process what has arrived in the input folder since the last run."""

    def read_stream(feed: Feed) -> DataFrame:
        return read_feed_stream(spark, f"{args.input}/{feed.table}", feed)

    if args.job == "clean":
        clean_new_files(spark, args.input, args.output, dict(args.aliases))
    elif args.job == "outages":
        detect_outages(read_response_stream(spark, args.input), args.output)
    elif args.job == "load":
        streams = {feed: read_stream(feed) for feed in FEEDS}
        warehouse = Warehouse(spark, args.output, args.namespace, args.buckets or 0)
        load_arriving_records(streams, warehouse)
    else:
        job, feeds = FEED_STREAMS[args.job]
        bucket_kwargs = (
            {"buckets": args.buckets} if args.job in RECORD_KEYED_STREAMS else {}
        )
        job(*map(read_stream, feeds), args.output, **bucket_kwargs)


def query_command(spark: SparkSession, args: Arguments) -> None:
    """Run a query over a data folder, for example analytics.wages.wage_growth."""
    module_name, _, function_name = args.name.rpartition(".")
    query = getattr(
        importlib.import_module(f"{__package__}.{module_name}"), function_name
    )
    _write_or_show(query(spark, args.tables), args.output)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(prog="countywatch", description=__doc__)
    parser.add_argument(
        "--namespace", help="the catalog namespace of the warehouse's tables"
    )
    key_value_kwargs = {
        "action": "append",
        "type": _parse_key_value,
        "default": [],
        "metavar": "NAME=VALUE",
    }
    parser.add_argument(
        "--dataset",
        dest="aliases",
        help="read files called NAME as a feed's",
        **key_value_kwargs,
    )
    parser.add_argument(
        "--jdbc", help="a connection property for reading", **key_value_kwargs
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Command, *positionals: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for positional in positionals:
            subparser.add_argument(positional)
        return subparser

    extract_parser = add_command("extract", extract_command, "output")
    extract_parser.add_argument(
        "endpoints", nargs="+", type=_parse_key_value, metavar="DATASET=URL"
    )

    add_command("clean", clean_command, "raw", "output")

    create_parser = add_command("create", create_command, "warehouse")
    create_parser.add_argument("--tables", metavar="DATA_DIR")
    create_parser.add_argument(
        "--buckets", type=int, default=0, help="bucket the air and water tables"
    )

    _add_load_options(add_command("load", load_command, "warehouse"))
    add_command("refresh", refresh_command, "warehouse")
    _add_report_parsers(add_command("report", report_command, "warehouse"))

    sql_parser = add_command("sql", sql_command, "warehouse", "statement")
    sql_parser.add_argument(
        "parameters", nargs="*", type=_parse_key_value, metavar="NAME=VALUE"
    )

    export_parser = add_command("export", export_command, "warehouse", "url")
    export_parser.add_argument(
        "properties", nargs="*", type=_parse_key_value, metavar="PROPERTY=VALUE"
    )
    export_parser.add_argument("--connections", type=int, default=4)

    stream_parser = add_command("stream", stream_command)
    stream_parser.add_argument(
        "job", choices=["clean", "load", "outages", *FEED_STREAMS]
    )
    stream_parser.add_argument("input")
    stream_parser.add_argument("output")
    stream_parser.add_argument(
        "--buckets", type=int, help="of the job's tables, on its first run"
    )

    for command_parser in (
        sql_parser,
        add_command("query", query_command, "name", "tables"),
    ):
        command_parser.add_argument(
            "--output", help="write Parquet here instead of printing a preview"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the command."""
    parser = build_parser()
    args = parser.parse_args(argv)
    try:
        args.run(build_session(), args)
    except (ValueError, FileNotFoundError) as error:
        parser.error(str(error))


def _add_load_options(parser: argparse.ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--tables", metavar="DATA_DIR", help="feed tables and a wage sheet"
    )
    source_group.add_argument("--raw", metavar="RAW_DIR", help="raw JSON and CSV files")
    source_group.add_argument("--cleaned", nargs=2, metavar=("CLEAN_DIR", "WAGE_DIR"))
    source_group.add_argument(
        "--csv", nargs=3, metavar=("AIR_CSV", "WATER_CSV", "WAGE_DIR")
    )
    parser.add_argument("--profile", choices=PROFILES, default="corrected")
    parser.add_argument("--load-id", help="repeat it when restarting a stopped load")
    parser.add_argument(
        "--rebuild", action="store_true", help="start from empty tables"
    )
    parser.add_argument(
        "--newest-wins", action="store_true", help="replace stored rows"
    )
    parser.add_argument("--statewide-header", default=STATEWIDE_HEADER)
    parser.add_argument("--outside-marker", default=OUTSIDE_MARKER)


def _add_report_parsers(parser: argparse.ArgumentParser) -> None:
    subparsers = parser.add_subparsers(dest="report", required=True)
    for name, (_, options) in REPORTS.items():
        report_parser = subparsers.add_parser(name)
        for option, option_type in options.items():
            report_parser.add_argument(f"--{option}", type=option_type)


def _open_warehouse(spark: SparkSession, args: Arguments) -> Warehouse:
    return Warehouse(spark, args.warehouse, args.namespace)


def _open_store(spark: SparkSession, args: Arguments) -> Store:
    if args.warehouse.startswith("jdbc:"):
        return Database(spark, args.warehouse, dict(args.jdbc))
    return _open_warehouse(spark, args)


def _read_delivery(spark: SparkSession, args: Arguments, clean_dir: str) -> LoadBatch:
    if args.tables:
        return read_delivery(spark, args.tables)
    if args.raw:
        aliases = dict(args.aliases)
        return build_batch_from_folder(
            spark, args.raw, clean_dir, args.statewide_header, aliases
        )
    *paths, wage_dir = args.cleaned or args.csv
    wages = read_wage_folder(spark, wage_dir, clean_dir, args.statewide_header)
    if args.cleaned:
        return build_batch_from_extraction(spark, *paths, wages)
    return build_batch_from_csv(spark, dict(zip(FEEDS, paths)), wages)


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=False)


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return key, value
