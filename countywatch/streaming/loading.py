"""Incremental cleaning of feed files and loading of records into the warehouse."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, struct
from pyspark.sql.types import StructType

from countywatch.ingest.cleaning import clean_records, cleaned_schema
from countywatch.ingest.landing import (
    FILE_LINEAGE_COLUMNS,
    Aliases,
    build_file_report,
    parse_feed_records,
    is_feed_file,
    route_files,
)
from countywatch.runtime import cached, run_concurrently, repartition_small_scan
from countywatch.sources import storage
from countywatch.sources.feeds import FEEDS, Feed
from countywatch.sources.streams import read_landed_file_stream
from countywatch.streaming.batches import BatchTable, run_foreach_batch
from countywatch.warehouse.loader import Loader
from countywatch.warehouse.overview import refresh, refresh_incrementally
from countywatch.warehouse.profiles import CORRECTED, LoadProfile
from countywatch.warehouse.schema import OVERVIEW
from countywatch.warehouse.store import Warehouse


def clean_arriving_files(
    files_df: DataFrame, output_dir: str, aliases: Aliases = None
) -> dict[Feed, DataFrame]:
    """Clean a stream of ``file_path`` and ``file_text`` rows, processing each file exactly once.

    Records are appended to one table per dataset. Paths of feed files that are not a JSON array of
    objects are appended to ``unreadable``. Returns the full table for each feed.
    """
    spark = files_df.sparkSession
    lineage_schema = StructType.fromDDL("file_path string, position int")
    feed_tables = {
        feed: BatchTable(
            spark,
            f"{output_dir}/{feed.dataset}",
            StructType([*lineage_schema, *cleaned_schema(feed)]),
        )
        for feed in FEEDS
    }
    unreadable_table = BatchTable(spark, f"{output_dir}/unreadable", "file_path string")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        routed_df = route_files(
            repartition_small_scan(batch_df, "file_path"), strict=True, aliases=aliases
        )
        with cached(routed_df):
            outputs = {
                table: clean_records(
                    parse_feed_records(routed_df, feed), feed, FILE_LINEAGE_COLUMNS
                )
                for feed, table in feed_tables.items()
            }
            outputs[unreadable_table] = build_file_report(routed_df).filter(
                col("outcome") == "unreadable"
            )
            writes = (
                partial(table.write, df, batch_id) for table, df in outputs.items()
            )
            run_concurrently(spark, *writes)

    run_foreach_batch(files_df, process_batch, f"{output_dir}/checkpoint")
    return {feed: table.read() for feed, table in feed_tables.items()}


def clean_new_files(
    spark: SparkSession, raw_dir: str, output_dir: str, aliases: Aliases = None
) -> dict[Feed, DataFrame]:
    """Run ``clean_arriving_files`` on the feed files that have landed since the last run."""
    files_df = read_landed_file_stream(
        spark, raw_dir, f"{output_dir}/landed", is_feed_file(aliases)
    )
    return clean_arriving_files(files_df, output_dir, aliases)


def load_arriving_records(
    streams: Mapping[Feed, DataFrame],
    warehouse: Warehouse,
    job_name: str = "stream",
    profile: LoadProfile = CORRECTED,
) -> DataFrame:
    """Insert new facilities from the feed streams, refreshing the overview after each batch.

    The warehouse tables are the only state: a replayed batch skips keys that are already stored,
    and late records are never dropped. The per-feed queries run sequentially, so there is a single
    writer. ``job_name`` is used in checkpoint paths and load ids. In a bucketed warehouse, stored
    rows are never shuffled and each batch aggregates only the rows it added. Returns the overview.
    """
    warehouse.create_tables()
    checkpoint_dir = f"{warehouse.location}/checkpoints/{job_name}"
    if storage.exists(warehouse.spark, f"{checkpoint_dir}/offsets"):
        # A checkpoint created by a single query over all feeds can only be resumed by such a query.
        _load_in_one_query(streams, warehouse, job_name, profile, checkpoint_dir)
    else:
        for feed, stream_df in streams.items():
            feed_checkpoint_dir = f"{checkpoint_dir}/{feed.source}"
            _load_in_one_query(
                {feed: stream_df}, warehouse, job_name, profile, feed_checkpoint_dir
            )
    return warehouse.read(OVERVIEW) if warehouse.has(OVERVIEW) else refresh(warehouse)


def _load_in_one_query(
    streams: Mapping[Feed, DataFrame],
    warehouse: Warehouse,
    job_name: str,
    profile: LoadProfile,
    checkpoint_dir: str,
) -> None:
    """Load the streams in one query. Filters are not pushed down, so each feed scans all batch files."""
    nested_streams = [
        stream_df.select(struct("*").alias(feed.source))
        for feed, stream_df in streams.items()
    ]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        loader = Loader(warehouse, profile, f"{job_name}-{batch_id}")

        def load_feed(feed: Feed) -> None:
            feed_df = batch_df.filter(isnotnull(feed.source)).select(f"{feed.source}.*")
            loader.load_feed(clean_records(feed_df, feed), feed)

        # Each load scans the batch once. Caching would store the decoded records at many times
        # their file size, and each task would have to read its entire expanded split.
        run_concurrently(
            warehouse.spark, *(partial(load_feed, feed) for feed in streams)
        )
        refresh_incrementally(warehouse)

    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), nested_streams
    )
    run_foreach_batch(combined_df, process_batch, checkpoint_dir)
