"""Jobs that load the warehouse and refresh the overview. All are safe to rerun if interrupted."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from countywatch.ingest.cleaning import clean_to_csv
from countywatch.plans.deliveries import build_batch_from_folder
from countywatch.runtime import new_scratch_path, run_concurrently
from countywatch.sources.feeds import FEEDS, Feed
from countywatch.sources.tables import read_for_cleaning, read_wage_sheet
from countywatch.sources.wages import WageTables
from countywatch.warehouse.loader import LoadBatch, Loader, read_delivery
from countywatch.warehouse.overview import refresh
from countywatch.warehouse.profiles import COMPAT, CORRECTED, LoadProfile
from countywatch.warehouse.revisions import upsert_county_wages, upsert_feed
from countywatch.warehouse.store import Warehouse, create_working_copy

log = logging.getLogger(__name__)

REBUILD_LOAD_ID = "rebuild"


def update_warehouse(
    warehouse: Warehouse,
    delivery: LoadBatch,
    profile: LoadProfile,
    load_id: str | None = None,
) -> DataFrame:
    """Load a batch and, only on success, refresh the overview and verify that it is readable."""
    warehouse.create_tables()
    Loader(warehouse, profile, load_id).load_all(delivery)
    overview_df = refresh(warehouse)
    if overview_df.isEmpty():
        log.warning("the overview at %s has no rows", warehouse.location)
    return overview_df


def revise_warehouse(
    warehouse: Warehouse,
    delivery: LoadBatch,
    profile: LoadProfile,
    load_id: str | None = None,
) -> DataFrame:
    """Like ``update_warehouse``, but upsert the latest feed records and county wages."""
    warehouse.create_tables()
    loader = Loader(warehouse, profile, load_id)
    loader.load_parents(delivery)
    for feed, cleaned_df in delivery.cleaned.items():
        upsert_feed(loader, cleaned_df, feed, delivery.arrival)
    upsert_county_wages(loader, delivery.wages.cells)
    return refresh(warehouse)


def rebuild_warehouse(warehouse: Warehouse, delivery: LoadBatch) -> DataFrame:
    """Truncate the base tables and reload them with the corrected profile.

    Reports are served from the previous overview until the new one is complete.
    """
    warehouse.recreate_tables()
    return update_warehouse(warehouse, delivery, CORRECTED, REBUILD_LOAD_ID)


def rebuild_from_feeds(
    warehouse: Warehouse,
    records_by_feed: Mapping[Feed, DataFrame],
    wages: WageTables,
    clean_dir: str,
) -> DataFrame:
    """Clean raw feed records, write them to CSV and rebuild the warehouse from those files."""
    cleaned_dfs = run_concurrently(
        warehouse.spark,
        *(
            partial(clean_to_csv, raw_df, feed, clean_dir)
            for feed, raw_df in records_by_feed.items()
        ),
    )
    return rebuild_warehouse(
        warehouse, LoadBatch(dict(zip(records_by_feed, cleaned_dfs)), wages)
    )


def rebuild_from_folder(
    warehouse: Warehouse, raw_dir: str, clean_dir: str
) -> DataFrame:
    """Rebuild the warehouse and its overview from a directory of raw JSON and CSV files."""
    return rebuild_warehouse(
        warehouse, build_batch_from_folder(warehouse.spark, raw_dir, clean_dir)
    )


def load_and_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both feeds and the wage sheet into a copy of the stored tables; return the overview."""
    return update_warehouse(
        create_working_copy(spark, data_dir), read_delivery(spark, data_dir), COMPAT
    )


def rebuild_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new warehouse from only the feeds and the wage sheet, and return its overview."""
    scratch_dir = new_scratch_path(spark, "rebuild")
    return rebuild_from_feeds(
        Warehouse(spark, f"{scratch_dir}/warehouse"),
        {feed: read_for_cleaning(spark, data_dir, feed) for feed in FEEDS},
        read_wage_sheet(spark, data_dir),
        f"{scratch_dir}/clean",
    )
