"""Build the overview of enforcement counts and wages by county and year."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from countywatch.functions.dates import leading_year
from countywatch.operators.reshape import union_all_by_name
from countywatch.runtime import new_scratch_path, write_table
from countywatch.sources import storage
from countywatch.sources.feeds import Feed
from countywatch.sources.tables import read_folders
from countywatch.sources.versions import VersionedDirectory
from countywatch.warehouse.counties import with_county_name
from countywatch.warehouse.schema import COUNTIES, COUNTY_WAGES, FACT_TABLES, OVERVIEW
from countywatch.warehouse.store import Store, StoredTables, Warehouse

log = logging.getLogger(__name__)

COUNTED_PARTS_FILE = "_COUNTED_PARTS"


def enforcements(store: Store, year: int | None = None) -> DataFrame:
    """Union the air and water facts with their ``source`` and ``year``, optionally for one year.

    Air rows use the year of the action and water rows the year the case closed, so open cases
    have a null year.
    """
    return union_all_by_name(
        _select_facts_with_year(store.read(table), feed, year)
        for feed, table in FACT_TABLES.items()
    )


def count_by_county_id(
    store: Store, *extra_keys: str, year: int | None = None
) -> DataFrame:
    """Compute ``total_enforcements`` per ``county_id`` and ``year``, excluding null keys."""
    return _count_enforcements(enforcements(store, year), *extra_keys)


def count_by_source(store: Store, year: int | None = None) -> DataFrame:
    """Count enforcements per known county id, ``year`` and ``source``, adding the ``county`` name.

    Facts are aggregated by id before the join to county names, so no fact row is joined or shuffled.
    """
    return _join_county_names(count_by_county_id(store, "source", year=year), store)


def sum_by_county_year(counts_df: DataFrame, *extra_keys: str) -> DataFrame:
    """Sum ``count_by_source`` output per county name and year. Mixed groups get source ``air``."""
    return counts_df.groupBy("county", "year", *extra_keys).agg(
        F.sum("total_enforcements").alias("total_enforcements"),
        F.min("source").alias("source"),
    )


def read_wages_with_county_name(store: Store) -> DataFrame:
    """Read all stored county wages as ``county``, ``year`` and ``wage_for_county``."""
    wages_df = with_county_name(store.read(COUNTY_WAGES), store.read(COUNTIES))
    return wages_df.select("county", "year", col("wage_for_county").cast("double"))


def join_wages_and_counts(wages_df: DataFrame, counts_df: DataFrame) -> DataFrame:
    """Full outer join wages with enforcement totals on county and year."""
    return wages_df.join(
        sum_by_county_year(counts_df).drop("source"), ["county", "year"], "full"
    )


def build_overview(wages_df: DataFrame, counts_df: DataFrame) -> DataFrame:
    """Build one overview row per wage, plus one per county-year with enforcements but no wage."""
    return join_wages_and_counts(wages_df, counts_df).select(
        "county",
        "year",
        coalesce("total_enforcements", lit(0)).cast("int").alias("total_enforcements"),
        col("wage_for_county").alias("average_wage"),
    )


def compute_live_overview(store: Store) -> DataFrame:
    """Compute the overview from the base tables."""
    return build_overview(read_wages_with_county_name(store), count_by_source(store))


def get_current_overview(
    store: Store,
    apply_filter: Callable[[DataFrame], DataFrame] = lambda df: df,
    year: int | None = None,
) -> DataFrame:
    """Return the last refreshed overview, or compute it live if it is missing or unreadable.

    ``apply_filter`` filters it by county and year. If the filter selects a single year, also pass
    ``year`` to avoid reading facts for other years.
    """
    if store.has(OVERVIEW):
        try:
            stored_df = apply_filter(store.read(OVERVIEW))
            stored_df.write.format("noop").mode("append").save()
            return stored_df
        except (PySparkException, Py4JJavaError):
            log.warning(
                "the stored overview cannot be read; computing it live", exc_info=True
            )
    # Filter each side first: Spark cannot push a predicate on the coalesced join keys through a
    # full outer join.
    return build_overview(
        apply_filter(read_wages_with_county_name(store)),
        apply_filter(count_by_source(store, year)),
    )


def refresh(warehouse: Warehouse, source: Store | None = None) -> DataFrame:
    """Create or replace the overview table, then read it back.

    The overview is computed from ``source`` if given, otherwise from the warehouse's own tables.
    """
    warehouse.replace(OVERVIEW, compute_live_overview(source or warehouse))
    return warehouse.read(OVERVIEW)


def refresh_incrementally(warehouse: Warehouse) -> None:
    """Like ``refresh``, but aggregate only the facts added since the last call.

    Running counts are persisted with the list of parts they cover. If any of those parts no longer
    exists, such as after a merge or rebuild, all counts are recomputed.
    """
    spark = warehouse.spark
    counts_dir = VersionedDirectory(spark, f"{warehouse.location}/counts")
    parts_by_feed = {
        feed: warehouse.parts(table) for feed, table in FACT_TABLES.items()
    }
    all_parts = set().union(*parts_by_feed.values())
    previous_path = counts_dir.current()
    counted_parts = set()
    if previous_path:
        counted_parts.update(
            json.loads(
                storage.read_text(spark, f"{previous_path}/{COUNTED_PARTS_FILE}")
            )
        )
    if not counted_parts <= all_parts:
        previous_path, counted_parts = None, set()

    new_facts_df = union_all_by_name(
        _select_facts_with_year(
            warehouse.read_parts(table, set(parts_by_feed[feed]) - counted_parts), feed
        )
        for feed, table in FACT_TABLES.items()
    )
    counts_df = _count_enforcements(new_facts_df, "source")
    counts_df = (
        counts_df.union(
            read_folders(
                spark, [previous_path] if previous_path else [], counts_df.schema
            )
        )
        .groupBy("county_id", "year", "source")
        .agg(F.sum("total_enforcements").alias("total_enforcements"))
    )
    with counts_dir.publishing() as path:
        counts_df = write_table(counts_df, path)
        storage.write_text(
            spark, f"{path}/{COUNTED_PARTS_FILE}", json.dumps(sorted(all_parts))
        )
    warehouse.replace(
        OVERVIEW,
        build_overview(
            read_wages_with_county_name(warehouse),
            _join_county_names(counts_df, warehouse),
        ),
    )


def _select_facts_with_year(
    facts_df: DataFrame, feed: Feed, year: int | None = None
) -> DataFrame:
    if year is not None:
        # Unlike a filter on the derived year, this predicate is pushed down to the data source.
        facts_df = facts_df.filter(col(feed.counted_date).startswith(f"{year:04d}"))
    return facts_df.select(
        lit(feed.source).alias("source"),
        "ai_combined",
        "county_id",
        leading_year(feed.counted_date).alias("year"),
    )


def _count_enforcements(facts_df: DataFrame, *extra_keys: str) -> DataFrame:
    grouped = facts_df.groupBy("county_id", "year", *extra_keys)
    return grouped.agg(count("*").alias("total_enforcements")).dropna()


def _join_county_names(counts_df: DataFrame, store: Store) -> DataFrame:
    return with_county_name(counts_df, store.read(COUNTIES)).dropna(subset="county")


def refresh_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overview from the stored tables, write it to its table and read it back."""
    return refresh(
        Warehouse(spark, new_scratch_path(spark, "warehouse")),
        StoredTables(spark, data_dir),
    )
