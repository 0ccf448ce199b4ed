"""Queries for the county, wage, enforcement summary and overview reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, collect_list, count, sort_array, struct

from countywatch.reports.filters import (
    DEFAULT_COUNTY_LIMIT,
    DEFAULT_LIMIT,
    ReportFilters,
    get_top_rows,
)
from countywatch.warehouse.overview import (
    sum_by_county_year,
    count_by_source,
    get_current_overview,
    read_wages_with_county_name,
)
from countywatch.warehouse.schema import COUNTIES, OVERVIEW
from countywatch.warehouse.store import Store, StoredTables

WAGE_ORDER = ("county", "year", "wage_for_county")
SUMMARY_ORDER = ("county", "year")
OVERVIEW_ORDER = ("county", "year", "average_wage")


def counties(
    store: Store, name: str | None = None, limit: int = DEFAULT_COUNTY_LIMIT
) -> DataFrame:
    """Return the counties whose name contains ``name``, sorted by name."""
    counties_df = ReportFilters(name).apply(
        store.read(COUNTIES).select(*COUNTIES.columns), "county_name"
    )
    return get_top_rows(counties_df, ("county_name", "county_id"), limit)


def wages(
    store: Store,
    county: str | None = None,
    year: int | None = None,
    limit: int = DEFAULT_LIMIT,
) -> DataFrame:
    """Return the published average wage per county and year."""
    wages_df = ReportFilters(county, year).apply(read_wages_with_county_name(store))
    return get_top_rows(wages_df, WAGE_ORDER, limit).select("position", *WAGE_ORDER)


def summary(
    store: Store,
    county: str | None = None,
    year: int | None = None,
    source: str | None = None,
    limit: int = DEFAULT_LIMIT,
) -> DataFrame:
    """Count enforcements per county and year. The source filter is applied before totalling."""
    counts_df = sum_by_county_year(
        ReportFilters(county, year, source).apply(count_by_source(store, year))
    )
    summary_df = counts_df.withColumn(
        "total_enforcements", col("total_enforcements").cast("int")
    )
    return get_top_rows(summary_df, SUMMARY_ORDER, limit)


def overview(
    store: Store,
    county: str | None = None,
    year: int | None = None,
    limit: int = DEFAULT_LIMIT,
) -> DataFrame:
    """Return enforcement counts and wages from the overview table, or compute them if unreadable.

    ``item_count`` is the number of rows returned.
    """
    overview_df = get_current_overview(store, ReportFilters(county, year).apply, year)
    item_count = count("*").over(Window.partitionBy()).cast("int")
    return get_top_rows(overview_df, OVERVIEW_ORDER, limit).select(
        "position", *OVERVIEW.columns, item_count.alias("item_count")
    )


def build_response_envelope(report_df: DataFrame) -> DataFrame:
    """Aggregate a report into a single row with an ordered ``items`` array and its ``count``.

    Reports are capped at 10,000 rows, which bounds the size of the array.
    """
    item = struct(*report_df.drop("position", "item_count").columns).alias("item")
    items = sort_array(collect_list(struct("position", item)))["item"]
    return report_df.agg(items.alias("items"), count("*").cast("int").alias("count"))


def list_counties(
    spark: SparkSession,
    data_dir: str,
    name: str | None = None,
    limit: int = DEFAULT_COUNTY_LIMIT,
) -> DataFrame:
    """Run the county report on the stored tables."""
    return counties(StoredTables(spark, data_dir), name, limit)


def list_wages(
    spark: SparkSession,
    data_dir: str,
    county: str | None = None,
    year: int | None = None,
    limit: int = DEFAULT_LIMIT,
) -> DataFrame:
    """Run the wage report on the stored tables."""
    return wages(StoredTables(spark, data_dir), county, year, limit)


def enforcement_summary(
    spark: SparkSession,
    data_dir: str,
    county: str | None = None,
    year: int | None = None,
    source: str | None = None,
    limit: int = DEFAULT_LIMIT,
) -> DataFrame:
    """Run the enforcement summary report on the stored tables."""
    return summary(StoredTables(spark, data_dir), county, year, source, limit)


def overview_report(
    spark: SparkSession,
    data_dir: str,
    county: str | None = None,
    year: int | None = None,
    limit: int = DEFAULT_LIMIT,
) -> DataFrame:
    """Run the overview report on the stored tables."""
    return overview(StoredTables(spark, data_dir), county, year, limit)
