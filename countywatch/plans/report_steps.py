"""Intermediate stages of the report queries, exposed as DataFrames for debugging.

Each function runs the reports' own operators over the full stored tables, so that a reported
value can be traced back to its source rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, lit

from countywatch.functions.dates import leading_year
from countywatch.operators.reshape import conform_to_schema, union_all_by_name
from countywatch.reports import listings
from countywatch.reports.filters import LIMIT_RANGE, ReportFilters, get_top_rows
from countywatch.reports.statements import run_statement
from countywatch.runtime import new_scratch_path
from countywatch.sources.feeds import AIR_FEED, select_common_fields
from countywatch.sources.tables import read_air
from countywatch.warehouse.counties import with_county_name
from countywatch.warehouse.database import (
    Database,
    embedded_database_url,
    export_warehouse,
)
from countywatch.warehouse.overview import (
    sum_by_county_year,
    count_by_county_id,
    count_by_source,
    get_current_overview,
    enforcements,
    compute_live_overview,
    read_wages_with_county_name,
    join_wages_and_counts,
    refresh,
)
from countywatch.warehouse.schema import AIR, COUNTIES, OVERVIEW
from countywatch.warehouse.store import StoredTables, Warehouse, create_working_copy

FACILITIES_PER_CITY_SQL = """
SELECT city, count(*) AS facilities
FROM {air_enforcements}
WHERE startswith(action_description, :code)
GROUP BY city
"""


def tagged_air_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the air records with the source tag that identifies them in the union of feeds."""
    tagged_df = select_common_fields(read_air(spark, data_dir), AIR_FEED)
    return tagged_df.select("source", "record_id", "facility_id", "action")


def stored_air_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored air row's date string and the reporting year parsed from it."""
    air_df = StoredTables(spark, data_dir).read(AIR)
    return air_df.select(
        "ai_combined", "achieved_date", leading_year("achieved_date").alias("year")
    )


def pooled_enforcements(
    spark: SparkSession, data_dir: str, year: int | None = None
) -> DataFrame:
    """Return the union of the stored air and water rows, optionally filtered to one year."""
    return enforcements(StoredTables(spark, data_dir), year)


def named_enforcements(
    spark: SparkSession, data_dir: str, year: int | None = None
) -> DataFrame:
    """Return the enforcements with their county name, which is null for a null or unknown id."""
    counties_df = StoredTables(spark, data_dir).read(COUNTIES)
    joined_df = with_county_name(
        pooled_enforcements(spark, data_dir, year), counties_df
    )
    return joined_df.select("source", "ai_combined", "county", "year")


def counted_enforcements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the enforcements that the reports count: those with a non-null county and year."""
    return named_enforcements(spark, data_dir).dropna(subset=["county", "year"])


def enforcements_in_county(
    spark: SparkSession, data_dir: str, county: str = "o_a"
) -> DataFrame:
    """Return the enforcements that match a county filter."""
    return ReportFilters(county=county).apply(named_enforcements(spark, data_dir))


def enforcements_in_year(
    spark: SparkSession, data_dir: str, year: int = 2016
) -> DataFrame:
    """Return the enforcements that match a year filter."""
    return ReportFilters(year=year).apply(named_enforcements(spark, data_dir, year))


def enforcements_from_source(
    spark: SparkSession, data_dir: str, source: str = "Water"
) -> DataFrame:
    """Return the enforcements that match a source filter."""
    return ReportFilters(source=source).apply(named_enforcements(spark, data_dir))


def enforcements_passing_filters(
    spark: SparkSession,
    data_dir: str,
    filters: ReportFilters = ReportFilters("wick", None, "air"),
) -> DataFrame:
    """Return the enforcements that match all of the given filters."""
    return filters.apply(named_enforcements(spark, data_dir, filters.year))


def sorted_enforcements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all enforcements in report order: by county, then year, with nulls last."""
    sort_exprs = map(asc_nulls_last, listings.SUMMARY_ORDER)
    return named_enforcements(spark, data_dir).orderBy(*sort_exprs)


def first_enforcements(
    spark: SparkSession, data_dir: str, limit: int = 100
) -> DataFrame:
    """Return the first ``limit`` enforcements in report order, avoiding a full sort."""
    sort_columns = (*listings.SUMMARY_ORDER, "source", "ai_combined")
    return get_top_rows(named_enforcements(spark, data_dir), sort_columns, limit)


def county_id_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counts per county id and year, before they are aggregated by county name."""
    return count_by_county_id(StoredTables(spark, data_dir))


def county_name_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counts per county name and year, each labelled with the first of its sources."""
    return sum_by_county_year(count_by_source(StoredTables(spark, data_dir)))


def paired_wages_and_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outer join wages and counts on county and year, leaving nulls on the unmatched side."""
    store = StoredTables(spark, data_dir)
    return join_wages_and_counts(
        read_wages_with_county_name(store), count_by_source(store)
    )


def typed_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only the counts, conformed to the overview schema as for years with no wage data."""
    return conform_to_schema(county_name_counts(spark, data_dir), OVERVIEW.schema)


def computed_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the joined wages and counts with defaults filled in, as a refresh would write them."""
    return compute_live_overview(StoredTables(spark, data_dir))


def available_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overview that reports read: computed live before a refresh, materialised after.

    The refreshed warehouse contains only the overview, so its rows cannot have been computed live.
    """
    source_store = StoredTables(spark, data_dir)
    refreshed_store = Warehouse(spark, new_scratch_path(spark, "served"))
    refresh(refreshed_store, source_store)
    return union_all_by_name(
        get_current_overview(store).withColumn("is_stored", lit(store.has(OVERVIEW)))
        for store in (source_store, refreshed_store)
    )


def catalog_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and refresh a warehouse, then read its overview table via the Spark catalog."""
    warehouse = create_working_copy(spark, data_dir)
    refresh(warehouse)
    return spark.table(warehouse.sql_name(OVERVIEW))


def database_overview(
    spark: SparkSession, data_dir: str, url: str | None = None
) -> DataFrame:
    """Export the stored tables to a relational database and compute the overview from it."""
    database = Database(spark, url or embedded_database_url(spark))
    export_warehouse(
        StoredTables(spark, data_dir), database, new_scratch_path(spark, "quarantine")
    )
    return compute_live_overview(database)


def sample_county_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the county report for names that contain ``or``."""
    return listings.list_counties(spark, data_dir, name="or")


def sample_overview_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overview report for counties that match the wildcard pattern ``o%e``."""
    return listings.overview_report(spark, data_dir, county="o%e")


def unfiltered_overview_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overview report for all counties and years, using the maximum row limit."""
    return listings.overview(StoredTables(spark, data_dir), limit=LIMIT_RANGE[1])


def overview_reply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unfiltered overview report as a response envelope with its items and count."""
    return listings.build_response_envelope(unfiltered_overview_report(spark, data_dir))


def first_summary_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first row of the enforcement report, if there is one."""
    return listings.summary(StoredTables(spark, data_dir), limit=1)


def cited_facilities_per_city(
    spark: SparkSession, data_dir: str, code: str = "FA"
) -> DataFrame:
    """Count stored air facilities per city for an action code, using parameterised ad-hoc SQL."""
    return run_statement(
        StoredTables(spark, data_dir), FACILITIES_PER_CITY_SQL, {"code": code}
    )
