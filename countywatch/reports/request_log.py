"""Batch processing of a log of report requests.

Many requests share the same filters. Each distinct query is computed once, and the results are
joined back to the requests with a salted join, since one popular query can heavily skew a log.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    lower,
    posexplode,
    row_number,
    sort_array,
    struct,
)

from countywatch.operators.checks import Check, screen
from countywatch.operators.joins import salted_join, substring_join
from countywatch.reports.filters import DEFAULT_LIMIT, LIMIT_RANGE, YEAR_RANGE
from countywatch.reports.listings import OVERVIEW_ORDER, SUMMARY_ORDER, WAGE_ORDER
from countywatch.runtime import materialize, new_scratch_path, write_table
from countywatch.sources.tables import read_table
from countywatch.warehouse.overview import (
    sum_by_county_year,
    count_by_source,
    get_current_overview,
    read_wages_with_county_name,
)
from countywatch.warehouse.schema import OVERVIEW
from countywatch.warehouse.store import Store, StoredTables

# Wildcard sentinels replace missing filters so that filter columns can be used as join keys.
ANY_TEXT = ""
ANY_YEAR = -1

QUERY_KEY = ("county_text", "year_filter")
SUMMARY_QUERY_KEY = (*QUERY_KEY, "source_filter")


def validate_requests(
    request_log: DataFrame, report: str, rejected_path: str | None = None
) -> DataFrame:
    """Return one report's distinct requests with an in-range year and limit, filling in defaults.

    If ``rejected_path`` is given, invalid requests are written there with the rejection reason.
    """

    def build_range_check(column: str, bounds: tuple[int, int]) -> Check:
        is_out_of_range = isnotnull(column) & ~col(column).between(*bounds)
        return Check(column, "out_of_range", is_out_of_range)

    requests = request_log.filter(col("report") == report).select(
        "request_id", *SUMMARY_QUERY_KEY, "row_limit"
    )
    checks = [
        build_range_check("year_filter", YEAR_RANGE),
        build_range_check("row_limit", LIMIT_RANGE),
    ]
    valid_df, rejected_df = screen(requests.distinct(), checks)
    if rejected_path:
        write_table(rejected_df, rejected_path)
    return valid_df.withColumn("source_filter", lower("source_filter")).fillna(
        {
            "county_text": ANY_TEXT,
            "year_filter": ANY_YEAR,
            "source_filter": ANY_TEXT,
            "row_limit": DEFAULT_LIMIT,
        }
    )


def build_overview_responses(requests: DataFrame, store: Store) -> DataFrame:
    """Return each request's overview rows as an ``items`` array, along with ``item_count``."""
    overview_df = materialize(get_current_overview(store), "overview")
    responses = _build_responses(
        requests, overview_df, QUERY_KEY, OVERVIEW_ORDER, struct(*OVERVIEW.columns)
    )
    return responses.withColumn("item_count", array_size("items"))


def build_summary_responses(requests: DataFrame, store: Store) -> DataFrame:
    """Return each request's enforcement report rows with their 1-based ``position``."""
    counts = count_by_source(store).withColumn(
        "source_filter", _explode_with_wildcard("source", ANY_TEXT)
    )
    summary_df = materialize(sum_by_county_year(counts, "source_filter"), "counts")
    total = col("total_enforcements").cast("int").alias("total_enforcements")
    item = struct("county", "year", total, "source")
    return (
        _build_responses(requests, summary_df, SUMMARY_QUERY_KEY, SUMMARY_ORDER, item)
        .select("request_id", posexplode("items").alias("index", "item"))
        .select("request_id", (col("index") + 1).alias("position"), "item.*")
    )


def build_first_wage_responses(requests: DataFrame, store: Store) -> DataFrame:
    """Return each request's first wage report row, if any, and its number of ``matches``."""
    matched_df = _join_matching_rows(
        requests.select(*QUERY_KEY).distinct(),
        read_wages_with_county_name(store),
        QUERY_KEY,
    )
    query_results = matched_df.groupBy(*QUERY_KEY).agg(
        F.min(struct(isnull("county").alias("unnamed"), *WAGE_ORDER)).alias("first"),
        count("*").alias("matches"),
    )
    return salted_join(requests, query_results, QUERY_KEY, "request_id", "left").select(
        "request_id",
        *(f"first.{name}" for name in WAGE_ORDER),
        coalesce("matches", lit(0)).alias("matches"),
    )


def _build_responses(
    requests: DataFrame,
    report_df: DataFrame,
    query_key: Sequence[str],
    sort_columns: Sequence[str],
    item: Column,
) -> DataFrame:
    """Build one ``items`` array per distinct query, then slice it to each request's row limit."""
    ranked_items = collect_list(struct("position", item.alias("item")))
    query_results = (
        _rank_query_results(requests, report_df, query_key, sort_columns)
        .groupBy(*query_key)
        .agg(sort_array(ranked_items)["item"].alias("items"))
    )
    return salted_join(requests, query_results, query_key, "request_id", "left").select(
        "request_id", F.slice(coalesce("items", array()), 1, "row_limit").alias("items")
    )


def _rank_query_results(
    requests: DataFrame,
    report_df: DataFrame,
    query_key: Sequence[str],
    sort_columns: Sequence[str],
) -> DataFrame:
    """Rank each distinct query's rows as ``position``, up to its largest requested limit."""
    queries = requests.groupBy(*query_key).agg(
        F.max("row_limit").alias("largest_limit")
    )
    query_window = Window.partitionBy(*query_key).orderBy(
        *map(asc_nulls_last, sort_columns)
    )
    position = col("position")
    # The constant bound lets Spark apply a per-group limit before the shuffle.
    within_limit = (position <= LIMIT_RANGE[1]) & (position <= col("largest_limit"))
    ranked_df = _join_matching_rows(queries, report_df, query_key).withColumn(
        "position", row_number().over(query_window)
    )
    return ranked_df.filter(within_limit).drop("largest_limit")


def _join_matching_rows(
    queries: DataFrame, report_df: DataFrame, query_key: Sequence[str]
) -> DataFrame:
    """Join each query to the report rows that match its filters, using only equi-joins."""
    keyed_df = report_df.withColumn("name", coalesce("county", lit("")))
    county_matches = substring_join(queries, "county_text", keyed_df, "name")
    exact_filters = [column for column in query_key if column != "county_text"]
    return (
        queries.join(county_matches, "county_text")
        .join(
            keyed_df.withColumn(
                "year_filter", _explode_with_wildcard("year", ANY_YEAR)
            ),
            ["name", *exact_filters],
        )
        .filter(isnotnull("county") | (col("county_text") == ANY_TEXT))
        .drop("name")
    )


def _explode_with_wildcard(column: str, wildcard: str | int) -> Column:
    """Explode a row into one row per filter value it matches: its own value and the wildcard."""
    return explode(array_distinct(array(column, lit(wildcard))))


def answer_overview_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the response to each valid overview request in the log."""
    request_log = read_table(spark, data_dir, "report_requests")
    requests = validate_requests(
        request_log, "overview", new_scratch_path(spark, "refused-requests")
    )
    return build_overview_responses(requests, StoredTables(spark, data_dir))


def answer_summary_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result rows for each valid enforcement request in the log."""
    request_log = read_table(spark, data_dir, "report_requests")
    requests = validate_requests(
        request_log, "enforcements", new_scratch_path(spark, "refused-requests")
    )
    return build_summary_responses(requests, StoredTables(spark, data_dir))


def first_wage_per_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first result row for each valid wage request in the log."""
    requests = validate_requests(
        read_table(spark, data_dir, "report_requests"), "wages"
    )
    return build_first_wage_responses(requests, StoredTables(spark, data_dir))
