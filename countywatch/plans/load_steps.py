"""Intermediate stages of the load pipeline, exposed as DataFrames for debugging.

Each function runs the loader's own operators over full tables, to show why a record or wage was
inserted, skipped or left without a county. The compat profile is used unless stated otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from countywatch.functions.counties import header_county, state_of
from countywatch.operators.checks import screen
from countywatch.operators.dedup import first_per_key
from countywatch.operators.merge import anti_join_stored_skewed
from countywatch.operators.reshape import union_all_by_name
from countywatch.quality.stored import find_foreign_key_violations
from countywatch.sources.feeds import AIR_FEED, WATER_FEED
from countywatch.sources.tables import read_air, read_landed_wages, read_water
from countywatch.warehouse.counties import (
    build_county_lookup,
    get_feed_county_names,
    get_header_county_names,
    assign_new_county_ids,
    get_incoming_county_names,
    with_county_id,
)
from countywatch.warehouse.loader import (
    Loader,
    to_fact_rows,
    filter_loadable_cells,
    read_cleaned_feed,
)
from countywatch.warehouse.profiles import COMPAT, CORRECTED
from countywatch.warehouse.schema import AIR, BASE_TABLES, COUNTIES, WATER
from countywatch.warehouse.store import StoredTables, create_working_copy

CELL_COLUMNS = (
    "line.file_path",
    "line.record_no",
    "column_no",
    "year",
    "header",
    "figure",
)


def catalog_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each base table in a new warehouse, read via the Spark catalog."""
    warehouse = create_working_copy(spark, data_dir)
    return union_all_by_name(
        spark.table(warehouse.sql_name(table)).agg(
            lit(table.name).alias("table_name"), count("*").alias("row_count")
        )
        for table in BASE_TABLES
    )


def warehouse_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the foreign key violations that a new warehouse inherits from the stored tables."""
    return find_foreign_key_violations(create_working_copy(spark, data_dir))


def feed_county_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct county names in the feeds, as candidates for the county dimension."""
    return get_feed_county_names(
        [read_air(spark, data_dir), read_water(spark, data_dir)]
    )


def feed_county_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed county name with the state code it would be stored with."""
    return feed_county_names(spark, data_dir).withColumn(
        "state", state_of("county_name")
    )


def feed_county_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed county name with its match key."""
    names_df = feed_county_names(spark, data_dir)
    return names_df.withColumn("match_key", COMPAT.match_key("county_name"))


def new_feed_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed county names that are not stored yet, with the ids they would be assigned."""
    return assign_new_county_ids(
        feed_county_names(spark, data_dir), _read_counties(spark, data_dir)
    )


def county_key_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the county id that each match key resolves to once the new feed counties are added."""
    all_counties_df = _read_counties(spark, data_dir).unionByName(
        new_feed_counties(spark, data_dir)
    )
    return build_county_lookup(all_counties_df, COMPAT.match_key)


def wage_header_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct county header in the landed wage files with its parsed county name."""
    headers_df = read_landed_wages(spark, data_dir).headers.select("header").distinct()
    return headers_df.withColumn("county", header_county("header"))


def offered_header_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the landed wage headers per county name, excluding the last header of each file."""
    names_df = get_header_county_names(
        read_landed_wages(spark, data_dir).headers, COMPAT
    )
    return names_df.groupBy("county_name").agg(count("*").alias("headers"))


def all_offered_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct county names across the feeds and the landed wage files."""
    feed_dfs = [read_air(spark, data_dir), read_water(spark, data_dir)]
    return get_incoming_county_names(
        feed_dfs, read_landed_wages(spark, data_dir).headers, COMPAT
    )


def water_fact_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned water records mapped to the fact table's column names and types."""
    return to_fact_rows(
        read_cleaned_feed(spark, data_dir, WATER_FEED), WATER_FEED, ["record_id"]
    )


def rejected_air_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the air records that a load would quarantine, with the rejection reason."""
    incoming_df = to_fact_rows(
        read_cleaned_feed(spark, data_dir, AIR_FEED), AIR_FEED, ["record_id"]
    )
    _, rejected_df = screen(incoming_df, AIR.checks())
    return rejected_df.select("record_id", "reason")


def first_air_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first air record per facility key, whose date determines the reporting year."""
    cleaned_df = read_cleaned_feed(spark, data_dir, AIR_FEED)
    dates_df = cleaned_df.select(*AIR.key, "record_id", "achieved_date")
    return first_per_key(dates_df, AIR.key, "record_id")


def unstored_air_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the air records whose facility key is not stored yet."""
    keys_df = read_cleaned_feed(spark, data_dir, AIR_FEED).select(*AIR.key, "record_id")
    return anti_join_stored_skewed(
        keys_df, StoredTables(spark, data_dir).read(AIR), AIR.key, "record_id"
    )


def air_county_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the stored county id of each air record, joining on its normalised county name."""
    air_df = read_air(spark, data_dir)
    counties_df = _read_counties(spark, data_dir)
    joined_df = with_county_id(
        air_df, COMPAT.match_key("county"), counties_df, COMPAT.match_key
    )
    return joined_df.select("record_id", "county", "county_id")


def water_county_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the stored county id of each water record, joining on its raw county name."""
    water_df = read_water(spark, data_dir)
    counties_df = _read_counties(spark, data_dir)
    joined_df = with_county_id(
        water_df, COMPAT.water_key("county"), counties_df, COMPAT.match_key
    )
    return joined_df.select("record_id", "county", "county_id")


def inserted_water_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the water feed with the corrected profile; return the inserted keys and county ids."""
    loader = Loader(create_working_copy(spark, data_dir, (COUNTIES, WATER)), CORRECTED)
    loader.load_feed(read_cleaned_feed(spark, data_dir, WATER_FEED), WATER_FEED)
    return loader.read_back(WATER).filter("is_new").select("ai_combined", "county_id")


def raw_wage_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every county cell in the landed wage files with its raw header and text."""
    return read_landed_wages(spark, data_dir).cells.select(*CELL_COLUMNS)


def offered_wage_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wage cells that are eligible for loading, which excludes city columns."""
    return filter_loadable_cells(raw_wage_cells(spark, data_dir), COMPAT)


def parsed_wage_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cell with its parsed wage, which is null if the text is not a valid integer."""
    return read_landed_wages(spark, data_dir).cells.select(*CELL_COLUMNS, "wage")


def matched_wage_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wage cells with their stored county id, dropping cells with unmatched headers."""
    cells_df = raw_wage_cells(spark, data_dir)
    counties_df = _read_counties(spark, data_dir)
    joined_df = with_county_id(
        cells_df, COMPAT.match_key("header"), counties_df, COMPAT.match_key
    )
    return joined_df.dropna(subset="county_id")


def _read_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    return StoredTables(spark, data_dir).read(COUNTIES)
