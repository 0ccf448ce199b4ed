"""Parameterized, user-supplied SQL queries against the warehouse."""

from __future__ import annotations

import string
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from countywatch.warehouse.overview import get_current_overview
from countywatch.warehouse.schema import BASE_TABLES, OVERVIEW
from countywatch.warehouse.store import Store, StoredTables

FACILITY_SEARCH_SQL = """
WITH facilities AS (
    SELECT 'air' AS source, ai_combined, county_id, city, achieved_date AS date_text
    FROM {air_enforcements}
    UNION ALL
    SELECT 'water', ai_combined, county_id, city, case_closed
    FROM {water_enforcements}
),
dated AS (
    SELECT *, try_cast(regexp_extract(date_text, '^[0-9]{{4}}', 0) AS INT) AS year
    FROM facilities
)
SELECT source, ai_combined, county_name AS county, city, year
FROM dated LEFT JOIN {counties} USING (county_id)
WHERE year BETWEEN :first_year AND :last_year AND contains(lower(ai_combined), :needle)
"""


def run_statement(
    store: Store, statement: str, parameters: Mapping[str, Any] | None = None
) -> DataFrame:
    """Run Spark SQL where ``{table}`` references a warehouse table and ``:name`` a parameter.

    Parameters are bound as values, which prevents SQL injection. Double literal braces to escape
    them.
    """
    referenced_names = {
        name
        for _, name, _, _ in string.Formatter().parse(statement)
        if name is not None
    }
    tables = {
        table.name: store.read(table)
        for table in BASE_TABLES
        if table.name in referenced_names
    }
    if OVERVIEW.name in referenced_names:
        tables[OVERVIEW.name] = get_current_overview(store)
    if unknown_tables := referenced_names - tables.keys():
        raise ValueError(
            f"the statement names unknown tables: {sorted(unknown_tables)}"
        )
    sql_text = statement if tables else statement.format()
    return store.spark.sql(sql_text, args=dict(parameters or {}), **tables)


def parameterized_facility_search(
    spark: SparkSession,
    data_dir: str,
    search_text: str = "'s",
    first_year: int = 2012,
    last_year: int = 2016,
) -> DataFrame:
    """Find facilities in a year range whose lowercased key contains the literal ``search_text``."""
    parameters = {
        "needle": search_text,
        "first_year": first_year,
        "last_year": last_year,
    }
    return run_statement(StoredTables(spark, data_dir), FACILITY_SEARCH_SQL, parameters)
