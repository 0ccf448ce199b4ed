"""Totals and trends of the stored enforcement rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    grouping_id,
    isnotnull,
    lag,
    lit,
    rank,
    struct,
    when,
)

from countywatch.operators.series import cross_join_axis
from countywatch.warehouse.counties import with_county_name
from countywatch.warehouse.overview import (
    sum_by_county_year,
    count_by_source,
    enforcements,
)
from countywatch.warehouse.schema import COUNTIES, STATE_WAGES
from countywatch.warehouse.store import Store, StoredTables


def build_enforcement_cube(store: Store) -> DataFrame:
    """Count rows and distinct facility keys for every subset of county, year and source.

    ``level`` is the grouping id bitmask: 4 if county is rolled up, 2 for year and 1 for source.

    A key is unique within each source, so it is only double-counted when an air row and a water
    row with that key fall in the same group. Counting those matches keeps all measures additive,
    which avoids shuffling every key eight times for a distinct count.
    """
    level = grouping_id()
    same_group_by_level = {
        1: col("same_county") & col("same_year"),
        3: col("same_county"),
        5: col("same_year"),
        7: lit(True),
    }
    duplicate_count = coalesce(
        *(
            when(
                level == level_id,
                F.sum(when(col("is_twin") & same_group, col("count"))),
            )
            for level_id, same_group in same_group_by_level.items()
        ),
        lit(0),
    )
    cube = _count_by_air_match(store).cube("county", "year", "source")
    totals = cube.agg(
        level.cast("int").alias("level"),
        F.sum("count").alias("total_enforcements"),
        (F.sum("count") - duplicate_count).alias("facilities"),
    )
    return totals.select(
        "level", "county", "year", "source", "total_enforcements", "facilities"
    )


def compute_county_trends(store: Store, window_years: int = 3) -> DataFrame:
    """Compute each county's count and trend metrics for every year with a statewide wage."""
    counties = (
        store.read(COUNTIES).select(col("county_name").alias("county")).distinct()
    )
    series = (
        cross_join_axis(counties, store.read(STATE_WAGES).select("year"))
        .join(sum_by_county_year(count_by_source(store)), ["county", "year"], "left")
        .fillna(0, subset="total_enforcements")
    )
    total = col("total_enforcements")
    county_window = Window.partitionBy("county").orderBy("year")
    moving_window = county_window.rowsBetween(1 - window_years, Window.currentRow)
    return series.select(
        "county",
        "year",
        total,
        (total - lag(total).over(county_window)).alias("change"),
        avg(total).over(moving_window).alias("moving_average"),
        F.sum(total).over(county_window).alias("running_total"),
        rank()
        .over(Window.partitionBy("year").orderBy(total.desc()))
        .alias("year_rank"),
    )


def _count_by_air_match(store: Store) -> DataFrame:
    """Count rows by county, year and source, and by any same-key air row's county and year."""
    air_match = lag(struct("county_id", "year")).over(
        Window.partitionBy("ai_combined").orderBy("source")
    )
    counts = (
        enforcements(store)
        .withColumn("twin", air_match)
        .groupBy(
            "county_id",
            "year",
            "source",
            isnotnull("twin").alias("is_twin"),
            col("twin.county_id").alias("twin_id"),
            col("twin.year").eqNullSafe(col("year")).alias("same_year"),
        )
        .count()
    )
    counties = store.read(COUNTIES).select("county_id", "county_name")
    return (
        with_county_name(counts, counties)
        .join(counties.toDF("twin_id", "twin_county"), "twin_id", "left")
        .withColumn("same_county", col("twin_county").eqNullSafe(col("county")))
    )


def enforcement_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute enforcement totals for every combination of county, year and source."""
    return build_enforcement_cube(StoredTables(spark, data_dir))


def county_enforcement_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled yearly county counts with change, moving average, running sum and rank."""
    return compute_county_trends(StoredTables(spark, data_dir))
