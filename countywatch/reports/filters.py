"""Filters and row limits shared by all reports."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, col, lit, row_number

from countywatch.functions.search import matches_search

YEAR_RANGE = (1900, 2100)
LIMIT_RANGE = (1, 10_000)
DEFAULT_LIMIT = 1000
DEFAULT_COUNTY_LIMIT = 200


@dataclass(frozen=True)
class ReportFilters:
    """Optional report filters, combined with AND. ``None`` or an empty string disables a filter.

    Attributes:
        county: case-insensitive substring of the county name. As in SQL ``LIKE``, ``%`` matches any
            sequence of characters, ``_`` matches one, and a backslash escapes the next character.
        year: the year, from 1900 to 2100.
        source: ``air`` or ``water``, case-insensitive. Any other value matches no rows.
    """

    county: str | None = None
    year: int | None = None
    source: str | None = None

    def __post_init__(self) -> None:
        if self.year is not None:
            _validate_range("year", self.year, YEAR_RANGE)

    def apply(self, df: DataFrame, county_column: str = "county") -> DataFrame:
        """Return the rows that match all active filters."""
        if self.county:
            df = df.filter(matches_search(county_column, lit(self.county)))
        if self.year is not None:
            df = df.filter(col("year") == self.year)
        if self.source:
            df = df.filter(col("source") == self.source.lower())
        return df


def get_top_rows(df: DataFrame, sort_columns: Sequence[str], limit: int) -> DataFrame:
    """Return the first ``limit`` rows in ascending order, nulls last, with a 1-based ``position``.

    Each task keeps only its own top rows and those are merged, which avoids a global sort.
    """
    _validate_range("limit", limit, LIMIT_RANGE)
    sort_exprs = [asc_nulls_last(name) for name in sort_columns]
    position = row_number().over(Window.orderBy(*sort_exprs))
    return df.orderBy(*sort_exprs).limit(limit).withColumn("position", position)


def _validate_range(name: str, value: int, bounds: tuple[int, int]) -> None:
    if not bounds[0] <= value <= bounds[1]:
        raise ValueError(f"{name} must be from {bounds[0]} to {bounds[1]}, not {value}")
