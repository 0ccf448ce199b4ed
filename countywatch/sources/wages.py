"""Unpivot wide wage tables (one row per year, one column per county) to long format."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    array_size,
    col,
    floor,
    get,
    lit,
    posexplode,
    struct,
)

from countywatch.functions.csv_text import csv_fields, split_csv_records
from countywatch.functions.dates import exact_year
from countywatch.functions.text import grouped_integer, quoted
from countywatch.operators.reshape import get_columns_after, with_costly_columns
from countywatch.runtime import get_parallelism

# The fixed headers of a wage file. Every header after the statewide one is a county name.
DATE_HEADER = "Date created"
YEAR_HEADER = "Year"
STATEWIDE_HEADER = "STATEWIDE"

# Lines of a large file are repartitioned in chunks of this size before being exploded into cells.
LINES_PER_CHUNK = 100


@dataclass(frozen=True)
class WageTables:
    """One or more unpivoted wage tables, with each wage as raw text and as a nullable number.

    Attributes:
        headers: ``header`` and ``is_last`` for each county column, whether or not it has cells.
        lines: ``line`` (sort key), ``year``, ``date_created``, ``statewide``, ``state_wage``.
        cells: the ``lines`` columns plus ``column_no`` (1-based), ``header``, ``figure``, ``wage``.
    """

    headers: DataFrame
    lines: DataFrame
    cells: DataFrame


def to_county_header(column_name: str) -> str:
    """Convert a sheet column name to its header, e.g. ``port_osk_county`` to ``Port Osk County``."""
    return " ".join(word.capitalize() for word in column_name.split("_"))


def unpivot_wage_sheet(sheet: DataFrame) -> WageTables:
    """Unpivot a sheet of ``line_no``, ``date_created``, ``wage_year``, ``statewide``, counties."""
    county_columns = get_columns_after(sheet, "statewide")
    headers = lit([to_county_header(name) for name in county_columns]).cast(
        "array<string>"
    )
    wide_df = sheet.select(
        col("line_no").alias("line"),
        col("wage_year").cast("int").alias("year"),
        "statewide",
        "date_created",
        headers.alias("headers"),
        array(*map(quoted, county_columns)).cast("array<string>").alias("figures"),
    )
    single_row_df = sheet.sparkSession.range(1, numPartitions=1)
    return _unpivot_wages(single_row_df.select(headers.alias("headers")), wide_df)


def has_wage_headers(
    header_names: Column | str, statewide_header: str = STATEWIDE_HEADER
) -> Column:
    """Return whether ``header_names`` contains the year and statewide headers of a wage file."""
    return array_contains(header_names, YEAR_HEADER) & array_contains(
        header_names, statewide_header
    )


def unpivot_wage_files(
    files: DataFrame, statewide_header: str = STATEWIDE_HEADER
) -> WageTables:
    """Unpivot the wage files in ``files`` (``file_path``, ``file_text``).

    A wage file ends in ``.csv`` and has the year and statewide headers. Each file is parsed using
    its own header row. ``line`` is a struct of ``file_path`` and the 1-based ``record_no``.
    """

    def get_header_position(header: str) -> Column:
        return array_position("names", header).cast("int")

    def get_field(header: str) -> Column:
        return get("fields", get_header_position(header) - 1)

    def slice_county_columns(array_column: str) -> Column:
        return F.slice(
            array_column, get_header_position(statewide_header) + 1, array_size("names")
        )

    csv_files = files.filter(col("file_path").endswith(".csv"))
    wage_files = (
        csv_files.transform(
            with_costly_columns, {"records": split_csv_records("file_text")}
        )
        .transform(with_costly_columns, {"names": csv_fields(get("records", 0))})
        .filter(has_wage_headers("names", statewide_header))
    )
    records = posexplode("records").alias("record_no", "record")
    headers = slice_county_columns("names").alias("headers")
    chunk_id = floor(col("record_no") / LINES_PER_CHUNK)
    wide_df = (
        wage_files.select("file_path", "names", records)
        .filter("record_no > 0")
        .repartition(get_parallelism(files.sparkSession), "file_path", chunk_id)
        .transform(with_costly_columns, {"fields": csv_fields("record")})
        .select(
            struct("file_path", "record_no").alias("line"),
            exact_year(get_field(YEAR_HEADER)).alias("year"),
            get_field(statewide_header).alias("statewide"),
            get_field(DATE_HEADER).alias("date_created"),
            headers,
            slice_county_columns("fields").alias("figures"),
        )
    )
    return _unpivot_wages(wage_files.select(headers), wide_df)


def _unpivot_wages(header_df: DataFrame, wide_df: DataFrame) -> WageTables:
    """Unpivot the ``headers`` and ``figures`` arrays, using null where a header has no value."""
    exploded_headers = posexplode("headers").alias("index", "header")
    column_no = col("index") + 1
    headers = header_df.select(
        array_size("headers").alias("width"), exploded_headers
    ).select("header", (column_no == col("width")).alias("is_last"))
    wide_df = with_costly_columns(wide_df, {"state_wage": grouped_integer("statewide")})
    lines = wide_df.drop("headers", "figures")
    cells = wide_df.select("*", exploded_headers).select(
        *lines.columns,
        column_no.alias("column_no"),
        "header",
        get("figures", "index").alias("figure"),
    )
    cells = with_costly_columns(cells, {"wage": grouped_integer("figure")})
    return WageTables(headers, lines, cells)
