"""Column and schema transformations. None of them shuffles the input rows."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_size, col, get, inline, lit, struct
from pyspark.sql.types import StringType, StructType

from countywatch.functions.text import (
    empty_to_null,
    concat_as_text,
    quoted,
    split_parts,
)


def require_columns(rows: DataFrame, column_names: Iterable[str]) -> None:
    """Raise a ``ValueError`` listing any of ``column_names`` that are missing from ``rows``."""
    input_columns = rows.columns
    missing_columns = [name for name in column_names if name not in input_columns]
    if missing_columns:
        raise ValueError(
            f"required columns are absent: {missing_columns}; the input has {input_columns}"
        )


def conform_to_schema(
    rows: DataFrame,
    schema: StructType,
    column_mapping: Mapping[str, str] | None = None,
    required: Collection[str] = (),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Select, rename and cast columns to match ``schema``, placing the ``keep`` columns first.

    ``column_mapping`` maps target to source column names where they differ. A missing source
    column is filled with null, unless it is ``required``.
    """
    require_columns(rows, required)
    source_types = {field.name: field.dataType for field in rows.schema}
    columns = []
    for field in schema:
        source = (column_mapping or {}).get(field.name, field.name)
        if source == field.name and source_types.get(source) == field.dataType:
            columns.append(quoted(source))
        else:
            value = col(quoted(source)) if source in source_types else lit(None)
            columns.append(value.cast(field.dataType).alias(field.name))
    return rows.select(*keep, *columns)


def with_costly_columns(rows: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Like ``withColumns``, but evaluate each expression only once per row.

    Predicate pushdown inlines a derived column's expression into the filter, so parsing is
    repeated for every reference. Spark does not push these filters through a generator.
    """
    derived_struct = struct(*(value.alias(name) for name, value in columns.items()))
    passthrough_columns = [quoted(name) for name in rows.columns if name not in columns]
    return rows.select(*passthrough_columns, inline(array(derived_struct)))


def get_max_split_count(rows: DataFrame, column: str, delimiter: str) -> int:
    """Return the maximum number of parts that any value splits into. This scans the column."""
    part_count = array_size(split_parts(quoted(column), delimiter))
    return rows.agg(F.max(part_count)).first()[0] or 0


def split_column(
    rows: DataFrame, column: str, delimiter: str, width: int | None = None
) -> DataFrame:
    """Replace a column with its untrimmed parts, ``<column>_1`` to ``<column>_<width>``.

    Missing parts are null. ``width`` defaults to the maximum part count, which requires a scan.
    """
    if width is None:
        width = get_max_split_count(rows, column, delimiter)
    parts = col(quoted(column))
    part_columns = {
        f"{column}_{index + 1}": get(parts, index) for index in range(width)
    }
    return (
        rows.withColumn(column, split_parts(parts, delimiter))
        .withColumns(part_columns)
        .drop(column)
    )


def split_all_parts(rows: DataFrame, column: str, delimiter: str) -> DataFrame:
    """Split a column into all its parts, and at least as many as ``name_split_columns`` renames."""
    width = max(get_max_split_count(rows, column, delimiter), len(column.split("_")))
    return split_column(rows, column, delimiter, width)


def name_split_columns(rows: DataFrame, column: str) -> DataFrame:
    """Rename the leading parts after the words in ``column``: ``a_b`` gives ``a`` and ``b``."""
    words = enumerate(column.split("_"), start=1)
    return rows.withColumnsRenamed(
        {f"{column}_{position}": word for position, word in words}
    )


def combine_columns(
    rows: DataFrame, left: str, right: str, name: str, separator: str = " "
) -> DataFrame:
    """Replace two columns with their string concatenation."""
    combined = concat_as_text(quoted(left), quoted(right), separator)
    return rows.withColumn(name, combined).drop(*({left, right} - {name}))


def empty_text_to_null(rows: DataFrame, but: Collection[str] = ()) -> DataFrame:
    """Replace empty strings with null in every string column except those in ``but``."""
    string_columns = [
        field.name for field in rows.schema if isinstance(field.dataType, StringType)
    ]
    return rows.withColumns(
        {
            name: empty_to_null(quoted(name))
            for name in string_columns
            if name not in but
        }
    )


def get_columns_after(rows: DataFrame, anchor_column: str) -> list[str]:
    """Return the names of the columns that follow ``anchor_column``."""
    require_columns(rows, [anchor_column])
    column_names = rows.columns
    return column_names[column_names.index(anchor_column) + 1 :]


def union_all_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)
