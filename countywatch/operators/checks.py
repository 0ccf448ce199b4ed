"""Data quality checks for constraints Parquet does not enforce: not null, length, foreign key."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    octet_length,
    struct,
    when,
)
from pyspark.sql.types import DoubleType, FloatType, StructField

from countywatch.functions.text import quoted


@dataclass(frozen=True, eq=False)
class Check:
    """A validation rule for one column. ``broken`` is true for violating rows and is never null."""

    column: str
    rule: str
    broken: Column


def missing(column: str) -> Check:
    """Build a check that the column is not null."""
    return Check(column, "missing", isnull(column))


def too_long(column: str, max_length: int) -> Check:
    """Build a check that the column has at most ``max_length`` code points. Nulls pass."""
    # Counting code points scans the string, so rule out most values by byte length first.
    exceeds_limit = (octet_length(column) > max_length) & (
        F.length(column) > max_length
    )
    return Check(column, "too_long", coalesce(exceeds_limit, lit(False)))


def not_integer(column: str, parsed_value: Column | str) -> Check:
    """Build a check that the column parsed to a non-null ``parsed_value``. Null inputs pass."""
    return Check(column, "not_integer", isnotnull(column) & isnull(parsed_value))


def no_parent(
    df: DataFrame, column: str, parent_df: DataFrame
) -> tuple[DataFrame, Check]:
    """Build a foreign key check against ``parent_df``, whose key is ``column``. Nulls pass.

    Returns ``df`` with the flag column that the check depends on, and the check.
    """
    flag_column = f"has_{column}"
    flagged_df = df.join(
        parent_df.select(column, lit(True).alias(flag_column)), column, "left"
    )
    return flagged_df, Check(
        column, "no_parent", isnotnull(column) & isnull(flag_column)
    )


def any_check_fails(checks: Sequence[Check]) -> Column:
    """Return a boolean column that is true when the row fails at least one check."""
    return reduce(operator.or_, (check.broken for check in checks), lit(False))


def reason(checks: Sequence[Check]) -> Column:
    """All rules the row breaks, as in ``city: too_long; address: too_long``."""
    return concat_ws(
        "; ", *(when(check.broken, f"{check.column}: {check.rule}") for check in checks)
    )


def screen(df: DataFrame, checks: Sequence[Check]) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into valid and rejected rows, adding a ``reason`` column to the latter."""
    is_invalid = any_check_fails(checks)
    return df.filter(~is_invalid), df.filter(is_invalid).withColumn(
        "reason", reason(checks)
    )


def find_violations(
    df: DataFrame, checks: Sequence[Check], id_columns: Sequence[str]
) -> DataFrame:
    """Return one row per violation: ``id_columns``, ``column_name``, ``rule``, ``text_length``."""

    def build_violation(check: Check) -> Column:
        length = (
            F.length(check.column)
            if check.rule == "too_long"
            else lit(None).cast("int")
        )
        return when(
            check.broken,
            struct(
                lit(check.column).alias("column_name"),
                lit(check.rule).alias("rule"),
                length.alias("text_length"),
            ),
        )

    violations = array_compact(array(*map(build_violation, checks)))
    return df.filter(any_check_fails(checks)).select(*id_columns, inline(violations))


def find_orphan_keys(
    child_df: DataFrame, column: str, parent_df: DataFrame
) -> DataFrame:
    """Return each non-null key absent from ``parent_df`` as ``missing_value`` with ``orphan_rows``.

    Child rows are counted per key first, so only distinct keys take part in the join.
    """
    counts_df = (
        child_df.dropna(subset=column)
        .groupBy(column)
        .agg(count("*").alias("orphan_rows"))
    )
    return counts_df.join(parent_df, column, "left_anti").select(
        col(column).cast("bigint").alias("missing_value"), "orphan_rows"
    )


def count_nulls(df: DataFrame) -> DataFrame:
    """Return ``column_name``, ``row_count`` and ``null_count`` for each column in a single pass.

    NaN counts as null.
    """

    def build_null_count_sql(field: StructField) -> str:
        name = quoted(field.name)
        is_float = isinstance(field.dataType, (FloatType, DoubleType))
        return f"count(*) - count({f'nanvl({name}, NULL)' if is_float else name})"

    null_counts = expr(f"array({', '.join(map(build_null_count_sql, df.schema))})")
    totals_df = df.agg(count("*").alias("row_count"), null_counts.alias("counts"))
    per_column = explode(map_from_arrays(lit(df.columns), "counts"))
    return totals_df.select(
        "row_count", per_column.alias("column_name", "null_count")
    ).select("column_name", "row_count", "null_count")
