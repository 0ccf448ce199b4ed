"""Helpers for sketch and quantile aggregates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import call_function, expr, lit

from countywatch.functions.text import as_column

SKETCH_ENTRIES_PER_ITEM = 16


def frequent_items(column: Column | str, k: int) -> Column:
    """Aggregate to the approximate top ``k`` values, as an array of ``(item, count)``.

    The sketch is mergeable across tasks and has a fixed size. For ``n`` rows, the error in each
    count is less than ``n / (4 * k)``.
    """
    max_items_tracked = k * SKETCH_ENTRIES_PER_ITEM
    return call_function(
        "approx_top_k", as_column(column), lit(k), lit(max_items_tracked)
    )


def midpoint_quantile_levels(num_bins: int) -> Column:
    """Return a literal array of quantile levels at the midpoints of ``num_bins`` equal bins."""
    levels = ", ".join(f"{(i + 0.5) / num_bins}D" for i in range(num_bins))
    return expr(f"array({levels})")
