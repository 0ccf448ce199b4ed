"""Gap filling for series data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, explode


def cross_join_axis(groups_df: DataFrame, axis_df: DataFrame) -> DataFrame:
    """Cross join ``groups_df`` with the distinct values of the single-column ``axis_df``.

    The axis is sent to every task as a single array, so its cardinality must be inherently low:
    years, months or short codes, never names or IDs.
    """
    (axis_column,) = axis_df.columns
    axis_values = axis_df.agg(collect_set(axis_column)).scalar()
    return groups_df.withColumn(axis_column, axis_values).withColumn(
        axis_column, explode(axis_column)
    )
