"""Insert-if-absent and upsert, implemented as joins between incoming and stored rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnull, struct, when

from countywatch.operators.dedup import first_per_key
from countywatch.operators.joins import salted_join


def anti_join_stored(
    incoming_df: DataFrame, stored_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the incoming rows whose key is not in ``stored_df``. Assumes keys are not skewed.

    Only key columns are read from the stored table. It keeps growing, so it is never broadcast.
    """
    return incoming_df.join(
        stored_df.select(*keys).hint("merge"), list(keys), "left_anti"
    )


def anti_join_stored_skewed(
    incoming_df: DataFrame,
    stored_df: DataFrame,
    keys: Sequence[str],
    spread_by: Column | str,
) -> DataFrame:
    """Like ``anti_join_stored``, but for raw rows whose keys may be skewed. Keys must not be null.

    Only the distinct keys are anti-joined; a salted join then selects the rows with new keys.
    """
    new_keys_df = anti_join_stored(
        incoming_df.select(*keys).distinct(), stored_df, keys
    )
    return salted_join(incoming_df, new_keys_df, keys, spread_by)


def select_new_rows(
    incoming_df: DataFrame,
    stored_df: DataFrame,
    keys: Sequence[str],
    order: Column | str,
) -> DataFrame:
    """Return the first incoming row for each key that is not yet stored. Keys must not be null."""
    return anti_join_stored(first_per_key(incoming_df, keys, order), stored_df, keys)


def upsert(
    stored_df: DataFrame, updates_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert whole rows from ``updates_df`` into ``stored_df``. Keys must be unique in both.

    The result has the columns of ``updates_df``, the ``previous`` stored row as a struct, and
    ``change``: ``inserted``, ``updated`` or ``unchanged``. Change detection is null-safe.
    """
    value_columns = [name for name in updates_df.columns if name not in keys]
    joined_df = stored_df.select(
        *keys, struct(*stored_df.drop(*keys).columns).alias("previous")
    ).join(
        updates_df.select(*keys, struct(*value_columns).alias("offered")),
        list(keys),
        "full",
    )
    stored_values = struct(
        *(col("previous")[name].alias(name) for name in value_columns)
    )
    change_type = (
        when(isnull("previous"), "inserted")
        .when(col("offered") != stored_values, "updated")
        .otherwise("unchanged")
    )
    merged_df = joined_df.withColumns(
        {"current": coalesce("offered", stored_values), "change": change_type}
    )
    return merged_df.select(*keys, "current.*", "previous", "change")
