"""Schema conventions and shared helpers for the corpus operators.

A document has a ``doc_id`` and a ``text``; null text is treated as empty. Ids may be null or
duplicated, so rows are matched on both id *and* text. Other columns are ignored or passed through
unchanged, regardless of their names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    min_by,
    struct,
    to_json,
    xxhash64,
)

from countywatch.runtime import materialize, session_settings, repartition_small_scan
from countywatch.sources.tables import read_table

ROW_KEY = ["row_id", "row_hash"]
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table from ``data_dir``, repartitioning small scans to use all cores."""
    return repartition_small_scan(read_table(spark, data_dir, "documents"), "doc_id")


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file. The directory defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def texts(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` cast to long and a non-null ``text``."""
    return documents.select(col("doc_id").cast("long"), text_or_empty().alias("text"))


def row_key_columns() -> list[Column]:
    """Return the ``ROW_KEY`` columns, a non-null join key derived from the id and text."""
    doc_id = col("doc_id").cast("long")
    return [
        coalesce(doc_id, lit(0)).alias("row_id"),
        xxhash64(doc_id.isNull(), text_or_empty()).alias("row_hash"),
    ]


def select_rows_by_key(documents: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return one full row of ``documents`` for each ``ROW_KEY`` in ``keys_df``.

    Among rows with the same id and text, keep the one whose other columns sort first as JSON.
    """
    non_text_columns = [
        _quoted_col(name) for name in documents.columns if name != "text"
    ]
    keyed_df = documents.select(
        *row_key_columns(),
        struct("*").alias("row"),
        to_json(struct(*non_text_columns)).alias("order"),
    )
    deduplicated_df = keyed_df.groupBy(*ROW_KEY).agg(
        min_by("row", "order").alias("row")
    )
    return deduplicated_df.join(keys_df, ROW_KEY, "left_semi").select("row.*")


def unpack_with_text(df: DataFrame) -> DataFrame:
    """Flatten the ``row`` struct, replacing its text with the top-level ``text`` column.

    ``n_chars`` is recomputed if present.
    """
    row = col("row").withField("text", col("text"))
    if "n_chars" in df.schema["row"].dataType.names:
        row = row.withField("n_chars", length("text").cast("long"))
    return df.select(row.alias("row")).select("row.*")


def draw(df: DataFrame, sample_size: int) -> DataFrame:
    """Sample up to ``sample_size`` distinct rows by hash, independent of order and partitioning.

    A hash threshold filters the scan to about twice that many rows, whereas a plain top-k would
    send ``sample_size`` rows from every task. If duplicates leave too few distinct rows, the
    threshold is raised until there are enough.
    """
    unit_hash = xxhash64(*df.columns) / 2.0**64 + 0.5
    fraction = 2 * sample_size / max(df.count(), 1)
    while (
        fraction < 1
        and (
            n_distinct := df.filter(unit_hash <= fraction)
            .select(unit_hash)
            .distinct()
            .count()
        )
        < sample_size
    ):
        fraction *= 2 * sample_size / max(n_distinct, 1)
    return (
        df.filter(unit_hash <= fraction)
        .distinct()
        .orderBy(unit_hash)
        .limit(sample_size)
    )


def checkpoint(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` to shared storage and let Spark clean up the upstream shuffle files."""
    with session_settings(df.sparkSession, {SHUFFLE_CLEANUP_CONF: "true"}):
        return materialize(df, label)


def _quoted_col(name: str) -> Column:
    return col("`" + name.replace("`", "``") + "`")
