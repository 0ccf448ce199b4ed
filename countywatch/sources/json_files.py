"""Parse feed records from JSON documents, and read and write them as raw JSON Lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    left,
    lit,
    posexplode,
    regexp_replace,
    sha2,
    struct,
    substr,
    to_json,
)
from pyspark.sql.types import StructType

from countywatch.functions.json_text import parse_json_array, split_json_records
from countywatch.sources.feeds import DOCUMENT_TYPE, DOCUMENTS_COLUMN, Feed

ORIGIN_SCHEMA = "response_id bigint, position int, dataset string, url string"


def parse_json_records(
    documents: DataFrame, text_column: str, feed: Feed, keep: Sequence[str]
) -> DataFrame:
    """Explode each JSON document into one row per record.

    Rows contain the ``keep`` columns, ``position`` and the feed's fields. A document that is not
    a well-formed array of objects produces no rows.
    """
    records = posexplode(parse_json_array(text_column, feed.text_schema)).alias(
        "position", "record"
    )
    flattened_df = documents.select(*keep, records).select(
        *keep, "position", "record.*"
    )
    return _parse_nested_fields(flattened_df)


def write_raw_json(responses: DataFrame, raw_dir: str) -> None:
    """Overwrite ``raw_dir`` with the records of valid responses, partitioned by dataset.

    Each line holds one record with all of its keys, plus its source response and position. Unlike
    a single large array, JSON Lines is splittable, so it can be read back in parallel.
    """
    records = responses.select(
        "response_id",
        "dataset",
        "url",
        posexplode(split_json_records("body")).alias("position", "record"),
    )
    origin_json = to_json(struct("response_id", "position", "dataset", "url"))
    json_line = concat(
        lit('{"record":'), "record", lit(","), substr(origin_json, lit(2))
    )
    lines = records.select(
        json_line, _to_safe_folder_name(col("dataset")).alias("feed")
    )
    lines.write.partitionBy("feed").mode("overwrite").options(
        partitionOverwriteMode="static"
    ).text(raw_dir)


def read_raw_json(
    spark: SparkSession,
    raw_dir: str,
    record_schema: StructType,
    dataset: str | None = None,
) -> DataFrame:
    """Read the origin and ``record_schema`` fields of raw records, for one dataset or for all."""
    schema = (
        StructType.fromDDL(ORIGIN_SCHEMA)
        .add("record", record_schema)
        .add("feed", "string")
    )
    lines = spark.read.json(raw_dir, schema, mode="FAILFAST")
    if dataset is not None:
        lines = lines.filter(col("feed") == _to_safe_folder_name(lit(dataset)))
    return _parse_nested_fields(lines.select("*", "record.*").drop("record", "feed"))


def _to_safe_folder_name(dataset: Column) -> Column:
    """Convert any dataset name to a short, filesystem-safe slug with a hash suffix."""
    slug = left(regexp_replace(dataset, "[^A-Za-z0-9_]+", "_"), lit(40))
    return concat(slug, lit("-"), left(sha2(dataset, 256), lit(16)))


def _parse_nested_fields(records: DataFrame) -> DataFrame:
    """Parse ``documents`` separately, so that a type mismatch nulls only that field."""
    if DOCUMENTS_COLUMN not in records.columns:
        return records
    return records.withColumn(
        DOCUMENTS_COLUMN, from_json(DOCUMENTS_COLUMN, DOCUMENT_TYPE)
    )
