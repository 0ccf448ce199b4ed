"""Clean raw feed records and conform them to the schema the loader expects."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from countywatch.functions.facilities import (
    KEY_SEPARATOR,
    format_document_link,
    zip_number,
)
from countywatch.functions.text import quoted
from countywatch.operators.reshape import (
    combine_columns,
    conform_to_schema,
    empty_text_to_null,
    name_split_columns,
    require_columns,
    split_all_parts,
    split_column,
)
from countywatch.runtime import new_scratch_path, write_table
from countywatch.sources.csv_files import read_csv, write_csv
from countywatch.sources.feeds import (
    AIR_FEED,
    DOCUMENTS_COLUMN,
    LOCATION,
    WATER_FEED,
    Feed,
)
from countywatch.sources.tables import read_air, read_for_cleaning

CLEANED_SUFFIX = "_cleaned.csv"
LOCATION_PARTS = LOCATION.split("_")


def cleaned_schema(feed: Feed) -> StructType:
    """Return the schema of a feed's cleaned records, in output column order."""
    replaced_columns = (feed.facility_id, feed.facility_name, LOCATION)
    retained_columns = [name for name in feed.fields if name not in replaced_columns]
    return StructType(
        [
            StructField(name, IntegerType() if name == "zip" else StringType())
            for name in (*retained_columns, *LOCATION_PARTS, "ai_combined")
        ]
    )


def clean_records(
    records: DataFrame,
    feed: Feed,
    keep: Sequence[str] = ("record_id",),
    keep_all: bool = False,
) -> DataFrame:
    """Split the location, parse the ZIP code, and concatenate id and name into ``ai_combined``.

    Produces one row per record without a shuffle, so it also works on streaming DataFrames. The
    lineage columns in ``keep`` are passed through. The id, name, location and county columns are
    required; other missing fields are filled with null.

    With ``keep_all``, columns outside the schema and extra location parts are appended. Counting
    the parts requires a scan, so this option is not supported for streaming DataFrames.
    """
    require_columns(records, [feed.facility_id, feed.facility_name, LOCATION, "county"])
    split_fn = (
        split_all_parts
        if keep_all
        else partial(split_column, width=len(LOCATION_PARTS))
    )
    cleaned_df = (
        records.transform(split_fn, LOCATION, ",")
        .transform(name_split_columns, LOCATION)
        .transform(
            combine_columns,
            feed.facility_id,
            feed.facility_name,
            "ai_combined",
            KEY_SEPARATOR,
        )
        .withColumn("zip", zip_number("zip"))
    )
    if DOCUMENTS_COLUMN in cleaned_df.columns:
        cleaned_df = cleaned_df.withColumn(
            DOCUMENTS_COLUMN, format_document_link(f"{DOCUMENTS_COLUMN}.url")
        )
    schema = cleaned_schema(feed)
    if keep_all:
        expected_columns = {*keep, *schema.names}
        schema = StructType(
            [
                *schema,
                *(
                    field
                    for field in cleaned_df.schema
                    if field.name not in expected_columns
                ),
            ]
        )
    return empty_text_to_null(
        conform_to_schema(cleaned_df, schema, keep=keep),
        but=("ai_combined", DOCUMENTS_COLUMN),
    )


def cleaned_path(clean_dir: str, feed: Feed) -> str:
    """Return the CSV output directory for a feed's cleaned records."""
    return f"{clean_dir}/{feed.dataset}{CLEANED_SUFFIX}"


def read_cleaned(
    spark: SparkSession, clean_dir: str, feed: Feed, lineage_schema: StructType
) -> DataFrame:
    """Read a feed's cleaned CSV output, whose leading columns are given by ``lineage_schema``."""
    schema = StructType([*lineage_schema, *cleaned_schema(feed)])
    return read_csv(spark, cleaned_path(clean_dir, feed), schema)


def clean_to_csv(
    records: DataFrame, feed: Feed, clean_dir: str, keep: Sequence[str] = ("record_id",)
) -> DataFrame:
    """Clean the records, overwrite the feed's CSV output and read it back."""
    write_csv(clean_records(records, feed, keep), cleaned_path(clean_dir, feed))
    lineage_schema = StructType([records.schema[name] for name in keep])
    return read_cleaned(records.sparkSession, clean_dir, feed, lineage_schema)


def digest(cleaned_df: DataFrame, feed: Feed, keep: Sequence[str]) -> DataFrame:
    """Select the cleaned columns common to both feeds."""
    date_text = col(feed.counted_date).alias("date_text")
    return cleaned_df.select(*keep, "ai_combined", "county", date_text, *LOCATION_PARTS)


def write_split_table(
    df: DataFrame, column: str, delimiter: str, path: str
) -> DataFrame:
    """Split ``column`` into one column per part, write the table and read it back.

    The value with the most parts determines the column count. The leading columns are named after
    the words in the source column's name and are always present.
    """
    wide_df = name_split_columns(split_all_parts(df, column, delimiter), column)
    return write_table(wide_df, path)


def clean_air_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the air feed, write it to CSV and read it back."""
    records = read_for_cleaning(spark, data_dir, AIR_FEED)
    return clean_to_csv(records, AIR_FEED, new_scratch_path(spark, "clean"))


def clean_water_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the water feed, write it to CSV and read it back."""
    records = read_for_cleaning(spark, data_dir, WATER_FEED)
    return clean_to_csv(records, WATER_FEED, new_scratch_path(spark, "clean"))


def split_location_parts(
    spark: SparkSession, data_dir: str, column: str = LOCATION, delimiter: str = ","
) -> DataFrame:
    """Split each air record's location into all of its parts, including those cleaning drops."""
    air_df = read_air(spark, data_dir)
    wide_df = write_split_table(
        air_df, column, delimiter, new_scratch_path(spark, "split")
    )
    named_columns = column.split("_")
    extra_columns = [
        quoted(name) for name in wide_df.columns if name.startswith(f"{column}_")
    ]
    return wide_df.select(
        "record_id",
        *named_columns,
        array(*extra_columns).cast("array<string>").alias("extra_parts"),
        lit(len(named_columns) + len(extra_columns)).alias("width"),
    )
