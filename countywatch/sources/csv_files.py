"""CSV readers and writers that preserve every character on a round trip."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id
from pyspark.sql.types import StructType

# Quotes are doubled rather than backslash-escaped. Without the last two options the reader would
# rewrite carriage returns and drop NUL characters inside quoted values.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "charToEscapeQuoteEscaping": '"',
}

# Multiline CSV files are not splittable, so cap each file at a size that one task can read.
RECORDS_PER_FILE = 1_000_000

FILE_ORDER_COLUMNS = ("file_path", "line_order")


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with CSV files, each with a header.

    Nulls and empty strings are indistinguishable in the output.
    """
    df.write.option("maxRecordsPerFile", RECORDS_PER_FILE).csv(
        path,
        mode="overwrite",
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        **CSV_OPTIONS,
    )


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read ``write_csv`` output, failing if a header or value does not match the schema."""
    return spark.read.csv(
        path,
        schema,
        multiLine=True,
        enforceSchema=False,
        mode="FAILFAST",
        **CSV_OPTIONS,
    )


def read_in_file_order(spark: SparkSession, path: str) -> DataFrame:
    """Read externally produced CSV files as strings and add the ``FILE_ORDER_COLUMNS``.

    All files must have the same header. ``line_order`` increases monotonically within a file
    because each file is read by a single task.
    """
    df = spark.read.csv(
        path, header=True, escape='"', multiLine=True, enforceSchema=False
    )
    order_exprs = (col("_metadata.file_path"), monotonically_increasing_id())
    return df.withColumns(dict(zip(FILE_ORDER_COLUMNS, order_exprs)))
