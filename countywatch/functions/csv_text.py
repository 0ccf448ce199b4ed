"""Expressions for parsing a column that holds a whole CSV file.

Spark's CSV reader applies one schema to all files in a scan. These expressions let a single scan
read any number of files, each with its own header.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    ltrim,
    regexp_extract,
    regexp_extract_all,
    replace,
    transform,
    when,
)

from countywatch.functions.text import as_column

BYTE_ORDER_MARK = "\ufeff"
QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
FIELD_PATTERN = rf'(?:"{QUOTED_CONTENT_PATTERN}"?)?+[^,\r\n]*+'
QUOTED_FIELD_PATTERN = rf'(?s)"({QUOTED_CONTENT_PATTERN})"?(.*)'


def split_csv_records(content: Column | str) -> Column:
    """Split CSV content into an array of raw records, header first. Empty lines are skipped."""
    text = ltrim(as_column(content), lit(BYTE_ORDER_MARK))
    return regexp_extract_all(
        text, lit(rf"(?=[^\r\n]){FIELD_PATTERN}(?:,{FIELD_PATTERN})*+"), 0
    )


def csv_fields(record: Column | str) -> Column:
    """Split a CSV record into an array of unquoted field values."""

    def unquote(field: Column) -> Column:
        quoted_text, trailing_text = (
            regexp_extract(field, QUOTED_FIELD_PATTERN, group) for group in (1, 2)
        )
        unquoted = concat(replace(quoted_text, lit('""'), lit('"')), trailing_text)
        return when(field.startswith('"'), unquoted).otherwise(field)

    fields = regexp_extract_all(
        concat(lit(","), as_column(record)), lit(f",({FIELD_PATTERN})"), 1
    )
    return transform(fields, unquote)
