"""Column expressions for file paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import regexp_extract, regexp_replace, substring_index

EXTENSION_PATTERN = r"\.([^.]*)\z"


def file_name(path: Column | str) -> Column:
    """Return the part of the path after the last slash."""
    return substring_index(path, "/", -1)


def dataset_name(path: Column | str) -> Column:
    """Return the file name without its last extension."""
    return regexp_replace(file_name(path), EXTENSION_PATTERN, "")


def extension(path: Column | str) -> Column:
    """Return the last file extension without the dot, or an empty string if there is none."""
    return regexp_extract(file_name(path), EXTENSION_PATTERN, 1)
