"""Column expressions that convert search text to LIKE patterns.

In search text, ``%`` matches any sequence of characters, ``_`` matches a single character, and a
backslash escapes the next character.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, ilike, lit, lower, regexp_replace, split

from countywatch.functions.text import as_column


def build_like_pattern(search_text: Column | str) -> Column:
    """Build a valid Spark LIKE pattern of the form ``%text%``.

    Backslashes before ordinary characters are dropped because Spark rejects them. Consecutive
    ``%`` wildcards are collapsed into one to avoid excessive backtracking.
    """
    pattern = concat(lit("%"), as_column(search_text), lit("%"))
    return regexp_replace(pattern, r"(?s)(\\[%_\\])|\\(.)|(%)%+", "$1$2$3")


def matches_search(value: Column | str, search_text: Column | str) -> Column:
    """Return whether the value contains the search text, ignoring case."""
    return ilike(as_column(value), build_like_pattern(search_text))


def extract_literal_segments(search_text: Column | str) -> Column:
    """Return the lowercase literal segments between wildcards, which every match must contain."""
    return split(lower(build_like_pattern(search_text)), r"[%_\\]")
