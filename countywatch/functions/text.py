"""Column expressions for strings."""

from __future__ import annotations

import re
import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    concat,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    translate,
    trim,
    when,
)

# The code points with the Unicode White_Space property.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# The Latin-1 Supplement letters and the two Latin Extended blocks.
ACCENTED_LATIN = range(0xC0, 0x250)

# Placeholder for nulls in a composite key.
MISSING_TEXT = "nan"


def as_column(column: Column | str) -> Column:
    """Convert a column name to a ``Column``, returning an existing ``Column`` unchanged."""
    return col(column) if isinstance(column, str) else column


def quoted(name: str) -> str:
    """Quote a column name with backticks so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace; ``trim`` only removes plain spaces."""
    return btrim(text, lit(WHITESPACE))


def has_text(text: Column | str) -> Column:
    """Return whether the string contains a non-whitespace character."""
    return as_column(text).rlike(r"(?U)\S")


def normalize_text(text: Column | str) -> Column:
    """Lowercase and strip a string, for comparisons that ignore case and padding."""
    return strip(lower(text))


def collapse_whitespace(text: Column | str) -> Column:
    """Collapse consecutive whitespace into a single space and trim the result."""
    return trim(regexp_replace(text, r"(?U)\s+", " "))


def empty_to_null(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return nullif(as_column(text), lit(""))


def remove_substrings(text: Column | str, *substrings: str) -> Column:
    """Remove all occurrences of each substring, in the order given."""
    text = as_column(text)
    for substring in substrings:
        text = replace(text, lit(substring))
    return text


def split_parts(text: Column | str, delimiter: str = ",") -> Column:
    """Split on a literal delimiter, preserving whitespace and empty parts."""
    return split(text, re.escape(delimiter), -1)


def concat_as_text(left: Column | str, right: Column | str, separator: str) -> Column:
    """Concatenate two values as strings. Nulls become ``nan``, so the result is never null."""
    left_text, right_text = (
        coalesce(as_column(value).cast("string"), lit(MISSING_TEXT))
        for value in (left, right)
    )
    return concat(left_text, lit(separator), right_text)


def extract(text: Column | str, pattern: str, group: int = 1) -> Column:
    """Extract a capture group from the first match, or null if it is unmatched or empty."""
    return empty_to_null(regexp_extract(text, pattern, group))


def grouped_integer(text: Column | str) -> Column:
    """Parse an integer such as ``61,250``, or null unless it is 1 to 9 digits plus any commas."""
    return extract(strip(remove_substrings(text, ",")), r"\A([0-9]{1,9})\z").cast("int")


def remove_accents(text: Column | str) -> Column:
    """Remove accents from Latin letters, handling precomposed characters and combining marks."""
    decomposed = (
        unicodedata.normalize("NFD", chr(code_point)) for code_point in ACCENTED_LATIN
    )
    letters = [letter for letter in decomposed if len(letter) > 1]
    accented = "".join(unicodedata.normalize("NFC", letter) for letter in letters)
    unaccented = "".join(letter[0] for letter in letters)
    without_marks = regexp_replace(text, r"\p{InCombiningDiacriticalMarks}", "")
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, as_column(text)).otherwise(
        translate(without_marks, accented, unaccented)
    )


def to_sql_literal(text: str) -> str:
    """Escape and quote the text as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
