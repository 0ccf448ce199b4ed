"""Column expressions for a facility's key, location and document link."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    get,
    lit,
    octet_length,
    substring_index,
    when,
)

from countywatch.functions.text import (
    as_column,
    extract,
    concat_as_text,
    split_parts,
    strip,
)

# Storage formats: "<id> - <name>" for a facility and "{'url': '<url>'}" for a document.
KEY_SEPARATOR = " - "
DOCUMENT_PREFIX = "{'url': '"
DOCUMENT_SUFFIX = "'}"


def facility_key(facility_id: Column | str, name: Column | str) -> Column:
    """Build the composite warehouse key ``ai_combined``."""
    return concat_as_text(facility_id, name, KEY_SEPARATOR)


def extract_city(location: Column | str) -> Column:
    """Return the first field of ``city,state,zip``, untrimmed."""
    return substring_index(location, ",", 1)


def extract_zip(location: Column | str) -> Column:
    """Return the third field of ``city,state,zip``, untrimmed, or null if it is missing."""
    return get(split_parts(location), 2)


def zip_number(text: Column | str) -> Column:
    """Parse a ZIP code into its warehouse format: an integer without the +4, or 0 if invalid."""
    base_zip = strip(substring_index(text, "-", 1))
    parsed_zip = extract(base_zip, r"\A([0-9]{1,9})(?:\.[0-9]+)?\z").cast("int")
    # Fast path: most values are exactly five digits, and a cast is much cheaper than the regex.
    cast_zip = as_column(text).try_cast("int")
    is_five_digits = (octet_length(text) == 5) & (cast_zip >= 10_000)
    return when(is_five_digits, cast_zip).otherwise(coalesce(parsed_zip, lit(0)))


def five_digit_zip(location: Column | str) -> Column:
    """Return the first five digits of a location's ZIP field, keeping leading zeros, or null."""
    return extract(location, r"(?U)\A[^,]*+,[^,]*+,\s*+([0-9]{5})")


def format_document_link(url: Column | str) -> Column:
    """Serialize a URL to the document storage format. A null URL stays null."""
    return concat(lit(DOCUMENT_PREFIX), as_column(url), lit(DOCUMENT_SUFFIX))


def document_url(text: Column | str) -> Column:
    """Extract the URL from the document storage format. Return null if it is empty or unmatched."""
    prefix = re.escape(DOCUMENT_PREFIX)
    suffix = re.escape(DOCUMENT_SUFFIX)
    return extract(text, rf"(?s)\A{prefix}(.*){suffix}\z")
