"""Column expressions for normalizing and matching county names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lower, when

from countywatch.functions.text import (
    as_column,
    remove_substrings,
    empty_to_null,
    strip,
)

# State codes in the county dimension, and the substring that marks an out-of-state location.
HOME_STATE = "MD"
NO_STATE = "N/A"
OUTSIDE_MARKER = "Outside of State"


def strict_key(name: Column | str) -> Column:
    """Return a join key that ignores case, padding and ``county``, but keeps cities distinct."""
    return strip(remove_substrings(lower(name), "county"))


def loose_key(name: Column | str) -> Column:
    """Return a join key that also ignores ``city``, so a city matches the same-named county."""
    return strip(remove_substrings(lower(name), "county", "city"))


def county_key(name: Column | str) -> Column:
    """Return the county grouping key for analytics: the strict key, or null if it is empty."""
    return empty_to_null(strict_key(name))


def header_county(header: Column | str) -> Column:
    """Extract the county name from a wage header: ``Port Osk County`` becomes ``Port Osk``."""
    return strip(remove_substrings(header, "County"))


def state_of(name: Column | str, outside_marker: str = OUTSIDE_MARKER) -> Column:
    """Return the state code for a county name."""
    return when(as_column(name).contains(outside_marker), NO_STATE).otherwise(
        HOME_STATE
    )
