"""Date and year parsing. Feed dates are free text, so invalid input yields null, not an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import length, month, substring, trunc, when, year

from countywatch.functions.text import as_column


def leading_year(text: Column | str) -> Column:
    """Parse four leading ASCII digits as a year, without trimming or validating the date."""
    prefix = substring(text, 1, 4)
    return when(prefix.rlike("^[0-9]{4}"), prefix.try_cast("int"))


def exact_year(text: Column | str) -> Column:
    """Parse the text as a year if it is exactly four ASCII digits."""
    return when(length(text) == 4, leading_year(text))


def leading_date(text: Column | str) -> Column:
    """Parse the first ten characters as a date if they form a valid ``yyyy-MM-dd`` date."""
    prefix = substring(text, 1, 10)
    return when(
        prefix.rlike("^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"), prefix.try_cast("date")
    )


def day_of(timestamp: Column | str) -> Column:
    """Cast a timestamp to a date."""
    return as_column(timestamp).cast("date")


def month_start(date: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date, "month")


def month_number(date: Column | str) -> Column:
    """Return the number of months since year 0, so that consecutive months differ by one."""
    return year(date) * 12 + month(date) - 1
