"""Parse free-text addresses and ``city,state,zip`` locations into their components."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    initcap,
    lit,
    lower,
    ltrim,
    map_from_arrays,
    regexp_replace,
    replace,
    split,
    substring_index,
    trim,
    try_element_at,
    upper,
    when,
)

from countywatch.functions.text import empty_to_null, extract, collapse_whitespace
from countywatch.operators.reshape import with_costly_columns
from countywatch.sources.feeds import LOCATION

# Postal abbreviations mapped to their full forms.
STREET_TYPES = {
    "Ave": "Avenue",
    "Blvd": "Boulevard",
    "Cir": "Circle",
    "Ct": "Court",
    "Dr": "Drive",
    "Hwy": "Highway",
    "Ln": "Lane",
    "Pike": "Pike",
    "Pkwy": "Parkway",
    "Pl": "Place",
    "Rd": "Road",
    "Sq": "Square",
    "St": "Street",
    "Ter": "Terrace",
    "Tpke": "Turnpike",
    "Way": "Way",
}
UNIT_TYPES = {
    "#": "Unit",
    "Apt": "Apartment",
    "Apts": "Apartments",
    "Bldg": "Building",
    "Bldgs": "Buildings",
    "Fl": "Floor",
    "P O Box": "PO Box",
    "P.O. Box": "PO Box",
    "PO Box": "PO Box",
    "Post Office Box": "PO Box",
    "Rm": "Room",
    "Ste": "Suite",
    "Stes": "Suites",
    "Units": "Units",
}
DIRECTIONS = {
    "N": "North",
    "NE": "Northeast",
    "E": "East",
    "SE": "Southeast",
    "S": "South",
    "SW": "Southwest",
    "W": "West",
    "NW": "Northwest",
}


def _regex_alternation(abbreviations: Mapping[str, str]) -> str:
    return "|".join(map(re.escape, [*abbreviations.values(), *abbreviations]))


STREET_TYPE_PATTERN = rf"(?:{_regex_alternation(STREET_TYPES)}) (?=\.?(?:[\s,]|$))"

# Each pattern fully matches any single-line string, and its named groups become columns.
ADDRESS_PATTERN = rf"""(?i)
    (?: (?<number> [0-9]+ (?:-[0-9]+)? [a-z]? ) (?:[\s,]+|$) )?
    (?<before> .*? )
    (?: (?:(?<![^\s,])|[\s,]++) (?<unitType> {_regex_alternation(UNIT_TYPES)} ) (?:\.?\s\#?|(?<=\#))
        (?<unitName> [a-z]?-?[0-9][\w-]* | [a-z]\b )
        (?<after> .* ) )?
"""
STREET_PATTERN = rf"""(?i)
    (?: (?: (?<prefix> {_regex_alternation(DIRECTIONS)} ) \.?\s (?!{STREET_TYPE_PATTERN}) )?  # not in "West Street"
        (?<name> [^,]+? ) \s
        (?<type> {STREET_TYPE_PATTERN} ) \.?+ (?!\s{STREET_TYPE_PATTERN})  # the last of "Mill Place Road"
        (?: \s (?<suffix> {_regex_alternation(DIRECTIONS)} ) \.? (?=,|$) )?
      | (?<untypedName> [^,]* ) )
    [\s,]* (?<remark> .* )
"""
STATE_ZIP_PATTERN = r"""
    (?<front> .*? )
    (?: (?: ^ | [\s,]*,\s? | \s(?=[A-Z]{2}\b) )  # without a comma, only capitals are a state
        (?<state> [A-Za-z]{2} ) \.? )?
    (?: (?:^|[\s,]++) (?<zip> [0-9]{5} ) (?: [\s-]? (?<zip4> [0-9]{4} ) | \.0+ )?
      | (?<=\b[A-Za-z]{2}) [\s,]++ [0-9][^,]* )?  # a damaged ZIP after the state
    [\s,]*
"""
COUNTRY_PATTERN = (
    r"(?i)(?<=[^\s,])[\s,]++(?:U\.?S\.?(?:A\.?)?|United States(?: of America)?)[\s,]*$"
)


def parse_address(df: DataFrame) -> DataFrame:
    """Add ``number``, ``street``, ``unit`` and ``remark`` from the free-text ``address``.

    Case, whitespace and abbreviations are normalized. Text after the street that is not a unit is
    kept in ``remark``, so nothing is lost.
    """
    address_line = collapse_whitespace(replace(col("address"), lit("\n"), lit(", ")))
    parsed_df = _with_regex_groups(df, address_line, ADDRESS_PATTERN)
    remainder = ltrim(concat_ws("", "before", "after"), lit(" ,"))
    parsed_df = _with_regex_groups(parsed_df, remainder, STREET_PATTERN)
    street = concat_ws(
        " ",
        _expand_abbreviation("prefix", DIRECTIONS),
        _to_title_case(coalesce("name", "untypedName")),
        _expand_abbreviation("type", STREET_TYPES),
        _expand_abbreviation("suffix", DIRECTIONS),
    )
    unit = concat(
        _expand_abbreviation("unitType", UNIT_TYPES), lit(" "), upper("unitName")
    )
    return parsed_df.select(
        *df.columns,
        upper("number").alias("number"),
        when(coalesce("name", "untypedName").isNotNull(), street).alias("street"),
        unit.alias("unit"),
        "remark",
    )


def parse_location(df: DataFrame) -> DataFrame:
    """Add ``city``, ``state``, ``zip`` and ``zip4`` from ``city_state_zip``.

    The location is parsed from the right, because extra commas shift the field positions. Fields
    before the city belong to the address and are returned as ``spill``. For a description such as
    ``land near Larkfield``, the city is the text after ``near``. The country is dropped.
    """
    parsed_df = _with_regex_groups(
        df,
        regexp_replace(collapse_whitespace(LOCATION), COUNTRY_PATTERN, ""),
        STATE_ZIP_PATTERN,
    )
    leading_text = col("front")
    city = substring_index(trim(substring_index(leading_text, ",", -1)), " near ", -1)
    address_overflow = regexp_replace(
        extract(leading_text, "^(.*[^ ,])[ ,]*,[^,]*$"), " ?, ?", ", "
    )
    return parsed_df.withColumns(
        {
            "spill": when(leading_text.contains(","), address_overflow),
            "city": _to_title_case(city),
            "state": upper("state"),
        }
    ).drop("front")


def _with_regex_groups(df: DataFrame, line: Column, pattern: str) -> DataFrame:
    """Match ``line`` once and add a column per named group. Empty groups become null."""
    group_names = re.findall(r"\(\?<(\w+)>", pattern)
    replacement = "\n".join("${" + name + "}" for name in group_names)
    groups = split(regexp_replace(line, f"(?x)^{pattern}$", replacement), "\n")
    group_columns = {
        name: empty_to_null(get("groups", index))
        for index, name in enumerate(group_names)
    }
    return (
        with_costly_columns(df, {"groups": groups})
        .withColumns(group_columns)
        .drop("groups")
    )


def _to_title_case(name: Column) -> Column:
    """Capitalize each word, as well as the letter after ``Mc``, ``O'`` or a hyphen.

    The result does not depend on the input case, so variants of a name can be compared.
    """
    delimited = regexp_replace(name, r"(?i)(\bmc|\bo'|-)(?=\p{L})", "$1\n ")
    return replace(initcap(delimited), lit("\n "))


def _expand_abbreviation(column_name: str, abbreviations: Mapping[str, str]) -> Column:
    """Expand an abbreviation, ignoring case. Other values are only capitalized."""
    lookup = map_from_arrays(
        lit([abbr.lower() for abbr in abbreviations]), lit(list(abbreviations.values()))
    )
    return coalesce(try_element_at(lookup, lower(column_name)), initcap(column_name))
