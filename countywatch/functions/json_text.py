"""Column expressions for JSON documents that contain an array of records."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    concat,
    forall,
    from_json,
    get,
    isnotnull,
    lit,
    map_entries,
    map_keys,
    regexp_replace,
    reverse,
    struct,
    substr,
    substring,
    transform,
    translate,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from countywatch.functions.text import as_column

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
STRING_LITERAL_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'

# Matches from the end of the previous match through the next number that is not a plain integer.
NEXT_DECIMAL_PATTERN = r"""(?x) \G
    ( (?: [^"0-9-]++ | "(?:[^"\\]++|\\.)*+" | (?:-?[1-9][0-9]*+|0)(?![0-9.eE]) )*+ )
    ( -?(?:0|[1-9][0-9]*+) (?:\.[0-9]++)? (?:[eE][+-]?[0-9]++)? ) (?=\s*+[,}\]])"""
DECIMAL_PRECHECK_PATTERN = r"[.eE+-][0-9]++\s*+[,}\]]"


def parse_json_array(document: Column | str, record: StructType) -> Column:
    """The document's records, or null unless it is a well-formed JSON array of objects.

    On its own ``from_json`` takes a lone object for an array and ignores whatever follows the
    first value. Parsing ``[<document>,null]`` instead exposes both. Numbers are read as the text
    they were written with.
    """

    def records_if_valid(wrapper: Column) -> Column:
        records = get(wrapper, 0)
        is_well_formed = (array_size(wrapper) == 2) & get(wrapper, 1).isNull()
        return when(is_well_formed & forall(records, isnotnull), records)

    text = as_column(document)
    if record.fields:
        text = when(
            text.rlike(DECIMAL_PRECHECK_PATTERN), _quote_decimals(text)
        ).otherwise(text)
    wrapped = concat(lit("["), text, lit(",null]"))
    parsed = from_json(wrapped, ArrayType(ArrayType(record)), STRICT_JSON_OPTIONS)
    return _apply_once(parsed, records_if_valid)


def object_count(document: Column | str) -> Column:
    """Return the record count, or null if the document is not a valid JSON array of objects."""
    return array_size(parse_json_array(document, StructType()))


def split_json_records(document: Column | str) -> Column:
    """Split a valid document into single-line JSON records, preserving keys and number formats."""

    def parse_records(text: Column) -> Column:
        # Line breaks inside JSON strings are escaped, so literal ones are safe to replace.
        return from_json(
            translate(text, "\r\n", "  "), "array<string>", STRICT_JSON_OPTIONS
        )

    def restore_literals(record: Column) -> Column:
        return regexp_replace(record, r'(")s((?:[^"\\]++|\\.)*+")|"([^"]*+)"', "$1$2$3")

    # Quote decimals so they survive parsing, and prefix real strings with "s" to distinguish them.
    text = as_column(document)
    encoded = _quote_decimals(regexp_replace(text, STRING_LITERAL_PATTERN, '"s$1"'))
    lossless = when(
        text.rlike(DECIMAL_PRECHECK_PATTERN),
        transform(parse_records(encoded), restore_literals),
    )
    return lossless.otherwise(parse_records(text))


def key_types(record: Column | str) -> Column:
    """Return the keys of a valid JSON object as an array of ``(key_name, json_type)``.

    Duplicate keys are listed once, with the type of their last value.
    """

    def infer_json_type(value: Column) -> Column:
        first_char = substring(value, 1, 1)
        return (
            when(value.isNull(), "null")
            .when(first_char == "s", "string")
            .when(first_char == "{", "object")
            .when(first_char == "[", "array")
            .when(first_char.isin("t", "f"), "boolean")
            .otherwise("number")
        )

    def describe_fields(fields: Column) -> Column:
        reversed_keys = reverse(map_keys(fields))
        last_entries = F.filter(
            reverse(map_entries(fields)),
            lambda entry, index: array_position(reversed_keys, entry["key"])
            == index + 1,
        )
        return transform(
            last_entries,
            lambda entry: struct(
                substr(entry["key"], lit(2)).alias("key_name"),
                infer_json_type(entry["value"]).alias("json_type"),
            ),
        )

    # 7 and "7" are identical when parsed as strings, so prefix every string literal with "s".
    prefixed = regexp_replace(record, STRING_LITERAL_PATTERN, '"s$1"')
    return _apply_once(
        from_json(prefixed, "map<string,string>", STRICT_JSON_OPTIONS), describe_fields
    )


def _quote_decimals(document: Column) -> Column:
    """Quote decimals so the parser does not normalize ``7.10`` to ``7.1``."""
    return regexp_replace(document, NEXT_DECIMAL_PATTERN, '$1"$2"')


def _apply_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` reuses it."""
    return get(transform(array(value), func), 0)
