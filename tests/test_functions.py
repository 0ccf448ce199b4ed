"""Edge-case tests for column expressions."""

import csv
import datetime
import io
import random

import pytest
from pyspark.sql.functions import col, transform

from countywatch.functions.counties import (
    county_key,
    header_county,
    loose_key,
    state_of,
)
from countywatch.functions.csv_text import csv_fields, split_csv_records
from countywatch.functions.dates import exact_year, leading_date, leading_year
from countywatch.functions.facilities import document_url, five_digit_zip, zip_number
from countywatch.functions.json_text import key_types, object_count
from countywatch.functions.paths import dataset_name, extension
from countywatch.functions.search import matches_search
from countywatch.functions.text import grouped_integer, remove_accents, strip
from tests.support import create_df

# The malformed dates, numbers and documents below are synthetic test data.
EXPECTED_BY_FUNCTION = {
    strip: {"\t a b\xa0\u3000\n": "a b", "\u200ba": "\u200ba", "": "", None: None},
    remove_accents: {
        "Côte-Vérane": "Cote-Verane",
        "Ve\u0301rane": "Verane",
        "工場": "工場",
    },
    grouped_integer: {
        "61,250": 61250,
        "\xa01,2,3 ": 123,
        "999999999": 999_999_999,
        "1234567890": None,
        "55,387.50": None,
        "-5": None,
        "١٢": None,
        "withheld": None,
        "": None,
    },
    zip_number: {
        "21075": 21075,
        " 21075 -1234": 21075,
        "02134": 2134,
        "31234.0": 31234,
        "31234.": 0,
        "31234\xa0": 31234,
        "+1234": 0,
        "1e400": 0,
        "12d": 0,
        "-21075": 0,
        "1234567890": 0,
        None: 0,
    },
    five_digit_zip: {
        "a,MD,\xa002134-1": "02134",
        "a\nb,MD,123456": "12345",
        "Unit 4,a,MD,20723": None,
        "a,MD,1234": None,
        "a,12345": None,
    },
    leading_year: {
        "2016-02-30": 2016,
        "20161": 2016,
        "03/01/2016": None,
        " 2016": None,
        "201": None,
    },
    exact_year: {"2016": 2016, "20161": None, "2016\n": None, "+201": None},
    leading_date: {
        "2016-02-29T00:00:00.000": datetime.date(2016, 2, 29),
        "2016-02-291": datetime.date(2016, 2, 29),
        "2015-02-29": None,
        "2016-2-3": None,
        " 2016-02-03": None,
        "0000-01-01": None,
        "2016": None,
    },
    loose_key: {
        " Felicity COUNTY\t": "feli",
        "Benton City": "benton",
        "cicountyty": "",
    },
    county_key: {
        "Benton City": "benton city",
        "Benton County": "benton",
        " County": None,
    },
    header_county: {
        "St. Anne's County": "St. Anne's",
        "Benton COUNTY": "Benton COUNTY",
    },
    state_of: {"Far Outside of State": "N/A", "outside of state": "MD"},
    document_url: {
        "{'url': 'a'}\n'}": "a'}\n",
        "{'url': ''}": None,
        "{'url': 'a'}\n": None,
    },
    dataset_name: {"a.b/air.json.bak": "air.json", "a.b/notes": "notes", ".hidden": ""},
    extension: {"a.b/air.json.bak": "bak", "a.b/notes": "", "x.": ""},
    object_count: {
        "[]": 0,
        ' [{"a": 1, "a": [2]}, {}]\n': 2,
        "": None,
        "null": None,
        '{"error": true}': None,
        '[{"a": 1}': None,
        '[{"a": 1}] and more': None,
        '[{"a": 1}]]': None,
        '[{"a": 1}],[]': None,
        '[{"a": 1}, null]': None,
        '[{"a": 1}, "{}"]': None,
        "[{'a': 1}]": None,
        '[{"a": NaN}]': None,
        '[[{"a": 1}]]': None,
    },
}


def apply_column_function(spark, function, values):
    df = create_df(spark, [(value,) for value in values], "value string")
    return [row[0] for row in df.select(function("value")).collect()]


@pytest.mark.parametrize(
    "function", EXPECTED_BY_FUNCTION, ids=lambda function: function.__name__
)
def test_edge_cases(spark, function):
    expected = EXPECTED_BY_FUNCTION[function]
    assert (
        dict(zip(expected, apply_column_function(spark, function, expected)))
        == expected
    )


def test_matches_search_supports_wildcards_and_escapes(spark):
    cases = [
        ("Harlow", "ARL", True),
        ("Harlow", "h%%w", True),
        ("Harlow", "h_r", True),
        ("Harlow", r"h\_r", False),
        ("Harlow", r"Ha\rlow", True),
        ("Harlow", ".", False),
        ("Harlow", "low\\", False),
        ("low%", "low\\", True),
        ("50% off", r"\%%f", True),
        ("a\\b", "a\\\\b", True),
        ("Côte", "CÔTE", True),
        ("Côte", "cote", False),
    ]
    df = create_df(spark, cases, "name string, text string, expected boolean")
    assert df.filter(matches_search("name", "text") != col("expected")).collect() == []


def test_key_types_treats_quoted_numbers_as_strings_and_keeps_last_duplicate_key(spark):
    body = '{"a": 7, "b": "7", "a": null, "c\\"": {"x": "y"}, "d": [1], "e": false, "f": -1.5}'
    (field_types,) = apply_column_function(spark, key_types, [body])
    assert sorted(map(tuple, field_types)) == [
        ("a", "null"),
        ("b", "string"),
        ('c"', "object"),
        ("d", "array"),
        ("e", "boolean"),
        ("f", "number"),
    ]


def test_csv_expressions_match_stdlib_csv_reader(spark):
    rng = random.Random(1)
    tokens = ["a", "é", " ", ",", ",", '"', '"', "\n", "\r\n", "\\"]
    documents = ["".join(rng.choices(tokens, k=rng.randrange(25))) for _ in range(1000)]
    documents.append('"' + 'x""' * 50_000 + '",' + "y," * 50_000)
    parsed = apply_column_function(
        spark, lambda text: transform(split_csv_records(text), csv_fields), documents
    )
    for document, records in zip(documents, parsed):
        expected = [
            record for record in csv.reader(io.StringIO(document, newline="")) if record
        ]
        assert records == expected, document
