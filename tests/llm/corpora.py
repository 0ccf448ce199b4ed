"""Small synthetic corpora for the tests."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, lit

from tests.support import create_df

Rows = list[tuple[int | None, str | None]]

SYLLABLES = "ba de fi go lu ma ne pi ro su té vö wa".split()

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "row_id",
    "row_hash",
    "order",
    "kept",
    "words",
    "lines",
    "serial",
    "salt",
    "digest",
    "spans",
    "ids",
    "start",
    "length",
    "bytes",
    "copies",
    "labels",
    "tree",
    "path",
    "a.b",
)


def generate_text(seed: int, num_words: int = 120) -> str:
    """Generate random text with ten words per sentence and thirty words per line."""
    rng = random.Random(seed)
    parts = []
    for position in range(1, num_words + 1):
        separator = ".\n" if position % 30 == 0 else ". " if position % 10 == 0 else " "
        parts.append("".join(rng.choices(SYLLABLES, k=rng.randint(2, 3))) + separator)
    return "".join(parts).rstrip(" .\n") + "."


def replace_random_words(text: str, num_replacements: int, seed: int) -> str:
    """Return the text with ``num_replacements`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), num_replacements):
        words[i] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def make_edge_case_rows() -> Rows:
    """Return rows with nulls, empty and very long texts, duplicates and unusual characters."""
    return [
        (-1, None),
        (-2, ""),
        (-3, " \n\t\x0b "),
        (None, None),
        (None, generate_text(901)),
        (None, generate_text(902)),
        (-4, generate_text(902)),
        (-5, generate_text(903)),
        (-5, generate_text(903)),
        (-6, generate_text(904)),
        (-6, generate_text(905)),
        (2**63 - 1, "one"),
        (-(2**63), "😀 naïve\u00a0e\u0301 漢字\x00 İ ΟΔΟΣ\u2028end\x1c.\r\n" * 3),
        (-7, generate_text(906, 40_000)),
        (-8, "a" * 70_000),
    ]


def create_corpus_df(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame with a null ``source`` and conflicting column names."""
    documents_df = create_df(spark, rows, "doc_id long, text string").repartition(
        num_partitions
    )
    extra_columns = {name: lit("extra") for name in CONFLICTING_COLUMN_NAMES}
    return documents_df.withColumns(
        {"source": lit(None).cast("string"), "n_chars": length("text").cast("long")}
        | extra_columns
    )
