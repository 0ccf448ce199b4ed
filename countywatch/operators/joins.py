"""Joins that keep partitions balanced when the join key is skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    explode,
    flatten,
    left,
    lit,
    lower,
    pmod,
    sequence,
    struct,
    substr,
    transform,
    xxhash64,
)

from countywatch.functions.search import extract_literal_segments, matches_search
from countywatch.runtime import get_parallelism

NGRAM_LENGTH = 4


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Inner- or left-join ``df`` to a ``lookup_df`` that may be too large to broadcast.

    Each key's rows are spread across partitions by a salt hashed from ``spread_by``, which is
    deterministic across task retries. A lookup row is replicated only for the salts that occur
    with its key, so a rare key needs just one copy.
    """
    salt = pmod(xxhash64(spread_by), lit(get_parallelism(df.sparkSession)))
    salted_df = df.withColumn("salt", salt)
    salted_lookup_df = (
        salted_df.select(*keys, "salt").distinct().join(lookup_df, list(keys))
    )
    return salted_df.join(salted_lookup_df, [*keys, "salt"], how).drop("salt")


def substring_join(
    searches_df: DataFrame, search_column: str, values_df: DataFrame, value_column: str
) -> DataFrame:
    """Return the distinct pairs of a search term and a value containing it. Supports wildcards.

    To avoid a cross join, each term is joined on one literal n-gram that all of its matches must
    contain, and only those candidates are tested. A term with no literal characters joins on the
    empty n-gram, which every value has.
    """
    longest_literal = array_max(
        transform(
            extract_literal_segments(search_column),
            lambda segment: struct(F.length(segment), segment.alias("run")),
        )
    )["run"]
    probes_df = (
        searches_df.select(search_column)
        .distinct()
        .withColumn("gram", left(longest_literal, lit(NGRAM_LENGTH)))
    )
    index_df = (
        values_df.select(value_column)
        .distinct()
        .withColumn("gram", explode(_extract_ngrams(lower(value_column))))
    )
    return (
        probes_df.join(index_df, "gram")
        .filter(matches_search(value_column, search_column))
        .select(search_column, value_column)
    )


def _extract_ngrams(text: Column) -> Column:
    """Return the distinct substrings of up to ``NGRAM_LENGTH`` characters, including ``""``."""
    starts = sequence(lit(1), F.length(text) + 1)
    lengths = sequence(lit(0), lit(NGRAM_LENGTH))
    ngrams_by_start = transform(
        starts,
        lambda start: transform(lengths, lambda length: substr(text, start, length)),
    )
    return array_distinct(flatten(ngrams_by_start))
