"""Line-level text cleaning and document-level quality filtering.

Non-prose lines, such as menus, notices and runs of symbols, are removed. A document is rejected if
this removes too much of its text, or if it is too short or too repetitive.
All rules are row-level column expressions, so there is no shuffle and no Python on the executors.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_union,
    btrim,
    col,
    concat_ws,
    exists,
    explode,
    flatten,
    get,
    greatest,
    length,
    lit,
    lower,
    octet_length,
    regexp_count,
    regexp_extract_all,
    replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from countywatch.llm.corpus import text_or_empty, unpack_with_text
from countywatch.sources.tables import read_table

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = "[#*$%&|<>]"
SENTENCE_END_PATTERN = r"""[.!?…]["'”’»)\]]*+(?!\S)|[。！？؟।]"""
PUNCTUATION_RUN_PATTERN = r"[!?#*$%&<>=~^]{2,}+"
MENU_SEPARATORS = ("|", "•", " · ", " › ", " > ", " / ")

# Common link and button labels, matched only against a whole line.
NAVIGATION_LABELS = (
    "about us",
    "back to top",
    "click here",
    "contact us",
    "home",
    "learn more",
    "log in",
    "menu",
    "next page",
    "previous page",
    "read more",
    "share this",
    "sign in",
    "sign up",
    "skip to content",
)
# Phrases from legal notices and site boilerplate in English, German, French and Spanish.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "lorem ipsum",
    "privacy policy",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
    "alle rechte vorbehalten",
    "datenschutzerklärung",
    "mentions légales",
    "tous droits réservés",
    "política de privacidad",
    "todos los derechos reservados",
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds and phrase lists for the line-level and document-level rules."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_lost_share: float = 0.3
    max_separators_per_word: float = 0.2
    max_punctuation_runs_per_word: float = 0.3
    max_notice_words: int = 30
    navigation_labels: tuple[str, ...] = NAVIGATION_LABELS
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES


def assess_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return quality metrics, the ``kept`` flag and ``clean_text`` per row, including duplicates.

    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words`` describe the
    original text. ``base_failed`` flags text that is too short or too repetitive, and is always
    true for null or empty text. ``n_<rule>_lines`` count removed lines by the first rule they
    failed, and ``lost_share`` is the fraction of characters in those lines. Blank lines are kept.
    """
    return _compute_quality_metrics(documents, col("doc_id"), rules)


def drop_low_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, with all their columns and cleaned text."""
    metrics_df = _compute_quality_metrics(documents, struct("*").alias("row"), rules)
    # Filter with explode: predicate pushdown would inline each metric at every reference to it.
    text_if_kept = when(col("kept"), array("clean_text"))
    return unpack_with_text(
        metrics_df.select("row", explode(text_if_kept).alias("text"))
    )


def first_failed_rule(line: Column, n_words: Column, rules: QualityRules) -> Column:
    """Return the name of the first rule that a line of ``n_words`` words fails, or null."""
    label = btrim(lower(line), lit(" \t\r.!…:>»"))
    n_separators = sum(_count_literal(line, separator) for separator in MENU_SEPARATORS)
    is_navigation = (n_separators > n_words * rules.max_separators_per_word) | (
        (n_words <= rules.max_notice_words) & label.isin(*rules.navigation_labels)
    )
    phrases = lit(list(rules.boilerplate_phrases)).cast("array<string>")
    is_boilerplate = (n_words <= rules.max_notice_words) & _apply_once(
        lower(line),
        lambda lowered: exists(phrases, lambda phrase: lowered.contains(phrase)),
    )
    has_bad_punctuation = ~line.rlike(SENTENCE_END_PATTERN) | (
        _count_matches(line, PUNCTUATION_RUN_PATTERN)
        > n_words * rules.max_punctuation_runs_per_word
    )
    return (
        when(n_words == 0, lit(None))
        .when(is_navigation, "navigation")
        .when(is_boilerplate, "boilerplate")
        .when(has_bad_punctuation, "punctuation")
    )


def _compute_quality_metrics(
    documents: DataFrame, passthrough_col: Column, rules: QualityRules
) -> DataFrame:
    def classify_line(line: Column) -> Column:
        return _apply_once(
            regexp_extract_all(line, lit(WORD_PATTERN), 0),
            lambda words: struct(
                line.alias("text"),
                words.alias("words"),
                first_failed_rule(line, size(words), rules).alias("rule"),
            ),
        )

    text = text_or_empty()
    parsed_df = (
        documents.select(
            passthrough_col,
            length(text).alias("n_chars"),
            _count_matches(text, SYMBOL_PATTERN).alias("n_symbols"),
            transform(split(text, "\n"), classify_line).alias("lines"),
        )
        .withColumn("words", flatten("lines.words"))
        .withColumn("windows", _sorted_trigram_hashes(col("words")))
    )

    def filter_lines(condition: Callable[[Column], Column]) -> Column:
        return F.filter("lines", condition)["text"]

    def count_failed_lines(rule: str) -> Column:
        return size(filter_lines(lambda line: line["rule"] == rule))

    non_blank_lines = filter_lines(lambda line: size(line["words"]) > 0)
    counts = {
        "n_words": size("words"),
        "word_chars": length(array_join("words", "")),
        "n_symbols": col("n_symbols"),
        "n_dup_lines": size(non_blank_lines) - size(array_distinct(non_blank_lines)),
        "n_repeat_words": _repeated_word_count(col("words"), col("windows")),
    }
    removed_counts = {
        f"n_{rule}_lines": count_failed_lines(rule)
        for rule in ("navigation", "boilerplate", "punctuation")
    }
    removed_chars = length(
        array_join(filter_lines(lambda line: line["rule"].isNotNull()), "")
    )
    metrics_df = parsed_df.select(
        parsed_df.columns[0],
        *(
            count.cast("long").alias(name)
            for name, count in (counts | removed_counts).items()
        ),
        (removed_chars / greatest("n_chars", lit(1))).alias("lost_share"),
        array_join(filter_lines(lambda line: line["rule"].isNull()), "\n").alias(
            "clean_text"
        ),
    )
    base_failed = (col("n_words") < rules.min_words) | (
        col("n_repeat_words") * 100 > col("n_words") * rules.max_repeat_percent
    )
    return metrics_df.select(
        parsed_df.columns[0],
        *counts,
        base_failed.alias("base_failed"),
        (~base_failed & (col("lost_share") <= rules.max_lost_share)).alias("kept"),
        *removed_counts,
        "lost_share",
        "clean_text",
    )


def _trigram_at(words: Column, start: Column) -> Column:
    return concat_ws(" ", *(get(words, start + offset) for offset in range(3)))


def _sorted_trigram_hashes(words: Column) -> Column:
    """Return sorted longs, one per trigram: hash in the high 32 bits, position in the low 32."""
    starts = _index_range(size(words) - 2)
    return sort_array(
        transform(
            starts,
            lambda i: shiftleft(F.hash(_trigram_at(words, i)).cast("long"), 32) + i,
        )
    )


def _repeated_word_count(words: Column, trigram_hashes: Column) -> Column:
    """Count words covered by a repeated trigram, comparing text to rule out hash collisions."""

    def decode_trigram(packed_hash: Column) -> Column:
        start = packed_hash.bitwiseAND(0xFFFFFFFF).cast("int")
        return struct(_trigram_at(words, start).alias("words"), start.alias("start"))

    candidates = _filter_adjacent_matches(
        trigram_hashes, lambda a, b: shiftright(a.bitwiseXOR(b), 32) == 0
    )
    duplicates = _apply_once(
        sort_array(transform(candidates, decode_trigram)),
        lambda trigrams: _filter_adjacent_matches(
            trigrams, lambda a, b: a["words"] == b["words"]
        ),
    )
    positions = transform(
        duplicates["start"], lambda start: array(start, start + 1, start + 2)
    )
    return size(array_distinct(flatten(positions)))


def _filter_adjacent_matches(
    sorted_array: Column, is_match: Callable[[Column, Column], Column]
) -> Column:
    """Return the elements that match the previous or next element."""
    left_indices = F.filter(
        _index_range(size(sorted_array) - 1),
        lambda i: is_match(get(sorted_array, i), get(sorted_array, i + 1)),
    )
    matched_indices = array_union(
        left_indices, transform(left_indices, lambda i: i + 1)
    )
    return transform(matched_indices, lambda i: get(sorted_array, i))


def _index_range(count: Column) -> Column:
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def _apply_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``func``. Inside a lambda, Spark re-evaluates it per element."""
    return transform(array(value), func)[0]


def _count_matches(text: Column, pattern: str) -> Column:
    return regexp_count(text, lit(pattern))


def _count_literal(text: Column, literal: str) -> Column:
    """Count occurrences of a literal, at a tenth of the cost of the regex in ``_count_matches``."""
    removed_bytes = octet_length(text) - octet_length(replace(text, lit(literal)))
    return removed_bytes / len(literal.encode())


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quality metrics and the ``kept`` flag for every document."""
    return assess_quality(read_table(spark, data_dir, "documents")).drop("clean_text")
