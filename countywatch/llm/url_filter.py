"""URL filtering with allow and block rules, falling back to host reputation if no rule matches."""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    concat,
    least,
    lit,
    regexp_extract,
    translate,
    when,
    xxhash64,
)

from countywatch.llm.host_reputation import compute_host_reputations
from countywatch.operators.joins import salted_join
from countywatch.sources.tables import read_table

URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)"


class UrlRule(NamedTuple):
    """An allow or block rule that matches a path prefix on a host and its subdomains."""

    verdict: str
    host: str
    path: str


DEFAULT_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)


def classify_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[UrlRule] = (),
    min_reputation: float = 0.5,
    **options,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and reputation for each page.

    ``outcomes`` has a ``url`` and a ``good`` label per page, where null means unlabelled. The
    longest matching rule applies, and block rules win ties. If no rule matches, a page is blocked
    only if its host's upper bound, ``reputation_bound``, is below ``min_reputation``, so
    uncertainty alone never blocks a page. A null URL, or one without ``://``, gets an empty host and
    path, and the empty host is scored like any other. Null ids and duplicate rows are preserved.
    """
    parsed_pages = pages.select(
        "page_id", extract_url_host().alias("host"), _extract_url_part(2).alias("path")
    )
    host_labels = outcomes.select(
        extract_url_host().alias("host"), col("good").cast("boolean")
    )
    observations = host_labels.unionByName(
        parsed_pages.select("host"), allowMissingColumns=True
    )
    reputations = compute_host_reputations(observations, **options)
    fallback_verdict = when(
        col("reputation_bound") < min_reputation, "block"
    ).otherwise("allow")
    return (
        salted_join(parsed_pages, reputations, ["host"], xxhash64("page_id", "path"))
        .withColumn("fitting", _match_longest_rule(rules))
        .select(
            *parsed_pages.columns,
            col("fitting")[0].alias("rule"),
            coalesce(col("fitting")[1], fallback_verdict).alias("verdict"),
            *reputations.drop("host").columns,
        )
    )


def extract_url_host() -> Column:
    """Extract the part of ``url`` between the first ``://`` and the path, lowercasing ASCII only."""
    return translate(
        _extract_url_part(1), string.ascii_uppercase, string.ascii_lowercase
    )


def label_pages(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``url`` and ``good`` for pages whose path ends with the id of a labelled document.

    A page is good if no label marks its document as low quality or toxic.
    """
    doc_id = regexp_extract(_extract_url_part(2), r"/([0-9]+)(\.html?|/)?\z", 1)
    pages_with_ids = pages.select("url", doc_id.try_cast("long").alias("doc_id"))
    is_good = bool_and(least(col("quality") == 1, col("toxic") == 0))
    doc_labels = labels.groupBy("doc_id").agg(is_good.alias("good"))
    return salted_join(pages_with_ids, doc_labels, ["doc_id"], "url").select(
        "url", "good"
    )


def _extract_url_part(group: int) -> Column:
    return regexp_extract(coalesce("url", lit("")), URL_PARTS_PATTERN, group)


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    """Return ``[host + path, verdict]`` for the longest matching rule, or null if none matches."""
    host = concat(lit("."), "host")
    path = col("path")
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != "block")
    )
    matches = (
        when(
            host.endswith("." + rule.host) & path.startswith(rule.path),
            lit([rule.host + rule.path, rule.verdict]),
        )
        for rule in sorted_rules
    )
    return coalesce(*matches, lit(None).cast("array<string>"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every page as allowed or blocked using the default rules and document labels."""
    pages = read_table(spark, data_dir, "pages")
    outcomes = label_pages(pages, read_table(spark, data_dir, "labels"))
    return classify_urls(pages, outcomes, DEFAULT_RULES)
