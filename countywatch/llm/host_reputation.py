"""Estimate host reputation from sparse page labels with hierarchical empirical Bayes.

The fraction of good pages is beta-distributed at each level: a suffix's prior is centred on the
global rate, a registered domain's on its suffix, and a host's on its domain. The prior strength is
estimated from the labels at each level. Hosts with few labels are therefore shrunk towards their
domain, while hosts with many are scored mostly on their own labels.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    log,
    max_by,
    pandas_udf,
    regexp_replace,
    substring_index,
    when,
)

from countywatch.llm.corpus import checkpoint
from countywatch.operators.joins import salted_join

# Two-label public suffixes. For all other hosts, the suffix is the last label.
MULTI_LABEL_SUFFIXES = (
    "ac.uk",
    "blogspot.com",
    "co.in",
    "co.jp",
    "co.kr",
    "co.nz",
    "co.uk",
    "co.za",
    "com.ar",
    "com.au",
    "com.br",
    "com.cn",
    "com.mx",
    "com.tr",
    "github.io",
    "gov.uk",
    "net.au",
    "org.au",
    "org.uk",
)
PRIOR_STRENGTH_RANGE = (1.0, 200.0)
PRIOR_STRENGTH_STEPS = 40
TYPICAL_PRIOR_STRENGTH = 10.0


def compute_host_reputations(
    page_labels: DataFrame,
    credibility: float = 0.95,
    multi_label_suffixes: Sequence[str] = MULTI_LABEL_SUFFIXES,
) -> DataFrame:
    """Return one row per ``host``, given pages with a ``host`` and a ``good`` flag (null: unknown).

    ``reputation`` is the posterior mean of the host's fraction of good pages, and
    ``reputation_bound`` is its upper credible bound at the given ``credibility``. Both are null if
    the input has no labels at all.
    """
    count_aggs = [F.count("good").alias("n_labelled"), count_if("good").alias("n_good")]
    sum_aggs = [
        F.sum(_effective_count(name)).alias(name) for name in ("n_labelled", "n_good")
    ]
    hosts = (
        page_labels.groupBy("host")
        .agg(*count_aggs)
        .withColumns(_extract_host_hierarchy(multi_label_suffixes))
    )
    hosts = checkpoint(hosts, "hosts")
    n_labelled, n_good = hosts.agg(*sum_aggs).first()

    domains = hosts.groupBy("suffix", "domain").agg(*sum_aggs)
    suffixes = domains.groupBy("suffix").agg(*sum_aggs)
    global_rate = ((n_good or 0) + 1) / ((n_labelled or 0) + 2)
    level_df = _apply_shrinkage(suffixes.withColumn("prior", lit(global_rate)))
    for children, parent_key, child_key in (
        (domains, "suffix", "domain"),
        (hosts, "domain", "host"),
    ):
        parents = level_df.select(parent_key, "alpha", "beta")
        # Subtract the child's own labels from the parent's posterior to avoid double counting.
        total = col("alpha") + col("beta") - _effective_count("n_labelled")
        prior = (col("alpha") - _effective_count("n_good")) / total
        level_df = _apply_shrinkage(
            salted_join(children, parents, [parent_key], child_key).withColumn(
                "prior", prior
            )
        )

    @pandas_udf("double")
    def upper_bound(alpha: pd.Series, beta: pd.Series) -> pd.Series:
        return pd.Series(beta_quantile(alpha.to_numpy(), beta.to_numpy(), credibility))

    has_labels = lit(bool(n_labelled))
    return level_df.select(
        "host",
        "domain",
        "n_labelled",
        when(has_labels, col("alpha") / (col("alpha") + col("beta"))).alias(
            "reputation"
        ),
        when(has_labels, upper_bound("alpha", "beta")).alias("reputation_bound"),
    )


def beta_quantile(
    alpha: np.ndarray, beta: np.ndarray, probability: float
) -> np.ndarray:
    """Compute beta quantiles by numerically integrating the smooth density of the log-odds."""
    alpha, beta = alpha[:, None], beta[:, None]
    scale = np.sqrt(1 / alpha + 1 / beta + 1 / alpha**2 + 1 / beta**2)
    edges = np.log(alpha / beta) + scale * np.sinh(np.linspace(-5, 5, 257)) / 6
    midpoints = (edges[:, 1:] + edges[:, :-1]) / 2
    log_density = alpha * midpoints - (alpha + beta) * np.logaddexp(0, midpoints)
    mass = np.exp(log_density - log_density.max(axis=1, keepdims=True)) * np.diff(edges)
    mass /= mass.sum(axis=1, keepdims=True)
    fraction_below = np.clip(
        (probability - mass.cumsum(axis=1) + mass) / np.maximum(mass, 1e-300), 0, 1
    )
    return np.exp(
        -np.logaddexp(0, -edges[:, 0] - (fraction_below * np.diff(edges)).sum(axis=1))
    )


def _effective_count(count_column: str) -> Column:
    """Return the effective count that a child's correlated labels contribute to its parent.

    Dividing by the beta-binomial design effect keeps one very large host from dominating a domain.
    """
    return (
        col(count_column)
        * (TYPICAL_PRIOR_STRENGTH + 1)
        / (TYPICAL_PRIOR_STRENGTH + col("n_labelled"))
    )


def _apply_shrinkage(level_df: DataFrame) -> DataFrame:
    """Add the posterior ``alpha`` and ``beta``, choosing the prior strength by marginal likelihood.

    A weak log-normal hyperprior on the strength breaks ties when the labels are uninformative.
    """
    level_df = level_df.withColumn(
        "prior", least(greatest("prior", lit(1e-3)), lit(1 - 1e-3))
    )
    level_df = checkpoint(level_df, "priors")
    strength_grid = np.geomspace(*PRIOR_STRENGTH_RANGE, PRIOR_STRENGTH_STEPS).tolist()

    def posterior_columns(strength: Column) -> dict[str, Column]:
        return {
            "alpha": strength * col("prior") + col("n_good"),
            "beta": strength * (1 - col("prior")) + col("n_labelled") - col("n_good"),
        }

    strength = col("strength")
    prior = col("prior")
    log_evidence = _log_beta(col("alpha"), col("beta")) - _log_beta(
        strength * prior, strength * (1 - prior)
    )
    best_strength = (
        level_df.where(col("n_labelled") > 0)
        .withColumn("strength", explode(lit(strength_grid)))
        .withColumns(posterior_columns(strength))
        .groupBy("strength")
        .agg(
            (
                F.sum(log_evidence) - log(strength / TYPICAL_PRIOR_STRENGTH) ** 2 / 8
            ).alias("evidence")
        )
        .agg(coalesce(max_by("strength", "evidence"), lit(1.0)))
        .first()[0]
    )
    return level_df.withColumns(posterior_columns(lit(best_strength)))


def _log_beta(alpha: Column, beta: Column) -> Column:
    return _log_gamma(alpha) + _log_gamma(beta) - _log_gamma(alpha + beta)


def _log_gamma(value: Column) -> Column:
    """Approximate log-gamma, up to a constant, using Stirling's series at ``value + 3``.

    The error is below 2e-4.
    """
    shifted = value + 3
    shift_correction = log(value * (value + 1) * (value + 2))
    return (
        (shifted - 0.5) * log(shifted) - shifted + 1 / (12 * shifted) - shift_correction
    )


def _extract_host_hierarchy(multi_label_suffixes: Sequence[str]) -> dict[str, Column]:
    """Return the ``suffix`` and registered ``domain`` columns. An IP address is its own domain."""
    hostname = regexp_replace("host", r"(?s)^.*@|\.?(:[0-9]*)?\z", "")
    is_ip_address = hostname.rlike(r"^([0-9.]+|\[.*\])\z")
    n_suffix_labels = when(
        substring_index(hostname, ".", -2).isin(*multi_label_suffixes), 2
    ).otherwise(1)

    def last_labels(count: Column) -> Column:
        return call_function("substring_index", hostname, lit("."), -count)

    return {
        "suffix": when(is_ip_address, "").otherwise(last_labels(n_suffix_labels)),
        "domain": when(is_ip_address, hostname).otherwise(
            last_labels(n_suffix_labels + 1)
        ),
    }
