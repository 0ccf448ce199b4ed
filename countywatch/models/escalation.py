"""Air enforcement as a Markov chain over action codes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, least, lit, when

from countywatch.analytics.units import (
    EPISODE_GAP_DAYS,
    REFERRAL,
    air_actions,
    with_next_action,
)
from countywatch.operators.reshape import union_all_by_name
from countywatch.runtime import materialize
from countywatch.sources.tables import read_air

# A probability this small no longer changes a floating-point sum near one.
CONVERGENCE_TOLERANCE = 1e-18


def estimate_escalation(
    actions: DataFrame, target: str = REFERRAL, max_gap_days: int = EPISODE_GAP_DAYS
) -> DataFrame:
    """Estimate, per code, the probability of reaching ``target`` and the expected episode length.

    An action transitions to the facility's next action if that occurs within ``max_gap_days``, and
    otherwise ends the episode. Every facility's last action ends an episode, so the chain is
    absorbing and always converges.
    """
    to_code = when(col("days_to_next") <= max_gap_days, col("next_code")).alias(
        "to_code"
    )
    transition_counts = materialize(
        with_next_action(actions).groupBy("code", to_code).count(), "moves"
    )
    code_totals = transition_counts.groupBy("code").agg(F.sum("count").alias("actions"))
    transitions = transition_counts.join(code_totals, "code").select(
        "code", "to_code", (col("count") / col("actions")).alias("chance")
    )
    is_target = col("code") == target
    chains = {
        "referral_probability": (
            transitions.filter(~is_target),
            is_target.cast("double"),
        ),
        "expected_actions": (transitions, lit(1.0)),
    }
    matrix = union_all_by_name(
        chain_transitions.dropna()
        .union(code_totals.select("code", lit(None), reward))
        .withColumn("measure", lit(measure))
        for measure, (chain_transitions, reward) in chains.items()
    )
    expected_rewards = (
        _compute_expected_rewards(matrix)
        .groupBy("code")
        .pivot("measure", list(chains))
        .sum("chance")
    )
    return code_totals.join(expected_rewards, "code").withColumn(
        "referral_probability", least("referral_probability", lit(1.0))
    )


def _compute_expected_rewards(matrix: DataFrame) -> DataFrame:
    """Compute the expected total reward from each starting ``code``, per ``measure``.

    ``chance`` holds the transition probability, or the state's reward where ``to_code`` is null.
    Each self-join squares the matrix, doubling the number of steps it represents, so even chains
    that run for millions of steps converge within a few dozen iterations.
    """
    is_reward = isnull("to_code")
    while True:
        matrix = materialize(matrix, "chain")
        if matrix.filter(
            ~is_reward & (col("chance") > CONVERGENCE_TOLERANCE)
        ).isEmpty():
            return matrix.filter(is_reward)
        next_step = matrix.toDF("to_code", "final", "then", "measure")
        two_step = matrix.join(next_step, ["measure", "to_code"]).select(
            "code", "final", col("chance") * col("then"), "measure"
        )
        matrix = (
            matrix.filter(is_reward)
            .union(two_step)
            .groupBy("code", "to_code", "measure")
            .agg(F.sum("chance").alias("chance"))
            .select(*matrix.columns)
        )


def referral_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the legal referral probability and expected remaining actions per air action code."""
    return estimate_escalation(air_actions(read_air(spark, data_dir)))
