"""Opponent-adjusted team strengths from a Bradley-Terry model of round wins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, greatest, lit, log1p

from fragmill.analytics.results import (
    unpivot_scores_by_team,
    compute_match_scores,
    read_attributed_rounds,
)
from fragmill.operators.joins import lookup
from fragmill.operators.minimise import minimise
from fragmill.runtime import materialize

# Prior pseudo-counts: every team gets this many wins and as many losses against a virtual opponent
# of strength 1. This fixes the scale and keeps an unbeaten team's strength finite.
PRIOR_WINS = 10

TOLERANCE = 1e-11

# Keeps the curvature positive when a trial step saturates the win probabilities.
MIN_CURVATURE = 1e-6


def team_strength(
    attributed_rounds: DataFrame,
    prior_wins: int = PRIOR_WINS,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Fit each team's `strength` so that its expected round wins equal its observed wins.

    A team of strength s beats one of strength o with probability s / (s + o). The fit minimises the
    negative log-likelihood, including the prior pseudo-counts, which is convex in log-strength.
    """
    matchups = materialize(
        unpivot_scores_by_team(compute_match_scores(attributed_rounds))
        .groupBy("team", "opponent")
        .agg(
            F.sum(col("rounds_won") + col("rounds_lost")).alias("n_rounds"),
            F.sum("rounds_won").alias("n_won"),
        ),
        "meetings",
    )
    teams = matchups.groupBy("team").agg(
        F.sum("n_rounds").alias("n_rounds"), F.sum("n_won").alias("n_won")
    )

    def build_loss_terms(
        won: Column, lost: Column, log_odds: Column
    ) -> dict[str, Column]:
        """Return one team's half of the log loss, and the derivatives of the full loss."""
        return {
            "loss": (won * _softplus(-log_odds) + lost * _softplus(log_odds)) / 2,
            "gradient": lost * _sigmoid(log_odds) - won * _sigmoid(-log_odds),
            "curvature": (won + lost) * _sigmoid(log_odds) * _sigmoid(-log_odds),
        }

    won = col("n_won")
    lost = col("n_rounds") - col("n_won")
    observed_terms = build_loss_terms(won, lost, col("value") - col("opponent_value"))
    prior_terms = build_loss_terms(lit(prior_wins), lit(prior_wins), col("value"))
    totals = {
        "loss": col("loss") + 2 * prior_terms["loss"],
        "gradient": col("gradient") + prior_terms["gradient"],
        "curvature": col("curvature") + prior_terms["curvature"] + MIN_CURVATURE,
    }
    sums = [F.sum(term).alias(name) for name, term in observed_terms.items()]

    def evaluate(state: DataFrame) -> DataFrame:
        values = state.select("team", "value")
        by_team = (
            matchups.transform(
                lookup, values.toDF("opponent", "opponent_value"), ["opponent"]
            )
            .transform(lookup, values, ["team"])
            .groupBy("team")
            .agg(*sums)
        )
        return state.join(by_team, "team").withColumns(totals)

    solution = minimise(teams.withColumn("value", lit(0.0)), evaluate, tolerance)
    return solution.select(*teams.columns, exp("value").alias("strength"))


def _softplus(x: Column) -> Column:
    return greatest(x, lit(0.0)) + log1p(exp(-F.abs(x)))


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def query_team_strength(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rate teams from all round results, adjusting for opponent strength."""
    return team_strength(read_attributed_rounds(spark, input_dir))
