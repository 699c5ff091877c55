"""PageRank on the kill graph, with edges from victim to attacker."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from fragmill.functions.game import is_between_enemies
from fragmill.operators.fixed_point import solve_fixed_point
from fragmill.operators.joins import lookup, merge_join, union_by_name
from fragmill.operators.reshape import explode_variants
from fragmill.runtime import materialize
from fragmill.sources.telemetry import read_table

DAMPING_FACTOR = 0.85
TOLERANCE = 1e-9

# Materializing the scores costs more than one propagation pass, so each step runs several passes.
PASSES_PER_STEP = 4


def duel_rank(
    kills: DataFrame, damping: float = DAMPING_FACTOR, tolerance: float = TOLERANCE
) -> DataFrame:
    """Compute each player's PageRank `score`, propagated from victims to killers. Scores sum to 1.

    Players with no deaths are dangling nodes. Redistributing their scores uniformly only rescales
    the solution, so the iteration drops that mass and the result is normalised once at the end.

    All joins are sort-merge joins, because a broadcast would send the graph or its scores through
    the driver on every pass.
    """
    duels = materialize(
        kills.where(is_between_enemies() & (col("attacker_name") != col("victim_name")))
        .groupBy("attacker_name", "victim_name")
        .count(),
        "duels",
    )
    endpoints = explode_variants(
        ("name", "kills", "deaths"),
        ("attacker_name", "count", lit(0)),
        ("victim_name", lit(0), "count"),
    )
    players = materialize(
        duels.select(endpoints)
        .groupBy("name")
        .agg(F.sum("kills").alias("n_kills"), F.sum("deaths").alias("n_deaths")),
        "duellists",
    )
    deaths = players.select(col("name").alias("victim_name"), "n_deaths").hint("merge")
    weight = (damping * col("count") / col("n_deaths")).alias("share")
    edges = materialize(
        lookup(duels, deaths, ["victim_name"]).select(
            "victim_name", "attacker_name", weight
        ),
        "duel-shares",
    )
    base = players.select("name", lit(1 - damping).alias("value"))

    def propagate_scores(scores: DataFrame) -> DataFrame:
        victim_scores = scores.toDF("victim_name", "value").hint("merge")
        contributions = lookup(edges, victim_scores, ["victim_name"]).select(
            col("attacker_name").alias("name"),
            (col("share") * col("value")).alias("value"),
        )
        return (
            union_by_name(base, contributions)
            .groupBy("name")
            .agg(F.sum("value").alias("value"))
        )

    def step(state: DataFrame) -> DataFrame:
        scores = state.select("name", "value")
        for _ in range(PASSES_PER_STEP):
            scores = propagate_scores(scores)
        return merge_join(state, scores.toDF("name", "next_value"), ["name"])

    solution = solve_fixed_point(players.withColumn("value", lit(1.0)), step, tolerance)
    total = solution.agg(F.sum("value")).scalar()
    return solution.select(*players.columns, (col("value") / total).alias("score"))


def query_duel_rank(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score players by PageRank, giving more weight to kills of strong opponents."""
    return duel_rank(read_table(spark, input_dir, "kills"))
