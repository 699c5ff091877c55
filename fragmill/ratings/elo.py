"""Per-match team Elo ratings.

Each rating depends on both teams' previous ratings, so an exact replay cannot be parallelised over
time. Spark aggregates the telemetry to one row per match and splits the schedule into blocks of
bounded size, which are processed sequentially. Within a block, leagues (connected components of the
match graph) are independent and are processed in parallel. Each league receives only its own teams'
ratings through a join, and only the updated ratings are upserted for the next block.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, desc, lit, signum, struct

from fragmill.analytics.careers import build_match_schedule
from fragmill.analytics.results import compute_match_scores, read_attributed_rounds
from fragmill.operators.components import find_connected_components
from fragmill.operators.groups import first_per_group
from fragmill.operators.joins import lookup
from fragmill.operators.sequences import RangeBlocks
from fragmill.runtime import materialize, new_scratch_path, shipped, supersede
from fragmill.sinks.table import StoredTable
from fragmill.sources.telemetry import read_table

INITIAL_RATING = 1500.0
K_FACTOR = 32.0

# Rating difference that corresponds to 10:1 odds.
RATING_SCALE = 400.0

_RATING_CHANGE_DDL = "match_key string, team string, rating_before double, rating_after double, position bigint"


def team_elo(
    attributed_rounds: DataFrame,
    schedule: RangeBlocks,
    initial_rating: float = INITIAL_RATING,
    k_factor: float = K_FACTOR,
) -> DataFrame:
    """Compute each team's `rating_before` and `rating_after` for every match in `schedule`."""
    spark = attributed_rounds.sparkSession
    score_a = (signum(col("a_rounds") - col("b_rounds")) + 1) / 2
    games = with_leagues(
        compute_match_scores(attributed_rounds)
        .join(schedule.rows, "match_key")
        .select(
            "block",
            "position",
            "match_key",
            "team_a",
            "team_b",
            score_a.alias("score_a"),
        )
    )

    def rate_league(league_games: pd.DataFrame) -> pd.DataFrame:
        return _compute_league_ratings(league_games, k_factor)

    history_path = new_scratch_path(spark, "elo-history")
    reader = spark.read.schema(_RATING_CHANGE_DDL)
    ratings_table = StoredTable(spark, new_scratch_path(spark, "elo-ratings"))
    ratings = games.select(
        col("team_a").alias("team"), lit(initial_rating).alias("rating")
    ).limit(0)
    for block in range(schedule.n_blocks):
        seeded = (
            games.where(col("block") == block)
            .transform(lookup, ratings.toDF("team_a", "rating_a"), ["team_a"], "left")
            .transform(lookup, ratings.toDF("team_b", "rating_b"), ["team_b"], "left")
            .fillna(initial_rating, ["rating_a", "rating_b"])
        )
        changes = seeded.groupBy("league").applyInPandas(
            shipped(rate_league), _RATING_CHANGE_DDL
        )
        changes.write.parquet(f"{history_path}/block={block}")
        if block + 1 < schedule.n_blocks:
            stored_changes = reader.parquet(f"{history_path}/block={block}")
            latest = first_per_group(stored_changes, ["team"], [desc("position")])
            ratings_table.upsert(latest.select("team", "rating_after"), ["team"])
            ratings_table.merge_recent_parts()
            ratings = ratings_table.read()
    return reader.parquet(history_path).select(
        "match_key", "team", "rating_before", "rating_after"
    )


def with_leagues(games: DataFrame) -> DataFrame:
    """Add each game's `league`: the minimum team in its connected component within its block."""

    def node_id(team_col: str) -> Column:
        return struct("block", col(team_col).alias("team"))

    games = materialize(games, "games")
    edges = games.withColumns({"node": node_id("team_a"), "rival": node_id("team_b")})
    components = find_connected_components(edges, "node", "rival")
    league = coalesce("root.team", "team_a").alias("league")
    labelled = lookup(edges, components, ["node"], "left").select(
        *games.columns, league
    )
    return supersede(
        games, labelled.repartition("block").sortWithinPartitions("block"), "games"
    )


def _compute_league_ratings(games: pd.DataFrame, k_factor: float) -> pd.DataFrame:
    """Apply one league's Elo updates in order. `rating_a` and `rating_b` are as of block start."""
    ratings: dict[str, float] = {}
    changes = []
    for game in games.sort_values("position").itertuples():
        rating_a = ratings.get(game.team_a, game.rating_a)
        rating_b = ratings.get(game.team_b, game.rating_b)
        delta = k_factor * (
            game.score_a - 1 / (1 + 10 ** ((rating_b - rating_a) / RATING_SCALE))
        )
        ratings[game.team_a], ratings[game.team_b] = rating_a + delta, rating_b - delta
        changes.append(
            (game.match_key, game.team_a, rating_a, rating_a + delta, game.position)
        )
        changes.append(
            (game.match_key, game.team_b, rating_b, rating_b - delta, game.position)
        )
    return pd.DataFrame(changes)


def query_team_elo(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each team's Elo rating before and after every match."""
    schedule = build_match_schedule(read_table(spark, input_dir, "manifest"))
    return team_elo(read_attributed_rounds(spark, input_dir), schedule)
