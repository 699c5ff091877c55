"""Match results, tournament standings and team win rates by map and side."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, shiftright, when

from fragmill.functions.game import ROUND_KEY, is_side, opposite_side, tournament_id
from fragmill.operators.groups import with_rank
from fragmill.operators.joins import lookup
from fragmill.operators.reshape import explode_variants
from fragmill.operators.sequences import events_to_spans, runs
from fragmill.rules import HALF_LENGTH
from fragmill.runtime import materialize
from fragmill.sources.telemetry import read_table, read_tables
from fragmill.tables.matches import with_map_name
from fragmill.tables.rounds import team_a_won
from fragmill.tables.teams import aggregate_clan_sides, get_starting_sides

MATCHUP_KEY = ("match_key", "team_a", "team_b")

# Winning streaks are first computed within blocks of 2^12 rounds.
ROUND_BLOCK_BITS = 12


def attribute_rounds_to_teams(
    rounds: DataFrame, ticks: DataFrame, half_length: int = HALF_LENGTH
) -> DataFrame:
    """Return rounds that can be attributed to a team, with the matchup, `side_a` and `a_won`.

    Attribution requires a non-null winner, two teams and a known starting side.
    """
    starting_sides = get_starting_sides(aggregate_clan_sides(ticks)).dropna()
    return lookup(
        rounds.where(col("winner").isNotNull()), starting_sides, ["match_key"]
    ).select(
        *ROUND_KEY,
        "team_a",
        "team_b",
        "side_a",
        (col("round_num") <= half_length).alias("in_first_half"),
        team_a_won(half_length).alias("a_won"),
    )


def compute_match_scores(attributed_rounds: DataFrame) -> DataFrame:
    """Return each match's teams and final score as `a_rounds` and `b_rounds`."""
    return attributed_rounds.groupBy(*MATCHUP_KEY).agg(
        count_if("a_won").alias("a_rounds"), count_if(~col("a_won")).alias("b_rounds")
    )


def unpivot_scores_by_team(scores: DataFrame) -> DataFrame:
    """Unpivot each score into one row per `team`, with `opponent`, `rounds_won` and `rounds_lost`."""
    return scores.select(
        "*",
        explode_variants(
            ("team", "opponent", "rounds_won", "rounds_lost"),
            ("team_a", "team_b", "a_rounds", "b_rounds"),
            ("team_b", "team_a", "b_rounds", "a_rounds"),
        ),
    )


def match_results(attributed_rounds: DataFrame) -> DataFrame:
    """Compute each match's score, half-time score, winner (null on a draw) and longest win streak."""
    round_spans = events_to_spans(attributed_rounds, "round_num").withColumns(
        {
            "block": shiftright("round_num", ROUND_BLOCK_BITS),
            "length": lit(1),
            "first_half": col("in_first_half").cast("int"),
        }
    )
    streaks = runs(
        round_spans, MATCHUP_KEY, "block", ["length", "first_half"], labels=["a_won"]
    )

    a_win_flag = col("a_won").cast("int")
    margin = col("a_rounds") - col("b_rounds")
    return (
        streaks.groupBy(*MATCHUP_KEY)
        .agg(
            F.sum(a_win_flag * col("length")).alias("a_rounds"),
            F.sum((1 - a_win_flag) * col("length")).alias("b_rounds"),
            F.sum(a_win_flag * col("first_half")).alias("a_first_half"),
            F.sum((1 - a_win_flag) * col("first_half")).alias("b_first_half"),
            F.max("length").alias("longest_streak"),
        )
        .select(
            *MATCHUP_KEY,
            "a_rounds",
            "b_rounds",
            "a_first_half",
            "b_first_half",
            when(margin > 0, col("team_a"))
            .when(margin < 0, col("team_b"))
            .alias("winner_team"),
            "longest_streak",
        )
    )


def tournament_standings(attributed_rounds: DataFrame) -> DataFrame:
    """Rank the teams in each tournament by matches won, then by round difference."""
    margin = col("rounds_won") - col("rounds_lost")
    team_records = (
        unpivot_scores_by_team(compute_match_scores(attributed_rounds))
        .groupBy(tournament_id(), "team")
        .agg(
            count_if(margin > 0).alias("won"),
            count_if(margin == 0).alias("drawn"),
            count_if(margin < 0).alias("lost"),
            F.sum(margin).alias("round_diff"),
        )
    )
    return with_rank(
        materialize(team_records, "team-records"),
        ["tournament_id"],
        ["won", "round_diff"],
        "standing",
    )


def team_map_sides(attributed_rounds: DataFrame, headers: DataFrame) -> DataFrame:
    """Compute each team's round win rate by map and side, along with the rate across all teams."""
    starting_side = col("side_a")
    side_a = when(col("in_first_half"), starting_side).otherwise(
        opposite_side(starting_side)
    )
    half_totals = (
        attributed_rounds.where(is_side("side_a"))
        .groupBy(*MATCHUP_KEY, side_a.alias("side_a"))
        .agg(count("*").alias("played"), count_if("a_won").alias("won_by_a"))
    )
    both_teams = explode_variants(
        ("team", "side", "won"),
        ("team_a", "side_a", "won_by_a"),
        ("team_b", opposite_side(col("side_a")), col("played") - col("won_by_a")),
    )
    side_records = materialize(
        with_map_name(half_totals, headers)
        .select("map_name", "played", both_teams)
        .groupBy("team", "map_name", "side")
        .agg(F.sum("played").alias("n_rounds"), F.sum("won").alias("n_won")),
        "side-records",
    )
    map_win_rates = side_records.groupBy("map_name", "side").agg(
        (F.sum("n_won") / F.sum("n_rounds")).alias("map_win_rate")
    )
    return lookup(side_records, map_win_rates, ["map_name", "side"]).select(
        *side_records.columns,
        (col("n_won") / col("n_rounds")).alias("win_rate"),
        "map_win_rate",
    )


def read_attributed_rounds(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read rounds and ticks from a telemetry directory and apply `attribute_rounds_to_teams`."""
    return attribute_rounds_to_teams(*read_tables(spark, input_dir, "rounds", "ticks"))


def query_match_results(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each match's score, half-time score, winner and longest winning streak."""
    return match_results(read_attributed_rounds(spark, input_dir))


def query_tournament_standings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the teams in each tournament, ranked by matches won and round difference."""
    return tournament_standings(read_attributed_rounds(spark, input_dir))


def query_team_map_sides(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each team's round win rate by map and side, along with the rate across all teams."""
    headers = read_table(spark, input_dir, "headers")
    return team_map_sides(read_attributed_rounds(spark, input_dir), headers)
