"""Player statistics, keyed by name. Players with the same name are aggregated together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, desc, greatest, lit, when

from fragmill.analytics.duels import find_trade_kills
from fragmill.analytics.outcomes import find_opening_kills
from fragmill.functions.game import (
    ROUND_KEY,
    sum_health_damage,
    is_between_enemies,
    tournament_id,
)
from fragmill.operators.groups import top_per_group
from fragmill.operators.joins import union_by_name
from fragmill.operators.reshape import explode_variants
from fragmill.sources.telemetry import read_table, read_tables
from fragmill.tables.teams import get_lineups

TOP_PLAYERS = 10


def explode_kill_roles(kills: DataFrame) -> DataFrame:
    """Explode each kill into one row per named player, with `role` `kill`, `assist` or `death`.

    All deaths are included, but kills and assists only when the victim is an enemy.
    """
    roles = explode_variants(
        ("name", "role"),
        (when(is_between_enemies(), col("attacker_name")), lit("kill")),
        (when(is_between_enemies(), col("assister_name")), lit("assist")),
        ("victim_name", lit("death")),
    )
    return kills.select(*ROUND_KEY, "headshot", roles).where(col("name").isNotNull())


def get_rounds_played(ticks: DataFrame) -> DataFrame:
    """Return one row per round and player in either side's lineup, with `role` set to `played`."""
    return (
        get_lineups(ticks)
        .select(*ROUND_KEY, "name")
        .distinct()
        .withColumn("role", lit("played"))
    )


def count_role(role: str, condition: Column | None = None) -> Column:
    """Return an aggregate expression counting rows that match `role` and the optional `condition`."""
    has_role = col("role") == role
    return count_if(has_role if condition is None else has_role & condition)


def player_scoreboard(
    ticks: DataFrame, kills: DataFrame, damages: DataFrame
) -> DataFrame:
    """Build the scoreboard for each match, excluding warm-up."""
    enemy_damage = damages.where(is_between_enemies()).select(
        *ROUND_KEY, col("attacker_name").alias("name"), "dmg_health"
    )
    return (
        union_by_name(get_rounds_played(ticks), explode_kill_roles(kills), enemy_damage)
        .where(col("round_num").isNotNull())
        .groupBy("match_key", "name")
        .agg(
            count_role("played").alias("n_rounds"),
            count_role("kill").alias("n_kills"),
            count_role("death").alias("n_deaths"),
            count_role("assist").alias("n_assists"),
            count_role("kill", col("headshot")).alias("n_headshots"),
            sum_health_damage().alias("damage"),
        )
        .where(col("n_rounds") > 0)
        .withColumn("damage_per_round", col("damage") / col("n_rounds"))
    )


def tournament_top_players(kills: DataFrame, n: int = TOP_PLAYERS) -> DataFrame:
    """Return the top `n` players per tournament by kills minus deaths, then kills, then name."""
    totals = (
        explode_kill_roles(kills.where(col("round_num").isNotNull()))
        .where(col("role") != "assist")
        .groupBy(tournament_id(), "name")
        .agg(count_role("kill").alias("n_kills"), count_role("death").alias("n_deaths"))
        .withColumn("kill_diff", col("n_kills") - col("n_deaths"))
    )
    rank_order = [desc("kill_diff"), desc("n_kills"), "name"]
    return top_per_group(totals, ["tournament_id"], rank_order, n, "standing").select(
        "tournament_id", "standing", "name", "n_kills", "n_deaths", "kill_diff"
    )


def opening_duels(kills: DataFrame, rounds: DataFrame) -> DataFrame:
    """Count opening duels won, lost and converted into round wins, by player and side."""
    participants = explode_variants(
        ("name", "side", "won"),
        ("attacker_name", "attacker_side", lit(True)),
        ("victim_name", "victim_side", lit(False)),
    )
    won = col("won")
    return (
        find_opening_kills(kills, rounds)
        .select("winner", participants)
        .where(col("name").isNotNull())
        .groupBy("name", "side")
        .agg(
            count_if(won).alias("duels_won"),
            count_if(~won).alias("duels_lost"),
            (count_if(won) / count("*")).alias("success_rate"),
            count_if(won & (col("side") == col("winner"))).alias("rounds_converted"),
        )
    )


def round_contribution(ticks: DataFrame, kills: DataFrame) -> DataFrame:
    """Compute each player's share of rounds with a kill, assist, survival or traded death (KAST)."""
    traded_deaths = find_trade_kills(kills, by_teammate=False).select(
        *ROUND_KEY, col("victim_name").alias("name"), lit("traded").alias("role")
    )
    kast_flags = {
        "kill": count_role("kill") > 0,
        "assist": count_role("assist") > 0,
        "survived": count_role("death") == 0,
        "traded": count_role("traded") > 0,
    }
    return (
        union_by_name(
            get_rounds_played(ticks), explode_kill_roles(kills), traded_deaths
        )
        .groupBy(*ROUND_KEY, "name")
        .agg(
            count_role("played").alias("played"),
            *(condition.alias(flag) for flag, condition in kast_flags.items()),
        )
        .where(col("played") > 0)
        .groupBy("name")
        .agg(
            count("*").alias("n_rounds"),
            *(count_if(flag).alias(f"{flag}_rounds") for flag in kast_flags),
            (count_if(greatest(*kast_flags)) / count("*")).alias("contribution_rate"),
        )
    )


def query_player_scoreboard(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return kills, deaths, assists, headshots and damage per player and match."""
    return player_scoreboard(
        *read_tables(spark, input_dir, "ticks", "kills", "damages")
    )


def query_tournament_top_players(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the top ten players in each tournament by kills minus deaths."""
    return tournament_top_players(read_table(spark, input_dir, "kills"))


def query_opening_duels(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each player's opening duel record and success rate by side."""
    return opening_duels(*read_tables(spark, input_dir, "kills", "rounds"))


def query_round_contribution(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each player's share of rounds with a kill, assist, survival or traded death (KAST)."""
    return round_contribution(*read_tables(spark, input_dir, "ticks", "kills"))
