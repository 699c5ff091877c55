"""Tables derived from the kill order within a round: entry kills and alive player counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_subtract

from fragmill.functions.game import ROUND_KEY, tick_block, optional_match_id
from fragmill.operators.groups import first_per_group
from fragmill.operators.joins import union_by_name
from fragmill.operators.sequences import running
from fragmill.rules import CT, TEAM_SIZE, T
from fragmill.sources.telemetry import read_tables

KILL_ORDER = ("tick", "seq")

ENTRY_KILL_COLUMNS = (
    "attacker_team_clan_name",
    "attacker_side",
    "attacker_name",
    "attacker_place",
    "attacker_x",
    "attacker_y",
    "attacker_z",
    "weapon",
    "victim_name",
    "victim_place",
    "victim_x",
    "victim_y",
    "victim_z",
    "tick",
)


def death_indicator(side: str) -> Column:
    """Return 1 if the victim was on `side`, else 0."""
    return col("victim_side").eqNullSafe(side).cast("int")


def get_first_kills(kills: DataFrame) -> DataFrame:
    """Return each round's first kill of any kind. Null rounds form one group per match."""
    return first_per_group(kills, ROUND_KEY, KILL_ORDER)


def with_ticks_after_freeze(kills: DataFrame, rounds: DataFrame) -> DataFrame:
    """Add the round's `freeze_end` and `ticks_after_freeze`, which can be negative or null."""
    return kills.join(
        rounds.select(*ROUND_KEY, "freeze_end"), list(ROUND_KEY), "left"
    ).withColumn("ticks_after_freeze", try_subtract("tick", "freeze_end"))


def entry_kills(kills: DataFrame, rounds: DataFrame) -> DataFrame:
    """Build the `entry_kills` warehouse table: one row per round with at least one kill."""
    first_kills = get_first_kills(kills).select(
        *ROUND_KEY, *ENTRY_KILL_COLUMNS, *optional_match_id(kills)
    )
    return with_ticks_after_freeze(first_kills, rounds)


def with_players_alive(kills: DataFrame, team_size: int = TEAM_SIZE) -> DataFrame:
    """Add the `ct_alive` and `t_alive` counts immediately after each kill.

    Kills on the same tick are applied in sequence, and duplicate kills can make a count negative.
    A warm-up is unbounded in both duration and deaths, so the running sum is computed in tick
    blocks.
    """
    death_indicators = {f"{side}_dead": death_indicator(side) for side in (CT, T)}
    alive_counts = {
        f"{side}_alive": (team_size - col(f"{side}_dead")).cast("int")
        for side in (CT, T)
    }
    return (
        kills.withColumn("block", tick_block())
        .transform(running, ROUND_KEY, KILL_ORDER, "block", F.sum, **death_indicators)
        .withColumns(alive_counts)
        .drop("block", *death_indicators)
    )


def with_initial_alive_counts(
    rounds: DataFrame, team_size: int = TEAM_SIZE
) -> DataFrame:
    """Add `ct_alive` and `t_alive` with their values at round start."""
    return rounds.withColumns({"ct_alive": lit(team_size), "t_alive": lit(team_size)})


def game_state(
    rounds: DataFrame, kills: DataFrame, team_size: int = TEAM_SIZE
) -> DataFrame:
    """Build the `game_state` warehouse table: one row per round start and one after each kill."""
    round_starts = rounds.select(
        *ROUND_KEY, col("start").alias("tick"), *optional_match_id(rounds)
    )
    kill_seq = col("seq").alias("kill_seq")
    post_kill_states = with_players_alive(kills, team_size).select(
        *ROUND_KEY, kill_seq, "tick", "ct_alive", "t_alive", *optional_match_id(kills)
    )
    return union_by_name(
        post_kill_states, with_initial_alive_counts(round_starts, team_size)
    )


def query_entry_kills(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each round's first kill with players, positions, weapon and ticks since freeze end."""
    return entry_kills(*read_tables(spark, input_dir, "kills", "rounds"))


def query_game_state(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the number of players alive per side at each round start and after every kill."""
    return game_state(*read_tables(spark, input_dir, "rounds", "kills"))
