"""Shots and the damage they dealt.

The event log does not link hits to shots, so they are joined on player and tick.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, try_sum, when

from fragmill.functions.game import TICK_KEY, optional_match_id, coalesce_zero
from fragmill.operators.clock import TASK_COLUMN, copartition_by_tick, get_tick_key
from fragmill.operators.joins import merge_join
from fragmill.rules import HE_WEAPON, PLAYER_HURT, WEAPON_FIRE
from fragmill.sources.events import (
    AIM_PROPERTIES,
    filter_events_by_name,
    with_round_number,
    with_team_names,
)
from fragmill.sources.telemetry import read_tables

# Composite key that identifies a player at a given tick of a match.
ACTION_KEY = (*TICK_KEY, "user_name")


def opponent_damage(event_log: DataFrame, player_state: DataFrame) -> DataFrame:
    """Sum `damage_dealt` to opponents, and its `he_damage` portion, per tick and attacker.

    Hits count only if both players' teams are known and differ. Damage is not capped at the
    victim's health. A sum that overflows 64 bits is null, so a corrupt match cannot fail the job.
    """
    damage = coalesce_zero("dmg_health")
    he_damage = when(col("weapon") == HE_WEAPON, damage).otherwise(0)
    state, hits = copartition_by_tick(
        player_state, filter_events_by_name(event_log, PLAYER_HURT)
    )
    return (
        with_team_names(hits, state)
        .where(col("attacker_team_name") != col("user_team_name"))
        .groupBy(*get_tick_key(hits), "attacker_name")
        .agg(
            try_sum(damage).alias("damage_dealt"), try_sum(he_damage).alias("he_damage")
        )
        .drop(TASK_COLUMN)
    )


def with_damage_dealt(
    events: DataFrame, damage: DataFrame, damage_column: str = "damage_dealt"
) -> DataFrame:
    """Add `damage_dealt`: `damage_column` of `opponent_damage` for the user and tick, else 0."""
    join_key = [*get_tick_key(events), "user_name"]
    nonzero_damage = damage.where(col(damage_column) != 0).select(
        *get_tick_key(events), "attacker_name", damage_column
    )
    return merge_join(
        events, nonzero_damage.toDF(*join_key, "damage_dealt"), join_key, "left"
    ).withColumn("damage_dealt", coalesce_zero("damage_dealt"))


def get_aim_state(player_state: DataFrame) -> DataFrame:
    """Return `accuracy_penalty`, `flash_duration` and `inair`, keyed by tick and `user_name`."""
    return player_state.select(
        *get_tick_key(player_state), "name", *AIM_PROPERTIES
    ).withColumnsRenamed({"name": "user_name", "is_airborne": "inair"})


def with_aim_and_damage(
    fire_events: DataFrame, player_state: DataFrame, damage: DataFrame
) -> DataFrame:
    """Add the shooter's aim state and `damage_dealt` to weapon fire events.

    A shot appears once per matching state row, or once with null state if there is none.
    """
    state, partitioned_events, damage = copartition_by_tick(
        player_state, fire_events, damage
    )
    with_aim = merge_join(
        partitioned_events,
        get_aim_state(state),
        [*get_tick_key(state), "user_name"],
        "left",
    )
    enriched = with_damage_dealt(with_aim, damage)
    return (
        enriched if TASK_COLUMN in fire_events.columns else enriched.drop(TASK_COLUMN)
    )


def shots(
    event_log: DataFrame,
    player_state: DataFrame,
    world_state: DataFrame,
    damage: DataFrame,
) -> DataFrame:
    """Build the `shots` warehouse table from `opponent_damage`, including knife swings and throws."""
    fire_events = filter_events_by_name(event_log, WEAPON_FIRE)
    players, world, fire_events, damage = copartition_by_tick(
        player_state, world_state, fire_events, damage
    )
    return with_round_number(
        with_aim_and_damage(fire_events, players, damage), world
    ).select(
        "match_key",
        "seq",
        "round_num",
        "tick",
        "user_name",
        "accuracy_penalty",
        "flash_duration",
        "inair",
        "weapon",
        "damage_dealt",
        *optional_match_id(event_log),
    )


def query_opponent_damage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the damage dealt to opponents per attacker and tick."""
    return opponent_damage(*read_tables(spark, input_dir, "event_log", "player_state"))


def query_shots(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return every shot with its round, the shooter's state and the damage dealt."""
    event_log, player_state, world_state = read_tables(
        spark, input_dir, "event_log", "player_state", "world_state"
    )
    return shots(
        event_log, player_state, world_state, opponent_damage(event_log, player_state)
    )
