"""Consistency checks between telemetry sources that record the same information."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from fragmill.functions.game import ROUND_KEY, TICK_KEY, sum_health_damage, is_non_empty
from fragmill.operators.groups import most_frequent
from fragmill.operators.joins import union_by_name
from fragmill.rules import FLASH_DETONATE, HE_DETONATE, PLAYER_HURT, WEAPON_FIRE
from fragmill.sources.events import (
    filter_events_by_name,
    with_clock_round,
    with_round_number,
)
from fragmill.sources.telemetry import read_tables
from fragmill.tables.rounds import with_winner_team
from fragmill.tables.teams import aggregate_clan_sides


def round_winner_audit(rounds: DataFrame, ticks: DataFrame) -> DataFrame:
    """Compare each won round's credited team with the most frequent clan on the winning side.

    Mismatches occur after overtime side swaps and when a warm-up was played on swapped sides.
    """
    clan_ticks = ticks.where(is_non_empty("team_clan_name")).withColumnRenamed(
        "side", "winner"
    )
    observed = most_frequent(clan_ticks, [*ROUND_KEY, "winner"], "team_clan_name")
    credited = with_winner_team(
        rounds.where(col("winner").isNotNull()), aggregate_clan_sides(ticks)
    )
    return credited.join(observed, [*ROUND_KEY, "winner"], "left").select(
        *ROUND_KEY,
        col("winner_team_name").alias("credited_team"),
        col("team_clan_name").alias("observed_team"),
        (col("winner_team_name") == col("team_clan_name")).alias("agrees"),
    )


def event_round_audit(
    event_log: DataFrame, world_state: DataFrame, rounds: DataFrame
) -> DataFrame:
    """Count how often the round counter agrees with round start ticks, per match and event type."""
    events = filter_events_by_name(event_log, WEAPON_FIRE, HE_DETONATE, FLASH_DETONATE)
    is_same_round = col("round_num") == col("clock_round")
    return (
        with_clock_round(events.select(*TICK_KEY, "event_name"), rounds)
        .transform(with_round_number, world_state)
        .groupBy("match_key", "event_name")
        .agg(
            count("*").alias("n_events"),
            count_if(is_same_round).alias("n_agree"),
            count_if(~is_same_round).alias("n_differ"),
            count_if(is_same_round.isNull()).alias("n_unknown"),
        )
    )


def damage_reconciliation(damages: DataFrame, event_log: DataFrame) -> DataFrame:
    """Return the ticks and attacker-victim pairs where `damages` and the event log differ."""
    hit_key = ["match_key", "tick", "attacker_name", "victim_name"]
    hurt_events = filter_events_by_name(event_log, PLAYER_HURT).withColumnRenamed(
        "user_name", "victim_name"
    )
    in_log = col("in_log")
    return (
        union_by_name(
            damages.select(*hit_key, "dmg_health", lit(False).alias("in_log")),
            hurt_events.select(*hit_key, "dmg_health", lit(True).alias("in_log")),
        )
        .groupBy(*hit_key)
        .agg(
            count_if(~in_log).alias("table_hits"),
            count_if(in_log).alias("log_hits"),
            sum_health_damage(~in_log).alias("table_damage"),
            sum_health_damage(in_log).alias("log_damage"),
        )
        .where(
            (col("table_hits") != col("log_hits"))
            | (col("table_damage") != col("log_damage"))
        )
    )


def query_round_winner_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Check each round's credited team against the clan observed on the winning side."""
    return round_winner_audit(*read_tables(spark, input_dir, "rounds", "ticks"))


def query_event_round_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Check the round numbers of shots and detonations against round start ticks."""
    return event_round_audit(
        *read_tables(spark, input_dir, "event_log", "world_state", "rounds")
    )


def query_damage_reconciliation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Reconcile the damages table with the hit events used for shot and grenade damage."""
    return damage_reconciliation(*read_tables(spark, input_dir, "damages", "event_log"))
