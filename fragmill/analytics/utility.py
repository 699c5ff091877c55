"""Grenade usage and effectiveness metrics for smokes, infernos, HE grenades and flashes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, desc, explode, lit, when

from fragmill.functions.game import (
    ROUND_KEY,
    TICK_KEY,
    sum_health_damage,
    is_between_enemies,
    opposite_side,
)
from fragmill.functions.geometry import (
    grid_cell,
    is_finite,
    is_near_segment,
    is_within,
    point,
)
from fragmill.operators.groups import first_per_group, deduplicate_events
from fragmill.operators.joins import interval_join, lookback_join, union_by_name
from fragmill.operators.reshape import explode_variants
from fragmill.rules import (
    FIRE_WEAPON,
    FLASH_DETONATE,
    HE_DETONATE,
    SIDES,
    SMOKE_RADIUS,
    TICKS_PER_SECOND,
)
from fragmill.sources.events import filter_events_by_name, with_user_side
from fragmill.sources.telemetry import read_tables
from fragmill.tables.grenades import (
    get_detonations,
    compute_grenade_damage,
    enrich_blasts,
    get_smoke_clouds,
    join_active_smokes,
)
from fragmill.tables.matches import with_map_name
from fragmill.tables.shots import ACTION_KEY

BLAST_CELL_SIZE = 256
FLASH_FOLLOW_UP_TICKS = 3 * TICKS_PER_SECOND
FLASH_RADIUS = 1000.0


def utility_per_round(
    rounds: DataFrame,
    smokes: DataFrame,
    infernos: DataFrame,
    event_log: DataFrame,
    player_state: DataFrame,
    world_state: DataFrame,
) -> DataFrame:
    """Count the grenades of each type used per round and side, and flag whether the side won."""
    side_key = [*ROUND_KEY, "side"]

    def select_with_kind(grenades: DataFrame, kind: str) -> DataFrame:
        return grenades.select(
            *ROUND_KEY, col("thrower_side").alias("side"), lit(kind).alias("kind")
        )

    detonations = with_user_side(
        get_detonations(event_log, world_state), player_state
    ).select(*side_key, col("event_name").alias("kind"))
    kinds = {
        "n_smokes": "smoke",
        "n_infernos": "fire",
        "n_he": HE_DETONATE,
        "n_flashes": FLASH_DETONATE,
    }
    grenade_counts = (
        union_by_name(
            select_with_kind(smokes, "smoke"),
            select_with_kind(infernos, "fire"),
            detonations,
        )
        .groupBy(*side_key)
        .agg(
            *(count_if(col("kind") == kind).alias(name) for name, kind in kinds.items())
        )
    )
    return (
        rounds.withColumn("side", explode(lit(list(SIDES))))
        .select(*side_key, (col("winner") == col("side")).alias("won"))
        .join(grenade_counts, side_key, "left")
        .fillna(0, list(kinds))
    )


def he_target_spots(
    event_log: DataFrame,
    player_state: DataFrame,
    smokes: DataFrame,
    headers: DataFrame,
    cell_size: float = BLAST_CELL_SIZE,
) -> DataFrame:
    """Aggregate HE grenade detonations, damage and smoke pops per map grid cell."""
    blasts = enrich_blasts(
        event_log, compute_grenade_damage(event_log, player_state), smokes
    )
    return (
        with_map_name(blasts.where(is_finite(*point(axes="xy"))), headers)
        .groupBy("map_name", *grid_cell(cell_size))
        .agg(
            count("*").alias("n_blasts"),
            count_if(col("damage_dealt") > 0).alias("n_damaging"),
            count_if("smoke_popped").alias("n_popped"),
            avg("damage_dealt").alias("mean_damage"),
        )
    )


def compute_flash_followup_kills(
    event_log: DataFrame,
    player_state: DataFrame,
    kills: DataFrame,
    window_ticks: int = FLASH_FOLLOW_UP_TICKS,
    radius: float = FLASH_RADIUS,
) -> DataFrame:
    """Count each player's flashes and their side's kills near the detonation within `window_ticks`.

    A flash with several such kills, or a kill after several of a player's flashes, counts once.
    """
    flash_events = with_user_side(
        filter_events_by_name(event_log, FLASH_DETONATE), player_state
    )
    flashes = deduplicate_events(
        flash_events.dropna(subset="side").select(*ACTION_KEY, "side", "seq", *point())
    )
    enemy_kills = kills.where(col("victim_side") == opposite_side(col("attacker_side")))
    deduped_kills = deduplicate_events(
        enemy_kills.select(*TICK_KEY, "attacker_side", "seq", *point("victim_"))
    ).withColumnsRenamed(
        {
            "attacker_side": "side",
            "tick": "kill_tick",
            "seq": "kill_seq",
            "n_copies": "kill_copies",
        }
    )

    is_near = is_within(point(), point("victim_"), radius)
    exploded_metrics = explode_variants(
        ("figure", "seq", "n"),
        (lit("n_flashes"), "seq", "n_copies"),
        (when(is_near, "n_followed"), "seq", "n_copies"),
        (when(is_near, "n_kills"), "kill_seq", "kill_copies"),
    )
    totals = (
        F.sum(when(col("figure") == metric, col("n")).otherwise(0)).alias(metric)
        for metric in ("n_flashes", "n_followed", "n_kills")
    )
    return (
        lookback_join(
            flashes,
            deduped_kills,
            ["match_key", "side"],
            "kill_tick",
            window_ticks,
            how="left",
        )
        .select("match_key", col("user_name").alias("thrower_name"), exploded_metrics)
        .distinct()
        .groupBy("thrower_name")
        .agg(*totals)
    )


def find_kills_through_smoke(
    kills: DataFrame, smokes: DataFrame, radius: float = SMOKE_RADIUS
) -> DataFrame:
    """Return kills whose line of fire crossed an active smoke, with the number of smokes crossed."""
    attacker = point("attacker_")
    victim = point("victim_")
    centre = point("smoke_")
    kill_cols = ["match_key", "seq", "tick", "attacker_name", "victim_name", "weapon"]
    valid_kills = kills.where(is_finite(*attacker, *victim)).select(
        *kill_cols, *attacker, *victim
    )
    return (
        join_active_smokes(valid_kills, deduplicate_events(get_smoke_clouds(smokes)))
        .where(is_near_segment(centre, attacker, victim, radius))
        .groupBy(*kill_cols)
        .agg(F.sum("smoke_n_copies").alias("n_smokes"))
    )


def attribute_inferno_damage(infernos: DataFrame, damages: DataFrame) -> DataFrame:
    """Return each inferno with its hit count and damage, split into enemy and friendly damage.

    When a thrower's infernos overlap in time, damage is attributed to the one that started last.
    """
    damage_key = ["tick", "match_key", "thrower_name"]
    metrics = {
        "n_hits": count("*"),
        "enemy_damage": sum_health_damage(is_between_enemies()),
        "own_damage": sum_health_damage(~is_between_enemies()),
    }
    fire_damage = (
        damages.where(col("weapon") == FIRE_WEAPON)
        .withColumnRenamed("attacker_name", "thrower_name")
        .groupBy(*damage_key)
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
    )
    intervals = infernos.select(
        "match_key", "thrower_name", "seq", "start_tick", "end_tick"
    )
    candidates = interval_join(
        fire_damage, deduplicate_events(intervals), ["match_key", "thrower_name"]
    )
    damage_per_inferno = (
        first_per_group(candidates, damage_key, [desc("start_tick"), desc("seq")])
        .groupBy("match_key", "seq")
        .agg(*(F.sum(name).alias(name) for name in metrics))
    )
    return (
        infernos.select("match_key", "seq", "round_num", "thrower_name")
        .join(damage_per_inferno, ["match_key", "seq"], "left")
        .fillna(0, list(metrics))
    )


def query_utility_per_round(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the smokes, infernos, HE grenades and flashes used per round and side."""
    tables = (
        "rounds",
        "smokes",
        "infernos",
        "event_log",
        "player_state",
        "world_state",
    )
    return utility_per_round(*read_tables(spark, input_dir, *tables))


def query_he_target_spots(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate HE grenade damage and detonations inside smokes per map grid cell."""
    return he_target_spots(
        *read_tables(spark, input_dir, "event_log", "player_state", "smokes", "headers")
    )


def query_flash_followup_kills(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count each player's flashes and the follow-up kills near the detonation."""
    return compute_flash_followup_kills(
        *read_tables(spark, input_dir, "event_log", "player_state", "kills")
    )


def query_kills_through_smoke(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find kills whose line of fire passed through an active smoke."""
    return find_kills_through_smoke(*read_tables(spark, input_dir, "kills", "smokes"))


def query_inferno_damage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Attribute fire damage to the inferno that caused it."""
    return attribute_inferno_damage(
        *read_tables(spark, input_dir, "infernos", "damages")
    )
