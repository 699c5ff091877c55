"""Weapon usage and accuracy metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    get,
    grouping_id,
    isnan,
    lit,
    percentile_approx,
    when,
)

from fragmill.functions.game import ROUND_KEY, TICK_KEY, tick_block, is_between_enemies
from fragmill.functions.geometry import distance, is_finite, point
from fragmill.operators.joins import merge_join, union_by_name
from fragmill.operators.sequences import with_position_in_run
from fragmill.rules import TICKS_PER_SECOND, WEAPON_FIRE
from fragmill.sources.events import filter_events_by_name
from fragmill.sources.telemetry import read_table, read_tables
from fragmill.tables.matches import with_map_name
from fragmill.tables.shots import ACTION_KEY, opponent_damage, with_aim_and_damage

BURST_GAP_TICKS = TICKS_PER_SECOND // 2
ENGAGEMENT_TICKS = 5 * TICKS_PER_SECOND

RANGE_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error of each quantile is at most 1 / accuracy.
QUANTILE_ACCURACY = 2000


def with_hit_flag(fire_events: DataFrame, damages: DataFrame) -> DataFrame:
    """Add a `hit` column that is true if the shooter damaged an enemy on the shot's tick."""
    hits = (
        damages.where(is_between_enemies() & (col("dmg_health") > 0))
        .select(*TICK_KEY, col("attacker_name").alias("user_name"))
        .distinct()
        .withColumn("hit", lit(True))
    )
    return merge_join(fire_events, hits, ACTION_KEY, "left").fillna({"hit": False})


def _hit_rate_aggregates(is_hit: Column) -> list[Column]:
    return [
        count("*").alias("n_shots"),
        count_if(is_hit).alias("n_hits"),
        (count_if(is_hit) / count("*")).alias("hit_rate"),
    ]


def weapon_accuracy(event_log: DataFrame, player_state: DataFrame) -> DataFrame:
    """Compute hit rate and damage by weapon and by the shooter's flashed and airborne status."""
    flash_duration = col("flash_duration")
    penalty = col("accuracy_penalty")
    fire_events = filter_events_by_name(event_log, WEAPON_FIRE)
    return (
        with_aim_and_damage(
            fire_events, player_state, opponent_damage(event_log, player_state)
        )
        .groupBy(
            "weapon",
            when(~isnan(flash_duration), flash_duration > 0).alias("flashed"),
            "inair",
        )
        .agg(
            *_hit_rate_aggregates(col("damage_dealt") > 0),
            F.sum("damage_dealt").alias("damage"),
            avg(when(is_finite(penalty), penalty)).alias("mean_penalty"),
        )
    )


def compute_spray_accuracy(
    event_log: DataFrame, damages: DataFrame, max_gap: int = BURST_GAP_TICKS
) -> DataFrame:
    """Compute hit rate by weapon and shot number within a burst.

    A burst is a sequence of shots by one player with one weapon, at most `max_gap` ticks apart.
    Duplicate shot events count once.
    """
    fire_events = (
        filter_events_by_name(event_log, WEAPON_FIRE)
        .select(*ACTION_KEY, "weapon")
        .dropna()
    )
    shots = with_hit_flag(fire_events, damages).withColumn("block", tick_block())
    partition_cols = ["user_name", "match_key", "weapon"]
    return (
        with_position_in_run(
            shots, partition_cols, "tick", "block", max_gap, "shot_number"
        )
        .groupBy("weapon", "shot_number")
        .agg(*_hit_rate_aggregates(col("hit")))
    )


def compute_time_to_kill(
    kills: DataFrame, damages: DataFrame, lookback_ticks: int = ENGAGEMENT_TICKS
) -> DataFrame:
    """Compute mean hits and ticks to kill per weapon, over the `lookback_ticks` before each kill.

    Kills and hits are unioned and pre-aggregated per duel and tick, so each kill's hits come from a
    bounded range window over the counts instead of a join.
    """
    duel_key = ["attacker_name", "victim_name", *ROUND_KEY, "weapon"]
    events = union_by_name(
        kills.where(is_between_enemies()).select(
            *duel_key, "tick", lit(True).alias("is_kill")
        ),
        damages.select(*duel_key, "tick", lit(False).alias("is_kill")),
    )
    window = (
        Window.partitionBy(*duel_key)
        .orderBy("tick")
        .rangeBetween(-lookback_ticks, Window.currentRow)
    )
    first_hit_tick = F.min(when(col("hits") > 0, col("tick"))).over(window)
    n_kills = F.sum("kills")
    return (
        events.dropna()
        .groupBy(*duel_key, "tick")
        .agg(
            count_if("is_kill").alias("kills"), count_if(~col("is_kill")).alias("hits")
        )
        .withColumns(
            {
                "n_hits": F.sum("hits").over(window),
                "ticks": col("tick") - first_hit_tick,
            }
        )
        .where((col("kills") > 0) & (col("n_hits") > 0))
        .groupBy("weapon")
        .agg(
            n_kills.alias("n_kills"),
            (F.sum(col("kills") * col("n_hits")) / n_kills).alias("mean_hits"),
            (F.sum(col("kills") * col("ticks")) / n_kills).alias("mean_ticks"),
            F.sum(when(col("ticks") == 0, col("kills")).otherwise(0)).alias(
                "n_instant"
            ),
        )
    )


def weapon_usage_totals(kills: DataFrame, headers: DataFrame) -> DataFrame:
    """Count kills, headshots and distinct killers by map and weapon; `grain` labels subtotals."""
    grains = lit(["map_weapon", "map", "weapon", "all"])
    return (
        with_map_name(kills.where(is_between_enemies()), headers, "left")
        .groupBy("map_name", "weapon", "attacker_name")
        .agg(count("*").alias("n_kills"), count_if("headshot").alias("n_headshots"))
        .cube("map_name", "weapon")
        .agg(
            get(grains, grouping_id().cast("int")).alias("grain"),
            F.sum("n_kills").alias("n_kills"),
            F.sum("n_headshots").alias("n_headshots"),
            count_distinct("attacker_name").alias("n_killers"),
        )
        .select("grain", "map_name", "weapon", "n_kills", "n_headshots", "n_killers")
    )


def approx_hit_distances(damages: DataFrame) -> DataFrame:
    """Estimate distance quantiles of each weapon's hits on enemies, using mergeable sketches."""
    attacker = point("attacker_")
    victim = point("victim_")
    quantiles = percentile_approx(
        distance(attacker, victim), list(RANGE_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        damages.where(col("weapon").isNotNull() & is_between_enemies())
        .where(is_finite(*attacker, *victim))
        .groupBy("weapon")
        .agg(count("*").alias("n_hits"), quantiles.alias("ranges"))
        .select(
            "weapon",
            "n_hits",
            *(col("ranges")[i].alias(name) for i, name in enumerate(RANGE_QUANTILES)),
        )
    )


def query_weapon_accuracy(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute hit rate and damage by weapon and by the shooter's flashed and airborne status."""
    return weapon_accuracy(*read_tables(spark, input_dir, "event_log", "player_state"))


def query_spray_accuracy(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute hit rate by weapon and shot number within a burst."""
    return compute_spray_accuracy(
        *read_tables(spark, input_dir, "event_log", "damages")
    )


def query_time_to_kill(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the mean number of hits and ticks from first hit to kill, by weapon."""
    return compute_time_to_kill(*read_tables(spark, input_dir, "kills", "damages"))


def query_weapon_usage_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count kills, headshots and distinct killers by map and weapon, with totals."""
    return weapon_usage_totals(*read_tables(spark, input_dir, "kills", "headers"))


def query_approx_hit_distances(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate distance quantiles of each weapon's hits on enemies."""
    return approx_hit_distances(read_table(spark, input_dir, "damages"))
