"""High-explosive (HE) grenade and flashbang tables, including smokes popped by HE blasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, lit

from fragmill.functions.game import optional_match_id
from fragmill.functions.geometry import is_finite, is_within, point
from fragmill.operators.groups import deduplicate_events
from fragmill.operators.joins import interval_join, merge_join
from fragmill.rules import FLASH_DETONATE, HE_DETONATE, HE_WEAPON, SMOKE_RADIUS
from fragmill.sources.events import filter_events_by_name, with_round_number
from fragmill.sources.telemetry import read_tables
from fragmill.tables.shots import ACTION_KEY, opponent_damage, with_damage_dealt

SMOKE_INTERVAL_COLUMNS = ("match_key", "start_tick", "end_tick")


def get_blast_points(events: DataFrame) -> DataFrame:
    """Return the tick, thrower and position of each HE grenade detonation."""
    return filter_events_by_name(events, HE_DETONATE).select(
        *ACTION_KEY, "seq", *point()
    )


def get_smoke_clouds(smokes: DataFrame) -> DataFrame:
    """Return the active interval and position of each smoke with finite coordinates."""
    return smokes.where(is_finite(*point())).select(
        *SMOKE_INTERVAL_COLUMNS, "seq", *point()
    )


def join_active_smokes(events: DataFrame, clouds: DataFrame) -> DataFrame:
    """Join each event to the smokes active at its tick, adding `smoke_seq`, `smoke_x` and so on.

    The join ignores round numbers, and a smoke with no recorded end is never active.
    """
    rename_map = {
        column: f"smoke_{column}"
        for column in clouds.columns
        if column not in SMOKE_INTERVAL_COLUMNS
    }
    return interval_join(events, clouds.withColumnsRenamed(rename_map), ["match_key"])


def find_blasts_in_smokes(
    blasts: DataFrame, clouds: DataFrame, radius: float = SMOKE_RADIUS
) -> DataFrame:
    """Return one row per blast and active smoke whose centre is less than `radius` away."""
    return join_active_smokes(blasts, clouds).where(
        is_within(point(), point("smoke_"), radius)
    )


def smoke_pops(
    events: DataFrame, smokes: DataFrame, radius: float = SMOKE_RADIUS
) -> DataFrame:
    """Count the popped smokes (`n_smokes`) per tick and thrower with a blast inside a smoke."""
    return (
        find_blasts_in_smokes(
            deduplicate_events(get_blast_points(events)),
            get_smoke_clouds(smokes),
            radius,
        )
        .groupBy("match_key", "tick", "user_name")
        .agg(count_distinct("smoke_seq").alias("n_smokes"))
    )


def compute_grenade_damage(event_log: DataFrame, player_state: DataFrame) -> DataFrame:
    """Compute `opponent_damage` for HE grenade hits only."""
    return opponent_damage(event_log.where(col("weapon") == HE_WEAPON), player_state)


def get_detonations(event_log: DataFrame, world_state: DataFrame) -> DataFrame:
    """Return the HE grenade and flashbang detonation events with `round_num` added."""
    return with_round_number(
        filter_events_by_name(event_log, HE_DETONATE, FLASH_DETONATE), world_state
    )


def enrich_blasts(
    events: DataFrame,
    damage: DataFrame,
    smokes: DataFrame,
    radius: float = SMOKE_RADIUS,
) -> DataFrame:
    """Return the HE blasts in `events` with `damage_dealt` and `smoke_popped` added.

    `damage` is the output of `opponent_damage`. Both columns are keyed by thrower and tick, so a
    player's simultaneous blasts share the same values.
    """
    blasts = with_damage_dealt(
        filter_events_by_name(events, HE_DETONATE), damage, "he_damage"
    )
    pops = smoke_pops(events, smokes, radius).select(
        *ACTION_KEY, lit(True).alias("smoke_popped")
    )
    return merge_join(blasts, pops, ACTION_KEY, "left").fillna({"smoke_popped": False})


def he_grenades(
    detonations: DataFrame,
    damage: DataFrame,
    smokes: DataFrame,
    radius: float = SMOKE_RADIUS,
) -> DataFrame:
    """Build the `he_grenades` warehouse table from `get_detonations` and `opponent_damage`."""
    blasts = enrich_blasts(detonations, damage, smokes, radius)
    return _select_output_columns(blasts, "damage_dealt", "smoke_popped")


def flashbangs(detonations: DataFrame) -> DataFrame:
    """Build the `flashbangs` warehouse table from the output of `get_detonations`."""
    return _select_output_columns(filter_events_by_name(detonations, FLASH_DETONATE))


def _select_output_columns(detonations: DataFrame, *extra_columns: str) -> DataFrame:
    return detonations.select(
        "match_key",
        "seq",
        "round_num",
        "tick",
        col("user_name").alias("thrower_name"),
        *extra_columns,
        *(col(axis).alias(f"detonation_{axis}") for axis in "xyz"),
        *optional_match_id(detonations),
    )


def query_smoke_pops(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the ticks and throwers whose HE grenade detonated inside an active smoke."""
    return smoke_pops(*read_tables(spark, input_dir, "event_log", "smokes"))


def query_he_damage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the HE grenade damage dealt to opponents per thrower and tick."""
    event_log, player_state = read_tables(spark, input_dir, "event_log", "player_state")
    return compute_grenade_damage(event_log, player_state).drop("he_damage")


def query_he_grenades(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return every HE grenade detonation with its damage and whether it popped a smoke."""
    table_names = ("event_log", "player_state", "world_state", "smokes")
    event_log, player_state, world_state, smokes = read_tables(
        spark, input_dir, *table_names
    )
    return he_grenades(
        get_detonations(event_log, world_state),
        compute_grenade_damage(event_log, player_state),
        smokes,
    )


def query_flashbangs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return every flashbang detonation with its round, thrower and position."""
    return flashbangs(
        get_detonations(*read_tables(spark, input_dir, "event_log", "world_state"))
    )
