"""Filter the event log and enrich events with the state at their tick.

State tables may contain duplicate keys. They are deduplicated before joining, so a join never
duplicates or drops events. Joins are partitioned by tick block to avoid skew from long matches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, try_add

from fragmill.functions.game import TICK_KEY, tick_block, team_name_to_side
from fragmill.functions.names import quote_identifiers
from fragmill.operators.clock import copartition_by_tick, get_tick_key
from fragmill.operators.joins import merge_join, union_by_name
from fragmill.operators.sequences import running
from fragmill.rules import (
    BOMB_PLANTED,
    FLASH_DETONATE,
    HE_DETONATE,
    PLAYER_HURT,
    WEAPON_FIRE,
)
from fragmill.sources.telemetry import read_tables

AIM_PROPERTIES = ("accuracy_penalty", "flash_duration", "is_airborne")

EVENT_COLUMNS = (
    "match_key",
    "seq",
    "tick",
    "event_name",
    "user_name",
    "attacker_name",
    "weapon",
    "dmg_health",
    "x",
    "y",
    "z",
)


def filter_events_by_name(event_log: DataFrame, *names: str) -> DataFrame:
    """Return the events whose name exactly matches one of `names`."""
    return event_log.where(col("event_name").isin(*names))


def get_plant_events(event_log: DataFrame) -> DataFrame:
    """Return bomb plants with the planter and location, or an empty DataFrame if there are none."""
    return filter_events_by_name(event_log, BOMB_PLANTED).select(
        "match_key", "seq", "tick", "user_name", "user_side", "user_place"
    )


def with_rounds_played(events: DataFrame, world_state: DataFrame) -> DataFrame:
    """Add `total_rounds_played` as of each event's tick, null if it was not recorded."""
    state_df, events_df = copartition_by_tick(world_state, events)
    join_key = get_tick_key(state_df)
    output_col = "total_rounds_played"
    rounds_played = state_df.groupBy(*join_key).agg(F.min(output_col).alias(output_col))
    return merge_join(events_df, rounds_played, join_key, "left").select(
        *quote_identifiers(events.columns), output_col
    )


def with_round_number(events: DataFrame, world_state: DataFrame) -> DataFrame:
    """Add `round_num` from the match's round counter, without validating it against `rounds`."""
    return (
        with_rounds_played(events, world_state)
        .withColumn("round_num", try_add("total_rounds_played", lit(1)))
        .drop("total_rounds_played")
    )


def with_clock_round(events: DataFrame, rounds: DataFrame) -> DataFrame:
    """Add `clock_round`, the latest round that started at or before each event's tick."""
    round_starts = rounds.where(col("start").isNotNull()).select(
        "match_key",
        col("start").alias("tick"),
        struct("start", "round_num").alias("_opens"),
    )
    starts_first_order = ["tick", col("_opens").isNull()]
    return (
        union_by_name(events, round_starts)
        .withColumn("_block", tick_block())
        .transform(
            running,
            ["match_key"],
            starts_first_order,
            "_block",
            F.max,
            _open=col("_opens"),
        )
        .where(col("_opens").isNull())
        .select(*events.columns, col("_open.round_num").alias("clock_round"))
    )


def with_player_property(
    events: DataFrame, player_state: DataFrame, role: str, property_name: str
) -> DataFrame:
    """Add `<role>_<property_name>`, a property of the event's `user` or `attacker` at its tick.

    Conflicting state rows resolve to the minimum non-null value. Spark needs a sort aggregate for
    the minimum of a string, so the state is shuffled first and the join reuses that sort. The
    shuffle does not depend on the role, so a join for a second role can reuse it.
    """
    state_df, events_df = copartition_by_tick(player_state, events)
    join_key = [*get_tick_key(state_df), f"{role}_name"]
    output_col = f"{role}_{property_name}"
    property_df = (
        state_df.groupBy(*get_tick_key(state_df), "name")
        .agg(F.min(property_name))
        .toDF(*join_key, output_col)
    )
    return merge_join(events_df, property_df, join_key, "left").select(
        *quote_identifiers(events.columns), output_col
    )


def with_team_names(hits: DataFrame, player_state: DataFrame) -> DataFrame:
    """Add the victim's `user_team_name` and the `attacker_team_name` to hit events."""
    state_df, hits_df = copartition_by_tick(player_state, hits)
    with_victim_team = with_player_property(hits_df, state_df, "user", "team_name")
    return with_player_property(
        with_victim_team, state_df, "attacker", "team_name"
    ).select(*quote_identifiers(hits.columns), "user_team_name", "attacker_team_name")


def with_user_side(events: DataFrame, player_state: DataFrame) -> DataFrame:
    """Add the `side` that the event's user was playing on, or null if it is unknown."""
    return (
        with_player_property(events, player_state, "user", "team_name")
        .withColumn("side", team_name_to_side("user_team_name"))
        .drop("user_team_name")
    )


def select_events(
    event_log: DataFrame, player_state: DataFrame, world_state: DataFrame
) -> DataFrame:
    """Return shots, hits and detonations, enriched with the state relevant to each event type.

    Shots get the round counter, hits get both players' teams, and detonations get the round counter
    and the thrower's location. Each type goes through only its own joins; other columns are null.
    """
    events = event_log.select(*EVENT_COLUMNS)
    detonations = with_player_property(
        filter_events_by_name(events, HE_DETONATE, FLASH_DETONATE),
        player_state,
        "user",
        "last_place_name",
    )
    return union_by_name(
        with_rounds_played(
            union_by_name(filter_events_by_name(events, WEAPON_FIRE), detonations),
            world_state,
        ),
        with_team_names(filter_events_by_name(events, PLAYER_HURT), player_state),
    ).select(
        *EVENT_COLUMNS,
        "total_rounds_played",
        "user_team_name",
        "attacker_team_name",
        "user_last_place_name",
    )


def state_at_shots(player_state: DataFrame, event_log: DataFrame) -> DataFrame:
    """Return the aim state of all recorded players, not just shooters, at each tick with a shot."""
    shot_ticks = filter_events_by_name(event_log, WEAPON_FIRE).select(*TICK_KEY)
    return merge_join(player_state, shot_ticks, TICK_KEY, "left_semi").select(
        "match_key", "tick", "name", *AIM_PROPERTIES
    )


def query_select_events(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return shots, hits and detonations with the player and match state at their tick."""
    return select_events(
        *read_tables(spark, input_dir, "event_log", "player_state", "world_state")
    )


def query_state_at_shots(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return every player's aim state at each tick where a shot was fired."""
    return state_at_shots(*read_tables(spark, input_dir, "player_state", "event_log"))
