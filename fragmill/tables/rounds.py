"""Round enrichment: winning team, equipment value per side and corrected bomb site."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from fragmill.functions.game import ROUND_KEY, TICK_KEY, is_side, coalesce_zero
from fragmill.functions.names import quote_identifiers
from fragmill.operators.groups import most_frequent
from fragmill.operators.joins import lookup
from fragmill.rules import HALF_LENGTH, SIDES, T
from fragmill.sources.events import get_plant_events
from fragmill.sources.telemetry import read_tables
from fragmill.tables.teams import aggregate_clan_sides, get_starting_sides

EQUIPMENT_COLUMNS = tuple(f"{side}_equip_value" for side in SIDES)


def filter_decided_rounds(rounds: DataFrame) -> DataFrame:
    """Keep the rounds whose `winner` is one of the two sides."""
    return rounds.where(is_side("winner"))


def team_a_won(half_length: int = HALF_LENGTH) -> Column:
    """Return whether the round was won by the team that started on `side_a`.

    Assumes that sides swap once, at half time. Overtime swaps are not modelled; the round winner
    audit reports where this credits the wrong team. Evaluates to false if a side is unknown.
    """
    winner_is_side_a = col("winner") == col("side_a")
    in_first_half = col("round_num") <= half_length
    return coalesce(winner_is_side_a == in_first_half, lit(False))


def with_winner_team(
    rounds: DataFrame, clan_sides: DataFrame, half_length: int = HALF_LENGTH
) -> DataFrame:
    """Add `winner_team_name`. Any round that team A did not win is attributed to team B."""
    winner = when(team_a_won(half_length), col("team_a")).otherwise(col("team_b"))
    return lookup(rounds, get_starting_sides(clan_sides), ["match_key"], "left").select(
        *quote_identifiers(rounds.columns), winner.alias("winner_team_name")
    )


def with_equipment(rounds: DataFrame, ticks: DataFrame) -> DataFrame:
    """Add `t_equip_value` and `ct_equip_value`, null for a side without a snapshot.

    A snapshot is included if its tick matches any freeze end in its match, and is attributed to
    its own `round_num`. Values are summed per tick before the semi join on freeze ends, so only a
    tenth of the rows are shuffled. If `rounds` can be broadcast, Spark pushes the semi join below
    the aggregation instead.
    """
    freeze_ends = rounds.select("match_key", col("freeze_end").alias("tick"))
    side_totals = [
        F.sum(when(col("side") == side, coalesce_zero("current_equip_value"))).alias(
            column
        )
        for side, column in zip(SIDES, EQUIPMENT_COLUMNS, strict=True)
    ]
    equipment = (
        ticks.groupBy(*ROUND_KEY, "tick")
        .agg(*side_totals)
        .join(freeze_ends, list(TICK_KEY), "left_semi")
        .groupBy(*ROUND_KEY)
        .agg(*(F.sum(column).alias(column) for column in EQUIPMENT_COLUMNS))
    )
    return rounds.join(equipment, list(ROUND_KEY), "left")


def with_bomb_site(rounds: DataFrame, event_log: DataFrame) -> DataFrame:
    """Replace the decoder's inferred `bomb_site` with the most frequent place in the plant events.

    Only T-side events on the round's plant tick are used. If there are none, the site is null.
    """
    plants = (
        get_plant_events(event_log)
        .where(col("user_side") == T)
        .withColumnsRenamed({"tick": "bomb_plant", "user_place": "bomb_site"})
    )
    plant_key = ["match_key", "bomb_plant"]
    sites = most_frequent(plants, plant_key, "bomb_site")
    return lookup(rounds.drop("bomb_site"), sites, plant_key, "left")


def enriched_rounds(
    rounds: DataFrame,
    ticks: DataFrame,
    event_log: DataFrame,
    clan_sides: DataFrame,
    half_length: int = HALF_LENGTH,
) -> DataFrame:
    """Build the `rounds` warehouse table: every round with its winner, equipment and bomb site."""
    rounds_with_winner = with_winner_team(
        with_equipment(rounds, ticks), clan_sides, half_length
    )
    passthrough_columns = quote_identifiers(rounds.drop("bomb_site").columns)
    return with_bomb_site(rounds_with_winner, event_log).select(
        *passthrough_columns, "winner_team_name", *EQUIPMENT_COLUMNS, "bomb_site"
    )


def query_round_winner(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return every round with the name of the winning team."""
    rounds, ticks = read_tables(spark, input_dir, "rounds", "ticks")
    return with_winner_team(rounds, aggregate_clan_sides(ticks))


def query_round_equipment(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return every round with both sides' equipment value at freeze end."""
    return with_equipment(*read_tables(spark, input_dir, "rounds", "ticks"))


def query_bomb_sites(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return every round with its bomb site corrected from the plant events."""
    return with_bomb_site(*read_tables(spark, input_dir, "rounds", "event_log"))


def query_enriched_rounds(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return every round with its winning team, equipment values and corrected bomb site."""
    rounds, ticks, event_log = read_tables(
        spark, input_dir, "rounds", "ticks", "event_log"
    )
    return enriched_rounds(rounds, ticks, event_log, aggregate_clan_sides(ticks))
