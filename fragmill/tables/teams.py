"""Teams and lineups of each match, derived from its player snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    dense_rank,
    first,
    min_by,
    row_number,
    when,
)

from fragmill.functions.game import ROUND_KEY, is_non_empty, is_side
from fragmill.sources.telemetry import downcast_equipment, read_table


def aggregate_clan_sides(ticks: DataFrame) -> DataFrame:
    """Aggregate the snapshots to one row per match, `clan` and `side`.

    `first_seq` is the group's lowest `seq`, and `equip_overflow` flags any equipment value that
    overflows 16 bits; `clan` is null for snapshots without a clan name. All match-level queries on
    `ticks` use this small aggregate, which avoids sorting or shuffling the largest table.
    """
    clan = when(is_non_empty("team_clan_name"), col("team_clan_name"))
    return (
        downcast_equipment(ticks)
        .groupBy("match_key", clan.alias("clan"), "side")
        .agg(
            F.min("seq").alias("first_seq"),
            F.max("equip_overflow").alias("equip_overflow"),
        )
    )


def get_valid_teams(clan_sides: DataFrame) -> DataFrame:
    """Return the distinct clan names of each match.

    If a match has at least two, the first two in sort order get `team_number` 1 and 2.
    """
    match_window = Window.partitionBy("match_key")
    n_teams = count("*").over(match_window)
    clan_rank = row_number().over(match_window.orderBy("clan"))
    clans = (
        clan_sides.where(col("clan").isNotNull()).select("match_key", "clan").distinct()
    )
    return clans.select(
        "match_key",
        col("clan").alias("team_clan_name"),
        n_teams.alias("n_teams"),
        when((n_teams >= 2) & (clan_rank <= 2), clan_rank).alias("team_number"),
    )


def summarise_matches(clan_sides: DataFrame) -> DataFrame:
    """Return each match's first two clans by name (`team1`, `team2`) and `equip_overflow` flag."""
    clan_name_window = Window.partitionBy("match_key").orderBy(asc_nulls_last("clan"))
    return (
        clan_sides.withColumn("number", dense_rank().over(clan_name_window))
        .groupBy("match_key")
        .agg(
            F.min("clan").alias("team1"),
            F.min(when(col("number") == 2, col("clan"))).alias("team2"),
            F.max("equip_overflow").alias("equip_overflow"),
        )
    )


def get_starting_sides(clan_sides: DataFrame) -> DataFrame:
    """Return each match's first two clans seen (`team_a`, `team_b`) and A's starting `side_a`."""
    first_seen_window = Window.partitionBy("match_key").orderBy("first_seq")
    opponent_first_seq = when(col("clan") != col("team_a"), col("first_seq"))
    return (
        clan_sides.where(col("clan").isNotNull())
        .withColumns(
            {
                "team_a": first("clan").over(first_seen_window),
                "side_a": first("side").over(first_seen_window),
            }
        )
        .groupBy("match_key", "team_a", "side_a")
        .agg(min_by("clan", opponent_first_seq).alias("team_b"))
    )


def get_lineups(ticks: DataFrame) -> DataFrame:
    """Return the distinct player names per round and `side`, excluding null rounds and names."""
    is_playing = (
        is_side("side") & col("round_num").isNotNull() & col("name").isNotNull()
    )
    return ticks.where(is_playing).select(*ROUND_KEY, "side", "name").distinct()


def query_valid_teams(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each match's clan names, numbering the two that are selected as its teams."""
    return get_valid_teams(aggregate_clan_sides(read_table(spark, input_dir, "ticks")))


def query_team_pair(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the two teams of every match that has at least two clans."""
    summaries = summarise_matches(
        aggregate_clan_sides(read_table(spark, input_dir, "ticks"))
    )
    return summaries.where(col("team2").isNotNull()).select(
        "match_key", "team1", "team2"
    )
