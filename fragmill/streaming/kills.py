"""Streaming tables built from kill events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct

from fragmill.functions.game import ROUND_KEY, is_between_enemies
from fragmill.operators.pruning import filter_by_matches
from fragmill.operators.reshape import explode_variants
from fragmill.rules import CT, TEAM_SIZE, T
from fragmill.runtime import materialize, new_scratch_path
from fragmill.sinks.table import StoredTable
from fragmill.sources.telemetry import read_table
from fragmill.streaming.feeds import (
    Feed,
    StreamingTable,
    start_upsert_stream,
    read_or_empty,
    result_path,
)
from fragmill.tables.kills import KILL_ORDER, death_indicator, with_ticks_after_freeze

# Rows that match on these columns are duplicates of the same kill.
KILL_DEDUP_KEY = (
    "match_key",
    "tick",
    "attacker_name",
    "attacker_side",
    "victim_name",
    "victim_side",
    "headshot",
)


def stream_game_state(
    source: Feed, output_dir: str, team_size: int = TEAM_SIZE
) -> StreamingTable:
    """Upsert one row per round with the players alive per side, kill count and last kill tick."""
    alive_counts = [
        (team_size - F.sum(death_indicator(side))).cast("int").alias(f"{side}_alive")
        for side in (CT, T)
    ]
    round_states_df = (
        source.stream("kills")
        .groupBy(*ROUND_KEY)
        .agg(
            *alive_counts, count("*").alias("n_kills"), F.max("tick").alias("last_tick")
        )
    )
    return start_upsert_stream(source, round_states_df, ROUND_KEY, output_dir)


def stream_entry_kills(source: Feed, output_dir: str) -> StreamingTable:
    """Upsert each round's earliest kill so far, replacing it if an earlier kill arrives late.

    Each micro-batch reads only the rounds of the matches it contains.
    """
    detail_columns = ("attacker_name", "attacker_side", "victim_name", "weapon")
    earliest_kills_df = (
        source.stream("kills")
        .groupBy(*ROUND_KEY)
        .agg(F.min(struct(*KILL_ORDER, *detail_columns)).alias("kill"))
        .select(*ROUND_KEY, "kill.*")
    )
    rounds_df = read_table(source.spark, source.input_dir, "rounds")
    table = StoredTable(source.spark, result_path(output_dir))

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        changed_df = materialize(batch_df, "changed-entries", source.spark)
        entry_kills_df = with_ticks_after_freeze(
            changed_df, filter_by_matches(rounds_df, changed_df)
        )
        source.upsert(table, entry_kills_df.select(*output_columns), ROUND_KEY)

    output_columns = (*ROUND_KEY, "seq", "tick", *detail_columns, "ticks_after_freeze")
    schema = (
        with_ticks_after_freeze(earliest_kills_df, rounds_df)
        .select(*output_columns)
        .schema
    )
    query = source.start(
        earliest_kills_df.writeStream.outputMode("update").foreachBatch(upsert_batch),
        output_dir,
    )
    return StreamingTable(query, lambda: read_or_empty(table, schema))


def stream_player_totals(source: Feed, output_dir: str) -> StreamingTable:
    """Deduplicate kills and upsert each player's career kills, headshots and deaths."""
    attacker_and_victim = explode_variants(
        ("name", "killed", "died"),
        ("attacker_name", is_between_enemies(), lit(False)),
        ("victim_name", lit(False), lit(True)),
    )
    totals_df = (
        source.stream("kills")
        .select(*KILL_DEDUP_KEY)
        .dropDuplicates()
        .select("headshot", attacker_and_victim)
        .where(col("name").isNotNull())
        .groupBy("name")
        .agg(
            count_if("killed").alias("n_kills"),
            count_if(col("killed") & col("headshot")).alias("n_headshots"),
            count_if("died").alias("n_deaths"),
        )
    )
    return start_upsert_stream(source, totals_df, ["name"], output_dir)


def query_stream_game_state(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the number of players alive in each round, computed from the kill stream."""
    return stream_game_state(
        Feed(spark, input_dir), new_scratch_path(spark, "game-state")
    ).result()


def query_stream_entry_kills(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each round's entry kill from the kill stream, accounting for late-arriving kills."""
    return stream_entry_kills(
        Feed(spark, input_dir), new_scratch_path(spark, "entry-kills")
    ).result()


def query_stream_player_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each player's career totals from a kill stream that may contain duplicates."""
    return stream_player_totals(
        Feed(spark, input_dir), new_scratch_path(spark, "totals")
    ).result()
