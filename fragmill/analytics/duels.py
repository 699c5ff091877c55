"""Detection of multi-kills, trade kills and clutches within a round."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_list,
    count,
    count_if,
    desc,
    last,
    lit,
    struct,
    when,
)

from fragmill.analytics.outcomes import compute_kill_states
from fragmill.functions.game import ROUND_KEY, is_between_enemies, is_side
from fragmill.operators.groups import first_per_group
from fragmill.operators.reshape import explode_variants
from fragmill.rules import CT, TICKS_PER_SECOND
from fragmill.sources.telemetry import read_table, read_tables
from fragmill.tables.kills import KILL_ORDER
from fragmill.tables.teams import get_lineups

MULTI_KILL_THRESHOLD = 3
TRADE_WINDOW_TICKS = 5 * TICKS_PER_SECOND


def multi_kills(kills: DataFrame, min_kills: int = MULTI_KILL_THRESHOLD) -> DataFrame:
    """Return one row per round and player who killed at least `min_kills` distinct opponents."""
    dedup_key = [*ROUND_KEY, "attacker_name", "victim_name"]
    return (
        first_per_group(
            kills.where(is_between_enemies()).dropna(subset=dedup_key),
            dedup_key,
            KILL_ORDER,
        )
        .groupBy(*ROUND_KEY, "attacker_name")
        .agg(
            count("*").alias("n_kills"),
            count_if("headshot").alias("n_headshots"),
            F.min("tick").alias("first_tick"),
            F.max("tick").alias("last_tick"),
        )
        .where(col("n_kills") >= min_kills)
    )


def find_trade_kills(
    kills: DataFrame, max_delay: int = TRADE_WINDOW_TICKS, by_teammate: bool = True
) -> DataFrame:
    """Find enemy kills whose attacker was then killed within `max_delay` ticks in the same round.

    A window over each player's kills and deaths in a round matches every kill to that player's
    next death, which avoids a self-join. If `by_teammate` is true, the attacker must be killed by
    a player on the victim's side.
    """
    roles = explode_variants(
        ("player", "against", "death"),
        ("attacker_name", "victim_side", lit(None)),
        ("victim_name", "attacker_side", struct("seq", "tick", "attacker_name")),
    )
    lookahead_window = (
        Window.partitionBy("player", *ROUND_KEY, *(["against"] if by_teammate else []))
        .orderBy(*map(desc, KILL_ORDER), col("death").isNotNull())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    delay = col("trade.tick") - col("tick")
    return (
        kills.where(is_between_enemies() & col("round_num").isNotNull())
        .select("*", roles)
        .where(col("player").isNotNull())
        .withColumn("trade", last("death", ignorenulls=True).over(lookahead_window))
        .where(col("death").isNull() & (delay <= max_delay))
        .select(
            "match_key",
            "seq",
            "round_num",
            "victim_name",
            "attacker_name",
            col("trade.seq").alias("trade_seq"),
            col("trade.attacker_name").alias("avenger_name"),
            delay.alias("delay_ticks"),
        )
    )


def find_clutches(kills: DataFrame, rounds: DataFrame, ticks: DataFrame) -> DataFrame:
    """Find situations where a side has one player left and at least one opponent is alive.

    `name` is the surviving player in the side's lineup, or null unless there is exactly one.
    """
    is_ct = col("victim_side") == CT
    allies_alive = when(is_ct, col("ct_alive")).otherwise(col("t_alive"))
    opponents_alive = when(is_ct, col("t_alive")).otherwise(col("ct_alive"))
    clutches = (
        compute_kill_states(rounds, kills)
        .where(is_side("victim_side") & (allies_alive >= 1))
        .groupBy(*ROUND_KEY, col("victim_side").alias("side"), "winner")
        .agg(
            F.max("tick").alias("tick"),
            F.max(when(allies_alive == 1, opponents_alive)).alias("n_opponents"),
            collect_list("victim_name").alias("first_four_victims"),
        )
        .where(col("n_opponents") > 0)
    )
    survivor = when(~array_contains("first_four_victims", col("name")), col("name"))
    return (
        clutches.join(get_lineups(ticks), [*ROUND_KEY, "side"], "left")
        .groupBy(*ROUND_KEY, "side", "tick", "n_opponents", "winner")
        .agg(when(count(survivor) == 1, F.max(survivor)).alias("name"))
        .withColumn("won", col("side") == col("winner"))
        .select(*ROUND_KEY, "side", "tick", "name", "n_opponents", "won")
    )


def query_multi_kills(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return rounds in which one player killed three or more opponents."""
    return multi_kills(read_table(spark, input_dir, "kills"))


def query_trade_kills(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return deaths that a teammate traded within five seconds."""
    return find_trade_kills(read_table(spark, input_dir, "kills"))


def query_clutches(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return clutch situations with the last player alive, opponent count and round outcome."""
    return find_clutches(*read_tables(spark, input_dir, "kills", "rounds", "ticks"))
