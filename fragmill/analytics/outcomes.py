"""Round win rates by equipment value, opening kill and man advantage."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, count_if, lit, pmod, when

from fragmill.functions.game import ROUND_KEY, is_between_enemies, opposite_side
from fragmill.operators.joins import lookup, union_by_name
from fragmill.operators.reshape import explode_variants
from fragmill.rules import CT, HALF_LENGTH, T
from fragmill.runtime import materialize
from fragmill.sources.telemetry import read_tables
from fragmill.tables.kills import (
    get_first_kills,
    death_indicator,
    with_initial_alive_counts,
    with_players_alive,
)
from fragmill.tables.matches import with_map_name
from fragmill.tables.rounds import (
    EQUIPMENT_COLUMNS,
    filter_decided_rounds,
    with_equipment,
)

EQUIPMENT_BUCKET_SIZE = 5000

ALIVE_COLUMNS = ("ct_alive", "t_alive")


def get_rounds_with_equipment(rounds: DataFrame, ticks: DataFrame) -> DataFrame:
    """Return decided rounds with non-null equipment values for both sides."""
    return filter_decided_rounds(with_equipment(rounds, ticks)).dropna(
        subset=list(EQUIPMENT_COLUMNS)
    )


def compute_kill_states(rounds: DataFrame, kills: DataFrame) -> DataFrame:
    """Return the kills in decided rounds with the round's `winner` and the state after each kill.

    The state consists of `ct_alive`, `t_alive` and whether the bomb is `planted`.
    """
    outcomes = filter_decided_rounds(rounds).select(*ROUND_KEY, "winner", "bomb_plant")
    is_planted = coalesce(col("bomb_plant") <= col("tick"), lit(False))
    return (
        with_players_alive(kills)
        .join(outcomes, list(ROUND_KEY))
        .withColumn("planted", is_planted)
    )


def find_opening_kills(kills: DataFrame, rounds: DataFrame) -> DataFrame:
    """Return each decided round's first kill, if between enemies, with `winner` and `freeze_end`."""
    outcomes = filter_decided_rounds(rounds).select(*ROUND_KEY, "winner", "freeze_end")
    return (
        get_first_kills(kills)
        .where(is_between_enemies())
        .join(outcomes, list(ROUND_KEY))
    )


def _compute_ct_win_rates(rounds: DataFrame, *group_cols: Column | str) -> DataFrame:
    return (
        rounds.groupBy(*group_cols)
        .agg(
            count("*").alias("n_rounds"), count_if(col("winner") == CT).alias("ct_wins")
        )
        .withColumn("ct_win_rate", col("ct_wins") / col("n_rounds"))
    )


def _compute_state_win_rates(
    rounds: DataFrame, states: DataFrame, state_cols: Sequence[str]
) -> DataFrame:
    """Compute the CT win rate by `state_cols`, counting a round once per state it reaches."""
    initial_states = with_initial_alive_counts(
        filter_decided_rounds(rounds)
    ).withColumn("planted", lit(False))
    dedup_key = [*ROUND_KEY, "winner", *state_cols]
    return _compute_ct_win_rates(
        union_by_name(
            initial_states.select(dedup_key), states.select(dedup_key)
        ).distinct(),
        *state_cols,
    )


def economy_win_rates(
    rounds: DataFrame,
    ticks: DataFrame,
    bucket_size: int = EQUIPMENT_BUCKET_SIZE,
    half_length: int = HALF_LENGTH,
) -> DataFrame:
    """Compute the CT win rate by both sides' equipment buckets, grouping pistol rounds separately."""

    def bucket_equipment(side: str) -> Column:
        value = col(f"{side}_equip_value")
        return (value - pmod(value, lit(bucket_size))).alias(f"{side}_band")

    is_pistol_round = col("round_num").isin(1, half_length + 1).alias("pistol")
    return _compute_ct_win_rates(
        get_rounds_with_equipment(rounds, ticks),
        is_pistol_round,
        bucket_equipment(T),
        bucket_equipment(CT),
    )


def man_advantage_win_rates(rounds: DataFrame, kills: DataFrame) -> DataFrame:
    """Compute the CT win rate by players alive on each side and whether the bomb is planted."""
    win_rates = _compute_state_win_rates(
        rounds, compute_kill_states(rounds, kills), [*ALIVE_COLUMNS, "planted"]
    )
    return win_rates.where((col("ct_alive") >= 0) & (col("t_alive") >= 0))


def kill_impact(rounds: DataFrame, kills: DataFrame) -> DataFrame:
    """Compute the win probability of the killer's side before and after each enemy kill.

    A side's win probability in a state is its win rate over all rounds that reached that state.
    """
    states = compute_kill_states(rounds, kills)
    win_rates = materialize(
        _compute_state_win_rates(rounds, states, ALIVE_COLUMNS), "state-win-rates"
    )
    win_probs = win_rates.select(
        *ALIVE_COLUMNS,
        explode_variants(
            ("attacker_side", "chance"),
            (lit(CT), "ct_win_rate"),
            (lit(T), (col("n_rounds") - col("ct_wins")) / col("n_rounds")),
        ),
    )

    def with_win_probability(df: DataFrame, output_col: str) -> DataFrame:
        return lookup(
            df,
            win_probs.withColumnRenamed("chance", output_col),
            [*ALIVE_COLUMNS, "attacker_side"],
        )

    return (
        states.where(col("victim_side") == opposite_side(col("attacker_side")))
        .transform(with_win_probability, "chance_after")
        .withColumn("ct_alive", col("ct_alive") + death_indicator(CT))
        .withColumn("t_alive", col("t_alive") + death_indicator(T))
        .transform(with_win_probability, "chance_before")
        .select(
            "match_key",
            "seq",
            "round_num",
            "attacker_name",
            "chance_before",
            "chance_after",
        )
    )


def compute_entry_kill_conversion(
    kills: DataFrame, rounds: DataFrame, headers: DataFrame
) -> DataFrame:
    """Compute the opening kill's round win rate and median delay by map, side and place.

    The exact median is computed from a histogram of delays. The histogram's size is bounded by the
    round time limit, regardless of how many rounds a map has.
    """
    group_cols = ("map_name", "attacker_side", "victim_place")
    histogram = (
        with_map_name(find_opening_kills(kills, rounds), headers, "left")
        .groupBy(*group_cols, (col("tick") - col("freeze_end")).alias("delay"))
        .agg(
            count("*").alias("n"),
            count_if(col("attacker_side") == col("winner")).alias("n_won"),
        )
    )
    group_window = Window.partitionBy(*group_cols)
    non_null_count = F.sum(when(col("delay").isNotNull(), col("n")))
    midpoint = non_null_count.over(group_window) / 2
    cumulative_count = non_null_count.over(group_window.orderBy("delay"))
    return (
        histogram.withColumn(
            "is_middle", midpoint.between(cumulative_count - col("n"), cumulative_count)
        )
        .groupBy(*group_cols)
        .agg(
            F.sum("n").alias("n_entries"),
            F.sum("n_won").alias("n_won"),
            (F.sum("n_won") / F.sum("n")).alias("win_rate"),
            avg(when(col("is_middle"), col("delay"))).alias("median_ticks"),
        )
    )


def query_economy_win_rates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return round win rates by both sides' equipment value at the end of freeze time."""
    return economy_win_rates(*read_tables(spark, input_dir, "rounds", "ticks"))


def query_man_advantage_win_rates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return round win rates by the number of players alive on each side."""
    return man_advantage_win_rates(*read_tables(spark, input_dir, "rounds", "kills"))


def query_kill_impact(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the round win probability of the killer's side before and after each kill."""
    return kill_impact(*read_tables(spark, input_dir, "rounds", "kills"))


def query_entry_kill_conversion(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the timing and round win rate of opening kills by map, side and place."""
    return compute_entry_kill_conversion(
        *read_tables(spark, input_dir, "kills", "rounds", "headers")
    )
