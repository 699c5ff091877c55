"""Discover each team's recurring attacking tactics on each map.

An attack is described by four traits, from the most to the least significant:

- `target`: where the attackers were in the last seconds before the plant or the round's end,
- `lane`: where they were during the approach,
- `formation`: whether they approached `together` or `split`,
- `utility`: whether most of their grenades detonated `early`, `midway` or `late`.

A tactic is a prefix of these traits that is frequent for the team and map. Each round is labelled
with the most specific tactic it matches, so labels become more detailed as a team's history grows,
and there is no number of clusters to choose.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    count,
    desc,
    format_string,
    lit,
    posexplode,
    sqrt,
    var_pop,
    when,
)

from fragmill.functions.game import ROUND_KEY, is_alive, is_non_empty
from fragmill.functions.geometry import is_finite, point
from fragmill.operators.groups import first_per_group, most_frequent
from fragmill.operators.joins import lookup, union_by_name
from fragmill.rules import FLASH_DETONATE, HE_DETONATE, TICKS_PER_SECOND, T
from fragmill.runtime import materialize
from fragmill.sources.events import filter_events_by_name, with_clock_round
from fragmill.sources.telemetry import read_tables
from fragmill.tables.matches import with_map_name

# The approach window, in ticks after freeze end, and the duration of the final push.
APPROACH_WINDOW_TICKS = (10 * TICKS_PER_SECOND, 30 * TICKS_PER_SECOND)
PUSH_TICKS = 10 * TICKS_PER_SECOND

# Attackers are split if their root mean square distance from their centroid exceeds this.
SPLIT_DISTANCE = 500.0

# Minimum support for a tactic, as a round count and as a share of the team's attacks on the map.
MIN_ROUNDS = 3
MIN_SHARE = 0.05

# Each trait's format string in a tactic name, most significant trait first.
TRAIT_FORMATS = {
    "target": "%s",
    "lane": " via %s",
    "formation": ", %s",
    "utility": ", %s grenades",
}

# Fallback labels for rounds that match no recurring tactic, and rounds with an unknown team or map.
IMPROVISED, UNKNOWN = "improvised", "unknown"

PLAYBOOK_KEY = ("team", "map_name")


def _with_phase(events: DataFrame, rounds: DataFrame) -> DataFrame:
    """Add each event's attack `phase`, which is null before freeze end and after the attack."""
    attack_bounds = rounds.select(
        *ROUND_KEY,
        "freeze_end",
        coalesce("bomb_plant", "round_end").alias("attack_end"),
    )
    elapsed = col("tick") - col("freeze_end")
    remaining = col("attack_end") - col("tick")
    phase = (
        when(remaining <= PUSH_TICKS, "push")
        .when(elapsed < APPROACH_WINDOW_TICKS[0], "opening")
        .when(elapsed <= APPROACH_WINDOW_TICKS[1], "approach")
        .otherwise("middle")
    )
    return (
        events.join(attack_bounds, list(ROUND_KEY))
        .withColumn("phase", when((elapsed >= 0) & (remaining >= 0), phase))
        .drop("freeze_end", "attack_end")
    )


def attacker_stays(ticks: DataFrame, rounds: DataFrame) -> DataFrame:
    """Aggregate living attackers' snapshots to one row per round, player, phase and place.

    Only the approach and push phases are kept separate; the rest of a round is one row per player.
    """
    attackers = ticks.where(
        (col("side") == T) & is_alive() & is_finite(*point(axes="xy"))
    )
    is_key_phase = col("phase").isin("approach", "push")
    return (
        _with_phase(attackers, rounds)
        .withColumns(
            {column: when(is_key_phase, col(column)) for column in ("phase", "place")}
        )
        .groupBy(*ROUND_KEY, "name", "team_clan_name", "phase", "place")
        .agg(
            count("*").alias("n"), F.sum("x").alias("sum_x"), F.sum("y").alias("sum_y")
        )
    )


def _most_frequent_per_round(
    stays: DataFrame, column: str, output_col: str
) -> DataFrame:
    non_empty = stays.where(is_non_empty(column)).withColumnRenamed(column, output_col)
    return most_frequent(non_empty, ROUND_KEY, output_col, weight="n")


def _classify_formations(approach_stays: DataFrame) -> DataFrame:
    spread = sqrt(var_pop("x") + var_pop("y"))
    return (
        approach_stays.groupBy(*ROUND_KEY, "name")
        .agg(*((F.sum(f"sum_{axis}") / F.sum("n")).alias(axis) for axis in "xy"))
        .groupBy(*ROUND_KEY)
        .agg(
            when(spread > SPLIT_DISTANCE, "split")
            .otherwise("together")
            .alias("formation")
        )
    )


def get_attacker_grenades(
    stays: DataFrame,
    smokes: DataFrame,
    infernos: DataFrame,
    event_log: DataFrame,
    rounds: DataFrame,
) -> DataFrame:
    """Return the round and detonation `tick` of every grenade thrown by an attacker."""
    area_grenades = union_by_name(smokes, infernos).where(col("thrower_side") == T)
    detonations = filter_events_by_name(event_log, HE_DETONATE, FLASH_DETONATE).select(
        "match_key", "tick", col("user_name").alias("name")
    )
    attacker_detonations = (
        with_clock_round(detonations, rounds)
        .withColumnRenamed("clock_round", "round_num")
        .join(stays, [*ROUND_KEY, "name"], "left_semi")
    )
    return union_by_name(
        area_grenades.select(*ROUND_KEY, col("start_tick").alias("tick")),
        attacker_detonations.select(*ROUND_KEY, "tick"),
    )


def extract_attack_traits(
    stays: DataFrame, grenades: DataFrame, rounds: DataFrame, headers: DataFrame
) -> DataFrame:
    """Return each round's attacking `team`, map, outcome (`won`) and traits, null if unobserved."""
    phase = col("phase")
    approach_stays = stays.where(phase == "approach")
    timing = (
        when(phase == "opening", "early")
        .when(phase == "push", "late")
        .otherwise("midway")
    )
    timings = (
        _with_phase(grenades, rounds)
        .where(phase.isNotNull())
        .withColumn("utility", timing)
    )
    feature_dfs = (
        _most_frequent_per_round(stays, "team_clan_name", "team"),
        _most_frequent_per_round(stays.where(phase == "push"), "place", "target"),
        _most_frequent_per_round(approach_stays, "place", "lane"),
        _classify_formations(approach_stays),
        most_frequent(timings, ROUND_KEY, "utility"),
    )
    attacks = rounds.select(*ROUND_KEY, (col("winner") == T).alias("won"))
    for feature_df in feature_dfs:
        attacks = attacks.join(feature_df, list(ROUND_KEY), "left")
    return with_map_name(attacks, headers, "left").fillna({"utility": "no"})


def label_tactics(
    attacks: DataFrame, min_rounds: int = MIN_ROUNDS, min_share: float = MIN_SHARE
) -> DataFrame:
    """Add each attack's `tactic`, with that tactic's support (`tactic_rounds`) and win rate."""
    prefixes, prefix = [], lit("")
    for trait, fmt in TRAIT_FORMATS.items():
        prefix = concat(prefix, when(col(trait).isNotNull(), format_string(fmt, trait)))
        prefixes.append(prefix)
    candidates = attacks.select(
        *ROUND_KEY,
        *PLAYBOOK_KEY,
        "won",
        posexplode(array(*prefixes)).alias("detail", "tactic"),
    ).dropna(subset=[*PLAYBOOK_KEY, "tactic"])

    attack_counts = attacks.groupBy(*PLAYBOOK_KEY).agg(count("*").alias("n_attacks"))
    support = col("tactic_rounds")
    recurring = (
        candidates.groupBy(*PLAYBOOK_KEY, "tactic")
        .agg(
            count("*").alias("tactic_rounds"),
            avg(col("won").cast("int")).alias("tactic_win_rate"),
        )
        .transform(lookup, attack_counts, PLAYBOOK_KEY)
        .where((support >= min_rounds) & (support >= min_share * col("n_attacks")))
    )
    most_specific = first_per_group(
        lookup(candidates, recurring, [*PLAYBOOK_KEY, "tactic"]),
        ROUND_KEY,
        [desc("detail")],
    ).select(*ROUND_KEY, "tactic", "tactic_rounds", "tactic_win_rate")

    has_team_and_map = col("team").isNotNull() & col("map_name").isNotNull()
    return attacks.join(most_specific, list(ROUND_KEY), "left").withColumn(
        "tactic",
        coalesce("tactic", when(has_team_and_map, IMPROVISED).otherwise(UNKNOWN)),
    )


def tactic_discovery(
    ticks: DataFrame,
    smokes: DataFrame,
    infernos: DataFrame,
    event_log: DataFrame,
    rounds: DataFrame,
    headers: DataFrame,
) -> DataFrame:
    """Return one row per round with the attack's traits and the recurring tactic it matches."""
    stays = materialize(attacker_stays(ticks, rounds), "attacker-stays")
    grenades = get_attacker_grenades(stays, smokes, infernos, event_log, rounds)
    attacks = materialize(
        extract_attack_traits(stays, grenades, rounds, headers), "attacks"
    )
    return label_tactics(attacks).select(
        *ROUND_KEY,
        "map_name",
        "team",
        *TRAIT_FORMATS,
        "won",
        "tactic",
        "tactic_rounds",
        "tactic_win_rate",
    )


def query_tactic_discovery(spark: SparkSession, input_dir: str) -> DataFrame:
    """Label every round with the attacking team's recurring tactic on that map."""
    table_names = ("ticks", "smokes", "infernos", "event_log", "rounds", "headers")
    return tactic_discovery(*read_tables(spark, input_dir, *table_names))
