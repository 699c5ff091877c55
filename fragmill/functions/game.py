"""Game-specific column expressions for sides, names, damage and ticks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, shiftright, substring_index, when

from fragmill.rules import CT, CT_TEAM_NAME, SIDES, T_TEAM_NAME, T

# Round numbers and ticks reset in every match, so keys must include `match_key`.
ROUND_KEY = ("match_key", "round_num")

# `tick` comes first because it is much faster to sort on than match keys with a long common prefix.
TICK_KEY = ("tick", "match_key")

# 2^16 ticks are about 17 minutes of play.
CLOCK_BLOCK_BITS = 16


def is_side(column: str) -> Column:
    """True if the column is exactly `t` or `ct`."""
    return col(column).isin(*SIDES)


def opposite_side(side: Column) -> Column:
    """Return the opposite side, or null for values other than `t` and `ct`."""
    return when(side == T, CT).when(side == CT, T)


def team_name_to_side(column: str) -> Column:
    """Map a `player_state.team_name` to its side, or null for spectators."""
    team_name = col(column)
    return when(team_name == T_TEAM_NAME, T).when(team_name == CT_TEAM_NAME, CT)


def is_between_enemies() -> Column:
    """True for a kill or hit whose attacker and victim are on known, different sides."""
    return col("attacker_side") != col("victim_side")


def is_alive() -> Column:
    """True if the player snapshot has positive health."""
    return col("health") > 0


def is_non_empty(column: str) -> Column:
    """True if the string is neither null nor empty. Whitespace-only strings count as non-empty."""
    return col(column) != ""


def coalesce_zero(column: Column | str) -> Column:
    """Replace nulls in an integer column with 0."""
    return coalesce(column, lit(0).cast("long"))


def sum_health_damage(condition: Column | None = None) -> Column:
    """Sum `dmg_health` over the hits that satisfy `condition`, returning 0 if none do."""
    damage = coalesce_zero("dmg_health")
    return F.sum(damage if condition is None else when(condition, damage).otherwise(0))


def tournament_id() -> Column:
    """Extract the tournament folder prefix from `match_key`."""
    return substring_index("match_key", "/", 1).alias("tournament_id")


def optional_match_id(df: DataFrame) -> list[str]:
    """Return `["match_id"]` if `df` has that column, else `[]`, to propagate it in a `select`."""
    return [name for name in df.columns if name == "match_id"]


def tick_block(tick_col: str = "tick") -> Column:
    """Bucket ticks into fixed-size blocks so that a long match can be partitioned across tasks."""
    return shiftright(tick_col, CLOCK_BLOCK_BITS)
