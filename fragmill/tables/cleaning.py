"""Event tables that are published as decoded, with the columns analysts do not need dropped."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from fragmill.sources.schemas import require_columns
from fragmill.sources.telemetry import read_table
from fragmill.tables.matches import query_matches, with_match_id

# Columns to drop from each published event table, listed in raw schema order.
DROPPED_COLUMNS: Mapping[str, Sequence[str]] = {
    "kills": (
        "attacker_steamid",
        "attacker_side",
        "attacker_current_equip_value",
        "victim_steamid",
        "victim_side",
        "victim_current_equip_value",
        "assister_steamid",
        "assister_side",
        "assister_team_clan_name",
        "assister_place",
        "assister_health",
        "assister_current_equip_value",
        "assister_x",
        "assister_y",
        "assister_z",
        "weapon_itemid",
        "weapon_fauxitemid",
        "weapon_originalowner_xuid",
        "ct_side",
        "t_side",
        "ct_team_clan_name",
        "t_team_clan_name",
        "dominated",
        "noreplay",
        "revenge",
        "wipe",
    ),
    "damages": (
        "attacker_steamid",
        "attacker_current_equip_value",
        "victim_steamid",
        "victim_current_equip_value",
        "armor",
        "ct_side",
        "t_side",
        "ct_team_clan_name",
        "t_team_clan_name",
    ),
    "infernos": (
        "entity_id",
        "thrower_steamid",
        "thrower_health",
        "thrower_current_equip_value",
    ),
    "smokes": ("thrower_steamid", "thrower_health", "thrower_current_equip_value"),
    "bomb_events": (),
}


def drop_columns(
    df: DataFrame, table: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Drop `columns` from `df`, defaulting to those listed for `table` in `DROPPED_COLUMNS`.

    Raises an error if a listed column is missing. Spark would silently ignore it, so a misspelt or
    renamed account id column would end up being published.
    """
    columns = DROPPED_COLUMNS[table] if columns is None else columns
    require_columns(df, columns, table)
    return df.drop(*columns)


def query_clean_kills(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return kills without account ids, sides, equipment, item ids, flags and assister details."""
    return drop_columns(read_table(spark, input_dir, "kills"), "kills")


def query_clean_damages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return damage events without armor, equipment, account ids and per-side labels."""
    return drop_columns(read_table(spark, input_dir, "damages"), "damages")


def query_clean_infernos(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return infernos without the entity id and the thrower's equipment, health and account id."""
    return drop_columns(read_table(spark, input_dir, "infernos"), "infernos")


def query_clean_smokes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return smokes without the thrower's equipment, health and account id."""
    return drop_columns(read_table(spark, input_dir, "smokes"), "smokes")


def query_bomb_events(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return bomb pickups, drops, plants, defusals and explosions with all their columns."""
    return drop_columns(read_table(spark, input_dir, "bomb_events"), "bomb_events")


def query_stamped_bomb_events(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the bomb events of accepted recordings with `match_id` added."""
    return with_match_id(
        query_bomb_events(spark, input_dir), query_matches(spark, input_dir)
    )
