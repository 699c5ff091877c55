"""Declared schemas of the raw telemetry tables, and input validation against them.

`match_key` is the recording's `<tournament>/<file name>`. `seq` is a row's source order, unique
within its match and table. It is the final tiebreaker, so results never depend on storage order.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, timestamp_add, unix_micros
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    IntegralType,
    LongType,
    NullType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)


class SchemaError(ValueError):
    """Raised when a table does not have the columns or types that a job requires."""


TEXT = StringType()
WHOLE = LongType()
REAL = DoubleType()
FLAG, UTC_TIME = BooleanType(), TimestampNTZType()

# Source types that can be cast to each declared type. Decoders often write the narrowest that fits.
SAFE_CASTS = {
    WHOLE: (IntegralType,),
    REAL: (IntegralType, FloatType),
    UTC_TIME: (TimestampType,),
}


def _make_fields(data_type: DataType, *names: str) -> list[StructField]:
    return [StructField(name, data_type) for name in names]


def _position_fields(prefix: str = "") -> list[StructField]:
    return _make_fields(REAL, f"{prefix}x", f"{prefix}y", f"{prefix}z")


def _player_fields(prefix: str = "") -> list[StructField]:
    return (
        _make_fields(TEXT, f"{prefix}name")
        + _make_fields(WHOLE, f"{prefix}steamid")
        + _make_fields(
            TEXT, f"{prefix}side", f"{prefix}team_clan_name", f"{prefix}place"
        )
        + _make_fields(WHOLE, f"{prefix}health", f"{prefix}current_equip_value")
        + _position_fields(prefix)
    )


_MATCH_FIELDS = _make_fields(TEXT, "match_key")
_POINT_EVENT_FIELDS = _MATCH_FIELDS + _make_fields(WHOLE, "seq", "round_num", "tick")
_SIDE_LABEL_FIELDS = _make_fields(
    TEXT, "ct_side", "t_side", "ct_team_clan_name", "t_team_clan_name"
)
_AREA_GRENADE_FIELDS = (
    _MATCH_FIELDS
    + _make_fields(WHOLE, "seq", "round_num", "entity_id", "start_tick", "end_tick")
    + _player_fields("thrower_")
    + _position_fields()
)

SCHEMAS: dict[str, StructType] = {
    "manifest": StructType(
        _make_fields(TEXT, "path")
        + _make_fields(UTC_TIME, "modification_time")
        + _make_fields(WHOLE, "size_bytes")
    ),
    "headers": StructType(_MATCH_FIELDS + _make_fields(TEXT, "map_name")),
    "rounds": StructType(
        _MATCH_FIELDS
        + _make_fields(
            WHOLE, "round_num", "start", "freeze_end", "round_end", "official_end"
        )
        + _make_fields(TEXT, "winner", "reason")
        + _make_fields(WHOLE, "bomb_plant")
        + _make_fields(TEXT, "bomb_site")
    ),
    "ticks": StructType(_POINT_EVENT_FIELDS + _player_fields()),
    "kills": StructType(
        _POINT_EVENT_FIELDS
        + _player_fields("attacker_")
        + _player_fields("victim_")
        + _player_fields("assister_")
        + _make_fields(TEXT, "weapon")
        + _make_fields(FLAG, "headshot")
        + _make_fields(
            TEXT, "weapon_itemid", "weapon_fauxitemid", "weapon_originalowner_xuid"
        )
        + _SIDE_LABEL_FIELDS
        + _make_fields(WHOLE, "dominated", "noreplay", "revenge", "wipe")
    ),
    "damages": StructType(
        _POINT_EVENT_FIELDS
        + _player_fields("attacker_")
        + _player_fields("victim_")
        + _make_fields(TEXT, "weapon", "hitgroup")
        + _make_fields(WHOLE, "dmg_health", "dmg_armor", "armor")
        + _SIDE_LABEL_FIELDS
    ),
    "bomb_events": StructType(
        _POINT_EVENT_FIELDS
        + _make_fields(TEXT, "event_name", "name")
        + _make_fields(WHOLE, "steamid")
        + _position_fields()
    ),
    "smokes": StructType(_AREA_GRENADE_FIELDS),
    "infernos": StructType(_AREA_GRENADE_FIELDS),
    "event_log": StructType(
        _MATCH_FIELDS
        + _make_fields(WHOLE, "seq", "tick")
        + _make_fields(TEXT, "event_name", "user_name", "attacker_name", "weapon")
        + _make_fields(WHOLE, "dmg_health")
        + _position_fields()
        + _make_fields(TEXT, "user_side", "user_place")
    ),
    "player_state": StructType(
        _MATCH_FIELDS
        + _make_fields(WHOLE, "tick")
        + _make_fields(TEXT, "name", "team_name", "last_place_name")
        + _make_fields(REAL, "accuracy_penalty", "flash_duration")
        + _make_fields(FLAG, "is_airborne")
    ),
    "world_state": StructType(
        _MATCH_FIELDS + _make_fields(WHOLE, "tick", "total_rounds_played")
    ),
}

# Columns that recordings usually include but no job requires.
EXTRA_FIELDS = {"headers": _make_fields(TEXT, "server_name")}

# Tables decoded from a recording. The manifest is excluded because it holds file metadata.
MATCH_TABLES = tuple(name for name in SCHEMAS if name != "manifest")


def require_columns(df: DataFrame, names: Iterable[str], table: str) -> None:
    """Raise `SchemaError` listing any `names` missing from `df`. Case-insensitive, like Spark."""
    present = {column.lower() for column in df.columns}
    missing = [name for name in names if name.lower() not in present]
    if missing:
        raise SchemaError(f"{table} lacks the columns: {', '.join(missing)}")


def conform_schema(
    df: DataFrame, table: str, optional_columns: Collection[str] = ()
) -> DataFrame:
    """Normalize column name casing and types to the declared schema of `table`.

    Undeclared columns pass through, and missing `optional_columns` are filled with nulls. Raise
    `SchemaError` if any other column is missing or a column cannot be cast to its declared type.
    """
    require_columns(
        df,
        (name for name in SCHEMAS[table].names if name not in optional_columns),
        table,
    )
    actual_fields = {field.name.lower(): field for field in df.schema}
    column_updates = {}
    for declared in SCHEMAS[table]:
        actual = actual_fields.get(declared.name)
        if actual is None:
            column_updates[declared.name] = lit(None).cast(declared.dataType)
            continue
        compatible_types = (
            type(declared.dataType),
            NullType,
            *SAFE_CASTS.get(declared.dataType, ()),
        )
        if not isinstance(actual.dataType, compatible_types):
            raise SchemaError(
                f"{table}.{declared.name} is {actual.dataType.simpleString()}, "
                f"expected {declared.dataType.simpleString()}"
            )
        if (actual.name, actual.dataType) != (declared.name, declared.dataType):
            column_updates[declared.name] = _cast_column(actual, declared.dataType)
    return df.withColumns(column_updates) if column_updates else df


def _cast_column(source_field: StructField, data_type: DataType) -> Column:
    value = col(source_field.name)
    if isinstance(source_field.dataType, TimestampType):
        # A plain cast would use the session time zone instead of UTC.
        epoch = lit("1970-01-01").cast(UTC_TIME)
        return timestamp_add("MICROSECOND", unix_micros(value), epoch)
    return value.cast(data_type)
