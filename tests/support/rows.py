"""Helpers for building small raw tables in tests. All names and values are synthetic."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from fragmill.sources.schemas import SCHEMAS

DEFAULT_MATCH_KEY = "cup/final.dem"


def make_arrow_table(table: str, rows: Sequence[Mapping]) -> pa.Table:
    """Convert `rows` to an Arrow table with the schema of `table`. Omitted keys get defaults; other omitted columns are null."""
    schema = to_arrow_schema(SCHEMAS[table])
    unknown_columns = {column for row in rows for column in row} - set(schema.names)
    assert not unknown_columns, f"{table} has no columns {unknown_columns}"
    defaults = {
        "match_key": DEFAULT_MATCH_KEY,
        "round_num": 1,
        "tick": 0,
        "start_tick": 0,
        "modification_time": datetime(2025, 1, 1),
        "size_bytes": 1,
    }
    rows_with_defaults = [
        {**defaults, "seq": seq, **row} for seq, row in enumerate(rows)
    ]
    return pa.Table.from_pylist(rows_with_defaults, schema)


class TableFactory:
    """Build raw-table DataFrames from dictionaries, e.g. `tables.kills({"tick": 5}, {"tick": 6})`."""

    def __init__(self, spark: SparkSession):
        self.spark = spark

    def __getattr__(self, table: str):
        if table not in SCHEMAS:
            raise AttributeError(table)
        return lambda *rows: self.spark.createDataFrame(
            make_arrow_table(table, rows), SCHEMAS[table]
        )


def write_telemetry(output_dir: Path, **rows_by_table: Sequence[Mapping]) -> str:
    """Write a telemetry directory with the given rows, leaving all other tables empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for table in SCHEMAS:
        pq.write_table(
            make_arrow_table(table, rows_by_table.get(table, [])),
            output_dir / f"{table}.parquet",
        )
    recordings_schema = {
        "path": "utf8",
        "modification_time": "timestamp[us]",
        "content": "binary",
    }
    pq.write_table(
        pa.schema(recordings_schema).empty_table(), output_dir / "recordings.parquet"
    )
    return str(output_dir)


def write_matches(
    output_dir: Path,
    match_keys: Sequence[str],
    broken: Sequence[str] = (),
    **rows_by_table: Sequence[Mapping],
) -> str:
    """Write one-round matches between teams A and B on `dust`. Matches in `broken` have no header row, and so no map."""
    all_keys = [*match_keys, *broken]
    return write_telemetry(
        output_dir,
        manifest=[{"path": f"/demos/{key}"} for key in all_keys],
        headers=[{"match_key": key, "map_name": "dust"} for key in match_keys],
        rounds=[{"match_key": key} for key in all_keys],
        ticks=[
            {"match_key": key, "team_clan_name": clan}
            for key in all_keys
            for clan in "AB"
        ],
        **rows_by_table,
    )


def kill(attacker: str | None, victim: str | None, **columns) -> dict:
    """Build a kill or damage row, deriving each player's side from their name, e.g. `t1` or `ct3`."""
    players = {"attacker": attacker, "victim": victim}
    names = {f"{role}_name": name for role, name in players.items()}
    sides = {
        f"{role}_side": name and name.rstrip("0123456789")
        for role, name in players.items()
    }
    return {**names, **sides, **columns}


def make_position(x: float, y: float = 0.0, prefix: str = "") -> dict:
    """Return the coordinate columns for a position at ground level (z = 0)."""
    return {f"{prefix}x": x, f"{prefix}y": y, f"{prefix}z": 0.0}


def values(df: DataFrame, *columns: str) -> list:
    """Collect `columns` from `df` in sorted order, as tuples or as scalars for a single column."""
    rows = df.select(*columns).orderBy(*columns).collect()
    return [row[0] if len(columns) == 1 else tuple(row) for row in rows]
