"""Create a deliberately corrupted copy of a telemetry directory. All faults are synthetic test data."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from fragmill.sources.schemas import SCHEMAS

# Columns that the source data guarantees are never null.
NON_NULLABLE_COLUMNS = {
    "match_key",
    "seq",
    "tick",
    "start_tick",
    "rounds.round_num",
    "event_log.event_name",
}

EDGE_CASE_STRINGS = ["", " ", "T", "spectator", 'Ünï, "q"', "～", "\U0001f600"]
EDGE_CASE_FLOATS = [float("nan"), float("inf"), float("-inf"), -0.0]
EDGE_CASE_NUMBERS = {
    "end_tick": [-5, 1 << 40, 1 << 62],
    "round_num": [-1, 0, 999],
    "dmg_health": [-7, 0, 100_000],
    "health": [-1, 0],
    "steamid": [0],
    "current_equip_value": [-30_000],
}


def write_corrupted_copy(
    source_dir: str, output_dir: Path, seed: int = 0, rate: float = 0.02
) -> None:
    """Copy every table with its rows shuffled, injecting each type of fault with probability `rate`."""
    rng = np.random.default_rng(seed)
    for table_name in SCHEMAS:
        table = pq.read_table(f"{source_dir}/{table_name}.parquet")
        if table_name not in ("manifest", "world_state"):
            table = _inject_edge_cases(table_name, table, rng, rate)
        if table_name not in ("manifest", "headers", "rounds"):
            table = _inject_duplicates(table, rng, rate)
        pq.write_table(
            table.take(rng.permutation(len(table))),
            output_dir / f"{table_name}.parquet",
        )


def _inject_edge_cases(table_name: str, table: pa.Table, rng, rate: float) -> pa.Table:
    for index, field in enumerate(table.schema):
        if {field.name, f"{table_name}.{field.name}"} & NON_NULLABLE_COLUMNS:
            continue
        edge_cases_by_type = {
            pa.string(): EDGE_CASE_STRINGS,
            pa.float64(): EDGE_CASE_FLOATS,
        }
        edge_cases = edge_cases_by_type.get(field.type) or EDGE_CASE_NUMBERS.get(
            field.name, [None]
        )
        choices = pa.array(edge_cases + [None] * len(edge_cases), field.type)
        replacements = choices.take(rng.integers(len(choices), size=len(table)))
        column = pc.if_else(rng.random(len(table)) < rate, replacements, table[index])
        table = table.set_column(index, field, column)
    return table


def _inject_duplicates(table: pa.Table, rng, rate: float) -> pa.Table:
    duplicates = table.filter(rng.random(len(table)) < rate)
    if "seq" in table.column_names:
        new_seqs = pa.array(
            pc.max(table["seq"]).as_py() + 1 + np.arange(len(duplicates))
        )
        duplicates = duplicates.set_column(
            table.column_names.index("seq"), "seq", new_seqs
        )
    return pa.concat_tables([table, duplicates])
