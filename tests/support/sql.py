"""Helpers for running reference SQL in DuckDB and comparing results regardless of row order."""

from __future__ import annotations

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fragmill.catalog import statement
from fragmill.sources.schemas import SCHEMAS


def run_sql(sql: str, input_dir: str) -> pa.Table:
    """Run `sql` in DuckDB against the telemetry tables in `input_dir`."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{input_dir}/{table}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def run_reference_sql(name: str, input_dir: str) -> pa.Table:
    """Run the catalog's reference SQL statement `name` in DuckDB."""
    return run_sql(statement(name), input_dir)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match in any row order: floats within 1e-9, all else exactly."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert len(actual) == len(expected)

    float_columns = [
        field.name for field in expected.schema if pa.types.is_floating(field.type)
    ]
    exact_columns = [
        name for name in expected.column_names if name not in float_columns
    ]
    sort_keys = [(name, "ascending") for name in exact_columns + float_columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in exact_columns:
        assert actual[name].to_pylist() == expected[name].to_pylist(), name
    for name in float_columns:
        assert actual[name].is_null().equals(expected[name].is_null()), name
        np.testing.assert_allclose(
            actual[name], expected[name], rtol=1e-9, atol=1e-9, err_msg=name
        )
