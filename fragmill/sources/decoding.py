"""Run a custom recording decoder across the cluster and write a telemetry directory.

Use this for formats that `recordings` does not support. The caller supplies a function that takes
a recording's location and yields any number of `(table name, rows)` pairs in source order. Rows
can be anything that `pyarrow.table` accepts and must have the table's declared columns, matched
case-insensitively. `match_key` is added automatically, as is `seq` unless the decoder provides it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import partial
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fragmill.operators.joins import lookup
from fragmill.runtime import run_concurrently, materialize, new_scratch_path, shipped
from fragmill.sources.manifest import find_recordings, repartition_by_size
from fragmill.sources.schemas import EXTRA_FIELDS, MATCH_TABLES, SCHEMAS
from fragmill.sources.telemetry import table_path

Decoder = Callable[[str], Iterable[tuple[str, Any]]]

ROWS_PER_CHUNK = 10_000

# Besides its data chunks, each recording emits one status row under this name, with any error.
_OUTCOME_TABLE = "outcome"

_CHUNK_DDL = "match_key string, table_name string, chunk binary, error string"
_CHUNK_SCHEMA = pa.schema(
    {
        "match_key": pa.utf8(),
        "table_name": pa.utf8(),
        "chunk": pa.binary(),
        "error": pa.utf8(),
    }
)


def decode_recordings(
    manifest: DataFrame,
    decoder: Decoder,
    output_dir: str,
    extra_columns: Mapping[str, str] | None = None,
) -> DataFrame:
    """Decode the recordings in a `list_files` manifest into a new telemetry directory.

    Returns a report with each recording's `match_key`, `decoded` flag and `error`, which is also
    written as the `decoding` table. A file that fails, even partway through, contributes no rows
    and does not affect other files. `extra_columns` declares additional columns per table, e.g.
    `{"kills": "penetrated bigint"}`; they are null for files that lack them. A file with an
    undeclared column fails with an error naming that column.

    Decoding is expensive and a Spark job has only one output, so each file is decoded once into
    compressed chunks staged in the shared directory. The tables are then written from those chunks.
    """
    spark = manifest.sparkSession
    manifest = materialize(manifest, "manifest")
    recordings = repartition_by_size(
        find_recordings(manifest, keep=["location", "size_bytes"])
    )
    extra_fields = {table: list(EXTRA_FIELDS.get(table, ())) for table in MATCH_TABLES}
    for table, ddl in (extra_columns or {}).items():
        extra_fields[table] = list(
            dict.fromkeys([*extra_fields[table], *StructType.fromDDL(ddl.lower())])
        )
    schemas = {
        table: StructType([*SCHEMAS[table], *extra_fields[table]])
        for table in MATCH_TABLES
    }
    table_specs = {
        table: (
            to_arrow_schema(schemas[table]),
            [field.name for field in extra_fields[table]],
        )
        for table in MATCH_TABLES
    }

    staging_path = new_scratch_path(spark, "decoded-chunks")
    decode_partition = partial(shipped(_decode_files), decoder, table_specs)
    decoded_df = recordings.select("match_key", "location").mapInArrow(
        decode_partition, _CHUNK_DDL
    )
    decoded_df.write.partitionBy("table_name").parquet(staging_path, compression="none")
    chunks = spark.read.schema(_CHUNK_DDL).parquet(staging_path)

    outcomes = chunks.where(col("table_name") == _OUTCOME_TABLE).select(
        "match_key", col("error").isNull().alias("decoded"), "error"
    )
    outcomes.write.parquet(table_path(output_dir, "decoding"))
    report = spark.read.parquet(table_path(output_dir, "decoding"))
    failed_keys = report.where(~col("decoded")).select("match_key")
    valid_chunks = lookup(chunks, failed_keys, ["match_key"], "left_anti")

    def write_table(table: str) -> None:
        table_chunks = valid_chunks.where(col("table_name") == table).select("chunk")
        table_chunks.mapInArrow(_deserialize_chunks, schemas[table]).write.parquet(
            table_path(output_dir, table)
        )

    run_concurrently(spark, write_table, MATCH_TABLES)
    manifest.write.parquet(table_path(output_dir, "manifest"))
    return report


def _decode_files(
    decoder: Decoder,
    table_specs: Mapping[str, tuple[pa.Schema, list[str]]],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def make_row(**values: Any) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([values], _CHUNK_SCHEMA)

    for batch in batches:
        for match_key, location in zip(*batch.to_pydict().values(), strict=True):
            row_counts, error = Counter(), None
            try:
                for table, rows in decoder(location):
                    conformed = _conform_to_schema(
                        pa.table(rows),
                        *table_specs[table],
                        match_key,
                        row_counts[table],
                    )
                    row_counts[table] += len(conformed)
                    for chunk in conformed.to_batches(ROWS_PER_CHUNK):
                        yield make_row(
                            match_key=match_key,
                            table_name=table,
                            chunk=_serialize_chunk(chunk),
                        )
            except Exception as exc:
                error = f"{type(exc).__name__}: {exc}"
            yield make_row(match_key=match_key, table_name=_OUTCOME_TABLE, error=error)


def _conform_to_schema(
    table: pa.Table,
    schema: pa.Schema,
    optional_columns: list[str],
    match_key: str,
    first_seq: int,
) -> pa.Table:
    columns = {name.lower(): table[name] for name in table.column_names}
    undeclared = sorted(set(columns) - set(schema.names))
    if undeclared:
        raise ValueError(
            f"Declare these columns to have them stored: {', '.join(undeclared)}"
        )
    columns["match_key"] = pa.repeat(match_key, len(table))
    columns.setdefault("seq", pa.arange(first_seq, first_seq + len(table)))
    columns = {**dict.fromkeys(optional_columns, pa.nulls(len(table))), **columns}
    return pa.table({name: columns[name] for name in schema.names}).cast(schema)


def _serialize_chunk(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd")
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _deserialize_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in batch["chunk"]:
            yield from pa.ipc.open_stream(chunk.as_buffer())
