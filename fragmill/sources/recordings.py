"""Decode recordings in the MREC format into the raw telemetry tables.

A file is the magic bytes `MREC` followed by frames, each with a kind (one byte), a length (four
bytes, big-endian) and a payload. Kind 0 ends the recording, kinds 1 to 11 hold rows of the
`MATCH_TABLES` in that order, and other kinds are skipped. A row payload is a zlib-compressed JSON
object with one array per column, all of the same length.

Python only splits a file into frames and decompresses them. Spark validates the JSON and explodes
it into rows per frame, so a long recording is distributed across tasks. A large frame is spilled to
a temporary file and emitted in row-aligned chunks, so it does not have to fit in memory.
"""

from __future__ import annotations

import mmap
import re
import struct
import tempfile
import zlib
from collections.abc import Collection, Iterator, Mapping
from itertools import compress
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_sort,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    flatten,
    get,
    greatest,
    inline,
    json_array_length,
    lit,
    lower,
    map_entries,
    min_by,
    schema_of_variant,
    substring_index,
    transform,
    transform_keys,
    try_element_at,
    try_parse_json,
    when,
)
from pyspark.sql.types import StructField

from fragmill.functions.game import coalesce_zero
from fragmill.operators.joins import lookup, union_by_name
from fragmill.runtime import run_concurrently, materialize, new_scratch_path, shipped
from fragmill.sources.manifest import find_recordings
from fragmill.sources.schemas import (
    FLAG,
    EXTRA_FIELDS,
    MATCH_TABLES,
    REAL,
    SCHEMAS,
    TEXT,
    WHOLE,
    require_columns,
)
from fragmill.sources.telemetry import Telemetry, table_path

MAGIC = b"MREC"
FRAME_HEADER_FORMAT = ">BI"
END_FRAME_KIND = 0

# Frames whose decompressed size exceeds this are split into chunks of about this size.
PIECE_BYTES = 4 << 20

# Spark's size limit for a variant value. A single row above it cannot be split any further.
MAX_VARIANT_BYTES = 128 << 20

# Inferred JSON array types compatible with each data type. VOID is an empty or all-null array.
COMPATIBLE_ARRAY_PATTERNS = {
    WHOLE: r"^ARRAY<(VOID|BIGINT)>$",
    REAL: r"^ARRAY<(VOID|BIGINT|DOUBLE|DECIMAL\(\d+,\d+\))>$",
    FLAG: r"^ARRAY<(VOID|BOOLEAN)>$",
    TEXT: r"^ARRAY<(VOID|STRING)>$",
}

UNDECODABLE = "undecodable"
MISSING_COLUMN = "missing_column"
OVERSIZED_ROW = "oversized_row"

_NOT_AN_OBJECT_ERROR = "a frame is not one JSON object"
_LENGTH_MISMATCH_ERROR = "a frame's lists differ in length"
_ROW_TOO_LARGE_ERROR = "a single row is more than Spark can parse"

_JSON_STRING_PATTERN = rb'"(?:[^"\\]++|\\.)*+"'
_ARRAY_START_PATTERN = re.compile(
    rb'(?:[^"\[]++|%b)*+\[[ \t\n\r]*+' % _JSON_STRING_PATTERN
)
_NEXT_DELIMITER_PATTERN = re.compile(
    rb'\s*+((?:[^"\[\]{},]++|%b)*+)([\[\]{},])' % _JSON_STRING_PATTERN
)

_FRAME_DDL = (
    "match_key string, frame bigint, table_name string, json string, error string"
)
_FRAME_SCHEMA = pa.schema(
    {
        "match_key": "utf8",
        "frame": "int64",
        "table_name": "utf8",
        "json": "utf8",
        "error": "utf8",
    }
)


class DecodeResult(NamedTuple):
    """Tables decoded from valid recordings, plus a `fault` and `detail` for each failed one."""

    tables: Telemetry
    failures: DataFrame


def read_recording_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the `recordings` table with each file's `path`, `modification_time` and `content`."""
    files_df = spark.read.parquet(table_path(input_dir, "recordings"))
    require_columns(files_df, ("path", "modification_time", "content"), "recordings")
    return files_df


def decode_files(
    files_df: DataFrame, required: Mapping[str, Collection[str]]
) -> DecodeResult:
    """Decode the recordings in `files_df`. A recording that fails at any point produces no rows.

    The fault is `undecodable` if the recording violates the format, with the first error as the
    detail. It is `missing_column` if a frame lacks a column `required` for its table. Frames can be
    any size, but a single row too large for Spark to parse fails with `oversized_row`.

    Other missing columns are filled with nulls, undeclared columns pass through with an inferred
    type, and column names are lowercased.
    """
    recordings_df = find_recordings(files_df, keep=["content"]).select(
        "match_key", "content"
    )
    frames_df = recordings_df.mapInArrow(shipped(_split_into_frames), _FRAME_DDL)
    frames_df = materialize(
        _validate_frames(frames_df.repartition("match_key", "frame"), required),
        "frames",
    )

    first_error = min_by("error", when(col("error").isNotNull(), col("frame")))
    missing_columns = array_sort(array_distinct(flatten(collect_set("missing"))))
    fault = when(first_error == _ROW_TOO_LARGE_ERROR, OVERSIZED_ROW).otherwise(
        UNDECODABLE
    )
    failures_df = (
        frames_df.where(col("error").isNotNull() | (F.size("missing") > 0))
        .groupBy("match_key")
        .agg(
            when(first_error.isNull(), MISSING_COLUMN).otherwise(fault).alias("fault"),
            coalesce(first_error, array_join(missing_columns, ", ")).alias("detail"),
        )
    )
    failures_df = materialize(failures_df, "failed-recordings")
    valid_df = lookup(
        frames_df, failures_df.select("match_key"), ["match_key"], "left_anti"
    )
    undeclared_fields = _infer_undeclared_fields(valid_df)
    tables = {
        name: _explode_frames(
            valid_df, name, _get_declared_fields(name) + undeclared_fields[name]
        )
        for name in MATCH_TABLES
    }
    return DecodeResult(tables, failures_df)


def decode_to_folder(
    files_df: DataFrame,
    output_dir: str,
    optional_columns: Collection[str] = ("kills.wipe",),
) -> DataFrame:
    """Decode `files_df` into a new telemetry directory.

    Return a report with each recording's `match_key`, `decoded` flag and any `error`, which is also
    written to the `decoding` table. Every declared column outside `optional_columns` is required,
    so downstream jobs do not mistake filled-in nulls for data. By default, only the flag that newer
    recorders omit is optional.
    """
    required = {
        table: [
            name
            for name in SCHEMAS[table].names
            if f"{table}.{name}" not in optional_columns
        ]
        for table in MATCH_TABLES
    }
    outputs, failures_df = decode_files(files_df, required)
    outputs["decoding"] = lookup(
        find_recordings(files_df), failures_df, ["match_key"], "left"
    ).select(
        "match_key",
        col("fault").isNull().alias("decoded"),
        concat("fault", lit(": "), "detail").alias("error"),
    )
    if "size_bytes" not in files_df.columns:
        files_df = files_df.withColumn("size_bytes", coalesce_zero(F.length("content")))
    outputs["manifest"] = files_df.select(*SCHEMAS["manifest"].names)

    def write_table(name: str) -> None:
        outputs[name].write.parquet(table_path(output_dir, name))

    run_concurrently(files_df.sparkSession, write_table, outputs)
    return files_df.sparkSession.read.parquet(table_path(output_dir, "decoding"))


def query_decode_recordings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Decode the binary recordings to a scratch path and report each one's error or row count."""
    output_dir = new_scratch_path(spark, "telemetry")
    report_df = decode_to_folder(read_recording_files(spark, input_dir), output_dir)
    paths = [table_path(output_dir, name) for name in MATCH_TABLES]
    keys_df = union_by_name(
        *(spark.read.schema("match_key string").parquet(path) for path in paths)
    )
    counts_df = keys_df.groupBy("match_key").agg(count("*").alias("n_rows"))
    return report_df.join(counts_df, "match_key", "left").fillna({"n_rows": 0})


def _get_declared_fields(table: str) -> list[StructField]:
    payload_fields = [field for field in SCHEMAS[table] if field.name != "match_key"]
    return payload_fields + EXTRA_FIELDS.get(table, [])


def _split_into_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one row per frame or chunk, plus a final `error` row if a file fails to decode."""
    for batch in batches:
        for match_key, content in zip(
            batch["match_key"].to_pylist(), batch["content"], strict=True
        ):
            frame_key = {"match_key": match_key, "frame": 0}
            try:
                for table, text in _frames(content.as_py()):
                    row = {**frame_key, "table_name": table, "json": text}
                    yield pa.RecordBatch.from_pylist([row], _FRAME_SCHEMA)
                    frame_key["frame"] += 1
            except (ValueError, zlib.error) as exc:
                yield pa.RecordBatch.from_pylist(
                    [{**frame_key, "error": str(exc)}], _FRAME_SCHEMA
                )


def _frames(content: bytes | None) -> Iterator[tuple[str, str]]:
    if content is None:
        raise ValueError("the file could not be read")
    if not content.startswith(MAGIC):
        raise ValueError("the file is not a recording")
    end = len(MAGIC)
    while (start := end + struct.calcsize(FRAME_HEADER_FORMAT)) <= len(content):
        kind, length = struct.unpack(FRAME_HEADER_FORMAT, content[end:start])
        if kind == END_FRAME_KIND:
            return
        end = start + length
        if end > len(content):
            raise ValueError("the file breaks off inside a frame")
        if kind <= len(MATCH_TABLES):
            for chunk in _decompress_frame(content[start:end]):
                yield MATCH_TABLES[kind - 1], chunk.decode()
    raise ValueError("the file has no end frame")


def _decompress_frame(payload: bytes) -> Iterator[bytes]:
    """Yield a frame's decompressed JSON, split into chunks if it exceeds `PIECE_BYTES`."""
    decompressor = zlib.decompressobj()
    with tempfile.SpooledTemporaryFile(PIECE_BYTES) as spool:
        while not decompressor.eof and (
            decompressed := decompressor.decompress(payload, PIECE_BYTES)
        ):
            spool.write(decompressed)
            payload = decompressor.unconsumed_tail
        if not decompressor.eof or decompressor.unused_data:
            raise ValueError("a frame is not one zlib stream")
        size = spool.tell()
        spool.seek(0)
        if size <= PIECE_BYTES:
            yield spool.read()
        else:
            spool.flush()
            with mmap.mmap(spool.fileno(), size, access=mmap.ACCESS_READ) as text:
                yield from _pieces(text)


def _pieces(text: mmap.mmap) -> Iterator[bytes]:
    """Split a frame's JSON into chunks, slicing every array at the same row boundaries.

    Each chunk repeats the JSON surrounding the arrays so that Spark can validate it.
    """
    array_starts, array_ends, lengths = [], [0], set()
    while array_match := _ARRAY_START_PATTERN.match(text, array_ends[-1]):
        length, end = 0, array_match.end()
        array_starts.append(end)
        for end in _iter_value_end_offsets(text, array_starts[-1]):
            length += 1
        array_ends.append(end)
        lengths.add(length)
    if len(lengths) > 1:
        raise ValueError(_LENGTH_MISMATCH_ERROR)
    envelope_spans = list(zip(array_ends, [*array_starts, len(text)]))

    def build_chunk(starts: list[int], ends: Collection[int]) -> bytes:
        spans = sorted([*envelope_spans, *zip(starts, ends)])
        if sum(stop - start for start, stop in spans) > MAX_VARIANT_BYTES:
            raise ValueError(_ROW_TOO_LARGE_ERROR)
        return b"".join(text[start:stop] for start, stop in spans)

    chunk_starts, prev_row_ends = array_starts, None
    for row_ends in zip(
        *(_iter_value_end_offsets(text, start) for start in array_starts)
    ):
        if prev_row_ends and sum(row_ends) - sum(chunk_starts) > PIECE_BYTES:
            yield build_chunk(chunk_starts, prev_row_ends)
            chunk_starts = [end + 1 for end in prev_row_ends]
        prev_row_ends = row_ends
    yield build_chunk(chunk_starts, array_ends[1:])


def _iter_value_end_offsets(text: mmap.mmap, start: int) -> Iterator[int]:
    """Yield the offset of the comma or bracket after each array element, beginning at `start`."""
    if text[start : start + 1] == b"]":
        return
    offset, depth = start, 1
    while depth:
        token = _NEXT_DELIMITER_PATTERN.match(text, offset)
        if (
            not token
            or offset == start
            and token.start(1) == token.end(1)
            and token[2] in b",]}"
        ):
            raise ValueError(_NOT_AN_OBJECT_ERROR)
        offset, delimiter = token.end(), token[2]
        depth += (delimiter in b"[{") - (delimiter in b"]}")
        if depth == 0 or depth == 1 and delimiter == b",":
            yield offset - 1
            start = offset


def _parse_column_arrays() -> Column:
    """Parse a frame's JSON into a map of column name to array, or null if it is not an object."""
    return try_parse_json("json").try_cast("map<string, variant>")


def _validate_frames(
    frames_df: DataFrame, required: Mapping[str, Collection[str]]
) -> DataFrame:
    """Add each frame's `columns` (name, type and length), `missing` columns and any `error`."""

    def describe_column(entry: Column) -> Column:
        return F.struct(
            concat_ws(".", "table_name", lower(entry["key"])).alias("name"),
            schema_of_variant(entry["value"]).alias("type"),
            F.size(entry["value"].try_cast("array<variant>")).alias("length"),
        )

    declared_types = {
        f"{t}.{field.name}": field.dataType
        for t in MATCH_TABLES
        for field in _get_declared_fields(t)
    }

    def has_type_mismatch(column: Column) -> Column:
        mismatches = (
            column["name"].isin(
                [name for name in declared_types if declared_types[name] == data_type]
            )
            & ~column["type"].rlike(pattern)
            for data_type, pattern in COMPATIBLE_ARRAY_PATTERNS.items()
        )
        return greatest(~column["type"].startswith("ARRAY<"), *mismatches)

    columns = col("columns")
    names = col("columns.name")
    mistyped_name = get(F.filter(columns, has_type_mismatch), 0)["name"]
    reserved_names = [
        concat("table_name", lit(name)) for name in (".match_key", ".match_id")
    ]
    n_json_values = json_array_length(concat(lit("["), "json", lit("]")))
    error = (
        when(col("error").isNotNull(), col("error"))
        .when(columns.isNull() | ~n_json_values.eqNullSafe(1), _NOT_AN_OBJECT_ERROR)
        .when(
            mistyped_name.isNotNull(),
            concat(mistyped_name, lit(" has a value of the wrong type")),
        )
        .when(F.size(array_distinct(columns["length"])) > 1, _LENGTH_MISMATCH_ERROR)
        .when(
            F.size(array_except(names, array(*reserved_names))) < F.size(names),
            "a frame's column names clash",
        )
    )
    required_names = [
        f"{table}.{name}"
        for table, column_names in required.items()
        for name in column_names
    ]
    required_for_table = F.filter(
        lit(required_names).cast("array<string>"),
        lambda name: substring_index(name, ".", 1) == col("table_name"),
    )
    missing = array_except(required_for_table, concat(names, array(*reserved_names)))
    parsed_df = frames_df.withColumn(
        "columns", transform(map_entries(_parse_column_arrays()), describe_column)
    )
    return parsed_df.withColumns({"error": error, "missing": missing})


def _infer_undeclared_fields(frames_df: DataFrame) -> dict[str, list[StructField]]:
    """Infer the schema of each table's undeclared columns.

    A column gets the first type compatible with all of its arrays, falling back to string.
    """
    type_checks = [
        F.min(col("type").rlike(pattern))
        for pattern in COMPATIBLE_ARRAY_PATTERNS.values()
    ]
    fields_by_table = {table: [] for table in MATCH_TABLES}
    compatibility_df = (
        frames_df.select(inline("columns")).groupBy("name").agg(*type_checks)
    )
    for name, *is_compatible in sorted(compatibility_df.collect()):
        table, _, column = name.partition(".")
        if column not in (field.name for field in _get_declared_fields(table)):
            fields_by_table[table].append(
                StructField(
                    column,
                    next(compress(COMPATIBLE_ARRAY_PATTERNS, is_compatible), TEXT),
                )
            )
    return fields_by_table


def _explode_frames(
    frames_df: DataFrame, table: str, fields: list[StructField]
) -> DataFrame:
    def get_typed_array(field: StructField) -> Column:
        raw_array = try_element_at("lists", lit(field.name))
        return raw_array.cast(f"array<{field.dataType.simpleString()}>")

    column_arrays = transform_keys(
        _parse_column_arrays(), lambda name, _: lower(name)
    ).alias("lists")
    parsed_df = frames_df.where(col("table_name") == table).select(
        "match_key", column_arrays
    )
    # arrays_zip returns null if any input is null, so pass missing columns as empty arrays, which
    # it pads with nulls.
    zipped = arrays_zip(
        *(coalesce(get_typed_array(field), array()) for field in fields)
    )
    exploded_df = parsed_df.select("match_key", inline(zipped))
    return exploded_df.toDF("match_key", *(field.name for field in fields))
