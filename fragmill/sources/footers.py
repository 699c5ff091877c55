"""Inspect the schema of every file in a Parquet table.

Spark infers a table's schema from a single file and returns nulls for columns missing from other
files. To detect such mismatches, executors read every file's footer with PyArrow.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from fragmill.runtime import shipped


def one_file_of_each_schema(spark: SparkSession, files: Sequence[str]) -> list[str]:
    """Return the first file by path for each distinct schema, plus any that PyArrow cannot open."""

    @arrow_udf("string")
    @shipped
    def fingerprint_udf(locations: pa.Array) -> pa.Array:
        return pa.array(map(_schema_fingerprint, locations.to_pylist()), pa.string())

    n_partitions = min(spark.sparkContext.defaultParallelism, len(files) // 16 + 1)
    files_df = spark.createDataFrame(pa.table({"file": files})).repartition(
        n_partitions, "file"
    )
    samples_df = files_df.groupBy(fingerprint_udf("file")).agg(
        F.min("file").alias("file")
    )
    return sorted(row.file for row in samples_df.collect())


class SchemaSampleCache:
    """Cache one sample file per schema for a growing table, to avoid rereading every footer."""

    def __init__(self) -> None:
        self._seen: set[str] = set()
        self._samples: list[str] = []

    def among(self, spark: SparkSession, files: Sequence[str]) -> list[str]:
        """Return one sample per schema in `files`, rebuilding the cache if any file was removed."""
        current_files = set(files)
        if not self._seen <= current_files:
            self._seen, self._samples = set(), []
        if new_files := sorted(current_files - self._seen):
            self._samples = one_file_of_each_schema(spark, [*self._samples, *new_files])
            self._seen = current_files
        return self._samples


def with_file_schema_check(stream: DataFrame) -> DataFrame:
    """Add a check that fails a micro-batch if any of its files is missing a column of `stream`."""
    with_metadata = stream.select("*", "_metadata")
    file_paths = with_metadata.where(col("_metadata.row_index") == 0).select(
        "_metadata.file_path"
    )
    empty_check_df = file_paths.mapInArrow(
        partial(shipped(_require_file_columns), stream.columns), stream.schema
    )
    return with_metadata.drop("_metadata").union(empty_check_df)


def _read_schema(location: str) -> pa.Schema:
    filesystem, path = fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", location))
    return pq.read_schema(path, filesystem=filesystem)


def _schema_fingerprint(location: str) -> str:
    try:
        return hashlib.sha256(
            _read_schema(location).remove_metadata().serialize()
        ).hexdigest()
    except (OSError, pa.ArrowException):
        return location


def _require_file_columns(
    required_columns: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for location in batch["file_path"].to_pylist():
            file_columns = set(map(str.lower, _read_schema(location).names))
            missing = [name for name in required_columns if name not in file_columns]
            if missing:
                raise ValueError(f"{location} lacks the columns: {', '.join(missing)}")
    yield from ()
