"""A log-structured Parquet table with merge-on-read upserts.

Every write creates a new partition directory, or part, named `stored_part=<number>-<kind>`, and is
committed once Spark writes its `_SUCCESS` marker. Writes are therefore atomic, even on object
stores, and their cost is independent of table size. Files are never overwritten or deleted: an
upsert or replace hides older rows from `read`, and a DataFrame read earlier keeps its snapshot.

Files are sorted by `match_key`, so reading a few matches skips most row groups. Concurrent writers
are not supported.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, to_json, xxhash64
from pyspark.sql.types import BooleanType, StructType

from fragmill.functions.names import quote_identifiers
from fragmill.operators.joins import lookup, union_by_name
from fragmill.operators.pruning import filter_by_matches
from fragmill.runtime import materialize
from fragmill.sinks import files
from fragmill.sources.schemas import SchemaError

APPEND = "append"
UPSERT = "upsert"
REPLACE = "replace"

# An upsert's directory name includes its key: `stored_part=000000007-upsert.match_key.round_num`.
# A merged part's name includes the first write it covers: `000000009-from5-append`.
PART_COLUMN = "stored_part"
PART_DIR_PATTERN = re.compile(
    rf"{PART_COLUMN}=(\d+)(?:-from(\d+))?-({APPEND}|{UPSERT}|{REPLACE})((?:\.\w+)*)"
)

MAX_LIVE_PARTS = 16
TARGET_FILE_BYTES = 128 << 20

# Flags an upsert row as a tombstone, which only marks the older rows for its key as deleted.
TOMBSTONE_COLUMN = "stored_removal"

MATCH_KEY = ("match_key",)


class SchemaDriftError(SchemaError):
    """Raised when a batch's column names or types differ from those of the target table."""


class TablePart(NamedTuple):
    """The partition directory created by one write, covering writes `first` through `number`."""

    number: int
    first: int
    kind: str
    key: tuple[str, ...]
    path: str


class StoredTable:
    """A handle to the table at `path`, which may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def exists(self) -> bool:
        """Return whether the table has at least one committed write."""
        return any(self._live_parts())

    def read(self, matches: DataFrame | None = None) -> DataFrame:
        """Return the table's current rows. Without upserts this is a plain Parquet scan.

        If `matches` is given, only the rows and upserts for those matches are read and merged.
        """
        parts = list(self._live_parts())
        if not parts:
            raise FileNotFoundError(f"No table has been stored at {self.path}")
        schema = self._schema(parts[0])
        df = self._scan(parts, schema, matches)
        for key in {part.key for part in parts[:-1] if part.kind == UPSERT}:
            # Scan upserts separately so the planner can broadcast small ones and avoid a shuffle.
            upserts_df = self._scan(
                [part for part in parts if part.key == key], schema, matches
            )
            df = _drop_superseded_rows(df, upserts_df, key).where(
                col(TOMBSTONE_COLUMN).isNull()
            )
        return df.select(*quote_identifiers(schema.names))

    def aligned(self, df: DataFrame) -> DataFrame:
        """Return `df` in table column order. Raise `SchemaDriftError` if names or types differ."""
        latest_part = next(self._live_parts(), None)
        if latest_part is None:
            return df
        schema = self._schema(latest_part)
        table_fields = {field.simpleString() for field in schema}
        batch_fields = {field.simpleString() for field in df.schema}
        if table_fields != batch_fields:
            raise SchemaDriftError(
                f"Batch refused by {self.path}: it lacks {sorted(table_fields - batch_fields)} "
                f"and adds {sorted(batch_fields - table_fields)}"
            )
        return df.select(*quote_identifiers(schema.names))

    def append(self, df: DataFrame) -> None:
        """Append `df`, resolving columns by name. The first write defines the table's schema."""
        self._write(self.aligned(df), APPEND)

    def append_new(self, df: DataFrame) -> None:
        """Append only the rows for matches that are not already in the table.

        The existing keys are materialized first. Otherwise the planner would estimate one key per
        table row and shuffle all of `df` just for the anti join.
        """
        if self.exists():
            existing_keys = materialize(
                self.read().select(*MATCH_KEY).distinct(), "held-matches"
            )
            df = lookup(df, existing_keys, MATCH_KEY, "left_anti")
        self.append(df)

    def upsert(
        self,
        df: DataFrame,
        key: Sequence[str] = MATCH_KEY,
        also_remove: DataFrame | None = None,
    ) -> None:
        """Upsert `df`, replacing all existing rows with the same `key`. This is idempotent.

        Existing rows for the keys in `also_remove` are deleted even if `df` has no rows for them.
        """
        df = self.aligned(df)
        if also_remove is not None and self.exists():
            df = union_by_name(
                df, also_remove.select(*key, lit(True).alias(TOMBSTONE_COLUMN))
            )
        self._write(df, _upsert_label(key))

    def delete(self, matches: DataFrame) -> None:
        """Delete the rows for `matches`. Nothing is written if the table has no such rows."""
        existing_df = self.read(matches)
        if not existing_df.isEmpty():
            self.upsert(existing_df.limit(0), also_remove=matches)

    def replace(self, df: DataFrame) -> None:
        """Replace the entire table with `df`, which may have a different schema."""
        self._write(df, REPLACE)

    def compact(self, target_bytes: int = TARGET_FILE_BYTES) -> None:
        """Rewrite the table as one part with files of about `target_bytes` each.

        The file count never increases. Files are range-partitioned by match, and a match too large
        for one file is split across several.
        """
        sizes = self.file_sizes()
        n_files = min(math.ceil(sum(sizes) / target_bytes), len(sizes))
        if n_files == len(sizes) and len(list(self._live_parts())) <= 1:
            return
        df = self.read()
        key_columns = [name for name in MATCH_KEY if name in df.columns]
        event_hash = xxhash64(
            lit(0), *(name for name in ("seq", "tick") if name in df.columns)
        )
        salt = event_hash if key_columns else xxhash64(to_json(struct("*")))
        self.replace(df.repartitionByRange(n_files, *key_columns, salt))

    def merge_recent_parts(self, max_parts: int = MAX_LIVE_PARTS) -> None:
        """Compact incrementally to at most `max_parts` parts, avoiding a full rewrite if possible.

        Parts are merged from newest to oldest, stopping at one that covers more writes than all
        newer parts combined. Each row is therefore rewritten O(log n) times over n writes.
        """
        parts = list(self._live_parts())
        if len(parts) <= max_parts:
            return
        write_counts = [part.number - part.first + 1 for part in parts]
        n_merged = len(parts) - max_parts + 1
        while n_merged < len(parts) and write_counts[n_merged] <= sum(
            write_counts[:n_merged]
        ):
            n_merged += 1
        recent_parts, (_, _, kind, key, _) = parts[:n_merged], parts[0]
        if n_merged == len(parts) or any(
            (part.kind, part.key) != (kind, key) for part in recent_parts
        ):
            self.compact()
            return
        df = self._scan(recent_parts, self._schema(parts[0]), None)
        df = _drop_superseded_rows(df, df, key) if key else df.drop(TOMBSTONE_COLUMN)
        label = ".".join([f"from{recent_parts[-1].first}-{kind}", *key])
        self._write(df.drop(PART_COLUMN).hint("rebalance"), label)

    def file_sizes(self) -> list[int]:
        """Return the size in bytes of each data file in the table's live parts."""
        part_dirs = (part.path for part in self._live_parts())
        return [
            size
            for part_dir in part_dirs
            for size in files.get_data_file_sizes(self.spark, part_dir)
        ]

    def unused_folders(self) -> list[str]:
        """List superseded and uncommitted part paths, safe to delete while no job uses the table."""
        live_parts = set(self._live_parts())
        return [part.path for part in self._all_parts() if part not in live_parts]

    def _all_parts(self) -> list[TablePart]:
        parsed_names = filter(
            None,
            map(PART_DIR_PATTERN.fullmatch, files.list_names(self.spark, self.path)),
        )
        parts = []
        for parsed_name in parsed_names:
            number, first, kind, key = parsed_name.groups()
            first = 0 if kind == REPLACE else int(first or number)
            path = f"{self.path}/{parsed_name[0]}"
            parts.append(
                TablePart(int(number), first, kind, tuple(key.split(".")[1:]), path)
            )
        return parts

    def _live_parts(self) -> Iterator[TablePart]:
        """Yield the committed parts that no later part supersedes, newest first."""
        covered_from = math.inf
        for part in reversed(self._all_parts()):
            if part.number < covered_from and files.exists(
                self.spark, f"{part.path}/_SUCCESS"
            ):
                yield part
                covered_from = part.first

    def _schema(self, part: TablePart) -> StructType:
        return self.spark.read.parquet(part.path).drop(TOMBSTONE_COLUMN).schema

    def _scan(
        self, parts: Sequence[TablePart], schema: StructType, matches: DataFrame | None
    ) -> DataFrame:
        read_schema = StructType(list(schema)).add(TOMBSTONE_COLUMN, BooleanType())
        reader = self.spark.read.schema(read_schema).option("basePath", self.path)
        df = reader.parquet(*(part.path for part in parts))
        return df if matches is None else filter_by_matches(df, matches)

    def _write(self, df: DataFrame, label: str) -> None:
        if "match_key" in df.columns:
            df = df.sortWithinPartitions("match_key")
        part_number = max((part.number for part in self._all_parts()), default=0) + 1
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(f"{self.path}/{PART_COLUMN}={part_number:09d}-{label}")


def _upsert_label(key: Sequence[str]) -> str:
    return ".".join([UPSERT, *key])


def _drop_superseded_rows(
    df: DataFrame, upserts_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Drop rows whose key was upserted by a later part. A struct key makes the join null-safe."""
    key_struct = struct(*key).alias("_key")
    latest_part_by_key = upserts_df.groupBy(key_struct).agg(
        F.max(PART_COLUMN).alias("_latest")
    )
    return (
        lookup(df.select("*", key_struct), latest_part_by_key, ["_key"], "left")
        .where(col("_latest").isNull() | (col(PART_COLUMN) >= col("_latest")))
        .drop("_key", "_latest")
    )
