"""Read a telemetry directory, where each table is a Parquet file or directory `<table>.parquet`."""

from __future__ import annotations

import re
from collections.abc import Callable, Collection, Mapping, Sequence
from functools import partial
from itertools import chain
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from fragmill.runtime import run_concurrently
from fragmill.sources.footers import SchemaSampleCache
from fragmill.sources.schemas import (
    SCHEMAS,
    SchemaError,
    conform_schema,
    require_columns,
)

Telemetry = dict[str, DataFrame]

SNAPSHOT_COLUMNS = ("match_key", "seq", "round_num", "tick", "side")

# Player properties included in a snapshot by default.
PLAYER_PROPERTIES = ("x", "y", "z", "name", "team_clan_name", "current_equip_value")


def table_path(input_dir: str, table: str) -> str:
    """Return the path of `table` in a telemetry directory."""
    return f"{input_dir}/{table}.parquet"


def read_table(
    spark: SparkSession,
    input_dir: str,
    table: str,
    optional_columns: Collection[str] = (),
    samples: SchemaSampleCache | None = None,
) -> DataFrame:
    """Read one raw table with its declared schema. Its files may omit only `optional_columns`.

    Each file's schema is validated rather than overridden, because Spark would silently read a
    missing column as nulls. When reading a table repeatedly, pass the same `samples` cache so that
    only new files are inspected.
    """
    path = table_path(input_dir, table)
    df = spark.read.parquet(path)
    files = df.inputFiles()
    if len(files) > 1:
        sample_files = (samples or SchemaSampleCache()).among(spark, files)
        schema = _merge_file_schemas(spark, sample_files, table, optional_columns)
        df = df if schema == df.schema else spark.read.schema(schema).parquet(path)
    return conform_schema(df, table, optional_columns)


def _merge_file_schemas(
    spark: SparkSession,
    files: Sequence[str],
    table: str,
    optional_columns: Collection[str],
) -> StructType:
    """Validate each file's schema and return a merged schema covering all of their columns."""

    def read_validated_schema(file: str) -> StructType:
        df = spark.read.parquet(re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(file)))
        try:
            conform_schema(df, table, optional_columns)
        except SchemaError as exc:
            raise SchemaError(f"{exc} (in {unquote(file)})") from None
        return df.schema

    declared_fields = {field.name: field for field in SCHEMAS[table]}
    merged_fields = {}
    for field in chain.from_iterable(
        run_concurrently(spark, read_validated_schema, files)
    ):
        name = field.name.lower()
        if merged_fields.setdefault(name, field).dataType != field.dataType:
            if name not in declared_fields:
                raise SchemaError(
                    f"{table}.{name} has different types in different files"
                )
            merged_fields[name] = declared_fields[name]
    return StructType(list(merged_fields.values()))


def read_tables(spark: SparkSession, input_dir: str, *tables: str) -> list[DataFrame]:
    """Read several raw tables and return them in the given order."""
    return run_concurrently(spark, partial(read_table, spark, input_dir), tables)


def read_telemetry(
    spark: SparkSession,
    input_dir: str,
    optional_columns: Mapping[str, Collection[str]] | None = None,
) -> Telemetry:
    """Read every raw table up front, so that invalid input fails before any processing.

    `optional_columns` maps each table to the declared columns that may be missing.
    """
    return make_telemetry_reader(spark, input_dir, optional_columns)()


def make_telemetry_reader(
    spark: SparkSession,
    input_dir: str,
    optional_columns: Mapping[str, Collection[str]] | None = None,
) -> Callable[[], Telemetry]:
    """Return a reusable `read_telemetry` for a directory that keeps receiving files.

    Each call reads all files but inspects the schemas of new ones only.
    """
    schema_caches = {table: SchemaSampleCache() for table in SCHEMAS}

    def read(table: str) -> DataFrame:
        return read_table(
            spark,
            input_dir,
            table,
            (optional_columns or {}).get(table, ()),
            schema_caches[table],
        )

    return lambda: dict(
        zip(SCHEMAS, run_concurrently(spark, read, SCHEMAS), strict=True)
    )


def downcast_equipment(ticks_df: DataFrame) -> DataFrame:
    """Downcast `current_equip_value` to smallint.

    An out-of-range value becomes null and sets `equip_overflow` instead of failing the job.
    """
    value = col("current_equip_value")
    downcast_value = value.try_cast("smallint")
    return ticks_df.withColumns(
        {
            "current_equip_value": downcast_value,
            "equip_overflow": value.isNotNull() & downcast_value.isNull(),
        }
    )


def select_snapshots(
    ticks_df: DataFrame, properties: Sequence[str] = PLAYER_PROPERTIES
) -> DataFrame:
    """Select player snapshots with the given properties, downcasting equipment if included."""
    require_columns(ticks_df, properties, "ticks")
    columns = list(dict.fromkeys([*SNAPSHOT_COLUMNS, *map(str.lower, properties)]))
    snapshots_df = ticks_df.select(*columns)
    return (
        downcast_equipment(snapshots_df)
        if "current_equip_value" in columns
        else snapshots_df
    )


def query_scan_telemetry(spark: SparkSession, input_dir: str) -> DataFrame:
    """Validate every raw table's schema and return the player snapshots."""
    return select_snapshots(read_telemetry(spark, input_dir)["ticks"])


def query_equip_value_cast(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each snapshot's equipment value as a smallint, with an overflow flag."""
    ticks_df = read_table(spark, input_dir, "ticks")
    return downcast_equipment(
        ticks_df.select("match_key", "seq", "current_equip_value")
    )
