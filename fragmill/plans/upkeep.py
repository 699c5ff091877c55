"""Warehouse maintenance between loads: match retraction and small-file compaction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit

from fragmill.operators.joins import union_by_name
from fragmill.runtime import run_concurrently, materialize
from fragmill.sinks.table import TARGET_FILE_BYTES
from fragmill.sinks.warehouse import WAREHOUSE_TABLES, Warehouse


def retract_matches(
    spark: SparkSession, warehouse_dir: str, matches: DataFrame
) -> None:
    """Delete `matches` by `match_key` from all twelve tables and exclude them from future loads.

    Matches that are not stored are ignored. The retraction is recorded first and the `matches` rows
    are deleted next, so a partially deleted match never appears complete. Rerunning completes an
    interrupted retraction and does not write to tables that have no matching rows left.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    requested_keys = materialize(
        matches.select("match_key").distinct(), "named-matches"
    )
    stored_keys = warehouse.table("matches").read(requested_keys).select("match_key")
    retractions = warehouse.table("retractions")
    if not stored_keys.isEmpty():
        retractions.append_new(stored_keys)
    if not retractions.exists():
        return
    retracted_keys = materialize(retractions.read(requested_keys), "retracted-matches")
    warehouse.table("matches").delete(retracted_keys)
    fact_tables = [name for name in WAREHOUSE_TABLES if name != "matches"]
    run_concurrently(
        spark, lambda name: warehouse.table(name).delete(retracted_keys), fact_tables
    )


def compact_warehouse(
    spark: SparkSession, warehouse_dir: str, target_bytes: int = TARGET_FILE_BYTES
) -> list[str]:
    """Compact each table's files towards `target_bytes` and return the unreferenced folders.

    Each table is committed atomically, so an interruption cannot lose or duplicate rows. The
    returned folders belong to no table and can be deleted once no running job is reading them.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    tables = [warehouse.table(name) for name in warehouse.stored_tables()]
    run_concurrently(spark, lambda table: table.compact(target_bytes), tables)
    return [folder for table in tables for folder in table.unused_folders()]


def build_storage_report(warehouse: Warehouse) -> DataFrame:
    """Return `n_rows`, `n_matches`, `n_files` and `n_bytes` for each of the twelve tables."""

    def compute_stats(name: str) -> DataFrame:
        sizes = warehouse.table(name).file_sizes()
        return warehouse.read(name).agg(
            lit(name).alias("table_name"),
            count("*").alias("n_rows"),
            count_distinct("match_id").alias("n_matches"),
            lit(len(sizes)).cast("long").alias("n_files"),
            lit(sum(sizes)).cast("long").alias("n_bytes"),
        )

    return union_by_name(
        *run_concurrently(warehouse.spark, compute_stats, WAREHOUSE_TABLES)
    )
