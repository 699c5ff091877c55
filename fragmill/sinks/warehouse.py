"""Match warehouse layout: one `StoredTable` per directory under a common root."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit

from fragmill.operators.joins import union_by_name
from fragmill.runtime import run_concurrently
from fragmill.sinks.table import StoredTable

WAREHOUSE_TABLES = (
    "matches",
    "rounds",
    "damages",
    "kills",
    "game_state",
    "bomb_events",
    "entry_kills",
    "shots",
    "he_grenades",
    "flashbangs",
    "infernos",
    "smokes",
)

# In order: all IDs ever assigned, rejected recordings with reasons, matches with a reload in
# progress, and permanently deleted matches.
METADATA_TABLES = ("match_ids", "rejects", "open_reloads", "retractions")


class Warehouse:
    """The warehouse at `root`. A row in `matches` indicates that the match is fully loaded."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table(self, name: str) -> StoredTable:
        """Return a handle to the named table, which may not exist yet."""
        return StoredTable(self.spark, f"{self.root}/{name}")

    def read(self, name: str) -> DataFrame:
        """Return the current rows of the named table."""
        return self.table(name).read()

    def stored_tables(self) -> list[str]:
        """Return the names of the existing tables."""
        names = (*WAREHOUSE_TABLES, *METADATA_TABLES)
        return [name for name in names if self.table(name).exists()]

    def register_views(self) -> None:
        """Register each existing table as a temporary view with the same name."""
        for name in self.stored_tables():
            self.read(name).createOrReplaceTempView(name)

    def row_counts(
        self, matches: DataFrame, tables: Sequence[str] = WAREHOUSE_TABLES
    ) -> DataFrame:
        """Return `n_rows` per `table_name` for each match in `matches`, including zero counts."""

        def count_rows_by_match(name: str) -> DataFrame:
            grouped = self.read(name).groupBy(
                "match_key", lit(name).alias("table_name")
            )
            return grouped.agg(count("*").alias("n_rows"))

        existing_tables = [name for name in tables if self.table(name).exists()]
        zero_counts = matches.select(
            "match_key",
            explode(lit(list(tables))).alias("table_name"),
            lit(0).alias("n_rows"),
            lit(True).alias("wanted"),
        )
        return (
            union_by_name(
                zero_counts,
                *run_concurrently(self.spark, count_rows_by_match, existing_tables),
            )
            .groupBy("match_key", "table_name")
            .agg(F.sum("n_rows").alias("n_rows"), F.max("wanted").alias("wanted"))
            .where("wanted")
            .drop("wanted")
        )

    def load_report(self, recordings: DataFrame, tables: Sequence[str]) -> DataFrame:
        """Return each recording's `loaded` flag and an `n_<table>` row count for each table."""
        return (
            self.row_counts(recordings, ["matches", *tables])
            .groupBy("match_key")
            .pivot("table_name", ["matches", *tables])
            .sum("n_rows")
            .select(
                "match_key",
                (col("matches") > 0).alias("loaded"),
                *(col(name).alias(f"n_{name}") for name in tables),
            )
        )
