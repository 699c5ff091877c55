"""Pre-load data quality checks on a telemetry delivery: bad rows and duplicate recordings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, desc, lag, lit, when

from fragmill.functions.game import ROUND_KEY, tick_block
from fragmill.functions.hashing import content_hash
from fragmill.functions.names import quote_identifiers
from fragmill.operators.joins import lookup, union_by_name
from fragmill.operators.sequences import running
from fragmill.sources.manifest import listed_files
from fragmill.sources.telemetry import Telemetry, read_table, read_tables

# Maps each audited table to its event-time column.
AUDITED_TICK_COLUMNS = {
    "ticks": "tick",
    "kills": "tick",
    "damages": "tick",
    "bomb_events": "tick",
    "smokes": "start_tick",
    "infernos": "start_tick",
}

# Columns that identify a kill regardless of its source file.
KILL_IDENTITY_COLUMNS = ("tick", "attacker_name", "victim_name", "weapon")

# Number of 64-bit hashes in a match fingerprint.
NUM_FINGERPRINT_HASHES = 3


def union_audited_tables(telemetry: Telemetry) -> DataFrame:
    """Union all audited tables into a common narrow schema, with a row hash in `content`.

    Hashes are only compared within the same table, match and tick, so even at a trillion rows the
    probability of any false duplicate is below one in a million.
    """

    def select_audit_columns(name: str, tick_col: str) -> DataFrame:
        df = telemetry[name]
        row_hash = content_hash(
            quote_identifiers(column for column in df.columns if column != "seq")
        )
        return df.select(
            lit(name).alias("table_name"),
            *ROUND_KEY,
            "seq",
            col(tick_col).alias("tick"),
            row_hash.alias("content"),
        )

    return union_by_name(
        *(
            select_audit_columns(name, tick_col)
            for name, tick_col in AUDITED_TICK_COLUMNS.items()
        )
    )


def count_duplicate_and_late_rows(df: DataFrame) -> DataFrame:
    """Count total, duplicate and late rows per table, match and round.

    A row is late if one with a later tick was logged before it, i.e. its `seq` exceeds the running
    minimum in descending tick order. Duplicates share a tick and therefore a tick block, so both
    counts can use the same shuffle.
    """
    partition_cols = ["match_key", "table_name"]
    descending_order = [desc("tick"), desc("seq")]
    content_window = Window.partitionBy(*partition_cols, "block").orderBy(
        desc("tick"), "content"
    )
    same_tick, same_content = (
        lag(c).over(content_window) == col(c) for c in ("tick", "content")
    )
    return (
        df.withColumn("block", -tick_block())
        .transform(
            running,
            partition_cols,
            descending_order,
            "block",
            F.min,
            least_seq=col("seq"),
        )
        .withColumn("is_repeat", same_tick & same_content)
        .groupBy("table_name", *ROUND_KEY)
        .agg(
            count("*").alias("n_rows"),
            count_if("is_repeat").alias("n_repeats"),
            count_if(col("least_seq") < col("seq")).alias("n_late"),
        )
    )


def telemetry_audit(telemetry: Telemetry) -> DataFrame:
    """Count duplicate, late and unknown-round rows per raw table and match.

    The `listed` column indicates whether the match appears in the manifest.
    """
    known_rounds = telemetry["rounds"].select(*ROUND_KEY, lit(True).alias("is_known"))
    listed_matches = listed_files(telemetry["manifest"]).select(
        "match_key", lit(True).alias("listed")
    )
    return (
        count_duplicate_and_late_rows(union_audited_tables(telemetry))
        .join(known_rounds, list(ROUND_KEY), "left")
        .groupBy("table_name", "match_key")
        .agg(
            *(
                F.sum(count_col).alias(count_col)
                for count_col in ("n_rows", "n_repeats", "n_late")
            ),
            F.sum(when(col("is_known"), 0).otherwise(col("n_rows"))).alias(
                "n_unknown_round"
            ),
        )
        .join(listed_matches, "match_key", "left")
        .fillna({"listed": False})
        .select(
            "table_name",
            "match_key",
            "n_rows",
            "n_repeats",
            "n_late",
            "n_unknown_round",
            "listed",
        )
    )


def find_duplicate_recordings(kills: DataFrame) -> DataFrame:
    """Group matches with identical kills and treat the smallest `match_key` as the original.

    A match's fingerprint is the sum of its kill hashes, so it needs no sort and is independent of
    row order and partitioning. Grouping by fingerprint avoids pairwise comparisons, and at 192 bits
    the risk of an accidental collision is negligible.
    """
    hash_sums = (
        F.sum(content_hash(KILL_IDENTITY_COLUMNS, seed).cast("decimal(20, 0)"))
        for seed in range(NUM_FINGERPRINT_HASHES)
    )
    fingerprints = kills.groupBy("match_key").agg(
        array(*hash_sums).alias("fingerprint")
    )
    groups = fingerprints.groupBy("fingerprint").agg(
        F.min("match_key").alias("original_key"), count("*").alias("n_copies")
    )
    return lookup(fingerprints, groups, ["fingerprint"]).select(
        "match_key",
        "original_key",
        "n_copies",
        (col("match_key") != col("original_key")).alias("is_duplicate"),
    )


def query_telemetry_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count duplicate, late and unknown-round rows per raw table and match."""
    table_names = (*AUDITED_TICK_COLUMNS, "rounds", "manifest")
    return telemetry_audit(
        dict(zip(table_names, read_tables(spark, input_dir, *table_names), strict=True))
    )


def query_duplicate_recordings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find matches delivered under multiple file names, which the warehouse would double count."""
    return find_duplicate_recordings(read_table(spark, input_dir, "kills"))
