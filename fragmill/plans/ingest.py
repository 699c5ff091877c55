"""Ingest a tournament's binary recordings directly into the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, desc, lit, substring_index, when

from fragmill.operators.joins import lookup, union_by_name
from fragmill.plans.facts import DEFAULT_SETTINGS, LoadSettings
from fragmill.plans.load import LoadSummary, load_recordings, get_pending_recordings
from fragmill.runtime import materialize, new_scratch_path
from fragmill.sinks.warehouse import Warehouse
from fragmill.sources.manifest import (
    RECORDINGS_ROOT,
    find_recordings,
    list_tournament_files,
    with_content,
)
from fragmill.sources.recordings import decode_files, read_recording_files
from fragmill.sources.schemas import MATCH_TABLES
from fragmill.tables.cleaning import DROPPED_COLUMNS


def ingest_folder(
    spark: SparkSession,
    folder: str,
    warehouse_dir: str,
    settings: LoadSettings = DEFAULT_SETTINGS,
) -> LoadSummary:
    """Ingest the `.dem` files in `folder` (non-recursively), using its name as the tournament.

    Files that are already loaded are not opened.
    """
    listing = materialize(list_tournament_files(spark, folder), "listed-files")
    pending = get_pending_recordings(
        find_recordings(listing), Warehouse(spark, warehouse_dir)
    )
    files = with_content(listing.join(pending, "path", "left_semi"))
    return ingest_files(files, warehouse_dir, settings)


def ingest_files(
    files: DataFrame, warehouse_dir: str, settings: LoadSettings = DEFAULT_SETTINGS
) -> LoadSummary:
    """Decode `files` (path, modification_time, content) and load those not yet in the warehouse.

    A recording is skipped, with the reason written to `rejects`, if it cannot be decoded, is
    missing a column required by `settings`, or fails validation.
    """
    warehouse = Warehouse(files.sparkSession, warehouse_dir)
    required_columns = {
        table: settings.required_columns(table) for table in MATCH_TABLES
    }
    tables, failures = decode_files(files, required_columns)
    for name in DROPPED_COLUMNS:
        tables[name] = _align_to_stored_schema(tables[name], warehouse, name)

    pending = get_pending_recordings(find_recordings(files), warehouse)
    skipped = lookup(failures, pending, ["match_key"], "left_semi")
    reason = concat_ws(": ", "fault", "detail").alias("reason")
    warehouse.table("rejects").upsert(skipped.select("match_key", reason))
    decoded = lookup(pending, failures, ["match_key"], "left_anti")
    n_loaded, n_rejected = load_recordings(tables, decoded, warehouse, settings)
    return LoadSummary(n_loaded, n_rejected + skipped.count())


def build_ingest_report(warehouse: Warehouse) -> DataFrame:
    """Return the `outcome` of each loaded or rejected recording, with metrics for loaded ones."""
    metrics_by_table = {
        "rounds": {"n_rounds": lit(1)},
        "kills": {"n_kills": lit(1)},
        "shots": {"n_shots": lit(1), "shot_damage": col("damage_dealt")},
        "he_grenades": {"n_smoke_pops": col("smoke_popped").cast("int")},
    }
    names = [name for metrics in metrics_by_table.values() for name in metrics]
    dfs = (
        warehouse.read(table).withColumns(metrics).select("match_key", *metrics)
        for table, metrics in metrics_by_table.items()
    )
    totals = (
        union_by_name(*dfs)
        .groupBy("match_key")
        .agg(*(F.sum(name).alias(name) for name in names))
    )
    match_columns = ("tournament_id", "date", "team1", "team2", "map_name")
    loaded = (
        warehouse.read("matches")
        .select("match_key", lit("loaded").alias("outcome"), *match_columns)
        .join(totals, "match_key", "left")
        .fillna(0, names)
    )
    has_fault = col("reason").contains(": ")
    outcome = when(has_fault, substring_index("reason", ": ", 1)).otherwise("rejected")
    skipped = (
        warehouse.read("rejects")
        .select("match_key", outcome.alias("outcome"))
        .distinct()
    )
    return union_by_name(loaded, skipped)


def query_ingest_folder(spark: SparkSession, input_dir: str) -> DataFrame:
    """Ingest the folder with the most recordings into a scratch warehouse, keeping `kills.wipe`."""
    files = read_recording_files(spark, input_dir)
    recording_counts = find_recordings(files).groupBy("tournament_id").count()
    largest = recording_counts.orderBy(desc("count"), "tournament_id").first()
    folder = f"{RECORDINGS_ROOT}/{largest.tournament_id if largest else ''}/"
    dropped = {"kills": [name for name in DROPPED_COLUMNS["kills"] if name != "wipe"]}
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    folder_files = files.where(col("path").startswith(folder))
    ingest_files(folder_files, warehouse.root, LoadSettings(dropped_columns=dropped))
    return build_ingest_report(warehouse)


def _align_to_stored_schema(
    df: DataFrame, warehouse: Warehouse, table: str
) -> DataFrame:
    """Add null columns for undeclared fields stored by an earlier ingest but missing from `df`."""
    if not warehouse.table(table).exists():
        return df
    missing = warehouse.read(table).drop("match_id", *df.columns).schema
    return df.withColumns(
        {field.name: lit(None).cast(field.dataType) for field in missing}
    )
