"""Entry points for the warehouse jobs, each taking an input and an output location."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fragmill.plans.facts import DEFAULT_SETTINGS, LoadSettings
from fragmill.plans.load import (
    LoadSummary,
    load_recordings,
    reload_recordings,
    replace_warehouse,
)
from fragmill.runtime import new_scratch_path
from fragmill.sinks import files
from fragmill.sinks.table import StoredTable
from fragmill.sinks.warehouse import Warehouse
from fragmill.sources.manifest import find_recordings
from fragmill.sources.telemetry import read_table, read_telemetry
from fragmill.tables.matches import read_validated_recordings, explode_rejections

TRIAL_SIZE = 10
TRIAL_MARKER = "_TRIAL"


def build_warehouse(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str,
    settings: LoadSettings = DEFAULT_SETTINGS,
) -> LoadSummary:
    """Load all manifest recordings not yet in the warehouse, resuming any interrupted load."""
    telemetry = read_telemetry(spark, input_dir, settings.optional_columns)
    recordings = find_recordings(telemetry["manifest"])
    return load_recordings(
        telemetry, recordings, Warehouse(spark, warehouse_dir), settings
    )


def load_tournament(
    spark: SparkSession,
    input_dir: str,
    tournament: str,
    warehouse_dir: str,
    settings: LoadSettings = DEFAULT_SETTINGS,
) -> LoadSummary:
    """Append the recordings of one tournament folder. The load is idempotent."""
    telemetry = read_telemetry(spark, input_dir, settings.optional_columns)
    recordings = find_recordings(telemetry["manifest"]).where(
        col("tournament_id") == tournament
    )
    return load_recordings(
        telemetry, recordings, Warehouse(spark, warehouse_dir), settings
    )


def reload_matches(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str,
    settings: LoadSettings = DEFAULT_SETTINGS,
) -> LoadSummary:
    """Upsert the recordings in the `input_dir` manifest, leaving all others unchanged."""
    telemetry = read_telemetry(spark, input_dir, settings.optional_columns)
    recordings = find_recordings(telemetry["manifest"])
    return reload_recordings(
        telemetry, recordings, Warehouse(spark, warehouse_dir), settings
    )


def select_trial_recordings(manifest: DataFrame, n: int = TRIAL_SIZE) -> DataFrame:
    """Return the first `n` recordings by `match_key`, whether or not they are valid."""
    return find_recordings(manifest).orderBy("match_key").limit(n)


def trial_load(
    spark: SparkSession,
    input_dir: str,
    trial_dir: str,
    n: int = TRIAL_SIZE,
    settings: LoadSettings = DEFAULT_SETTINGS,
) -> LoadSummary:
    """Load the first `n` recordings into a trial warehouse, overwriting any previous trial.

    Raises `FileExistsError` if `trial_dir` is non-empty and has no trial marker, so that a wrong
    path cannot overwrite the main warehouse.
    """
    contents = files.list_names(spark, trial_dir)
    if contents and TRIAL_MARKER not in contents:
        raise FileExistsError(f"{trial_dir} is not empty and is not a trial warehouse")
    telemetry = read_telemetry(spark, input_dir, settings.optional_columns)
    files.touch(spark, f"{trial_dir}/{TRIAL_MARKER}")
    recordings = select_trial_recordings(telemetry["manifest"], n)
    return replace_warehouse(
        telemetry, recordings, Warehouse(spark, trial_dir), settings
    )


def quarantine_recordings(
    spark: SparkSession, input_dir: str, rejects_dir: str
) -> DataFrame:
    """Validate all recordings without loading them, then write and return the rejects table."""
    rejects = StoredTable(spark, rejects_dir)
    rejects.replace(explode_rejections(read_validated_recordings(spark, input_dir)))
    return rejects.read()


def query_build_warehouse(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build a scratch warehouse and return per-match row counts for its twelve tables."""
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    build_warehouse(spark, input_dir, warehouse.root)
    return warehouse.row_counts(warehouse.read("matches"))


def query_trial_load(spark: SparkSession, input_dir: str) -> DataFrame:
    """Run a trial load in a scratch warehouse and report on each attempted recording."""
    warehouse = Warehouse(spark, new_scratch_path(spark, "trial"))
    trial_load(spark, input_dir, warehouse.root)
    attempted = select_trial_recordings(read_table(spark, input_dir, "manifest"))
    return warehouse.load_report(attempted, ["rounds", "kills", "flashbangs"])


def query_rejected_matches(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the recordings that fail validation, with all applicable rejection reasons."""
    return quarantine_recordings(spark, input_dir, new_scratch_path(spark, "rejects"))
