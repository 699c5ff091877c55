"""Idempotent, resumable loading of recordings into a warehouse.

A load records the match ids first, then writes the eleven fact tables concurrently, and writes
`matches` last. Each write is atomic. A rerun determines the remaining work from stored state alone:
a match with an id but no row in `matches` was interrupted, and still needs to be written to exactly
those tables that contain none of its rows.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, size, xxhash64

from fragmill.operators.pruning import build_key_range_filter
from fragmill.plans.facts import DEFAULT_SETTINGS, LoadSettings, build_fact_tables
from fragmill.runtime import materialize
from fragmill.sinks.bundles import (
    append_tables,
    validate_table_schemas,
    replace_tables,
    upsert_tables,
)
from fragmill.sinks.warehouse import Warehouse
from fragmill.sources.schemas import MATCH_TABLES
from fragmill.sources.telemetry import Telemetry
from fragmill.tables.matches import validate_recordings, matches, explode_rejections
from fragmill.tables.teams import aggregate_clan_sides

log = logging.getLogger(__name__)

LOOKUP_TABLES = ("ticks", "player_state", "world_state")

# Once a batch covers this fraction of its key ranges, filtering out other matches gains little.
MIN_KEY_RANGE_DENSITY = 0.75


class LoadSummary(NamedTuple):
    """Counts of loaded and rejected recordings."""

    n_loaded: int
    n_rejected: int


@dataclass(frozen=True)
class ValidatedBatch:
    """Validation results for a batch of recordings, with telemetry pruned to their key ranges."""

    raw: Telemetry
    sightings: DataFrame
    checked: DataFrame
    summary: LoadSummary


def load_recordings(
    telemetry: Telemetry,
    recordings: DataFrame,
    warehouse: Warehouse,
    settings: LoadSettings = DEFAULT_SETTINGS,
) -> LoadSummary:
    """Append the `recordings` not yet in the warehouse, completing any partially loaded ones."""
    matches_table = warehouse.table("matches")
    id_table = warehouse.table("match_ids")
    recordings = get_pending_recordings(recordings, warehouse)
    all_new = (
        not id_table.exists() or recordings.join(id_table.read(), "match_key").isEmpty()
    )

    batch = validate_batch(telemetry, recordings)
    record_rejects(batch, warehouse)
    if batch.summary.n_loaded or not matches_table.exists():
        accepted = allocate_match_ids(batch, warehouse)
        facts = build_fact_tables(batch.raw, batch.sightings, accepted, settings)
        append_tables(warehouse.spark, facts, warehouse.root, all_new)
        matches_table.append(accepted)
    return batch.summary


def reload_recordings(
    telemetry: Telemetry,
    recordings: DataFrame,
    warehouse: Warehouse,
    settings: LoadSettings = DEFAULT_SETTINGS,
) -> LoadSummary:
    """Upsert `recordings`, replacing the rows of re-decoded matches and inserting new ones.

    Existing matches keep their ids, and those that now fail validation keep their old rows. During
    the reload, a match is listed in `open_reloads` instead of `matches`, so that a regular load
    cannot treat a mix of old and new rows as complete. Rerun an interrupted reload to recover.
    Retracted matches are skipped.
    """
    batch = validate_batch(
        telemetry, _anti_join_tables(recordings, warehouse, "retractions")
    )
    record_rejects(batch, warehouse)
    accepted = allocate_match_ids(batch, warehouse)
    facts = build_fact_tables(batch.raw, batch.sightings, accepted, settings)
    validate_table_schemas(warehouse.spark, facts, warehouse.root)

    matches_table = warehouse.table("matches")
    open_reloads = warehouse.table("open_reloads")
    open_reloads.append(accepted.select("match_key"))
    if matches_table.exists():
        matches_table.upsert(accepted.limit(0), also_remove=accepted)
    upsert_tables(warehouse.spark, facts, warehouse.root, accepted)
    matches_table.upsert(accepted)
    open_reloads.replace(open_reloads.read().join(accepted, "match_key", "left_anti"))
    return batch.summary


def replace_warehouse(
    telemetry: Telemetry,
    recordings: DataFrame,
    warehouse: Warehouse,
    settings: LoadSettings = DEFAULT_SETTINGS,
) -> LoadSummary:
    """Overwrite the warehouse with `recordings`, discarding existing rows, ids and schemas."""
    batch = validate_batch(telemetry, recordings)
    accepted = materialize(matches(batch.checked), "accepted-matches")
    tables = {
        **build_fact_tables(batch.raw, batch.sightings, accepted, settings),
        "match_ids": accepted.select("match_key", "match_id"),
        "rejects": explode_rejections(batch.checked),
        "open_reloads": accepted.select("match_key").limit(0),
        "retractions": accepted.select("match_key").limit(0),
    }
    matches_table = warehouse.table("matches")
    if matches_table.exists():
        matches_table.replace(accepted.limit(0))
    replace_tables(warehouse.spark, tables, warehouse.root)
    matches_table.replace(accepted)
    return batch.summary


def get_pending_recordings(recordings: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return the `recordings` that are not already loaded, being reloaded or retracted."""
    return _anti_join_tables(
        recordings, warehouse, "matches", "open_reloads", "retractions"
    )


def validate_batch(telemetry: Telemetry, recordings: DataFrame) -> ValidatedBatch:
    """Validate `recordings`, materializing the aggregate of `ticks` for reuse by later steps.

    Every load revalidates rejected recordings in case they have been fixed. This reads their
    headers and tick snapshots, but none of their other tables.
    """
    raw = _prune_telemetry(recordings, telemetry)
    clan_sides = materialize(aggregate_clan_sides(raw["ticks"]), "sightings")
    validated = materialize(
        validate_recordings(recordings, raw["headers"], clan_sides), "checked"
    )
    is_valid = size("reasons") == 0
    summary = LoadSummary(
        *validated.agg(count_if(is_valid), count_if(~is_valid)).first()
    )
    log.info(
        "Loading %d recordings; skipping %d, as the rejects table will explain",
        *summary,
    )
    if summary.n_rejected:
        raw = _prune_telemetry(validated.where(is_valid), telemetry)
    return ValidatedBatch(raw, clan_sides, validated, summary)


def record_rejects(batch: ValidatedBatch, warehouse: Warehouse) -> None:
    """Upsert the batch's rejection reasons and delete those of recordings that are now valid."""
    rejects = warehouse.table("rejects")
    revalidated = None
    if rejects.exists():
        revalidated = rejects.read().join(batch.checked, "match_key", "left_semi")
    rejects.upsert(explode_rejections(batch.checked), also_remove=revalidated)


def allocate_match_ids(batch: ValidatedBatch, warehouse: Warehouse) -> DataFrame:
    """Assign match ids, persist them for later runs, and return the batch's `matches` rows."""
    id_table = warehouse.table("match_ids")
    existing_ids = id_table.read() if id_table.exists() else None
    accepted = materialize(matches(batch.checked, existing_ids), "accepted-matches")
    id_table.append_new(accepted.select("match_key", "match_id"))
    return accepted


def _prune_telemetry(recordings: DataFrame, telemetry: Telemetry) -> Telemetry:
    """Prune the match tables, keeping all rows of `recordings` and few rows of other matches.

    When the keys are sparse, as for one month's recordings, their ranges include many unrelated
    matches. The lookup tables are then also semi-joined by key to avoid shuffling them in full.
    Joining on a hash of the key is faster, and a collision only retains extra rows. The other
    tables are filtered exactly later, when `match_id` is added.
    """
    key_hash = xxhash64("match_key")
    keys = materialize(
        recordings.select("match_key", key_hash.alias("_hash")), "delivered-keys"
    )
    in_key_range = build_key_range_filter(keys, among=telemetry["headers"])
    raw = {name: telemetry[name].where(in_key_range) for name in MATCH_TABLES}
    if keys.count() < MIN_KEY_RANGE_DENSITY * raw["headers"].count():
        hashes = keys.select("_hash")
        hash_matches = key_hash == col("_hash")
        raw |= {
            name: raw[name].join(hashes, hash_matches, "left_semi")
            for name in LOOKUP_TABLES
        }
    return raw


def _anti_join_tables(
    recordings: DataFrame, warehouse: Warehouse, *tables: str
) -> DataFrame:
    for table in map(warehouse.table, tables):
        if table.exists():
            recordings = recordings.join(table.read(), "match_key", "left_anti")
    return recordings
