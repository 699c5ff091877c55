"""Load recordings into the warehouse as their files appear in the manifest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fragmill.operators.joins import union_by_name
from fragmill.plans.facts import DEFAULT_SETTINGS, LoadSettings
from fragmill.plans.load import load_recordings
from fragmill.runtime import materialize, new_scratch_path
from fragmill.sinks.warehouse import Warehouse
from fragmill.sources.manifest import find_recordings
from fragmill.sources.telemetry import make_telemetry_reader
from fragmill.streaming.feeds import Feed, StreamingTable, read_or_empty

REPORTED_TABLES = ("rounds", "game_state", "he_grenades")

# These tables are merged down to a few parts after each micro-batch. Fact tables are append-only
# until they are compacted.
PER_BATCH_LOOKUP_TABLES = ("matches", "match_ids", "rejects")


def stream_warehouse_load(
    source: Feed, warehouse_dir: str, settings: LoadSettings = DEFAULT_SETTINGS
) -> StreamingTable:
    """Run the batch load for each micro-batch of new manifest rows.

    A recording's telemetry must arrive before its manifest row. The load skips data that is already
    stored and resumes interrupted work, so a replayed batch neither loses nor duplicates rows.
    Reading the result returns a load report for every recording seen so far.
    """
    spark = source.spark
    warehouse = Warehouse(source.spark, warehouse_dir)
    read_current_telemetry = make_telemetry_reader(
        spark, source.input_dir, settings.optional_columns
    )

    def load_batch(batch_df: DataFrame, _: int) -> None:
        new_recordings_df = materialize(batch_df, "arrivals", spark)
        load_recordings(
            read_current_telemetry(), new_recordings_df, warehouse, settings
        )
        for name in PER_BATCH_LOOKUP_TABLES:
            warehouse.table(name).merge_recent_parts(source.max_parts)

    def build_report() -> DataFrame:
        loaded_df, rejected_df = (
            read_or_empty(warehouse.table(name), "match_key string").select("match_key")
            for name in ("matches", "rejects")
        )
        return warehouse.load_report(
            union_by_name(loaded_df, rejected_df), REPORTED_TABLES
        )

    writer = find_recordings(source.stream("manifest")).writeStream.foreachBatch(
        load_batch
    )
    return StreamingTable(source.start(writer, warehouse.root), build_report)


def query_stream_warehouse_load(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stream the manifest into a scratch warehouse and return a load report for every recording."""
    return stream_warehouse_load(
        Feed(spark, input_dir), new_scratch_path(spark, "warehouse")
    ).result()
