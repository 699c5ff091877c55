"""Read a telemetry directory as streams, and write streams to stored tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from fragmill.runtime import is_local_mode
from fragmill.sinks import files
from fragmill.sinks.table import MATCH_KEY, MAX_LIVE_PARTS, StoredTable
from fragmill.sources.footers import with_file_schema_check
from fragmill.sources.schemas import SCHEMAS
from fragmill.sources.telemetry import read_table, table_path

# State never expires, so use RocksDB to keep it on executor disks rather than on the heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Feed:
    """A telemetry directory whose tables receive new files over time.

    Without a trigger `interval` (such as `"1 minute"`), a job processes the available files and
    stops. Restarting it with the same output directory resumes from the checkpoint.
    """

    spark: SparkSession
    input_dir: str
    files_per_batch: int | None = None
    interval: str | None = None
    max_parts: int = MAX_LIVE_PARTS

    def stream(self, table: str) -> DataFrame:
        """Read one raw table as a stream with its declared schema.

        Existing files are validated up front. A later file missing a column fails its micro-batch.
        """
        path = table_path(self.input_dir, table)
        batch_reader = self.spark.read.schema(SCHEMAS[table])
        if files.exists(self.spark, path) and batch_reader.parquet(path).inputFiles():
            read_table(self.spark, self.input_dir, table)
        stream_reader = self.spark.readStream.schema(SCHEMAS[table])
        if self.files_per_batch:
            stream_reader = stream_reader.option(
                "maxFilesPerTrigger", self.files_per_batch
            )
        # Use a glob pattern so that the path can be either a single file or a directory.
        stream_df = stream_reader.parquet(table_path(self.input_dir, f"{{{table}}}"))
        return (
            stream_df
            if files.is_file(self.spark, path)
            else with_file_schema_check(stream_df)
        )

    def upsert(
        self, table: StoredTable, batch_df: DataFrame, key: Sequence[str] = MATCH_KEY
    ) -> None:
        """Upsert a micro-batch, then merge recent parts to keep the table within `max_parts`."""
        table.upsert(batch_df, key)
        table.merge_recent_parts(self.max_parts)

    def start(self, writer: DataStreamWriter, output_dir: str) -> StreamingQuery:
        """Start `writer`, checkpointing its offsets and state under `output_dir`."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = writer.option(
            "checkpointLocation", f"{output_dir}/checkpoint"
        ).trigger(**trigger)
        settings = dict(STATE_STORE_SETTINGS)
        if is_local_mode(self.spark):
            # Each shuffle partition gets a state store, so the default of 200 is excessive locally.
            n_cores = self.spark.sparkContext.defaultParallelism
            settings["spark.sql.shuffle.partitions"] = str(n_cores)
        with _apply_default_settings(self.spark, settings):
            return writer.start()


@dataclass(frozen=True)
class StreamingTable:
    """A streaming query and a `read` function that returns the rows written so far."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def result(self) -> DataFrame:
        """Wait for the query to terminate, then read its output table."""
        self.query.awaitTermination()
        return self.read()


def result_path(output_dir: str) -> str:
    """Return the path of a job's output table, next to its checkpoint."""
    return f"{output_dir}/table"


def start_upsert_stream(
    source: Feed, updates_df: DataFrame, key: Sequence[str], output_dir: str
) -> StreamingTable:
    """Upsert each micro-batch of updated aggregates into a stored table.

    Rows are totals rather than increments, so replaying a batch after a restart is idempotent.
    """
    table = StoredTable(source.spark, result_path(output_dir))
    writer = updates_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: source.upsert(table, batch_df, key)
    )
    return StreamingTable(
        source.start(writer, output_dir),
        lambda: read_or_empty(table, updates_df.schema),
    )


def read_or_empty(table: StoredTable, schema: StructType | str) -> DataFrame:
    """Read `table`, or return an empty DataFrame if no micro-batch has created it yet."""
    return table.read() if table.exists() else table.spark.createDataFrame([], schema)


@contextmanager
def _apply_default_settings(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply any `settings` not already set on the session, while a stream starts."""
    unset_keys = [name for name in settings if spark.conf.get(name, None) is None]
    for name in unset_keys:
        spark.conf.set(name, settings[name])
    try:
        yield
    finally:
        for name in unset_keys:
            spark.conf.unset(name)
