"""Discover recordings stored as `<root>/<tournament>/<file>.dem`."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator, Sequence
from itertools import chain

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat_ws,
    count,
    lit,
    pmod,
    substr,
    substring_index,
    when,
    xxhash64,
)

from fragmill.functions.game import coalesce_zero, tournament_id
from fragmill.operators.joins import lookup
from fragmill.operators.sequences import running
from fragmill.runtime import materialize, shipped
from fragmill.sources.telemetry import read_table

RECORDINGS_ROOT = "/demos"

# Exactly one directory level, then a file name with a case-sensitive `.dem` extension.
RECORDING_KEY_PATTERN = r"\A[^/]+/[^/]+\.dem\z"

_ENTRY_DDL = """
    path string, modification_time timestamp_ntz, size_bytes bigint,
    location string, is_file boolean
"""

# Target number of recording bytes read per task.
BYTES_PER_TASK = 256 << 20

# Estimated cost of opening a file, expressed as the equivalent number of bytes read.
FILE_OPEN_COST_BYTES = 1 << 20


def list_files(
    spark: SparkSession, recordings_dir: str, root: str = RECORDINGS_ROOT
) -> DataFrame:
    """Build a manifest from the tournament directories in `recordings_dir` without opening files.

    Files directly under `recordings_dir` are listed as a tournament named after that directory.
    `path` is a logical path under `root`, independent of the mount point; `location` is the
    physical path. Listing runs on the executors. Spark's `binaryFile` source is unsuitable because
    it skips empty files and names that start with an underscore.
    """
    base_dir_df = _create_folder_df(spark, recordings_dir, root)
    tournament_path = concat_ws("/", lit(root), substring_index("path", "/", -1))
    subdirs_df = (
        _entries(base_dir_df)
        .where(~col("is_file"))
        .select(tournament_path.alias("path"), "location")
    )
    dirs_df = base_dir_df.union(subdirs_df).repartition(
        spark.sparkContext.defaultParallelism, "location"
    )
    return _entries(dirs_df).where("is_file").drop("is_file")


def list_tournament_files(
    spark: SparkSession, directory: str, root: str = RECORDINGS_ROOT
) -> DataFrame:
    """Build a manifest like `list_files`, but only for the files directly under `directory`."""
    return (
        _entries(_create_folder_df(spark, directory, root))
        .where("is_file")
        .drop("is_file")
    )


def repartition_by_size(files: DataFrame) -> DataFrame:
    """Repartition files to balance `size_bytes`, scaling the partition count with the total size.

    The cumulative file size is split into equal ranges, so no partition exceeds its target size by
    more than one file, however skewed the file sizes are.
    """
    files = materialize(files, "listed-files")
    cost = coalesce_zero("size_bytes") + FILE_OPEN_COST_BYTES
    total_cost = files.agg(F.sum(cost)).first()[0] or 0
    n_cores = files.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(n_cores, total_cost // BYTES_PER_TASK)
    bucketed_df = files.withColumn("_block", pmod(xxhash64("location"), lit(n_cores)))
    cumulative_df = running(bucketed_df, [], ["location"], "_block", F.sum, _end=cost)
    partition_id = ((col("_end") - cost) / (total_cost // n_partitions + 1)).cast("int")
    return cumulative_df.repartitionById(n_partitions, partition_id).drop(
        "_block", "_end"
    )


def with_content(files: DataFrame) -> DataFrame:
    """Add the binary `content` of each `.dem` file, or null for other and unreadable files."""

    @arrow_udf("binary")
    @shipped
    def read_content_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for location in chain.from_iterable(batch.to_pylist() for batch in batches):
            yield pa.array([location and _read_file(location)], pa.binary())

    recording_location = when(col("path").endswith(".dem"), col("location"))
    return repartition_by_size(files).withColumn(
        "content", read_content_udf(recording_location)
    )


def _create_folder_df(spark: SparkSession, directory: str, root: str) -> DataFrame:
    location = (directory if ":/" in directory else os.path.abspath(directory)).rstrip(
        "/"
    )
    path = lit(f"{root}/{os.path.basename(location)}").alias("path")
    return spark.range(1, numPartitions=1).select(path, lit(location).alias("location"))


def _entries(dirs_df: DataFrame) -> DataFrame:
    return dirs_df.mapInArrow(shipped(_list_entries), _ENTRY_DDL)


def _open(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a location to its file system and path, without URL-decoding the path."""
    uri_prefix = re.match(r"\w+:(//[^/]*)?(?=/)", location)
    if uri_prefix is None:
        return fs.LocalFileSystem(), location
    filesystem, base_path = fs.FileSystem.from_uri(f"{uri_prefix[0]}/")
    return filesystem, base_path.rstrip("/") + location[uri_prefix.end() :]


def _read_file(location: str) -> bytes | None:
    filesystem, path = _open(location)
    try:
        with filesystem.open_input_file(path) as file:
            return file.read()
    except OSError:
        return None


def _list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for directory in chain.from_iterable(batch.to_pylist() for batch in batches):
        filesystem, base_path = _open(directory["location"])
        entries = filesystem.get_file_info(fs.FileSelector(base_path))
        paths, locations = (
            pa.array(
                [f"{directory[column]}/{entry.base_name}" for entry in entries],
                pa.string(),
            )
            for column in ("path", "location")
        )
        yield pa.record_batch(
            {
                "path": paths,
                "modification_time": pa.array(
                    [e.mtime for e in entries], pa.timestamp("us")
                ),
                "size_bytes": pa.array([e.size for e in entries], pa.int64()),
                "location": locations,
                "is_file": pa.array([e.is_file for e in entries], pa.bool_()),
            }
        )


def listed_files(
    manifest: DataFrame, root: str = RECORDINGS_ROOT, keep: Sequence[str] = ()
) -> DataFrame:
    """Return files under `root` with their `match_key`, `tournament_id`, `date` and `keep` columns.

    `date` is the file's modification time in UTC, because recordings do not include a match date.
    """
    prefix = root.rstrip("/") + "/"
    date = col("modification_time").alias("date")
    return (
        manifest.where(col("path").startswith(prefix))
        .withColumn("match_key", substr("path", lit(len(prefix) + 1)))
        .select("match_key", "path", tournament_id(), date, *keep)
    )


def get_match_dates(manifest: DataFrame, root: str = RECORDINGS_ROOT) -> DataFrame:
    """Return the `match_key` and `date` of every match in the manifest."""
    return listed_files(manifest, root).select("match_key", "date")


def find_recordings(
    manifest: DataFrame, root: str = RECORDINGS_ROOT, keep: Sequence[str] = ()
) -> DataFrame:
    """Filter the manifest to recordings, excluding other extensions and nested directories."""
    return listed_files(manifest, root, keep).where(
        col("match_key").rlike(RECORDING_KEY_PATTERN)
    )


def with_folder_recording_count(recordings: DataFrame) -> DataFrame:
    """Add `folder_recordings`, the number of recordings in the same tournament."""
    recording_counts = recordings.groupBy("tournament_id").agg(
        count("*").alias("folder_recordings")
    )
    return lookup(recordings, recording_counts, ["tournament_id"])


def query_match_provenance(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each recording's match key, tournament and date, derived from its file metadata."""
    return find_recordings(read_table(spark, input_dir, "manifest"))


def query_match_manifest(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each recording with the number of recordings in its tournament directory."""
    return with_folder_recording_count(query_match_provenance(spark, input_dir))
