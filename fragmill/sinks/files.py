"""File helpers for stored tables that work on any Hadoop-compatible file system."""

from __future__ import annotations

from typing import Any

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    filesystem, hadoop_path = _open(spark, path)
    return filesystem.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` exists and is a file."""
    filesystem, hadoop_path = _open(spark, path)
    return (
        filesystem.exists(hadoop_path)
        and filesystem.getFileStatus(hadoop_path).isFile()
    )


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in `directory`, or an empty list if it does not exist."""
    filesystem, hadoop_path = _open(spark, directory)
    if not filesystem.exists(hadoop_path):
        return []
    return sorted(
        entry.getPath().getName() for entry in filesystem.listStatus(hadoop_path)
    )


def get_data_file_sizes(spark: SparkSession, directory: str) -> list[int]:
    """Return the size in bytes of each Parquet file in `directory`."""
    filesystem, hadoop_path = _open(spark, directory)
    entries = filesystem.listStatus(hadoop_path)
    return [
        entry.getLen()
        for entry in entries
        if entry.getPath().getName().endswith(".parquet")
    ]


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file at `path` if the path does not already exist."""
    filesystem, hadoop_path = _open(spark, path)
    filesystem.createNewFile(hadoop_path)


def _open(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
