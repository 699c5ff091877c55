"""Spark runtime utilities: session creation, shared scratch storage and concurrent job execution."""

from __future__ import annotations

import re
import sys
import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from threading import Lock
from typing import TypeVar
from weakref import WeakKeyDictionary

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 12

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Joins on skewed keys rely on adaptive query execution to split large partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A job runs many similar plans in one session; these settings let them reuse generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

Item = TypeVar("Item")
Result = TypeVar("Result")

# Maps each DataFrame returned by `materialize` to its backing directory.
_MATERIALIZED_PATHS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_spark_session(app_name: str = "fragmill") -> SparkSession:
    """Get or create a CLI job's session. Master, memory and partitions come from spark-submit."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=SESSION_SETTINGS)
        .getOrCreate()
    )


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session uses a `local` master."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a single-machine session may leave the setting out; it then gets a temporary folder that
    lasts as long as the process.
    """
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
        )
    return f"file:{_get_temp_dir().name}"


@cache
def _get_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="fragmill-", ignore_cleanup_errors=True)


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory, grouped by application ID for easy cleanup."""
    app_id = spark.sparkContext.applicationId
    return f"{get_shared_dir(spark)}/fragmill-{app_id}/{purpose}-{uuid.uuid4().hex}"


def materialize(
    frame: DataFrame, purpose: str, spark: SparkSession | None = None
) -> DataFrame:
    """Write `frame` to the shared directory as Parquet and read it back.

    This truncates lineage, survives executor loss and gives the planner accurate size statistics.
    If `spark` is given, the result is bound to that session, which detaches a micro-batch from
    its streaming query's session.
    """
    spark = spark or frame.sparkSession
    path = new_scratch_path(spark, purpose)
    frame.write.parquet(path)
    materialized_df = spark.read.schema(frame.schema).parquet(path)
    _MATERIALIZED_PATHS[materialized_df] = path
    return materialized_df


def delete_materialized(materialized_df: DataFrame) -> None:
    """Delete the directory backing a `materialize` result, which must not be read afterwards."""
    spark = materialized_df.sparkSession
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(
        _MATERIALIZED_PATHS.pop(materialized_df)
    )
    hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
        hadoop_path, True
    )


def supersede(previous_df: DataFrame, next_df: DataFrame, purpose: str) -> DataFrame:
    """Materialize the next state of an iteration, then delete the files backing `previous_df`."""
    next_df = materialize(next_df, purpose)
    delete_materialized(previous_df)
    return next_df


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark actions concurrently, in the caller's job group.

    If an action fails, its exception is raised after all actions have finished.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]


def memoize(compute: Callable[[], Result]) -> Callable[[], Result]:
    """Cache the result of `compute` on first call. Concurrent callers block and share the result."""
    lock, cached_compute = Lock(), cache(compute)

    def wrapper() -> Result:
        with lock:
            return cached_compute()

    return wrapper


def shipped(task: Callable[..., Result]) -> Callable[..., Result]:
    """Register the module of `task` for pickling by value, so executors don't need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[task.__module__])
    return task
