"""Tests for materializing intermediate results and running Spark actions concurrently."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest

from fragmill.runtime import (
    CHECKPOINT_DIR_KEY,
    run_concurrently,
    materialize,
    delete_materialized,
    get_shared_dir,
    supersede,
)


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3), "numbers")
    assert materialized_df.count() == 3
    assert all(
        spark.conf.get(CHECKPOINT_DIR_KEY) in file
        for file in materialized_df.inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_never_falls_back_to_local_dir(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_shared_dir(session)


def test_concurrent_actions_inherit_caller_local_properties(spark):
    context = spark.sparkContext
    context.setLocalProperty("purpose", "test")
    try:
        results = run_concurrently(
            spark, lambda n: (n, context.getLocalProperty("purpose")), range(3)
        )
    finally:
        context.setLocalProperty("purpose", None)
    assert results == [(0, "test"), (1, "test"), (2, "test")]


def test_action_error_is_raised_after_other_actions_complete(spark):
    completed = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda n: completed.append(6 // n), range(4))
    assert sorted(completed) == [2, 3, 6]


def test_only_materialized_dataframes_can_be_deleted(spark, tmp_path):
    original_df = materialize(spark.range(3), "numbers")
    folder = Path(original_df.inputFiles()[0].removeprefix("file:")).parent
    assert (
        supersede(original_df, original_df.union(original_df), "numbers").count() == 6
    )
    assert not folder.exists()

    spark.range(3).write.parquet(f"{tmp_path}/theirs")
    with pytest.raises(KeyError):
        delete_materialized(spark.read.parquet(f"{tmp_path}/theirs"))
