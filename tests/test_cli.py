"""Tests for the command-line interface."""

from __future__ import annotations

import pytest

from fragmill.catalog import named_queries
from fragmill.cli import main
from fragmill.sinks.table import StoredTable
from tests.support.rows import write_matches
from tests.support.sql import assert_same_rows, run_reference_sql


def test_list_prints_every_query_with_one_line_description(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(named_queries())
    assert all(line.endswith(".") for line in lines)


def test_loaded_tournament_can_be_queried_with_sql(spark, tmp_path, capsys):
    input_dir = write_matches(
        tmp_path / "in", ["a/1.dem", "b/1.dem"], broken=["a/2.dem"]
    )
    warehouse_args = ["--warehouse", str(tmp_path / "warehouse")]

    main(
        [
            "load",
            "--input",
            input_dir,
            *warehouse_args,
            "--tournament",
            "a",
            "--team-size",
            "2",
        ]
    )
    assert capsys.readouterr().out == "Loaded 1 recordings and rejected 1.\n"

    main(["sql", *warehouse_args, "SELECT match_id || ':' || t_alive FROM game_state"])
    assert "a-dust-A-vs-B-0001:2" in capsys.readouterr().out


def test_query_writes_parquet_output(spark, tiny_dir, tmp_path):
    main(["query", "multi_kills", "--input", tiny_dir, "--output", f"{tmp_path}/out"])
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out"),
        run_reference_sql("multi_kills", tiny_dir),
    )


def test_trained_model_scores_different_dataset(spark, small_dir, tiny_dir, tmp_path):
    model_args = ["live_win", "--model", f"{tmp_path}/model"]
    main(["train", *model_args, "--input", small_dir])
    main(["score", *model_args, "--input", tiny_dir, "--output", f"{tmp_path}/out"])
    scored = spark.read.parquet(f"{tmp_path}/out").where(
        "p_ct_win > 0 AND p_ct_win < 1"
    )
    assert_same_rows(
        scored.drop("p_ct_win"), run_reference_sql("live_win_examples", tiny_dir)
    )


def test_streamed_table_is_readable_by_path_after_compaction(spark, tiny_dir, tmp_path):
    main(["stream", "game_state", "--input", tiny_dir, "--output", str(tmp_path)])
    main(["compact", "--table", f"{tmp_path}/table"])
    stored = StoredTable(spark, f"{tmp_path}/table").read()
    assert_same_rows(stored, run_reference_sql("stream_game_state", tiny_dir))


def test_user_error_exits_with_message_instead_of_traceback(spark, tiny_dir, tmp_path):
    with pytest.raises(SystemExit, match="fragmill score: No table has been stored"):
        main(["score", "styles", "--input", tiny_dir, "--model", str(tmp_path)])
