"""Check every query that can be expressed in SQL against its reference SQL."""

from __future__ import annotations

import pytest

from fragmill.catalog import named_queries, statement_files
from tests.support.sql import assert_same_rows, run_reference_sql

QUERIES_WITH_SQL = [name for name in named_queries() if name in statement_files()]

# Approximations, iterative algorithms, models and decoding are covered by dedicated tests.
QUERIES_WITHOUT_SQL = {
    "approx_active_players",
    "approx_hit_distances",
    "decode_recordings",
    "duel_rank",
    "ingest_folder",
    "live_win_probability",
    "place_model",
    "player_styles",
    "round_win_model",
    "shot_hit_model",
    "tactic_discovery",
    "team_elo",
    "team_strength",
}


def test_every_query_has_reference_sql_or_is_exempt():
    assert set(named_queries()) - set(QUERIES_WITH_SQL) == QUERIES_WITHOUT_SQL


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql_on_dirty_telemetry(spark, damaged_dir, name):
    expected = run_reference_sql(name, damaged_dir)
    assert len(expected) > 0
    assert_same_rows(named_queries()[name](spark, damaged_dir), expected)


@pytest.mark.parametrize("name", sorted(QUERIES_WITHOUT_SQL))
def test_query_without_sql_returns_no_rows_for_empty_telemetry(spark, empty_dir, name):
    assert named_queries()[name](spark, empty_dir).collect() == []
