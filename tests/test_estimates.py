"""Tests comparing sketch-based approximations with exact results."""

from __future__ import annotations

import math
from datetime import datetime

import pytest

from fragmill.analytics.careers import (
    approx_active_players,
    query_approx_active_players,
)
from fragmill.analytics.weapons import (
    RANGE_QUANTILES,
    approx_hit_distances,
    query_approx_hit_distances,
)
from tests.support.rows import kill, values
from tests.support.sql import run_reference_sql


def test_active_player_estimates_are_within_five_percent(spark, damaged_dir):
    actual = (
        query_approx_active_players(spark, damaged_dir).toPandas().set_index("month")
    )
    exact = (
        run_reference_sql("exact_active_players", damaged_dir)
        .to_pandas()
        .set_index("month")
    )
    assert actual.n_matches.to_dict() == exact.n_matches.to_dict()
    for column in ("active_players", "players_to_date"):
        assert actual[column].to_dict() == pytest.approx(
            exact[column].to_dict(), rel=0.05
        )


def test_hit_distance_quantiles_are_within_half_percent_rank_error(spark, damaged_dir):
    exact = (
        run_reference_sql("sorted_hit_distances", damaged_dir)
        .to_pandas()
        .set_index("weapon")
        .ranges
    )
    actual = query_approx_hit_distances(spark, damaged_dir).collect()
    assert {row.weapon: row.n_hits for row in actual} == exact.map(len).to_dict()
    for row in actual:
        for column, quantile in RANGE_QUANTILES.items():
            min_rank = max(math.floor((quantile - 0.005) * row.n_hits), 1)
            max_rank = min(math.ceil((quantile + 0.005) * row.n_hits) + 1, row.n_hits)
            assert (
                exact[row.weapon][min_rank - 1]
                <= row[column]
                <= exact[row.weapon][max_rank - 1]
            )


def test_large_overlapping_months_are_estimated_without_double_counting(tables):
    accounts_by_match = {
        "jan": range(60_000),
        "feb": range(40_000, 90_000),
        "unlisted": range(-9_000, 0),
    }
    player_rows = [
        {"match_key": key, "steamid": (1 << 56) + account_id, "side": "t"}
        for key, account_ids in accounts_by_match.items()
        for account_id in account_ids
    ]
    non_player_rows = [
        {"match_key": "mar", "steamid": 1},
        {"match_key": "mar", "side": "ct"},
    ]
    manifest = [
        {"path": f"/demos/{key}", "modification_time": datetime(2025, month, 1)}
        for month, key in enumerate(["jan", "feb", "mar"], start=1)
    ]
    actual = approx_active_players(
        tables.ticks(*player_rows, *non_player_rows), tables.manifest(*manifest)
    )
    assert values(actual, *actual.columns) == [
        (
            "2025-01",
            1,
            pytest.approx(60_000, rel=0.05),
            pytest.approx(60_000, rel=0.05),
        ),
        (
            "2025-02",
            1,
            pytest.approx(50_000, rel=0.05),
            pytest.approx(90_000, rel=0.05),
        ),
    ]


def test_all_quantiles_equal_distance_of_single_valid_hit(tables):
    origin = {
        f"{role}_{axis}": 0.0 for role in ("attacker", "victim") for axis in "xyz"
    }
    hit = {
        **kill("t1", "ct1", weapon="rifle"),
        **origin,
        "victim_x": 3.0,
        "victim_z": 4.0,
    }
    invalid_fields = [
        {"victim_y": math.nan},
        {"victim_y": None},
        {"victim_side": "t"},
        {"weapon": None},
    ]
    actual = approx_hit_distances(
        tables.damages(hit, *({**hit, **override} for override in invalid_fields))
    )
    assert values(actual, *actual.columns) == [("rifle", 1, 5.0, 5.0, 5.0, 5.0)]
