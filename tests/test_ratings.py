"""Tests comparing ratings with single-machine reference implementations."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from fragmill.analytics.careers import build_match_schedule
from fragmill.analytics.results import read_attributed_rounds
from fragmill.catalog import prepend_cte_dependencies
from fragmill.ratings.duel_rank import duel_rank, query_duel_rank
from fragmill.ratings.elo import team_elo, with_leagues
from fragmill.ratings.identities import resolve_player_identities
from fragmill.ratings.strength import query_team_strength, team_strength
from fragmill.sources.telemetry import read_table
from tests.support.rows import kill, values
from tests.support.sql import assert_same_rows, run_reference_sql, run_sql

MATCH_RESULT_SCHEMA = "match_key string, team_a string, team_b string, a_won boolean"


def build_count_matrix(names, winners, losers, counts) -> np.ndarray:
    index = pd.Index(names)
    matrix = np.zeros((len(names), len(names)))
    np.add.at(matrix, (index.get_indexer(winners), index.get_indexer(losers)), counts)
    return matrix


def fit_strengths_newton(wins: np.ndarray) -> np.ndarray:
    n_played = wins + wins.T
    log_strength = np.zeros(len(wins))
    for _ in range(200):
        win_prob = 1 / (1 + np.exp(log_strength - log_strength[:, None]))
        prior_win_prob = 1 / (1 + np.exp(-log_strength))
        gradient = wins.sum(1) + 10 - (n_played * win_prob).sum(1) - 20 * prior_win_prob
        pair_variance = n_played * win_prob * (1 - win_prob)
        hessian = (
            np.diag(pair_variance.sum(1) + 20 * prior_win_prob * (1 - prior_win_prob))
            - pair_variance
        )
        log_strength += np.linalg.solve(hessian, gradient).clip(-1, 1)
    return np.exp(log_strength)


def test_team_strengths_match_bradley_terry_reference(spark, damaged_dir):
    actual = query_team_strength(spark, damaged_dir).toPandas()
    scores = run_reference_sql("match_results", damaged_dir).to_pandas()
    assert sorted(actual.team) == sorted({*scores.team_a, *scores.team_b})

    wins = build_count_matrix(
        actual.team, scores.team_a, scores.team_b, scores.a_rounds
    )
    wins += build_count_matrix(
        actual.team, scores.team_b, scores.team_a, scores.b_rounds
    )
    assert actual.n_won.tolist() == wins.sum(1).tolist()
    assert actual.n_rounds.tolist() == (wins + wins.T).sum(1).tolist()
    np.testing.assert_allclose(actual.strength, fit_strengths_newton(wins), rtol=1e-7)


def test_unbeaten_and_disconnected_teams_get_finite_strengths(spark):
    win_counts = [
        ("top", "middle", 3000),
        ("middle", "bottom", 500),
        ("island", "reef", 1),
    ]
    attributed_rounds = spark.createDataFrame(
        [(a, a, b, True) for a, b, n_rounds in win_counts for _ in range(n_rounds)],
        MATCH_RESULT_SCHEMA,
    )
    actual = team_strength(attributed_rounds).toPandas()
    expected = fit_strengths_newton(
        build_count_matrix(actual.team, *map(list, zip(*win_counts, strict=True)))
    )
    np.testing.assert_allclose(actual.strength, expected, rtol=1e-7)


def lopsided_results(seed: int) -> list[tuple[int, int, int]]:
    rng = np.random.default_rng(seed)
    pairs = [rng.choice(5, 2, replace=False).tolist() for _ in range(7)]
    return [(a, b, 13 * 10 ** int(rng.integers(5))) for a, b in pairs]


def test_strengths_converge_in_extremely_imbalanced_leagues(spark):
    chain = [
        (0, 1, 130),
        (0, 5, 130_000),
        (1, 5, 1300),
        (2, 1, 13_000),
        (2, 4, 1300),
        (3, 5, 13),
    ]
    leagues = [
        [*chain, (4, 0, 130_000), (4, 5, 130_000)],
        *map(lopsided_results, range(5)),
    ]
    win_counts = [
        (f"{i}.{a}", f"{i}.{b}", n)
        for i, matches in enumerate(leagues)
        for a, b, n in matches
    ]
    attributed_rounds = spark.createDataFrame(
        win_counts, "team_a string, team_b string, n int"
    ).selectExpr(
        "team_a || team_b AS match_key", "*", "explode(array_repeat(true, n)) AS a_won"
    )
    actual = team_strength(attributed_rounds).toPandas()
    expected = fit_strengths_newton(
        build_count_matrix(actual.team, *map(list, zip(*win_counts, strict=True)))
    )
    np.testing.assert_allclose(actual.strength, expected, rtol=1e-7)


def assert_matches_page_rank(actual: pd.DataFrame, duels: pd.DataFrame) -> None:
    assert sorted(actual.name) == sorted({*duels.attacker_name, *duels.victim_name})
    kills = build_count_matrix(actual.name, duels.attacker_name, duels.victim_name, 1)
    deaths, n = kills.sum(0), len(actual)
    transition_matrix = np.where(deaths > 0, kills / np.maximum(deaths, 1), 1 / n)
    expected_scores = np.linalg.solve(
        np.eye(n) - 0.85 * transition_matrix, np.full(n, 0.15 / n)
    )
    assert actual.n_kills.tolist() == kills.sum(1).tolist()
    assert actual.n_deaths.tolist() == deaths.tolist()
    np.testing.assert_allclose(actual.score, expected_scores, rtol=1e-7)


def test_duel_rank_matches_exact_page_rank(spark, damaged_dir):
    duels = run_reference_sql("enemy_kills", damaged_dir).to_pandas()[
        ["attacker_name", "victim_name"]
    ]
    duels = duels.dropna().query("attacker_name != victim_name")
    assert_matches_page_rank(query_duel_rank(spark, damaged_dir).toPandas(), duels)


def test_duel_rank_handles_dangling_nodes_and_closed_cycles(tables):
    duels = [kill("t1", "ct1"), kill("t1", "ct2"), kill("t2", "ct3"), kill("ct3", "t2")]
    ignored = [kill("t1", "t2"), kill(None, "t1"), kill("t1", "t1", victim_side="ct")]
    assert_matches_page_rank(
        duel_rank(tables.kills(*duels, *ignored)).toPandas(), pd.DataFrame(duels)
    )


@pytest.mark.parametrize("matches_per_block", [6, 1000])
def test_elo_matches_sequential_replay_of_full_history(
    spark, damaged_dir, matches_per_block
):
    matches_sql = prepend_cte_dependencies(
        "-- uses: match_results\n"
        "FROM match_results JOIN manifest ON path = '/demos/' || match_key"
    )
    matches = run_sql(
        f"{matches_sql} ORDER BY modification_time, match_key", damaged_dir
    )
    ratings = defaultdict(lambda: 1500.0)
    expected = []
    for row in matches.to_pandas().itertuples():
        before = {team: ratings[team] for team in (row.team_a, row.team_b)}
        score_a = (np.sign(row.a_rounds - row.b_rounds) + 1) / 2
        for team, opponent, score in (*before, score_a), (
            *reversed(before),
            1 - score_a,
        ):
            ratings[team] += 32 * (
                score - 1 / (1 + 10 ** ((before[opponent] - before[team]) / 400))
            )
            change = {"rating_before": before[team], "rating_after": ratings[team]}
            expected.append({"match_key": row.match_key, "team": team, **change})

    schedule = build_match_schedule(
        read_table(spark, damaged_dir, "manifest"), matches_per_block
    )
    actual = team_elo(read_attributed_rounds(spark, damaged_dir), schedule)
    assert_same_rows(actual, pa.Table.from_pylist(expected))


def test_elo_breaks_date_ties_by_key_scores_draws_and_skips_unlisted_matches(
    spark, tables
):
    rounds = [("2", "C", "A", True), ("2", "C", "A", False), ("1", "A", "B", True)]
    attributed_rounds = spark.createDataFrame(
        [*rounds, ("unlisted", "B", "A", True)], MATCH_RESULT_SCHEMA
    )
    manifest = tables.manifest(
        *({"path": f"/demos/{key}"} for key in ("0 no rounds", "1", "2"))
    )
    actual = team_elo(
        attributed_rounds, build_match_schedule(manifest, matches_per_block=1)
    )
    assert values(actual, *actual.columns) == [
        ("1", "A", 1500, 1516),
        ("1", "B", 1500, 1484),
        ("2", "A", 1516, pytest.approx(1515.2637)),
        ("2", "C", 1500, pytest.approx(1500.7363)),
    ]


def test_leagues_are_connected_components_of_teams_within_each_block(spark):
    matches = [
        (0, "B", "C"),
        (0, "C", "A"),
        (0, "Y", "X"),
        (1, "C", "Y"),
        (1, "A", "B"),
    ]
    actual = with_leagues(
        spark.createDataFrame(matches, "block int, team_a string, team_b string")
    )
    expected = [(*row, league) for row, league in zip(matches, "AAXCA", strict=True)]
    assert values(actual, *actual.columns) == sorted(expected)


def test_identities_are_resolved_transitively_by_exact_name_match(tables):
    aliases = [
        (9, "a"),
        (9, "b"),
        (5, "b"),
        (5, "c"),
        (7, "c"),
        (1, "A"),
        (1, ""),
        (9, ""),
    ]
    ticks = tables.ticks(
        *({"steamid": s, "name": n} for s, n in [*aliases, (None, "a"), (9, "a")])
    )
    actual = resolve_player_identities(ticks)
    assert values(actual, *actual.columns) == [
        (1, "A", 1, 1, 1),
        *((steamid, name, 5, 3, 3) for steamid, name in sorted(aliases[:5])),
    ]
