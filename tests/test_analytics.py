"""Tests for report and audit edge cases that sample data rarely covers."""

from __future__ import annotations

import pytest

from fragmill.analytics.careers import build_match_schedule, roster_history, team_form
from fragmill.analytics.duels import find_clutches, find_trade_kills
from fragmill.analytics.movement import compute_teammate_distance_at_death
from fragmill.analytics.outcomes import compute_entry_kill_conversion
from fragmill.analytics.results import (
    attribute_rounds_to_teams,
    match_results,
    read_attributed_rounds,
)
from fragmill.analytics.utility import (
    attribute_inferno_damage,
    find_kills_through_smoke,
)
from fragmill.analytics.weapons import compute_spray_accuracy, compute_time_to_kill
from fragmill.audits.delivery import find_duplicate_recordings, query_telemetry_audit
from fragmill.sources.telemetry import read_tables
from tests.support.rows import make_position, kill, values, write_telemetry
from tests.support.sql import assert_same_rows, run_reference_sql


def test_career_reports_match_reference_with_many_blocks(spark, medium_dir):
    ticks, manifest = read_tables(spark, medium_dir, "ticks", "manifest")
    schedule = build_match_schedule(manifest, matches_per_block=15)
    form = team_form(read_attributed_rounds(spark, medium_dir), schedule)
    assert_same_rows(form, run_reference_sql("team_form", medium_dir))
    assert_same_rows(
        roster_history(ticks, schedule), run_reference_sql("roster_history", medium_dir)
    )


def test_win_streak_continues_across_half_time_and_missing_rounds(tables):
    ticks = tables.ticks({"team_clan_name": "A", "side": "t"}, {"team_clan_name": "B"})
    winners = {1: "ct", 11: "t", 12: "t", 13: "ct", 14: None, 9000: "ct", 9001: "t"}
    rounds = tables.rounds(
        *({"round_num": n, "winner": side} for n, side in winners.items())
    )
    actual = match_results(attribute_rounds_to_teams(rounds, ticks))
    assert values(actual, *actual.columns[1:]) == [("A", "B", 4, 2, 2, 1, "A", 4)]


@pytest.mark.parametrize(
    ("delays", "median"),
    [([7], 7), ([-4, 1], -1.5), ([2, 2, 9, None], 2), ([None], None)],
)
def test_median_delay_is_exact_and_ignores_nulls(tables, delays, median):
    rounds = [
        {"round_num": n, "winner": "t", "freeze_end": None if delay is None else -delay}
        for n, delay in enumerate(delays)
    ]
    kills = tables.kills(*(kill("t1", "ct1", round_num=n) for n in range(len(delays))))
    actual = compute_entry_kill_conversion(
        kills, tables.rounds(*rounds), tables.headers()
    )
    assert values(actual, "map_name", "n_entries", "median_ticks") == [
        (None, len(delays), median)
    ]


def test_trade_kill_follows_within_320_ticks_in_source_order(tables):
    kills = tables.kills(
        kill("t1", "ct1", tick=679),
        kill("t1", "ct2", tick=680),
        kill("t1", "ct3", tick=1000),
        kill("ct5", "t1", tick=1000),
        kill("t1", "ct4", tick=1000),
    )
    assert values(find_trade_kills(kills), "seq", "trade_seq", "delay_ticks") == [
        (1, 3, 320),
        (2, 3, 0),
    ]


def test_kill_between_same_name_players_is_not_its_own_trade(tables):
    same_name_kills = [
        kill("t1", "t1", victim_side="ct", round_num=n) for n in range(20)
    ]
    assert find_trade_kills(tables.kills(*same_name_kills), by_teammate=False).isEmpty()


def test_clutches_cover_both_sides_and_name_only_sole_survivors(tables):
    victims = ["t1", "t2", "ct1", "t3", "t4", "ct2", "ct3", "ct3"]
    players = [
        {"name": f"{side}{n}", "side": side}
        for side in ("t", "ct")
        for n in range(1, 6)
    ]
    actual = find_clutches(
        tables.kills(
            *(kill(None, victim, tick=tick) for tick, victim in enumerate(victims))
        ),
        tables.rounds({"winner": "t"}),
        tables.ticks(*players, *players),
    )
    assert values(actual, "side", "tick", "name", "n_opponents", "won") == [
        ("ct", 7, None, 1, False),
        ("t", 4, "t5", 4, True),
    ]


def test_living_teammates_use_latest_snapshot_in_lookback_window(tables):
    def make_snapshot(steamid, tick, x, health=100):
        return {
            "steamid": steamid,
            "tick": tick,
            "side": "t",
            "health": health,
            **make_position(x),
        }

    ticks = tables.ticks(
        make_snapshot(1, 1000, 1.0),
        *(make_snapshot(2, 359, 2.0), make_snapshot(2, 1001, 2.0)),
        *(make_snapshot(3, 900, 3.0), make_snapshot(3, 900, 3.0, health=0)),
        make_snapshot(4, 360, 40.0),
    )
    death = kill(
        "ct1", "t1", tick=1000, victim_steamid=1, **make_position(0.0, prefix="victim_")
    )
    actual = compute_teammate_distance_at_death(tables.kills(death), ticks)
    assert values(actual, "n_teammates", "nearest_distance") == [(1, 40.0)]


def test_burst_continues_across_32_tick_gap_and_block_boundary(tables):
    shot = {"event_name": "weapon_fire", "user_name": "t1", "weapon": "rifle"}
    event_log = tables.event_log(
        *({**shot, "tick": t} for t in (65_520, 65_520, 65_552, 65_585))
    )
    damages = tables.damages(kill("t1", "ct1", tick=65_552, dmg_health=1))
    actual = values(
        compute_spray_accuracy(event_log, damages), "shot_number", "n_shots", "n_hits"
    )
    assert actual == [(1, 2, 0), (2, 1, 1)]


def test_time_to_kill_looks_back_320_ticks_for_each_duplicate_kill(tables):
    def make_duel_events(*ticks):
        return [kill("t1", "ct1", weapon="rifle", tick=tick) for tick in ticks]

    hits = tables.damages(*make_duel_events(679, 680, 1000, 1001, 5000))
    actual = compute_time_to_kill(
        tables.kills(*make_duel_events(1000, 1000, 5000, 9000)), hits
    )
    assert values(actual, *actual.columns) == [("rifle", 3, 5 / 3, 640 / 3, 1)]


def test_kills_through_smoke_use_line_segment_and_exclusive_radius(tables):
    segments = [
        (-500, 500, 119),
        (-500, 500, 120),
        (120, 500, 0),
        (-500, -119, 0),
        (50, 50, 0),
    ]
    kills = [
        {**make_position(a, y, "attacker_"), **make_position(b, y, "victim_")}
        for a, b, y in segments
    ]
    actual = find_kills_through_smoke(
        tables.kills(*kills), tables.smokes({"end_tick": 0, **make_position(0.0)})
    )
    assert values(actual, "seq") == [0, 3, 4]


def test_fire_damage_is_attributed_to_latest_active_inferno(tables):
    intervals = [(0, 500), (100, 200), (100, 200), (150, None)]
    infernos = tables.infernos(
        *(
            {"thrower_name": "t1", "start_tick": start, "end_tick": end}
            for start, end in intervals
        )
    )
    damages = tables.damages(
        kill("t1", "ct1", weapon="inferno", tick=200, dmg_health=8),
        kill("t1", None, weapon="inferno", tick=200, dmg_health=1),
        kill("t1", "t2", weapon="inferno", tick=201, dmg_health=3),
    )
    actual = values(
        attribute_inferno_damage(infernos, damages),
        "seq",
        "n_hits",
        "enemy_damage",
        "own_damage",
    )
    assert actual == [(0, 1, 0, 3), (1, 0, 0, 0), (2, 2, 8, 0), (3, 0, 0, 0)]


def test_duplicate_recordings_require_same_multiset_of_kills(tables):
    first = kill("t1", None, tick=1)
    second = kill("t1", "ct1", tick=2)
    recordings = {
        "a": [first, second],
        "b reordered": [second, {**first, "headshot": True}],
        "c repeated": [first, second, second, second],
        "d null moved": [kill(None, "t1", tick=1), second],
        "e empty for null": [kill("t1", "", tick=1), second],
    }
    kills = tables.kills(
        *({**row, "match_key": key} for key, rows in recordings.items() for row in rows)
    )
    actual = find_duplicate_recordings(kills).where("n_copies > 1")
    assert values(actual, *actual.columns) == [
        ("a", "a", 2, False),
        ("b reordered", "a", 2, True),
    ]


def test_audit_detects_late_and_duplicate_rows_across_blocks(spark, tmp_path):
    ticks = [
        {"tick": 5, "x": 1.0},
        {"tick": 5, "y": 1.0},
        {"tick": 9_000_000, "round_num": None},
        {"tick": 5, "x": 1.0},
        {"tick": 100_000, "round_num": 2},
    ]
    actual = query_telemetry_audit(
        spark, write_telemetry(tmp_path, ticks=ticks, rounds=[{}])
    )
    assert values(actual, *actual.columns[2:]) == [(5, 1, 2, 2, False)]
