"""Tests for each report on small inputs, with results computed by hand from its definition."""

from __future__ import annotations

from datetime import datetime
from math import inf, nan

import pytest

from fragmill.catalog import named_queries
from tests.support.rows import (
    DEFAULT_MATCH_KEY,
    make_position,
    kill,
    values,
    write_telemetry,
)

DUST_MAP_ROWS = [{"map_name": "dust"}]
WEAPON_FIRE_EVENT = {"event_name": "weapon_fire", "user_name": "t1"}
GRENADE_DETONATE_EVENT = {"event_name": "hegrenade_detonate", "user_name": "t1"}
PLAYER_HURT_EVENT = {
    "event_name": "player_hurt",
    "attacker_name": "t1",
    "user_name": "ct1",
}
PLAYER_TEAM_ROWS = [
    {"name": "t1", "team_name": "TERRORIST"},
    {"name": "ct1", "team_name": "CT"},
]


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that runs a named query on raw rows and returns the sorted result."""

    def run(name: str, **rows) -> list[tuple]:
        result = named_queries()[name](spark, write_telemetry(tmp_path, **rows))
        return values(result, *result.columns)

    return run


def make_alive_tick(**columns) -> dict:
    return {"steamid": 1, "side": "t", "health": 100, **columns}


def league(*matches: tuple[str, str, str]) -> dict:
    """Build raw rows for one match per day from (team_a, team_b, winners) tuples.

    Team A starts on the T side. Each character of winners, "a" or "b", is one round's winner.
    """
    keys = [f"cup/{day}.dem" for day in range(1, len(matches) + 1)]
    return {
        "manifest": [
            {"path": f"/demos/{key}", "modification_time": datetime(2025, 1, day)}
            for day, key in enumerate(keys, 1)
        ],
        "ticks": [
            {
                "match_key": key,
                "team_clan_name": clan,
                "side": side,
                "steamid": len(side),
            }
            for key, (team_a, team_b, _) in zip(keys, matches)
            for clan, side in ((team_a, "t"), (team_b, "ct"))
        ],
        "rounds": [
            {
                "match_key": key,
                "round_num": round_num,
                "winner": {"a": "t", "b": "ct"}[winner],
            }
            for key, (_, _, winners) in zip(keys, matches)
            for round_num, winner in enumerate(winners, 1)
        ],
    }


def test_state_at_shots_keeps_duplicates_and_non_shooters_in_same_match(report):
    state = [
        {"name": "a"},
        {"name": "a"},
        {"name": None},
        {"match_key": "other"},
        {"tick": 1},
    ]
    events = [
        WEAPON_FIRE_EVENT,
        WEAPON_FIRE_EVENT,
        {"event_name": "weapon_fire_on_empty", "tick": 1},
    ]
    actual = report("state_at_shots", player_state=state, event_log=events)
    assert [row[:3] for row in actual] == [
        (DEFAULT_MATCH_KEY, 0, None),
        (DEFAULT_MATCH_KEY, 0, "a"),
        (DEFAULT_MATCH_KEY, 0, "a"),
    ]


def test_post_plant_outcomes_use_site_from_plant_events(report):
    rounds = [
        {"bomb_plant": 50, "freeze_end": 10, "winner": "t", "reason": "bomb_exploded"},
        {"round_num": 2, "bomb_plant": 70, "winner": "ct", "reason": "bomb_defused"},
        {"round_num": 3, "bomb_plant": 90, "bomb_site": "guess"},
        {"round_num": 4, "winner": "t"},
    ]
    plants = [
        (50, "t", "B"),
        (50, "t", "A"),
        (50, "t", None),
        (70, "t", "A"),
        (90, "ct", "B"),
    ]
    events = [
        {
            "event_name": "bomb_planted",
            "tick": tick,
            "user_side": side,
            "user_place": place,
        }
        for tick, side, place in plants
    ]
    assert report("post_plant_outcomes", rounds=rounds, event_log=events) == [
        (None, None, 1, 0, 0, 0, 0, None),
        (None, "A", 2, 1, 1, 1, 1, 40.0),
    ]


def test_bomb_carriers_count_duplicate_pickup_as_one_carry(report):
    events = [
        ("pickup", "a", 1),
        ("pickup", "a", 3),
        ("drop", "a", 10),
        ("pickup", "b", 11),
    ]
    events += [
        ("pickup", "a", 20),
        ("plant", "a", 25),
        ("pickup", "b", 30),
        ("drop", "c", 31),
    ]
    rows = [dict(zip(("event_name", "name", "tick"), event)) for event in events]
    assert report("bomb_carriers", bomb_events=rows) == [("a", 2, 1, 1, 12)]


def test_multi_kills_count_each_enemy_once(report):
    kills = [kill("t1", f"ct{n}", tick=n, headshot=n == 1) for n in (1, 2, 3)]
    kills += [kill("t1", "ct3", tick=9, headshot=True)]
    kills += [kill("t2", victim) for victim in ("ct4", "ct4", "ct5", "t3")]
    assert report("multi_kills", kills=kills) == [
        (DEFAULT_MATCH_KEY, 1, "t1", 3, 1, 1, 3)
    ]


def test_kill_heatmap_floors_negative_coordinates_and_skips_only_invalid_position(
    report,
):
    attacker_position = make_position(-0.5, 128.0, "attacker_")
    kills = [
        kill("t1", "ct1", **attacker_position, **make_position(x, 0.0, "victim_"))
        for x in (127.9, nan)
    ]
    assert report("kill_heatmap", kills=kills, headers=DUST_MAP_ROWS) == [
        ("dust", "ct", 0, 0, 0, 1),
        ("dust", "t", -1, 1, 2, 0),
    ]


def test_position_heatmap_covers_live_play_with_inclusive_bounds(report):
    positions = [
        (9, 0.0),
        (10, 0.0),
        (10, 0.0),
        (20, 1.0),
        (15, -1.0),
        (15, inf),
        (21, 0.0),
    ]
    ticks = [
        make_alive_tick(tick=tick, **make_position(x)) for tick, x in positions
    ] + [make_alive_tick(tick=15, health=0, **make_position(0.0))]
    rounds = [{"freeze_end": 10, "round_end": 20}]
    assert report(
        "position_heatmap", ticks=ticks, rounds=rounds, headers=DUST_MAP_ROWS
    ) == [
        ("dust", "t", -1, 0, 1, 1, 0.25),
        ("dust", "t", 0, 0, 3, 1, 0.75),
    ]


def test_player_movement_uses_first_snapshot_per_tick(report):
    path = [
        (50, 3.0, 0.0),
        (0, 0.0, 0.0),
        (10, 3.0, 4.0),
        (10, 99.0, 99.0),
        (30, nan, 0.0),
    ]
    ticks = [
        make_alive_tick(tick=tick, **make_position(x, y)) for tick, x, y in path
    ] + [make_alive_tick(steamid=2, **make_position(0.0))]
    expected = [
        (DEFAULT_MATCH_KEY, 1, 1, 3, 9.0, 40),
        (DEFAULT_MATCH_KEY, 1, 2, 1, 0.0, None),
    ]
    assert report("player_movement", ticks=ticks) == expected


def test_place_transitions_skip_null_and_empty_places(report):
    places = ["A", "A", "", "B", "A", None, "C"]
    ticks = [
        make_alive_tick(tick=tick, place=place) for tick, place in enumerate(places)
    ]
    assert report("place_transitions", ticks=ticks, headers=DUST_MAP_ROWS) == [
        ("dust", "t", "A", "B", 1, 0.5),
        ("dust", "t", "A", "C", 1, 0.5),
        ("dust", "t", "B", "A", 1, 1.0),
    ]


def test_common_routes_collapse_consecutive_places_and_require_one_percent_support(
    report,
):
    routes = ["AAB"] * 197 + ["ABA"] * 2 + ["C"]
    ticks = [
        make_alive_tick(steamid=n, place=place)
        for n, route in enumerate(routes)
        for place in route
    ]
    expected = [("dust", "A>B", 200, 197), ("dust", "A>B>A", 200, 2)]
    assert (
        report("approx_common_routes", ticks=ticks, headers=DUST_MAP_ROWS) == expected
    )


def test_economy_buckets_round_down_and_require_both_sides(report):
    winners = {1: "ct", 13: "t", 2: "t", 3: "t"}
    rounds = [
        {"round_num": n, "freeze_end": n, "winner": side} for n, side in winners.items()
    ]
    equipment = [
        (1, "t", 4999),
        (1, "ct", 5000),
        (13, "t", None),
        (13, "ct", 4000),
        (13, "ct", 4000),
    ]
    equipment += [(2, "t", -1), (2, "ct", 0), (3, "t", 100)]
    ticks = [
        make_alive_tick(round_num=n, tick=n, side=s, current_equip_value=v)
        for n, s, v in equipment
    ]
    expected = [(False, -5000, 0, 1, 0, 0.0), (True, 0, 5000, 2, 1, 0.5)]
    assert report("economy_win_rates", rounds=rounds, ticks=ticks) == expected


TWO_ROUND_MATCH = {
    "rounds": [{"winner": "t", "bomb_plant": 2}, {"round_num": 2, "winner": "ct"}],
    "kills": [
        kill("t1", "ct1", tick=1),
        kill("t1", None, tick=1),
        kill("t1", "ct2", tick=2),
        kill("t1", "ct1", round_num=2),
        kill("ct2", "t1", round_num=2),
    ],
}


def test_man_advantage_counts_each_state_once_per_round(report):
    assert report("man_advantage_win_rates", **TWO_ROUND_MATCH) == [
        (3, 5, True, 1, 0, 0.0),
        (4, 4, False, 1, 1, 1.0),
        (4, 5, False, 2, 1, 0.5),
        (5, 5, False, 2, 1, 0.5),
    ]


def test_kill_impact_is_relative_to_attacker_side(report):
    assert report("kill_impact", **TWO_ROUND_MATCH) == [
        (DEFAULT_MATCH_KEY, 0, 1, "t1", 0.5, 0.5),
        (DEFAULT_MATCH_KEY, 2, 1, "t1", 0.5, 1.0),
        (DEFAULT_MATCH_KEY, 3, 2, "t1", 0.5, 0.5),
        (DEFAULT_MATCH_KEY, 4, 2, "ct2", 0.5, 1.0),
    ]


def test_scoreboard_counts_team_kills_only_as_deaths(report):
    ticks = [
        make_alive_tick(name="t1"),
        make_alive_tick(name="t1", round_num=2),
        make_alive_tick(name="t2"),
    ]
    kills = [
        kill("t1", "ct1", headshot=True, assister_name="t2"),
        kill("t1", "t2", headshot=True),
    ]
    kills += [kill("t1", "ct1", round_num=None)]
    damages = [kill("t1", victim, dmg_health=150) for victim in ("ct1", "t2")]
    assert report("player_scoreboard", ticks=ticks, kills=kills, damages=damages) == [
        (DEFAULT_MATCH_KEY, "t1", 2, 1, 0, 0, 1, 150, 75.0),
        (DEFAULT_MATCH_KEY, "t2", 1, 0, 1, 1, 0, 0, 0.0),
    ]


def test_top_players_break_ties_by_kills_then_name(report):
    kills = [kill("t2", "ct0"), kill("t2", "ct1"), kill(None, "t2"), kill("t1", "ct2")]
    kills += [kill(None, f"ct{n}") for n in range(3, 10)]
    actual = report("tournament_top_players", kills=kills)
    assert actual[:2] == [("cup", 1, "t2", 2, 1, 1), ("cup", 2, "t1", 1, 0, 1)]
    assert actual[2:] == [("cup", n + 3, f"ct{n}", 0, 1, -1) for n in range(8)]


def test_opening_duels_exclude_rounds_starting_with_team_kill(report):
    rounds = [{"round_num": n, "winner": "t"} for n in (1, 2, 3)]
    kills = [kill("t1", "ct1"), kill("ct1", "t1", round_num=2)]
    kills += [kill("t1", "t2", round_num=3), kill("t1", "ct1", round_num=3)]
    expected = [("ct1", "ct", 1, 1, 0.5, 0), ("t1", "t", 1, 1, 0.5, 1)]
    assert report("opening_duels", rounds=rounds, kills=kills) == expected


def test_trade_window_is_320_ticks_inclusive(report):
    ticks = [make_alive_tick(name="t1", round_num=n) for n in (1, 2, 3, 4)]
    kills = [kill("ct1", "t1", round_num=n) for n in (1, 2, 3)]
    kills += [kill("t2", "ct1", tick=320), kill("t2", "ct1", round_num=2, tick=321)]
    kills += [
        kill("t1", "ct2", round_num=3),
        kill("t2", "ct3", round_num=3, assister_name="t1"),
    ]
    assert report("round_contribution", ticks=ticks, kills=kills) == [
        ("t1", 4, 1, 1, 1, 1, 0.75)
    ]


def test_tied_teams_share_rank_and_next_rank_is_skipped(report):
    matches = league(("A", "C", "aab"), ("B", "C", "a"), ("A", "B", "ab"))
    assert report("tournament_standings", **matches) == [
        ("cup", "A", 1, 1, 0, 1, 1),
        ("cup", "B", 1, 1, 0, 1, 1),
        ("cup", "C", 0, 0, 2, -2, 3),
    ]


def test_teams_change_sides_after_round_twelve(report):
    headers = [{"match_key": "cup/1.dem", "map_name": "dust"}]
    assert report(
        "team_map_sides", headers=headers, **league(("A", "B", "aaab" * 4))
    ) == [
        ("A", "dust", "ct", 4, 1, 0.25, 0.25),
        ("A", "dust", "t", 12, 9, 0.75, 0.75),
        ("B", "dust", "ct", 12, 3, 0.25, 0.25),
        ("B", "dust", "t", 4, 3, 0.75, 0.75),
    ]


def test_utility_with_unknown_round_or_side_is_excluded(report):
    flash = {"event_name": "flashbang_detonate", "user_name": "ct1"}
    actual = report(
        "utility_per_round",
        rounds=[{"winner": "t"}],
        smokes=[{"thrower_side": "t"}, {"thrower_side": "T"}],
        infernos=[{"thrower_side": "ct"}, {"thrower_side": "ct", "round_num": 9}],
        event_log=[
            GRENADE_DETONATE_EVENT,
            GRENADE_DETONATE_EVENT,
            flash,
            {**GRENADE_DETONATE_EVENT, "user_name": None},
            {**GRENADE_DETONATE_EVENT, "tick": 5},
        ],
        player_state=PLAYER_TEAM_ROWS * 2,
        world_state=[{"total_rounds_played": 0}] * 2,
    )
    assert actual == [
        (DEFAULT_MATCH_KEY, 1, "ct", False, 0, 1, 0, 1),
        (DEFAULT_MATCH_KEY, 1, "t", True, 1, 0, 2, 0),
    ]


def test_simultaneous_detonations_are_each_credited_with_damage_and_smoke_pop(report):
    events = [
        {**GRENADE_DETONATE_EVENT, **make_position(0.0)},
        {**GRENADE_DETONATE_EVENT, **make_position(-300.0)},
        {**GRENADE_DETONATE_EVENT, "tick": 1, **make_position(120.0)},
    ]
    events += [
        {**PLAYER_HURT_EVENT, "weapon": weapon, "dmg_health": 40}
        for weapon in ("hegrenade", "ak47")
    ]
    rows = {
        "player_state": PLAYER_TEAM_ROWS,
        "smokes": [{"end_tick": 1, **make_position(0.0)}],
        "headers": DUST_MAP_ROWS,
    }
    expected = [("dust", -2, 0, 1, 1, 1, 40.0), ("dust", 0, 0, 2, 1, 1, 20.0)]
    assert report("he_target_spots", event_log=events, **rows) == expected


def test_weapon_accuracy_treats_nan_flash_duration_as_null(report):
    aim_states = [{"flash_duration": nan, "accuracy_penalty": inf}]
    aim_states += [{"flash_duration": 0.1, "accuracy_penalty": 0.5}]
    state = [
        {**PLAYER_TEAM_ROWS[0], **aim_state} for aim_state in aim_states
    ] + PLAYER_TEAM_ROWS[1:]
    events = [
        WEAPON_FIRE_EVENT,
        {**WEAPON_FIRE_EVENT, "tick": 1},
        {**PLAYER_HURT_EVENT, "dmg_health": 30},
    ]
    assert report("weapon_accuracy", event_log=events, player_state=state) == [
        (None, None, None, 2, 1, 0.5, 30, None),
        (None, True, None, 1, 1, 1.0, 30, 0.5),
    ]


def test_grain_distinguishes_null_weapon_from_subtotal(report):
    kills = [
        kill("t1", "ct1", weapon="ak47", headshot=True),
        kill("t1", "ct2"),
        kill("t2", "t3"),
    ]
    assert report("weapon_usage_totals", kills=kills, headers=DUST_MAP_ROWS) == [
        ("all", None, None, 2, 1, 1),
        ("map", "dust", None, 2, 1, 1),
        ("map_weapon", "dust", None, 1, 0, 1),
        ("map_weapon", "dust", "ak47", 1, 1, 1),
        ("weapon", None, None, 1, 0, 1),
        ("weapon", None, "ak47", 1, 1, 1),
    ]


def test_damage_reconciliation_matches_names_null_safely(report):
    damages = [
        kill(None, "ct1", dmg_health=5),
        kill("t1", "ct1", dmg_health=20),
        kill("t1", "t2"),
    ]
    events = [
        {**PLAYER_HURT_EVENT, "attacker_name": None, "dmg_health": 5},
        *[{**PLAYER_HURT_EVENT, "dmg_health": 10}] * 2,
    ]
    assert report("damage_reconciliation", damages=damages, event_log=events) == [
        (DEFAULT_MATCH_KEY, 0, "t1", "ct1", 1, 2, 20, 20),
        (DEFAULT_MATCH_KEY, 0, "t1", "t2", 1, 0, 0, 0),
    ]


def test_team_form_uses_last_ten_matches_and_head_to_head_uses_full_history(report):
    matches = league(
        ("A", "B", "a"), *[("A", "C", "ab")] * 9, ("C", "A", "b"), ("A", "B", "b")
    )
    last_match_rows = [
        row[1:3] + row[4:]
        for row in report("team_form", **matches)
        if row[0] == "cup/12.dem"
    ]
    assert last_match_rows == [
        ("A", "B", False, 10, 1, 1, 1),
        ("B", "A", True, 1, 0, 1, 0),
    ]


def test_rejoining_team_starts_new_roster_period(report):
    days = [datetime(2025, 1, day) for day in range(1, 5)]
    assert report(
        "roster_history", **league(*((team, "Z", "") for team in "AABA"))
    ) == [
        (1, 1, "A", 2, days[0], days[2]),
        (1, 2, "B", 1, days[2], days[3]),
        (1, 3, "A", 1, days[3], None),
        (2, 1, "Z", 4, days[0], None),
    ]


def test_round_winner_audit_detects_overtime_side_swap(report):
    ticks = [
        make_alive_tick(team_clan_name="A"),
        make_alive_tick(team_clan_name="B", side="ct"),
    ]
    ticks += [make_alive_tick(team_clan_name=clan, round_num=28) for clan in "BA"]
    rounds = [{"round_num": n, "winner": "t"} for n in (1, 13, 28)] + [
        {"round_num": 29}
    ]
    assert report("round_winner_audit", ticks=ticks, rounds=rounds) == [
        (DEFAULT_MATCH_KEY, 1, "A", "A", True),
        (DEFAULT_MATCH_KEY, 13, "B", None, None),
        (DEFAULT_MATCH_KEY, 28, "B", "A", False),
    ]


def test_event_round_audit_requires_both_round_counter_and_start_tick(report):
    rounds_played_by_tick = {5: 0, 10: 0, 19: 1, 20: 1}
    actual = report(
        "event_round_audit",
        rounds=[{"start": 10}, {"round_num": 2, "start": 20}],
        event_log=[
            {**WEAPON_FIRE_EVENT, "tick": tick} for tick in (*rounds_played_by_tick, 30)
        ],
        world_state=[
            {"tick": t, "total_rounds_played": n}
            for t, n in rounds_played_by_tick.items()
        ]
        * 2,
    )
    assert actual == [(DEFAULT_MATCH_KEY, "weapon_fire", 5, 2, 1, 2)]
