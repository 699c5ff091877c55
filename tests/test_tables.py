"""Tests for the warehouse table transformations, using hand-computed expected results."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql.functions import lit

from fragmill.sources.manifest import find_recordings
from fragmill.sources.schemas import SchemaError
from fragmill.tables.cleaning import drop_columns
from fragmill.tables.grenades import get_detonations, he_grenades
from fragmill.tables.kills import entry_kills, game_state
from fragmill.tables.matches import validate_recordings, matches, explode_rejections
from fragmill.tables.rounds import with_bomb_site, with_equipment, with_winner_team
from fragmill.tables.shots import opponent_damage, shots
from fragmill.tables.teams import aggregate_clan_sides, get_valid_teams
from tests.support.rows import kill, values


def checked(tables, clans_by_match, maps=None, equipment=None):
    """Build and validate one recording per key of `clans_by_match`, dated on consecutive days."""
    keys, maps, equipment = list(clans_by_match), maps or {}, equipment or {}
    manifest = [
        {"path": f"/demos/{key}", "modification_time": datetime(2025, 1, day)}
        for day, key in enumerate(keys, start=1)
    ]
    headers = [{"match_key": key, "map_name": maps.get(key, "dust")} for key in keys]
    ticks = [
        {
            "match_key": key,
            "team_clan_name": clan,
            "current_equip_value": equipment.get(key),
        }
        for key, clans in clans_by_match.items()
        for clan in clans
    ]
    return validate_recordings(
        find_recordings(tables.manifest(*manifest)),
        tables.headers(*headers),
        aggregate_clan_sides(tables.ticks(*ticks)),
    )


def test_teams_are_first_two_names_in_code_point_order(tables):
    clans = ["\U0001f600", "～", " ", "", None, "～"]
    teams_df = get_valid_teams(
        aggregate_clan_sides(tables.ticks(*({"team_clan_name": c} for c in clans)))
    )
    assert values(teams_df, "team_clan_name", "n_teams", "team_number") == [
        (" ", 3, 1),
        ("～", 3, 2),
        ("\U0001f600", 3, None),
    ]


def test_reports_all_rejection_reasons(tables):
    recordings_df = checked(
        tables,
        {
            "c/ok.dem": "AB",
            "c/one.dem": ["A", "", None],
            "c/none.dem": [],
            "c/rich.dem": "AB",
        },
        maps={"c/ok.dem": "", "c/none.dem": None},
        equipment={"c/ok.dem": 32767, "c/rich.dem": 40000},
    )
    assert values(explode_rejections(recordings_df), "match_key", "reason") == [
        ("c/none.dem", "fewer_than_two_teams"),
        ("c/none.dem", "missing_map_name"),
        ("c/one.dem", "fewer_than_two_teams"),
        ("c/rich.dem", "equip_value_overflow"),
    ]
    assert values(matches(recordings_df), "match_id") == ["c--A-vs-B-0001"]


def test_recordings_of_same_matchup_are_numbered_by_date(tables):
    recordings_df = checked(
        tables, {"c/z.dem": ["B", "A%s", "C"], "c/a.dem": ["A%s", "B"]}
    )
    assert values(matches(recordings_df), "match_id", "match_key") == [
        ("c-dust-A%s-vs-B-0001", "c/z.dem"),
        ("c-dust-A%s-vs-B-0002", "c/a.dem"),
    ]


def test_existing_match_ids_are_preserved_and_never_reused(spark, tables):
    recordings_df = checked(
        tables, {"c/new.dem": "AB", "c/old.dem": "AB", "c/newer.dem": "AB"}
    )
    existing_ids_df = spark.createDataFrame(
        [("c/old.dem", "c-dust-A-vs-B-0001"), ("c/gone.dem", "c-dust-A-vs-B-9998")],
        "match_key string, match_id string",
    )
    assert values(matches(recordings_df, existing_ids_df), "match_key", "match_id") == [
        ("c/new.dem", "c-dust-A-vs-B-9999"),
        ("c/newer.dem", "c-dust-A-vs-B-10000"),
        ("c/old.dem", "c-dust-A-vs-B-0001"),
    ]


def test_sides_swap_once_and_null_winner_defaults_to_second_team(tables):
    warm_up = [{"team_clan_name": None, "side": "t"}] + [
        {"team_clan_name": "Z", "side": "ct"}
    ] * 8
    clan_sides_df = aggregate_clan_sides(
        tables.ticks(*warm_up, {"team_clan_name": "B"})
    )
    winners = {1: "t", 2: None, 12: "ct", 13: "ct", 14: "t", 15: None, 28: "ct"}
    rounds_df = tables.rounds(
        *({"round_num": n, "winner": side} for n, side in winners.items())
    )

    def get_winner_teams(**options):
        result_df = with_winner_team(rounds_df, clan_sides_df, **options)
        return "".join(
            team for _, team in values(result_df, "round_num", "winner_team_name")
        )

    assert get_winner_teams() == "BBZBZBB"
    assert get_winner_teams(half_length=15) == "BBZZBBB"


def test_equipment_at_any_freeze_end_is_summed_by_snapshot_round(tables):
    rounds_df = tables.rounds(
        *({"round_num": n, "freeze_end": 100 * n} for n in (1, 2, 3))
    )
    snapshot = {"round_num": 1, "tick": 100, "side": "t", "current_equip_value": 8000}
    ticks_df = tables.ticks(
        *[snapshot] * 4,
        {**snapshot, "tick": 200},
        {**snapshot, "tick": 101},
        {**snapshot, "match_key": "cup/other.dem"},
        {"round_num": 2, "tick": 200, "side": "ct", "current_equip_value": None},
    )
    actual = values(
        with_equipment(rounds_df, ticks_df),
        "round_num",
        "t_equip_value",
        "ct_equip_value",
    )
    assert actual == [(1, 40000, None), (2, None, 0), (3, None, None)]


def test_bomb_site_is_overwritten_with_most_frequent_attacker_place(tables):
    def make_plant_events(tick, side, places):
        event = {"event_name": "bomb_planted", "tick": tick, "user_side": side}
        return [{**event, "user_place": place} for place in places]

    rounds_df = tables.rounds(
        *({"round_num": n, "bomb_plant": n, "bomb_site": "guess"} for n in (1, 2, 3))
    )
    events = [
        *make_plant_events(1, "t", "BA"),
        *make_plant_events(1, "ct", "BB"),
        *make_plant_events(2, "t", [None, None, "A"]),
    ]
    actual = values(
        with_bomb_site(rounds_df, tables.event_log(*events)), "round_num", "bomb_site"
    )
    assert actual == [(1, "A"), (2, None), (3, None)]
    assert (
        values(with_bomb_site(rounds_df, tables.event_log()), "bomb_site") == [None] * 3
    )


def test_entry_kill_is_first_row_by_tick_then_source_order(tables):
    kills_df = tables.kills(
        kill("t1", "ct1", tick=95),
        kill(None, "ct2", tick=90),
        kill("t1", "ct3", tick=90),
        kill("t2", "ct4", tick=5, round_num=None),
    )
    entry_kills_df = entry_kills(kills_df, tables.rounds({"freeze_end": 100}))
    assert values(
        entry_kills_df,
        "round_num",
        "attacker_name",
        "victim_name",
        "ticks_after_freeze",
    ) == [
        (None, "t2", "ct4", None),
        (1, None, "ct2", -10),
    ]


def test_game_state_emits_row_per_tied_kill_and_allows_negative_counts(tables):
    kills_df = tables.kills(
        kill("t1", "ct1", tick=9_000_000),
        kill("t1", "ct1", tick=50),
        kill("t1", "ct2", tick=50),
        kill("t1", None, tick=60),
    )
    states_df = game_state(tables.rounds({"start": 0}), kills_df, team_size=2)
    assert values(states_df, "tick", "kill_seq", "ct_alive", "t_alive") == [
        (0, None, 2, 2),
        (50, 1, 1, 2),
        (50, 2, 0, 2),
        (60, 3, 0, 2),
        (9_000_000, 0, -1, 2),
    ]


def test_shot_joins_same_tick_opponent_damage_once_per_state_row(tables):
    def make_hurt_event(victim, damage, tick=0):
        event = {"event_name": "player_hurt", "attacker_name": "ann", "tick": tick}
        return {**event, "user_name": victim, "dmg_health": damage}

    events_df = tables.event_log(
        {"event_name": "weapon_fire", "user_name": "ann"},
        {"event_name": "weapon_fire", "user_name": "ghost"},
        *(
            make_hurt_event("foe", 30),
            make_hurt_event("foe", 20),
            make_hurt_event("foe", None),
        ),
        *(
            make_hurt_event("mate", 10),
            make_hurt_event("ghost", 5),
            make_hurt_event("foe", 40, tick=1),
        ),
    )
    player_state_df = tables.player_state(
        {"name": "ann", "team_name": "CT", "is_airborne": False},
        {"name": "ann", "team_name": None, "is_airborne": True},
        {"name": "mate", "team_name": "CT"},
        {"name": "foe", "team_name": "TERRORIST"},
    )
    world_state_df = tables.world_state({"total_rounds_played": 0})
    shots_df = shots(
        events_df,
        player_state_df,
        world_state_df,
        opponent_damage(events_df, player_state_df),
    )
    assert values(shots_df, "user_name", "inair", "round_num", "damage_dealt") == [
        ("ann", False, 1, 50),
        ("ann", True, 1, 50),
        ("ghost", None, 1, 0),
    ]


def test_smoke_popped_uses_inclusive_tick_range_and_exclusive_radius(tables):
    cases = [
        ({"tick": 99}, False),
        ({"tick": 100}, True),
        ({"tick": 200}, True),
        ({"tick": 201}, False),
        ({"user_name": "near", "z": 119.0}, True),
        ({"user_name": "edge", "z": 120.0}, False),
        ({"user_name": "twice"}, True),
        ({"user_name": "twice", "z": 5000.0}, True),
        ({"user_name": None}, False),
        ({"user_name": "lost", "z": float("nan")}, False),
        ({"user_name": "in endless smoke", "x": 900.0}, False),
        ({"match_key": "cup/other.dem"}, False),
    ]
    origin = {"x": 0.0, "y": 0.0, "z": 0.0}
    detonation = {
        "event_name": "hegrenade_detonate",
        "user_name": "ann",
        "tick": 150,
        **origin,
    }
    smoke = {"start_tick": 100, "end_tick": 200, **origin}
    events_df = tables.event_log(*({**detonation, **case} for case, _ in cases))
    grenades_df = he_grenades(
        get_detonations(events_df, tables.world_state()),
        opponent_damage(events_df, tables.player_state()),
        tables.smokes(smoke, smoke, {**smoke, "x": 900.0, "end_tick": None}),
    )
    assert values(grenades_df, "seq", "smoke_popped") == list(
        enumerate(popped for _, popped in cases)
    )


def test_drop_columns_keeps_unknown_columns_and_fails_on_missing_ones(tables):
    assert (
        drop_columns(tables.kills().withColumn("new", lit(1)), "kills").columns[-1]
        == "new"
    )
    assert "steamid" in drop_columns(tables.bomb_events(), "bomb_events").columns
    assert (
        "steamid"
        not in drop_columns(tables.bomb_events(), "bomb_events", ["steamid"]).columns
    )
    with pytest.raises(SchemaError, match="wipe"):
        drop_columns(tables.kills().drop("wipe"), "kills")
