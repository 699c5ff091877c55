"""Tests for tactic discovery, using synthetic rounds with known tactics."""

from __future__ import annotations

from fragmill.models.tactics import (
    IMPROVISED,
    MIN_ROUNDS,
    UNKNOWN,
    query_tactic_discovery,
)
from tests.support.rows import values, write_telemetry
from tests.support.sql import run_reference_sql

X_BY_PLACE = {
    "Long": -1000.0,
    "Tunnel": 1000.0,
    "SiteA": -900.0,
    "SiteB": 900.0,
    "Roof": 0.0,
}

# Each play is (lane per attacker, target, detonation time in seconds by grenade type).
RUSH_PLAY = (["Long"] * 3, "SiteA", {"smoke": 3})
SPLIT_PLAY = (["Tunnel", "Tunnel", "Long"], "SiteB", {"flash": 55})
DRY_RUSH_PLAY = (["Long"] * 3, "SiteA", {})
ONE_OFF_PLAY = (["Tunnel"] * 3, "Roof", {})


def build_play_rows(plays) -> dict[str, list[dict]]:
    rows = {"rounds": [], "ticks": [], "smokes": [], "event_log": []}
    for round_num, (lanes, target, grenades) in enumerate(plays, start=1):
        start = round_num * 10_000
        rows["rounds"].append(
            {
                "round_num": round_num,
                "start": start - 500,
                "freeze_end": start,
                "bomb_plant": start + 60 * 64,
                "winner": "t" if target == "SiteA" else "ct",
            }
        )
        attacker = {
            "round_num": round_num,
            "side": "t",
            "team_clan_name": "A",
            "health": 100,
        }
        for player, lane in enumerate(lanes):
            for second, place in ((20, lane), (58, target)):
                position = {
                    "tick": start + second * 64,
                    "place": place,
                    "x": X_BY_PLACE[place],
                }
                rows["ticks"].append(
                    {**attacker, "name": f"t{player}", "y": 0.0, **position}
                )
        smoke = {"round_num": round_num, "thrower_side": "t"}
        flash = {"event_name": "flashbang_detonate"}
        rows["event_log"] += [
            {**flash, "user_name": "defender", "tick": start + 40 * 64}
        ] * 2
        for grenade_type, second in grenades.items():
            tick = start + second * 64
            if grenade_type == "smoke":
                rows["smokes"].append({**smoke, "start_tick": tick})
            else:
                rows["event_log"].append({**flash, "user_name": "t0", "tick": tick})
    return rows


def test_labels_each_round_with_most_specific_recurring_tactic(spark, tmp_path):
    rows = build_play_rows(
        [RUSH_PLAY] * 3 + [SPLIT_PLAY] * 3 + [DRY_RUSH_PLAY, ONE_OFF_PLAY]
    )
    rows["rounds"].append({"round_num": 9})
    tactics_df = query_tactic_discovery(
        spark, write_telemetry(tmp_path, headers=[{"map_name": "dust"}], **rows)
    )
    assert values(
        tactics_df, "round_num", "tactic", "tactic_rounds", "tactic_win_rate"
    ) == [
        *((n, "SiteA via Long, together, early grenades", 3, 1.0) for n in (1, 2, 3)),
        *((n, "SiteB via Tunnel, split, late grenades", 3, 0.0) for n in (4, 5, 6)),
        (7, "SiteA via Long, together", 4, 1.0),
        (8, IMPROVISED, None, None),
        (9, UNKNOWN, None, None),
    ]


def test_every_round_is_labelled_and_target_predicts_bomb_site(spark, damaged_dir):
    rounds = run_reference_sql("bomb_sites", damaged_dir).to_pandas()
    tactics = (
        query_tactic_discovery(spark, damaged_dir)
        .toPandas()
        .merge(rounds, validate="1:1")
    )
    assert len(tactics) == len(rounds) and tactics.tactic.notna().all()

    recurring = tactics[~tactics.tactic.isin([IMPROVISED, UNKNOWN])]
    assert (
        len(recurring) > len(tactics) / 2
        and (recurring.tactic_rounds >= MIN_ROUNDS).all()
    )

    planted = tactics.dropna(subset=["target", "bomb_site"])
    assert (planted.target == planted.bomb_site).mean() > 0.8
