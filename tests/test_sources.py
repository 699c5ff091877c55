"""Tests for listing and decoding recordings and for reading telemetry."""

from __future__ import annotations

import json
import os
import re
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id, timestamp_seconds

from fragmill.runtime import shipped
from fragmill.sources import footers
from fragmill.sources.decoding import decode_recordings
from fragmill.sources.events import select_events, with_clock_round
from fragmill.sources.manifest import (
    find_recordings,
    list_files,
    repartition_by_size,
    with_folder_recording_count,
)
from fragmill.sources.schemas import SCHEMAS, SchemaError, conform_schema
from fragmill.sources.telemetry import read_table, read_telemetry, select_snapshots
from tests.support.rows import make_arrow_table, values


def make_files(root: Path, contents: dict[str, str]) -> str:
    for name, content in contents.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_text(content)
    return str(root)


def test_listing_handles_empty_files_and_special_characters(spark, tmp_path):
    recordings = ["a/100% día 2.dem", "a/_hidden.dem", "a/plain.dem", "b c/only.dem"]
    ignored = [
        "a/upper.DEM",
        "a/partial.dem.tmp",
        "a/old/deep.dem",
        "loose.txt",
        "a/line.dem\n",
    ]
    root = make_files(tmp_path / "my demos", dict.fromkeys(recordings + ignored, ""))
    os.utime(f"{root}/b c/only.dem", (0, 86_400))

    rows = sorted(
        with_folder_recording_count(find_recordings(list_files(spark, root))).collect()
    )

    assert [row.match_key for row in rows] == recordings
    assert [row.folder_recordings for row in rows] == [3, 3, 3, 1]
    assert (rows[-1].tournament_id, rows[-1].date) == ("b c", datetime(1970, 1, 2))


def test_partition_size_exceeds_target_by_at_most_one_file(spark):
    sizes = [100 << 20] * 200 + [0] * 50 + [None]
    rows = [(f"{n}.dem", size) for n, size in enumerate(sizes)]
    files_df = spark.createDataFrame(rows, "location string, size_bytes long")
    repartitioned_df = repartition_by_size(files_df)
    assert values(repartitioned_df, *repartitioned_df.columns) == sorted(rows)
    by_task = repartitioned_df.withColumn("task", spark_partition_id()).groupBy("task")
    task_bytes = values(
        by_task.agg(F.sum("size_bytes").alias("load")).fillna(0), "load"
    )
    assert max(task_bytes) == 300 << 20
    assert repartition_by_size(files_df.limit(0)).collect() == []


def test_lists_single_tournament_folder(spark, tmp_path):
    root = make_files(
        tmp_path / "7902", {"one.dem": "", "two.dem": "", "notes.txt": ""}
    )
    for folder in (root, f"file://{root}/"):
        recordings_df = find_recordings(list_files(spark, folder))
        assert values(recordings_df, "match_key") == ["7902/one.dem", "7902/two.dem"]


def decode_json_lines(location: str):
    """Decode a test-only recording format with one `[table, rows]` JSON array per line."""
    with open(location) as lines:
        for line in lines:
            table, rows = json.loads(line)
            yield table, pa.Table.from_pylist(rows)


def test_decoding_assigns_seq_and_reports_failed_files(spark, tmp_path):
    def make_drop_events(*ticks):
        event = {"round_num": 1, "event_name": "drop", "name": None, "steamid": 7}
        rows = [{**event, "tick": tick, "X": 1, "Y": 2.5, "Z": 3} for tick in ticks]
        return json.dumps(["bomb_events", rows]) + "\n"

    header_row = {"map_name": "de_test", "server_name": "s", "Rate": 64}
    header = json.dumps(["headers", [header_row]]) + "\n"
    root = make_files(
        tmp_path / "recordings",
        {
            "cup/good.dem": header + make_drop_events(30, 10) + make_drop_events(20),
            "cup/cut_off.dem": header
            + make_drop_events(40)
            + make_drop_events(50)[:20],
            "cup/no_map.dem": json.dumps(["headers", [{"server_name": "x"}]]),
            "cup/surprise.dem": json.dumps(
                ["headers", [{"map_name": "x", "weather": "x"}]]
            ),
            "cup/notes.txt": "not a recording",
        },
    )
    output = str(tmp_path / "telemetry")

    extra_columns = {"headers": "rate bigint", "bomb_events": "fuse double"}
    report = decode_recordings(
        list_files(spark, root), shipped(decode_json_lines), output, extra_columns
    )

    errors = dict(values(report, "match_key", "error"))
    assert errors.pop("cup/good.dem") is None
    assert "JSONDecodeError" in errors.pop("cup/cut_off.dem")
    assert "map_name" in errors.pop("cup/no_map.dem")
    assert "weather" in errors.pop("cup/surprise.dem")
    assert not errors
    telemetry = read_telemetry(spark, output)
    assert telemetry["headers"].collect() == [("cup/good.dem", "de_test", "s", 64)]
    events = values(telemetry["bomb_events"], "seq", "tick", "x")
    assert events == [(0, 30, 1), (1, 10, 1), (2, 20, 1)]
    assert (telemetry["manifest"].count(), telemetry["kills"].count()) == (5, 0)


def test_schema_error_names_missing_and_mistyped_columns(tables):
    with pytest.raises(SchemaError, match="kills lacks the columns: tick, wipe"):
        conform_schema(tables.kills().drop("wipe", "tick"), "kills")
    with pytest.raises(SchemaError, match="kills.tick is double, expected bigint"):
        conform_schema(tables.kills().withColumn("tick", lit(1.5)), "kills")


def write_table_files(folder: Path, table: str, files: dict[str, pa.Table]) -> str:
    (folder / f"{table}.parquet").mkdir(parents=True)
    for name, rows in files.items():
        pq.write_table(rows, folder / f"{table}.parquet" / f"{name}.parquet")
    return str(folder)


@pytest.mark.parametrize("faulty", ["a 100%", "z[1]"])
def test_schema_error_names_missing_column_and_its_file(spark, tmp_path, faulty):
    kills = make_arrow_table("kills", [{}])
    files = {"m": kills, "n": kills, faulty: kills.drop(["victim_side"])}
    with pytest.raises(SchemaError, match=f"victim_side.*{re.escape(faulty)}"):
        read_table(spark, write_table_files(tmp_path, "kills", files), "kills")


def test_schema_cache_validates_new_files_incrementally(spark, tmp_path, monkeypatch):
    folder = tmp_path / "kills.parquet"
    kills = make_arrow_table("kills", [{}])
    folder.mkdir()
    opened = []
    original_sample = footers.one_file_of_each_schema
    cache = footers.SchemaSampleCache()

    def spy_sample(session, files):
        opened.append("".join(Path(file).stem for file in files))
        return original_sample(session, files)

    monkeypatch.setattr(footers, "one_file_of_each_schema", spy_sample)
    for new_files in ("abc", "", "d"):
        for name in new_files:
            pq.write_table(kills, folder / f"{name}.parquet")
        df = read_table(spark, str(tmp_path), "kills", samples=cache)
    assert (opened, df.count()) == (["abc", "ad"], 4)

    pq.write_table(kills.drop(["victim_side"]), folder / "e.parquet")
    for _ in range(2):
        with pytest.raises(SchemaError, match="victim_side.*e.parquet"):
            read_table(spark, str(tmp_path), "kills", samples=cache)
    (folder / "e.parquet").unlink()
    assert read_table(spark, str(tmp_path), "kills", samples=cache).count() == 4


def test_merges_schemas_with_different_integer_widths_and_undeclared_columns(
    spark, tmp_path
):
    wide = make_arrow_table("world_state", [{"tick": 2**40}]).append_column(
        "phase", [["live"]]
    )
    narrow = make_arrow_table("world_state", [{}]).set_column(
        1, "tick", pa.array([7], pa.int32())
    )
    folder = write_table_files(tmp_path, "world_state", {"a": narrow, "b": wide})
    df = read_table(spark, folder, "world_state")
    assert values(df, "tick", "phase") == [(7, None), (2**40, "live")]


def test_conform_schema_renames_and_upcasts_only_declared_columns(tables):
    decoded_df = tables.smokes({}).withColumns(
        {"X": lit(1.5).cast("float"), "start_tick": lit(3), "Colour": lit("grey")}
    )
    conformed_df = conform_schema(decoded_df, "smokes")
    assert conformed_df.dtypes == [*tables.smokes().dtypes, ("Colour", "string")]
    assert values(conformed_df, "x", "start_tick", "Colour") == [(1.5, 3, "grey")]


def test_timezone_aware_modification_time_is_read_as_utc(tables, configure):
    configure({"spark.sql.session.timeZone": "Asia/Tokyo"})
    tz_aware_df = tables.manifest({}).withColumn(
        "modification_time", timestamp_seconds(lit(0))
    )
    assert values(conform_schema(tz_aware_df, "manifest"), "modification_time") == [
        datetime(1970, 1, 1)
    ]


def test_equipment_int16_overflow_is_nulled_and_flagged(tables):
    equip_values = [32767, 32768, -32768, -32769, None]
    snapshots_df = select_snapshots(
        tables.ticks(*({"current_equip_value": value} for value in equip_values))
    )
    assert values(snapshots_df, "seq", "current_equip_value", "equip_overflow") == [
        (0, 32767, False),
        (1, None, True),
        (2, -32768, False),
        (3, None, True),
        (4, None, False),
    ]


def test_selects_requested_player_properties_and_rejects_unknown_ones(tables):
    assert select_snapshots(tables.ticks(), ["X", "health", "side"]).columns[4:] == [
        "side",
        "x",
        "health",
    ]
    with pytest.raises(SchemaError, match="velocity"):
        select_snapshots(tables.ticks(), ["velocity"])


def test_conflicting_state_rows_do_not_duplicate_or_drop_events(tables):
    events_df = select_events(
        tables.event_log(
            {"event_name": "player_hurt", "user_name": "ann", "attacker_name": None},
            {"event_name": "flashbang_detonate", "user_name": "ann"},
            {"event_name": "weapon_fire", "user_name": "ann", "tick": 1},
            {"event_name": "weapon_fire_on_empty", "user_name": "ann"},
        ),
        tables.player_state(
            {"name": "ann", "team_name": "TERRORIST", "last_place_name": "Attic"},
            {"name": "ann", "team_name": "CT", "last_place_name": None},
            {"name": None, "team_name": "CT"},
        ),
        tables.world_state({"total_rounds_played": 4}, {"total_rounds_played": 4}),
    )
    assert values(events_df, "seq", *events_df.columns[-4:]) == [
        (0, None, "CT", None, None),
        (1, 4, None, None, "Attic"),
        (2, None, None, None, None),
    ]


def test_clock_round_is_latest_started_round_with_unbounded_lookback(tables):
    rounds_df = tables.rounds(
        {"round_num": 1, "start": 10},
        {"round_num": 2, "start": 50},
        {"round_num": 3, "start": 50},
        {"round_num": 4, "start": None},
    )
    events_df = tables.event_log(
        *({"tick": tick} for tick in (9, 10, 49, 50, 9_000_000))
    )
    actual = values(with_clock_round(events_df, rounds_df), "tick", "clock_round")
    assert actual == [(9, None), (10, 1), (49, 1), (50, 3), (9_000_000, 3)]


def test_sample_telemetry_matches_declared_schemas(spark, tiny_dir):
    for name, df in read_telemetry(spark, tiny_dir).items():
        assert df.select(*SCHEMAS[name].names).schema == SCHEMAS[name]
