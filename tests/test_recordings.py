"""Tests for decoding and ingesting binary recordings, using synthetic and often malformed files."""

from __future__ import annotations

import json
import struct
import zlib
from collections import defaultdict
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from fragmill.catalog import prepend_cte_dependencies
from fragmill.cli import main
from fragmill.plans.facts import LoadSettings
from fragmill.plans.ingest import ingest_folder, query_ingest_folder
from fragmill.sinks.warehouse import Warehouse
from fragmill.sources import recordings
from fragmill.sources.recordings import decode_files, read_recording_files
from fragmill.sources.schemas import MATCH_TABLES, SCHEMAS
from fragmill.sources.telemetry import read_telemetry
from fragmill.tables.cleaning import DROPPED_COLUMNS
from tests.support.rows import make_arrow_table, values
from tests.support.sql import assert_same_rows, run_sql

END_MARKER = bytes(5)


def frame(table: str, columns: dict | str) -> bytes:
    payload = zlib.compress(
        (columns if isinstance(columns, str) else json.dumps(columns)).encode()
    )
    return struct.pack(">BI", MATCH_TABLES.index(table) + 1, len(payload)) + payload


def make_recording_bytes(
    clans: str = "AB", without: str = "", **extra_kill_columns: list
) -> bytes:
    rows = {
        "headers": [{"map_name": "dust"}],
        "ticks": [{"team_clan_name": clan} for clan in clans],
        "kills": [{"wipe": 1}],
    }
    tables = {
        name: make_arrow_table(name, rows[name]).drop(["match_key"]).to_pydict()
        for name in rows
    }
    tables["kills"].update(extra_kill_columns)
    tables["kills"].pop(without, None)
    return b"MREC" + b"".join(frame(*table) for table in tables.items()) + END_MARKER


def decode_sequentially(folder: str) -> dict[str, dict[str, list[dict]] | None]:
    """Decode each recording without Spark and return its rows by table, or None if malformed."""
    allowed_types = {
        "bigint": {int},
        "double": {int, float},
        "boolean": {bool},
        "string": {str},
    }

    def decode(key: str, content: bytes) -> dict[str, list[dict]]:
        assert content and content[:4] == b"MREC"
        tables, offset = defaultdict(list), 4
        while (header := struct.unpack_from(">BI", content, offset))[0]:
            payload = content[offset + 5 : offset + 5 + header[1]]
            offset = offset + 5 + header[1]
            if header[0] <= len(MATCH_TABLES):
                table, columns = MATCH_TABLES[header[0] - 1], json.loads(
                    zlib.decompress(payload)
                )
                for field in SCHEMAS[table]:
                    value_types = {
                        type(v) for v in columns.get(field.name, []) if v is not None
                    }
                    assert value_types <= allowed_types[field.dataType.simpleString()]
                for row in zip(*columns.values(), strict=True):
                    tables[table].append({"match_key": key, **dict(zip(columns, row))})
        return tables

    decoded = {}
    for file in pq.read_table(f"{folder}/recordings.parquet").to_pylist():
        key = file["path"].removeprefix("/demos/")
        if key.count("/") == 1 and key.endswith(".dem"):
            try:
                decoded[key] = decode(key, file["content"])
            except (AssertionError, ValueError, struct.error, zlib.error):
                decoded[key] = None
    return decoded


def test_decode_files_matches_sequential_decoder(spark, small_dir):
    expected = decode_sequentially(small_dir)
    tables, failures = decode_files(read_recording_files(spark, small_dir), {})
    assert values(failures, "match_key") == sorted(
        k for k, rows in expected.items() if rows is None
    )
    assert dict(tables["kills"].dtypes)["penetrated"] == "bigint"
    for name, actual_df in tables.items():
        rows = [row for match in filter(None, expected.values()) for row in match[name]]
        assert_same_rows(
            actual_df, pa.Table.from_pylist(rows, to_arrow_schema(actual_df.schema))
        )


def test_ingest_report_matches_metrics_from_decoded_rows(spark, small_dir, tmp_path):
    report = query_ingest_folder(spark, small_dir).cache()
    outcomes = dict(values(report, "match_key", "outcome"))
    decoded = decode_sequentially(small_dir)
    assert set(outcomes.values()) == {
        "undecodable",
        "missing_column",
        "rejected",
        "loaded",
    }
    for key, outcome in outcomes.items():
        table_rows = (decoded[key] or {}).items()
        missing = {
            name
            for t, rows in table_rows
            for name in SCHEMAS[t].names
            if name not in rows[-1]
        }
        assert (outcome == "undecodable") == (decoded[key] is None)
        assert (outcome == "missing_column") == bool(missing - {"wipe"})

    files = pq.read_table(
        f"{small_dir}/recordings.parquet", columns=["path", "modification_time"]
    )
    pq.write_table(files, tmp_path / "manifest.parquet")
    complete_matches = [
        decoded[key]
        for key, outcome in outcomes.items()
        if outcome in ("rejected", "loaded")
    ]
    for name in MATCH_TABLES:
        rows = [row for match in complete_matches for row in match[name]]
        table = pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[name]))
        pq.write_table(table, tmp_path / f"{name}.parquet")
    metrics_sql = prepend_cte_dependencies("""-- uses: matches, shots, he_grenades
        SELECT match_key, 'loaded' AS outcome, tournament_id, date, team1, team2, map_name,
            (SELECT count(*) FROM rounds WHERE match_key = m.match_key) AS n_rounds,
            (SELECT count(*) FROM kills WHERE match_key = m.match_key) AS n_kills,
            (SELECT count(*) FROM shots WHERE match_key = m.match_key) AS n_shots,
            (SELECT coalesce(sum(damage_dealt), 0)::BIGINT FROM shots WHERE match_key = m.match_key)
                AS shot_damage,
            (SELECT count(*) FROM he_grenades WHERE match_key = m.match_key AND smoke_popped)
                AS n_smoke_pops
        FROM matches m""")
    assert_same_rows(
        report.where("outcome = 'loaded'"), run_sql(metrics_sql, str(tmp_path))
    )


def make_recordings_df(spark, contents: list[bytes]):
    return spark.createDataFrame(
        [
            (f"/demos/cup/{n:02}.dem", datetime(2025, 1, 1), c)
            for n, c in enumerate(contents)
        ],
        "path string, modification_time timestamp_ntz, content binary",
    )


def test_frame_exceeding_spark_parse_limit_decodes_all_rows(spark):
    n_rows = 140_000
    columns = {
        "tick": list(range(n_rows)),
        "name": [f"{n:01000}" for n in range(n_rows)],
    }
    content = b"MREC" + frame("player_state", columns) + END_MARKER
    tables, failures = decode_files(make_recordings_df(spark, [content]), {})
    assert failures.collect() == []
    count_exprs = (
        "count(*)",
        "count(DISTINCT tick)",
        "count_if(name = lpad(tick, 1000, '0'))",
    )
    assert (
        tuple(tables["player_state"].selectExpr(*count_exprs).first()) == (n_rows,) * 3
    )


def test_frame_chunking_preserves_values_and_errors(spark, monkeypatch):
    monkeypatch.setattr(recordings, "PIECE_BYTES", 1)
    monkeypatch.setattr(recordings, "MAX_VARIANT_BYTES", 200)
    valid = {
        "tick": [1, 2, 3],
        "name": ['a",]\\', "é[{", None],
        "n[": [[1, 2], {"k": []}, "x"],
    }
    malformed = [
        '{"tick": [1,]}',
        '{"tick": [,1]}',
        '{"tick": [1, ,2]}',
        '{"tick": [1,2}}',
    ]
    malformed += [
        '{"tick": [1,2',
        '{"tick": [1,2]} x',
        {"tick": [1, "2"]},
        {"tick": [1], "name": []},
    ]
    payloads = [
        *malformed,
        {"name": ["x" * 200]},
        json.dumps(valid, indent=1),
        {"tick": []},
        {},
    ]
    files = make_recordings_df(
        spark,
        [b"MREC" + frame("player_state", payload) + END_MARKER for payload in payloads],
    )
    tables, failures = decode_files(files, {})
    faults = [fault for _, fault in values(failures, "match_key", "fault")]
    assert faults == ["undecodable"] * len(malformed) + ["oversized_row"]
    expected = zip(valid["tick"], valid["name"], ["[1,2]", '{"k":[]}', "x"])
    assert values(tables["player_state"], "tick", "name", "n[") == list(expected)


def test_format_errors_fail_only_the_affected_file(spark):
    valid_prefix = b"MREC" + frame(
        "world_state", {"tick": [-(2**63), None], "Note": ["x", 7]}
    )

    def with_last_frame(columns: dict | str, table: str = "world_state") -> bytes:
        return valid_prefix + frame(table, columns) + END_MARKER

    invalid_bigint_columns = (1, None, [1.0], ["1"], [2**63])
    expected_errors = {
        None: "could not be read",
        b"": "not a recording",
        valid_prefix: "no end frame",
        valid_prefix[:-1]: "breaks off",
        valid_prefix[:-1]
        + bytes([valid_prefix[-1] ^ 1])
        + END_MARKER: "incorrect data check",
        with_last_frame('{"tick": [1'): "not one JSON object",
        with_last_frame('{"tick": [1]} x'): "not one JSON object",
        with_last_frame("[1]"): "not one JSON object",
        with_last_frame({"tick": [1], "further": []}): "differ in length",
        with_last_frame({"tick": [1], "TICK": [1]}): "names clash",
        with_last_frame({"match_id": ["x"]}): "names clash",
        with_last_frame({"server_name": [1]}, "headers"): "headers.server_name",
        with_last_frame({"x": [1.5, "2"]}, "ticks"): "ticks.x",
        **{
            with_last_frame({"tick": column}): "world_state.tick"
            for column in invalid_bigint_columns
        },
    }
    contents = [
        *expected_errors,
        valid_prefix + b"\x63\x00\x00\x00\x02hi" + END_MARKER + b"junk",
    ]
    files = spark.createDataFrame(
        [
            (f"/demos/cup/{n:02}.dem", datetime(2025, 1, 1), c)
            for n, c in enumerate(contents)
        ],
        "path string, modification_time timestamp_ntz, content binary",
    )
    tables, failures = decode_files(files, {})
    actual = values(failures, "match_key", "fault", "detail")
    for (_, fault, detail), expected in zip(
        actual, expected_errors.values(), strict=True
    ):
        assert fault == "undecodable" and expected in detail
    rows = values(tables["world_state"], "tick", "total_rounds_played", "note")
    assert rows == [(None, None, "7"), (-(2**63), None, "x")]


@pytest.fixture
def tournament(tmp_path) -> str:
    files = {
        "_old 100%.dem": make_recording_bytes(),
        "new.dem": make_recording_bytes(without="wipe", penetrated=[2]),
        "sideless.dem": make_recording_bytes(without="victim_side"),
        "lonely.dem": make_recording_bytes(clans="A"),
        "empty.dem": b"",
        "notes.txt": b"",
        "deeper/other.dem": make_recording_bytes(),
    }
    (tmp_path / "7902/deeper").mkdir(parents=True)
    for name, content in files.items():
        (tmp_path / "7902" / name).write_bytes(content)
    return str(tmp_path / "7902")


def test_ingest_folder_uses_configured_drop_list(spark, tournament, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    settings_with_wipe = LoadSettings(
        dropped_columns={"kills": DROPPED_COLUMNS["kills"][:-1]}
    )
    assert ingest_folder(spark, tournament, warehouse.root, settings_with_wipe) == (
        2,
        3,
    )
    assert ingest_folder(
        spark, f"{tournament}/deeper", warehouse.root, settings_with_wipe
    ) == (1, 0)
    assert values(warehouse.read("kills"), "match_key", "wipe", "penetrated") == [
        ("7902/_old 100%.dem", 1, None),
        ("7902/new.dem", None, 2),
        ("deeper/other.dem", 1, None),
    ]
    assert values(warehouse.read("rejects"), "match_key", "reason") == [
        ("7902/empty.dem", "undecodable: the file is not a recording"),
        ("7902/lonely.dem", "fewer_than_two_teams"),
        ("7902/sideless.dem", "missing_column: kills.victim_side"),
    ]


def test_columns_in_default_drop_list_are_required(spark, tournament, tmp_path, capsys):
    main(["ingest", "--recordings", tournament, "--warehouse", f"{tmp_path}/warehouse"])
    assert capsys.readouterr().out == "Loaded 1 recordings and rejected 4.\n"
    rejects = Warehouse(spark, f"{tmp_path}/warehouse").read("rejects")
    assert ("7902/new.dem", "missing_column: kills.wipe") in values(
        rejects, "match_key", "reason"
    )


def test_decode_command_writes_telemetry_and_counts_failures(
    spark, tournament, tmp_path, capsys
):
    main(["decode", "--recordings", tournament, "--output", f"{tmp_path}/telemetry"])
    assert capsys.readouterr().out.startswith("2 of 6 recordings failed; ")
    telemetry = read_telemetry(spark, f"{tmp_path}/telemetry")
    assert (telemetry["manifest"].count(), telemetry["kills"].count()) == (7, 4)
