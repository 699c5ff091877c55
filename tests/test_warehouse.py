"""End-to-end tests for the warehouse jobs."""

from __future__ import annotations

from contextlib import contextmanager

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, right

from fragmill.catalog import prepend_cte_dependencies
from fragmill.plans import jobs
from fragmill.plans.facts import LoadSettings, filter_accepted_inputs
from fragmill.plans.load import validate_batch
from fragmill.plans.upkeep import (
    compact_warehouse,
    retract_matches,
    build_storage_report,
)
from fragmill.sinks.table import StoredTable
from fragmill.sinks.warehouse import WAREHOUSE_TABLES, Warehouse
from fragmill.sources.manifest import find_recordings
from fragmill.sources.schemas import SchemaError
from fragmill.sources.telemetry import read_telemetry
from fragmill.tables.matches import matches
from tests.support.rows import (
    DEFAULT_MATCH_KEY,
    make_arrow_table,
    kill,
    values,
    write_matches,
    write_telemetry,
)
from tests.support.sql import assert_same_rows, run_reference_sql, run_sql

STATEMENT_BY_TABLE = {
    "rounds": "enriched_rounds",
    **{name: f"clean_{name}" for name in ("damages", "kills", "infernos", "smokes")},
}


@contextmanager
def failing_at(method_name: str, *table_names: str):
    """Make a `StoredTable` method fail for the given tables and expect the job to raise."""
    original_method = getattr(StoredTable, method_name)

    def failing_method(table, *args, **kwargs):
        if table.path.rpartition("/")[2] in table_names:
            raise OSError("made-up failure")
        original_method(table, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError, match="made-up"):
        patch.setattr(StoredTable, method_name, failing_method)
        yield


@pytest.fixture(scope="module")
def resumed(spark, damaged_dir, tmp_path_factory):
    """Return a warehouse whose first load failed on two tables and was then resumed."""
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("warehouse")))
    with failing_at("append", "shots", "smokes"):
        jobs.build_warehouse(spark, damaged_dir, warehouse.root)
    assert warehouse.table("kills").exists() and not warehouse.table("matches").exists()

    jobs.build_warehouse(spark, damaged_dir, warehouse.root)
    return warehouse


@pytest.mark.parametrize("table", WAREHOUSE_TABLES[1:])
def test_resumed_load_writes_rows_exactly_once_with_match_id(
    resumed, damaged_dir, table
):
    name = STATEMENT_BY_TABLE.get(table, table)
    reference_sql = prepend_cte_dependencies(
        f"-- uses: matches, {name}\n"
        f"SELECT t.*, match_id FROM {name} t JOIN matches USING (match_key)"
    )
    assert_same_rows(resumed.read(table), run_sql(reference_sql, damaged_dir))


def test_resumed_load_writes_matches_and_rejects_exactly_once(resumed, damaged_dir):
    assert_same_rows(resumed.read("matches"), run_reference_sql("matches", damaged_dir))
    assert_same_rows(
        resumed.read("match_ids"), run_reference_sql("match_id", damaged_dir)
    )
    assert_same_rows(
        resumed.read("rejects"), run_reference_sql("rejected_matches", damaged_dir)
    )


def test_output_files_are_sorted_by_match_key(resumed):
    for file in (
        file for table in WAREHOUSE_TABLES for file in resumed.read(table).inputFiles()
    ):
        keys = pq.read_table(file, columns=["match_key"])["match_key"].to_pylist()
        assert keys == sorted(keys)


def test_tournament_load_adds_only_new_or_fixed_recordings(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    initial_dir = write_matches(
        tmp_path / "first", ["a/2.dem", "ab/1.dem"], broken=["a/1.dem"]
    )
    assert jobs.load_tournament(spark, initial_dir, "a", warehouse.root) == (1, 1)
    files = warehouse.read("rounds").inputFiles()

    assert jobs.load_tournament(spark, initial_dir, "a", warehouse.root) == (0, 1)
    assert warehouse.read("rounds").inputFiles() == files
    assert values(warehouse.read("rejects"), "match_key") == ["a/1.dem"]

    fixed_dir = write_matches(tmp_path / "mended", ["a/1.dem", "a/2.dem", "ab/1.dem"])
    assert jobs.load_tournament(spark, fixed_dir, "a", warehouse.root) == (1, 0)
    assert values(warehouse.read("rounds"), "match_key", "match_id") == [
        ("a/1.dem", "a-dust-A-vs-B-0002"),
        ("a/2.dem", "a-dust-A-vs-B-0001"),
    ]
    assert warehouse.read("rejects").isEmpty()


def test_retried_reload_replaces_matches_in_all_tables_and_preserves_ids(
    spark, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    old_kills = [kill("t1", "ct1", match_key=key) for key in ("a/1.dem", "a/2.dem")]
    old_dir = write_matches(tmp_path / "old", ["a/1.dem", "a/2.dem"], kills=old_kills)
    new_kills = [kill("t2", "ct2", match_key="a/0.dem")]
    new_dir = write_matches(tmp_path / "new", ["a/0.dem", "a/2.dem"], kills=new_kills)

    jobs.build_warehouse(spark, old_dir, warehouse.root)
    with failing_at("upsert", "kills"):
        jobs.reload_matches(spark, new_dir, warehouse.root)
    assert jobs.build_warehouse(spark, new_dir, warehouse.root) == (0, 0)
    assert values(warehouse.read("matches"), "match_key") == ["a/1.dem"]

    jobs.reload_matches(spark, new_dir, warehouse.root)
    assert warehouse.read("open_reloads").isEmpty()

    serials_df = warehouse.read("matches").withColumn(
        "serial", right("match_id", lit(1))
    )
    assert values(serials_df, "serial", "match_key") == [
        ("1", "a/1.dem"),
        ("2", "a/2.dem"),
        ("3", "a/0.dem"),
    ]
    assert values(warehouse.read("rounds"), "match_key") == [
        "a/0.dem",
        "a/1.dem",
        "a/2.dem",
    ]
    for table in ("kills", "entry_kills"):
        assert values(warehouse.read(table), "match_key") == ["a/0.dem", "a/1.dem"]


def test_trial_load_overwrites_previous_trial_and_accepts_empty_input(
    spark, tmp_path, empty_dir
):
    trial = Warehouse(spark, str(tmp_path / "trial"))
    input_dir = write_matches(
        tmp_path / "delivery", ["a/2.dem", "a/3.dem"], broken=["a/1.dem"]
    )
    settings = LoadSettings(team_size=2, dropped_columns={"bomb_events": ["steamid"]})

    assert jobs.trial_load(spark, input_dir, trial.root, n=2, settings=settings) == (
        1,
        1,
    )
    assert values(trial.read("game_state"), "match_key", "t_alive") == [("a/2.dem", 2)]
    assert "steamid" not in trial.read("bomb_events").columns

    assert jobs.trial_load(spark, empty_dir, trial.root) == (0, 0)
    assert all(trial.read(table).isEmpty() for table in (*WAREHOUSE_TABLES, "rejects"))
    assert "steamid" in trial.read("bomb_events").columns


def test_trial_load_refuses_to_overwrite_non_trial_warehouse(spark, resumed, empty_dir):
    with pytest.raises(FileExistsError):
        jobs.trial_load(spark, empty_dir, resumed.root)


def test_inputs_are_filtered_to_non_contiguous_match_keys(spark, tmp_path):
    keys = [f"a/{n}.dem" for n in range(9)]
    telemetry = read_telemetry(spark, write_matches(tmp_path, keys))
    selected_df = find_recordings(telemetry["manifest"]).where(
        col("match_key").isin(keys[0], keys[-1])
    )
    batch = validate_batch(telemetry, selected_df)
    inputs = filter_accepted_inputs(batch.raw, matches(batch.checked))
    assert values(inputs["rounds"], "match_key") == [keys[0], keys[-1]]


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize(
    ("state", "n_other_headers"),
    [("unlisted", 0), ("unlisted", 5), ("rejected", 0), ("sound", 0)],
)
def test_extreme_values_in_one_match_do_not_fail_load(
    spark, tmp_path, state, n_other_headers
):
    keys = ["a/1.dem", "a/5.dem", "a/9.dem"]
    outlier = {"match_key": "a/5.dem"}
    max_long = 2**63 - 1
    other_keys = [f"a/4-{n}.dem" for n in range(n_other_headers)]
    hurt_event = {
        "event_name": "player_hurt",
        "attacker_name": "A",
        "user_name": "B",
        "dmg_health": max_long,
    }
    overflow_ticks = (
        [{**outlier, "side": "t", "current_equip_value": max_long}]
        * 2
        * (state != "sound")
    )
    input_dir = write_telemetry(
        tmp_path / "delivery",
        manifest=[
            {"path": f"/demos/{k}"}
            for k in (keys[::2] if state == "unlisted" else keys)
        ],
        headers=[{"match_key": key, "map_name": "dust"} for key in keys + other_keys],
        ticks=[{"match_key": k, "team_clan_name": c} for k in keys for c in "AB"]
        + overflow_ticks,
        rounds=[{"match_key": key, "freeze_end": -max_long} for key in keys],
        kills=[{**outlier, "tick": max_long}],
        event_log=[
            outlier | event
            for event in (hurt_event, hurt_event, {"event_name": "flashbang_detonate"})
        ],
        player_state=[{**outlier, "name": name, "team_name": name} for name in "AB"],
        world_state=[{**outlier, "total_rounds_played": max_long}],
    )
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    jobs.build_warehouse(spark, input_dir, warehouse.root)
    expected_keys = keys if state == "sound" else keys[::2]
    assert values(warehouse.read("rounds"), "match_key") == expected_keys


def test_unused_column_is_required_only_when_in_active_drop_list(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    input_dir = write_matches(tmp_path / "delivery", [DEFAULT_MATCH_KEY])
    pq.write_table(
        make_arrow_table("kills", [{}]).drop(["wipe"]), f"{input_dir}/kills.parquet"
    )
    with pytest.raises(SchemaError, match="wipe"):
        jobs.build_warehouse(spark, input_dir, warehouse.root)
    no_drop_settings = LoadSettings(dropped_columns={"kills": []})
    assert "victim_side" in no_drop_settings.required_columns("kills")
    jobs.build_warehouse(spark, input_dir, warehouse.root, no_drop_settings)
    assert values(warehouse.read("kills"), "match_key", "wipe") == [
        (DEFAULT_MATCH_KEY, None)
    ]


def test_retraction_persists_across_failures_later_loads_and_compaction(
    spark, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    keys = ["a/1.dem", "a/2.dem", "b/1.dem"]
    input_dir = write_matches(
        tmp_path / "in", keys, kills=[{"match_key": key} for key in keys * 2]
    )
    jobs.load_tournament(spark, input_dir, "a", warehouse.root)
    retract_df = spark.createDataFrame(
        [("a/1.dem",), ("b/1.dem",), ("A/2.dem",)], "match_key string"
    )

    with failing_at("upsert", "kills"):
        retract_matches(spark, warehouse.root, retract_df)
    assert values(warehouse.read("matches"), "match_key") == ["a/2.dem"]
    retract_matches(spark, warehouse.root, retract_df)
    files = sorted(tmp_path.rglob("*"))
    for noop_df in (retract_df, retract_df.limit(0)):
        retract_matches(spark, warehouse.root, noop_df)
    assert sorted(tmp_path.rglob("*")) == files

    with failing_at("replace", "kills"):
        compact_warehouse(spark, warehouse.root)
    assert compact_warehouse(spark, warehouse.root)
    assert set(values(build_storage_report(warehouse), "n_files")) == {1}

    assert jobs.build_warehouse(spark, input_dir, warehouse.root) == (1, 0)
    expected_ids = ["a-dust-A-vs-B-0002", "b-dust-A-vs-B-0001"]
    assert values(warehouse.read("kills"), "match_id") == sorted(expected_ids * 2)


def test_load_preserves_undeclared_columns_with_dotted_names(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    input_dir = write_matches(tmp_path / "delivery", [DEFAULT_MATCH_KEY])
    for table in ("rounds", "kills"):
        extended = make_arrow_table(table, [{}]).append_column("Pawn.speed", [[250]])
        pq.write_table(extended, f"{input_dir}/{table}.parquet")
    jobs.build_warehouse(spark, input_dir, warehouse.root)
    assert all(
        warehouse.read(table).first()["Pawn.speed"] == 250
        for table in ("rounds", "kills")
    )


def test_missing_column_fails_load_before_any_write(spark, tmp_path):
    input_dir = write_matches(tmp_path / "delivery", ["a/1.dem"])
    pq.write_table(
        make_arrow_table("smokes", []).drop(["end_tick"]), f"{input_dir}/smokes.parquet"
    )
    with pytest.raises(SchemaError, match="end_tick"):
        jobs.build_warehouse(spark, input_dir, str(tmp_path / "warehouse"))
    assert not (tmp_path / "warehouse").exists()


def test_load_settings_rejects_drop_list_for_unknown_table():
    with pytest.raises(ValueError, match="kils"):
        LoadSettings(dropped_columns={"kils": []})
