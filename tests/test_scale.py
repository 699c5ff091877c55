"""Tests for physical plans at cluster scale, and for skew when one match has half of all rows."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.functions import col, spark_partition_id

from fragmill.analytics.duels import find_trade_kills
from fragmill.analytics.heatmaps import position_heatmap
from fragmill.analytics.movement import compute_teammate_distance_at_death
from fragmill.analytics.utility import (
    compute_flash_followup_kills,
    attribute_inferno_damage,
    find_kills_through_smoke,
)
from fragmill.analytics.weapons import compute_time_to_kill
from fragmill.catalog import named_queries
from fragmill.operators.joins import interval_join, lookup
from fragmill.plans import jobs
from fragmill.plans.facts import build_fact_tables
from fragmill.plans.load import validate_batch
from fragmill.ratings.duel_rank import duel_rank
from fragmill.sinks.table import StoredTable
from fragmill.sources.events import with_round_number
from fragmill.sources.manifest import find_recordings
from fragmill.sources.telemetry import read_telemetry
from fragmill.tables.grenades import smoke_pops
from fragmill.tables.kills import with_players_alive
from fragmill.tables.matches import matches
from fragmill.tables.rounds import query_round_equipment
from fragmill.tables.shots import opponent_damage, shots
from tests.support.rows import make_position, kill, values, write_matches

BATCH_QUERIES = [name for name in named_queries() if not name.startswith("stream_")]

# These queries compare tick snapshots with a result that itself needs a full scan of ticks.
QUERIES_SCANNING_TICKS_TWICE = {
    "build_warehouse",
    "enriched_rounds",
    "place_model",
    "round_winner_audit",
    "telemetry_audit",
    "trial_load",
}

# These queries end with a single-partition step over a small input: one row per month and
# one partial sum per task, respectively.
QUERIES_WITH_GLOBAL_STEP = {"approx_active_players", "duel_rank"}


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def find_table_scans(table: str, plans: str) -> list[str]:
    return re.findall(rf"FileScan .*/{table}\.parquet.*", plans)


@pytest.fixture
def written_plans(monkeypatch, configure) -> list[str]:
    """Capture the physical plan of every Parquet write, so that eager steps are checked too."""
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return plans


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_plan_avoids_unscalable_operations(spark, empty_dir, written_plans, name):
    result = named_queries()[name](spark, empty_dir)
    plans = "".join([*written_plans, get_physical_plan(result)])
    assert not re.search("CartesianProduct|Broadcast|BatchEvalPython", plans)
    assert len(find_table_scans("ticks", plans)) <= (
        2 if name in QUERIES_SCANNING_TICKS_TWICE else 1
    )
    assert ("SinglePartition, ENSURE_REQUIREMENTS" in plans) == (
        name in QUERIES_WITH_GLOBAL_STEP
    )


def test_tournament_load_pushes_down_key_filter_to_every_scan(
    spark, small_dir, tmp_path, written_plans
):
    jobs.load_tournament(spark, small_dir, "5000", str(tmp_path))
    for table in (
        "ticks",
        "kills",
        "damages",
        "event_log",
        "player_state",
        "world_state",
    ):
        scans = find_table_scans(table, "".join(written_plans))
        assert scans and all(
            "GreaterThanOrEqual(match_key,5000/" in scan for scan in scans
        )


def test_incremental_load_scans_only_pending_key_ranges(spark, tmp_path, written_plans):
    old_keys = ["c/1.dem", "m/1.dem", "x/1.dem"]
    warehouse = str(tmp_path / "warehouse")
    jobs.build_warehouse(
        spark, write_matches(tmp_path / "old", old_keys, ["m/bad.dem"]), warehouse
    )
    written_plans.clear()
    updated_dir = write_matches(
        tmp_path / "grown", ["a/1.dem", *old_keys, "z/1.dem"], ["m/bad.dem"]
    )
    assert jobs.build_warehouse(spark, updated_dir, warehouse) == (2, 1)

    def get_pushed_ranges(table: str) -> set[tuple[str, str]]:
        scans = find_table_scans(table, "".join(written_plans))
        pattern = (
            r"GreaterThanOrEqual\(match_key,(.*?)\),LessThanOrEqual\(match_key,(.*?)\)"
        )
        assert scans and all(re.search(pattern, scan) for scan in scans)
        return set(re.findall(pattern, "".join(scans)))

    new_ranges = {("a/1.dem", "a/1.dem"), ("z/1.dem", "z/1.dem")}
    assert get_pushed_ranges("ticks") == {*new_ranges, ("m/bad.dem", "m/bad.dem")}
    for table in (
        "rounds",
        "kills",
        "damages",
        "event_log",
        "player_state",
        "world_state",
    ):
        assert get_pushed_ranges(table) == new_ranges


def test_kills_micro_batch_pushes_down_key_filter_to_rounds_scan(
    spark, tmp_path, written_plans
):
    source_dir = write_matches(
        tmp_path, ["a/1.dem", "b/1.dem"], kills=[{"match_key": "b/1.dem"}]
    )
    assert named_queries()["stream_entry_kills"](spark, source_dir).count() == 1
    (scan,) = find_table_scans("rounds", "".join(written_plans))
    assert "GreaterThanOrEqual(match_key,b/1.dem)" in scan


@pytest.mark.usefixtures("no_broadcasts", "written_plans")
@pytest.mark.parametrize(
    ("name", "log_scans", "state_scans"),
    [
        ("opponent_damage", 1, 1),
        ("shots", 2, 2),
        ("weapon_accuracy", 2, 2),
        ("select_events", 3, 2),
    ],
)
def test_hits_and_team_lookups_are_scanned_once(
    spark, tiny_dir, name, log_scans, state_scans
):
    result = named_queries()[name](spark, tiny_dir)
    result.collect()
    plan = get_physical_plan(result).partition("== Initial Plan ==")[0]
    assert len(find_table_scans("event_log", plan)) == log_scans
    assert len(find_table_scans("player_state", plan)) == state_scans


@pytest.mark.usefixtures("no_broadcasts", "written_plans")
def test_ticks_are_column_pruned_and_partially_aggregated_before_shuffle(
    spark, tiny_dir
):
    plan = get_physical_plan(query_round_equipment(spark, tiny_dir))
    (scan,) = find_table_scans("ticks", plan)
    assert "steamid" not in scan
    assert "partial_sum" in plan.partition(scan)[0].rpartition("Exchange")[2]


@pytest.fixture
def lopsided(spark, configure, no_broadcasts) -> DataFrame:
    """Return skewed events, half from one match's warm-up, with AQE thresholds scaled to fit."""
    configure(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        }
    )
    return spark.range(200_000, numPartitions=16).selectExpr(
        "if(id % 2 = 0, 'marathon', string(id % 1000)) AS match_key",
        "bigint(NULL) AS round_num",
        "xxhash64(id) AS seq",
        "id * 100 AS tick",
        "'t' AS victim_side",
    )


def largest_task_share(df: DataFrame) -> float:
    partition_ids = (
        df.withColumn("task", spark_partition_id()).toArrow()["task"].to_pandas()
    )
    return partition_ids.value_counts(normalize=True).max()


def test_lookup_splits_hot_key_unlike_plain_join(lopsided):
    match_counts = lopsided.groupBy("match_key").count()
    assert largest_task_share(lopsided.join(match_counts, "match_key")) >= 0.5
    assert largest_task_share(lookup(lopsided, match_counts, ["match_key"])) < 0.1


def test_players_alive_spreads_skewed_round_across_partitions(lopsided):
    assert largest_task_share(with_players_alive(lopsided)) < 0.1


def test_interval_join_spreads_skewed_match_across_partitions(lopsided):
    intervals = lopsided.where("seq % 10 = 0").selectExpr(
        "match_key", "tick AS start_tick", "tick + 1412 AS end_tick"
    )
    assert largest_task_share(interval_join(lopsided, intervals, ["match_key"])) < 0.1


def test_duplicates_on_both_join_sides_do_not_cause_row_explosion(tables):
    """A naive many-to-many join of these rows would produce billions of pairs in each job."""
    n = 50_000
    positions = {
        **make_position(-50.0, prefix="attacker_"),
        **make_position(50.0, prefix="victim_"),
    }
    duel = kill("t1", "ct1", weapon="inferno", victim_steamid=1, **positions)
    kills = tables.kills(*[duel] * n)
    damages = tables.damages(*[duel] * n)
    area_effects = tables.smokes(
        *[{"thrower_name": "t1", "end_tick": 9, **make_position(0.0)}] * n
    )
    ticks = tables.ticks(
        *[{"steamid": 2, "side": "ct", "health": 1, **make_position(0.0)}] * n
    )
    state = tables.player_state(*[{"name": "t1", "team_name": "TERRORIST"}] * n)
    events = tables.event_log(
        *(
            {
                "event_name": f"{grenade}_detonate",
                "user_name": "t1",
                **make_position(0.0),
            }
            for grenade in ["hegrenade", "flashbang"] * n
        )
    )

    assert values(smoke_pops(events, area_effects), "n_smokes") == [n]
    assert values(
        compute_flash_followup_kills(events, state, kills), "n_followed", "n_kills"
    ) == [(n, n)]
    assert values(find_kills_through_smoke(kills, area_effects), "n_smokes") == [n] * n
    assert values(attribute_inferno_damage(area_effects, damages), "n_hits") == [0] * (
        n - 1
    ) + [n]
    assert (
        values(compute_teammate_distance_at_death(kills, ticks), "nearest_distance")
        == [50.0] * n
    )
    assert values(compute_time_to_kill(kills, damages), "n_kills", "mean_hits") == [
        (n, n)
    ]
    assert (
        find_trade_kills(tables.kills(*[duel] * n, *[kill("ct2", "t1")] * n)).count()
        == n
    )


def test_heatmap_partition_count_scales_with_input_size(spark, tables):
    ticks = spark.range(100_000_000).selectExpr(
        "string(id % 1000) AS match_key",
        "'t' AS side",
        *(f"id AS {column}" for column in ("round_num", "tick", "health")),
        *(f"double(id) AS {axis}" for axis in "xy"),
    )
    rounds = tables.rounds({"freeze_end": 0, "round_end": 9})
    plan = get_physical_plan(
        position_heatmap(ticks, rounds, tables.headers({"map_name": "dust"}))
    )
    partition_counts = re.findall(
        r"hashpartitioning\(match_key#\d+, round_num#\d+L, (\d+)\)", plan
    )
    assert partition_counts and min(map(int, partition_counts)) >= 200


def find_range_lower_bounds(plans: str) -> set[str]:
    return set(re.findall(r"GreaterThanOrEqual\(match_key,([^)]*\.dem)\)", plans))


def check_delivery_for_keys(spark, folder: str, keys: list[str]):
    telemetry = read_telemetry(spark, folder)
    recordings = find_recordings(telemetry["manifest"])
    return validate_batch(telemetry, recordings.where(col("match_key").isin(keys)))


@pytest.mark.usefixtures("written_plans")
def test_key_ranges_for_many_tournaments_are_merged_to_skip_largest_gaps(
    spark, tmp_path
):
    keys = [f"{n:02d}/1.dem" for n in range(90)]
    selected_keys = keys[:40:2] + keys[70:]
    rounds = check_delivery_for_keys(
        spark, write_matches(tmp_path, keys), selected_keys
    ).raw["rounds"]
    assert find_range_lower_bounds(get_physical_plan(rounds)) == {keys[0], keys[70]}
    assert values(rounds, "match_key") == keys[:39] + keys[70:]


def test_state_tables_are_filtered_to_exact_keys_for_non_contiguous_batch(
    spark, tmp_path
):
    keys = [f"a/{n}.dem" for n in range(9)]
    state = [{"match_key": key} for key in keys * 2]
    folder = write_matches(tmp_path, keys, player_state=state, world_state=state)
    raw = check_delivery_for_keys(spark, folder, keys[::4]).raw
    for table in ("ticks", "player_state", "world_state"):
        assert values(raw[table], "match_key") == sorted(keys[::4] * 2)


@pytest.fixture
def large_table(spark, tmp_path, configure) -> StoredTable:
    """Return a table of ten matches that exceeds the broadcast join threshold."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "32k"})
    table = StoredTable(spark, str(tmp_path / "large"))
    table.append(
        spark.range(50_000).selectExpr("string(id % 10) match_key", "xxhash64(id) seq")
    )
    return table


def test_append_new_skips_existing_matches_without_shuffle(large_table, written_plans):
    large_table.append_new(large_table.read().replace("9", "new", "match_key"))
    assert "Exchange hashpartitioning" not in written_plans[-1]
    assert large_table.read().count() == 55_000


def test_hits_are_computed_lazily_and_only_once(spark, tmp_path, written_plans):
    batch = check_delivery_for_keys(
        spark, write_matches(tmp_path, ["a/1.dem"]), ["a/1.dem"]
    )
    facts = build_fact_tables(batch.raw, batch.sightings, matches(batch.checked))
    assert facts["rounds"].count() == 1
    assert not find_table_scans("player_state", "".join(written_plans))
    assert facts["shots"].isEmpty() and facts["he_grenades"].isEmpty()
    assert (
        sum(bool(find_table_scans("player_state", plan)) for plan in written_plans) == 1
    )


def test_small_delete_does_not_cause_shuffle_on_read(spark, large_table):
    large_table.delete(spark.createDataFrame([("3",)], "match_key string"))
    assert "SortMergeJoin" not in get_physical_plan(large_table.read())
    counts = large_table.read().groupBy("match_key").count()
    assert values(counts, "match_key", "count") == [(key, 5000) for key in "012456789"]


def test_duel_rank_does_not_broadcast_graph_or_scores(tables, written_plans):
    ranked = duel_rank(tables.kills(kill("t1", "ct1"), kill("ct1", "t1")))
    assert values(ranked, "score") == pytest.approx([0.5, 0.5])
    assert written_plans and "Broadcast" not in "".join(written_plans)


def test_micro_batch_with_many_tournaments_uses_single_key_range(
    spark, tmp_path, written_plans
):
    keys = [f"{n:02d}/1.dem" for n in range(70)]
    report = named_queries()["stream_warehouse_load"](
        spark, write_matches(tmp_path, keys)
    )
    assert values(report, "match_key", "n_rounds") == [(key, 1) for key in keys]
    assert find_range_lower_bounds("".join(written_plans)) == {keys[0]}


def test_micro_batch_shuffles_events_and_state_once_per_table(
    spark, tmp_path, written_plans
):
    named_queries()["stream_warehouse_load"](
        spark, write_matches(tmp_path, ["a/1.dem"])
    )
    hits_plan, shots_plan = (
        plan for plan in written_plans if find_table_scans("player_state", plan)
    )
    assert hits_plan.count("Exchange") - hits_plan.count("BroadcastExchange") == 3
    assert shots_plan.count("Exchange") - shots_plan.count("BroadcastExchange") == 4


def test_short_match_stays_in_one_partition_and_skewed_match_is_split(lopsided, tables):
    events = lopsided.selectExpr(
        "match_key",
        "seq",
        "if(match_key = 'marathon', tick, tick % 60001) AS tick",
        "'weapon_fire' AS event_name",
    ).unionByName(tables.event_log(), allowMissingColumns=True)
    state = tables.player_state({"name": "t1"})
    world_state = tables.world_state({})
    shots_df = shots(events, state, world_state, opponent_damage(events, state))
    match_partitions = (
        shots_df.select("match_key", spark_partition_id().alias("task"))
        .distinct()
        .toPandas()
    )
    partition_counts = match_partitions["match_key"].value_counts()
    assert (
        partition_counts.pop("marathon")
        >= lopsided.sparkSession.sparkContext.defaultParallelism
    )
    assert list(partition_counts) == [1] * 500


def test_state_lookup_partition_count_scales_with_state_size(spark, tables):
    world_state = spark.range(150_000_000).selectExpr(
        "string(id % 1000) AS match_key", "id AS tick", "id AS total_rounds_played"
    )
    plan = get_physical_plan(with_round_number(tables.event_log({}), world_state))
    partition_counts = re.findall(r"Exchange \w+\(.*, (\d+)\)", plan)
    assert partition_counts and min(map(int, partition_counts)) >= 300
