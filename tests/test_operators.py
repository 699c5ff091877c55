"""Tests comparing generic operators with brute force on skewed data (one key has half the rows)."""

from __future__ import annotations

import random
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, greatest, lit, rand, rank, shiftright, when

from fragmill.operators import components
from fragmill.operators.components import find_connected_components
from fragmill.operators.fixed_point import ConvergenceError, solve_fixed_point
from fragmill.operators.groups import most_frequent, with_rank
from fragmill.operators.joins import interval_join, lookback_join, lookup
from fragmill.operators.sequences import (
    events_to_spans,
    split_into_range_blocks,
    running,
    runs,
    with_position_in_run,
)
from tests.support.rows import values
from tests.support.sql import assert_same_rows


@pytest.fixture(scope="module")
def events():
    """Return random (key, tick, label, amount) tuples with unique, sorted ticks per key."""
    rng = random.Random(1)
    rows_per_key = {"hot": 300, "a": 150, "b": 100, None: 49, "single": 1}
    return [
        (key, tick, rng.choice(["x", "x", "x", "y", None]), rng.randint(-5, 9))
        for key, n_rows in rows_per_key.items()
        for tick in sorted(rng.sample(range(-200, 400), n_rows))
    ]


def make_blocked_events(spark, events, block_bits):
    df = spark.createDataFrame(
        events, "key string, tick long, label string, amount long"
    )
    return df.orderBy(rand(0)).withColumn("block", shiftright("tick", block_bits))


def sessionize_reference(events, max_gap):
    sessions = []
    for event in events:
        if (
            sessions
            and sessions[-1][-1][0] == event[0]
            and event[1] - sessions[-1][-1][1] <= max_gap
        ):
            sessions[-1].append(event)
        else:
            sessions.append([event])
    return sessions


@pytest.mark.parametrize(
    ("aggregate", "block_bits"), [(F.sum, 0), (F.sum, 5), (F.max, 3)]
)
def test_running_aggregate_matches_window_function(
    spark, events, aggregate, block_bits
):
    df = make_blocked_events(spark, events, block_bits)
    amount = when(col("label") == "y", col("amount"))
    expected_total = aggregate(amount).over(Window.partitionBy("key").orderBy("tick"))
    assert_same_rows(
        running(df, ["key"], ["tick"], "block", aggregate, total=amount),
        df.withColumn("total", expected_total),
    )


@pytest.mark.parametrize("block_bits", [0, 4, 20])
def test_runs_with_same_label_merge_across_blocks(spark, events, block_bits):
    spans = events_to_spans(make_blocked_events(spark, events, block_bits), "tick")
    actual = runs(spans, ["key"], "block", ["amount"], labels=["label"])
    expected = [
        list(run) for _, run in groupby(events, lambda event: (event[0], event[2]))
    ]
    assert sorted(map(tuple, actual.collect()), key=str) == sorted(
        [(r[0][0], r[0][2], r[0][1], r[-1][1], sum(e[3] for e in r)) for r in expected],
        key=str,
    )


@pytest.mark.parametrize("block_bits", [1, 4])
def test_runs_split_at_gaps_regardless_of_block_boundaries(spark, events, block_bits):
    spans = events_to_spans(make_blocked_events(spark, events, block_bits), "tick")
    actual = runs(spans, ["key"], "block", ["amount"], max_gap=3)
    expected = [
        (r[0][0], r[0][1], r[-1][1], sum(e[3] for e in r))
        for r in sessionize_reference(events, 3)
    ]
    assert sorted(map(tuple, actual.collect()), key=str) == sorted(expected, key=str)


@pytest.mark.parametrize("block_bits", [1, 4])
def test_position_in_run_continues_across_blocks_and_drops_duplicates(
    spark, events, block_bits
):
    df = make_blocked_events(spark, events + events[::7], block_bits)
    actual = with_position_in_run(df, ["key"], "tick", "block", 3, "place")
    expected = [
        (*e, n)
        for run in sessionize_reference(events, 3)
        for n, e in enumerate(run, start=1)
    ]
    assert sorted(map(tuple, actual.drop("block").collect()), key=str) == sorted(
        expected, key=str
    )


def test_range_blocks_stay_balanced_with_skewed_dates(spark):
    df = spark.range(1000).withColumn("date", greatest(lit(100) - col("id"), lit(0)))
    blocks = split_into_range_blocks(df, ["date", "id"], rows_per_block=100)
    sorted_rows = blocks.rows.orderBy("date", "id").toPandas()
    assert blocks.n_blocks == 10
    assert (
        sorted_rows.position.is_unique and sorted_rows.position.is_monotonic_increasing
    )
    assert (
        sorted_rows.block.is_monotonic_increasing
        and sorted_rows.block.value_counts().max() <= 200
    )


def test_rank_matches_window_function(spark, events):
    df = make_blocked_events(spark, events, 7).where("key IS NOT NULL")
    expected_rank = rank().over(
        Window.partitionBy("key").orderBy(desc("amount"), desc("block"))
    )
    ranked = with_rank(df, ["key"], ["amount", "block"], "rank")
    assert_same_rows(ranked, df.withColumn("rank", expected_rank))


def test_most_frequent_counts_nulls_but_prefers_non_null_on_ties(spark):
    df = spark.createDataFrame(
        [
            (1, None, 1),
            (1, None, 1),
            (1, "a", 5),
            (2, None, 1),
            (2, "b", 1),
            (2, "B", 1),
        ],
        "key int, value string, weight int",
    )
    assert values(most_frequent(df, ["key"], "value"), "key", "value") == [
        (1, None),
        (2, "B"),
    ]
    assert values(most_frequent(df, ["key"], "value", "weight"), "value") == ["B", "a"]


def test_lookup_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError, match="id"):
        lookup(spark.range(3), spark.range(3).select(col("id").cast("int")), ["id"])


def test_interval_join_returns_each_pair_once_for_any_interval_length(spark):
    rng = random.Random(2)
    ticks = [rng.randint(-5000, 300_000) for _ in range(200)] + [0, 2047, 2048]
    lengths = [-1, 0, 1412, 63 * 2048, 64 * 2048, 1 << 62]
    intervals = [(start, start + length) for start in ticks[-12:] for length in lengths]
    joined = interval_join(
        spark.createDataFrame(
            [("m", t) for t in ticks] + [("n", 0)], "key string, tick long"
        ),
        spark.createDataFrame(
            [("m", *interval) for interval in [*intervals, (0, None)]],
            "key string, start_tick long, end_tick long",
        ),
        ["key"],
    )
    expected = sorted(
        (t, start, end) for t in ticks for start, end in intervals if start <= t <= end
    )
    assert values(joined, "tick", "start_tick", "end_tick") == expected


@pytest.mark.parametrize("max_age", [0, 15, 16])
def test_lookback_join_is_inclusive_and_keeps_unmatched_rows_once(
    spark, events, max_age
):
    df = make_blocked_events(spark, events, 0).select("key", "tick")
    anchors = df.where("tick % 10 = 0").toDF("key", "anchor")
    in_window = (col("anchor") - col("tick")).between(0, max_age)
    expected = df.join(
        anchors.toDF("k", "anchor"), (col("key") == col("k")) & in_window, "left"
    )
    actual = lookback_join(df, anchors, ["key"], "anchor", max_age, how="left")
    assert_same_rows(actual, expected.drop("k"))


def test_connected_components_handle_long_chains_hubs_and_self_loops(spark):
    rng = random.Random(3)
    shuffled = rng.sample(range(1000, 1200), 200)
    edges = [
        *((n, n + 1) for n in range(200)),
        *zip(shuffled, shuffled[1:]),
        *((2500, n) for n in range(2000, 2300)),
        *((rng.randrange(3000, 3200), rng.randrange(3000, 3200)) for _ in range(120)),
        (-1, -1),
    ]
    roots = {node: node for edge in edges for node in edge}
    for a, b in edges:
        low, high = sorted((roots[a], roots[b]))
        roots = {node: low if root == high else root for node, root in roots.items()}

    actual = find_connected_components(
        spark.createDataFrame(edges, "a long, b long"), "a", "b"
    )
    assert values(actual, "node", "root") == sorted(
        (n, r) for n, r in roots.items() if n != r
    )


def test_connected_components_ignore_duplicate_reversed_and_null_edges(
    spark, no_broadcasts
):
    edges = [
        (3, 1),
        (1, 3),
        (3, 1),
        (3, 2),
        (3, 2),
        (4, 2),
        (7, None),
        (None, None),
        (9, 8),
    ]
    actual = find_connected_components(
        spark.createDataFrame(edges, "a long, b long"), "a", "b"
    )
    assert values(actual, "node", "root") == [(2, 1), (3, 1), (4, 1), (9, 8)]


def test_connected_components_deduplicate_edges_before_each_iteration(
    spark, monkeypatch
):
    find_parents = components._parents
    duplicate_counts = []

    def spy_find_parents(edges_df):
        duplicate_counts.append(edges_df.count() - edges_df.distinct().count())
        return find_parents(edges_df)

    monkeypatch.setattr(components, "_parents", spy_find_parents)
    edges = 2 * [(node, hub) for node in range(10, 60) for hub in range(4)]
    actual = find_connected_components(
        spark.createDataFrame(edges, "a long, b long"), "a", "b"
    )
    assert values(actual, "node", "root") == [
        (node, 0) for node in (1, 2, 3, *range(10, 60))
    ]
    assert len(duplicate_counts) > 1 and not any(duplicate_counts)


def slow_step(state):
    """Step toward `value = id`; unaccelerated iteration needs tens of thousands of steps to converge."""
    step_size = when(col("id") % 2 == 0, 0.001).otherwise(0.5)
    return state.withColumn(
        "next_value", col("value") + step_size * (col("id") - col("value"))
    )


def test_fixed_point_converges_in_few_steps_with_extrapolation(spark):
    initial_state = spark.range(10).withColumn("value", lit(0.0))
    solution = solve_fixed_point(initial_state, slow_step, tolerance=1e-10, max_steps=8)
    np.testing.assert_allclose(values(solution, "value"), range(10), atol=1e-6)


def test_fixed_point_raises_when_not_converged(spark):
    initial_state = spark.range(10).withColumn("value", lit(0.0))
    with pytest.raises(ConvergenceError):
        solve_fixed_point(initial_state, slow_step, tolerance=1e-10, max_steps=2)
