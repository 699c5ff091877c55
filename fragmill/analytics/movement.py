"""Player movement, computed per trajectory: one account's snapshots in one numbered round.

The round time limit bounds a trajectory's size, so even a very long recording is partitioned into
thousands of small groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    lag,
    lit,
    sort_array,
    struct,
    when,
)

from fragmill.functions.game import (
    ROUND_KEY,
    is_alive,
    is_non_empty,
    is_side,
    coalesce_zero,
)
from fragmill.functions.geometry import distance, is_finite, point
from fragmill.operators.groups import first_per_group, deduplicate_events
from fragmill.operators.joins import lookback_join, lookup
from fragmill.rules import TICKS_PER_SECOND, T
from fragmill.runtime import materialize
from fragmill.sources.telemetry import read_table, read_tables
from fragmill.tables.matches import with_map_name

TRAJECTORY_KEY = ("steamid", "round_num", "match_key")

SNAPSHOT_MAX_AGE = 10 * TICKS_PER_SECOND
COMMON_ROUTE_PERCENT = 1


def _trajectory_window() -> WindowSpec:
    return Window.partitionBy(*TRAJECTORY_KEY).orderBy("tick", "seq")


def _filter_alive_snapshots(ticks: DataFrame) -> DataFrame:
    return ticks.where(
        col("round_num").isNotNull() & col("steamid").isNotNull() & is_alive()
    )


def _deduplicate_snapshots(snapshots: DataFrame) -> DataFrame:
    """Keep the first logged snapshot per trajectory and tick, using a sort that later steps reuse."""
    is_duplicate = col("tick").eqNullSafe(lag("tick").over(_trajectory_window()))
    return snapshots.withColumn("is_repeat", is_duplicate).where(~col("is_repeat"))


def player_movement(ticks: DataFrame) -> DataFrame:
    """Compute the distance moved while alive and the longest snapshot gap for each trajectory."""
    prev_position = [lag(axis).over(_trajectory_window()) for axis in point()]
    return (
        _deduplicate_snapshots(
            _filter_alive_snapshots(ticks).where(is_finite(*point()))
        )
        .withColumns(
            {
                **dict(zip(("from_x", "from_y", "from_z"), prev_position, strict=True)),
                "gap": col("tick") - lag("tick").over(_trajectory_window()),
            }
        )
        .groupBy(*ROUND_KEY, "steamid")
        .agg(
            count("*").alias("n_snapshots"),
            coalesce(F.sum(distance(point("from_"), point())), lit(0.0)).alias(
                "distance"
            ),
            F.max("gap").alias("longest_gap"),
        )
    )


def place_transitions(ticks: DataFrame, headers: DataFrame) -> DataFrame:
    """Count place transitions by map and side, with each one's share of moves from its origin.

    Each partition of the final window holds only one row per adjacent place.
    """
    transition_key = ["side", "from_place", "to_place"]
    transitions = (
        _deduplicate_snapshots(
            _filter_alive_snapshots(ticks).where(
                is_side("side") & is_non_empty("place")
            )
        )
        .withColumns(
            {
                "from_place": lag("place").over(_trajectory_window()),
                "to_place": col("place"),
            }
        )
        .where(col("from_place") != col("to_place"))
    )
    outgoing_total = F.sum("n_moves").over(
        Window.partitionBy("map_name", "side", "from_place")
    )
    return (
        with_map_name(transitions, headers)
        .groupBy("map_name", *transition_key)
        .agg(count("*").alias("n_moves"))
        .withColumn("share", col("n_moves") / outgoing_total)
    )


def build_attacking_routes(ticks: DataFrame) -> DataFrame:
    """Build the `route` of each T-side trajectory: its places in order, joined by `>`.

    Consecutive snapshots in the same place are collapsed into one entry.
    """
    is_same_place = col("place").eqNullSafe(lag("place").over(_trajectory_window()))
    ordered_visits = sort_array(collect_list(struct("tick", "seq", "place")))
    return (
        _filter_alive_snapshots(ticks)
        .where((col("side") == T) & is_non_empty("place"))
        .withColumn("stays", is_same_place)
        .where(~col("stays"))
        .groupBy(*TRAJECTORY_KEY)
        .agg(array_join(ordered_visits["place"], ">").alias("route"))
    )


def find_common_routes(
    ticks: DataFrame, headers: DataFrame, min_percent: float = COMMON_ROUTE_PERCENT
) -> DataFrame:
    """Find routes that account for at least `min_percent` of a map's T-side trajectories.

    Counting routes is cheap compared with building them, so `n_estimated` is an exact count.
    """
    route_counts = materialize(
        with_map_name(build_attacking_routes(ticks), headers)
        .groupBy("map_name", "route")
        .agg(count("*").alias("n_estimated")),
        "route-counts",
    )
    map_totals = route_counts.groupBy("map_name").agg(
        F.sum("n_estimated").alias("n_walks")
    )
    return (
        lookup(route_counts, map_totals, ["map_name"])
        .where(col("n_estimated") * 100 >= col("n_walks") * min_percent)
        .select("map_name", "route", "n_walks", "n_estimated")
    )


def compute_teammate_distance_at_death(
    kills: DataFrame, ticks: DataFrame, max_age: int = SNAPSHOT_MAX_AGE
) -> DataFrame:
    """For each death, count teammates known to be alive and compute the distance to the nearest.

    A player's state comes from their latest snapshot in the round, if it is at most `max_age` ticks
    old. Duplicate death events are computed once and the result is joined back to each of them.
    """
    victim_position = point("victim_")
    death_key = [
        "death_tick",
        *ROUND_KEY,
        *(f"victim_{c}" for c in ("steamid", "side", *"xyz")),
    ]
    deaths = (
        kills.withColumnRenamed("tick", "death_tick")
        .select(*death_key, "seq")
        .dropna()
        .where(is_finite(*victim_position))
    )
    snapshots = ticks.select(
        *TRAJECTORY_KEY,
        "tick",
        col("seq").alias("snapshot_seq"),
        "side",
        "health",
        *point(),
    )
    latest_first = [desc("tick"), desc("snapshot_seq")]
    is_living_teammate = (
        (col("side") == col("victim_side")) & is_alive() & is_finite(*point())
    )
    teammate_stats = (
        lookback_join(
            snapshots, deduplicate_events(deaths), ROUND_KEY, "death_tick", max_age
        )
        .where(col("steamid") != col("victim_steamid"))
        .withColumn("gap", when(is_living_teammate, distance(victim_position, point())))
        .transform(
            first_per_group, ["death_tick", "steamid", "seq", "match_key"], latest_first
        )
        .groupBy(*death_key)
        .agg(count("gap").alias("n_teammates"), F.min("gap").alias("nearest_distance"))
    )
    return lookup(deaths, teammate_stats, death_key, "left").select(
        "match_key",
        "seq",
        "round_num",
        "victim_steamid",
        coalesce_zero("n_teammates").alias("n_teammates"),
        "nearest_distance",
    )


def query_player_movement(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the distance moved while alive and the longest snapshot gap per player and round."""
    return player_movement(read_table(spark, input_dir, "ticks"))


def query_place_transitions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return place-to-place transition counts and shares by map and side."""
    return place_transitions(*read_tables(spark, input_dir, "ticks", "headers"))


def query_approx_common_routes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the most common attacking routes on each map."""
    return find_common_routes(*read_tables(spark, input_dir, "ticks", "headers"))


def query_teammate_distance_at_death(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the number of living teammates and the distance to the nearest one for each death."""
    return compute_teammate_distance_at_death(
        *read_tables(spark, input_dir, "kills", "ticks")
    )
