"""Nearest-neighbour search across matches for rounds with similar early positioning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, when

from fragmill.functions.game import ROUND_KEY, is_alive
from fragmill.functions.geometry import is_finite, point
from fragmill.operators.neighbours import find_nearest_neighbours
from fragmill.rules import SIDES, TICKS_PER_SECOND
from fragmill.runtime import materialize
from fragmill.sources.telemetry import read_tables
from fragmill.tables.matches import with_map_name

# Time window, in ticks after freeze end, during which both sides take up their positions.
SETUP_WINDOW_TICKS = (10 * TICKS_PER_SECOND, 30 * TICKS_PER_SECOND)

# Tolerance, in map units, within which two setups are treated as equal.
GRID_RESOLUTION = 0.5

SETUP_COLUMNS = {f"{side}_{axis}": (side, axis) for side in SIDES for axis in "xy"}


def compute_round_setups(
    ticks: DataFrame, rounds: DataFrame, headers: DataFrame
) -> DataFrame:
    """Compute each round's setup: the map and the mean position of each side's living players."""
    mean_positions = [
        avg(when(col("side") == side, col(axis))).alias(name)
        for name, (side, axis) in SETUP_COLUMNS.items()
    ]
    setups = (
        ticks.where(is_alive() & is_finite(*point(axes="xy")))
        .join(rounds.select(*ROUND_KEY, "freeze_end"), list(ROUND_KEY))
        .where((col("tick") - col("freeze_end")).between(*SETUP_WINDOW_TICKS))
        .groupBy(*ROUND_KEY)
        .agg(*mean_positions)
    )
    return with_map_name(setups.dropna(), headers)


def find_similar_setups(setups: DataFrame) -> DataFrame:
    """Find each setup's nearest neighbour among other matches on the same map."""
    column_mapping = {"map_name": "group", "match_key": "owner", "round_num": "item"}
    points = materialize(setups.withColumnsRenamed(column_mapping), "setups")
    nearest = find_nearest_neighbours(points, list(SETUP_COLUMNS), GRID_RESOLUTION)
    return nearest.select(
        col("owner").alias("match_key"),
        col("item").alias("round_num"),
        col("group").alias("map_name"),
        col("other_owner").alias("similar_match_key"),
        col("other_item").alias("similar_round_num"),
        "distance",
    )


def query_similar_setups(spark: SparkSession, input_dir: str) -> DataFrame:
    """For each round, find the round with the most similar setup in another match on that map."""
    tables = read_tables(spark, input_dir, "ticks", "rounds", "headers")
    return find_similar_setups(compute_round_setups(*tables))
