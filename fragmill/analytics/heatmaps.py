"""Per-map heatmaps of player positions, kills and deaths."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from fragmill.functions.game import ROUND_KEY, is_alive, is_between_enemies, is_side
from fragmill.functions.geometry import grid_cell, is_finite, point
from fragmill.operators.reshape import explode_variants
from fragmill.sources.telemetry import read_tables
from fragmill.tables.matches import with_map_name

HEATMAP_CELL_SIZE = 128
ROWS_PER_TASK = 500_000


def kill_heatmap(
    kills: DataFrame, headers: DataFrame, cell_size: float = HEATMAP_CELL_SIZE
) -> DataFrame:
    """Count enemy kills by attacker position and deaths by victim position per map, side and cell."""
    positions = explode_variants(
        ("side", "x", "y", "is_kill"),
        ("attacker_side", "attacker_x", "attacker_y", lit(True)),
        ("victim_side", "victim_x", "victim_y", lit(False)),
    )
    return (
        with_map_name(
            kills.where(is_between_enemies() & col("round_num").isNotNull()), headers
        )
        .select("map_name", positions)
        .where(is_finite(*point(axes="xy")))
        .groupBy("map_name", "side", *grid_cell(cell_size))
        .agg(
            count_if("is_kill").alias("n_kills"),
            count_if(~col("is_kill")).alias("n_deaths"),
        )
    )


def position_heatmap(
    ticks: DataFrame,
    rounds: DataFrame,
    headers: DataFrame,
    cell_size: float = HEATMAP_CELL_SIZE,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Count snapshots of living players during live play by map, side and grid cell.

    Pre-aggregating by round gives the exact number of distinct rounds with a plain count. The final
    window processes one row per cell, so its partitions are bounded by the size of the map.

    Snapshots compress so well that partitions sized by shuffle bytes would hold gigabytes of data.
    The inputs are therefore repartitioned by round to about `rows_per_task` rows per partition,
    which does not affect the result.
    """
    n_cores = ticks.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(
        n_cores, math.ceil((ticks.count() + rounds.count()) / rows_per_task)
    )
    round_bounds = with_map_name(
        rounds.select(*ROUND_KEY, "freeze_end", "round_end"), headers
    )
    side_total = F.sum("n_snapshots").over(Window.partitionBy("map_name", "side"))
    return (
        ticks.where(is_side("side") & is_alive() & is_finite(*point(axes="xy")))
        .repartition(n_partitions, *ROUND_KEY)
        .join(
            round_bounds.repartition(n_partitions, *ROUND_KEY).hint("shuffle_hash"),
            list(ROUND_KEY),
        )
        .where(col("tick").between(col("freeze_end"), col("round_end")))
        .groupBy(*ROUND_KEY, "map_name", "side", *grid_cell(cell_size))
        .count()
        .groupBy("map_name", "side", "cell_x", "cell_y")
        .agg(F.sum("count").alias("n_snapshots"), count("*").alias("n_rounds"))
        .withColumn("share", col("n_snapshots") / side_total)
    )


def query_kill_heatmap(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return a heatmap of kill and death locations for each map and side."""
    return kill_heatmap(*read_tables(spark, input_dir, "kills", "headers"))


def query_position_heatmap(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return a heatmap of living players' positions during live play for each map and side."""
    return position_heatmap(
        *read_tables(spark, input_dir, "ticks", "rounds", "headers")
    )
