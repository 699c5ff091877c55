"""Grid-based density clustering of smoke positions to find each map's standard smoke spots."""

from __future__ import annotations

from itertools import product

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from fragmill.functions.geometry import grid_cell, is_finite, point
from fragmill.operators.joins import lookup
from fragmill.runtime import materialize, shipped
from fragmill.sources.telemetry import read_tables
from fragmill.tables.matches import with_map_name

SPOT_CELL_SIZE = 32

# A dense cell has at least this many smokes and at least 1 / DENSITY_DIVISOR of its map's total.
MIN_SMOKES_PER_DENSE_CELL = 3
DENSITY_DIVISOR = 1000


def cluster_smoke_spots(
    smokes: DataFrame, headers: DataFrame, cell_size: float = SPOT_CELL_SIZE
) -> DataFrame:
    """Return one row per connected component of dense cells, keyed by its minimum cell.

    Cells are connected if they share an edge or corner. The density threshold limits each map to
    `DENSITY_DIVISOR` dense cells regardless of the number of smokes, so labelling the components
    is one small task per map and needs no iterative Spark jobs.
    """
    cells = materialize(
        with_map_name(smokes.where(is_finite(*point(axes="xy"))), headers)
        .groupBy("map_name", *grid_cell(cell_size))
        .agg(
            count("*").alias("n"), F.sum("x").alias("sum_x"), F.sum("y").alias("sum_y")
        ),
        "smoke-cells",
    )
    map_totals = cells.groupBy("map_name").agg(F.sum("n").alias("map_total"))
    return (
        lookup(
            cells.where(col("n") >= MIN_SMOKES_PER_DENSE_CELL), map_totals, ["map_name"]
        )
        .where(col("n") * DENSITY_DIVISOR >= col("map_total"))
        .select(*cells.columns)
        .groupBy("map_name")
        .applyInPandas(shipped(_label_connected_cells), cells.schema)
        .groupBy("map_name", "cell_x", "cell_y")
        .agg(
            count("*").alias("n_cells"),
            F.sum("n").alias("n_smokes"),
            (F.sum("sum_x") / F.sum("n")).alias("centre_x"),
            (F.sum("sum_y") / F.sum("n")).alias("centre_y"),
        )
    )


def _label_connected_cells(dense_cells: pd.DataFrame) -> pd.DataFrame:
    """Relabel one map's dense cells with the coordinates of their component's minimum cell."""
    cells = list(
        zip(dense_cells.cell_x.tolist(), dense_cells.cell_y.tolist(), strict=True)
    )
    unvisited, component_by_cell = set(cells), {}
    for start in sorted(cells):
        frontier = [start]
        while frontier:
            x, y = cell = frontier.pop()
            if cell in unvisited:
                unvisited.remove(cell)
                component_by_cell[cell] = start
                frontier.extend(product((x - 1, x, x + 1), (y - 1, y, y + 1)))
    xs, ys = zip(*(component_by_cell[cell] for cell in cells), strict=True)
    return dense_cells.assign(cell_x=xs, cell_y=ys)


def query_smoke_spots(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each map's standard smoke spots: connected areas where many smokes land."""
    return cluster_smoke_spots(*read_tables(spark, input_dir, "smokes", "headers"))
