"""Place classifier that learns a map's named places from player positions to fill missing labels.

Places have irregular boundaries, so the model is a fine voxel grid in which each voxel is labelled
with its most frequent place. Positions in unseen voxels fall back to the place with the nearest
centroid. Both the grid and the centroids scale with map size, not with the number of matches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    floor,
    lit,
    struct,
    transform,
    when,
)

from fragmill.functions.game import is_non_empty
from fragmill.functions.geometry import is_finite, point, squared_distance
from fragmill.operators.groups import first_per_group
from fragmill.operators.joins import lookup
from fragmill.runtime import new_scratch_path
from fragmill.sinks.table import StoredTable
from fragmill.sources.telemetry import read_tables
from fragmill.tables.matches import with_map_name

VOXEL_SIZE = 32

# Every tenth round is held out of training for evaluation.
HOLDOUT_MODULUS = 10

VOXEL_KEY = ("cube_x", "cube_y", "cube_z", "map_name")


def place_examples(ticks: DataFrame, headers: DataFrame) -> DataFrame:
    """Return snapshots with a finite position on a known map. `place` is null if unlabelled."""
    held_out = is_non_empty("place") & (col("round_num") % HOLDOUT_MODULUS == 0)
    return with_map_name(ticks.where(is_finite(*point())), headers).select(
        "match_key",
        "seq",
        "map_name",
        *point(),
        when(is_non_empty("place"), col("place")).alias("place"),
        coalesce(held_out, lit(False)).alias("held_out"),
    )


def _with_voxel(positions: DataFrame) -> DataFrame:
    return positions.withColumns(
        {f"cube_{a}": floor(col(a) / VOXEL_SIZE) for a in "xyz"}
    )


def train_places(examples: DataFrame, model_dir: str) -> None:
    """Save the observation count and coordinate sums per voxel and place."""
    voxel_stats = (
        _with_voxel(examples.where(col("place").isNotNull() & ~col("held_out")))
        .groupBy(*VOXEL_KEY, "place")
        .agg(
            count("*").alias("n"), *(F.sum(axis).alias(f"sum_{axis}") for axis in "xyz")
        )
    )
    StoredTable(examples.sparkSession, model_dir).replace(voxel_stats)


def score_places(positions: DataFrame, model_dir: str) -> DataFrame:
    """Add `predicted_place` to rows with `map_name` and a position. It is null for unknown maps."""
    voxel_stats = StoredTable(positions.sparkSession, model_dir).read()
    voxel_labels = first_per_group(voxel_stats, VOXEL_KEY, [desc("n"), "place"]).select(
        *VOXEL_KEY, col("place").alias("cube_place")
    )
    centroids = (
        voxel_stats.groupBy("map_name", "place")
        .agg(*((F.sum(f"sum_{axis}") / F.sum("n")).alias(axis) for axis in "xyz"))
        .groupBy("map_name")
        .agg(collect_list(struct("place", *point())).alias("centres"))
    )
    centroid_distances = transform(
        "centres",
        lambda centroid: struct(
            squared_distance(point(), [centroid[axis] for axis in "xyz"]),
            centroid.place.alias("place"),
        ),
    )
    predicted = coalesce("cube_place", array_min(centroid_distances)["place"])
    return (
        _with_voxel(positions)
        .transform(lookup, voxel_labels, VOXEL_KEY, "left")
        .transform(lookup, centroids, ["map_name"], "left")
        .select(*positions.columns, predicted.alias("predicted_place"))
    )


def query_place_model(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict the place for every unlabelled or held-out snapshot."""
    examples = place_examples(*read_tables(spark, input_dir, "ticks", "headers"))
    model_dir = new_scratch_path(spark, "place-model")
    train_places(examples, model_dir)
    unseen = examples.where(col("held_out") | col("place").isNull())
    return score_places(unseen, model_dir).select(
        "match_key", "seq", "map_name", "held_out", "predicted_place"
    )
