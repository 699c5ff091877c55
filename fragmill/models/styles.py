"""Playing styles: k-means clustering of players by their per-round statistics."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    lit,
    stddev_pop,
)

from fragmill.analytics.players import get_rounds_played, count_role
from fragmill.functions.geometry import squared_distance
from fragmill.models.storage import load_parameters, save_parameters
from fragmill.operators.joins import union_by_name
from fragmill.operators.reshape import explode_variants
from fragmill.runtime import run_concurrently, materialize, new_scratch_path
from fragmill.sources.telemetry import read_tables

N_STYLES = 5
MIN_ROUNDS = 20

# k-means only finds a local optimum, so keep the best of several random restarts.
N_RESTARTS = 8

RATE_COLUMNS = ("kill_rate", "headshot_rate", "death_rate", "smoke_rate")


@dataclass(frozen=True)
class StyleModel:
    """Standardisation parameters for each rate, and each style's centroid in the scaled space."""

    means: list[float]
    deviations: list[float]
    centres: list[list[float]]

    def scaled_rates(self) -> list[Column]:
        """Standardise the rates to zero mean and unit variance. Zero-variance rates map to 0."""
        return [
            (col(rate) - mean) / stddev if stddev else lit(0.0)
            for rate, mean, stddev in zip(
                RATE_COLUMNS, self.means, self.deviations, strict=True
            )
        ]

    def style(self) -> Column:
        """Return the index of the nearest centroid."""
        rates = self.scaled_rates()
        distances = array(
            *(squared_distance(rates, centroid) for centroid in self.centres)
        )
        distances = distances.cast("array<double>")
        return (array_position(distances, array_min(distances)) - 1).cast("int")


def player_rates(
    ticks: DataFrame, kills: DataFrame, smokes: DataFrame, min_rounds: int = MIN_ROUNDS
) -> DataFrame:
    """Compute kills, headshots, deaths and smokes per round for players with enough rounds."""
    kill_participants = explode_variants(
        ("name", "role"), ("attacker_name", lit("kill")), ("victim_name", lit("death"))
    )
    smoke_throws = smokes.select(
        col("thrower_name").alias("name"), lit("smoke").alias("role")
    )
    counts = (
        count_role("kill"),
        count_role("kill", col("headshot")),
        count_role("death"),
        count_role("smoke"),
    )
    return (
        union_by_name(
            get_rounds_played(ticks),
            kills.select("headshot", kill_participants),
            smoke_throws,
        )
        .groupBy("name")
        .agg(
            count_role("played").alias("n_rounds"),
            *(
                count.alias(rate)
                for count, rate in zip(counts, RATE_COLUMNS, strict=True)
            ),
        )
        .where(col("n_rounds") >= max(min_rounds, 1))
        .select(
            "name",
            *((col(rate) / col("n_rounds")).alias(rate) for rate in RATE_COLUMNS),
        )
    )


def train_styles(rates: DataFrame, model_dir: str, n_styles: int = N_STYLES) -> None:
    """Fit and save the scaler and centroids. Styles are numbered by ascending kill rate."""
    means, stddevs = rates.agg(
        array(*map(avg, RATE_COLUMNS)), array(*map(stddev_pop, RATE_COLUMNS))
    ).first()
    scaler = StyleModel(means, stddevs, centres=[])
    points = rates.select(array(*scaler.scaled_rates()).alias("point"))
    centroids = [row.point for row in points.distinct().take(n_styles + 1)]
    if len(centroids) > n_styles:
        centroids = _fit_best_centroids(points, n_styles)
    save_parameters(
        rates.sparkSession, replace(scaler, centres=sorted(centroids)), model_dir
    )


def _fit_best_centroids(points: DataFrame, n_clusters: int) -> list[list[float]]:
    vectors = points.select(array_to_vector(col("point")).alias("features"))
    models = run_concurrently(
        points.sparkSession,
        lambda seed: KMeans(k=n_clusters, seed=seed).fit(vectors),
        range(N_RESTARTS),
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return [centroid.tolist() for centroid in best_model.clusterCenters()]


def score_styles(rates: DataFrame, model_dir: str) -> DataFrame:
    """Add each player's `style` using the model saved in `model_dir`."""
    model = StyleModel(**load_parameters(rates.sparkSession, model_dir))
    return rates.withColumn("style", model.style())


def query_player_styles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster players into five styles by their kills, headshots, deaths and smokes per round."""
    tables = read_tables(spark, input_dir, "ticks", "kills", "smokes")
    rates = materialize(player_rates(*tables), "player-rates")
    model_dir = new_scratch_path(spark, "style-model")
    train_styles(rates, model_dir)
    return score_styles(rates, model_dir)
