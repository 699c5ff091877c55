"""Expected hits: the probability that a shot damages an enemy, given the weapon and aim state."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from fragmill.analytics.weapons import with_hit_flag
from fragmill.functions.geometry import is_finite
from fragmill.models.logistic import LogisticModel, fit_logistic
from fragmill.operators.joins import merge_join
from fragmill.rules import WEAPON_FIRE
from fragmill.runtime import materialize, new_scratch_path
from fragmill.sources.events import filter_events_by_name
from fragmill.sources.telemetry import read_tables
from fragmill.tables.shots import ACTION_KEY, get_aim_state

# Shots on every fifth tick are held out of training for evaluation.
HOLDOUT_INTERVAL = 5

AIM_COLUMNS = ("accuracy_penalty", "flash_duration", "inair")


def shot_examples(
    event_log: DataFrame, player_state: DataFrame, damages: DataFrame
) -> DataFrame:
    """Build one example per shot whose shooter has a unique, complete state row on that tick."""
    valid_states = (
        get_aim_state(player_state)
        .groupBy(*ACTION_KEY)
        .agg(
            count("*").alias("n_states"),
            *(F.max(name).alias(name) for name in AIM_COLUMNS),
        )
        .where((col("n_states") == 1) & col("inair").isNotNull())
        .where(is_finite(col("accuracy_penalty"), col("flash_duration")))
    )
    shots_with_state = merge_join(
        filter_events_by_name(event_log, WEAPON_FIRE), valid_states, ACTION_KEY
    )
    held_out = (col("tick") % HOLDOUT_INTERVAL == 0).alias("held_out")
    return with_hit_flag(shots_with_state, damages).select(
        "match_key", "seq", "user_name", "weapon", *AIM_COLUMNS, "hit", held_out
    )


def _aim_features() -> dict[str, Column]:
    return {name: col(name) for name in AIM_COLUMNS}


def train_shot_hit(examples: DataFrame, model_dir: str) -> None:
    """Fit a logistic regression on the aim state and weapon, and save it to `model_dir`."""
    model = fit_logistic(
        examples.where("NOT held_out"), "hit", _aim_features(), "weapon"
    )
    model.save(examples.sparkSession, model_dir)


def score_shot_hit(shots: DataFrame, model_dir: str) -> DataFrame:
    """Add `p_hit` to rows with a `weapon` and an aim state, such as the warehouse's `shots`."""
    model = LogisticModel.load(shots.sparkSession, model_dir)
    return model.with_chance(shots, "p_hit", _aim_features(), "weapon")


def query_shot_hit_model(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict each shot's hit probability, for comparing actual and expected hits."""
    tables = read_tables(spark, input_dir, "event_log", "player_state", "damages")
    examples = materialize(shot_examples(*tables), "shot-examples")
    model_dir = new_scratch_path(spark, "shot-hit-model")
    train_shot_hit(examples, model_dir)
    return score_shot_hit(examples, model_dir).drop(*AIM_COLUMNS)
