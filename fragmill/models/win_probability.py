"""Models of the probability that the CT side wins a round, at its start and after each kill.

Each model has a function that builds its examples, a `train_` function that fits and saves it, and
a `score_` function that needs only the saved model. Every fourth round is held out for evaluation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, lit

from fragmill.analytics.outcomes import (
    ALIVE_COLUMNS,
    get_rounds_with_equipment,
    compute_kill_states,
)
from fragmill.functions.game import ROUND_KEY
from fragmill.models.logistic import LogisticModel, fit_logistic
from fragmill.rules import CT
from fragmill.runtime import materialize, new_scratch_path
from fragmill.sources.telemetry import read_tables
from fragmill.tables.matches import with_map_name
from fragmill.tables.rounds import EQUIPMENT_COLUMNS

HOLDOUT_INTERVAL = 4


def _label_and_holdout_columns() -> list[Column]:
    return [
        (col("winner") == CT).alias("ct_won"),
        (col("round_num") % HOLDOUT_INTERVAL == 0).alias("held_out"),
    ]


def round_win_examples(
    rounds: DataFrame, ticks: DataFrame, headers: DataFrame
) -> DataFrame:
    """Build one example per decided round with known equipment; `map_name` may be null."""
    return with_map_name(
        get_rounds_with_equipment(rounds, ticks), headers, "left"
    ).select(*ROUND_KEY, "map_name", *EQUIPMENT_COLUMNS, *_label_and_holdout_columns())


def _equipment_features() -> dict[str, Column]:
    return {column: col(column) for column in EQUIPMENT_COLUMNS}


def train_round_win(examples: DataFrame, model_dir: str) -> None:
    """Fit and save a logistic regression on each side's equipment value and the map."""
    train_df = examples.where("NOT held_out")
    model = fit_logistic(train_df, "ct_won", _equipment_features(), "map_name")
    model.save(examples.sparkSession, model_dir)


def score_round_win(rounds: DataFrame, model_dir: str) -> DataFrame:
    """Add `p_ct_win` to rows with both equipment values and `map_name`."""
    model = LogisticModel.load(rounds.sparkSession, model_dir)
    return model.with_chance(rounds, "p_ct_win", _equipment_features(), "map_name")


def live_win_examples(rounds: DataFrame, kills: DataFrame) -> DataFrame:
    """Build one example per kill in a decided round, from the game state after that kill."""
    return compute_kill_states(rounds, kills).select(
        "match_key",
        "seq",
        "round_num",
        *ALIVE_COLUMNS,
        "planted",
        *_label_and_holdout_columns(),
    )


def _state_features() -> dict[str, Column]:
    ct_alive, t_alive = (greatest(column, lit(0)) for column in ALIVE_COLUMNS)
    return {
        "ct_alive": ct_alive,
        "t_alive": t_alive,
        "planted": col("planted"),
        # A one-player advantage matters more in a 2v1 than in a 5v4.
        "relative_lead": (ct_alive - t_alive) / (ct_alive + t_alive + 1),
    }


def train_live_win(examples: DataFrame, model_dir: str) -> None:
    """Fit and save a logistic regression on the players alive and whether the bomb is planted."""
    model = fit_logistic(examples.where("NOT held_out"), "ct_won", _state_features())
    model.save(examples.sparkSession, model_dir)


def score_live_win(states: DataFrame, model_dir: str) -> DataFrame:
    """Add `p_ct_win` to rows with `ct_alive`, `t_alive` and `planted`."""
    model = LogisticModel.load(states.sparkSession, model_dir)
    return states.withColumn("p_ct_win", model.chance(_state_features()))


def query_round_win_model(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict each round's CT win probability from both sides' equipment and the map."""
    tables = read_tables(spark, input_dir, "rounds", "ticks", "headers")
    examples = materialize(round_win_examples(*tables), "round-examples")
    model_dir = new_scratch_path(spark, "round-win-model")
    train_round_win(examples, model_dir)
    return score_round_win(examples, model_dir).drop("map_name")


def query_live_win_probability(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict the CT win probability after every kill, for win-probability timelines."""
    tables = read_tables(spark, input_dir, "rounds", "kills")
    examples = materialize(live_win_examples(*tables), "state-examples")
    model_dir = new_scratch_path(spark, "live-win-model")
    train_live_win(examples, model_dir)
    return score_live_win(examples, model_dir)
