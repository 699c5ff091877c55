"""Tests comparing models with simple single-machine baselines on held-out rows."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from fragmill.catalog import named_queries
from fragmill.models.logistic import fit_logistic
from fragmill.models.places import (
    place_examples,
    query_place_model,
    score_places,
    train_places,
)
from fragmill.models.shot_hits import (
    query_shot_hit_model,
    score_shot_hit,
    train_shot_hit,
)
from fragmill.models.smoke_spots import cluster_smoke_spots
from fragmill.models.styles import (
    RATE_COLUMNS,
    query_player_styles,
    score_styles,
    train_styles,
)
from fragmill.models.win_probability import (
    query_live_win_probability,
    score_round_win,
    train_round_win,
)
from tests.support.rows import kill, values, write_telemetry
from tests.support.sql import assert_same_rows, run_reference_sql


class ClassifierSpec(NamedTuple):
    """A classifier's examples query and log loss tolerance relative to a baseline fit on `inputs`."""

    statement: str
    label: str
    prediction: str
    inputs: list[str]
    allowance: float


EQUIPMENT_FEATURES = ["t_equip_value", "ct_equip_value"]
GAME_STATE_FEATURES = ["ct_alive", "t_alive", "planted"]
AIM_FEATURES = ["accuracy_penalty", "flash_duration", "inair", "weapon"]

CLASSIFIER_SPECS = {
    "round_win_model": ClassifierSpec(
        "round_win_examples", "ct_won", "p_ct_win", EQUIPMENT_FEATURES, 0.02
    ),
    "live_win_probability": ClassifierSpec(
        "live_win_examples", "ct_won", "p_ct_win", GAME_STATE_FEATURES, 0.02
    ),
    "shot_hit_model": ClassifierSpec(
        "shot_examples", "hit", "p_hit", AIM_FEATURES, 0.01
    ),
}


def log_loss(labels: pd.Series, probabilities: np.ndarray) -> float:
    return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()


def baseline_log_loss(
    examples: pd.DataFrame, label_col: str, feature_cols: list[str]
) -> float:
    x = pd.get_dummies(examples[feature_cols]).to_numpy(float)
    x = np.column_stack([np.ones(len(x)), (x - x.mean(0)) / x.std(0)])
    held_out = examples.held_out.to_numpy()
    x_train = x[~held_out]
    y_train = examples[label_col][~held_out]
    weights = np.zeros(x.shape[1])
    for _ in range(20):
        p = 1 / (1 + np.exp(-x_train @ weights))
        hessian = x_train.T * (p * (1 - p)) @ x_train + 1e-3 * np.eye(len(weights))
        weights += np.linalg.solve(hessian, x_train.T @ (y_train - p))
    return log_loss(
        examples[label_col][held_out], 1 / (1 + np.exp(-x[held_out] @ weights))
    )


@pytest.mark.parametrize("name", CLASSIFIER_SPECS)
@pytest.mark.parametrize("folder", ["damaged_dir", "medium_dir"])
def test_classifier_log_loss_is_within_tolerance_of_logistic_baseline(
    spark, request, name, folder
):
    input_dir = request.getfixturevalue(folder)
    statement, label_col, prediction_col, feature_cols, tolerance = CLASSIFIER_SPECS[
        name
    ]
    examples = run_reference_sql(statement, input_dir)
    actual = named_queries()[name](spark, input_dir).toArrow()
    assert_same_rows(
        actual.drop([prediction_col]), examples.select(actual.column_names[:-1])
    )

    scored = actual.to_pandas()
    assert scored[prediction_col].between(0, 1, inclusive="neither").all()
    held_out = scored[scored.held_out]
    if len(held_out) >= 500:
        baseline = baseline_log_loss(examples.to_pandas(), label_col, feature_cols)
        assert (
            log_loss(held_out[label_col], held_out[prediction_col])
            <= baseline + tolerance
        )


def test_held_out_labels_do_not_leak_into_saved_model(spark, small_dir, tmp_path):
    examples = spark.createDataFrame(run_reference_sql("round_win_examples", small_dir))
    flipped = examples.withColumn("ct_won", col("ct_won") != col("held_out"))
    new_rounds = spark.createDataFrame(
        [(1000, 25000, "de_unseen"), (25000, 1000, None)],
        "t_equip_value long, ct_equip_value long, map_name string",
    )
    probabilities = []
    for training_df in (examples, flipped):
        train_round_win(training_df, str(tmp_path))
        scored = score_round_win(new_rounds, str(tmp_path))
        probabilities.append([row.p_ct_win for row in scored.collect()])
    assert probabilities[0] == pytest.approx(probabilities[1], abs=1e-9)
    assert probabilities[0][0] > 0.5 > probabilities[0][1]


def test_hit_probabilities_match_weapon_hit_rates_and_skip_invalid_shots(
    spark, tmp_path
):
    shots_per_hit = {"rifle": 2, "pistol": 4, None: 10**6}
    shots = [
        {"tick": 1000 * weapon_index + n, "weapon": weapon, "hit": n % period == 0}
        for weapon_index, (weapon, period) in enumerate(shots_per_hit.items())
        for n in range(1, 401)
    ]
    base_state = {
        "name": "t1",
        "accuracy_penalty": 0.0,
        "flash_duration": 0.0,
        "is_airborne": False,
    }
    invalid_shots = [{"tick": -1}, {"tick": -1}, {"tick": -2, "flash_duration": np.nan}]
    fire_event = {"event_name": "weapon_fire", "user_name": "t1"}
    input_dir = write_telemetry(
        tmp_path,
        event_log=[
            dict(fire_event, tick=s["tick"], weapon=s.get("weapon"))
            for s in shots + invalid_shots
        ],
        player_state=[{**base_state, "tick": s["tick"]} for s in shots]
        + [base_state | s for s in invalid_shots],
        damages=[
            kill("t1", "ct1", tick=s["tick"], dmg_health=9) for s in shots if s["hit"]
        ],
    )
    probabilities = (
        query_shot_hit_model(spark, input_dir).groupBy("weapon", "p_hit").count()
    )
    assert values(probabilities, "weapon", "count", "p_hit") == [
        (weapon, 400, pytest.approx(rate, abs=0.01))
        for weapon, rate in [(None, 0), ("pistol", 0.25), ("rifle", 0.5)]
    ]


def test_high_cardinality_weapon_feature_gets_one_weight_per_category(spark, tmp_path):
    rng = np.random.default_rng(0)
    weapons = np.repeat(np.arange(1200), 100)
    rates = np.where(weapons % 2, 0.1, 0.6)
    shots = pd.DataFrame(
        {"weapon": weapons.astype(str), "hit": rng.random(len(rates)) < rates}
    )
    shots = shots.assign(
        accuracy_penalty=0.0, flash_duration=0.0, inair=False, rate=rates
    )
    examples = spark.createDataFrame(
        pa.table(shots.assign(held_out=shots.index % 5 == 0))
    )
    train_shot_hit(examples, str(tmp_path))
    scored = (
        score_shot_hit(examples.where("held_out"), str(tmp_path)).toArrow().to_pandas()
    )
    assert (
        log_loss(scored.hit, scored.p_hit) <= log_loss(scored.hit, scored.rate) + 0.01
    )


def test_live_win_probability_increases_with_each_enemy_death(spark, tmp_path):
    winners = ["ct", "t", "t"] * 10 + [None]
    kills = [
        kill(None, "t1" if winner == "ct" else "ct1", round_num=round_num, tick=tick)
        for round_num, winner in enumerate(winners)
        for tick in range(6)
    ]
    rounds = [
        {"round_num": round_num, "winner": winner}
        for round_num, winner in enumerate(winners)
    ]
    actual = query_live_win_probability(
        spark, write_telemetry(tmp_path, rounds=rounds, kills=kills)
    )
    assert actual.count() == 30 * 6
    held_out_ct_win = [
        p for _, p in values(actual.where("round_num = 0"), "seq", "p_ct_win")
    ]
    assert held_out_ct_win == sorted(held_out_ct_win) and 0.9 < held_out_ct_win[-1] < 1


@pytest.mark.parametrize(
    "labels", [[True, True], [False, True]], ids=["one_sided", "separable"]
)
def test_probabilities_stay_strictly_between_zero_and_one(spark, labels):
    examples = spark.createDataFrame(list(enumerate(labels)), "x long, label boolean")
    model = fit_logistic(examples, "label", {"x": col("x")})
    extremes = spark.createDataFrame([(-1e9,), (1e9,)], "x double")
    probabilities = values(
        extremes.select(model.chance({"x": col("x")}).alias("p")), "p"
    )
    assert 0 < probabilities[0] and 0.5 < probabilities[1] < 1


def test_place_model_is_at_least_as_accurate_as_nearest_centroid(spark, damaged_dir):
    examples = run_reference_sql("place_examples", damaged_dir).to_pandas()
    is_unseen = examples.held_out | examples.place.isna()
    actual = query_place_model(spark, damaged_dir).toPandas()
    scored = examples[is_unseen].merge(actual, validate="1:1")
    assert len(scored) == len(actual) == is_unseen.sum()

    centroids = (
        examples[~is_unseen].groupby(["map_name", "place"])[["x", "y", "z"]].mean()
    )
    assert set(zip(scored.map_name, scored.predicted_place, strict=True)) <= set(
        centroids.index
    )
    held_out = scored[scored.held_out]
    baseline_correct = 0
    for map_name, rows in held_out.groupby("map_name"):
        offsets = (
            rows[["x", "y", "z"]].to_numpy()[:, None]
            - centroids.loc[map_name].to_numpy()
        )
        nearest = centroids.loc[map_name].index[(offsets**2).sum(2).argmin(1)]
        baseline_correct += (nearest == rows.place).sum()
    assert (held_out.predicted_place == held_out.place).sum() >= baseline_correct > 500


def test_place_prediction_uses_voxel_then_nearest_centroid_on_same_map(
    tables, tmp_path
):
    def make_tick(x, place=None, **columns):
        return {"x": x, "y": 0.0, "z": 0.0, "place": place, **columns}

    ticks = tables.ticks(
        *(make_tick(0.0, "Hall"), make_tick(900.0, "Hall"), make_tick(1000.0, "Yard")),
        *(
            make_tick(901.0),
            make_tick(800.0, ""),
            make_tick(5000.0, "Secret", round_num=10),
            make_tick(0.0, match_key="new"),
        ),
    )
    headers = tables.headers(
        {"map_name": "dust"}, {"match_key": "new", "map_name": "unseen"}
    )
    examples = place_examples(ticks, headers)
    train_places(examples, str(tmp_path))
    scored = score_places(examples.where("seq >= 3"), str(tmp_path))
    actual = values(scored, "seq", "predicted_place")
    assert actual == [(3, "Hall"), (4, "Yard"), (5, "Yard"), (6, None)]


def within_cluster_sum_of_squares(points: np.ndarray, clusters: np.ndarray) -> float:
    members = (points[clusters == cluster] for cluster in set(clusters))
    return sum(((group - group.mean(0)) ** 2).sum() for group in members)


def fit_reference_k_means(points: np.ndarray, seed: int) -> np.ndarray:
    rng = np.random.default_rng(seed)
    centroids = points[[rng.integers(len(points))]]
    while len(centroids) < 5:
        squared_distances = ((points[:, None] - centroids) ** 2).sum(2).min(1)
        centroids = np.vstack(
            [
                centroids,
                rng.choice(points, p=squared_distances / squared_distances.sum()),
            ]
        )
    for _ in range(100):
        clusters = ((points[:, None] - centroids) ** 2).sum(2).argmin(1)
        centroids = np.array(
            [points[clusters == c].mean(0) for c in sorted(set(clusters))]
        )
    return clusters


@pytest.mark.parametrize("folder", ["damaged_dir", "medium_dir"])
def test_style_cluster_inertia_is_close_to_best_of_ten_k_means_runs(
    spark, request, folder
):
    input_dir = request.getfixturevalue(folder)
    actual = query_player_styles(spark, input_dir).toArrow()
    assert_same_rows(
        actual.drop(["style"]), run_reference_sql("player_rates", input_dir)
    )

    rates = actual.select(RATE_COLUMNS).to_pandas().to_numpy()
    styles = actual["style"].to_numpy()
    points = (rates - rates.mean(0)) / rates.std(0)
    best_inertia = min(
        within_cluster_sum_of_squares(points, fit_reference_k_means(points, seed))
        for seed in range(10)
    )
    assert set(styles) == set(range(5))
    assert within_cluster_sum_of_squares(points, styles) <= 1.25 * best_inertia


def test_each_distinct_player_gets_own_style_when_fewer_than_k(spark, tmp_path):
    constant_rates = {rate: [0.3] * 4 for rate in RATE_COLUMNS}
    rates = spark.createDataFrame(
        pa.table({**constant_rates, "kill_rate": [0.9, 0.1, 0.9, 0.5]})
    )
    train_styles(rates, str(tmp_path))
    actual = values(score_styles(rates, str(tmp_path)), "kill_rate", "style")
    assert actual == [(0.1, 0), (0.5, 1), (0.9, 2), (0.9, 2)]


def test_smoke_spots_connect_diagonal_dense_cells_but_not_across_sparse_cells(tables):
    def make_smokes(cell_x, cell_y, n):
        return [{"x": 32.0 * cell_x, "y": 32.0 * cell_y}] * n

    diagonal = [
        smoke for step in range(-1, 39) for smoke in make_smokes(step, -step, 5)
    ]
    smokes = tables.smokes(
        *diagonal, *make_smokes(39, -39, 4), *make_smokes(40, -40, 4796)
    )
    actual = cluster_smoke_spots(smokes, tables.headers({"map_name": "dust"}))
    assert values(actual, "cell_x", "cell_y", "n_cells", "n_smokes", "centre_x") == [
        (-1, 1, 40, 200, 592.0),
        (40, -40, 1, 4796, 1280.0),
    ]
