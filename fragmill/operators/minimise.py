"""Minimise a smooth convex loss over a table with one value per node."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_prepend,
    col,
    concat,
    get,
    posexplode,
    transform,
)

from fragmill.operators.fixed_point import ConvergenceError, weighted_sum
from fragmill.runtime import materialize, delete_materialized

# Number of past steps kept in the L-BFGS history.
HISTORY_SIZE = 10

# A relative increase in the loss up to this size is treated as floating-point rounding error.
ROUNDING_TOLERANCE = 1e-12


def minimise(
    nodes: DataFrame,
    evaluate: Callable[[DataFrame], DataFrame],
    tolerance: float,
    max_steps: int = 1000,
) -> DataFrame:
    """Optimise each node's `value` until no gradient exceeds `tolerance` times its curvature.

    `evaluate` adds each row's contribution to the `loss`, and the `gradient` and positive
    `curvature` of the total loss with respect to the row's value. The method is L-BFGS,
    preconditioned by the curvatures. A backtracking line search rejects and shortens any step that
    increases the loss, so it cannot diverge. The history stays in the table; only its inner
    products are collected.
    """

    def push_history(latest: Column, history_col: str) -> Column:
        return F.slice(array_prepend(history_col, latest), 1, HISTORY_SIZE).alias(
            history_col
        )

    def apply_step(state: DataFrame, step: Column) -> DataFrame:
        trial = state.select(
            *nodes.columns,
            push_history(step, "steps"),
            "changes",
            col("gradient").alias("before"),
        )
        evaluated = evaluate(trial.withColumn("value", col("value") + col("steps")[0]))
        gradient_diffs = push_history(col("gradient") - col("before"), "changes")
        return materialize(
            evaluated.withColumn("changes", gradient_diffs).drop("before"), "descent"
        )

    empty_history = array().cast("array<double>")
    initial_state = nodes.withColumns(
        {"steps": empty_history, "changes": empty_history}
    )
    state = materialize(evaluate(initial_state), "descent")
    loss, max_scaled_gradient, inner_products = _compute_iteration_stats(state)
    step_size = 0.5
    for _ in range(max_steps):
        if max_scaled_gradient <= tolerance:
            return state.select(*nodes.columns)
        trial = apply_step(state, -step_size * _lbfgs_direction(inner_products))
        trial_stats = _compute_iteration_stats(trial)
        if trial_stats[0] <= loss + ROUNDING_TOLERANCE * abs(loss):
            state, trial, step_size = trial, state, 1.0
            loss, max_scaled_gradient, inner_products = trial_stats
        else:
            step_size /= 4
        delete_materialized(trial)
    raise ConvergenceError(
        f"Gradients still exceed {tolerance} after {max_steps} steps"
    )


def _gradient_history() -> Column:
    return array_prepend("changes", col("gradient"))


def _compute_iteration_stats(state: DataFrame) -> tuple[float, float, np.ndarray]:
    """Return the loss, the largest scaled gradient and the inner products for `_lbfgs_direction`.

    The matrix columns correspond to the gradient and its past differences. The rows correspond to
    the past steps, followed by the column vectors divided by the curvature.
    """
    scaled = transform(
        _gradient_history(), lambda gradient: gradient / col("curvature")
    )
    inner_products = [
        F.sum(col("factor") * get(_gradient_history(), i))
        for i in range(HISTORY_SIZE + 1)
    ]
    totals = (
        state.select("*", posexplode(concat("steps", scaled)).alias("row", "factor"))
        .groupBy("row")
        .agg(
            F.sum("loss").alias("loss"),
            F.max(F.abs("gradient") / col("curvature")).alias("steepness"),
            array_compact(array(*inner_products)).alias("products"),
        )
    )
    rows = sorted(totals.collect())
    if not rows:
        return 0.0, 0.0, np.empty((0, 0))
    return rows[0].loss, rows[0].steepness, np.array([row.products for row in rows])


def _lbfgs_direction(inner_products: np.ndarray) -> Column:
    """Run the L-BFGS two-loop recursion on the coefficients of the stored vectors."""
    n_steps = inner_products.shape[1] - 1
    step_dots = inner_products[:n_steps]
    scaled_dots = inner_products[n_steps:]
    grad_coeffs = np.eye(n_steps + 1)[0]
    step_coeffs = np.zeros(n_steps)
    valid_indices = [i for i in range(n_steps) if step_dots[i, i + 1] > 0]
    for i in valid_indices:
        grad_coeffs[i + 1] = -(step_dots[i] @ grad_coeffs) / step_dots[i, i + 1]
    for i in reversed(valid_indices):
        projection = (
            scaled_dots[i + 1] @ grad_coeffs + step_dots[:, i + 1] @ step_coeffs
        )
        step_coeffs[i] = -grad_coeffs[i + 1] - projection / step_dots[i, i + 1]
    direction = weighted_sum(_gradient_history(), grad_coeffs.tolist()) / col(
        "curvature"
    )
    return (
        direction + weighted_sum("steps", step_coeffs.tolist())
        if n_steps
        else direction
    )
