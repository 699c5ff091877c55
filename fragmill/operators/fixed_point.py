"""Fixed-point iteration that solves `value = step(value)` for a table with one value per node."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_prepend,
    col,
    get,
    greatest,
    lit,
    zip_with,
)

from fragmill.runtime import materialize, supersede

# Number of past iterations used for Anderson acceleration.
HISTORY_SIZE = 20


class ConvergenceError(RuntimeError):
    """Raised when an iterative job fails to converge, instead of returning an approximation."""


def solve_fixed_point(
    nodes: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    tolerance: float,
    max_steps: int = 1000,
) -> DataFrame:
    """Iterate until no `value` changes by more than `tolerance` (relative for magnitudes above 1).

    `step` adds a `next_value` column to its input. Every iteration is a Spark job whose result is
    materialized, and plain iteration would take hundreds of them. Each one therefore starts from
    the linear combination of recent results that minimises the residual (Anderson acceleration;
    Walker and Ni, 2011). The history stays in the table; only its inner products are collected.

    The acceleration has no safeguard, which is fine when `step` is a linear contraction. Otherwise,
    use `minimise`.
    """

    def push_history(latest: Column, history_col: str) -> Column:
        return F.slice(array_prepend(history_col, latest), 1, HISTORY_SIZE)

    residual = col("residuals")[0]
    aggregations = [
        F.max(F.abs(residual) / greatest(F.abs("value"), lit(1.0))),
        array(*(F.sum(residual * get("residuals", i)) for i in range(HISTORY_SIZE))),
    ]
    updates = {
        "value": col("next_value"),
        "results": push_history(col("next_value"), "results"),
        "residuals": push_history(col("next_value") - col("value"), "residuals"),
    }

    empty_history = array().cast("array<double>")
    state = nodes.withColumns({"results": empty_history, "residuals": empty_history})
    gram, materialized = np.empty((0, 0)), None
    for _ in range(max_steps):
        next_state = step(state).withColumns(updates).select(*state.columns)
        materialize_fn = (
            materialize if materialized is None else partial(supersede, materialized)
        )
        state = materialized = materialize_fn(next_state, "fixed-point")
        max_change, inner_products = state.agg(*aggregations).first()
        if max_change is None or max_change <= tolerance:
            return state.select(*nodes.columns)
        if not np.isfinite(max_change):
            raise ConvergenceError("The values have run off to infinity")
        gram = _update_gram_matrix(gram, inner_products)
        state = state.withColumn(
            "value", weighted_sum("results", _solve_mixing_weights(gram))
        )
    raise ConvergenceError(
        f"Values still move by more than {tolerance} after {max_steps} steps"
    )


def _update_gram_matrix(
    gram: np.ndarray, inner_products: list[float | None]
) -> np.ndarray:
    """Add the latest residual's inner products to the Gram matrix, evicting the oldest if full."""
    size = min(len(gram) + 1, HISTORY_SIZE)
    updated = np.empty((size, size))
    updated[1:, 1:] = gram[: size - 1, : size - 1]
    updated[0, :] = updated[:, 0] = inner_products[:size]
    return updated


def _solve_mixing_weights(gram: np.ndarray) -> list[float]:
    """Return the weights, summing to 1, that minimise the norm of the combined residual."""
    scale = 1 / np.sqrt(np.diag(gram))
    regularized = gram * np.outer(scale, scale) + 1e-12 * np.eye(len(gram))
    weights = np.linalg.solve(regularized, scale) * scale
    return (weights / weights.sum()).tolist()


def weighted_sum(values: Column | str, weights: list[float]) -> Column:
    """Return the inner product of an array column and a list of weights of the same length."""
    terms = zip_with(values, lit(weights), lambda value, weight: value * weight)
    return aggregate(terms, lit(0.0), lambda acc, term: acc + term)
