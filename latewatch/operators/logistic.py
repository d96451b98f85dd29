"""Unregularized logistic regression using Newton's method, fitting multiple groups in the same passes.

Each pass is a single aggregation of the loss, gradient and Hessian, and about seven passes
reach machine precision. Unlike MLlib's solvers, this one reports when there is no unique finite minimum.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from latewatch.functions.risk import log_loss

_MOST_PASSES = 100
_MIN_STEP_SIZE = 1e-7
_MAX_CONDITION_NUMBER = 1e12


@dataclass(frozen=True)
class LogisticFit:
    """Fit result. `weights` starts with the intercept; it and `log_loss` are None without a unique finite minimum."""

    n_rows: int
    weights: tuple[float, ...] | None = None
    log_loss: float | None = None


class _NewtonSolver:
    """Newton solver for one group. Terms are standardized to keep the Hessian well scaled."""

    def __init__(self, profile: Row) -> None:
        self.n_rows = profile["n_rows"]
        self.means = np.array(profile["means"])
        self.deviations = np.array(profile["deviations"])
        self.weights = np.zeros(len(self.means) + 1)
        self._step = np.zeros_like(self.weights)
        self._lowest_loss = math.inf
        self.result: LogisticFit | None = None
        if not (0 < profile["n_late"] < self.n_rows and all(profile["varies"])):
            self.result = LogisticFit(self.n_rows)

    def advance(self, loss: float, gradient: np.ndarray, hessian: np.ndarray) -> None:
        if not loss <= self._lowest_loss * (1 + 1e-10):
            self._step /= 2
            self.weights -= self._step
            return
        self._lowest_loss = loss
        is_separable = loss * self.n_rows < math.log(2) / 2
        if is_separable or np.linalg.cond(hessian) > _MAX_CONDITION_NUMBER:
            self.result = LogisticFit(self.n_rows)
            return
        self._step = np.linalg.solve(hessian, gradient)
        self.weights += self._step
        if np.abs(self._step).max() < _MIN_STEP_SIZE * max(
            1.0, np.abs(self.weights).max()
        ):
            coefficients = self.weights[1:] / self.deviations
            intercept = float(self.weights[0] - coefficients @ self.means)
            self.result = LogisticFit(
                self.n_rows, (intercept, *coefficients.tolist()), loss
            )


def _group_lookup_sql(values: dict[int, float]) -> str:
    """Return a SQL expression that looks up the row's `group_no` in `values`."""
    entries = (
        f"{float(values.get(group_no, 1.0))!r}D" for group_no in range(max(values) + 1)
    )
    return f"array({', '.join(entries)})[group_no]"


def _compute_derivatives(
    rows: DataFrame, terms: Sequence[str], solvers: dict[int, _NewtonSolver]
) -> list[Row]:
    n_weights = len(terms) + 1

    def lookup(field: str, i: int) -> str:
        return _group_lookup_sql(
            {
                group_no: getattr(solver, field)[i]
                for group_no, solver in solvers.items()
            }
        )

    standardized = (
        f"(`{term}` - {lookup('means', i)}) / {lookup('deviations', i)} as x{i + 1}"
        for i, term in enumerate(terms)
    )
    gradient = (f"sum((label - p) * x{i})" for i in range(n_weights))
    hessian = (
        f"sum(p * (1 - p) * x{i} * x{j})"
        for i, j in combinations_with_replacement(range(n_weights), 2)
    )
    return (
        rows.filter(F.col("group_no").isin(list(solvers)))
        .selectExpr("group_no", "label", "1D as x0", *standardized)
        .selectExpr(
            "*",
            " + ".join(f"{lookup('weights', i)} * x{i}" for i in range(n_weights))
            + " as z",
        )
        .selectExpr("*", "1 / (1 + exp(-z)) as p")
        .groupBy("group_no")
        .agg(
            F.avg(log_loss(F.col("z"), F.col("label"))).alias("loss"),
            F.expr(f"array({', '.join(gradient)}) as gradient"),
            F.expr(f"array({', '.join(hessian)}) as hessian"),
        )
        .collect()
    )


def fit_logistic(rows: DataFrame, terms: Sequence[str]) -> dict[int, LogisticFit]:
    """Regress `label` on the `terms` columns and an intercept for each `group_no` present, a small integer.

    `rows` is scanned once per pass, so it should be materialized.
    """
    profiles = rows.groupBy("group_no").agg(
        F.count("*").alias("n_rows"),
        F.sum("label").alias("n_late"),
        F.array(*map(F.avg, terms)).alias("means"),
        F.array(*map(F.stddev_pop, terms)).alias("deviations"),
        F.array(*(F.min(term) < F.max(term) for term in terms)).alias("varies"),
    )
    solvers = {
        profile["group_no"]: _NewtonSolver(profile) for profile in profiles.collect()
    }
    upper_triangle = np.triu_indices(len(terms) + 1)
    for _ in range(_MOST_PASSES):
        unconverged = {
            group_no: solver
            for group_no, solver in solvers.items()
            if solver.result is None
        }
        if not unconverged:
            break
        for stats in _compute_derivatives(rows, terms, unconverged):
            hessian = np.zeros((len(terms) + 1,) * 2)
            hessian[upper_triangle] = hessian.T[upper_triangle] = stats["hessian"]
            solvers[stats["group_no"]].advance(
                stats["loss"], np.array(stats["gradient"]), hessian
            )
    if unconverged := [
        group_no for group_no, solver in solvers.items() if solver.result is None
    ]:
        raise ArithmeticError(
            f"the logistic fit of the groups {unconverged} didn't settle in {_MOST_PASSES} passes"
        )
    return {group_no: solver.result for group_no, solver in solvers.items()}
