"""Elastic-net path for logistic regression: which features stay selected as the penalty grows.

Spark ML's solver takes hundreds of passes per penalty to converge on correlated features. With few
features, proximal Newton steps take about ten passes for all penalties together: Spark aggregates
the loss, gradient and Hessian, and the cost of each step depends only on the number of columns.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrant.operators.classifiers import L1_SHARE, PENALTIES
from quadrant.operators.moments import sum_over_rows
from quadrant.operators.scaling import Scaler
from quadrant.sources.tables import create_local_dataframe
from quadrant.sources.workspace import cached

MAX_PASSES = 200

_PATH_SCHEMA = "penalty double, term string, coefficient double, objective double"
_MAX_INNER_STEPS = 5000


def fit_regularisation_path(
    df: DataFrame,
    features: Sequence[str],
    penalties: Sequence[float] = PENALTIES,
    tolerance: float = 1e-6,
) -> DataFrame:
    """Return ``(penalty, term, coefficient, objective)`` fitted on standardised features.

    A fit converges when a further step would improve it by less than ``tolerance`` times its
    objective. The result is empty unless both labels occur.
    """
    terms = [*features, "intercept"]
    scaled = Scaler.standard(df, features).apply(df)
    with cached(
        scaled.select(*features, F.lit(1.0).alias("intercept"), "label")
    ) as design:
        positive_rate = design.agg(F.avg("label")).first()[0] or 0.0
        fits = [
            _FitState(penalty, len(terms))
            for penalty in penalties
            if 0 < positive_rate < 1
        ]
        _fit_until_converged(design, fits, tolerance)
    path = [
        (fit.penalty, term, weight, fit.objective)
        for fit in fits
        for term, weight in zip(terms, fit.weights)
    ]
    return create_local_dataframe(df.sparkSession, path, _PATH_SCHEMA)


class _FitState:
    """Solver state for one penalty: the best ``weights`` so far and the next ``trial`` point."""

    def __init__(self, penalty: float, n_terms: int):
        self.penalty = penalty
        term_penalties = np.append(np.full(n_terms - 1, penalty), 0.0)
        self._l1 = L1_SHARE * term_penalties
        self._l2 = (1 - L1_SHARE) * term_penalties
        self.weights = self.trial = np.zeros(n_terms)
        self.objective = self.possible_gain = np.inf

    def advance(self, loss: float, gradient: np.ndarray, curvature: np.ndarray) -> None:
        """Accept the trial point and propose a Newton step, or halve a step that overshot."""
        w = self.trial
        objective = loss + self._l1 @ np.abs(w) + self._l2 @ w**2 / 2
        if objective > self.objective:
            self.trial = (self.weights + w) / 2
            return
        gradient = gradient + self._l2 * w
        curvature = curvature + np.diag(self._l2)
        self.weights, self.objective = w, objective
        self.trial = _solve_lasso(w, gradient, curvature, self._l1)
        self.possible_gain = gradient @ (w - self.trial) + self._l1 @ (
            abs(w) - abs(self.trial)
        )


def _fit_until_converged(
    design: DataFrame, fits: list[_FitState], tolerance: float
) -> None:
    for _ in range(MAX_PASSES):
        fits = [fit for fit in fits if fit.possible_gain >= tolerance * fit.objective]
        if not fits:
            return
        trials = np.array([fit.trial for fit in fits])
        sums = sum_over_rows(design, design.columns, partial(_loss_sums, trials=trials))
        for fit, totals in zip(fits, sums.reshape(len(fits), -1)):
            means = totals[1:] / totals[0]
            derivatives = means[1:].reshape(-1, trials.shape[1])
            fit.advance(
                loss=means[0], gradient=derivatives[0], curvature=derivatives[1:]
            )
    raise ArithmeticError(
        f"the elastic-net path did not converge in {MAX_PASSES} passes"
    )


def _loss_sums(block: np.ndarray, trials: np.ndarray) -> np.ndarray:
    """Return the row count and the summed log loss, gradient and Hessian for each trial point."""
    x, label = block[:, :-1], block[:, -1]
    sums = []
    for log_odds in trials @ x.T:
        softplus = np.logaddexp(0, log_odds)
        probability = np.exp(log_odds - softplus)
        hessian = x.T * (probability * (1 - probability)) @ x
        loss = (softplus - label * log_odds).sum()
        sums.append(
            np.hstack([len(x), loss, (probability - label) @ x, hessian.ravel()])
        )
    return np.array(sums)


def _solve_lasso(
    start: np.ndarray, gradient: np.ndarray, curvature: np.ndarray, l1: np.ndarray
) -> np.ndarray:
    """Minimise an L1-penalised quadratic around ``start`` by accelerated proximal gradient."""
    scale = np.sqrt(np.diag(curvature))
    min_eigval, *_, max_eigval = np.linalg.eigvalsh(curvature / np.outer(scale, scale))
    step_size = 1 / (max_eigval * scale**2)
    momentum = 2 / (1 + np.sqrt(max(min_eigval, 0) / max_eigval)) - 1
    current = lookahead = start
    for _ in range(_MAX_INNER_STEPS):
        updated = lookahead - step_size * (gradient + curvature @ (lookahead - start))
        previous = current
        current = updated - updated.clip(-step_size * l1, step_size * l1)
        if np.abs(current - lookahead).max() < 1e-10:
            break
        lookahead = current + momentum * (current - previous)
    return current
