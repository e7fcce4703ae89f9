"""Newton's method for fitting many binary linear classifiers in shared passes over the data.

Every row belongs to a cohort, and each model assigns each cohort a weight and a target of -1 or 1.
One pass sums the loss, gradient and Hessian of all models. Fitting takes one or two dozen passes
in total, whereas a quasi-Newton solver takes several times as many for each model.

A model's parameter vector holds its coefficients followed by its intercept.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from tabulon.functions.vectors import as_matrix
from tabulon.learning.base import TrainingData
from tabulon.learning.layout import to_dense
from tabulon.learning.passes import sum_over_batches
from tabulon.runtime import cached

_MIN_SMOOTHING = 0.01
_VALUES_PER_CHUNK = 200_000
_COORDINATE_SWEEPS = 200

log = logging.getLogger(__name__)

# Maps margins and a smoothing parameter to the loss, its negative first derivative and its second derivative.
LossFn = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def hinge_loss(
    margin: np.ndarray, rounding: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute ``max(0, 1 - margin)`` with hyperbolic smoothing controlled by ``rounding``."""
    radius = np.sqrt((1 - margin) ** 2 + rounding**2)
    loss = (1 - margin + radius) / 2
    return loss, loss / radius, rounding**2 / (2 * radius * radius * radius)


def log_loss(
    margin: np.ndarray, _: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute ``log(1 + exp(-margin))``, which needs no smoothing."""
    loss = np.logaddexp(0, -margin)
    error_prob = -np.expm1(-loss)
    return loss, error_prob, error_prob * (1 - error_prob)


@dataclass(frozen=True)
class Cohorts:
    """Each row's cohort index, and matrices with one row per cohort and one column per model.

    ``sides`` holds the targets (-1 or 1), ``weights`` the training weights, and ``watched`` the evaluation
    weights used for the reported accuracy.
    """

    of_row: Column
    sides: np.ndarray
    weights: np.ndarray
    watched: np.ndarray | float = 0.0


@dataclass(frozen=True)
class NewtonSolver:
    """Minimizes the mean ``loss`` plus the penalties ``alpha / 2 * sum(w**2)`` and ``lasso * sum|w|``.

    Either penalty may vary per model. A step that increases the loss is shortened by backtracking. The smoothing
    parameter ``rounding`` decreases as a model nears its optimum, and the model converges once the predicted relative
    decrease in loss is below ``tolerance``. A warning is logged if any model has not converged after ``passes`` passes.
    """

    loss: LossFn
    alpha: float | np.ndarray
    tolerance: float
    passes: int
    rounding: float = _MIN_SMOOTHING
    lasso: float | np.ndarray = 0.0

    def planes(self, examples: TrainingData, cohorts: Cohorts) -> np.ndarray:
        """Fit all models and return their final parameter vectors."""
        *_, (params, _) = self.descend(examples, cohorts)
        return params

    def descend(
        self, examples: TrainingData, cohorts: Cohorts
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """After each pass, yield every model's best parameters so far and its accuracy on the evaluation cohorts."""
        cohort_matrices = np.stack(
            np.broadcast_arrays(cohorts.sides, cohorts.weights, cohorts.watched)
        )
        num_models = cohort_matrices.shape[2]
        identity = np.eye(examples.width + 1)
        penalty_mask = np.tile(1 - identity[-1], (num_models, 1))
        l2_penalty, l1_penalty = (
            np.reshape(penalty, (-1, 1)) * penalty_mask
            for penalty in (self.alpha, self.lasso)
        )
        params, steps = np.zeros((2, num_models, examples.width + 1))
        losses = np.full(num_models, np.inf)
        accuracies = np.zeros(num_models)
        rounding = np.full(num_models, self.rounding)
        active = np.arange(num_models)
        dense_df = to_dense(examples.for_models(num_models), examples.width)
        cohort_df = dense_df.select(
            "features", "weight", cohorts.of_row.cast("int").alias("cohort")
        )
        with cached(cohort_df) as df:
            for _ in range(self.passes):
                candidate = params[active] + steps[active]
                loss, gradient, hessian, accuracy = self._measure(
                    df, candidate, rounding[active], cohort_matrices[..., active]
                )
                ridge, lasso = l2_penalty[active], l1_penalty[active]
                loss = loss + (ridge * candidate**2 / 2 + lasso * abs(candidate)).sum(
                    axis=1
                )
                gradient = gradient + ridge * candidate
                step = _compute_newton_step(
                    candidate,
                    gradient,
                    hessian + (ridge[:, None] + 1e-10) * identity,
                    lasso,
                )
                loss_change = step * gradient + lasso * (
                    abs(candidate + step) - abs(candidate)
                )
                predicted_decrease = -loss_change.sum(axis=1) / np.maximum(loss, 0.01)

                improved = loss <= losses[active] * (1 + 1e-12)
                accepted = active[improved]
                steps[active] /= 3
                params[accepted], steps[accepted] = candidate[improved], step[improved]
                losses[accepted], accuracies[accepted] = (
                    loss[improved],
                    accuracy[improved],
                )
                converged = (
                    improved
                    & (rounding[active] <= _MIN_SMOOTHING)
                    & (predicted_decrease < self.tolerance)
                )
                near_optimum = active[improved & (predicted_decrease < 0.1)]
                rounding[near_optimum] = np.maximum(
                    rounding[near_optimum] / 4, _MIN_SMOOTHING
                )
                yield params, accuracies
                if not len(active := active[~converged]):
                    return
        log.warning(
            "%d of %d linear models did not converge in %d passes",
            len(active),
            num_models,
            self.passes,
        )

    def _measure(
        self,
        df: DataFrame,
        params: np.ndarray,
        rounding: np.ndarray,
        cohort_matrices: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Compute each model's mean loss, gradient, Hessian and evaluation accuracy."""
        num_models, num_params = params.shape
        chunk_rows = max(
            64,
            _VALUES_PER_CHUNK
            // max(num_models, num_params * min(num_models, num_params)),
        )
        loss_fn = self.loss

        def aggregate_chunk(chunk: pa.RecordBatch) -> np.ndarray:
            x = np.column_stack((as_matrix(chunk["features"]), np.ones(len(chunk))))
            y, train_weight, eval_weight = cohort_matrices[
                :, chunk["cohort"].to_numpy()
            ]
            row_weight = chunk["weight"].to_numpy()
            margin = y * (x @ params.T)
            loss, neg_slope, curvature = (
                train_weight * term for term in loss_fn(margin, rounding)
            )
            weighted_x = x * row_weight[:, None]
            if num_models < num_params:
                hessian = (curvature[:, :, None] * x[:, None]).reshape(
                    len(x), -1
                ).T @ weighted_x
            else:
                hessian = curvature.T @ (x[:, :, None] * weighted_x[:, None]).reshape(
                    len(x), -1
                )
            totals = [
                row_weight @ term
                for term in (
                    train_weight,
                    eval_weight,
                    eval_weight * (margin > 0),
                    loss,
                )
            ]
            return np.column_stack(
                (
                    *totals,
                    -(y * neg_slope).T @ weighted_x,
                    hessian.reshape(num_models, -1),
                )
            )

        def aggregate_batch(batch: pa.RecordBatch) -> np.ndarray:
            return sum(
                aggregate_chunk(batch.slice(start, chunk_rows))
                for start in range(0, len(batch), chunk_rows)
            )

        sums = sum_over_batches(
            df, aggregate_batch, (num_models, 4 + num_params + num_params * num_params)
        )
        train_weight, eval_weight = np.maximum(sums[:, :2], 1e-300).T
        loss, gradient, hessian = np.split(
            sums[:, 3:] / train_weight[:, None], [1, 1 + num_params], axis=1
        )
        return (
            loss[:, 0],
            gradient,
            hessian.reshape(num_models, num_params, num_params),
            sums[:, 2] / eval_weight,
        )


def _compute_newton_step(
    params: np.ndarray, gradient: np.ndarray, hessian: np.ndarray, lasso: np.ndarray
) -> np.ndarray:
    """Return the step minimizing each model's quadratic approximation, using coordinate descent under an L1 penalty."""
    step = -np.linalg.solve(hessian, gradient[..., None])[..., 0]
    if (has_l1 := lasso.any(axis=1)).any():
        new_params = params[has_l1]
        grad = gradient[has_l1]
        hess = hessian[has_l1]
        lasso = lasso[has_l1]
        for j in np.tile(np.arange(params.shape[1]), _COORDINATE_SWEEPS):
            rho = new_params[:, j] * hess[:, j, j] - grad[:, j]
            new_value = (
                np.sign(rho) * np.maximum(abs(rho) - lasso[:, j], 0) / hess[:, j, j]
            )
            grad += hess[:, j] * (new_value - new_params[:, j])[:, None]
            new_params[:, j] = new_value
        step[has_l1] = new_params - params[has_l1]
    return step
