"""Binary linear classifiers with a configurable loss and penalty, cross-validated in shared passes over the data."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from tabulon.learning.base import TrainingData, FittedModel, Learner
from tabulon.learning.hinge import count_positive_calls, plane_classifier
from tabulon.learning.newton import Cohorts, NewtonSolver, hinge_loss, log_loss
from tabulon.learning.selection import FoldScores, SearchResult, best_score_index
from tabulon.runtime import map_concurrently

_LOSSES = {"hinge": hinge_loss, "log_loss": log_loss}
# Weights of the L2 term ``sum(w**2) / 2`` and the L1 term ``sum|w|`` for each penalty.
_PENALTIES = {
    "none": (0.0, 0.0),
    "l2": (1.0, 0.0),
    "l1": (0.0, 1.0),
    "elasticnet": (0.85, 0.15),
}


@dataclass(frozen=True)
class PenalizedClassifier(Learner):
    """Linear classifier minimizing the mean ``loss``, weighted by ``class_weights``, plus ``alpha * penalty``."""

    loss: Literal["hinge", "log_loss"] = "hinge"
    penalty: Literal["none", "l2", "l1", "elasticnet"] = "l2"
    alpha: float = 1e-4
    class_weights: tuple[float, float] = (1.0, 1.0)

    def __post_init__(self) -> None:
        if self.loss not in _LOSSES or self.penalty not in _PENALTIES:
            raise ValueError(
                f"choose a loss from {list(_LOSSES)} and a penalty from {list(_PENALTIES)}"
            )

    def _fit(self, data: TrainingData) -> FittedModel:
        return plane_classifier(
            _fit_coefficients([self], data, F.lit(0), np.ones((1, 1)))[0, 0]
        )


def search_in_shared_passes(
    candidates: Sequence[PenalizedClassifier], data: TrainingData, num_folds: int
) -> SearchResult:
    """Cross-validate on the ``fold`` column and refit the candidate with the best class 1 F1 (the first on ties).

    Fits with the same loss, on each training split and on the full dataset, share the passes of one Newton solver run.
    """
    train_mask = np.column_stack([1 - np.eye(num_folds), np.ones(num_folds)])
    indices_by_loss = [
        [i for i, candidate in enumerate(candidates) if candidate.loss == loss]
        for loss in _LOSSES
    ]
    coefficients = np.zeros((len(candidates), num_folds + 1, data.width + 1))

    def fit_group(indices: list[int]) -> None:
        coefficients[indices] = _fit_coefficients(
            [candidates[i] for i in indices], data, F.col("fold"), train_mask
        )

    def compute_fold_f1(fold: int) -> np.ndarray:
        held_out = data.where(F.col("fold") == fold)
        false_positives, true_positives = count_positive_calls(
            held_out, coefficients[:, fold]
        ).T
        return (
            2
            * true_positives
            / np.maximum(true_positives + false_positives + held_out.sizes.get(1, 0), 1)
        )

    map_concurrently(data.spark, fit_group, filter(None, indices_by_loss))
    scores = [
        FoldScores(f1)
        for f1 in np.transpose(
            map_concurrently(data.spark, compute_fold_f1, range(num_folds))
        ).tolist()
    ]
    best_index = best_score_index(fold_scores.mean for fold_scores in scores)
    return SearchResult(
        candidates,
        scores,
        best_index,
        plane_classifier(coefficients[best_index, num_folds]),
    )


def _fit_coefficients(
    learners: Sequence[PenalizedClassifier],
    data: TrainingData,
    fold: Column,
    train_mask: np.ndarray,
) -> np.ndarray:
    """Fit a coefficient vector for each learner and each column of ``train_mask``.

    ``train_mask`` has one row per fold. All learners must use the same loss.
    """
    if data.classes != 2:
        raise ValueError("a penalized classifier takes two classes")
    num_folds, num_fits = train_mask.shape
    class_weights = np.transpose([learner.class_weights for learner in learners])
    weights = np.einsum("cl,fs->fcls", class_weights, train_mask).reshape(
        2 * num_folds, -1
    )
    cohorts = Cohorts(
        2 * fold + F.col("label"), np.tile([[-1], [1]], (num_folds, 1)), weights
    )
    l2, l1 = np.repeat(
        [learner.alpha * np.array(_PENALTIES[learner.penalty]) for learner in learners],
        num_fits,
        axis=0,
    ).T
    solver = NewtonSolver(
        _LOSSES[learners[0].loss], l2, tolerance=1e-5, passes=80, rounding=1.0, lasso=l1
    )
    return solver.planes(data, cohorts).reshape(len(learners), num_fits, -1)
