"""Hyperparameter selection by cross-validation."""

from __future__ import annotations

import logging
import operator
from collections import ChainMap, defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import pairwise, product
from statistics import fmean, pstdev
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulon.learning.base import TrainingData, FittedModel, Learner
from tabulon.learning.ensembles import predictions_by_member
from tabulon.learning.metrics import compute_scores
from tabulon.learning.moments import cohort_moments
from tabulon.operators.ordering import with_row_index
from tabulon.operators.sampling import fold_ends
from tabulon.runtime import map_concurrently

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FoldScores:
    """Per-fold validation (``held_out``) and training (``fitted``) scores. Aggregates skip undefined scores.

    ``findings`` holds the result of the ``inspect`` callback for each fold's model.
    """

    held_out: Sequence[float | None]
    fitted: Sequence[float | None] = ()
    findings: Sequence[Any] = ()

    @property
    def mean(self) -> float | None:
        return _aggregate_non_null(fmean, self.held_out)

    @property
    def deviation(self) -> float | None:
        return _aggregate_non_null(pstdev, self.held_out)

    @property
    def fitted_mean(self) -> float | None:
        return _aggregate_non_null(fmean, self.fitted)


def _aggregate_non_null(agg_fn, scores: Sequence[float | None]) -> float | None:
    non_null_scores = [score for score in scores if score is not None]
    return agg_fn(non_null_scores) if non_null_scores else None


def best_score_index(scores: Iterable[float | None]) -> int:
    """Return the index of the highest score, choosing the first on ties."""
    filled_scores = [float("-inf") if score is None else score for score in scores]
    return filled_scores.index(max(filled_scores))


def expand_grid(learner: Learner, **choices: Sequence[Any]) -> list[Learner]:
    """Return a copy of the learner for each parameter combination, with the first parameter varying slowest."""
    return [
        replace(learner, **dict(zip(choices, values)))
        for values in product(*choices.values())
    ]


@dataclass(frozen=True)
class SearchResult:
    """Every candidate's scores, the index of the ``best`` candidate, and its ``model`` refitted on all rows."""

    candidates: Sequence[Learner]
    scores: Sequence[FoldScores]
    best: int
    model: FittedModel


def cross_validate(
    candidates: Sequence[Learner],
    data: TrainingData,
    num_folds: int,
    metric: str,
    error_score: float | None = None,
    score_fitted: bool = False,
    inspect: Callable[[FittedModel], Any] = lambda model: None,
) -> list[FoldScores]:
    """Evaluate each candidate by ``metric`` on each held-out ``fold``, after training on the remaining folds.

    Models fitted together are evaluated in a single scan, which includes the training rows if ``score_fitted``
    is set. If ``error_score`` is given, a failed fit receives that score instead of aborting the run.
    """
    train_sets = [data.where(F.col("fold") != fold) for fold in range(num_folds)]
    indices_by_family = defaultdict(list)
    for i, candidate in enumerate(candidates):
        indices_by_family[repr(candidate.family)].append(i)

    def evaluate_models(models: list[FittedModel], fold: int) -> list[tuple]:
        df = data.rows.withColumn("held", F.col("fold") == fold)
        unique_models = list(dict.fromkeys(models))
        predictions_df = predictions_by_member(
            df if score_fitted else df.where("held"), unique_models
        )
        score_rows = compute_scores(
            data.classes, predictions_df, ["member", "held"]
        ).collect()
        scores = {(row.member, row.held): row[metric] for row in score_rows}
        results = [
            (scores.get((i, True)), scores.get((i, False)), inspect(model))
            for i, model in enumerate(unique_models)
        ]
        return [results[unique_models.index(model)] for model in models]

    def run_trial(job: tuple[list[int], int]) -> dict[tuple[int, int], tuple]:
        indices, fold = job
        learners = [candidates[i] for i in indices]
        try:
            results = evaluate_models(
                learners[0].fit_family(learners, train_sets[fold]), fold
            )
        except Exception:
            if error_score is None:
                raise
            if len(indices) > 1:
                return dict(ChainMap(*(run_trial(([i], fold)) for i in indices)))
            log.warning("%s failed on fold %d", learners, fold, exc_info=True)
            results = [(error_score, error_score, None)] * len(indices)
        return {(i, fold): result for i, result in zip(indices, results)}

    # Grids list their most expensive settings last. Start those first to avoid stragglers.
    jobs = product(reversed(indices_by_family.values()), range(num_folds))
    trial_results = ChainMap(*map_concurrently(data.spark, run_trial, jobs))
    return [
        FoldScores(*zip(*(trial_results[i, fold] for fold in range(num_folds))))
        for i in range(len(candidates))
    ]


def grid_search(
    candidates: Sequence[Learner],
    data: TrainingData,
    num_folds: int,
    metric: str,
    **options: Any,
) -> SearchResult:
    """Run ``cross_validate`` with the given ``options`` and refit the best candidate (the first on ties)."""
    scores = cross_validate(candidates, data, num_folds, metric, **options)
    sign = -1 if metric == "rmse" else 1
    best_index = best_score_index(
        None if score.mean is None else sign * score.mean for score in scores
    )
    return SearchResult(
        candidates, scores, best_index, candidates[best_index].fit(data)
    )


class RidgeCrossValidator:
    """Single-pass cross-validation of ridge regression for any penalty and any fold count in ``fold_counts``.

    Rows are ordered by ``key`` and split into segments at the fold boundaries of every fold count. The moments of
    each validation fold and its training set are then sums over those segments.
    """

    def __init__(
        self, rows: DataFrame, key: str, width: int, fold_counts: Iterable[int]
    ):
        indexed_df = with_row_index(
            rows.select(key, "features", "label"), [key]
        ).withColumn("weight", F.lit(1.0))
        self.size = indexed_df.count()
        self.ends = sorted(
            {
                end
                for num_folds in fold_counts
                for end in fold_ends(self.size, num_folds)
            }
        )
        self.segments = cohort_moments(indexed_df, width, "position", self.ends)
        self.whole = reduce(operator.add, self.segments)

    def scores(self, num_folds: int, alpha: float) -> FoldScores:
        """Return each fold's R-squared for a model trained on the remaining folds."""
        scores = []
        for start, end in pairwise(
            [0, *(self.ends.index(end) + 1 for end in fold_ends(self.size, num_folds))]
        ):
            if start < end:
                train_moments = reduce(
                    operator.add, self.segments[:start] + self.segments[end:]
                )
                scores.append(
                    reduce(operator.add, self.segments[start:end]).r2(
                        *train_moments.ridge(alpha)
                    )
                )
        return FoldScores(scores)
