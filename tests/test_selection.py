from dataclasses import dataclass

import numpy as np
import pytest

from tabulon.learning.base import Baseline, TrainingData, Learner
from tabulon.learning.experiments import ExperimentLog
from tabulon.learning.linear import LeastSquares
from tabulon.learning.metrics import (
    binary_scores,
    multiclass_scores,
    ranking_scores,
    regression_scores,
)
from tabulon.learning.selection import RidgeCrossValidator, expand_grid, grid_search
from tabulon.operators.sampling import with_folds
from tests.support import make_df, r2, ridge_predictions, collect_sorted_rows, to_pandas


@dataclass(frozen=True)
class FailingLearner(Learner):
    def _fit(self, examples):
        raise ArithmeticError("cannot learn")


def test_metrics_with_missing_class_or_zero_variance(spark):
    predictions_df = make_df(
        spark, [(0, 0), (0, 0), (0, 1)], "label int, prediction int"
    )
    metrics = binary_scores(predictions_df).first()
    assert (metrics.balanced_accuracy, metrics.f1, metrics.roc_auc, metrics.pr_auc) == (
        pytest.approx(2 / 3),
        0,
        None,
        None,
    )
    assert regression_scores(predictions_df).first()[2:] == (None, None)
    assert multiclass_scores(predictions_df).first() == pytest.approx(
        (3, 2 / 3, 2 / 3, 0.4)
    )


@pytest.mark.usefixtures("many_partitions")
def test_ranking_scores_match_reference_formulas(spark):
    rng = np.random.default_rng(0)
    scores = rng.normal(size=400).round(1)
    labels = scores > rng.normal(size=400)
    predictions_df = make_df(
        spark,
        zip(labels * 1, scores, (scores > 0) * 1),
        "label int, score double, prediction int",
    )
    auc = np.mean((np.sign(scores[labels][:, None] - scores[~labels]) + 1) / 2)
    average_precision = np.mean(
        [labels[scores >= threshold].mean() for threshold in scores[labels]]
    )
    assert ranking_scores(predictions_df, "score").first()[2:] == pytest.approx(
        (auc, average_precision)
    )
    assert ranking_scores(predictions_df, "prediction").first()[2:] == pytest.approx(
        binary_scores(predictions_df).first()[-2:]
    )


def test_ridge_cross_validator_and_grid_search_match_numpy(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(23, 3))
    y = x @ (1, 2, 3) + rng.normal(size=23)
    y[:6] = 4.0
    df = make_df(
        spark,
        zip(range(23), map(list, x), y),
        "id int, features array<double>, label double",
    )
    expected = [
        r2(y[fold], ridge_predictions(x, y, ~np.isin(np.arange(23), fold), 2.0)[fold])
        for fold in np.array_split(np.arange(23), 4)[1:]
    ]
    cross_validator = RidgeCrossValidator(df, "id", 3, [3, 4, 30])
    assert cross_validator.scores(4, 2.0).held_out == [
        None,
        *map(pytest.approx, expected),
    ]
    assert cross_validator.scores(30, 2.0).mean is None

    examples = TrainingData.merged(with_folds(df, "id", 4).drop("id"), [0] * 3)
    search = grid_search(
        [FailingLearner(), *expand_grid(LeastSquares(), alpha=[1e6, 2.0, 2.0])],
        examples,
        4,
        "r2",
        error_score=-9.0,
    )
    assert (search.best, search.scores[0].mean) == (2, -9)
    assert (search.scores[2].mean, search.scores[2].deviation) == pytest.approx(
        (np.mean(expected), np.std(expected))
    )
    with pytest.raises(ArithmeticError):
        grid_search([FailingLearner()], examples, 4, "r2")


@pytest.fixture(scope="module")
def table(spark):
    """A DataFrame whose column names collide with those the library uses."""
    x = np.random.default_rng(2).normal(size=200)
    rows = [
        (value, "ab"[i % 2], i % 3 == 0, i % 5, "yes" if value > 0.5 else "no")
        for i, value in enumerate(x)
    ]
    return make_df(
        spark,
        [*rows, (0.0, None, None, 0, None)],
        "weight double, split string, label boolean, features int, `a.b` string",
    )


def test_experiment_log_retries_only_uncommitted_runs(spark, tmp_path):
    df = make_df(
        spark,
        [([0.0], 0.0, "train"), ([1.0], 1.0, "train"), ([1.0], 1.0, "test")],
        "features array<double>, label double, split string",
    )
    examples = TrainingData.merged(df, [0], 2)
    log = ExperimentLog(spark, str(tmp_path))
    with pytest.raises(ArithmeticError):
        log.run_missing({"a/b": Baseline(), "c": FailingLearner()}, examples)
    (tmp_path / "model=c" / "_temporary").mkdir(parents=True)
    assert log.run_missing(
        {"a/b": FailingLearner(), "c": LeastSquares()}, examples
    ) == ["c"]
    assert collect_sorted_rows(
        log.ranking().select("model", "f1_test", "model_rank")
    ) == [("a/b", 0.0, 2), ("c", 1.0, 1)]
