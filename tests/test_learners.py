import json

import numpy as np
import pytest
from pyspark.sql import functions as F
from tabulon.learning.base import TrainingData
from tabulon.learning.linear import LeastSquares, Logistic
from tabulon.learning.passes import sum_over_batches
from tabulon.learning.penalized import PenalizedClassifier
from tabulon.learning.preparation import ORDINAL
from tabulon.learning.problems import Problem
from tabulon.learning.store import load_model
from tabulon.learning.trees import BoostedTrees, RandomForest
from tabulon.runtime import map_concurrently
from tests.support import (
    assert_same_rows,
    make_df,
    logistic_probabilities,
    r2,
    ridge_predictions,
    to_pandas,
)


def make_examples(spark, x, y, num_classes=0):
    df = make_df(
        spark,
        [(i, list(x[i]), y[i], i % 3) for i in range(len(y))],
        "id int, features array<double>, label double, fold int",
    )
    return df, TrainingData.merged(df.drop("id"), [0] * x.shape[1], num_classes)


def predictions(model, df):
    return to_pandas(model.transform(df), "id").prediction.values


@pytest.fixture(scope="module")
def three_classes(spark):
    """Poisson count data in which each class has a higher mean on a different feature."""
    rng = np.random.default_rng(0)
    y = rng.choice(3, 900, p=[0.5, 0.3, 0.2])
    return (
        *make_examples(
            spark, rng.poisson(0.2 + 5 * np.eye(3)[y]).astype(float), y.astype(float), 3
        ),
        y,
    )


@pytest.fixture(scope="module")
def two_classes(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(1500, 2)).round(1)
    y = (x @ (2, -1) - 2 > rng.logistic(size=1500)).astype(float)
    return *make_examples(spark, x, y, 2), x, y


def held_out_predictions(spark, learners, df, examples):
    train_data = examples.where(F.col("fold") != 0)
    holdout_df = df.where("fold = 0")
    return dict(
        zip(
            learners,
            map_concurrently(
                spark,
                lambda learner: predictions(learner.fit(train_data), holdout_df),
                learners.values(),
            ),
        )
    )


@pytest.mark.parametrize("alpha", [0.0, 5.0])
def test_least_squares_finds_minimum_norm_solution(spark, alpha):
    rng = np.random.default_rng(3)
    x = np.column_stack(
        (rng.normal(size=60), np.eye(3)[rng.integers(0, 3, 60)], np.full(60, 0.1))
    )
    y = 1e6 + x @ (1, 2, 3, 4, 0) + rng.normal(size=60)
    train_mask = np.arange(60) % 3 != 0
    x[~train_mask] = rng.normal(size=(20, 5))
    df, examples = make_examples(spark, x, y)
    model = LeastSquares(alpha).fit(examples.where(F.col("fold") != 0))
    np.testing.assert_allclose(
        predictions(model, df),
        ridge_predictions(x, y, train_mask, alpha),
        rtol=0,
        atol=1e-6,
    )


def test_logistic_penalty_applies_to_summed_loss(two_classes):
    df, examples, x, y = two_classes
    probabilities = np.stack(
        to_pandas(
            Logistic(alpha=30.0, tolerance=1e-18).fit(examples).transform(df), "id"
        ).probability
    )
    np.testing.assert_allclose(
        probabilities[:, 1],
        logistic_probabilities(x, y, np.full(len(y), True), 30.0),
        atol=1e-7,
    )


def test_truncated_boosting_model_matches_direct_fit(two_classes):
    df, examples, *_ = two_classes
    short_gbt = BoostedTrees(depth=2, rounds=2)
    long_gbt = BoostedTrees(depth=2, rounds=5)
    assert short_gbt.family == long_gbt.family
    assert_same_rows(
        short_gbt.fit_family([short_gbt, long_gbt], examples)[0].transform(df),
        short_gbt.fit(examples).transform(df),
    )


def test_load_model_rejects_untrusted_manifest_type(spark, tmp_path):
    # Simulate a tampered manifest.
    (tmp_path / "model.json").write_text(
        json.dumps({"type": "subprocess:Popen", "fields": {"args": "true"}})
    )
    with pytest.raises(ValueError, match="refusing"):
        load_model(spark, str(tmp_path))


def test_tree_aggregation_merges_partial_sums(spark):
    total = sum_over_batches(
        spark.range(0, 7, 1, 9),
        lambda batch: np.array([batch["id"].to_numpy().sum(), len(batch)]),
        (2,),
        2,
    )
    assert total.tolist() == [21, 7]


def test_high_weight_row_is_expanded_across_partitions(spark):
    df = make_df(
        spark,
        [([1.0], 0.0, 100_000.0), ([2.0], 1.0, 1.0)],
        "features array<double>, label double, weight double",
    )
    expanded_df = TrainingData(df, [0], 2).unmerged()
    partition_sizes = [
        row[1] for row in expanded_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert (
        expanded_df.select("copy").distinct().count() == sum(partition_sizes) == 100_001
        and max(partition_sizes) < 75_000
    )


@pytest.mark.parametrize("trees, width", [(95, 5), (20, 5), (20, 12)])
def test_memory_per_task_is_bounded_as_row_count_grows(spark, trees, width):
    for num_rows in (20_000_000, 120_000_000):
        df = make_df(
            spark,
            [([1.0] * width, 0.0, num_rows)],
            "features array<double>, label double, weight double",
        )
        num_partitions = (
            TrainingData(df, [0] * width, 2).unmerged(trees).rdd.getNumPartitions()
        )
        assert num_rows / num_partitions * 4 * (trees + width) < 128e6


@pytest.mark.parametrize("loss", ["hinge", "log_loss"])
@pytest.mark.parametrize(
    "penalty, squared, absolute",
    [("none", 0, 0), ("l1", 0, 1), ("elasticnet", 0.85, 0.15)],
)
def test_penalized_classifier_converges_near_minimum_loss(
    two_classes, loss, penalty, squared, absolute
):
    _, examples, x, y = two_classes
    model = PenalizedClassifier(loss, penalty, 0.05, class_weights=(1, 3)).fit(examples)
    fitted_params = np.append(model.coefficients[1], model.intercepts[1])
    perturbations = (
        np.random.default_rng(4).normal(size=(600, 3))
        * np.repeat([0.01, 0.1, 1], 200)[:, None]
    )
    candidates = np.vstack((fitted_params, fitted_params + perturbations))
    margins = (2 * y - 1) * (candidates[:, :2] @ x.T + candidates[:, 2:])
    sample_losses = (
        np.maximum(1 - margins, 0) if loss == "hinge" else np.logaddexp(0, -margins)
    )
    penalties = (
        squared * candidates[:, :2] ** 2 / 2 + absolute * abs(candidates[:, :2])
    ).sum(axis=1)
    losses = np.average(sample_losses, axis=1, weights=1 + 2 * y) + 0.05 * penalties
    assert losses[0] <= losses.min() * 1.001


def test_random_forest_is_independent_of_partitioning_and_row_order(spark):
    df = spark.range(3000).selectExpr(
        "id", "id % 17 AS x", "string(id % 5) AS kind", "hash(id) % 9 + id % 17 AS y"
    )
    layouts = df.coalesce(1), df.repartition(7).sortWithinPartitions(F.desc("id"))
    forests = (
        Problem("y", ["x"], ["kind"]).fit(
            layout, RandomForest(depth=4, trees=5), ORDINAL
        )
        for layout in layouts
    )
    assert_same_rows(*(forest.transform(df) for forest in forests))
