import numpy as np
import pytest

from tabulon.learning import trees
from tabulon.learning.base import TrainingData
from tabulon.learning.trees import BoostedTrees, leaf_sizes
from tabulon.runtime import materialize


def make_weighted_rows(
    spark, num_rows, label_expr="x / 90 + y * z + pmod(hash(id, 4), 1000) / 300"
):
    """Build training data with high-cardinality, low-cardinality, binary and constant features, weighted 0 to 3."""
    features_df = spark.range(num_rows, numPartitions=3).selectExpr(
        "id",
        "pmod(hash(id, 1), 997) AS x",
        "pmod(hash(id, 2), 7) AS y",
        "pmod(hash(id, 3), 2) AS z",
    )
    train_df = features_df.selectExpr(
        "array(x, y, z, 1D) AS features",
        f"double({label_expr}) AS label",
        "double(id % 4) AS weight",
    )
    return TrainingData(materialize(train_df), [0] * 4)


def predictions(model, training_data):
    return (
        model.transform(training_data.rows)
        .select("prediction")
        .toArrow()["prediction"]
        .to_numpy()
    )


def assert_same_trees(actual, expected, training_data):
    np.testing.assert_allclose(
        predictions(actual, training_data),
        predictions(expected, training_data),
        rtol=1e-9,
    )
    np.testing.assert_allclose(actual.importances(), expected.importances(), atol=1e-9)
    assert leaf_sizes(training_data.spark, actual) == leaf_sizes(
        training_data.spark, expected
    )


@pytest.mark.parametrize(
    "settings",
    [{"min_leaf": 300}, {"min_gain": 2.0}, {"depth": 7, "bins": 256, "min_leaf": 20}],
)
def test_binned_boosting_respects_split_constraints(spark, monkeypatch, settings):
    training_data = make_weighted_rows(spark, 2_000)
    estimator = BoostedTrees(rounds=2, **settings)
    expected = estimator.fit(training_data)
    monkeypatch.setattr(trees, "_FEWEST_ROWS_FOR_ARRAYS", 0)
    assert_same_trees(estimator.fit(training_data), expected, training_data)


def test_binned_boosting_does_not_split_constant_labels(spark, monkeypatch):
    monkeypatch.setattr(trees, "_FEWEST_ROWS_FOR_ARRAYS", 0)
    assert (
        leaf_sizes(
            spark, BoostedTrees(rounds=2).fit(make_weighted_rows(spark, 400, "0.1"))
        )
        == [[600]] * 2
    )
