from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabulon.learning import trees
from tabulon.learning.base import TrainingData
from tabulon.learning.preparation import ORDINAL
from tabulon.learning.problems import Problem
from tabulon.learning.selection import cross_validate, expand_grid
from tabulon.learning.store import load_model, save_model
from tabulon.learning.trees import BoostedTrees, DecisionTree, RandomForest, leaf_sizes
from tests.support import assert_same_rows, make_df, r2, to_pandas

WEIGHTED_EXAMPLE_SCHEMA = "features array<double>, label double, weight double"


def make_sequential_examples(spark, labels, classes=0):
    """Build training data with the given labels and the row index as the only feature."""
    return TrainingData(
        make_df(
            spark,
            [([i], label, 1) for i, label in enumerate(labels)],
            WEIGHTED_EXAMPLE_SCHEMA,
        ),
        [0],
        classes,
    )


def predicted(model, examples, output_col="prediction"):
    return list(
        to_pandas(
            model.transform(examples.rows).withColumn("x", F.col("features")[0]), "x"
        )[output_col]
    )


def make_noisy_examples(spark, classes=0):
    """Build two folds of training data with four features and a noisy label that depends on the first two."""
    rng = np.random.default_rng(0)
    x = rng.integers(0, 8, (400, 4))
    y = x[:, 0] + x[:, 1] + rng.integers(0, 6, 400)
    rows = [
        (x[i].tolist(), int(y[i] > 10 if classes else y[i]), 1 + i % 3, i % 2)
        for i in range(400)
    ]
    return TrainingData(
        make_df(spark, rows, f"{WEIGHTED_EXAMPLE_SCHEMA}, fold int"), [0] * 4, classes
    )


@pytest.fixture
def fits(monkeypatch):
    """Record every MLlib estimator fitted during a test."""
    fitted_estimators = []
    original_fit = trees.fit_mllib

    def fit_spy(estimator, *args):
        fitted_estimators.append(estimator)
        return original_fit(estimator, *args)

    monkeypatch.setattr(trees, "fit_mllib", fit_spy)
    return fitted_estimators


def test_random_forest_bootstraps_weighted_rows_as_individual_samples(spark):
    rows = [
        ([x], label, weight)
        for x in range(30)
        for label, weight in ((1, 4_800), (0, 5_200))
    ]
    examples = TrainingData(make_df(spark, rows, WEIGHTED_EXAMPLE_SCHEMA), [0], 2)
    probabilities = np.stack(
        predicted(RandomForest(trees=20).fit(examples), examples, "probability")
    )[:, 1]
    assert abs(probabilities - 0.48).max() < 0.01


@pytest.mark.parametrize("values", [32, 33, 2_001])
def test_tree_fits_categorical_feature_regardless_of_cardinality(
    spark, tmp_path, values
):
    train_df = spark.range(3 * values).selectExpr(
        f"lpad(id % {values}, 4, '0') AS kind", f"id % {values} % 2 * 10 AS y"
    )
    save_model(
        spark,
        Problem("y", [], ["kind"]).fit(
            train_df, DecisionTree(depth=4, bins=32), ORDINAL
        ),
        str(tmp_path),
    )
    test_df = train_df.union(make_df(spark, [("new", 0)], "kind string, y bigint"))
    scored = to_pandas(load_model(spark, str(tmp_path)).transform(test_df))
    assert (
        r2(scored.y[scored.kind != "new"], scored.prediction[scored.kind != "new"]) == 1
    )
    assert scored.prediction.between(0, 10).all()


def test_multiclass_tree_groups_categories_by_class(spark):
    df = spark.range(600).selectExpr("lpad(id % 60, 2, '0') AS kind", "id % 3 AS y")
    model = Problem("y", [], ["kind"], classes=3).fit(
        df, DecisionTree(depth=2), ORDINAL
    )
    assert model.transform(df).where("prediction != y").isEmpty()


def test_nodes_smaller_than_min_split_are_not_split(spark, tmp_path):
    examples = make_sequential_examples(spark, [0, 0, 0, 8, 8, 100, 103, 109])
    learners = [DecisionTree(min_split=size) for size in (2, 3, 4, 6, 9)]
    models = learners[0].fit_family(learners, examples)
    sizes = [leaf_sizes(spark, model)[0] for model in models]
    assert sizes == [[3, 2, 1, 1, 1], [3, 2, 2, 1], [3, 2, 3], [5, 3], [8]]
    save_model(spark, models[2], str(tmp_path))
    assert predicted(load_model(spark, str(tmp_path)), examples) == [
        0,
        0,
        0,
        8,
        8,
        104,
        104,
        104,
    ]


def test_pruned_classifier_predicts_class_distribution_of_collapsed_node(spark):
    examples = make_sequential_examples(spark, [0] * 6 + [2, 2, 0, 2], classes=3)
    probabilities = predicted(
        RandomForest(trees=2, resample=False, min_split=5).fit(examples),
        examples,
        "probability",
    )
    assert (list(probabilities[0]), list(probabilities[-1])) == (
        [1, 0, 0],
        [0.25, 0, 0.75],
    )


def test_non_binding_min_split_does_not_change_boosted_trees(spark):
    examples = make_sequential_examples(spark, [i**2 for i in range(20)])
    learner = BoostedTrees(depth=1, rounds=3)
    pruned_model = replace(learner, min_split=5).fit(examples)
    assert_same_rows(
        pruned_model.transform(examples.rows),
        learner.fit(examples).transform(examples.rows),
    )
    assert leaf_sizes(spark, replace(learner, min_split=21).fit(examples)) == [[20]] * 3


@pytest.mark.parametrize("classes, output", [(2, "probability"), (0, "prediction")])
def test_shallow_forest_is_derived_from_deepest_without_refitting(
    spark, fits, classes, output
):
    examples = make_noisy_examples(spark, classes)
    learners = expand_grid(RandomForest(trees=6), depth=[3, 5])
    shallow_model, _ = learners[0].fit_family(learners, examples)
    assert learners[0].family == learners[1].family and [
        estimator.getMaxDepth() for estimator in fits
    ] == [5]
    models = shallow_model, learners[0].fit(examples)
    np.testing.assert_allclose(
        *(predicted(model, examples, output) for model in models), rtol=1e-12
    )
    assert leaf_sizes(spark, models[0]) == leaf_sizes(spark, models[1])


def test_invalid_depth_does_not_fail_other_grid_candidates(spark):
    scores = cross_validate(
        expand_grid(DecisionTree(), depth=[2, 99]),
        make_noisy_examples(spark),
        2,
        "r2",
        error_score=-1.0,
    )
    assert scores[0].mean > 0 and scores[1].mean == -1


def test_boosted_trees_refit_only_when_min_leaf_is_binding(spark, fits):
    examples = make_sequential_examples(spark, [100] * 3 + [10] * 7 + [0] * 10)
    learners = expand_grid(BoostedTrees(depth=1, rounds=2), min_leaf=[4, 1, 3])
    models = learners[0].fit_family(learners, examples)
    assert len({candidate.family for candidate in learners}) == 1 and len(fits) == 2
    for learner, model in zip(learners, models):
        assert predicted(model, examples) == pytest.approx(
            predicted(learner.fit(examples), examples)
        )


def test_pruned_forests_drop_unreachable_nodes_on_large_datasets(spark, monkeypatch):
    df = spark.range(100_000, numPartitions=2).selectExpr(
        "array(id % 101D, id % 7, id % 2) AS features",
        "id % 101D + id % 7 * (id % 13) AS label",
        "1D AS weight",
    )
    examples = TrainingData(df, [0] * 3)
    forest = RandomForest(trees=3, depth=4)
    test_examples = TrainingData(df.limit(1_414), [0] * 3)
    learners = [replace(forest, depth=1), replace(forest, min_split=30_000)]
    models = forest.fit_family(learners, examples)
    assert [len(tree) for tree in models[0].trees] == [3, 3, 3]
    monkeypatch.setattr(trees, "_FEWEST_ROWS_FOR_ARRAYS", 10**9)
    for model, expected in zip(models, forest.fit_family(learners, examples)):
        assert sorted(predicted(model, test_examples)) == sorted(
            predicted(expected, test_examples)
        )
        assert leaf_sizes(spark, model) == leaf_sizes(spark, expected)
