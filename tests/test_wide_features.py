"""Tests for sparse one-hot encoding of high-cardinality categorical columns."""

import numpy as np
import pytest

from tabulon.learning.base import TrainingData
from tabulon.learning.layout import to_dense, is_sparse
from tabulon.learning.linear import LeastSquares
from tabulon.learning.preparation import MINMAX, fit_preprocessor
from tabulon.learning.problems import Problem
from tests.support import make_df, collect_sorted_rows, to_pandas


def names(spark, num_rows: int, cardinality: int):
    return spark.range(num_rows).selectExpr(
        "id",
        f"'n' || lpad(id % {cardinality}, 5, '0') AS name",
        "pmod(hash(id), 7) AS x",
        f"id % {cardinality} % 2 AS y",
    )


def test_sparse_rows_store_at_most_one_entry_per_input_column(spark):
    preprocessor = fit_preprocessor(
        names(spark, 10_005, 10_000).where("id != 0"), ["x"], ["name"], MINMAX
    )
    rows = [(1, "n09999", 3), (2, "n00000", 0), (3, "unseen", 6), (4, None, 0)]
    test_df = make_df(spark, rows, "id int, name string, x int")
    vectors_df = preprocessor.transform(test_df).select("id", "features.*")
    assert collect_sorted_rows(vectors_df) == [
        (1, [0, 9_999], [0.5, 1]),
        (2, [], []),
        (3, [0], [1]),
        (4, [1], [1]),
    ]
    entries_df = (
        preprocessor.entries(test_df, ["id"])
        .where("input_column = 'name'")
        .drop("input_column")
    )
    assert collect_sorted_rows(entries_df) == [
        (1, "name_n09999", 1),
        (2, None, 0),
        (3, None, 0),
        (4, "name_n00001", 1),
    ]
    assert (
        preprocessor.width == len(preprocessor.features) == 10_000
        and preprocessor.features[-1].name == "name_n09999"
    )


@pytest.mark.parametrize(
    "learner, classes",
    [(LeastSquares(), 0), (LeastSquares(2.0), 2)],
)
def test_sparse_and_dense_features_produce_same_predictions(spark, learner, classes):
    df = names(spark, 3_000, 250).selectExpr(
        "name", "x", "int(pmod(hash(id, 1), 10) < 2 + 3 * y + x / 2) AS y"
    )
    _, sparse = Problem("y", ["x"], ["name"], classes).prepare(df, MINMAX)
    dense = TrainingData(to_dense(sparse.rows, sparse.width), sparse.arities, classes)
    output_expr = "probability[1]" if classes else "prediction"
    predictions = [
        to_pandas(
            learner.fit(examples).transform(examples.rows).selectExpr(output_expr)
        ).values
        for examples in (sparse, dense)
    ]
    assert is_sparse(sparse.rows)
    np.testing.assert_allclose(*predictions, atol=1e-5)
