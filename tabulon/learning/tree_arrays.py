"""Regression trees stored as flat node lists for vectorized batch prediction."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulon.functions.vectors import as_matrix
from tabulon.learning.base import FittedModel
from tabulon.learning.layout import to_dense


@dataclass(frozen=True)
class Node:
    """A tree node covering ``size`` training rows with mean target ``value``. ``left`` is 0 for a leaf.

    Rows whose ``feature`` is at most ``threshold`` go to the child at index ``left``; the rest go to ``left + 1``.
    """

    value: float
    size: float
    left: int = 0
    feature: int = 0
    threshold: float = 0.0
    gain: float = 0.0


@dataclass(eq=False)
class ArrayTrees(FittedModel):
    """An ensemble that predicts the weighted sum of ``trees`` divided by ``divisor``. Each root is at index 0."""

    trees: list[list[Node]]
    weights: list[float]
    width: int
    divisor: int = 1

    def _transform(self, df: DataFrame) -> DataFrame:
        tree_arrays = [
            _tree_to_arrays(tree, weight)
            for tree, weight in zip(self.trees, self.weights)
        ]
        divisor = self.divisor

        @F.arrow_udf("double")
        def predict(features: pa.Array) -> pa.Array:
            vectors = as_matrix(features)
            return pa.array(
                sum(_predict_tree(vectors, *arrays) for arrays in tree_arrays) / divisor
            )

        dense_df = to_dense(df.withColumn(self.uid, F.col("features")), self.width)
        return dense_df.withColumns(
            {"prediction": predict("features"), "features": F.col(self.uid)}
        ).drop(self.uid)

    def importances(self) -> np.ndarray:
        nodes = [node for tree in self.trees for node in tree]
        gains = np.bincount(
            [node.feature for node in nodes],
            [node.gain * node.size for node in nodes],
            self.width,
        )
        return gains / (gains.sum() or 1.0)

    def first_rounds(self, rounds: int) -> ArrayTrees:
        """Return the boosted model truncated to its first ``rounds`` trees."""
        return replace(self, trees=self.trees[:rounds], weights=self.weights[:rounds])

    @property
    def leaf_sizes(self) -> list[list[float]]:
        """The number of training rows in each leaf of each tree, from left to right."""
        return [_leaf_sizes(tree, 0) for tree in self.trees]


def _leaf_sizes(tree: list[Node], node_id: int) -> list[float]:
    left = tree[node_id].left
    return (
        _leaf_sizes(tree, left) + _leaf_sizes(tree, left + 1)
        if left
        else [tree[node_id].size]
    )


def _tree_to_arrays(tree: list[Node], weight: float) -> list[np.ndarray]:
    fields = (
        (node.left, node.feature, node.threshold, node.value * weight) for node in tree
    )
    return [np.array(field) for field in zip(*fields)]


def _predict_tree(
    vectors: np.ndarray,
    left: np.ndarray,
    feature: np.ndarray,
    threshold: np.ndarray,
    value: np.ndarray,
) -> np.ndarray:
    """Traverse the tree and return the leaf value for each feature vector."""
    flat_features = vectors.ravel()
    row_offsets = np.arange(len(vectors)) * vectors.shape[1]
    node_ids = np.zeros(len(vectors), np.intp)
    while (left_ids := left[node_ids]).any():
        node_ids = np.where(
            left_ids,
            left_ids
            + ~(flat_features[row_offsets + feature[node_ids]] <= threshold[node_ids]),
            node_ids,
        )
    return value[node_ids]
