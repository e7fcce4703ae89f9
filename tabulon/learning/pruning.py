"""Post-prune MLlib trees to a minimum split size or a maximum depth.

Each split depends only on the rows in its node. Training without a limit and then pruning nodes that are too small
or too deep therefore gives the same tree as training with the limit.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace

from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.functions.columns import columns, nested_literal
from tabulon.functions.vectors import total
from tabulon.learning.base import FittedModel, with_probabilities
from tabulon.learning.mllib import MllibModel
from tabulon.learning.tree_arrays import ArrayTrees, Node
from tabulon.runtime import make_unique_path


@dataclass(eq=False)
class PrunedTrees(FittedModel):
    """A model that averages the predictions of pruned trees.

    ``outputs`` holds the post-pruning prediction or class probabilities for each tree and original leaf.
    """

    grown: MllibModel
    outputs: list[list[list[float]]]
    leaf_sizes: list[list[float]]

    def _transform(self, df: DataFrame) -> DataFrame:
        leaves_df = replace(
            self.grown, model=self.grown.model.copy().setLeafCol("_leaves")
        ).transform(df)
        outputs = nested_literal(self.outputs, "array<array<array<double>>>")
        leaves = (
            F.array("_leaves")
            if dict(leaves_df.dtypes)["_leaves"] == "double"
            else vector_to_array("_leaves")
        )
        tree_outputs = F.zip_with(
            outputs, leaves, lambda leaf_outputs, leaf: leaf_outputs[leaf.cast("int")]
        )
        indices = F.sequence(F.lit(0), F.lit(max(self.grown.classes, 1) - 1))
        means = F.transform(
            indices,
            lambda i: total(F.transform(tree_outputs, lambda x: x[i]))
            / len(self.outputs),
        )
        if not self.grown.classes:
            return leaves_df.select(*columns(df.columns), means[0].alias("prediction"))
        return with_probabilities(leaves_df, means).drop("_leaves")


@dataclass(frozen=True)
class TreeNodes:
    """The nodes of each tree in a model, keyed by node ID and read from MLlib's saved model format."""

    grown: MllibModel
    trees: list[dict[int, dict]]

    @staticmethod
    def of(spark: SparkSession, mllib_model: MllibModel) -> TreeNodes:
        """Extract the nodes of a decision tree, random forest or gradient-boosted trees model."""
        model_path = make_unique_path(spark, "trees")
        mllib_model.model.save(model_path)
        saved_df = spark.read.parquet(os.path.join(model_path, "data"))
        nodes_df = saved_df.selectExpr(
            ["treeID", "nodeData.*"]
            if "treeID" in saved_df.columns
            else ["0 AS treeID", "*"]
        )
        trees = defaultdict(dict)
        split_cols = {
            "feature": F.col("split.featureIndex"),
            "threshold": F.get("split.leftCategoriesOrThreshold", 0),
        }
        for node in (
            nodes_df.withColumns(split_cols).drop("split").toArrow().to_pylist()
        ):
            trees[node["treeID"]][node["id"]] = node
        return TreeNodes(mllib_model, [trees[tree_id] for tree_id in sorted(trees)])

    def pruned(self, min_split: int, max_depth: int | None = None) -> PrunedTrees:
        """Return a model in which nodes with fewer than ``min_split`` rows, or at ``max_depth``, become leaves."""
        leaves_by_tree = [
            list(
                self._ends(tree, tree[0], None, self._cuts(tree, min_split, max_depth))
            )
            for tree in self.trees
        ]
        return PrunedTrees(
            self.grown,
            [[self._output(node) for node in leaves] for leaves in leaves_by_tree],
            [
                list({node["id"]: self._rows(node) for node in leaves}.values())
                for leaves in leaves_by_tree
            ],
        )

    def pruned_arrays(self, min_split: int, max_depth: int | None = None) -> ArrayTrees:
        """Like ``pruned``, but remove the pruned nodes so that prediction does not traverse them. Regression only."""
        trees = [
            self._kept(tree, self._cuts(tree, min_split, max_depth))
            for tree in self.trees
        ]
        return ArrayTrees(
            trees, [1.0] * len(trees), self.grown.model.numFeatures, len(trees)
        )

    def _cuts(
        self, tree: dict[int, dict], min_split: int, max_depth: int | None
    ) -> set[int]:
        if max_depth is not None and max_depth < 0:
            raise ValueError("depth must not be negative")
        prune_ids = {
            node_id for node_id, node in tree.items() if self._rows(node) < min_split
        }
        if max_depth is not None:
            prune_ids.update(
                node["id"] for node in _collect_pruned_leaves(tree, tree[0], max_depth)
            )
        return prune_ids

    def _kept(self, tree: dict[int, dict], prune_ids: set[int]) -> list[Node]:
        """Return the nodes that remain after pruning, in breadth-first order."""
        queue, nodes = [tree[0]], []
        for node in queue:
            split_fields = ()
            if node["leftChild"] >= 0 and node["id"] not in prune_ids:
                split_fields = (
                    len(queue),
                    node["feature"],
                    node["threshold"],
                    node["gain"],
                )
                queue += tree[node["leftChild"]], tree[node["rightChild"]]
            nodes.append(Node(node["prediction"], self._rows(node), *split_fields))
        return nodes

    def _ends(
        self,
        tree: dict[int, dict],
        node: dict,
        new_leaf: dict | None,
        prune_ids: set[int],
    ) -> Iterator[dict]:
        """Yield the post-pruning leaf for each original leaf under ``node``, from left to right."""
        if node["leftChild"] < 0:
            yield new_leaf or node
            return
        new_leaf = new_leaf or (node if node["id"] in prune_ids else None)
        for child_id in (node["leftChild"], node["rightChild"]):
            yield from self._ends(tree, tree[child_id], new_leaf, prune_ids)

    @property
    def _counts_classes(self) -> bool:
        return bool(self.grown.classes) and not isinstance(
            self.grown.model, GBTClassificationModel
        )

    def _rows(self, node: dict) -> float:
        return (
            sum(node["impurityStats"])
            if self._counts_classes
            else node["impurityStats"][0]
        )

    def _output(self, node: dict) -> list[float]:
        if not self._counts_classes:
            return [node["prediction"]]
        class_counts = dict(zip(self.grown.present, node["impurityStats"]))
        return [
            class_counts.get(label, 0.0) / self._rows(node)
            for label in range(self.grown.classes)
        ]


def _collect_pruned_leaves(
    tree: dict[int, dict], node: dict, max_depth: int
) -> list[dict]:
    """Return the leaves of the subtree at ``node``, truncated to ``max_depth`` levels below it.

    As in MLlib, sibling leaves with the same prediction are merged into their parent.
    """
    if not max_depth or node["leftChild"] < 0:
        return [node]
    children = tree[node["leftChild"]], tree[node["rightChild"]]
    leaves = [
        leaf
        for child in children
        for leaf in _collect_pruned_leaves(tree, child, max_depth - 1)
    ]
    return (
        [node]
        if len(leaves) == 2 and leaves[0]["prediction"] == leaves[1]["prediction"]
        else leaves
    )
