"""Decision trees and tree ensembles built on MLlib. Each supports both classification and regression.

Categorical features are always target-encoded first and then split like continuous features.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    RandomForestClassifier,
)
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    GBTRegressor,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.functions.vectors import dot, double_array_literal
from tabulon.learning.base import (
    TrainingData,
    FittedModel,
    Learner,
    TransformedFeaturesModel,
)
from tabulon.learning.binned_boosting import MOST_BINS, MOST_DEPTH, BinnedBoosting
from tabulon.learning.ensembles import fit_one_vs_rest, with_outputs
from tabulon.learning.layout import MAX_DENSE_FEATURES, to_dense, is_sparse
from tabulon.learning.mllib import MllibModel, fit_mllib, split_thresholds
from tabulon.learning.pruning import PrunedTrees, TreeNodes
from tabulon.learning.target_order import TargetEncoder
from tabulon.learning.tree_arrays import ArrayTrees
from tabulon.runtime import materialize

# Minimum number of stored rows at which the NumPy speedup outweighs the cost of transferring rows to Python.
_FEWEST_ROWS_FOR_ARRAYS = 100_000


@dataclass(eq=False)
class TargetEncodedModel(TransformedFeaturesModel):
    """A tree model that target-encodes categorical features before scoring."""

    order: TargetEncoder

    def _change(self, df: DataFrame) -> DataFrame:
        return self.order.apply(to_dense(df, len(self.order.arities)))


def target_encode(
    data: TrainingData,
) -> tuple[TrainingData, Callable[[FittedModel], FittedModel]]:
    """Return the target-encoded data and a function that wraps a model fitted on it to accept unencoded features."""
    if not any(data.arities):
        return data, lambda model: model
    encoder = data.target_order
    encoded_data = data.with_features(
        encoder.apply(to_dense(data.rows, data.width)), [0] * data.width
    )
    return encoded_data, lambda model: TargetEncodedModel(model, encoder)


def _should_use_array_trees(data: TrainingData) -> bool:
    """Return whether this is a regression on many short dense vectors. This affects speed only, not the trees."""
    is_narrow_dense = data.width <= MAX_DENSE_FEATURES and not is_sparse(data.rows)
    return (
        is_narrow_dense
        and not data.classes
        and data.stored_rows >= _FEWEST_ROWS_FOR_ARRAYS
    )


@dataclass(frozen=True)
class DecisionTree(Learner):
    """A single decision tree that chooses among ``bins`` candidate thresholds per feature.

    A node is split only if it has at least ``min_split`` rows, each child gets at least ``min_leaf`` rows, and
    impurity (variance for regression) decreases by at least ``min_gain``.
    """

    depth: int = 8
    min_leaf: int = 1
    min_split: int = 2
    min_gain: float = 0.0
    bins: int = 64
    seed: int = 0

    reads_sparse = True

    @property
    def family(self) -> Learner:
        return replace(self, depth=0, min_split=2)

    def fit_family(
        self, learners: Sequence[DecisionTree], data: TrainingData
    ) -> list[FittedModel]:
        """Fit all learners in the family, sharing the trained trees between them."""
        if data.is_trivial:
            return super().fit_family(learners, data)
        encoded_data, wrap_model = target_encode(data)
        return [
            wrap_model(model) for model in self._grow_family(learners, encoded_data)
        ]

    def _fit(self, data: TrainingData) -> FittedModel:
        return self.fit_family([self], data)[0]

    @property
    def _needs_pruning(self) -> bool:
        """Whether ``min_split`` requires pruning. MLlib only enforces the split size implied by its leaf size."""
        return self.min_split > 2 * self.min_leaf

    def _grow_family(
        self, learners: Sequence[DecisionTree], data: TrainingData
    ) -> list[FittedModel]:
        """Train only the deepest model and derive the shallower ones by pruning it."""
        deepest = max(learners, key=lambda learner: learner.depth)
        full_model = deepest._grow(data)
        to_prune = [
            learner
            for learner in learners
            if learner._needs_pruning or learner.depth < deepest.depth
        ]
        nodes = TreeNodes.of(data.spark, full_model) if to_prune else None
        prune = (
            TreeNodes.pruned_arrays
            if _should_use_array_trees(data)
            else TreeNodes.pruned
        )
        return [
            (
                prune(nodes, learner.min_split, learner.depth)
                if learner in to_prune
                else full_model
            )
            for learner in learners
        ]

    def _grow(self, data: TrainingData) -> MllibModel:
        estimator_cls = (
            DecisionTreeClassifier if data.classes else DecisionTreeRegressor
        )
        return fit_mllib(estimator_cls(**self._settings(data)), data)

    def _settings(self, data: TrainingData) -> dict[str, Any]:
        # Each stored row represents ``weight`` rows, so express the leaf size as a fraction of the total weight.
        min_leaf_fraction = (
            min((self.min_leaf - 0.5) / data.size, 0.499) if self.min_leaf > 1 else 0.0
        )
        return {
            "maxDepth": self.depth,
            "minWeightFractionPerNode": min_leaf_fraction,
            "minInfoGain": float(self.min_gain),
            "maxBins": self.bins,
            "seed": self.seed,
        }


@dataclass(frozen=True)
class RandomForest(DecisionTree):
    """A forest that averages ``trees`` trees, each using a bootstrap sample and a random feature subset per split.

    Duplicate rows are sampled independently. Without ``resample``, every tree is trained on all rows and only
    feature selection is random.
    """

    trees: int = 20
    resample: bool = True
    features_per_split: str = "auto"

    def _grow(self, data: TrainingData) -> MllibModel:
        estimator_cls = (
            RandomForestClassifier if data.classes else RandomForestRegressor
        )
        train_df = (
            data.unmerged(self.trees) if self.resample else data.for_models(self.trees)
        )
        estimator = estimator_cls(
            numTrees=self.trees,
            bootstrap=self.resample,
            featureSubsetStrategy=self.features_per_split,
            **self._settings(data),
        )
        return fit_mllib(estimator, data, train_df)


@dataclass(frozen=True)
class BoostedTrees(DecisionTree):
    """Gradient boosting with ``rounds`` trees. Multiclass targets use one-vs-rest."""

    depth: int = 4
    rounds: int = 20
    step: float = 0.2

    @property
    def family(self) -> Learner:
        return replace(self, rounds=0, min_leaf=1)

    def _grow_family(
        self, learners: Sequence[BoostedTrees], data: TrainingData
    ) -> list[FittedModel]:
        """Train only with the maximum number of rounds and derive the shorter models by truncation.

        ``min_leaf`` values are processed in ascending order. A model is reused for a larger value if all its leaves
        already satisfy it, since the constraint would only rule out splits that were not chosen.
        """
        if len(data.sizes) > 2:
            return [fit_one_vs_rest(learner, data) for learner in learners]
        max_rounds, pending_leaf_sizes = max(
            learner.rounds for learner in learners
        ), sorted({learner.min_leaf for learner in learners})
        models_by_min_leaf = {}
        while pending_leaf_sizes:
            booster = replace(self, rounds=max_rounds, min_leaf=pending_leaf_sizes[0])
            full_model = (
                booster._boost_pruned(data)
                if booster._needs_pruning
                else booster._grow(data)
            )
            satisfied_min_leaf = pending_leaf_sizes[0]
            if len(pending_leaf_sizes) > 1 and not booster._needs_pruning:
                satisfied_min_leaf = max(
                    satisfied_min_leaf,
                    min(map(min, leaf_sizes(data.spark, full_model))),
                )
            models_by_min_leaf |= {
                size: full_model
                for size in pending_leaf_sizes
                if size <= satisfied_min_leaf
            }
            pending_leaf_sizes = [
                size for size in pending_leaf_sizes if size > satisfied_min_leaf
            ]
        full_models = [models_by_min_leaf[learner.min_leaf] for learner in learners]
        return [
            (
                model
                if learner.rounds == max_rounds
                else model.first_rounds(learner.rounds)
            )
            for learner, model in zip(learners, full_models)
        ]

    def _grow(self, data: TrainingData) -> MllibModel | ArrayTrees:
        estimator_cls = GBTClassifier if data.classes else GBTRegressor
        estimator = estimator_cls(
            maxIter=self.rounds, stepSize=self.step, **self._settings(data)
        )
        if not (
            _should_use_array_trees(data)
            and 0 < self.depth <= MOST_DEPTH
            and self.bins <= MOST_BINS
            and self.rounds
        ):
            return fit_mllib(estimator, data)
        min_leaf = estimator.getMinWeightFractionPerNode() * data.size
        booster = BinnedBoosting(
            split_thresholds(estimator, data), self.depth, min_leaf, self.min_gain
        )
        return booster.fit(data, self.rounds, self.step)

    def _boost_pruned(self, data: TrainingData) -> TreeEnsembleModel:
        """Boost one tree at a time, since each must be pruned before the next is fitted to the residuals."""
        if data.classes:
            raise ValueError(
                "boosted classifiers take a min_split of at most twice their min_leaf"
            )
        learner = DecisionTree(
            self.depth,
            self.min_leaf,
            self.min_split,
            self.min_gain,
            self.bins,
            self.seed,
        )
        # MLlib steps along the gradient of the squared error, which is twice the residual.
        trees = []
        weights = [1.0] + [2 * self.step] * (self.rounds - 1)
        for weight in weights:
            trees.append(learner.fit(data))
            residuals_df = (
                trees[-1]
                .transform(data.rows)
                .withColumn("label", F.expr(f"label - {weight} * prediction"))
            )
            data = replace(data, rows=materialize(residuals_df.drop("prediction")))
        return TreeEnsembleModel(trees, weights)


@dataclass(eq=False)
class TreeEnsembleModel(FittedModel):
    """An ensemble that predicts the weighted sum of its regression trees."""

    members: list[FittedModel]
    weights: list[float]

    def _transform(self, df: DataFrame) -> DataFrame:
        scored_df = with_outputs(df, self.members, F.col("prediction"), "prediction")
        return scored_df.withColumn(
            "prediction", dot(F.col("prediction"), double_array_literal(self.weights))
        )

    def first_rounds(self, rounds: int) -> TreeEnsembleModel:
        """Return the model truncated to its first ``rounds`` trees."""
        return TreeEnsembleModel(self.members[:rounds], self.weights[:rounds])


def leaf_sizes(spark: SparkSession, model: FittedModel) -> list[list[float]]:
    """Return the number of training rows in each leaf of each tree, or an empty list for a baseline model."""
    match model:
        case TargetEncodedModel():
            return leaf_sizes(spark, model.model)
        case TreeEnsembleModel():
            return [
                sizes for member in model.members for sizes in leaf_sizes(spark, member)
            ]
        case MllibModel():
            return TreeNodes.of(spark, model).pruned(0).leaf_sizes
        case PrunedTrees() | ArrayTrees():
            return model.leaf_sizes
    return []
