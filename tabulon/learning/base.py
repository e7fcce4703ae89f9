"""Base classes for learners, training data and fitted models.

Features are stored in a single dense or sparse column (see ``layout``). Class labels are zero-based. A fitted model
adds a ``prediction`` column and, for classification, a ``probability`` array column.
"""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
from pyspark.ml import Model
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tabulon.functions.columns import columns
from tabulon.functions.vectors import argmax, double_array_literal
from tabulon.learning.layout import MAX_DENSE_FEATURES, to_dense, is_sparse
from tabulon.learning.target_order import TargetEncoder
from tabulon.runtime import materialize, materialize_with_count, choose_num_partitions

# Training makes many short passes, so each task needs enough rows to amortize its scheduling overhead.
_MIN_ROWS_PER_TASK = 12_000
_MAX_VALUES_PER_TASK = 16_000_000
# Approximate size of a cached row excluding features, measured in numeric values. Each model adds half a value.
_ROW_OVERHEAD = 12
_MIN_RUN_LENGTH = 1024


class FittedModel(Model):
    """A ``pyspark.ml`` model implemented as a dataclass whose fields hold all persistent state."""

    def __post_init__(self) -> None:
        Model.__init__(self)

    def importances(self) -> np.ndarray:
        """Return feature importances: signed coefficients, or normalized error reduction for tree models."""
        raise NotImplementedError(f"{type(self).__name__} does not rank its features")


@dataclass(eq=False)
class TransformedFeaturesModel(FittedModel):
    """Wraps a ``model`` fitted on transformed features. Scored rows retain their original features."""

    model: FittedModel

    def _transform(self, df: DataFrame) -> DataFrame:
        scored = self.model.transform(
            self._change(df.withColumn(self.uid, F.col("features")))
        )
        return scored.withColumn("features", F.col(self.uid)).drop(self.uid)

    def importances(self) -> np.ndarray:
        return self.model.importances()

    @abstractmethod
    def _change(self, df: DataFrame) -> DataFrame: ...


@dataclass(eq=False)
class DenseFeaturesModel(TransformedFeaturesModel):
    """Wraps a model that requires dense feature vectors."""

    width: int

    def _change(self, df: DataFrame) -> DataFrame:
        return to_dense(df, self.width)


def with_probabilities(df: DataFrame, probability: Column) -> DataFrame:
    """Add ``probability`` and its argmax as ``prediction``, breaking ties by lowest class index."""
    return df.withColumn("probability", probability).withColumn(
        "prediction", argmax(F.col("probability")).cast("double")
    )


@dataclass(frozen=True)
class TrainingData:
    """A training dataset with ``features``, ``label`` and ``weight`` columns.

    ``classes`` is the number of classes, or 0 for regression. ``arities`` has one entry per feature: its
    cardinality if it is categorical, otherwise 0.
    """

    rows: DataFrame
    arities: Sequence[int]
    classes: int = 0

    @classmethod
    def merged(
        cls, df: DataFrame, arities: Sequence[int], num_classes: int = 0
    ) -> TrainingData:
        """Deduplicate rows, weighting each distinct row by its count or the sum of its existing weights.

        When duplicates are common, this greatly reduces the data scanned in each training pass.
        """
        keys = [name for name in df.columns if name != "weight"]
        weight = F.sum("weight") if "weight" in df.columns else F.count("*")
        distinct_df, num_rows = materialize_with_count(
            df.groupBy(*keys).agg(weight.cast("double").alias("weight"))
        )
        return cls(
            materialize(repartition_for_training(distinct_df, num_rows, len(arities))),
            arities,
            num_classes,
        )

    @property
    def spark(self) -> SparkSession:
        return self.rows.sparkSession

    @property
    def width(self) -> int:
        return len(self.arities)

    @cached_property
    def _totals(self) -> list[Row]:
        label = F.col("label").cast("int") if self.classes else F.lit(0)
        aggregates = F.count("*").alias("rows"), F.sum("weight").alias("weight")
        return self.rows.groupBy(label.alias("label")).agg(*aggregates).collect()

    @property
    def stored_rows(self) -> int:
        return sum(row.rows for row in self._totals)

    @property
    def sizes(self) -> dict[int, float]:
        """Total weight per class, for classes with positive weight."""
        return dict(
            sorted((row.label, row.weight) for row in self._totals if row.weight > 0)
        )

    @property
    def size(self) -> float:
        return sum(self.sizes.values())

    @property
    def is_trivial(self) -> bool:
        """Whether the dataset has no rows, no features or only one class."""
        return not self.width or len(self.sizes) < (2 if self.classes else 1)

    @cached_property
    def target_order(self) -> TargetEncoder:
        """The target-based category ordering shared by all trees trained on this dataset."""
        return TargetEncoder.fit(
            to_dense(self.rows, self.width), self.arities, self.classes
        )

    def with_features(self, df: DataFrame, arities: Sequence[int]) -> TrainingData:
        """Return the same examples with new features, reusing the cached row counts and weight totals."""
        transformed = TrainingData(df, arities, self.classes)
        vars(transformed)["_totals"] = self._totals
        return transformed

    def where(self, condition: Column) -> TrainingData:
        return replace(self, rows=self.rows.where(condition))

    def weighted_by_class(self, class_weights: Mapping[int, float]) -> TrainingData:
        factor = double_array_literal(
            [class_weights.get(label, 0.0) for label in range(self.classes)]
        )[F.col("label").cast("int")]
        return replace(
            self, rows=self.rows.withColumn("weight", F.col("weight") * factor)
        )

    def one_against_rest(self, label: int) -> TrainingData:
        return replace(
            self,
            rows=self.rows.withColumn(
                "label", (F.col("label") == label).cast("double")
            ),
            classes=2,
        )

    def for_models(self, num_models: int) -> DataFrame:
        """Repartition the rows for a learner that fits ``num_models`` models per pass."""
        return repartition_for_training(
            self.rows, self.stored_rows, self.width, num_models
        )

    def unmerged(self, num_models: int = 1) -> DataFrame:
        """Expand to unit-weight rows identified by ``copy``, for learners that resample or do not support weights.

        Copies are distributed in small batches so that a high-weight row does not cause partition skew.
        """
        run_length = max(_MIN_RUN_LENGTH, math.isqrt(int(self.size)))
        runs_df = self.rows.where("weight >= 1").selectExpr(
            "*",
            f"explode(sequence(0, CAST(weight AS bigint) - 1, {run_length})) AS run",
            "xxhash64(*) AS origin",
        )
        copy_expr = f"explode(sequence(run, least(run + {run_length}, CAST(weight AS bigint)) - 1)) AS copy"
        expanded_df = repartition_for_training(
            runs_df, int(self.size), self.width, num_models
        ).selectExpr("features", "label", "origin", copy_expr)
        return expanded_df.selectExpr(
            "features", "label", "1D AS weight", "xxhash64(origin, copy) AS copy"
        )


def repartition_for_training(
    df: DataFrame, num_rows: int, num_features: int, num_models: int = 1
) -> DataFrame:
    """Repartition for ``num_rows`` feature vectors and sort each partition deterministically by row values.

    Fitting more models per pass lowers both the minimum and maximum rows per task: each row takes more work and more
    memory, as a forest stores a sample count per tree with every row. Similar rows are sorted together because tree
    traversal is faster when consecutive rows take the same branches.
    """
    num_partitions = choose_num_partitions(
        df.sparkSession,
        num_rows,
        _MIN_ROWS_PER_TASK // min(1 + num_models // 10, 20),
        _MAX_VALUES_PER_TASK
        // (_ROW_OVERHEAD + min(num_features, MAX_DENSE_FEATURES) + num_models // 2),
    )
    row_hash = F.xxhash64(*columns(df.columns))
    sort_cols = [name for name in ("label", "features") if name in df.columns]
    return df.repartition(num_partitions, row_hash).sortWithinPartitions(
        *sort_cols, row_hash
    )


class Learner(ABC):
    """Base class for estimators, implemented as frozen dataclasses of hyperparameters.

    Sparse features are converted to dense unless the learner sets ``reads_sparse``.
    """

    reads_sparse = False

    def fit(self, data: TrainingData) -> FittedModel:
        """Fit the model, falling back to the baseline if the data has no rows, no features or only one class."""
        if data.is_trivial:
            return Baseline()._fit(data)
        if self.reads_sparse or not is_sparse(data.rows):
            return self._fit(data)
        dense_data = data.with_features(to_dense(data.rows, data.width), data.arities)
        return DenseFeaturesModel(self._fit(dense_data), data.width)

    @property
    def family(self) -> Learner:
        """Grouping key shared by learners whose models ``fit_family`` can derive from a single fit."""
        return self

    def fit_family(
        self, learners: Sequence[Learner], data: TrainingData
    ) -> list[FittedModel]:
        """Fit multiple learners that belong to this learner's family."""
        return [learner.fit(data) for learner in learners]

    @abstractmethod
    def _fit(self, data: TrainingData) -> FittedModel: ...


@dataclass(frozen=True)
class Baseline(Learner):
    """Predicts the majority class for classification, or the mean for regression."""

    reads_sparse = True

    def _fit(self, data: TrainingData) -> ConstantModel:
        if data.classes:
            class_sizes = data.sizes or dict.fromkeys(range(data.classes), 1.0)
            priors = [
                class_sizes.get(label, 0.0) / sum(class_sizes.values())
                for label in range(data.classes)
            ]
            return ConstantModel(data.width, shares=priors)
        weighted_sum = data.rows.agg(F.sum(F.col("label") * F.col("weight"))).first()[0]
        return ConstantModel(
            data.width, mean=weighted_sum / data.size if data.size else 0.0
        )


@dataclass(eq=False)
class ConstantModel(FittedModel):
    """Predicts the same class probabilities (``shares``) or the same ``mean`` for every row."""

    width: int
    mean: float = 0.0
    shares: list[float] | None = None

    def _transform(self, df: DataFrame) -> DataFrame:
        if self.shares:
            return with_probabilities(df, double_array_literal(self.shares))
        return df.withColumn("prediction", F.lit(self.mean))

    def importances(self) -> np.ndarray:
        return np.zeros(self.width)
