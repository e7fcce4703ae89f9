"""Adapters between ``TrainingData`` and MLlib estimators."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
from py4j.java_gateway import JavaObject
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.functions.vectors import double_array_literal
from tabulon.learning.base import TrainingData, FittedModel, with_probabilities
from tabulon.learning.layout import to_mllib_vector

_VECTOR_COL = "_vector"


def fit_mllib(
    estimator: Estimator, examples: TrainingData, rows: DataFrame | None = None
) -> MllibModel:
    """Fit an MLlib estimator on ``examples``, or on ``rows`` derived from them if given."""
    train_df, present_classes = _prepare_training_data(
        estimator, examples, examples.rows if rows is None else rows
    )
    return MllibModel(
        drop_training_summary(estimator.fit(train_df)),
        present_classes,
        examples.classes,
    )


def split_thresholds(
    estimator: GBTRegressor, examples: TrainingData
) -> list[np.ndarray]:
    """Return the estimator's candidate split thresholds per feature, in ascending order. Only the JVM exposes them."""
    train_df, _ = _prepare_training_data(estimator, examples, examples.rows)
    jvm = examples.spark._jvm
    java_estimator = estimator._to_java()

    def get_scala_object(name: str) -> JavaObject:
        return getattr(getattr(jvm, f"org.apache.spark.{name}$"), "MODULE$")

    instances = get_scala_object("ml.util.DatasetUtils").extractInstances(
        java_estimator, train_df._jdf, jvm.scala.Option.empty()
    )
    regression = get_scala_object("mllib.tree.configuration.Algo").Regression()
    strategy = java_estimator.getOldBoostingStrategy(
        jvm.PythonUtils.toScalaMap({}), regression
    ).treeStrategy()
    metadata = get_scala_object("ml.tree.impl.DecisionTreeMetadata").buildMetadata(
        instances, strategy, 1, "all"
    )
    splits = get_scala_object("ml.tree.impl.RandomForest").findSplits(
        instances, metadata, estimator.getSeed()
    )
    return [
        np.array([split.threshold() for split in feature_splits], float)
        for feature_splits in splits
    ]


def _prepare_training_data(
    estimator: Estimator, examples: TrainingData, rows: DataFrame
) -> tuple[DataFrame, list[int]]:
    """Set the estimator's input columns, and return the matching DataFrame and the observed classes.

    Column metadata holds the feature and class counts, which saves MLlib a scan for each. The observed classes
    are reindexed to consecutive labels.
    """
    label = F.col("label")
    present_classes = list(examples.sizes) if examples.classes else []
    if present_classes:
        label_index = (
            F.array_position(double_array_literal(present_classes), label) - 1
        ).cast("double")
        label = label_index.alias(
            "label",
            metadata={"ml_attr": {"type": "nominal", "num_vals": len(present_classes)}},
        )
    vector = to_mllib_vector(rows, examples.width).alias(
        _VECTOR_COL, metadata={"ml_attr": {"num_attrs": examples.width}}
    )
    if estimator.hasParam("weightCol"):
        estimator.setWeightCol("weight")
    estimator.setFeaturesCol(_VECTOR_COL)
    return rows.where("weight > 0").select(vector, label, "weight"), present_classes


def drop_training_summary(model: Model) -> Model:
    """Drop a model's training summary to avoid serializing the training plan and session with every task."""
    if getattr(model, "hasSummary", False):
        model._java_obj.setSummary(SparkSession.active()._jvm.scala.Option.empty())
    return model


@dataclass(eq=False)
class MllibModel(FittedModel):
    """Wraps an MLlib model trained on the classes in ``present``, out of ``classes`` in total."""

    model: Model
    present: list[int]
    classes: int

    def _transform(self, df: DataFrame) -> DataFrame:
        scored_df = self.model.transform(
            df.withColumn(_VECTOR_COL, to_mllib_vector(df, self.model.numFeatures))
        )
        if self.classes:
            probability_df = scored_df.withColumn(
                "probability", vector_to_array("probability")
            )
            class_indices = [
                self.present.index(label) if label in self.present else -1
                for label in range(self.classes)
            ]
            probabilities = F.array(
                *(
                    F.coalesce(F.get("probability", index), F.lit(0.0))
                    for index in class_indices
                )
            )
            scored_df = with_probabilities(probability_df, probabilities)
        return scored_df.drop(_VECTOR_COL, "rawPrediction")

    def importances(self) -> np.ndarray:
        return self.model.featureImportances.toArray()

    def first_rounds(self, rounds: int) -> MllibModel:
        """Return a boosted model truncated to its first ``rounds`` trees, using a constructor only the JVM exposes."""
        java_model = self.model._java_obj
        java_cls = getattr(SparkSession.active()._jvm, java_model.getClass().getName())
        dims = (
            [java_model.numFeatures(), 2]
            if self.classes
            else [java_model.numFeatures()]
        )
        truncated = type(self.model)(
            java_cls(
                java_model.uid(),
                java_model.trees()[:rounds],
                java_model.treeWeights()[:rounds],
                *dims,
            )
        )
        return replace(self, model=truncated.setFeaturesCol(_VECTOR_COL))
