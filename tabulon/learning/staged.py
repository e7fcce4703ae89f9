"""Epoch-based logistic regression with checkpoints for resuming interrupted training.

MLlib's logistic regression cannot resume from a saved optimizer state. This one uses full-batch Adam (Kingma and
Ba, 2015), so its entire state is three arrays and a resumed run reproduces an uninterrupted one.

Input rows have ``label`` (0 or 1), ``split`` and either dense ``features`` or ``present``, the indices of the
features equal to 1. Only the ``train`` split is used for training; all splits are evaluated in the same pass.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.functions.vectors import (
    as_matrix,
    dot,
    double_array_literal,
    sigmoid,
    total,
)
from tabulon.learning.base import FittedModel, with_probabilities
from tabulon.learning.passes import sum_over_batches
from tabulon.learning.store import is_saved, load_model, save_model
from tabulon.runtime import cached

CURVE_SCHEMA = "epoch int, split string, n bigint, log_loss double, accuracy double"
SPLITS = ("train", "validation", "test")

_MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.999


@dataclass(eq=False)
class SigmoidUnit(FittedModel):
    """Logistic regression weights (intercept last), optimizer state and the learning ``curve`` up to ``epoch``.

    ``setup`` records the input features and hyperparameters used for training.
    """

    weights: np.ndarray
    gradient_mean: np.ndarray
    gradient_square: np.ndarray
    epoch: int = 0
    curve: list[list] = field(default_factory=list)
    setup: str = ""

    def _transform(self, df: DataFrame) -> DataFrame:
        weights = double_array_literal(self.weights[:-1])
        if "present" in df.columns:
            score = total(F.transform("present", lambda index: weights[index]))
        else:
            score = dot(F.col("features"), weights)
        scored_df = df.withColumn(
            "probability", sigmoid(score + float(self.weights[-1]))
        )
        return with_probabilities(
            scored_df, F.array(1 - F.col("probability"), "probability")
        )


@dataclass(frozen=True)
class StagedTraining:
    """A trainer that saves a checkpoint under ``folder`` after each epoch listed in ``stages``.

    ``inputs`` identifies the source of the features, such as an encoder's fingerprint. Checkpoints with different
    inputs or hyperparameters are rejected, since their weights would be meaningless.
    """

    folder: str
    stages: Sequence[int] = (20, 40, 60)
    rate: float = 0.1
    alpha: float = 1e-3
    inputs: str = ""

    def latest(self, spark: SparkSession) -> SigmoidUnit | None:
        """Load the latest complete checkpoint, or return ``None`` if there is none."""
        checkpoint_paths = (
            self._stage_folder(epoch) for epoch in reversed(self.stages)
        )
        return next(
            (
                load_model(spark, path)
                for path in checkpoint_paths
                if is_saved(spark, path)
            ),
            None,
        )

    def resumed(self, spark: SparkSession, num_features: int) -> SigmoidUnit:
        """Return the latest checkpoint, which must match the current setup, or an untrained model if none exists."""
        setup = f"{num_features} features from {self.inputs or 'unnamed inputs'}, rate {self.rate}, alpha {self.alpha}"
        model = self.latest(spark) or SigmoidUnit(
            *np.zeros((3, num_features + 1)), setup=setup
        )
        if model.setup != setup:
            raise ValueError(
                f"{self.folder} holds stages of {model.setup}, not of {setup}; choose another folder"
            )
        return model

    def run(
        self, df: DataFrame, num_features: int, until: int | None = None
    ) -> SigmoidUnit:
        """Resume from the latest checkpoint and train the remaining stages, or only those up to epoch ``until``."""
        model = self.resumed(df.sparkSession, num_features)
        features_col = "present" if "present" in df.columns else "features"
        split_index = F.array_position(F.lit(list(SPLITS)), F.col("split")) - 1
        with cached(
            df.select(
                features_col, F.col("label").cast("double"), split_index.alias("split")
            )
        ) as cached_df:
            for end_epoch in self.stages:
                if model.epoch < end_epoch <= (until or end_epoch):
                    self._train(model, cached_df, end_epoch)
                    save_model(df.sparkSession, model, self._stage_folder(end_epoch))
        return model

    def _train(self, model: SigmoidUnit, df: DataFrame, end_epoch: int) -> None:
        gradient, _ = _measure(df, model.weights)
        while model.epoch < end_epoch:
            model.epoch += 1
            gradient[:-1] += self.alpha * model.weights[:-1]
            model.gradient_mean += (1 - _MEAN_DECAY) * (gradient - model.gradient_mean)
            model.gradient_square += (1 - _SQUARE_DECAY) * (
                gradient**2 - model.gradient_square
            )
            direction = model.gradient_mean / (1 - _MEAN_DECAY**model.epoch)
            scale = np.sqrt(model.gradient_square / (1 - _SQUARE_DECAY**model.epoch))
            model.weights -= self.rate * direction / (scale + 1e-8)
            gradient, metrics = _measure(df, model.weights)
            model.curve += [[model.epoch, *split_metrics] for split_metrics in metrics]

    def _stage_folder(self, epoch: int) -> str:
        return os.path.join(self.folder, f"epoch-{epoch}")


def _measure(
    df: DataFrame, weights: np.ndarray
) -> tuple[np.ndarray, list[tuple[str, int, float, float]]]:
    """Compute the mean gradient over the train split, and each split's row count, log loss and accuracy."""
    num_features = len(weights) - 1

    def aggregate_batch(batch: pa.RecordBatch) -> np.ndarray:
        labels = batch["label"].to_numpy()
        splits = batch["split"].to_numpy()
        is_sparse = "present" in batch.column_names
        if is_sparse:
            cols, rows = (
                np.asarray(fn(batch["present"]))
                for fn in (pc.list_flatten, pc.list_parent_indices)
            )
            logits = np.bincount(rows, weights[cols], len(batch)) + weights[-1]
        else:
            features = as_matrix(batch["features"])
            logits = features @ weights[:-1] + weights[-1]
        errors = (np.exp(-np.logaddexp(0, -logits)) - labels) * (splits == 0)
        gradient = (
            np.bincount(cols, errors[rows], num_features)
            if is_sparse
            else errors @ features
        )
        row_metrics = (
            None,
            np.logaddexp(0, logits) - labels * logits,
            (logits > 0) == labels,
        )
        return np.concatenate(
            (
                gradient,
                [errors.sum()],
                *(np.bincount(splits, x, len(SPLITS)) for x in row_metrics),
            )
        )

    sums = sum_over_batches(df, aggregate_batch, (num_features + 1 + 3 * len(SPLITS),))
    counts, losses, correct_counts = sums[num_features + 1 :].reshape(3, -1)
    metrics = [
        (name, int(n), loss / n, correct / n)
        for name, n, loss, correct in zip(SPLITS, counts, losses, correct_counts)
        if n
    ]
    return sums[: num_features + 1] / max(counts[0], 1), metrics
