"""Define supervised learning problems over DataFrame columns, and fit and evaluate models for them."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulon.functions.columns import column, columns
from tabulon.learning.base import (
    TrainingData,
    FittedModel,
    Learner,
    repartition_for_training,
)
from tabulon.learning.metrics import compute_scores
from tabulon.learning.preparation import (
    Preprocessor,
    PreprocessingConfig,
    fit_preprocessor,
)
from tabulon.operators.summaries import apply_per_distinct
from tabulon.runtime import materialize, materialize_with_count


@dataclass(eq=False)
class TableModel(FittedModel):
    """A fitted preprocessor and the model trained on its features."""

    preparation: Preprocessor
    model: FittedModel

    def _transform(self, df: DataFrame) -> DataFrame:
        return self.model.transform(self.preparation.transform(df)).drop("features")

    def transform_distinct(self, df: DataFrame) -> DataFrame:
        """Return the same result as ``transform``, at lower cost when many rows have identical features."""
        return apply_per_distinct(df, self.preparation.sources, self.transform)

    def ranked_features(self, by_column: bool = False) -> list[tuple[str, float, int]]:
        """Return ``(name, importance, rank)`` tuples sorted by descending absolute importance, then by name.

        If ``by_column`` is set, the importances of one-hot features are summed per source column.
        """
        names = [
            feature.source if by_column else feature.name
            for feature in self.preparation.features
        ]
        totals = dict.fromkeys(names, 0.0)
        for name, importance in zip(names, self.model.importances(), strict=True):
            totals[name] += float(importance)
        ranked = sorted(totals, key=lambda name: (-abs(totals[name]), name))
        return [(name, totals[name], rank) for rank, name in enumerate(ranked, 1)]


@dataclass(frozen=True)
class Problem:
    """The target and feature columns of a supervised learning problem. ``classes`` is 0 for regression."""

    target: str
    numbers: Sequence[str]
    categories: Sequence[str] = ()
    classes: int = 0

    def preparation(
        self, train_df: DataFrame, config: PreprocessingConfig
    ) -> Preprocessor:
        """Fit only the preprocessor, for jobs that need each row's features alongside its key."""
        return fit_preprocessor(train_df, self.numbers, self.categories, config)

    def prepare(
        self, df: DataFrame, config: PreprocessingConfig, **extra_cols: str
    ) -> tuple[Preprocessor, TrainingData]:
        """Return the fitted preprocessor and training data, aggregating duplicates into weighted rows in one scan.

        ``extra_cols`` names columns to keep in the training data, such as ``fold="fold"``. If it includes
        ``split``, the preprocessor is fitted on the train split only.
        """
        non_feature_cols = {"label": column(self.target).cast("double"), **extra_cols}
        group_keys = [
            *columns([*self.numbers, *self.categories]),
            *(
                column(source).alias(f"_{name}")
                for name, source in non_feature_cols.items()
            ),
        ]
        deduped_df, row_count = materialize_with_count(
            df.groupBy(*group_keys).agg(F.count("*").cast("double").alias("_weight"))
        )
        train_df = (
            deduped_df.where("_split = 'train'")
            if "split" in extra_cols
            else deduped_df
        )
        preprocessor = fit_preprocessor(
            train_df, self.numbers, self.categories, config, copies="_weight"
        )
        features_df = preprocessor.transform(
            repartition_for_training(deduped_df, row_count, preprocessor.width)
        )
        examples_df = features_df.selectExpr(
            "features",
            *(f"_{name} AS {name}" for name in (*non_feature_cols, "weight")),
        )
        return preprocessor, TrainingData(
            materialize(examples_df), preprocessor.arities, self.classes
        )

    def fit(
        self, train_df: DataFrame, learner: Learner, config: PreprocessingConfig
    ) -> TableModel:
        """Fit a preprocessor and a model on the training rows."""
        preprocessor, data = self.prepare(train_df, config)
        return TableModel(preprocessor, learner.fit(data))

    def fit_in_place(
        self, train_df: DataFrame, learner: Learner, config: PreprocessingConfig
    ) -> TableModel:
        """Like ``fit``, but skip deduplication and materialization, which do not pay off for single-pass learners."""
        preprocessor = self.preparation(train_df, config)
        label = column(self.target).cast("double").alias("label")
        examples_df = preprocessor.transform(train_df).select(
            "features", label, F.lit(1.0).alias("weight")
        )
        return TableModel(
            preprocessor,
            learner.fit(TrainingData(examples_df, preprocessor.arities, self.classes)),
        )

    def scores(self, predictions_df: DataFrame) -> DataFrame:
        """Compute evaluation metrics per ``split``, excluding rows with a missing target."""
        labelled_df = predictions_df.select(
            "split", column(self.target).alias("label"), "prediction"
        ).dropna(subset="label")
        return compute_scores(self.classes, labelled_df, ["split"])

    def score_by_split(self, predictions_df: DataFrame) -> dict[str, float | None]:
        """Return the primary metric for each split: F1 for classification, R-squared for regression."""
        return dict(
            self.scores(predictions_df)
            .select("split", "f1" if self.classes else "r2")
            .collect()
        )


def as_binary(predictions_df: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Keep only class 1's ``probability``, and predict 1 where it is strictly above the threshold."""
    binary_df = predictions_df.withColumn("probability", F.col("probability")[1])
    return binary_df.withColumn(
        "prediction", (F.col("probability") > threshold).cast("int")
    )
