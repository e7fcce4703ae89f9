"""Ensemble models: voting, bagging and stacking."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulon.functions.columns import columns, seeded_uniform
from tabulon.functions.numbers import finite_or_null
from tabulon.functions.vectors import double_array_literal, total, vote_shares
from tabulon.learning.base import TrainingData, FittedModel, Learner, with_probabilities
from tabulon.operators.ordering import union_all
from tabulon.runtime import map_concurrently


def with_outputs(
    df: DataFrame, members: Sequence[FittedModel], output: Column, output_col: str
) -> DataFrame:
    """Score the rows with every member in one scan, storing each ``output`` in the array column ``output_col``."""
    input_cols, member_cols = df.columns, []
    for i, member in enumerate(members):
        df = member.transform(df).select(
            *columns([*input_cols, *member_cols]), output.alias(f"_{member.uid}_{i}")
        )
        member_cols.append(f"_{member.uid}_{i}")
    return df.select(*columns(input_cols), F.array(*member_cols).alias(output_col))


def predictions_by_member(df: DataFrame, members: Sequence[FittedModel]) -> DataFrame:
    """Return one row per input row and model, with the zero-based ``member`` index and its ``prediction``.

    All members are scored in one scan. A prediction is null if it or its underlying probability is not finite.
    """
    input_cols = df.columns
    for i, member in enumerate(members):
        scored_df = member.transform(df)
        score = (
            F.col("probability")[0]
            if "probability" in scored_df.columns
            else F.col("prediction")
        )
        df = scored_df.select(
            *columns(df.columns),
            F.when(finite_or_null(score).isNotNull(), F.col("prediction")).alias(
                f"_{i}"
            ),
        )
    return df.select(
        *columns(input_cols),
        F.posexplode(F.array(*df.columns[len(input_cols) :])).alias(
            "member", "prediction"
        ),
    )


@dataclass(eq=False)
class VotingModel(FittedModel):
    """Predicts the majority class (lowest on ties) or the mean for regression. ``votes`` holds member predictions."""

    members: list[FittedModel]
    classes: int

    def _transform(self, df: DataFrame) -> DataFrame:
        votes_df = with_outputs(df, self.members, F.col("prediction"), "votes")
        votes = F.col("votes")
        if not self.classes:
            return votes_df.withColumn("prediction", total(votes) / len(self.members))
        return with_probabilities(votes_df, vote_shares(votes, self.classes))


@dataclass(frozen=True)
class Voting(Learner):
    """Fits a voting ensemble of different learners on the same training data."""

    members: Sequence[Learner]

    def fit(self, examples: TrainingData) -> VotingModel:
        return self._fit(examples)

    def _fit(self, examples: TrainingData) -> VotingModel:
        models = map_concurrently(
            examples.spark, lambda member: member.fit(examples), self.members
        )
        return VotingModel(models, examples.classes)


@dataclass(frozen=True)
class Bagging(Learner):
    """Fits one base learner on each of ``count`` bootstrap samples.

    With ``balanced``, each class is downsampled to about the size of the minority class. All samples
    are drawn in one pass and stored as weights, so no row is copied per member.
    """

    member: Learner
    count: int = 10
    balanced: bool = False
    seed: int = 0

    def fit(self, examples: TrainingData) -> VotingModel:
        return self._fit(examples)

    def _fit(self, examples: TrainingData) -> VotingModel:
        cdf = double_array_literal(_poisson_cdf(1.0))
        if self.balanced:
            minority_size = min(examples.sizes.values(), default=1.0)
            rates = [
                minority_size / examples.sizes.get(label, minority_size)
                for label in range(examples.classes)
            ]
            cdf = double_array_literal([_poisson_cdf(rate) for rate in rates])[
                F.col("label").cast("int")
            ]
        sampled_df = (
            examples.unmerged()
            .withColumn(
                "member", F.explode(F.sequence(F.lit(0), F.lit(self.count - 1)))
            )
            .withColumn(
                "chance",
                seeded_uniform(F.col("copy"), F.col("member"), F.lit(self.seed)),
            )
            .where(F.col("chance") >= cdf[0])
            .withColumn(
                "weight",
                F.size(F.filter(cdf, lambda threshold: F.col("chance") >= threshold)),
            )
        )
        resamples = TrainingData.merged(
            sampled_df.drop("copy", "chance"), examples.arities, examples.classes
        )
        models = map_concurrently(
            examples.spark,
            lambda i: self.member.fit(resamples.where(F.col("member") == i)),
            range(self.count),
        )
        return VotingModel(models, examples.classes)


def _poisson_cdf(rate: float) -> list[float]:
    return list(
        accumulate(math.exp(-rate) * rate**k / math.factorial(k) for k in range(12))
    )


@dataclass(eq=False)
class StackedModel(FittedModel):
    """Applies a ``final`` meta-model to the members' outputs, which are kept in ``member_outputs``."""

    members: list[FittedModel]
    final: FittedModel
    classes: int

    def _transform(self, df: DataFrame) -> DataFrame:
        return self.combine(with_member_outputs(df, self.members, self.classes))

    def combine(self, df: DataFrame) -> DataFrame:
        """Apply the final model to rows that already have their ``member_outputs``."""
        meta_features_df = df.withColumns(
            {self.uid: F.col("features"), "features": F.col("member_outputs")}
        )
        return (
            self.final.transform(meta_features_df)
            .withColumn("features", F.col(self.uid))
            .drop(self.uid)
        )


def with_member_outputs(
    df: DataFrame, members: Sequence[FittedModel], num_classes: int
) -> DataFrame:
    """Add ``member_outputs``: each member's prediction, or its probabilities for all classes but the first."""
    output = (
        F.slice("probability", 2, num_classes - 1)
        if num_classes
        else F.array("prediction")
    )
    nested_df = with_outputs(df, members, output, "member_outputs")
    return nested_df.withColumn("member_outputs", F.flatten("member_outputs"))


def with_out_of_fold_outputs(
    df: DataFrame, fold_members: Sequence[Sequence[FittedModel]], num_classes: int
) -> DataFrame:
    """Add ``member_outputs`` from the members fitted with the row's ``fold`` held out."""
    return union_all(
        [
            with_member_outputs(df.where(F.col("fold") == fold), members, num_classes)
            for fold, members in enumerate(fold_members)
        ]
    )


@dataclass(frozen=True)
class Stacking(Learner):
    """Fits a ``final`` meta-learner on the members' out-of-fold outputs. Requires a ``fold`` column."""

    members: Sequence[Learner]
    final: Learner
    folds: int = 5

    reads_sparse = True

    def fit_with_folds(
        self, examples: TrainingData
    ) -> tuple[StackedModel, list[list[FittedModel]]]:
        """Return the stacked model and, for each fold, the members fitted with that fold held out."""
        subsets = [
            examples,
            *(examples.where(F.col("fold") != fold) for fold in range(self.folds)),
        ]
        models = iter(
            map_concurrently(
                examples.spark,
                lambda job: job[1].fit(job[0]),
                product(subsets, self.members),
            )
        )
        full_data_members, *fold_members = (
            [next(models) for _ in self.members] for _ in subsets
        )
        out_of_fold_df = with_out_of_fold_outputs(
            examples.rows, fold_members, examples.classes
        )
        num_meta_features = len(self.members) * (
            examples.classes - 1 if examples.classes else 1
        )
        meta_features_df = out_of_fold_df.selectExpr(
            "member_outputs AS features", "label", "weight"
        )
        final_model = self.final.fit(
            TrainingData.merged(
                meta_features_df, [0] * num_meta_features, examples.classes
            )
        )
        return (
            StackedModel(full_data_members, final_model, examples.classes),
            fold_members,
        )

    def _fit(self, examples: TrainingData) -> StackedModel:
        return self.fit_with_folds(examples)[0]


@dataclass(eq=False)
class OneVsRestModel(FittedModel):
    """One binary classifier per class, with probabilities normalized to sum to 1."""

    members: list[FittedModel]

    def _transform(self, df: DataFrame) -> DataFrame:
        scored_df = with_outputs(
            df, self.members, F.col("probability")[1], "probability"
        )
        probabilities = F.col("probability")
        return with_probabilities(
            scored_df, F.transform(probabilities, lambda p: p / total(probabilities))
        )


def fit_one_vs_rest(learner: Learner, examples: TrainingData) -> OneVsRestModel:
    """Fit a multiclass model by training a binary learner on each class against the rest."""
    binary_datasets = [
        examples.one_against_rest(label) for label in range(examples.classes)
    ]
    return OneVsRestModel(
        map_concurrently(examples.spark, learner.fit, binary_datasets)
    )
