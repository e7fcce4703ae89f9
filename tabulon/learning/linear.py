"""Linear models. Scoring uses column expressions regardless of the solver used for fitting."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulon.functions.numbers import weighted_mean, weighted_variance
from tabulon.functions.vectors import double_array_literal, softmax
from tabulon.learning.base import TrainingData, FittedModel, Learner, with_probabilities
from tabulon.learning.layout import MAX_DENSE_FEATURES, is_sparse, weighted_sum
from tabulon.learning.mllib import fit_mllib
from tabulon.learning.moments import Moments, cohort_moments, solve_min_norm
from tabulon.learning.newton import Cohorts, NewtonSolver, log_loss
from tabulon.learning.scatter import SparseSums
from tabulon.operators.sampling import balanced_weights

# Score assigned to classes that are absent from the training data.
LOG_ZERO = -1e300


@dataclass(eq=False)
class LinearModel(FittedModel):
    """A linear regression model with an identity or log link."""

    coefficients: np.ndarray
    intercept: float
    link: Literal["identity", "log"] = "identity"

    def _transform(self, df: DataFrame) -> DataFrame:
        score = (
            weighted_sum(df, double_array_literal(self.coefficients)) + self.intercept
        )
        return df.withColumn(
            "prediction", F.exp(score) if self.link == "log" else score
        )

    def importances(self) -> np.ndarray:
        return self.coefficients


@dataclass(eq=False)
class LinearClassifier(FittedModel):
    """Computes one linear score per class and converts the scores to probabilities with softmax."""

    coefficients: np.ndarray
    intercepts: np.ndarray

    @classmethod
    def among(
        cls, examples: TrainingData, coefficients: np.ndarray, intercepts: np.ndarray
    ) -> LinearClassifier:
        """Build a classifier from each observed class's parameters. With two, the first may be omitted and scores 0."""
        model = cls(
            np.zeros((examples.classes, examples.width)),
            np.full(examples.classes, LOG_ZERO),
        )
        present_classes = list(examples.sizes)
        fitted_classes = present_classes[-len(intercepts) :]
        model.intercepts[present_classes] = 0
        model.coefficients[fitted_classes], model.intercepts[fitted_classes] = (
            coefficients,
            intercepts,
        )
        return model

    def _transform(self, df: DataFrame) -> DataFrame:
        scores = (
            (
                weighted_sum(df, double_array_literal(weights)) + float(intercept)
                if weights.any()
                else F.lit(float(intercept))
            )
            for weights, intercept in zip(self.coefficients, self.intercepts)
        )
        return with_probabilities(
            df.withColumn("probability", F.array(*scores)),
            softmax(F.col("probability")),
        )

    def importances(self) -> np.ndarray:
        if len(self.coefficients) == 2:
            return self.coefficients[1] - self.coefficients[0]
        return np.ptp(self.coefficients, axis=0)


def one_vs_rest_signs(examples: TrainingData) -> np.ndarray:
    """Return a target column per one-vs-rest model: 1 for its class, -1 for the others. Two classes need only one."""
    present_classes = list(examples.sizes)
    return (
        2
        * np.eye(examples.classes)[
            :, present_classes[1:] if len(present_classes) == 2 else present_classes
        ]
        - 1
    )


def resolve_class_weights(
    examples: TrainingData, class_weights: Sequence[float]
) -> dict[int, float]:
    """Map each class to its weight, indexing ``class_weights`` from class 0 and defaulting to 1."""
    return dict.fromkeys(range(examples.classes), 1.0) | dict(enumerate(class_weights))


def class_moments(examples: TrainingData) -> list[Moments]:
    """Compute the moments of each observed class."""
    return cohort_moments(examples.rows, examples.width, ends=list(examples.sizes)[1:])


@dataclass(frozen=True)
class LeastSquares(Learner):
    """Minimizes summed squared error plus ``alpha`` times the squared coefficients. Classes are encoded as -1 and 1.

    Dense problems are solved exactly, taking the minimum-norm solution if there are several. Sparse problems
    are solved with the conjugate gradient method.
    """

    alpha: float = 0.0

    reads_sparse = True

    def _fit(self, examples: TrainingData) -> FittedModel:
        if is_sparse(examples.rows):
            return self._fit_sparse(examples)
        if not examples.classes:
            return LinearModel(
                *cohort_moments(examples.rows, examples.width)[0].ridge(self.alpha)
            )
        moments_by_class = class_moments(examples)
        overall = sum(moments_by_class[1:], moments_by_class[0])
        rhs = np.column_stack(
            [
                2 * moments.size * (moments.mean - overall.mean)[:-1]
                for moments in moments_by_class
            ]
        )
        coefficients = solve_min_norm(
            overall.scatter[:-1, :-1] + self.alpha * np.eye(examples.width), rhs
        ).T
        mean_targets = np.array(
            [2 * moments.size / overall.size - 1 for moments in moments_by_class]
        )
        return LinearClassifier.among(
            examples, coefficients, mean_targets - coefficients @ overall.mean[:-1]
        )

    def _fit_sparse(self, examples: TrainingData) -> FittedModel:
        sums = SparseSums.of(examples)
        size = examples.size
        if examples.classes:
            feature_sums = sums.totals.sum(axis=0)
            cross_products = 2 * sums.totals - feature_sums
            mean_targets = 2 * np.array([*examples.sizes.values()]) / size - 1
        else:
            feature_sums = sums.totals[0]
            cross_products = sums.totals[1:]
            mean_targets = np.array(
                examples.rows.agg(
                    weighted_mean(F.col("label"), F.col("weight"))
                ).first()
            )
        rhs = cross_products - np.outer(mean_targets, feature_sums)
        coefficients = sums.solve(
            feature_sums[None] / size, np.array([size]), rhs, self.alpha
        )
        intercepts = mean_targets - coefficients @ feature_sums / size
        if examples.classes:
            return LinearClassifier.among(examples, coefficients, intercepts)
        return LinearModel(coefficients[0], float(intercepts[0]))


@dataclass(frozen=True)
class ElasticNet(Learner):
    """Minimizes ``mean(r**2) / 2 + alpha * (l1_ratio * sum|w| + (1 - l1_ratio) * sum(w**2) / 2)``; ratio 1 is the lasso."""

    alpha: float = 1.0
    l1_ratio: float = 0.5

    reads_sparse = True

    def _fit(self, examples: TrainingData) -> LinearModel:
        # MLlib divides the L2 penalty, but not the L1 penalty, by the label's standard deviation.
        label_std = math.sqrt(
            examples.rows.agg(
                weighted_variance(F.col("label"), F.col("weight"))
            ).first()[0]
        )
        l1_penalty = self.alpha * self.l1_ratio
        l2_penalty = self.alpha * (1 - self.l1_ratio) * label_std
        penalty = l1_penalty + l2_penalty
        estimator = LinearRegression(
            regParam=penalty,
            elasticNetParam=l1_penalty / (penalty or 1),
            standardization=False,
            maxIter=1000,
            tol=1e-10,
        ).setSolver("l-bfgs" if is_sparse(examples.rows) else "auto")
        return _to_linear_model(fit_mllib(estimator, examples).model)


@dataclass(frozen=True)
class Huber(Learner):
    """Huber regression: squared error up to ``epsilon`` times a fitted scale, and absolute error beyond."""

    epsilon: float = 1.35
    iterations: int = 300

    reads_sparse = True

    def _fit(self, examples: TrainingData) -> LinearModel:
        estimator = LinearRegression(
            loss="huber", epsilon=self.epsilon, maxIter=self.iterations
        )
        return _to_linear_model(fit_mllib(estimator, examples).model)


@dataclass(frozen=True)
class Tweedie(Learner):
    """A Tweedie GLM with a log link and variance proportional to ``mean ** power``: 1 is Poisson and 2 is Gamma."""

    power: float = 1.5

    def _fit(self, examples: TrainingData) -> LinearModel:
        # The tiny penalty only serves to make the solution unique when indicator features are collinear.
        estimator = GeneralizedLinearRegression(
            family="tweedie",
            variancePower=float(self.power),
            linkPower=0.0,
            regParam=1e-8,
            tol=1e-4,
        )
        return _to_linear_model(fit_mllib(estimator, examples).model, "log")


def _to_linear_model(
    model, link: Literal["identity", "log"] = "identity"
) -> LinearModel:
    return LinearModel(model.coefficients.toArray(), model.intercept, link)


@dataclass(frozen=True)
class Logistic(Learner):
    """Minimizes summed log loss plus ``alpha / 2`` times the squared coefficients. The intercept is not penalized.

    With ``balanced``, every class has the same total weight; otherwise ``class_weights`` applies. Binary problems
    with few features are fitted exactly by Newton's method, and anything larger by MLlib's L-BFGS.
    """

    alpha: float = 1.0
    balanced: bool = False
    tolerance: float = 1e-6
    passes: int = 100
    class_weights: Sequence[float] = ()

    reads_sparse = True

    def _fit(self, examples: TrainingData) -> LinearClassifier:
        class_weights = (
            balanced_weights(examples.sizes)
            if self.balanced
            else resolve_class_weights(examples, self.class_weights)
        )
        penalty = self.alpha / examples.size
        if len(examples.sizes) == 2 and examples.width <= MAX_DENSE_FEATURES:
            cohort_weights = np.array(
                [[class_weights.get(label, 0.0)] for label in range(examples.classes)]
            )
            cohorts = Cohorts(
                F.col("label"), one_vs_rest_signs(examples), cohort_weights
            )
            params = NewtonSolver(
                log_loss, penalty, self.tolerance, self.passes
            ).planes(examples, cohorts)
            return LinearClassifier.among(examples, params[:, :-1], params[:, -1])
        estimator = LogisticRegression(
            regParam=penalty,
            standardization=False,
            tol=self.tolerance,
            maxIter=self.passes,
        )
        model = fit_mllib(estimator, examples.weighted_by_class(class_weights)).model
        return LinearClassifier.among(
            examples, model.coefficientMatrix.toArray(), model.interceptVector.toArray()
        )
