"""Model evaluation metrics. Each function aggregates scored rows per group.

Input rows need ``label`` and ``prediction`` (or a score). An optional ``weight`` column holds frequency weights.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulon.functions.columns import column, columns
from tabulon.functions.numbers import weighted_variance
from tabulon.operators.ordering import desc_nulls_last, with_running_totals

_ROUNDING_TOLERANCE = 1e-12
_MIN_PROBABILITY = 1e-15


def _weight(df: DataFrame) -> Column:
    return F.col("weight").cast("bigint") if "weight" in df.columns else F.lit(1)


def regression_scores(
    scored_df: DataFrame, by: Sequence[str] = (), num_features: Column | int = 0
) -> DataFrame:
    """Compute ``n``, ``rmse``, ``r2`` relative to the group mean, and ``adjusted_r2`` given ``num_features``.

    R-squared is null for a constant label, and exactly 0 when it is within floating-point tolerance of 0.
    """
    weight, label = _weight(scored_df), F.col("label")
    stats_df = scored_df.groupBy(*columns(by)).agg(
        F.sum(weight).alias("n"),
        (F.sum(weight * F.pow(label - F.col("prediction"), 2)) / F.sum(weight)).alias(
            "mse"
        ),
        F.when(F.min(label) < F.max(label), weighted_variance(label, weight)).alias(
            "variance"
        ),
    )
    n = F.col("n")
    unexplained_ratio = F.try_divide("mse", "variance")
    r2 = 1 - unexplained_ratio
    adjusted_r2 = 1 - unexplained_ratio * F.try_divide(n - 1, n - num_features - 1)
    return stats_df.select(
        *columns(by),
        n,
        F.sqrt("mse").alias("rmse"),
        _snap_to_zero(r2).alias("r2"),
        _snap_to_zero(adjusted_r2).alias("adjusted_r2"),
    )


def _snap_to_zero(value: Column) -> Column:
    return F.when(F.abs(value) <= _ROUNDING_TOLERANCE, 0.0).otherwise(value)


def confusion_counts(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the weighted row count of each observed (label, prediction) pair as ``weight``."""
    return scored_df.groupBy(*columns(by), "label", "prediction").agg(
        F.sum(_weight(scored_df)).alias("weight")
    )


def binary_scores(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the confusion matrix for classes 0 and 1, and the metrics derived from hard predictions.

    ``f1`` is for class 1 only. ``balanced_accuracy`` is the mean recall of the observed classes.
    ``roc_auc`` and ``pr_auc`` (average precision) are null where they are undefined.
    """
    cells = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}
    counts = (
        F.sum(
            F.when(
                F.expr(f"label = {label} AND prediction = {prediction}"),
                _weight(scored_df),
            ).otherwise(0)
        ).alias(name)
        for name, (label, prediction) in cells.items()
    )
    recall = "try_divide(tp, tp + fn)"
    specificity = "try_divide(tn, tn + fp)"
    return (
        scored_df.groupBy(*columns(by))
        .agg(*counts)
        .selectExpr("*", "tp + fp + fn + tn AS n", "tp + fn AS positives")
        .selectExpr(
            "*",
            "try_divide(tp + tn, n) AS accuracy",
            f"coalesce(({recall} + {specificity}) / 2, {recall}, {specificity}) AS balanced_accuracy",
            "coalesce(try_divide(2 * tp, 2 * tp + fp + fn), 0) AS f1",
            f"({recall} + {specificity}) / 2 AS roc_auc",
            f"{recall} * coalesce(try_divide(tp, tp + fp), 0) + try_divide(fn, n) AS pr_auc",
        )
    )


def class_scores(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``actual``, ``predicted`` and ``correct`` row counts and ``f1`` for each observed or predicted class."""
    unpivoted_df = confusion_counts(scored_df, by).select(
        *columns(by),
        F.expr(
            "stack(2, label, weight, 0L, IF(label = prediction, weight, 0L), prediction, 0L, weight, 0L)"
            " AS (label, actual, predicted, correct)"
        ),
    )
    totals_df = unpivoted_df.groupBy(*columns(by), "label").agg(
        *(F.sum(x).alias(x) for x in ("actual", "predicted", "correct"))
    )
    return totals_df.withColumn("f1", F.expr("2 * correct / (actual + predicted)"))


def multiclass_scores(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``accuracy``, ``balanced_accuracy`` and macro-averaged ``f1`` for any number of classes."""
    return (
        class_scores(scored_df, by)
        .groupBy(*columns(by))
        .agg(
            F.sum("actual").alias("n"),
            F.try_divide(F.sum("correct"), F.sum("actual")).alias("accuracy"),
            F.avg(F.try_divide("correct", "actual")).alias("balanced_accuracy"),
            F.avg("f1").alias("f1"),
        )
    )


def compute_scores(
    num_classes: int,
    scored_df: DataFrame,
    by: Sequence[str] = (),
    num_features: int = 0,
) -> DataFrame:
    """Compute regression, binary or multiclass metrics depending on ``num_classes`` (0 for regression)."""
    if not num_classes:
        return regression_scores(scored_df, by, num_features)
    return (
        binary_scores(scored_df, by)
        if num_classes <= 2
        else multiclass_scores(scored_df, by)
    )


def ranking_scores(
    scored_df: DataFrame, score_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute exact ``roc_auc`` (ties count as half) and uninterpolated ``average_precision`` for labels 0 and 1.

    Rows are counted per distinct score and running totals are computed in parallel, without binning.
    """
    weight = _weight(scored_df)
    counts_df = scored_df.groupBy(*columns(by), column(score_col)).agg(
        F.sum(weight).alias("n"),
        F.sum(F.when(F.col("label") == 1, weight).otherwise(0)).alias("hits"),
    )
    cumulative_df = with_running_totals(
        counts_df, [desc_nulls_last(score_col)], ["n", "hits"], by
    )
    return cumulative_df.groupBy(*columns(by)).agg(
        F.sum("n").alias("n"),
        F.sum("hits").alias("positives"),
        F.expr(
            "try_divide(sum((n - hits) * (hits_so_far - hits / 2)), double(sum(hits)) * sum(n - hits)) AS roc_auc"
        ),
        F.expr(
            "try_divide(sum(hits * (hits_so_far / n_so_far)), sum(hits)) AS average_precision"
        ),
    )


def probability_scores(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``log_loss`` and ``accuracy`` from the ``probability`` of class 1."""
    weight = _weight(scored_df)
    probability = F.col("probability")
    is_positive = F.col("label") == 1
    likelihood = F.greatest(
        F.when(is_positive, probability).otherwise(1 - probability),
        F.lit(_MIN_PROBABILITY),
    )
    return scored_df.groupBy(*columns(by)).agg(
        F.sum(weight).alias("n"),
        (-F.sum(weight * F.log(likelihood)) / F.sum(weight)).alias("log_loss"),
        (
            F.sum(weight * ((probability > 0.5) == is_positive).cast("int"))
            / F.sum(weight)
        ).alias("accuracy"),
    )
