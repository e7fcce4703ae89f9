"""Exact distributed quantiles.

Spark's ``percentile`` collects a group's distinct values in one task. Here equal values are counted first
and ranked by distributed running totals, which scales to large groups and skewed values.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulon.functions.columns import column, columns
from tabulon.operators.ordering import with_running_totals
from tabulon.operators.reshaping import to_long

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def quantiles(
    df: DataFrame,
    value: str,
    levels: Mapping[str, float],
    by: Sequence[str] = (),
    weight_col: str | None = None,
) -> DataFrame:
    """Return one row per group that has non-null values, with a column for each named quantile level.

    Level p interpolates linearly at position ``p * (n - 1)`` of the sorted non-null values.
    ``weight_col`` holds frequency weights: the number of observations each row represents.
    """
    non_null = df.where(column(value).isNotNull())
    grouped = non_null.groupBy(
        *columns(by), column(value).cast("double").alias("_value")
    )
    counts = grouped.agg(F.sum(column(weight_col or F.lit(1))).alias("count"))
    ranked = with_running_totals(counts, ["_value"], ["count"], by)
    return ranked.groupBy(*columns(by)).agg(
        *(_interpolated(p).alias(name) for name, p in levels.items())
    )


def column_medians(
    df: DataFrame, names: Sequence[str], weight_col: str | None = None
) -> dict[str, float]:
    """Return the interpolated median of each column that has non-null values."""
    long_df = to_long(df, names, "double", keep=[weight_col] if weight_col else [])
    return dict(
        quantiles(
            long_df, "value", {"median": 0.5}, ["column_name"], weight_col
        ).collect()
    )


def _interpolated(level: float) -> Column:
    position = level * (F.col("count_total") - 1)
    lower = F.min(F.when(F.col("count_so_far") > F.floor(position), F.col("_value")))
    upper = F.min(F.when(F.col("count_so_far") > F.ceil(position), F.col("_value")))
    return F.when(lower == upper, lower).otherwise(
        lower + (upper - lower) * F.max(position % 1)
    )
