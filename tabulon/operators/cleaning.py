"""Data cleaning: row filtering, null imputation and reports of what was removed."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import accumulate
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulon.functions.columns import column, columns, nested_literal, holds
from tabulon.operators.quantiles import column_medians
from tabulon.sources.tables import nan_to_null

Rules = Mapping[str, Column]


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """Remove matching rows. Unlike ``where(~condition)``, this keeps rows where the condition is null."""
    return df.where(~holds(condition))


def passes_all(rules: Rules) -> Column:
    """Return a predicate that is true for rows that pass every rule."""
    return reduce(operator.and_, rules.values())


def filter_funnel(df: DataFrame, rules: Rules) -> DataFrame:
    """Count the rows before and after each rule, applied in order, in a single scan."""
    return build_funnel_report(
        df.agg(F.array(*funnel_count_aggregates(rules)).alias("counts")), list(rules)
    )


def funnel_count_aggregates(rules: Rules, weight: Column | int = 1) -> list[Column]:
    """Build weighted counts of all rows, those that pass the first rule, those that pass the first two, and so on."""
    conditions = accumulate(rules.values(), operator.and_, initial=F.lit(True))
    return [
        F.coalesce(F.sum(F.when(condition, weight)), F.lit(0))
        for condition in conditions
    ]


def build_funnel_report(counts_df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Build one row per rule from the ``counts`` array: the initial row count, then the count after each rule."""
    steps = counts_df.select(
        "counts",
        F.posexplode(nested_literal(list(names), "array<string>")).alias("at", "rule"),
    )
    return steps.selectExpr(
        "at + 1 AS step",
        "rule",
        "counts[at] AS rows_before",
        "counts[at + 1] AS rows_after",
        "counts[at] - counts[at + 1] AS removed",
    )


def fill_median(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Fill nulls with the column's interpolated median. An all-null column stays null."""
    return fill_numbers(df, column_medians(df, names))


def fill_numbers(df: DataFrame, fill_values: Mapping[str, float]) -> DataFrame:
    """Fill nulls with the given numbers, widening an integer column where ``fillna`` would truncate."""
    return df.withColumns(
        {
            name: F.coalesce(column(name), F.lit(value))
            for name, value in fill_values.items()
        }
    )


def filter_sigma_outliers(
    df: DataFrame, names: Sequence[str], sigmas: float = 3.0
) -> tuple[DataFrame, list[dict[str, Any]]]:
    """Keep nulls and values strictly within ``sigmas`` sample standard deviations of the mean, one column at a time.

    Each column's statistics are computed after filtering on the previous columns, and an undefined standard deviation
    is treated as 0. Returns the filtered DataFrame and each column's statistics and bounds.
    """
    stats = []
    for name in names:
        value = column(name)
        row_count, mean, stddev = df.agg(
            F.count("*"), F.avg(value), F.stddev_samp(value)
        ).first()
        low = high = None
        if mean is not None:
            low = mean - sigmas * (stddev or 0.0)
            high = mean + sigmas * (stddev or 0.0)
            df = df.where(value.isNull() | ((value > low) & (value < high)))
        stats.append(
            dict(
                column=name,
                rows_before=row_count,
                mean=mean,
                deviation=stddev,
                low=low,
                high=high,
            )
        )
    return df, stats


def find_constant_columns(df: DataFrame, names: Sequence[str]) -> list[str]:
    """Return the columns in ``names`` that have exactly one distinct non-null value."""
    return [
        name
        for name, value in drop_constant_columns(df, names)[1].items()
        if value is not None
    ]


def drop_constant_columns(
    df: DataFrame, names: Sequence[str] | None = None
) -> tuple[DataFrame, dict[str, Any]]:
    """Drop the columns in ``names`` (default: all) with fewer than two distinct values, detected in a single scan.

    Nulls and NaNs are ignored, and -0.0 equals 0.0. Also returns each dropped column's value, or None if it has none.
    """
    names = df.columns if names is None else names
    mins, maxes = (
        [agg_fn(column(name)) for name in names] for agg_fn in (F.min, F.max)
    )
    aggregates = (F.struct(low, low < high) for low, high in zip(mins, maxes))
    _, *stats = nan_to_null(df).agg(F.count("*"), *aggregates).first()
    dropped = {name: value for name, (value, varies) in zip(names, stats) if not varies}
    return (
        df.select(*columns([name for name in df.columns if name not in dropped])),
        dropped,
    )
