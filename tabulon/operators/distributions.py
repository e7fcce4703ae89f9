"""Aggregations for charts: histograms, threshold curves, densities, box plots and shares.

Rows are counted per bin or value first. Empty bins are filled in afterwards, from at most one entry per
bin and group.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulon.functions.columns import (
    column,
    columns,
    nested_literal,
    unpack_group_key,
    group_key,
)
from tabulon.functions.numbers import percent
from tabulon.operators.quantiles import QUARTILES, quantiles
from tabulon.operators.reshaping import to_long
from tabulon.operators.summaries import KEY_COUNT_COLUMN, join_summary
from tabulon.runtime import materialize
from tabulon.sources.tables import literal_table


def histogram(
    df: DataFrame,
    value: str,
    low: float,
    high: float,
    bins: int,
    by: Sequence[str] = (),
) -> DataFrame:
    """Count rows (``n``) per group and equal-width bin from ``low`` to ``high``, including empty bins.

    A bin includes ``bin_start`` and excludes ``bin_end``, except that the last includes ``high``.
    """
    width = (high - low) / bins

    def bin_edge(index: Column) -> Column:
        return float(low) + index * width

    value_col = column(value)
    estimate = F.floor((value_col - low) / width)
    index = (
        estimate
        - (value_col < bin_edge(estimate)).cast("int")
        + (value_col >= bin_edge(estimate + 1)).cast("int")
    )
    counts = _counts_by_bucket(
        df.where(value_col.between(low, high)), F.least(index, F.lit(bins - 1)), by
    )
    bin_col = F.col("bin")
    return counts.withColumn(
        "bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1)))
    ).select(
        *columns(by),
        bin_col,
        bin_edge(bin_col).alias("bin_start"),
        bin_edge(bin_col + 1).alias("bin_end"),
        F.coalesce(F.col("counts")[bin_col], F.lit(0)).alias("n"),
    )


def threshold_impact(
    df: DataFrame, value: str, thresholds: range, by: Sequence[str] = ()
) -> DataFrame:
    """Count each group's rows strictly above each ascending ``threshold``, as ``impacted`` and ``impacted_pct``."""
    steps = (column(value) - thresholds.start) / thresholds.step
    num_exceeded = F.ceil(F.least(F.greatest(steps, F.lit(0)), F.lit(len(thresholds))))
    counts = _counts_by_bucket(df.where(column(value).isNotNull()), num_exceeded, by)

    def sum_counts(buckets: Column) -> Column:
        return F.aggregate(
            F.map_values(buckets), F.lit(0).cast("bigint"), lambda total, n: total + n
        )

    impacted = sum_counts(
        F.map_filter("counts", lambda bucket, _: bucket > F.col("at"))
    )
    return counts.select(
        "*",
        F.posexplode(nested_literal(list(thresholds), "array<int>")).alias(
            "at", "threshold"
        ),
    ).select(
        *columns(by),
        "threshold",
        impacted.alias("impacted"),
        percent(impacted, sum_counts(F.col("counts"))).alias("impacted_pct"),
    )


def _counts_by_bucket(df: DataFrame, bucket: Column, by: Sequence[str]) -> DataFrame:
    counts = df.groupBy(*columns(by), bucket.cast("int").alias("bucket")).count()
    entries = F.collect_list(F.struct("bucket", "count"))
    return counts.groupBy(*columns(by)).agg(F.map_from_entries(entries).alias("counts"))


def density_curve(
    df: DataFrame, value: str, grid: Sequence[float], by: Sequence[str] = ()
) -> DataFrame:
    """Estimate each group's Gaussian kernel ``density`` at each grid ``point``, with ``bandwidth`` from Scott's rule.

    Groups with fewer than two distinct values are omitted. The kernel is evaluated once per distinct value.
    """
    non_null = df.select(group_key(by).alias("group"), column(value).alias("x")).where(
        "x IS NOT NULL"
    )
    group_stats = non_null.groupBy("group").agg(
        F.count("*").alias("n"),
        F.count("*").alias(KEY_COUNT_COLUMN),
        F.when(
            F.min("x") < F.max("x"), F.stddev_samp("x") * F.pow(F.count("*"), -0.2)
        ).alias("bandwidth"),
    )
    counts = join_summary(
        non_null.groupBy("group", "x").count(),
        group_stats.where("bandwidth IS NOT NULL"),
        ["group"],
    )
    distance = (F.col("point") - F.col("x")) / F.col("bandwidth")
    kernel_sum = F.sum(F.col("count") * F.exp(-0.5 * distance * distance))
    return (
        counts.withColumn(
            "point", F.explode(nested_literal(list(grid), "array<double>"))
        )
        .groupBy("group", "n", "bandwidth", "point")
        .agg(
            (
                kernel_sum / (F.col("n") * F.col("bandwidth") * math.sqrt(math.tau))
            ).alias("density")
        )
        .select(*unpack_group_key("group", by), "point", "bandwidth", "density")
    )


def box_plot_stats(
    df: DataFrame, names: Sequence[str], iqr_multiplier: float = 1.5
) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts for each column.

    Whiskers extend to the most extreme values within ``iqr_multiplier`` interquartile ranges of the box.
    """
    long_df = to_long(df, names, "double")
    value = F.col("value")
    margin = iqr_multiplier * (F.col("q3") - F.col("q1"))
    lower_fence = F.col("q1") - margin
    upper_fence = F.col("q3") + margin
    column_quartiles = F.broadcast(
        quantiles(long_df, "value", QUARTILES, ["column_name"])
    )
    stats = (
        long_df.join(column_quartiles, "column_name")
        .groupBy("column_name")
        .agg(
            F.count(value).alias("n"),
            *(F.max(name).alias(name) for name in QUARTILES),
            F.min(F.when(value.between(lower_fence, upper_fence), value)).alias(
                "whisker_low"
            ),
            F.max(F.when(value.between(lower_fence, upper_fence), value)).alias(
                "whisker_high"
            ),
            F.count_if(value < lower_fence).alias("outliers_low"),
            F.count_if(value > upper_fence).alias("outliers_high"),
        )
    )
    names_df = literal_table(
        df.sparkSession, [(name,) for name in names], "column_name string"
    )
    return names_df.join(stats, "column_name", "left").fillna(
        0, ["n", "outliers_low", "outliers_high"]
    )


def shares(
    df: DataFrame, names: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Return each value combination's row count ``n``, its ``within`` group's size ``group_n``, and ``share_pct``."""
    counts = materialize(
        df.groupBy(*columns([*within, *names])).agg(F.count("*").alias("n"))
    )
    if within:
        keyed = counts.withColumn("_group", group_key(within))
        totals = keyed.groupBy("_group").agg(
            F.sum("n").alias("group_n"), F.count("*").alias(KEY_COUNT_COLUMN)
        )
        counts = join_summary(keyed, totals, ["_group"]).drop("_group")
    else:
        counts = counts.withColumn(
            "group_n", F.lit(counts.agg(F.sum("n")).first()[0]).cast("bigint")
        )
    return counts.withColumn("share_pct", percent(F.col("n"), F.col("group_n")))


def class_conditional_distribution(
    df: DataFrame, names: Sequence[str], label: str
) -> DataFrame:
    """Return the row count ``n`` and class-conditional ``probability`` per column, class and non-null value."""
    long_df = to_long(df, names, "string", keep=[label]).where("value IS NOT NULL")
    counts = shares(long_df, ["value"], within=["column_name", label])
    return counts.select(
        "column_name", column(label), "value", "n", F.expr("n / group_n AS probability")
    )
