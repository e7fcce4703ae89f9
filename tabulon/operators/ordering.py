"""Row indexes, running totals and pagination over a total order, without sorting a group in one task."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabulon.functions.columns import column, columns, nested_literal, group_key
from tabulon.operators.summaries import KEY_COUNT_COLUMN, join_summary
from tabulon.runtime import materialize

# Pages that end within this many rows are computed by merging the top rows of each partition.
SHALLOW_PAGE_END = 10_000

Order = Sequence[str | Column]


def asc_nulls_last(name: str) -> Column:
    """Return an ascending sort expression with nulls last."""
    return column(name).asc_nulls_last()


def desc_nulls_last(name: str) -> Column:
    """Return a descending sort expression with nulls last."""
    return column(name).desc_nulls_last()


def with_row_index(
    df: DataFrame,
    order_by: Order,
    name: str = "position",
    by: Sequence[str] = (),
    size: str | None = None,
) -> DataFrame:
    """Add a consecutive zero-based row index per group; ``size`` names a column for the group's row count.

    Rows are range-partitioned, so a large group spans many tasks, and only per-partition statistics are
    collected to the driver. ``order_by`` should break all ties.
    """
    sort_keys = [*columns(by), *columns(order_by)]
    sorted_df = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    with_ids = materialize(
        sorted_df.withColumns(
            {
                "_part": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = {
        row[0]: row[1:]
        for row in with_ids.groupBy("_part")
        .agg(F.count("*"), F.min("_serial"))
        .collect()
    }
    ordered_stats = [
        partition_stats.get(i, (0, 0))
        for i in range(max(partition_stats, default=0) + 1)
    ]
    *starts, total = accumulate(
        (row_count for row_count, _ in ordered_stats), initial=0
    )
    offsets = nested_literal(
        [start - first_id for start, (_, first_id) in zip(starts, ordered_stats)],
        "array<bigint>",
    )
    indexed = with_ids.withColumn(
        name, F.col("_serial") + offsets[F.col("_part")]
    ).drop("_part", "_serial")
    if not by:
        return (
            indexed.withColumn(size, F.lit(total).cast("bigint")) if size else indexed
        )

    keyed = indexed.withColumn("_group", group_key(by))
    groups = keyed.groupBy("_group").agg(
        F.min(name).alias("_start"), F.count("*").alias(KEY_COUNT_COLUMN)
    )
    joined = join_summary(
        keyed,
        groups.withColumn(size, F.col(KEY_COUNT_COLUMN)) if size else groups,
        ["_group"],
    )
    return joined.withColumn(name, F.col(name) - F.col("_start")).drop(
        "_group", "_start"
    )


def with_running_totals(
    df: DataFrame, order_by: Order, value_cols: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Add a per-group running total ``x_so_far`` (including the current row) and ``x_total`` per value column ``x``.

    Each range partition computes a local cumulative sum, offset by the total of the preceding partitions, so no
    window holds more than one partition's rows or one row per partition.
    """
    partitioned = df.repartitionByRange(*columns(by), *columns(order_by))
    keyed = materialize(
        partitioned.withColumns(
            {"_group": group_key(by), "_part": F.spark_partition_id()}
        )
    )
    group_window = Window.partitionBy("_group")
    preceding_window = group_window.orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    partition_totals = keyed.groupBy("_group", "_part").agg(
        *(F.sum(x).alias(x) for x in value_cols)
    )
    offsets = partition_totals.select(
        "_group",
        "_part",
        *(
            F.coalesce(F.sum(x).over(preceding_window), F.lit(0)).alias(f"{x}_so_far")
            for x in value_cols
        ),
        *(F.sum(x).over(group_window).alias(f"{x}_total") for x in value_cols),
    )
    partition_window = Window.partitionBy("_group", "_part").orderBy(*columns(order_by))
    running_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        keyed.join(offsets, ["_group", "_part"])
        .withColumns(
            {
                f"{x}_so_far": F.col(f"{x}_so_far") + F.sum(x).over(running_window)
                for x in value_cols
            }
        )
        .drop("_group", "_part")
    )


def page(
    df: DataFrame, order_by: Order, rows: int, offset: int = 0, name: str = "position"
) -> DataFrame:
    """Return up to ``rows`` rows starting at ``offset``, each with its global row index.

    Shallow pages, including top-k queries, take a single scan; deep pages index the whole table.
    """
    if offset + rows <= SHALLOW_PAGE_END:
        top_rows = df.orderBy(*columns(order_by)).limit(offset + rows)
        indexed = top_rows.coalesce(1).withColumn(name, F.monotonically_increasing_id())
    else:
        indexed = with_row_index(df, order_by, name)
    return indexed.where((F.col(name) >= offset) & (F.col(name) < offset + rows))


def top_per_group(
    df: DataFrame, by: Order, order_by: Order, k: int, name: str = "rank"
) -> DataFrame:
    """Return the top ``k`` rows of each group, ranked from 1. Each task shuffles at most ``k`` rows per group."""
    rank = F.row_number().over(
        Window.partitionBy(*columns(by)).orderBy(*columns(order_by))
    )
    return df.withColumn(name, rank).where(F.col(name) <= k)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key. Tasks deduplicate before the shuffle, so hot keys stay cheap."""
    return top_per_group(
        df, keys, [desc_nulls_last(name) for name in order_by], 1, "_age"
    ).drop("_age")


def first_per_entity(
    df: DataFrame, key: str, order_by: str, names: Sequence[str]
) -> DataFrame:
    """Return the first non-null value of each column per entity; the values may come from different rows."""
    first_values = (
        F.min_by(
            column(name), F.when(column(name).isNotNull(), column(order_by))
        ).alias(name)
        for name in names
    )
    return df.groupBy(column(key)).agg(*first_values)


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
