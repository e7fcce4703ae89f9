"""Skew-aware joins of an aggregate back to its source table, where one key may account for a third of all rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulon.functions.columns import columns, group_key
from tabulon.runtime import (
    fits_broadcast,
    materialize_with_count,
    materialize_with_metrics,
    estimate_size_in_values,
    choose_num_partitions,
)

KEY_COUNT_COLUMN = "_copies"

_MAX_HOT_KEYS = 10_000
_MIN_ROWS_PER_SALT = 10_000


def join_summary(
    df: DataFrame,
    summary: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    width: int | None = None,
) -> DataFrame:
    """Join ``summary`` back to ``df``. Its ``KEY_COUNT_COLUMN`` must hold each key's row count in ``df``.

    A small summary is broadcast; ``width`` is its number of values per row if it contains arrays. Otherwise each
    hot key is salted in proportion to its row count, and only the bounded list of hot keys is broadcast.
    """
    materialized_df, metrics = materialize_with_metrics(
        summary,
        values=estimate_size_in_values(summary, width),
        rows=F.sum(KEY_COUNT_COLUMN),
    )
    if fits_broadcast(metrics["values"], 1):
        return df.join(
            F.broadcast(materialized_df.drop(KEY_COUNT_COLUMN)), list(on), how
        )

    num_salts = F.ceil(
        F.col(KEY_COUNT_COLUMN)
        / max(_MIN_ROWS_PER_SALT, metrics["rows"] / _MAX_HOT_KEYS)
    )
    hot_keys = (
        materialized_df.select(*columns(on), num_salts.alias("_salts"))
        .where("_salts > 1")
        .distinct()
    )
    salt = F.coalesce(
        F.pmod(F.xxhash64(*columns(df.columns)), F.col("_salts")), F.lit(0)
    )
    salted_df = df.join(F.broadcast(hot_keys), list(on), "left").withColumn(
        "_salt", salt
    )
    replicated_df = materialized_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [*on, "_salt"], how).drop(
        "_salt", "_salts", KEY_COUNT_COLUMN
    )


def apply_per_distinct(
    df: DataFrame,
    input_cols: Sequence[str],
    add_columns: Callable[[DataFrame], DataFrame],
    width: int = 16,
) -> DataFrame:
    """Run an expensive transform once per distinct combination of ``input_cols`` and join its new columns back."""
    distinct_df, count = materialize_with_count(
        df.groupBy(*columns(input_cols)).agg(F.count("*").alias(KEY_COUNT_COLUMN))
    )
    num_partitions = choose_num_partitions(df.sparkSession, count, 2_000, 1_000_000)
    enriched_df = add_columns(
        distinct_df.repartition(num_partitions, *columns(input_cols))
    )
    lookup_df = enriched_df.withColumn("_inputs", group_key(input_cols)).drop(
        *input_cols
    )
    return join_summary(
        df.withColumn("_inputs", group_key(input_cols)),
        lookup_df,
        ["_inputs"],
        width=width,
    ).drop("_inputs")
