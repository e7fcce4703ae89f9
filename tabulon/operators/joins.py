"""Equi-joins.

None of these forces a join strategy. Spark broadcasts a side that it measures to be small; otherwise each side
has its own shuffle exchange, which lets adaptive query execution split a skewed key across many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulon.functions.columns import column, columns
from tabulon.functions.strings import text_contains
from tabulon.operators.ordering import asc_nulls_last, top_per_group
from tabulon.runtime import materialize


def left_join_salting_nulls(df: DataFrame, other: DataFrame, on: str) -> DataFrame:
    """Left join, salting null join keys (which never match) so they are not all shuffled to one partition."""
    left_salt = F.when(column(on).isNull(), F.xxhash64(*columns(df.columns))).otherwise(
        0
    )
    # Avoid a literal: the optimizer would fold it into a filter and drop the salt from the shuffle keys.
    right_salt = column(on).isNull().cast("bigint")
    return (
        df.withColumn("_lane", left_salt)
        .join(other.withColumn("_lane", right_salt), [on, "_lane"], "left")
        .drop("_lane")
    )


def lookup_join(
    df: DataFrame, lookup: DataFrame, on: str, drop_unresolved: bool = False
) -> DataFrame:
    """Join a lookup table after removing its exact duplicate rows. Null keys never match."""
    return (
        df.join(lookup.distinct(), on)
        if drop_unresolved
        else left_join_salting_nulls(df, lookup.distinct(), on)
    )


def geocode_places(
    df: DataFrame,
    gazetteer: DataFrame,
    on: str,
    rank: str | None = None,
    must_contain: str | None = None,
) -> DataFrame:
    """Left join each place to its gazetteer entry.

    With ``rank`` the gazetteer may list several candidates and the one with the lowest value is used. With
    ``must_contain`` only places whose name contains that text (case-insensitive) are resolved.
    """
    if must_contain:
        gazetteer = gazetteer.where(text_contains(on, must_contain, ignore_case=True))
    if rank:
        best_matches = top_per_group(
            gazetteer, [on], [asc_nulls_last(rank)], 1, "_choice"
        ).drop("_choice", rank)
        return left_join_salting_nulls(df, materialize(best_matches), on)
    return lookup_join(df, gazetteer, on)


def successor_join(
    df: DataFrame,
    successors: DataFrame,
    key: str,
    previous_key: str,
    successor_cols: Sequence[str],
) -> DataFrame:
    """Join each row to the successors whose ``previous_key`` references it, adding ``successor_cols`` as ``next_*``."""
    keyed_successors = successors.select(
        column(previous_key).alias(key),
        *(column(name).alias(f"next_{name}") for name in successor_cols),
    )
    return df.join(keyed_successors, key)


def reference_counts(
    children: DataFrame, foreign_key: str, parents: DataFrame, key: str
) -> DataFrame:
    """Return one row per foreign key value, including null, with its ``references`` count and parent columns.

    Parent columns are null for orphaned keys. Children are aggregated before the join, so a heavily
    referenced parent contributes only one row.
    """
    counts = children.groupBy(column(foreign_key).alias("target")).agg(
        F.count("*").alias("references")
    )
    return counts.join(parents, F.col("target") == column(key), "left")
