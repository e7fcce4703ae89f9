"""Pearson correlation over pairwise-complete observations."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from tabulon.functions.columns import (
    column,
    columns,
    nested_literal,
    unpack_group_key,
    group_key,
)
from tabulon.operators.ordering import desc_nulls_last, top_per_group

_MOMENTS_TYPE = "struct<mean double, squares double, low double, high double>"
_PARTIAL_MOMENTS_SCHEMA = (
    f"_a int, _b int, n bigint, products double, x {_MOMENTS_TYPE}, y {_MOMENTS_TYPE}"
)
_PAIRS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class _PairMoments:
    """Moment matrices whose entry (a, b) describes column a over the rows where both a and b are finite."""

    n: np.ndarray
    products: np.ndarray
    mean: np.ndarray
    squares: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @staticmethod
    def of(values: np.ndarray) -> _PairMoments:
        """Compute moments from an array of shape (columns, rows), with NaN for missing values."""
        is_finite = np.isfinite(values)
        mask = is_finite.astype(float)
        filled = np.where(is_finite, values, 0)
        column_means = filled.sum(axis=1, keepdims=True) / np.maximum(
            mask.sum(axis=1, keepdims=True), 1
        )
        centred = (filled - column_means) * mask
        n = mask @ mask.T
        mean_offset = centred @ mask.T / np.maximum(n, 1)
        min_input = np.where(is_finite, values, np.inf)
        max_input = np.where(is_finite, values, -np.inf)
        return _PairMoments(
            n,
            centred @ centred.T - n * mean_offset * mean_offset.T,
            column_means + mean_offset,
            centred**2 @ mask.T - n * mean_offset**2,
            np.column_stack(
                [
                    min_input.min(axis=1, where=column_mask, initial=np.inf)
                    for column_mask in is_finite
                ]
            ),
            np.column_stack(
                [
                    max_input.max(axis=1, where=column_mask, initial=-np.inf)
                    for column_mask in is_finite
                ]
            ),
        )

    def __add__(self, other: _PairMoments) -> _PairMoments:
        n = self.n + other.n
        delta = other.mean - self.mean
        weight = other.n / np.maximum(n, 1)
        return _PairMoments(
            n,
            self.products + other.products + self.n * weight * delta * delta.T,
            self.mean + weight * delta,
            self.squares + other.squares + self.n * weight * delta**2,
            np.minimum(self.low, other.low),
            np.maximum(self.high, other.high),
        )

    def as_rows(self, group: pa.Array) -> pa.RecordBatch:
        """Return one row per column pair in the upper triangle, including the diagonal."""
        a, b = np.triu_indices(len(self.n))
        names = ["mean", "squares", "low", "high"]
        x, y = (
            pa.StructArray.from_arrays([vars(self)[name][idx] for name in names], names)
            for idx in ((a, b), (b, a))
        )
        pair = {
            "_a": a.astype(np.int32),
            "_b": b.astype(np.int32),
            "n": self.n[a, b].astype(np.int64),
        }
        return pa.record_batch(
            {
                "group": group.take(0 * a),
                **pair,
                "products": self.products[a, b],
                "x": x,
                "y": y,
            }
        )


def _partial_moments(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield partial moments for each group in a partition, flushing early to bound memory use."""
    groups, moments = {}, {}
    for batch in batches:
        values = np.array(
            [batch[i].to_numpy(zero_copy_only=False) for i in range(width)]
        )
        encoded = batch["name"].dictionary_encode()
        order = np.argsort(encoded.indices, kind="stable")
        for name, rows in zip(
            encoded.dictionary.to_pylist(),
            np.split(order, np.cumsum(np.bincount(encoded.indices))),
        ):
            update = _PairMoments.of(values.take(rows, axis=1))
            groups[name], moments[name] = batch["group"].take(rows[:1]), (
                moments[name] + update if name in moments else update
            )
            if len(moments) * width**2 > _PAIRS_PER_TASK:
                yield from (
                    moments.pop(key).as_rows(groups.pop(key)) for key in list(moments)
                )
    yield from (moments[name].as_rows(groups[name]) for name in moments)


def correlation_matrix(
    df: DataFrame, names: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the count of finite ``pairs`` and their ``correlation`` per group and ordered column pair.

    Booleans count as 0 and 1. The correlation is null unless both columns have at least two distinct values on
    those rows. Each task sums masked matrix products in one pass, which avoids exploding and shuffling input rows.
    """
    values = [
        column(name).cast("double").alias(f"x{i}") for i, name in enumerate(names)
    ]
    rows = df.select(
        *values, group_key(by).alias("group"), F.to_json(group_key(by)).alias("name")
    )
    if not by:
        placeholder_row = (
            df.sparkSession.range(1, numPartitions=1)
            .select(group_key(by), F.lit(""))
            .toDF("group", "name")
        )
        rows = rows.unionByName(placeholder_row, allowMissingColumns=True)
    schema = StructType(
        [rows.schema["group"], *DataType.fromDDL(_PARTIAL_MOMENTS_SCHEMA)]
    )
    partial_moments = rows.mapInArrow(partial(_partial_moments, len(names)), schema)

    def mean_delta(side: str) -> Column:
        pair_window = Window.partitionBy("group", "_a", "_b")
        mean = F.col(f"{side}.mean")
        return mean - F.try_divide(
            F.sum(mean * F.col("n")).over(pair_window), F.sum("n").over(pair_window)
        )

    denominator_sql = (
        "sqrt(sum(x.squares + n * dx * dx)) * sqrt(sum(y.squares + n * dy * dy))"
    )
    pearson = F.expr(f"try_divide(sum(products + n * dx * dy), {denominator_sql})")
    both_vary = F.expr("min(x.low) < max(x.high) AND min(y.low) < max(y.high)")
    upper_triangle = (
        partial_moments.withColumns({"dx": mean_delta("x"), "dy": mean_delta("y")})
        .groupBy("group", "_a", "_b")
        .agg(F.sum("n").alias("pairs"), F.when(both_vary, pearson).alias("r"))
        .select(*unpack_group_key("group", by), "_a", "_b", "pairs", "r")
    )
    labels = nested_literal(list(names), "array<string>")
    full_matrix = upper_triangle.selectExpr(
        "*", "explode(array_distinct(array(array(_a, _b), array(_b, _a)))) AS cell"
    )
    return full_matrix.select(
        *columns(by),
        labels[F.col("cell")[0]].alias("column_a"),
        labels[F.col("cell")[1]].alias("column_b"),
        "pairs",
        F.expr("IF(_a = _b OR abs(r) > 1, signum(r), r) AS correlation"),
    )


def top_correlated_columns(
    matrix: DataFrame, target: str, k: int, by: Sequence[str] = (), digits: int = 2
) -> DataFrame:
    """Return the ``k`` columns per group most strongly correlated with ``target`` in a correlation matrix.

    ``strength`` is the absolute correlation rounded half-even; ties are broken by column name.
    """
    candidates = matrix.where(
        (F.col("column_a") == target) & (F.col("column_b") != target)
    )
    strengths = candidates.withColumn(
        "strength", F.bround(F.abs("correlation"), digits)
    ).dropna(subset="strength")
    return top_per_group(
        strengths,
        [*by, "column_a"],
        [desc_nulls_last("strength"), "column_b"],
        k,
        "strength_rank",
    )
