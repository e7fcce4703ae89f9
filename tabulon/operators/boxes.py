"""Bounding-box joins and aggregations over 2D points."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulon.functions.columns import column, columns
from tabulon.operators.blocks import BLOCK_ROWS, measure_tiles, meet_in_blocks
from tabulon.operators.strips import (
    MAX_PAIRED_BLOCKS,
    ROUNDING_TOLERANCE,
    split_skewed_tiles,
)
from tabulon.operators.summaries import KEY_COUNT_COLUMN, join_summary
from tabulon.runtime import materialize

_BILLION = 1e9


@dataclass(frozen=True)
class Box:
    """Matches points whose ``x`` and ``y`` columns differ by strictly less than ``dx`` and ``dy``, as doubles."""

    x: str
    y: str
    dx: float
    dy: float

    def in_own_tile(
        self, df: DataFrame, span: int, by: Sequence[str] = ()
    ) -> DataFrame:
        """Add the ``tile`` that contains each point. Tiles measure ``span * dx`` by ``span * dy``."""
        i = F.floor(column(self.x) / (span * self.dx))
        j = F.floor(column(self.y) / (span * self.dy))
        return df.withColumn(
            "tile", F.struct(*columns(by), i.alias("_tile_x"), j.alias("_tile_y"))
        )

    def in_reached_tiles(
        self, df: DataFrame, span: int, by: Sequence[str] = ()
    ) -> DataFrame:
        """Replicate each row to every ``tile`` that its box overlaps, allowing for rounding error."""

        def explode_axis(name: str, radius: float) -> Column:
            bounds = (
                F.floor(
                    (column(name) + sign * radius * (1 + ROUNDING_TOLERANCE))
                    / (span * radius)
                )
                for sign in (-1, 1)
            )
            return F.explode(F.sequence(*bounds))

        tiled = df.withColumn("_tile_x", explode_axis(self.x, self.dx)).withColumn(
            "_tile_y", explode_axis(self.y, self.dy)
        )
        return tiled.withColumn(
            "tile", F.struct(*columns(by), "_tile_x", "_tile_y")
        ).drop("_tile_x", "_tile_y")


def box_join(
    queries: DataFrame, points: DataFrame, box: Box, name: str = "nearby"
) -> DataFrame:
    """Join each query row to the points in its box, nesting the point's columns in the struct ``name``.

    The result has one row per matching pair. Use ``box_sums`` when only totals are needed.
    """
    tiled_points = box.in_own_tile(points, 1).select(
        "tile", F.struct(*columns(points.columns)).alias(name)
    )
    point = column(name)
    in_box = (F.abs(point[box.x] - column(box.x)) < box.dx) & (
        F.abs(point[box.y] - column(box.y)) < box.dy
    )
    return (
        box.in_reached_tiles(queries, 1)
        .join(tiled_points, "tile")
        .where(in_box)
        .drop("tile")
    )


def box_sums(
    queries: DataFrame,
    points: DataFrame,
    box: Box,
    amounts: Mapping[str, Column],
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Add to each query row the sum of each named amount over the points in its box, without materializing pairs.

    Both sides are pre-aggregated by position. Amounts are summed in fixed point, as whole units and billionths.
    This is exact, so subtracting prefix sums introduces no rounding error.
    """
    coord_cols = [box.x, box.y]
    parts = {}
    for name, amount in amounts.items():
        parts[f"{name}_units"] = F.rint(amount)
        parts[f"{name}_billionths"] = F.rint((amount - F.rint(amount)) * _BILLION)
    sites = (
        points.dropna(subset=coord_cols)
        .groupBy(*columns(coord_cols))
        .agg(
            *(
                F.coalesce(F.sum(part), F.lit(0.0)).alias(name)
                for name, part in parts.items()
            )
        )
    )
    probes = (
        queries.dropna(subset=coord_cols)
        .groupBy(*columns(coord_cols))
        .agg(F.count("*").alias(KEY_COUNT_COLUMN))
    )
    sums = sum_sites_in_box(probes, sites, box, list(parts), block_rows=block_rows)
    totals = {
        name: F.coalesce(
            (column(f"{name}_units") * _BILLION + column(f"{name}_billionths"))
            / _BILLION,
            F.lit(0.0),
        )
        for name in amounts
    }
    return (
        join_summary(queries, sums, coord_cols, "left").withColumns(totals).drop(*parts)
    )


def sum_sites_in_box(
    probes: DataFrame,
    sites: DataFrame,
    box: Box,
    amounts: Sequence[str],
    by: Sequence[str] = (),
    span: int = 4,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Sum ``amounts`` over the sites in each probe's box and ``by`` group. ``probes`` must be distinct.

    Each block costs O(n log n) regardless of how many sites a box contains, and skewed tiles are split into strips.
    Probes with no sites in their box may be missing from the result.
    """

    def kernel(
        points: pa.Table, queries: pa.Table
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        xs = points["_x"].to_numpy()
        ys = points["_y"].to_numpy()
        x_order, y_order = np.argsort(xs), np.argsort(ys)
        weights = np.column_stack([points[name].to_numpy() for name in amounts]).astype(
            float
        )
        start, end = _find_index_ranges(
            xs[x_order], queries["_x"].to_numpy(), queries["_dx"].to_numpy()
        )
        y_limits = np.stack(
            _find_index_ranges(
                ys[y_order], queries["_y"].to_numpy(), queries["_dy"].to_numpy()
            )
        )
        low_sum, high_sum = _range_sums_below_rank(
            np.argsort(y_order)[x_order], weights[x_order], start, end, y_limits
        )
        return np.arange(len(queries)), list((high_sum - low_sum).T)

    coords = {"_x": column(box.x).cast("double"), "_y": column(box.y).cast("double")}
    radii = {"_dx": F.lit(float(box.dx)), "_dy": F.lit(float(box.dy))}
    tiled = (
        box.in_own_tile(sites, span, by)
        .withColumns(coords)
        .select("tile", *coords, *columns(amounts))
    )
    boxes = box.in_reached_tiles(probes, span, by).withColumns(coords | radii)
    stats = measure_tiles(tiled, boxes, block_rows)
    if stats.depth > MAX_PAIRED_BLOCKS:
        tile_size = span * box.dx, span * box.dy
        tiled, boxes = split_skewed_tiles(
            materialize(tiled),
            materialize(boxes),
            amounts,
            stats,
            tile_size,
            block_rows,
        )
        stats = measure_tiles(tiled, boxes, block_rows)
    result_schema = ", ".join(f"{name} double" for name in amounts)
    partial_sums = meet_in_blocks(
        tiled, boxes, kernel, probes.columns, result_schema, block_rows, stats
    )
    return partial_sums.groupBy(*columns(probes.columns)).agg(
        *(F.sum(name).alias(name) for name in amounts)
    )


def _find_index_ranges(
    sorted_values: np.ndarray, centres: np.ndarray, radius: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the half-open index range of the values strictly within ``radius`` of each centre.

    The binary search tests the floating-point difference directly, since ``centre + radius`` would round differently.
    """

    def binary_search(predicate: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        low = np.zeros(len(centres), int)
        high = np.full(len(centres), len(sorted_values))
        for _ in range(len(sorted_values).bit_length()):
            middle = (low + high) // 2
            matches = (middle == high) | predicate(
                sorted_values.take(middle, mode="clip") - centres
            )
            low = np.where(matches, low, middle + 1)
            high = np.where(matches, middle, high)
        return low

    return binary_search(lambda diff: diff > -radius), binary_search(
        lambda diff: diff >= radius
    )


def _range_sums_below_rank(
    ranks: np.ndarray,
    weights: np.ndarray,
    start: np.ndarray,
    end: np.ndarray,
    limits: np.ndarray,
) -> np.ndarray:
    """For each query, sum the weights in the index range ``[start, end)`` whose rank is below the limit.

    The wavelet matrix is traversed one bit at a time, vectorized over all queries.
    """
    sums = np.zeros((*limits.shape, weights.shape[1]))
    for bit in reversed(range(len(ranks).bit_length())):
        rank_bit_set = (ranks >> bit & 1).astype(bool)
        zeros_before = np.concatenate(([0], np.cumsum(~rank_bit_set)))
        order = np.argsort(rank_bit_set, kind="stable")
        ranks, weights = ranks[order], weights[order]
        prefix_sums = np.vstack(
            (np.zeros(weights.shape[1]), np.cumsum(weights, axis=0))
        )
        zero_start = zeros_before[start]
        zero_end = zeros_before[end]
        limit_bit_set = (limits >> bit & 1).astype(bool)
        sums += np.where(
            limit_bit_set[..., None],
            prefix_sums[zero_end] - prefix_sums[zero_start],
            0.0,
        )
        start = np.where(
            limit_bit_set, zeros_before[-1] + start - zero_start, zero_start
        )
        end = np.where(limit_bit_set, zeros_before[-1] + end - zero_end, zero_end)
    return sums
