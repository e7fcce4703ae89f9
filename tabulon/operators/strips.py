"""Split skewed tiles into strips, so that range sums over boxes avoid a cross join of all their blocks.

A tile is partitioned into columns and, separately, into rows. A query box then decomposes into three disjoint parts:

* its intersection with the columns that its left and right edges cross;
* between those columns, its intersection with the rows that its lower and upper edges cross;
* the fully enclosed interior cells, whose points are pre-aggregated.

Each part is itself a box, in which a strip index may replace a coordinate. A point is therefore replicated to two
strips, and a probe to about four strips plus the cells, regardless of the tile's skew.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulon.operators.blocks import Tiles
from tabulon.operators.ordering import union_all

# With at most this many blocks on a tile's smaller join side, pairing them shuffles no more rows than strips would.
MAX_PAIRED_BLOCKS = 3
# Assumed upper bound on the rounding error in a box's edges, as a fraction of its half-width.
ROUNDING_TOLERANCE = 1e-6


def split_skewed_tiles(
    points: DataFrame,
    probes: DataFrame,
    value_cols: Sequence[str],
    tiles: Tiles,
    side_lengths: tuple[float, float],
    block_rows: int,
) -> tuple[DataFrame, DataFrame]:
    """Reassign points and probes to smaller tiles, preserving the sums of ``value_cols`` over each probe's boxes.

    Both inputs have a ``tile`` with the given ``side_lengths`` and a position ``_x``, ``_y``. A probe's box is
    centred on it, with half-widths ``_dx`` and ``_dy`` and exclusive bounds.
    """
    is_skewed = F.least("_points", "_probes") > MAX_PAIRED_BLOCKS * block_rows
    # Target half a block per strip, unless the cell count would exceed both the block size and the points per strip.
    max_strips = F.greatest(F.lit(math.isqrt(block_rows)), F.cbrt("_points"))
    num_strips = F.ceil(F.least(2 * F.col("_points") / block_rows, max_strips))
    x_strips, y_strips = (
        _Strips(axis, length / num_strips) for axis, length in zip("xy", side_lengths)
    )

    def assign_subtiles(
        df: DataFrame, kind: str, strip: Column, *overrides: dict[str, Column]
    ) -> DataFrame:
        strip_df = (
            df.join(tiles.sizes, "tile")
            .where(~is_skewed if kind == "whole" else is_skewed)
            .withColumn("_strip", strip)
        )
        updated_cols = {
            name: value for override in overrides for name, value in override.items()
        }
        subtile_key = F.struct(
            "tile",
            F.lit(kind).alias("kind"),
            F.col("_strip").cast("bigint").alias("strip"),
        )
        return strip_df.withColumns({"tile": subtile_key, **updated_cols}).drop(
            "_points", "_probes", "_strip"
        )

    cells = assign_subtiles(
        points, "cells", F.lit(0), x_strips.numbered(), y_strips.numbered()
    )
    point_parts = [
        assign_subtiles(points, "whole", F.lit(0)),
        assign_subtiles(points, "column", x_strips.own()),
        assign_subtiles(points, "row", y_strips.own(), x_strips.numbered()),
        cells.groupBy("tile", "_x", "_y").agg(
            *(F.sum(name).alias(name) for name in value_cols)
        ),
    ]
    probe_parts = [
        assign_subtiles(probes, "whole", F.lit(0)),
        assign_subtiles(probes, "column", x_strips.crossed()),
        assign_subtiles(probes, "row", y_strips.crossed(), x_strips.enclosed()),
        assign_subtiles(
            probes, "cells", F.lit(0), x_strips.enclosed(), y_strips.enclosed()
        ),
    ]
    return union_all(point_parts), union_all(probe_parts).where("_dx > 0 AND _dy > 0")


class _Strips:
    """Indexed, equal-width strips along the ``x`` or ``y`` axis."""

    def __init__(self, axis: str, width: Column):
        self._position = f"_{axis}"
        self._reach = f"_d{axis}"
        self._width = width

    def own(self) -> Column:
        """Return the index of the strip that contains a point."""
        return F.floor(F.col(self._position) / self._width)

    def numbered(self) -> dict[str, Column]:
        """Return a column override that replaces a point's coordinate with its strip index."""
        return {self._position: self.own().cast("double")}

    def crossed(self) -> Column:
        """Explode a probe into one row per strip that may contain an edge of its box."""
        low = F.sequence(
            self._at(-1 - ROUNDING_TOLERANCE), self._at(-1 + ROUNDING_TOLERANCE)
        )
        high = F.sequence(
            self._at(1 - ROUNDING_TOLERANCE), self._at(1 + ROUNDING_TOLERANCE)
        )
        return F.explode(F.array_union(low, high))

    def enclosed(self) -> dict[str, Column]:
        """Return the centre and half-width that cover the strip indices strictly between the edge strips."""
        low = self._at(-1 + ROUNDING_TOLERANCE)
        high = self._at(1 - ROUNDING_TOLERANCE)
        return {self._position: (low + high) / 2, self._reach: (high - low) / 2}

    def _at(self, half_widths: float) -> Column:
        return F.floor(
            (F.col(self._position) + half_widths * F.col(self._reach)) / self._width
        )
