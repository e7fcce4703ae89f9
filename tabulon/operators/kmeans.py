"""Two-dimensional k-means that fits many groups and values of k in a few shared passes.

MLlib fits one model at a time, with a pass per iteration. Here one aggregation reduces each group to a
grid of weighted cells, fine near the group's median and coarser further out. The restarts and most iterations
run on that bounded summary; Lloyd iterations over all the points then continue until the centres converge.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulon.functions.columns import (
    column,
    columns,
    nested_literal,
    unpack_group_key,
    group_key,
)
from tabulon.operators.ordering import union_all
from tabulon.operators.summaries import KEY_COUNT_COLUMN, join_summary
from tabulon.runtime import materialize, materialize_with_metrics

RESTARTS = 4
MAX_ITERATIONS = 200

# Grid cells per unit of asinh(distance), and the maximum cell index on either side of the origin.
_CELLS_PER_UNIT = 12
_MAX_CELL_INDEX = 100


@dataclass(frozen=True)
class KMeansResult:
    """Converged k-means models, one per group and k.

    Clusters (zones) are numbered from 0 by centre x, then y. Distance ties go to the lowest-numbered cluster.
    """

    x: str
    y: str
    by: Sequence[str]
    largest_k: int
    sites: DataFrame
    layouts: DataFrame

    def zones(self) -> DataFrame:
        """Return one row per group, ``k`` and ``zone`` with its centre, ``size``, ``cost`` and the group totals.

        A group with fewer than k distinct points has one cluster per distinct point, as reported in ``zone_count``.
        """
        return self.layouts.select(
            "*", F.posexplode("zones").alias("zone", "own")
        ).select(
            *unpack_group_key("_group", self.by),
            "k",
            "zone",
            F.col("own.x").alias(f"centre_{self.x}"),
            F.col("own.y").alias(f"centre_{self.y}"),
            "own.size",
            "own.cost",
            F.size("zones").alias("zone_count"),
            "group_size",
            "group_cost",
        )

    def assign(self, df: DataFrame) -> DataFrame:
        """Return each row once per ``k``, with its nearest cluster (``zone``) and that cluster's centre."""
        assigned = _assign_nearest_centre(
            _filter_finite_points(df, self.x, self.y, self.by),
            self._centres(),
            self.by,
            self.largest_k,
        )
        centre_cols = F.col("_cx").alias(f"centre_{self.x}"), F.col("_cy").alias(
            f"centre_{self.y}"
        )
        return assigned.select(*columns(df.columns), "k", "zone", *centre_cols)

    def silhouettes(self) -> DataFrame:
        """Estimate the mean Euclidean ``silhouette`` per group and ``k``, to within about 0.005.

        No sampling is used. Each cluster is reduced to small grid cells, and pairwise distances are approximated
        from the cells' means and variances, so the cost is not quadratic in the number of points.
        """
        radii = F.expr(
            "transform(zones, zone -> sqrt(zone.cost / zone.size)) AS _radii"
        )
        assigned = _assign_nearest_centre(
            self.sites, self._centres(radii), self.by, self.largest_k
        )
        dx = F.col("_x") - F.col("_cx")
        dy = F.col("_y") - F.col("_cy")
        n = F.col("n")
        scale = F.expr("_radii[zone] / 2")
        mean_dx = F.sum(n * dx) / F.sum(n)
        mean_dy = F.sum(n * dy) / F.sum(n)
        variance = (
            F.sum(n * F.col("_distance")) / F.sum(n)
            - mean_dx * mean_dx
            - mean_dy * mean_dy
        )
        cells = assigned.groupBy(
            "_group", "k", "zone", _cell_index(dx, scale, 6), _cell_index(dy, scale, 6)
        ).agg(
            F.array(
                "zone",
                F.max("_cx") + mean_dx,
                F.max("_cy") + mean_dy,
                F.sum(n),
                variance,
            ).alias("cell")
        )

        @F.pandas_udf("double")
        def silhouette(summaries: pd.Series) -> pd.Series:
            return summaries.map(
                lambda summary: _mean_silhouette(*summary.reshape(-1, 5).T)
            )

        summaries = _collect_cells(cells, ["_group", "k"])
        return summaries.select(
            *unpack_group_key("_group", self.by),
            "k",
            silhouette("summary").alias("silhouette"),
        )

    def _centres(self, *extra_cols: Column) -> DataFrame:
        return self.layouts.select(*_centres("zones"), *extra_cols)


def kmeans(
    df: DataFrame,
    x: str,
    y: str,
    ks: Sequence[int],
    by: Sequence[str] = (),
    seed: int = 0,
    tolerance: float = 0.002,
) -> KMeansResult:
    """Fit k-means for every group and every k in ``ks``; no cluster is empty.

    A model has converged when moving its centres to their cluster means would reduce the cost (the sum of
    squared distances) by a fraction of at most ``tolerance``.
    """
    sites = materialize(
        _filter_finite_points(df, x, y, by)
        .groupBy("_group", "_x", "_y")
        .agg(F.count("*").alias("n"))
    )
    centres = _initialize_centres(sites, ks, by, seed)
    converged = []
    for _ in range(MAX_ITERATIONS):
        models, metrics = materialize_with_metrics(
            _run_lloyd_iteration(
                _assign_nearest_centre(sites, centres, by, max(ks)), tolerance
            ),
            moving=F.count_if(~F.col("settled")),
        )
        converged.append(models.where("settled"))
        if not metrics["moving"]:
            return KMeansResult(x, y, by, max(ks), sites, union_all(converged))
        centres = models.where("NOT settled").select(*_centres("moved"))
    raise RuntimeError(f"k-means did not settle in {MAX_ITERATIONS} passes")


def _filter_finite_points(
    df: DataFrame, x: str, y: str, by: Sequence[str]
) -> DataFrame:
    points = df.withColumns(
        {
            "_group": group_key(by),
            "_x": column(x).cast("double"),
            "_y": column(y).cast("double"),
        }
    )
    return points.where(F.abs(F.col("_x") + F.col("_y")) < float("inf"))


def _centres(source: str) -> list[Column]:
    """Return the model columns needed to assign points to the current (``zones``) or updated (``moved``) centres."""
    return list(
        map(
            F.expr,
            [
                "_group",
                "k",
                f"{source}.x AS _xs",
                f"{source}.y AS _ys",
                f"group_size AS {KEY_COUNT_COLUMN}",
            ],
        )
    )


def _join_group_values(
    df: DataFrame, per_group: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Join each row to its group's few rows in ``per_group``. Without grouping, inline them as a literal."""
    if by:
        return join_summary(df, per_group, ["_group"], width=32)
    values = per_group.drop("_group", KEY_COUNT_COLUMN)
    records = nested_literal(
        [row.asDict() for row in values.collect()],
        f"array<{values.schema.simpleString()}>",
    )
    return df.select("*", F.inline(records))


def _cell_index(offset: Column, scale: Column, cells_per_unit: int) -> Column:
    index = F.rint(cells_per_unit * F.asinh(F.try_divide(offset, scale)))
    return F.greatest(F.least(index, F.lit(_MAX_CELL_INDEX)), F.lit(-_MAX_CELL_INDEX))


def _collect_cells(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collect each key's cells into a flat array in deterministic order. The grid size bounds its length."""
    num_partitions = cells.sparkSession.sparkContext.defaultParallelism
    flattened = F.flatten(F.sort_array(F.collect_list("cell")))
    return (
        cells.repartition(num_partitions, *keys)
        .groupBy(*keys)
        .agg(flattened.alias("summary"))
    )


def _initialize_centres(
    sites: DataFrame, ks: Sequence[int], by: Sequence[str], seed: int
) -> DataFrame:
    group_stats = sites.groupBy("_group").agg(
        *(
            F.percentile_approx(axis, [0.25, 0.5, 0.75], 1000).alias(f"{axis}q")
            for axis in ("_x", "_y")
        ),
        F.expr("greatest(max(_x) - min(_x), max(_y) - min(_y)) AS _extent"),
        F.count("*").alias(KEY_COUNT_COLUMN),
    )
    scale = F.expr(
        "coalesce(nullif(greatest(_xq[2] - _xq[0], _yq[2] - _yq[0]), 0), _extent)"
    )
    cell_mean = (
        F.expr(f"least(greatest(sum(n * {a}) / sum(n), min({a})), max({a}))")
        for a in ("_x", "_y")
    )
    cells = (
        _join_group_values(sites, group_stats, by)
        .groupBy(
            "_group",
            *(
                _cell_index(F.expr(f"{a} - {a}q[1]"), scale, _CELLS_PER_UNIT)
                for a in ("_x", "_y")
            ),
        )
        .agg(F.array(*cell_mean, F.sum("n")).alias("cell"))
        .withColumn("k", F.explode(nested_literal(list(ks), "array<int>")))
    )

    @F.pandas_udf(f"_xs array<double>, _ys array<double>, {KEY_COUNT_COLUMN} bigint")
    def fit_initial_centres(summaries: pd.Series, k_values: pd.Series) -> pd.DataFrame:
        grids = (summary.reshape(-1, 3) for summary in summaries)
        return pd.DataFrame(
            [
                (*_best_initial_centres(grid, k, seed).T, int(grid[:, 2].sum()))
                for grid, k in zip(grids, k_values)
            ]
        )

    initialized = _collect_cells(cells, ["_group", "k"]).withColumn(
        "start", fit_initial_centres("summary", "k")
    )
    return initialized.select("_group", "k", "start.*")


def _assign_nearest_centre(
    df: DataFrame, centres: DataFrame, by: Sequence[str], largest_k: int
) -> DataFrame:
    """Return each row once per k, with its nearest centre, that centre's ``zone`` and the squared ``_distance``."""
    distances_sql = ", ".join(
        f"(_x - get(_xs, {i})) * (_x - get(_xs, {i})) + (_y - get(_ys, {i})) * (_y - get(_ys, {i}))"
        for i in range(largest_k)
    )
    return (
        _join_group_values(df, centres, by)
        .selectExpr("*", f"array({distances_sql}) AS _distances")
        .selectExpr("*", "array_min(_distances) AS _distance")
        .selectExpr(
            "*", "CAST(array_position(_distances, _distance) - 1 AS int) AS zone"
        )
        .selectExpr("*", "_xs[zone] AS _cx", "_ys[zone] AS _cy")
    )


def _run_lloyd_iteration(assigned: DataFrame, tolerance: float) -> DataFrame:
    """Compute cluster statistics (``zones``), convergence (``settled``) and new centres (``moved``) per group and k.

    A model with fewer than k clusters gains a centre at the point farthest from its assigned centre.
    """
    cluster_stats = assigned.groupBy("_group", "k", "zone").agg(
        F.max("_cx").alias("x"),
        F.max("_cy").alias("y"),
        F.sum("n").alias("size"),
        F.expr("sum(n * _distance) AS cost"),
        F.expr("sum(n * (_x - _cx)) / sum(n) AS dx"),
        F.expr("sum(n * (_y - _cy)) / sum(n) AS dy"),
        F.max("_distance").alias("farthest"),
        F.max_by("_x", "_distance").alias("far_x"),
        F.max_by("_y", "_distance").alias("far_y"),
    )
    models = cluster_stats.groupBy("_group", "k").agg(
        F.expr("sort_array(collect_list(struct(x, y, size, cost))) AS zones"),
        F.sum("size").alias("group_size"),
        F.sum("cost").alias("group_cost"),
        F.expr("sum(size * (dx * dx + dy * dy)) AS gain"),
        F.expr("count(*) < k AND sum(cost) > 0 AS is_short"),
        F.expr("collect_list(struct(x + dx AS x, y + dy AS y)) AS means"),
        F.expr("max_by(struct(far_x AS x, far_y AS y), farthest) AS worst"),
    )
    return models.selectExpr(
        "_group",
        "k",
        "zones",
        "group_size",
        "group_cost",
        f"NOT is_short AND gain <= {tolerance}D * group_cost AS settled",
        "sort_array(IF(is_short, array_append(means, worst), means)) AS moved",
    )


def _best_initial_centres(cells: np.ndarray, k: int, seed: int) -> np.ndarray:
    """Return the lowest-cost centres from several runs of greedy k-means++ and Lloyd's algorithm on weighted cells."""
    points, weights = cells[:, :2], cells[:, 2]
    if len(points) <= k:
        return points
    rng = np.random.default_rng(seed)

    def sq_distances(centres: np.ndarray) -> np.ndarray:
        return (points[:, :1] - centres[:, 0]) ** 2 + (
            points[:, 1:] - centres[:, 1]
        ) ** 2

    def fit_once() -> np.ndarray:
        centres = rng.choice(points, 1, p=weights / weights.sum())
        while (
            len(centres) < k
            and (min_sq_dist := sq_distances(centres).min(axis=1)).any()
        ):
            candidates = rng.choice(
                points, 4, p=weights * min_sq_dist / (weights @ min_sq_dist)
            )
            centres = np.vstack(
                (
                    centres,
                    candidates[
                        np.argmin(
                            weights
                            @ np.minimum(sq_distances(candidates), min_sq_dist[:, None])
                        )
                    ],
                )
            )
        for _ in range(100):
            labels = sq_distances(centres).argmin(axis=1)
            sizes, *sums = (
                np.bincount(labels, weights * values) for values in (1, *points.T)
            )
            centres, previous_centres = (
                np.column_stack(sums)[sizes > 0] / sizes[sizes > 0, None],
                centres,
            )
            if np.array_equal(centres, previous_centres):
                break
        return centres

    best = min(
        (fit_once() for _ in range(RESTARTS)),
        key=lambda centres: weights @ sq_distances(centres).min(axis=1),
    )
    return np.unique(best, axis=0)


def _mean_silhouette(
    labels: np.ndarray,
    x: np.ndarray,
    y: np.ndarray,
    n: np.ndarray,
    variance: np.ndarray,
) -> float:
    is_member = labels[:, None] == np.unique(labels)
    if is_member.shape[1] < 2:
        return np.nan
    member_counts = is_member * n[:, None]
    axis_var = np.maximum(variance, 0) / 2
    distance_sums = np.vstack(
        [
            np.sqrt(
                (x[rows, None] - x) ** 2
                + (y[rows, None] - y) ** 2
                + axis_var[rows, None]
                + axis_var
            )
            @ member_counts
            for rows in np.array_split(np.arange(len(n)), len(n) ** 2 // 2_000_000 + 1)
        ]
    )
    other_counts = member_counts.sum(axis=0) - is_member
    mean_distances = distance_sums / np.maximum(other_counts, 1)
    intra = mean_distances[is_member]
    inter = np.where(is_member, np.inf, mean_distances).min(axis=1)
    return float(
        np.average(
            np.where(
                other_counts[is_member] > 0,
                (inter - intra) / np.maximum(intra, inter),
                0,
            ),
            weights=n,
        )
    )
