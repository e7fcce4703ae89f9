"""Exact DBSCAN (Ester et al., 1996) under Manhattan distance, without enumerating neighbour pairs.

Rotated by 45 degrees, a Manhattan ball is an axis-aligned square. On a grid of cells as wide as the radius,
all points in a cell are neighbours, and any other neighbours lie in the eight adjacent cells. Therefore:

* every point in a dense cell is a core point, so neighbours are counted only for points in sparse cells;
* the core points of a cell share a cluster, and clusters are connected components of a graph of cells;
* whether an outside point is in range of a cell's core points depends only on its boundary core points (``rim``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabulon.functions.columns import column, columns, nested_literal, group_key, holds
from tabulon.operators.boxes import Box, sum_sites_in_box
from tabulon.operators.components import connected_components
from tabulon.operators.summaries import KEY_COUNT_COLUMN, join_summary
from tabulon.runtime import (
    broadcast_if_small,
    materialize_for_join,
    materialize,
    materialize_with_count,
)

NOISE = -1

_CELL_KEYS = ["_group", "_i", "_j"]
_SITE_KEYS = ["_group", "_u", "_v"]
_NEIGHBOUR_OFFSETS = [(di, dj) for di in (-1, 0, 1) for dj in (-1, 0, 1)]
_FORWARD_OFFSETS = [offset for offset in _NEIGHBOUR_OFFSETS if offset > (0, 0)]


def dbscan(
    df: DataFrame,
    key: str,
    x: str,
    y: str,
    eps: float,
    min_points: int,
    by: Sequence[str] = (),
    decimals: int = 6,
) -> DataFrame:
    """Cluster each group independently, adding ``is_core`` and ``cluster_id`` columns.

    A core point has at least ``min_points`` points within ``eps``, including itself and its duplicates. A cluster's
    ID is the smallest integer ``key`` of its core points. Any other point takes the lowest cluster ID among its
    core neighbours, or is ``NOISE``. Coordinates are rounded to ``decimals`` so that distances compare exactly.
    """
    radius = round(eps * 10**decimals)
    scaled_x, scaled_y = (
        F.rint(column(name) * 10**decimals).cast("bigint") for name in (x, y)
    )
    cell_indices = {
        "_i": F.floor(F.col("_u") / (radius + 1)),
        "_j": F.floor(F.col("_v") / (radius + 1)),
    }
    rotated = df.withColumns(
        {"_group": group_key(by), "_u": scaled_x + scaled_y, "_v": scaled_x - scaled_y}
    )
    sites = materialize(
        rotated.groupBy(*_SITE_KEYS)
        .agg(F.count("*").alias("n"), F.min(column(key)).alias("first"))
        .withColumns(cell_indices)
    ).where("_u IS NOT NULL")

    cells, classified_sites = _find_cores(sites, radius, min_points)
    core_cells = _link_cells(
        _find_boundary_cores(classified_sites.where("core")), radius
    )
    cell_labels = core_cells.join(cells, _CELL_KEYS).selectExpr(
        *_CELL_KEYS,
        "dense AS _dense",
        "cluster AS _cluster",
        f"own AS {KEY_COUNT_COLUMN}",
    )
    sparse_cores = classified_sites.where("core AND NOT dense").select(
        *_SITE_KEYS, F.col("core").alias("_core")
    )
    site_labels = _assign_border_points(
        classified_sites.where("NOT core"), core_cells, radius
    ).unionByName(sparse_cores, allowMissingColumns=True)

    # Salt rows in dense cells by key to avoid join skew. Heavily duplicated points lie there and need no site label.
    with_cell_labels = join_summary(
        rotated.withColumns(cell_indices), cell_labels, _CELL_KEYS, "left"
    )
    salted = with_cell_labels.withColumn(
        "_salt", F.when(F.col("_dense"), column(key)).otherwise(0)
    )
    labelled = salted.join(
        materialize_for_join(site_labels.withColumn("_salt", F.lit(0))),
        [*_SITE_KEYS, "_salt"],
        "left",
    )
    is_core = holds(F.col("_dense") | F.col("_core"))
    cluster_id = F.when(is_core, F.col("_cluster")).otherwise(
        F.coalesce("_border_of", F.lit(NOISE))
    )
    return labelled.select(
        *columns(df.columns), is_core.alias("is_core"), cluster_id.alias("cluster_id")
    )


def cluster_summary(clustered: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each group's ``points``, ``clusters`` and ``noise`` counts and the size of its ``largest_cluster``."""
    in_cluster = F.col("cluster_id") != NOISE
    sizes = clustered.groupBy(*columns(by), "cluster_id").count()
    return sizes.groupBy(*columns(by)).agg(
        F.sum("count").alias("points"),
        F.count_if(in_cluster).alias("clusters"),
        F.max(F.when(in_cluster, F.col("count")).otherwise(0)).alias("largest_cluster"),
        F.sum(F.when(in_cluster, 0).otherwise(F.col("count"))).alias("noise"),
    )


def _replicate_to_neighbours(
    df: DataFrame, offsets: Sequence[tuple[int, int]]
) -> DataFrame:
    """Replicate each row once per offset, shifting its cell indices by that offset."""
    offset = F.col("step")
    exploded = df.withColumn(
        "step", F.explode(nested_literal(offsets, "array<array<int>>"))
    )
    return exploded.withColumns(
        {"_i": F.col("_i") + offset[0], "_j": F.col("_j") + offset[1]}
    )


def _find_cores(
    sites: DataFrame, radius: int, min_points: int
) -> tuple[DataFrame, DataFrame]:
    """Return the cells with their point counts (``own``) and the sites (distinct points) with a ``core`` flag.

    A cell is ``dense`` if it has at least ``min_points`` points, and ``open`` if it needs adjacent cells to reach that.
    """
    cells, cell_count = materialize_with_count(
        _replicate_to_neighbours(
            sites.groupBy(*_CELL_KEYS).agg(F.sum("n").alias("n")), _NEIGHBOUR_OFFSETS
        )
        .groupBy(*_CELL_KEYS)
        .agg(
            F.expr("sum(IF(step = array(0, 0), n, 0)) AS own"),
            F.sum("n").alias("around"),
        )
        .where("own > 0")
        .selectExpr(
            *_CELL_KEYS,
            "own",
            f"own >= {min_points} AS dense",
            f"NOT dense AND around >= {min_points} AS open",
        )
    )
    cell_sites = sites.join(broadcast_if_small(cells, cell_count), _CELL_KEYS).drop(
        "n", "own"
    )
    search_cells = broadcast_if_small(
        _replicate_to_neighbours(cells.where("open"), _NEIGHBOUR_OFFSETS).select(
            _CELL_KEYS
        ),
        cell_count * len(_NEIGHBOUR_OFFSETS),
    )
    neighbour_counts = sum_sites_in_box(
        cell_sites.where("open"),
        sites.join(search_cells, _CELL_KEYS, "left_semi"),
        Box("_u", "_v", radius + 1, radius + 1),
        ["n"],
        by=["_group"],
        span=20,
    )
    resolved = cell_sites.where("NOT open").withColumn("core", F.col("dense"))
    return cells, materialize(
        resolved.unionByName(
            neighbour_counts.withColumn("core", F.col("n") >= min_points).drop("n")
        )
    )


def _find_boundary_cores(cores: DataFrame) -> DataFrame:
    """Collect each cell's core sites that lie on the Pareto frontier toward any of its four corners.

    Sites are aggregated per integer ``_u`` value, so the cell width bounds the size of the windows and of ``rim``.
    """
    v_ranges = cores.groupBy(*_CELL_KEYS, "_u").agg(
        F.min("_v").alias("low"),
        F.max("_v").alias("high"),
        F.min("first").alias("first"),
    )
    cell_window = Window.partitionBy(*_CELL_KEYS)
    low_on_boundary = high_on_boundary = F.lit(False)
    for order in (F.asc("_u"), F.desc("_u")):
        preceding_window = cell_window.orderBy(order).rowsBetween(
            Window.unboundedPreceding, -1
        )
        low_on_boundary |= ~holds(F.min("low").over(preceding_window) <= F.col("low"))
        high_on_boundary |= ~holds(
            F.max("high").over(preceding_window) >= F.col("high")
        )
    flagged = v_ranges.withColumns(
        {"low_shows": low_on_boundary, "high_shows": high_on_boundary}
    )
    lower_sites, upper_sites = (
        F.collect_list(
            F.when(F.col(f"{end}_shows"), F.struct("_u", F.col(end).alias("_v")))
        )
        for end in ("low", "high")
    )
    return materialize(
        flagged.groupBy(*_CELL_KEYS).agg(
            F.min("first").alias("node"),
            F.array_union(lower_sites, upper_sites).alias("rim"),
        )
    )


def _link_cells(boundaries: DataFrame, radius: int) -> DataFrame:
    """Assign a ``cluster`` to each cell that contains core points, using connected components."""
    source_cells = _replicate_to_neighbours(
        boundaries.selectExpr(*_CELL_KEYS, "node AS a", "rim AS rim_behind"),
        _FORWARD_OFFSETS,
    )
    in_range_sql = (
        f"exists(rim_behind, q -> {_boundary_in_range_sql('q._u', 'q._v', radius)})"
    )
    edges = source_cells.join(
        boundaries.withColumnRenamed("node", "b"), _CELL_KEYS
    ).where(in_range_sql)
    labels = connected_components(
        edges, near=[F.col("_group"), F.shiftright("_i", 8), F.shiftright("_j", 8)]
    )
    labelled = boundaries.join(labels, "node", "left")
    return materialize(
        labelled.selectExpr(*_CELL_KEYS, "rim", "coalesce(component, node) AS cluster")
    )


def _assign_border_points(
    non_core_sites: DataFrame, core_cells: DataFrame, radius: int
) -> DataFrame:
    """Return the non-core sites that have core neighbours, with the lowest cluster ID among those neighbours."""
    candidates = _replicate_to_neighbours(
        non_core_sites.select(*_CELL_KEYS, "_u", "_v"), _NEIGHBOUR_OFFSETS
    ).join(core_cells, _CELL_KEYS)
    return (
        candidates.where(_boundary_in_range_sql("_u", "_v", radius))
        .groupBy(*_SITE_KEYS)
        .agg(F.min("cluster").alias("_border_of"))
    )


def _boundary_in_range_sql(u: str, v: str, radius: int) -> str:
    return (
        f"exists(rim, p -> abs(p._u - {u}) <= {radius} AND abs(p._v - {v}) <= {radius})"
    )
