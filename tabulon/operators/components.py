"""Connected components by repeated local contraction."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulon.runtime import materialize_with_metrics

# Number of Arrow batches that a task contracts at once: a million edges at the default batch size.
_BATCHES_PER_CHUNK = 100
_EDGES_PER_CHUNK = 500_000


def connected_components(
    edges: DataFrame, near: Sequence[Column] = (), edge_count: int | None = None
) -> DataFrame:
    """Label each ``node`` of the edges ``(a, b)`` with the smallest node of its ``component``.

    Each task runs union-find on a bounded chunk of edges. A node that appears in several chunks links their local
    roots, and those links form the much smaller graph of the next iteration. ``near`` gives optional partition keys
    that co-locate edges likely to share a node, which lets the first iteration do almost all the work.
    ``edge_count``, if known, avoids splitting the graph into more partitions than that iteration needs.
    """
    mappings = []
    partitioned = (
        edges.repartition(*near) if near else _partition_edges(edges, edge_count)
    )
    while True:
        local_roots = partitioned.select("a", "b").mapInArrow(
            _contract_chunks, "node bigint, root bigint"
        )
        roots_by_node, metrics = materialize_with_metrics(
            local_roots.groupBy("node").agg(
                F.sort_array(F.collect_set("root")).alias("roots")
            ),
            links=F.sum(F.size("roots") - 1),
        )
        mappings.append(roots_by_node.selectExpr("node", "roots[0] AS component"))
        if not metrics["links"]:
            break
        links = roots_by_node.selectExpr(
            "roots[0] AS a", "explode(slice(roots, 2, size(roots))) AS b"
        )
        partitioned = _partition_edges(links.distinct(), metrics["links"])

    labels = mappings.pop()
    for mapping in reversed(mappings):
        merged = mapping.join(labels.toDF("component", "merged"), "component", "left")
        labels = merged.selectExpr("node", "coalesce(merged, component) AS component")
    return labels


def _partition_edges(edges: DataFrame, edge_count: int | None) -> DataFrame:
    if edge_count is None:
        return edges.repartitionByRange("a", "b")
    num_partitions = -(-edge_count // _EDGES_PER_CHUNK)
    return (
        edges.repartitionByRange(num_partitions, "a", "b")
        if num_partitions > 1
        else edges.repartition(1)
    )


def _contract_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
        edges = pa.Table.from_batches(chunk)
        nodes, endpoints = np.unique(
            np.concatenate([edges["a"], edges["b"]]), return_inverse=True
        )
        a, b = endpoints.reshape(2, -1)
        root = np.arange(len(nodes))
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root != root[root]).any():
                root = root[root]
        yield pa.record_batch(
            {"node": nodes.astype(np.int64), "root": nodes[root].astype(np.int64)}
        )
