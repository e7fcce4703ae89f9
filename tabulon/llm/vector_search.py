"""Approximate nearest neighbour search: multi-probe LSH finds candidates, which are ranked by exact distance.

Vectors are hash-partitioned into bounded shards by id rather than by bucket, which avoids skew even if a third of
all rows share one vector. Each task indexes one shard and returns its top k for each query in one block of queries.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tabulon.functions.columns import column, seeded_uniform
from tabulon.llm.arrays import RaggedArray, run_start_mask
from tabulon.llm.multiprobe import HashFamily, HashTables, euclidean_distances
from tabulon.operators.ordering import top_per_group
from tabulon.runtime import materialize, materialize_with_count, choose_num_partitions

# Vector components per shard or query block: 32 MB as doubles.
_VALUES_PER_TASK = 4_000_000
_MOST_ROWS_PER_TASK = 65_536
_QUERIES_PER_STEP = 128


@dataclass(frozen=True)
class VectorSearch:
    """LSH search that probes ``probes`` buckets in each of ``tables`` tables of ``functions`` hash functions.

    The bucket width is tuned on a seeded sample of at most ``sample_size`` rows: their true neighbours among
    all rows are found by brute force, and probing must reach the target ``recall`` on those.
    """

    k: int = 10
    tables: int = 24
    functions: int = 16
    probes: int = 48
    recall: float = 0.97
    sample_size: int = 128
    seed: int = 0
    key: str = "vec_id"
    vector: str = "embedding"

    def nearest(
        self, vectors: DataFrame, queries: DataFrame, exact: bool = False
    ) -> DataFrame:
        """Find each query's ``k`` nearest neighbours, or all if there are fewer, excluding the row with its own key.

        Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and the exact Euclidean distance as ``score``; ties go to
        the smaller id. Queries with too few candidates fall back to brute force; ``exact`` uses it for every query.

        Rows are skipped if their integer key is null, or their vector is null, is zero, has a null or non-finite
        component or differs from the most common length. Duplicate keys keep the lexicographically largest vector.
        Other columns are ignored, and the result is empty if either input is empty.
        """
        valid_df = self._usable(vectors)
        mode_row = (
            valid_df.groupBy(F.size("vector").alias("length"))
            .count()
            .orderBy(F.desc("count"), "length")
            .first()
        )
        dimensions, row_count = mode_row or (1, 0)
        size_matches = F.size("vector") == dimensions
        query_df, query_count = materialize_with_count(
            _deduplicate_by_key(self._usable(queries).where(size_matches))
        )
        grid = _SearchGrid(valid_df.where(size_matches), row_count, dimensions, self.k)
        if exact:
            return grid.search(query_df, query_count)

        ann_results = materialize(grid.search(query_df, query_count, self._fit(grid)))
        complete_ids = ann_results.where(F.col("rank") == self.k).select(
            F.col("query_id").alias("id")
        )
        fallback_queries, fallback_count = materialize_with_count(
            query_df.join(complete_ids, "id", "left_anti")
        )
        if not fallback_count:
            return ann_results
        complete_results = ann_results.join(
            complete_ids, F.col("query_id") == F.col("id"), "left_semi"
        )
        return complete_results.unionByName(
            grid.search(fallback_queries, fallback_count)
        )

    def measure_recall(self, vectors: DataFrame, queries: DataFrame) -> float:
        """Return the fraction of the queries' true neighbours that the search finds, or 1 if they have none."""
        ann_results = self.nearest(vectors, queries).select(
            "query_id", "vec_id", F.lit(True).alias("found")
        )
        ground_truth = self.nearest(vectors, queries, exact=True).join(
            ann_results, ["query_id", "vec_id"], "left"
        )
        hits, total = ground_truth.agg(F.count("found"), F.count("*")).first()
        return hits / total if total else 1.0

    def _usable(self, rows: DataFrame) -> DataFrame:
        typed = rows.select(
            column(self.key).cast("bigint").alias("id"),
            column(self.vector).alias("vector"),
        )
        is_finite = F.forall(
            "vector",
            lambda value: F.coalesce(F.abs(value) < float("inf"), F.lit(False)),
        )
        return typed.where(
            F.col("id").isNotNull()
            & is_finite
            & F.exists("vector", lambda value: value != 0)
        )

    def _fit(self, grid: _SearchGrid) -> HashFamily:
        sample_key = seeded_uniform(F.lit(self.seed), F.col("id"))
        oversampled = _deduplicate_by_key(
            grid.indexed.where(sample_key * grid.rows < 2 * self.sample_size)
        )
        sample = materialize(oversampled.orderBy(sample_key).limit(self.sample_size))
        truth = grid.search(sample, self.sample_size).join(
            F.broadcast(sample.toDF("query_id", "query")), "query_id"
        )
        with_vectors = grid.indexed.join(
            F.broadcast(truth.withColumnRenamed("vec_id", "id")), "id"
        )
        pairs = _deduplicate_by_key(with_vectors, "query_id", "query").toArrow()
        queries, neighbours = (
            _to_matrix(pairs[name], grid.dimensions) for name in ("query", "vector")
        )
        family = HashFamily.draw(
            grid.dimensions, self.tables, self.functions, self.probes, self.seed
        )
        return family.tuned(queries, neighbours, self.recall)


@dataclass(frozen=True)
class _SearchGrid:
    """Cogroups every block of queries with every shard of the ``indexed`` vectors."""

    indexed: DataFrame
    rows: int
    dimensions: int
    k: int

    def search(
        self, queries: DataFrame, query_count: int, family: HashFamily | None = None
    ) -> DataFrame:
        """Return each query's top k among the LSH candidates, or among all rows if ``family`` is None."""
        k, dimensions = self.k, self.dimensions
        rows_per_task = max(1, min(_MOST_ROWS_PER_TASK, _VALUES_PER_TASK // dimensions))
        num_shards = choose_num_partitions(
            queries.sparkSession, self.rows, 1_000, rows_per_task
        )
        num_blocks = max(1, -(-query_count // rows_per_task))

        def group_by_cell(
            rows: DataFrame,
            hash_col: str,
            buckets: int,
            replica_col: str,
            replicas: int,
        ) -> GroupedData:
            bucketed = rows.withColumn(
                hash_col, F.pmod(F.xxhash64("id"), F.lit(buckets)).cast("int")
            )
            replica_ids = F.explode(F.sequence(F.lit(0), F.lit(replicas - 1)))
            return bucketed.withColumn(replica_col, replica_ids).groupBy(
                "shard", "block"
            )

        def search_cell(shard: pa.Table, block: pa.Table) -> pa.Table:
            return _search_shard(shard, block, dimensions, k, family)

        grouped_queries = group_by_cell(
            queries, "block", num_blocks, "shard", num_shards
        )
        cells = group_by_cell(
            self.indexed, "shard", num_shards, "block", num_blocks
        ).cogroup(grouped_queries)
        hits = cells.applyInArrow(
            search_cell, "query_id bigint, vec_id bigint, score double"
        )
        return top_per_group(hits, ["query_id"], ["score", "vec_id"], k).select(
            "query_id", "rank", "vec_id", "score"
        )


def _deduplicate_by_key(rows: DataFrame, *extra_keys: str) -> DataFrame:
    return rows.groupBy("id", *extra_keys).agg(F.max("vector").alias("vector"))


def _to_matrix(vectors: pa.ChunkedArray, dimensions: int) -> np.ndarray:
    return (
        vectors.combine_chunks()
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(-1, dimensions)
    )


def _search_shard(
    shard: pa.Table, block: pa.Table, dimensions: int, k: int, family: HashFamily | None
) -> pa.Table:
    ids, vectors = _deduplicate_by_id(
        shard["id"].to_numpy(), _to_matrix(shard["vector"], dimensions)
    )
    query_ids = block["id"].to_numpy()
    queries = _to_matrix(block["vector"], dimensions)
    neighbours, scores = [], []
    for query_id, query, rows in zip(
        query_ids, queries, _find_candidates(vectors, queries, family)
    ):
        rows = rows[ids[rows] != query_id]
        dists = euclidean_distances(vectors[rows], query)
        shortlist = (
            np.flatnonzero(dists <= np.partition(dists, k)[k])
            if len(rows) > k
            else np.arange(len(rows))
        )
        top_k = shortlist[np.argsort(dists[shortlist], kind="stable")[:k]]
        neighbours.append(ids[rows[top_k]])
        scores.append(dists[top_k])
    hits = RaggedArray.of_rows(neighbours, np.int64)
    hit_scores = RaggedArray.of_rows(scores, float).values
    return pa.table(
        {
            "query_id": query_ids[hits.row_numbers],
            "vec_id": hits.values,
            "score": hit_scores,
        }
    )


def _deduplicate_by_id(
    ids: np.ndarray, vectors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ids in ascending order, each with its lexicographically largest vector."""
    unique_ids, first_idx = np.unique(ids, return_index=True)
    if len(unique_ids) < len(ids):
        order = np.lexsort([*-vectors.T[::-1], ids])
        first_idx = order[run_start_mask(ids[order])]
    return unique_ids, vectors[first_idx]


def _find_candidates(
    vectors: np.ndarray, queries: np.ndarray, family: HashFamily | None
) -> Iterator[np.ndarray]:
    if family is None or not len(vectors):
        yield from repeat(np.arange(len(vectors)), len(queries))
        return
    tables = HashTables(family, vectors)
    for start in range(0, len(queries), _QUERIES_PER_STEP):
        yield from map(
            tables.candidates, family.probes(queries[start : start + _QUERIES_PER_STEP])
        )
