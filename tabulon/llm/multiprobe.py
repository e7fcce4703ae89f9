"""Multi-probe LSH for Euclidean distance, based on Datar et al. (2004) and Lv et al. (2007).

Each hash function projects a vector onto a Gaussian (2-stable) direction and quantizes the result into slots. A
bucket combines one slot from each of a table's functions. A neighbour outside the query's bucket most likely lies
just across the slot boundaries closest to the query, so those buckets are probed next.
"""

from __future__ import annotations

import heapq
from bisect import bisect_left
from dataclasses import dataclass, replace

import numpy as np

from tabulon.llm.arrays import HashIndex, RaggedArray, run_start_mask, splitmix64

_WIDTH_STEP = 1.04


@dataclass(frozen=True)
class HashFamily:
    """Hash functions for all tables. A bucket key is a per-table salt plus a weighted sum of slots, modulo 2**64."""

    directions: np.ndarray
    shifts: np.ndarray
    weights: np.ndarray
    perturbations: np.ndarray
    width: float = 1.0

    @staticmethod
    def draw(
        dimensions: int, tables: int, functions: int, probes: int, seed: int
    ) -> HashFamily:
        """Sample a seeded hash family with a slot width of 1."""
        rng = np.random.default_rng(seed)
        return HashFamily(
            rng.standard_normal((dimensions, tables, functions)),
            rng.random((tables, functions)),
            rng.integers(0, 2**64, (tables, functions), np.uint64) | np.uint64(1),
            perturbation_order(functions, probes),
        )

    def tuned(
        self, queries: np.ndarray, neighbours: np.ndarray, recall: float
    ) -> HashFamily:
        """Return the family with the smallest slot width that reaches ``recall`` on row-aligned query/neighbour pairs."""
        distances = euclidean_distances(neighbours, queries)
        if not distances.any():
            return self
        unique_queries, query_indices = np.unique(
            queries[distances > 0], axis=0, return_inverse=True
        )
        neighbours, median_distance = neighbours[distances > 0], float(
            np.median(distances[distances > 0])
        )

        def scale_width(steps: int) -> HashFamily:
            return replace(self, width=median_distance * _WIDTH_STEP**steps)

        def meets_recall(steps: int) -> bool:
            family = scale_width(steps)
            matches = (
                family.keys(neighbours)[..., None]
                == family.probes(unique_queries)[query_indices]
            )
            return matches.any(axis=(1, 2)).mean() >= recall

        return scale_width(bisect_left(range(1023), True, key=meets_recall))

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return the bucket key of each vector in each table."""
        return self._key(np.floor(self._positions(vectors)))

    def probes(self, queries: np.ndarray) -> np.ndarray:
        """Return the bucket keys to probe for each query and table, most promising first."""
        positions = self._positions(queries)
        slots = np.floor(positions)
        boundary_distances = np.concatenate(
            [positions - slots, slots + 1 - positions], axis=2
        )
        key_deltas = np.concatenate([-self.weights, self.weights], axis=1)[None]
        sorted_deltas = np.take_along_axis(
            key_deltas, np.argsort(boundary_distances, axis=2), axis=2
        )
        return self._key(slots)[..., None] + sorted_deltas @ self.perturbations.T

    def _positions(self, vectors: np.ndarray) -> np.ndarray:
        return np.clip(
            np.tensordot(vectors, self.directions, 1) / self.width + self.shifts,
            -(2.0**62),
            2.0**62,
        )

    def _key(self, slots: np.ndarray) -> np.ndarray:
        table_salts = splitmix64(self.weights[:, 0])
        return table_salts + (
            slots.astype(np.int64).view(np.uint64) * self.weights
        ).sum(axis=2)


class HashTables:
    """LSH tables for one shard of vectors."""

    def __init__(self, family: HashFamily, vectors: np.ndarray):
        keys = np.concatenate(
            [
                family.keys(vectors[start : start + 4096])
                for start in range(0, len(vectors), 4096)
            ]
        )
        order = np.argsort(keys, axis=None)
        sorted_keys = keys.ravel()[order]
        starts = np.flatnonzero(run_start_mask(sorted_keys))
        self._index = HashIndex(sorted_keys[starts])
        self._buckets = RaggedArray(
            order // keys.shape[1], np.append(starts, len(order))
        )
        self._size = len(vectors)

    def candidates(self, probes: np.ndarray) -> np.ndarray:
        """Return the distinct row indices in the probed buckets."""
        seen = np.zeros(self._size, bool)
        seen[self._buckets.take(self._index.find(probes.ravel())[1]).values] = True
        return np.flatnonzero(seen)


def euclidean_distances(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Compute Euclidean distances from element-wise differences to avoid precision loss for nearby vectors."""
    differences = vectors - query
    return np.sqrt(np.square(differences, out=differences).sum(axis=1))


def perturbation_order(functions: int, probes: int) -> np.ndarray:
    """Return a mask of the slot boundaries (nearest first) that each probe crosses. The first probe crosses none.

    Probes with a lower expected sum of squared boundary distances are more likely to succeed. Perturbation sets are
    popped from a min-heap in that order, and each generates two successors via the shift and expand operations.
    """
    num_boundaries = 2 * functions
    rank = np.arange(1, functions + 1)
    near_sq_distances = rank * (rank + 1) / (4 * (functions + 1) * (functions + 2))
    sq_distances = np.concatenate(
        [near_sq_distances, (1 - rank / (functions + 1) + near_sq_distances)[::-1]]
    )
    perturbations = [()]
    heap = [(sq_distances[0], (0,))]
    while heap and len(perturbations) < probes:
        _, crossed = heapq.heappop(heap)
        if not any(num_boundaries - 1 - boundary in crossed for boundary in crossed):
            perturbations.append(crossed)
        if crossed[-1] + 1 < num_boundaries:
            for prefix in (crossed[:-1], crossed):
                successor = (*prefix, crossed[-1] + 1)
                heapq.heappush(heap, (sq_distances[list(successor)].sum(), successor))
    return np.array(
        [[i in crossed for i in range(num_boundaries)] for crossed in perturbations],
        np.uint64,
    )
