"""Matrix-free conjugate gradient solver for linear systems in the scatter matrix of sparse features.

Each iteration makes one pass over the rows and holds only a few vectors of the feature dimension in memory.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tabulon.learning.base import TrainingData
from tabulon.learning.passes import sum_over_batches

_MAX_PASSES = 200
_TOLERANCE = 1e-7

log = logging.getLogger(__name__)


def _nonzero_entries(
    batch: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices, feature indices and values of all non-zero entries (COO format)."""
    indices, values = batch["features"].flatten()
    return (
        indices.value_parent_indices().to_numpy(),
        indices.flatten().to_numpy(),
        values.flatten().to_numpy(),
    )


@dataclass(frozen=True)
class SparseSums:
    """Weighted sums and sums of squares for each sparse feature.

    ``totals`` holds per-class sums for classification, or the sums of ``x`` and ``x * label`` for regression.
    """

    examples: TrainingData
    totals: np.ndarray
    squares: np.ndarray

    @staticmethod
    def of(data: TrainingData) -> SparseSums:
        """Compute the sums in a single pass."""
        num_features = data.width
        observed_classes = list(data.sizes) if data.classes else []

        def aggregate_batch(batch: pa.RecordBatch) -> np.ndarray:
            rows, cols, values = _nonzero_entries(batch)
            labels = batch["label"].to_numpy()[rows]
            weighted = batch["weight"].to_numpy()[rows] * values
            factors = [labels == label for label in observed_classes] or [1, labels]
            return np.array(
                [
                    np.bincount(cols, weighted * factor, num_features)
                    for factor in (*factors, values)
                ]
            )

        sums = sum_over_batches(
            data.rows, aggregate_batch, ((len(observed_classes) or 2) + 1, num_features)
        )
        return SparseSums(data, sums[:-1], sums[-1])

    def solve(
        self,
        means: np.ndarray,
        group_sizes: np.ndarray,
        rhs: np.ndarray,
        ridge: float = 0.0,
    ) -> np.ndarray:
        """Solve ``(scatter + ridge * I) x = b`` for each row ``b`` of ``rhs``.

        ``scatter`` is the within-group scatter matrix for groups with the given ``means`` and ``group_sizes``.
        """
        diagonal = np.maximum(self.squares - group_sizes @ means**2, 0) + ridge
        preconditioner = np.divide(
            1, diagonal, np.zeros_like(diagonal), where=diagonal > 1e-11 * self.squares
        )
        solution, residual = np.zeros_like(rhs), rhs
        direction = residual * preconditioner
        error = (residual**2 * preconditioner).sum(axis=1, keepdims=True)
        threshold = error * _TOLERANCE**2
        for _ in range(_MAX_PASSES):
            if (error <= threshold).all():
                return solution
            matvec = (
                self._times_products(direction)
                - (direction @ means.T * group_sizes) @ means
            )
            matvec += (ridge + 1e-10 * diagonal) * direction
            step = (
                (error > threshold)
                * error
                / np.maximum((direction * matvec).sum(axis=1, keepdims=True), 1e-300)
            )
            solution = solution + step * direction
            residual = residual - step * matvec
            previous_error = error
            error = (residual**2 * preconditioner).sum(axis=1, keepdims=True)
            direction = (
                residual * preconditioner
                + error / np.maximum(previous_error, 1e-300) * direction
            )
        log.warning("conjugate gradients did not converge in %d passes", _MAX_PASSES)
        return solution

    def _times_products(self, vectors: np.ndarray) -> np.ndarray:
        def aggregate_batch(batch: pa.RecordBatch) -> np.ndarray:
            rows, cols, values = _nonzero_entries(batch)
            scores = (
                np.bincount(rows, values * vec[cols], len(batch))
                * batch["weight"].to_numpy()
                for vec in vectors
            )
            return np.array(
                [
                    np.bincount(cols, values * score[rows], vectors.shape[1])
                    for score in scores
                ]
            )

        return sum_over_batches(self.examples.rows, aggregate_batch, vectors.shape)
