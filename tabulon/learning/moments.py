"""First and second moments per cohort of rows, computed in one pass.

Moments are additive, so least squares, ridge with any penalty, any combination of folds and discriminant
analysis can all be derived from them without rescanning the data.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tabulon.functions.vectors import as_matrix
from tabulon.learning.layout import to_dense
from tabulon.learning.passes import sum_over_batches

# Relative tolerance below which a variance is treated as floating-point error.
_RANK_TOLERANCE = 1e-11


@dataclass(frozen=True)
class Moments:
    """Weighted cross-product sums of ``(1, features, label)``, shifted by ``origin`` for numerical stability."""

    products: np.ndarray
    origin: np.ndarray

    def __add__(self, other: Moments) -> Moments:
        return Moments(self.products + other.products, self.origin)

    @property
    def size(self) -> float:
        return self.products[0, 0]

    @property
    def mean(self) -> np.ndarray:
        """The feature means, followed by the label mean."""
        return self.origin + self.products[0, 1:] / (self.size or 1)

    @property
    def scatter(self) -> np.ndarray:
        """The scatter matrix (centered cross-product sums). Entries for constant columns are exactly 0."""
        sums = self.products[0, 1:]
        raw_products = self.products[1:, 1:]
        scatter = raw_products - np.outer(sums, sums) / (self.size or 1)
        has_variance = (np.diag(scatter) > _RANK_TOLERANCE * np.diag(raw_products)) & (
            self.size > 0
        )
        return scatter * np.outer(has_variance, has_variance)

    def ridge(self, alpha: float) -> tuple[np.ndarray, float]:
        """Return the ridge coefficients and unpenalized intercept for summed squared error with L2 penalty ``alpha``."""
        scatter, mean = self.scatter, self.mean
        coefficients = solve_min_norm(
            scatter[:-1, :-1] + alpha * np.eye(len(mean) - 1), scatter[:-1, -1]
        )
        return coefficients, float(mean[-1] - mean[:-1] @ coefficients)

    def r2(self, coefficients: np.ndarray, intercept: float) -> float | None:
        """Return the R-squared of a linear model on these rows, or None if the label is constant."""
        scatter = self.scatter
        residual = np.append(-coefficients, 1.0)
        if not scatter[-1, -1]:
            return None
        squared_error = (
            residual @ scatter @ residual
            + self.size * (self.mean @ residual - intercept) ** 2
        )
        return float(1 - squared_error / scatter[-1, -1])


def solve_min_norm(matrix: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """Return the minimum-norm solution ``pinv(matrix) @ rhs`` for a scatter matrix.

    The rank is determined from the correlation matrix, so a rare category is not mistaken for a linear dependency.
    """
    scale = np.sqrt(np.diag(matrix))
    scale[scale == 0] = 1
    eigenvalues, eigenvectors = np.linalg.eigh(matrix / np.outer(scale, scale))
    eigenvectors = eigenvectors / scale[:, None]
    is_nonzero = eigenvalues > _RANK_TOLERANCE * len(scale)
    null_basis, _ = np.linalg.qr(eigenvectors[:, ~is_nonzero])
    range_basis = eigenvectors[:, is_nonzero] - null_basis @ (
        null_basis.T @ eigenvectors[:, is_nonzero]
    )
    return (range_basis / eigenvalues[is_nonzero]) @ (range_basis.T @ rhs)


def cohort_moments(
    df: DataFrame, num_features: int, by: str = "label", ends: Sequence[float] = ()
) -> list[Moments]:
    """Compute moments per cohort, bucketing ``by`` on the exclusive upper bounds ``ends``. The last cohort is unbounded."""
    df = to_dense(df, num_features)
    first_row = df.first()
    origin = (
        np.array([*first_row.features, first_row.label])
        if first_row
        else np.zeros(num_features + 1)
    )
    shape = (len(ends) + 1, num_features + 2, num_features + 2)

    def aggregate_batch(batch: pa.RecordBatch) -> np.ndarray:
        values = (
            np.column_stack((as_matrix(batch["features"]), batch["label"])) - origin
        )
        design = np.column_stack((np.ones(len(batch)), values))
        weight = batch["weight"].to_numpy()
        cohorts = np.searchsorted(ends, batch[by], side="right")
        products = np.zeros(shape)
        for cohort in np.unique(cohorts):
            mask = cohorts == cohort
            products[cohort] = (design[mask].T * weight[mask]) @ design[mask]
        return products

    return [
        Moments(products, origin)
        for products in sum_over_batches(df, aggregate_batch, shape)
    ]
