"""Vector operations on arrays of doubles."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import ArrayLike
from pyspark.sql import Column
from pyspark.sql import functions as F

from tabulon.functions.columns import nested_literal


def double_array_literal(values: ArrayLike) -> Column:
    """Build a single array literal from a vector or matrix."""
    array = np.asarray(values, dtype=float)
    return nested_literal(
        array.tolist(), "array<" * array.ndim + "double" + ">" * array.ndim
    )


def total(vector: Column) -> Column:
    """Sum the elements of a vector."""
    return F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x)


def dot(left: Column, right: Column) -> Column:
    """Compute the dot product of two vectors."""
    return total(F.zip_with(left, right, lambda a, b: a * b))


def sigmoid(score: Column) -> Column:
    """Apply the logistic function."""
    return 1 / (1 + F.exp(-score))


def softmax(logits: Column) -> Column:
    """Convert logits to probabilities, exponentiating only differences to stay numerically stable for large values."""
    return F.transform(
        logits,
        lambda logit: 1
        / total(F.transform(logits, lambda other: F.exp(other - logit))),
    )


def argmax(scores: Column) -> Column:
    """Return the zero-based index of the largest element, breaking ties by lowest index."""
    return F.array_position(scores, F.array_max(scores)) - 1


def vote_shares(votes: Column, num_classes: int) -> Column:
    """Return the fraction of votes for each class, indexed from 0."""
    return F.transform(
        double_array_literal(range(num_classes)),
        lambda label: F.size(F.filter(votes, lambda v: v == label)) / F.size(votes),
    )


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column of equal-length arrays to a NumPy matrix. Can run inside executor tasks."""
    flat = np.asarray(pc.list_flatten(vectors))
    return flat.reshape(len(vectors), len(flat) // max(len(vectors), 1))
