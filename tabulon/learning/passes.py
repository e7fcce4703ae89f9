"""Single-pass aggregation of rows into a fixed-size array, such as moments, gradients or histograms."""

from __future__ import annotations

import io
import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

FAN_IN = 64
# Maximum number of array elements that one process receives as partial sums (256 MB). The fan-in is at
# least 2, so a process may still receive two arrays of up to this size.
MAX_ARRAY_ELEMENTS = 32_000_000


def sum_over_batches(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
    fan_in: int = FAN_IN,
) -> np.ndarray:
    """Sum the results of ``batch_fn`` over all Arrow batches of a materialized DataFrame.

    Partial sums are merged by tree aggregation, so no process receives more than about ``fan_in`` of them, and fewer
    if they are large. Raises ``ValueError`` if the result would have more than ``MAX_ARRAY_ELEMENTS`` elements.
    """
    fan_in = min(fan_in, MAX_ARRAY_ELEMENTS // max(math.prod(shape), 1))
    if not fan_in:
        raise ValueError(
            f"sums of shape {shape} are too large; use fewer features or a model that reads sparse ones"
        )
    fan_in = max(fan_in, 2)
    partials_df = df.mapInArrow(
        lambda batches: _sum_and_serialize(batch_fn(b) for b in batches if len(b)),
        "part binary",
    )
    num_partitions = df.rdd.getNumPartitions()
    while num_partitions > fan_in:
        num_partitions = -(-num_partitions // fan_in)
        partials_df = partials_df.repartition(num_partitions).mapInArrow(
            _merge_partial_sums, "part binary"
        )
    return sum(
        (_deserialize_array(row.part) for row in partials_df.collect()), np.zeros(shape)
    )


def _merge_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _sum_and_serialize(
        _deserialize_array(payload.as_py())
        for batch in batches
        for payload in batch["part"]
    )


def _sum_and_serialize(arrays: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
    buffer = io.BytesIO()
    np.save(buffer, sum(arrays))
    yield pa.record_batch({"part": [buffer.getvalue()]})


def _deserialize_array(payload: bytes) -> np.ndarray:
    return np.load(io.BytesIO(payload))
