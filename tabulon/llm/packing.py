"""Pack documents into training sequences using best-fit decreasing bin packing.

Only documents longer than a sequence are split. Chunks are hash-partitioned into shards of bounded size, so
each shard has the same length distribution. Spark sorts each shard by descending length, and the task assigns
chunks in a single streaming pass, keeping one integer per open sequence and no token ids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabulon.functions.columns import column, columns
from tabulon.llm.tokens import ID_BYTES, Vocabulary

SEQUENCE_TOKENS = 2048
DOCUMENTS_PER_SHARD = 10_000


def split_into_windows(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = SEQUENCE_TOKENS,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize each document and split it into chunks of ``capacity`` tokens plus a remainder.

    Returns ``doc_id``, ``start``, ``length``, ``doc_tokens`` and the binary ``ids`` of each chunk. Null or empty
    text yields one chunk with only the EOS id. Every row is a document, even if its key is null or duplicated.
    """
    encoded_df = docs.select(
        column(key).alias("doc_id"), vocabulary.ids(text).alias("ids")
    )
    counted_df = encoded_df.withColumn(
        "doc_tokens", (F.octet_length("ids") / ID_BYTES).cast("bigint")
    )
    chunks_df = counted_df.withColumn(
        "start",
        F.explode(F.sequence(F.lit(0), F.col("doc_tokens") - 1, F.lit(capacity))),
    )
    length = F.least(F.col("doc_tokens") - F.col("start"), F.lit(capacity))
    ids = F.substring(
        "ids",
        (F.col("start") * ID_BYTES + 1).cast("int"),
        (length * ID_BYTES).cast("int"),
    )
    return chunks_df.select(
        "doc_id", "start", length.alias("length"), "doc_tokens", ids.alias("ids")
    )


def shard_count(num_documents: int) -> int:
    """Return the number of shards for ``num_documents``. Each shard may leave one sequence nearly empty."""
    return max(1, -(-num_documents // DOCUMENTS_PER_SHARD))


def pack_best_fit(
    chunks_df: DataFrame, num_shards: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset``, filling each sequence contiguously from 0.

    ``chunks_df`` requires ``doc_id``, ``start`` and a ``length`` from 1 to ``capacity``. Other columns pass through,
    but existing ``sequence_id`` and ``offset`` columns are overwritten. Ties on length are broken by ``doc_id``
    and ``start``, so the result is independent of partitioning and row order. Empty input yields no rows.
    """
    input_df = chunks_df.drop("sequence_id", "offset")
    shard = F.pmod(F.xxhash64("doc_id", "start"), F.lit(num_shards))
    sharded_df = input_df.select(
        shard.alias("shard"), F.struct(*columns(input_df.columns)).alias("piece")
    )
    sorted_df = sharded_df.repartition("shard").sortWithinPartitions(
        "shard", F.desc("piece.length"), "piece.doc_id", "piece.start"
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_shard, windows = None, None
        for batch in batches:
            assignments = np.empty((2, len(batch)), np.int64)
            lengths = batch["piece"].field("length").to_pylist()
            for row, (shard_id, length) in enumerate(
                zip(batch["shard"].to_pylist(), lengths)
            ):
                if shard_id != current_shard:
                    current_shard = shard_id
                    windows = OpenWindows(capacity)
                window_id, offset = windows.place(length)
                assignments[:, row] = window_id * num_shards + shard_id, offset
            yield pa.record_batch(
                {
                    "piece": batch["piece"],
                    "sequence_id": assignments[0],
                    "offset": assignments[1],
                }
            )

    schema = (
        StructType([sharded_df.schema["piece"]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    return sorted_df.mapInArrow(pack_partition, schema).select(
        "piece.*", "sequence_id", "offset"
    )


def assemble_sequences(
    packed_df: DataFrame, capacity: int = SEQUENCE_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Concatenate packed chunks into sequences: ``ids`` padded to ``capacity``, plus ``doc_ids`` and ``lengths``."""
    chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(chunks.alias("pieces"))
        .select(
            "sequence_id",
            F.rpad(
                concatenated_ids,
                capacity * ID_BYTES,
                F.lit(pad_id.to_bytes(ID_BYTES, "little")),
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )


class OpenWindows:
    """Open sequences (windows) of one shard, stored in a segment tree indexed by remaining capacity.

    Leaf ``r`` stores ``r`` if some window has exactly that capacity left and 0 otherwise. Each internal node
    stores the maximum of its children, so a single root-to-leaf traversal finds the best-fit window for a chunk.
    """

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._leaves = 1 << capacity.bit_length()
        self._tree = [0] * (2 * self._leaves)
        self._with_room: list[list[int]] = [[] for _ in range(capacity)]
        self.opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign a chunk to the best-fit window, opening a new one if none fits. Return the window id and offset."""
        if not length or not 0 < length <= self._capacity:
            raise ValueError(
                f"a piece of {length} tokens does not fit a sequence of {self._capacity}"
            )
        if self._tree[1] < length:
            window_id, remaining = self.opened, self._capacity
            self.opened += 1
        else:
            remaining = self._tightest(length)
            window_id = self._with_room[remaining].pop()
            self._refresh(remaining)
        if remaining > length:
            self._with_room[remaining - length].append(window_id)
            self._refresh(remaining - length)
        return window_id, self._capacity - remaining

    def _tightest(self, length: int) -> int:
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._tree[2 * node] < length)
        return node - self._leaves

    def _refresh(self, remaining: int) -> None:
        node = self._leaves + remaining
        max_remaining = remaining if self._with_room[remaining] else 0
        while node and self._tree[node] != max_remaining:
            self._tree[node] = max_remaining
            node, max_remaining = node // 2, max(max_remaining, self._tree[node ^ 1])
