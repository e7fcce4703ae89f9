"""Store token ids in Arrow IPC files as fixed-length sequences for zero-copy reads during training.

Each file is an uncompressed Arrow stream of fixed-size record batches, followed by a footer that indexes them.
Each row is one sequence: ``input_ids`` and ``mask`` are fixed-size lists, and ``doc_ids`` and ``doc_ends`` record
which documents end in it and where. Documents are stored contiguously, so only the last sequence of a file is
padded. No document spans two files.

Tasks write to a hidden file and rename it on completion, so retries are idempotent. The dataset is complete only
once Spark has committed its ``manifest`` table. The folder must be accessible to both Spark and PyArrow.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from tabulon.functions.columns import column
from tabulon.llm.arrays import RaggedArray, lengths_to_offsets
from tabulon.llm.scanning import text_slices
from tabulon.llm.tokens import ENCODING_SLICE_BYTES, Encoder, Vocabulary
from tabulon.runtime import collect_bounded
from tabulon.sources import files

SEQUENCES_PER_BATCH = 256
MAX_FILES = 2_000_000

_MANIFEST_SCHEMA = "file string, n_tokens bigint, n_sequences bigint"


def write_token_files(
    docs: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    sequence_length: int = 2048,
    tokens_per_file: int = 1 << 26,
    key: str = "doc_id",
    text: str = "text",
) -> TokenFiles:
    """Tokenize full texts and write their ids to a new or empty ``folder``, in ascending order of the integer ``key``.

    Null or empty text is stored as just the EOS id. Every row is a document: null keys sort first, and duplicate
    keys are ordered by text. Other columns are ignored. Empty input yields a dataset with no token files.
    """
    spark = docs.sparkSession
    if files.exists(spark, folder) and files.list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    target = files.qualify_path(spark, folder)
    id_dtype = np.dtype("<u2" if vocabulary.largest_id() < 1 << 16 else "<u4")
    slice_bytes = min(ENCODING_SLICE_BYTES, tokens_per_file)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        slices = (
            (batch["doc_id"][rows], texts)
            for batch in batches
            for rows, texts in text_slices(batch["text"], slice_bytes)
        )
        for file_index, first_slice in enumerate(slices):
            name = (
                f"tokens-{TaskContext.get().partitionId():07d}-{file_index:05d}.arrow"
            )
            with files.written_by_task(posixpath.join(target, name)) as sink:
                writer = _SequenceWriter(sink, sequence_length, id_dtype)
                for keys, texts in chain([first_slice], slices):
                    writer.add(keys, encoder.encode(texts))
                    if writer.tokens >= tokens_per_file:
                        break
                writer.close()
            num_sequences = -(-writer.tokens // sequence_length)
            yield pa.record_batch(
                {
                    "file": [name],
                    "n_tokens": [writer.tokens],
                    "n_sequences": [num_sequences],
                }
            )

    input_df = docs.select(
        column(key).cast("bigint").alias("doc_id"),
        column(text).cast("string").alias("text"),
    )
    sorted_df = input_df.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    sorted_df.mapInArrow(write_partition, _MANIFEST_SCHEMA).write.parquet(
        posixpath.join(folder, "manifest")
    )
    return TokenFiles.open(spark, folder)


@dataclass(frozen=True)
class TokenFiles:
    """A token dataset: ordered file names with cumulative token and sequence offsets. The last offsets are the totals."""

    folder: str
    names: list[str]
    token_offsets: np.ndarray
    sequence_offsets: np.ndarray

    @staticmethod
    def open(spark: SparkSession, folder: str) -> TokenFiles:
        """Open the dataset in ``folder`` by reading its manifest."""
        manifest_df = spark.read.schema(_MANIFEST_SCHEMA).parquet(
            posixpath.join(folder, "manifest")
        )
        manifest_rows = sorted(collect_bounded(manifest_df, MAX_FILES, "token files"))
        return TokenFiles(
            files.qualify_path(spark, folder),
            [row.file for row in manifest_rows],
            lengths_to_offsets([row.n_tokens for row in manifest_rows]),
            lengths_to_offsets([row.n_sequences for row in manifest_rows]),
        )

    def __len__(self) -> int:
        return int(self.sequence_offsets[-1])

    def __getitem__(self, index: int) -> tuple[pa.Array, pa.Array]:
        """Return the ids and mask of one sequence. On a mounted filesystem, both are views of the memory-mapped file."""
        if not 0 <= index < len(self):
            raise IndexError(f"no sequence {index} among {len(self)}")
        file_index = np.searchsorted(self.sequence_offsets, index, "right") - 1
        batch_index, row = divmod(
            int(index - self.sequence_offsets[file_index]), SEQUENCES_PER_BATCH
        )
        with _open_file(self.folder, self.names[file_index]) as source:
            batch = pa.ipc.open_file(source).get_batch(batch_index)
        return batch["input_ids"][row].values, batch["mask"][row].values

    def documents(self, spark: SparkSession) -> DataFrame:
        """Read documents as ``doc_id``, ``start`` (global token offset) and binary ``ids``, one file per task."""

        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for file_index in (
                file_index
                for batch in batches
                for file_index in batch["id"].to_pylist()
            ):
                with _open_file(self.folder, self.names[file_index]) as source:
                    yield from _read_documents(
                        pa.ipc.open_file(source), self.token_offsets[file_index]
                    )

        file_indices_df = spark.range(
            len(self.names), numPartitions=max(1, len(self.names))
        )
        return file_indices_df.mapInArrow(
            read_partition, "doc_id bigint, start bigint, ids binary"
        )


class _SequenceWriter:
    """Streams documents to a single file, buffering only the current partial batch."""

    def __init__(self, sink: pa.NativeFile, sequence_length: int, id_dtype: np.dtype):
        self._length = sequence_length
        self._schema = pa.schema(
            {
                "input_ids": pa.list_(pa.from_numpy_dtype(id_dtype), sequence_length),
                "mask": pa.list_(pa.bool_(), sequence_length),
                "doc_ids": pa.list_(pa.int64()),
                "doc_ends": pa.list_(pa.int32()),
            }
        )
        self._writer = pa.ipc.new_file(sink, self._schema)
        self._ids = np.empty(0, id_dtype)
        self._keys = pa.array([], pa.int64())
        self._ends = np.empty(0, np.int64)
        self.tokens = 0

    def add(self, keys: pa.Array, ids: RaggedArray) -> None:
        """Append documents."""
        self._keys = pa.concat_arrays([self._keys, keys])
        self._ends = np.concatenate([self._ends, len(self._ids) + ids.offsets[1:]])
        self._ids = np.concatenate([self._ids, ids.values.astype(self._ids.dtype)])
        self.tokens += len(ids.values)
        while len(self._ids) >= SEQUENCES_PER_BATCH * self._length:
            self._write_batch(SEQUENCES_PER_BATCH * self._length)

    def close(self) -> None:
        """Flush buffered tokens, padding the last sequence, and write the footer."""
        if len(self._ids):
            self._write_batch(len(self._ids))
        self._writer.close()

    def _write_batch(self, num_tokens: int) -> None:
        padded = np.pad(self._ids[:num_tokens], (0, -num_tokens % self._length))
        doc_offsets = np.searchsorted(
            self._ends, np.arange(0, len(padded) + 1, self._length), "right"
        ).astype(np.int32)
        num_docs = doc_offsets[-1]
        arrays = [
            pa.FixedSizeListArray.from_arrays(pa.array(padded), self._length),
            pa.FixedSizeListArray.from_arrays(
                pa.array(np.arange(len(padded)) < num_tokens), self._length
            ),
            pa.ListArray.from_arrays(doc_offsets, self._keys[:num_docs]),
            pa.ListArray.from_arrays(
                doc_offsets,
                ((self._ends[:num_docs] - 1) % self._length + 1).astype(np.int32),
            ),
        ]
        self._writer.write_batch(pa.record_batch(arrays, schema=self._schema))
        self._ids, self._keys, self._ends = (
            self._ids[num_tokens:],
            self._keys[num_docs:],
            self._ends[num_docs:] - num_tokens,
        )


def _open_file(folder: str, name: str) -> pa.NativeFile:
    filesystem, root = files.resolve_arrow_path(folder)
    path = f"{root}/{name}"
    return (
        pa.memory_map(path)
        if isinstance(filesystem, fs.LocalFileSystem)
        else filesystem.open_input_file(path)
    )


def _read_documents(
    reader: pa.ipc.RecordBatchFileReader, start: int
) -> Iterator[pa.RecordBatch]:
    length = reader.schema.field("input_ids").type.list_size
    pending_ids = np.empty(0, "<u4")
    for batch in map(reader.get_batch, range(reader.num_record_batches)):
        batch_ids = (
            batch["input_ids"].flatten().filter(batch["mask"].flatten()).to_numpy()
        )
        ends = (
            batch["doc_ends"].value_parent_indices().to_numpy() * length
            + batch["doc_ends"].flatten().to_numpy()
        )
        ids = RaggedArray(
            np.concatenate([pending_ids, batch_ids]),
            np.append(0, len(pending_ids) + ends),
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_ids"].flatten(),
                "start": start + ids.offsets[:-1],
                "ids": ids.to_binary(),
            }
        )
        pending_ids = ids.values[ids.offsets[-1] :]
        start = start + ids.offsets[-1]
