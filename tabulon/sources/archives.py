"""Read and write directories of zipped CSV files.

Spark has no zip codec, so each task decompresses its own archives. Archives are processed in parallel, and
each may be up to 2 GB, the limit of Spark's binary file source.
"""

from __future__ import annotations

import os
import uuid
import zipfile
from collections import deque
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyarrow import csv
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from tabulon.functions.columns import quote_identifier
from tabulon.sources import files
from tabulon.sources.delimited import Dialect

ARCHIVE_BYTES = 32 << 20
CORRUPT_RECORD_COLUMN = "bad_line"


def read_zipped_csv(
    spark: SparkSession,
    folder: str,
    column_names: Sequence[str],
    dialect: Dialect = Dialect(),
) -> DataFrame:
    """Read ``column_names`` as strings from every file in every ``*.zip`` under ``folder``.

    Members are streamed in blocks, so a task never holds a whole decompressed file. A record with too few or too
    many fields yields a row with only its raw text in ``CORRUPT_RECORD_COLUMN``, which is null for valid rows.
    """
    schema = pa.schema(
        dict.fromkeys([*column_names, CORRUPT_RECORD_COLUMN], pa.string())
    )

    def read_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        corrupt_rows = deque()

        def handle_invalid_row(row: csv.InvalidRow) -> str:
            corrupt_rows.append({CORRUPT_RECORD_COLUMN: row.text})
            return "skip"

        def with_corrupt_rows(valid_batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            yield valid_batch.append_column(
                CORRUPT_RECORD_COLUMN, pa.nulls(len(valid_batch), pa.string())
            )
            yield pa.RecordBatch.from_pylist(
                [corrupt_rows.popleft() for _ in range(len(corrupt_rows))], schema
            )

        read_options = csv.ReadOptions(
            encoding=dialect.encoding, use_threads=False, block_size=16 << 20
        )
        parse_options = csv.ParseOptions(
            delimiter=dialect.separator,
            quote_char=dialect.quote,
            newlines_in_values=dialect.multiline,
            invalid_row_handler=handle_invalid_row,
        )
        convert_options = csv.ConvertOptions(
            column_types=dict.fromkeys(column_names, pa.string()),
            include_columns=list(column_names),
            null_values=[""],
            strings_can_be_null=True,
            quoted_strings_can_be_null=not dialect.keep_empty_text,
        )
        for content in (content for batch in batches for content in batch["content"]):
            with zipfile.ZipFile(pa.BufferReader(content.as_buffer())) as archive:
                for member in archive.infolist():
                    if member.file_size and not os.path.basename(
                        member.filename
                    ).startswith("."):
                        with archive.open(member) as stream:
                            for valid_batch in csv.open_csv(
                                stream, read_options, parse_options, convert_options
                            ):
                                yield from with_corrupt_rows(valid_batch)
        yield pa.RecordBatch.from_pylist(list(corrupt_rows), schema)

    archives = spark.read.load(
        folder, format="binaryFile", pathGlobFilter="*.zip", recursiveFileLookup=True
    )
    return archives.select("content").mapInArrow(
        read_archives,
        ", ".join(f"{quote_identifier(name)} string" for name in schema.names),
    )


def write_zipped_csv(
    df: DataFrame, folder: str, separator: str = ",", mode: str = "error"
) -> None:
    """Write ``df`` as zip archives of UTF-8 CSV files, using the given Spark save mode.

    Each task streams its rows into archives and renames them to their final paths. Spark commits text manifests
    listing the archive names in the same directory.
    """
    output_dir = files.qualify_path(df.sparkSession, folder)
    run_id = uuid.uuid4().hex[:12]

    def write_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch, archive_index = next(batches, None), 0
        while batch is not None:
            name = f"rows-{run_id}-{TaskContext.get().partitionId():06d}-{archive_index:04d}.zip"
            with (
                files.written_by_task(os.path.join(output_dir, name)) as stream,
                zipfile.ZipFile(
                    stream, "w", zipfile.ZIP_DEFLATED, compresslevel=1
                ) as archive,
            ):
                while batch is not None and stream.tell() < ARCHIVE_BYTES:
                    with archive.open(
                        f"rows-{len(archive.filelist)}.csv", "w"
                    ) as member:
                        csv.write_csv(
                            batch, member, csv.WriteOptions(delimiter=separator)
                        )
                    batch = next(batches, None)
            archive_index += 1
            yield pa.record_batch({"name": [name]})

    df.mapInArrow(write_archives, "name string").write.mode(mode).text(folder)
