"""File stream sources, and utilities to backfill them from a stored table."""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import DataType

from tabulon.sources import files
from tabulon.sources.delimited import Dialect


@dataclass(frozen=True)
class FileStreamSource:
    """A streaming input directory with an explicit schema, limited to ``files_per_batch`` files per micro-batch."""

    spark: SparkSession
    folder: str
    schema: str
    file_format: Literal["parquet", "csv"] = "parquet"
    files_per_batch: int = 1000
    dialect: Dialect = Dialect()

    def stream(self) -> DataFrame:
        options = self.dialect.reader_options() if self.file_format == "csv" else {}
        reader = self.spark.readStream.options(
            **options, maxFilesPerTrigger=self.files_per_batch, recursiveFileLookup=True
        )
        return reader.load(self.folder, self.file_format, self.schema)


def drain(writer: DataStreamWriter) -> None:
    """Start a streaming query from its checkpoint, process all available data, and stop."""
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def backfill(
    df: DataFrame,
    source: FileStreamSource,
    build_writer: Callable[[FileStreamSource], DataStreamWriter],
    num_runs: int = 2,
    batches_per_run: int = 2,
) -> None:
    """Replay ``df`` through a streaming job's file source in equally sized batches.

    The query is restarted between runs, so state persists only through its checkpoint and its output.
    Rows are assigned round-robin, so every batch contains both old and new records.
    Batches are staged in a sibling directory until their run, so rerunning a backfill only processes what remains.
    """
    spark = source.spark
    staging_dir = f"{source.folder}_waiting"
    if not files.is_committed(spark, staging_dir):
        batch_index = F.monotonically_increasing_id() % (num_runs * batches_per_run)
        batched_df = df.to(DataType.fromDDL(source.schema)).withColumn(
            "delivery", batch_index
        )
        options = source.dialect.writer_options() if source.file_format == "csv" else {}
        batched_df.write.options(**options).save(
            staging_dir, source.file_format, "overwrite", partitionBy="delivery"
        )

    batch_dirs = files.list_names(spark, staging_dir)
    max_files = max(
        (
            len(files.list_names(spark, os.path.join(staging_dir, name)))
            for name in batch_dirs
        ),
        default=1,
    )
    files.make_folder(spark, source.folder)
    for run in range(num_runs):
        for name in batch_dirs[run::num_runs]:
            files.rename(
                spark,
                os.path.join(staging_dir, name),
                os.path.join(source.folder, name),
            )
        drain(build_writer(replace(source, files_per_batch=max_files)))
