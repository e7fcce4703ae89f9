"""Upserts into a plain Parquet table, keeping the latest row per key."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.operators.ordering import latest_per_key
from tabulon.runtime import collect_bounded, materialize
from tabulon.sources import files

MAX_PARTITIONS = 100_000


@dataclass(frozen=True)
class UpsertTable:
    """A partitioned Parquet table holding the latest row by ``order_by`` for each combination of ``keys``.

    ``partition`` is a SQL expression over the keys with bounded cardinality. A merge rewrites only the affected
    partitions. It first commits their new contents to a staging directory, so that an interrupted overwrite
    can be retried. Merges are idempotent because the latest row is always kept.
    """

    spark: SparkSession
    folder: str
    schema: str
    keys: Sequence[str]
    order_by: Sequence[str]
    partition: str

    def read(self) -> DataFrame:
        """Read the table, creating its directory if needed."""
        files.make_folder(self.spark, self.folder)
        return self._read(self.folder)

    def merge(self, df: DataFrame) -> None:
        """Upsert ``df``: insert rows with new keys and replace existing rows with newer versions."""
        updates_df = materialize(
            latest_per_key(df, self.keys, self.order_by).withColumn(
                "part", F.expr(self.partition).cast("string")
            )
        )
        affected_partitions = [
            row.part
            for row in collect_bounded(
                updates_df.select("part").distinct(), MAX_PARTITIONS, "partitions"
            )
        ]
        if affected_partitions:
            combined_df = (
                self.read()
                .where(F.col("part").isin(affected_partitions))
                .unionByName(updates_df)
            )
            latest_per_key(combined_df, self.keys, self.order_by).write.parquet(
                self._pending, mode="overwrite"
            )
            self.finish_merge()

    def finish_merge(self) -> None:
        """Apply the partitions staged by the latest merge. Call on startup to recover from an interrupted merge."""
        if files.is_committed(self.spark, self._pending):
            writer = (
                self._read(self._pending)
                .hint("rebalance", "part")
                .write.option("partitionOverwriteMode", "dynamic")
            )
            writer.parquet(self.folder, mode="overwrite", partitionBy="part")

    @property
    def _pending(self) -> str:
        return f"{self.folder}_pending"

    def _read(self, folder: str) -> DataFrame:
        return self.spark.read.schema(f"{self.schema}, part string").parquet(folder)
