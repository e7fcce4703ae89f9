"""The output directory for a job's tables, files and reports."""

from __future__ import annotations

import json
import logging
import os
from collections.abc import Sequence
from typing import Any
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from tabulon.functions.columns import columns
from tabulon.runtime import collect_bounded, make_unique_path
from tabulon.sources import files
from tabulon.sources.delimited import Dialect, write_csv
from tabulon.sources.tables import literal_table

MAX_REPORT_ROWS = 100_000

log = logging.getLogger(__name__)


class JobOutput:
    """A job's named outputs. A rerun with the same ``folder`` overwrites them and leaves other files untouched."""

    def __init__(self, spark: SparkSession, job: str, folder: str | None = None):
        self.spark = spark
        self.folder = folder or make_unique_path(spark, job)
        log.info("%s writes to %s", job, self.folder)

    def path(self, *parts: str) -> str:
        """Return a path under the output directory."""
        return os.path.join(self.folder, *parts)

    def claim(self, name: str) -> str:
        """Reserve and return a path that is safe to overwrite. Raise if it exists without an ownership marker."""
        marker_path = self.path("_published", quote(name, safe=""))
        if not files.exists(self.spark, marker_path):
            if files.exists(self.spark, self.path(name)):
                raise FileExistsError(
                    f"{self.path(name)} was not written by a job; choose another output folder"
                )
            files.write_text(self.spark, marker_path, "")
        return self.path(name)

    def table(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a Parquet table and return a DataFrame that reads it back."""
        df.write.parquet(
            self.claim(name), mode="overwrite", partitionBy=list(partition_by)
        )
        return (
            self.spark.read.schema(df.schema)
            .parquet(self.path(name))
            .select(*columns(df.columns))
        )

    def read(self, name: str, schema: str) -> DataFrame:
        """Read a streaming query's Parquet output; the result is empty until the first micro-batch."""
        if not files.exists(self.spark, self.path(name)):
            return literal_table(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(self.path(name))

    def csv(
        self,
        name: str,
        df: DataFrame,
        dialect: Dialect = Dialect(),
        named_by: str | None = None,
    ) -> str:
        """Write CSV files with headers and return their directory."""
        write_csv(df, self.claim(name), dialect, named_by, mode="overwrite")
        return self.path(name)

    def report(self, name: str, metrics: DataFrame | Any) -> None:
        """Log a small set of metrics and save them to ``reports/<name>.json``."""
        if isinstance(metrics, DataFrame):
            metrics = [
                row.asDict(True)
                for row in collect_bounded(metrics, MAX_REPORT_ROWS, "report rows")
            ]
        report_json = json.dumps(metrics, ensure_ascii=False)
        log.info("%s: %s", name, report_json)
        files.write_text(self.spark, self.path("reports", f"{name}.json"), report_json)
