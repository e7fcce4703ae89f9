"""Read Parquet tables and build small DataFrames from literals."""

from __future__ import annotations

import os
from collections.abc import Iterable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tabulon.functions.columns import nested_literal, quote_identifier


def read_table(
    spark: SparkSession, data_dir: str, name: str, where: Column | None = None
) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``, converting NaN to null.

    ``where`` is applied before the conversion, so that range predicates on double columns are still pushed down.
    """
    df = spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))
    return nan_to_null(df if where is None else df.where(where))


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null. Spark would otherwise sort NaN above every number and include it in averages."""
    replacements = {
        name: F.expr(f"nanvl({quote_identifier(name)}, CAST(NULL AS {dtype}))")
        for name, dtype in df.dtypes
        if dtype in ("double", "float")
    }
    return df.withColumns(replacements) if replacements else df


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Build a small DataFrame from literals in the query plan, so that reading it needs no Python worker."""
    struct_type = DataType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.range(1, numPartitions=1).select(
        F.inline(nested_literal(records, f"array<struct<{schema}>>"))
    )
