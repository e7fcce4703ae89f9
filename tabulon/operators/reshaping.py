"""Column selection and unpivoting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType, StringType

from tabulon.functions.columns import columns, nested_literal, quote_identifier


def column_roles(df: DataFrame) -> tuple[list[str], list[str]]:
    """Return the numeric and the categorical (string or boolean) column names. Other types are excluded."""
    numeric = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    categorical = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, (StringType, BooleanType))
    ]
    return numeric, categorical


def drop_columns_containing(df: DataFrame, substrings: Sequence[str]) -> DataFrame:
    """Drop every column whose name contains any of the substrings."""
    return df.select(
        *columns(
            [
                name
                for name in df.columns
                if not any(substring in name for substring in substrings)
            ]
        )
    )


def to_long(
    df: DataFrame, names: Sequence[str], data_type: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot columns into ``column_name`` and ``value`` rows, so that one aggregation covers many columns."""
    casts_sql = ", ".join(
        f"CAST({quote_identifier(name)} AS {data_type})" for name in names
    )
    long_df = df.select(
        *columns(keep),
        F.expr(
            f"posexplode(CAST(array({casts_sql}) AS array<{data_type}>)) AS (column_name, value)"
        ),
    )
    return long_df.withColumn(
        "column_name",
        nested_literal(list(names), "array<string>")[F.col("column_name")],
    )
