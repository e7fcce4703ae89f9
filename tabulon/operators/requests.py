"""Schema validation for JSON requests."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulon.functions.columns import (
    column,
    columns,
    with_pushdown_barrier,
    first_match,
)
from tabulon.functions.documents import parse_variant_fields, cast_variant_strict


def validate_requests(df: DataFrame, body: str, fields: Mapping[str, str]) -> DataFrame:
    """Replace ``body`` with one typed column per declared field and an ``error`` column, null for valid requests.

    Fields are ``string``, ``double`` or ``boolean``. A missing, null or mistyped field (such as ``"12"`` for
    a number) is an error; undeclared fields are ignored. Supports batch and streaming DataFrames.
    """
    passthrough_cols = columns([name for name in df.columns if name != body])
    payload = F.col("_sent")
    typed_fields = F.struct(
        payload.isNull().alias("_unreadable"),
        *(
            cast_variant_strict(payload[name], data_type).alias(name)
            for name, data_type in fields.items()
        ),
    )
    checks = [
        (column(name).isNull(), f"{name} must be a {data_type}")
        for name, data_type in fields.items()
    ]
    return (
        df.select(
            *passthrough_cols,
            with_pushdown_barrier(parse_variant_fields(body, fields)).alias("_sent"),
        )
        .select(*passthrough_cols, F.inline(F.array(typed_fields)))
        .withColumn(
            "error",
            first_match([(F.col("_unreadable"), "body is not a JSON object"), *checks]),
        )
        .drop("_unreadable")
    )
