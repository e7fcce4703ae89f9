"""Helpers for column references and literals."""

from __future__ import annotations

import json
from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def quote_identifier(name: str) -> str:
    """Quote a name as a SQL identifier, handling dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(value: str | Column) -> Column:
    """Reference a column by its exact name, or return a Column argument unchanged."""
    return F.col(quote_identifier(value)) if isinstance(value, str) else value


def columns(values: Sequence[str | Column]) -> list[Column]:
    """Apply ``column`` to each name or expression."""
    return [column(value) for value in values]


def nested_literal(value: Any, data_type: str) -> Column:
    """Build a single literal from a nested list or dict of any size."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def group_key(names: Sequence[str]) -> Column:
    """Pack grouping columns into a struct usable as a null-safe join key. With no columns, the key is constant."""
    return F.struct(*columns(names)) if names else F.struct(F.lit(0).alias("all"))


def unpack_group_key(key: str, names: Sequence[str]) -> list[Column]:
    """Extract the columns that ``group_key`` packed into the struct column ``key``."""
    return [F.col(key)[name].alias(name) for name in names]


def first_match(rules: Sequence[tuple[Column, Any]], default: Any = None) -> Column:
    """Return the label of the first matching ``(condition, label)`` rule, or ``default`` if none match."""
    if not rules:
        return F.lit(default)
    case_expr = F.when(*rules[0])
    for condition, label in rules[1:]:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(default)


def holds(condition: Column) -> Column:
    """Evaluate a condition, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def null_where(value: str | Column, condition: Column) -> Column:
    """Replace the value with null where the condition is true."""
    return F.when(~holds(condition), column(value))


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap an expensive expression so that downstream filters reuse its result.

    Predicate pushdown inlines a projection's expressions into filters, but cannot do so through a generator.
    """
    return F.explode(F.array(value))


def seeded_hash(key: str | Column, seed: int = 0) -> Column:
    """Return the hex MD5 of ``seed:key``, a pseudorandom sort key independent of partitioning and row order."""
    return F.md5(F.concat(F.lit(f"{seed}:"), column(key).cast("string")))


def seeded_uniform(*cols: Column) -> Column:
    """Hash the given columns to a deterministic, uniformly distributed value in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*cols), 11) / float(1 << 53)
