"""Column expressions for parsing, rounding and formatting numbers."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabulon.functions.columns import column

NUMBER_PATTERN = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < float("inf"), value)


def parse_number(
    text: str | Column,
    decimal: str = ".",
    thousands: str | None = None,
    default: float | None = None,
) -> Column:
    """Parse text such as ``8,5`` or ``41,250.00`` as a double, returning ``default`` for null or invalid input."""
    normalized = column(text)
    if thousands:
        normalized = F.replace(normalized, F.lit(thousands), F.lit(""))
    if decimal != ".":
        normalized = F.replace(normalized, F.lit(decimal), F.lit("."))
    number = F.when(normalized.rlike(NUMBER_PATTERN), normalized.try_cast("double"))
    return number if default is None else F.coalesce(number, F.lit(float(default)))


def sum_with_fallback(cols: Sequence[Column], fallback: Column) -> Column:
    """Sum the columns left to right, treating null as 0. Return ``fallback`` if the sum is 0."""
    total = reduce(operator.add, (F.coalesce(col, F.lit(0.0)) for col in cols))
    return F.when(total == 0, fallback).otherwise(total)


def truncate(value: str | Column) -> Column:
    """Truncate a number toward zero to an integer."""
    return column(value).try_cast("bigint")


def divide_truncated(numerator: Column, denominator: Column) -> Column:
    """Divide integers or decimals exactly and truncate toward zero. Return null for a zero divisor."""
    return F.call_function("div", numerator, F.nullif(denominator, F.lit(0)))


def divide_half_even(numerator: Column, denominator: Column) -> Column:
    """Divide exactly by a positive divisor and round half-even to an integer.

    Floating-point division would introduce errors that make exact ties round the wrong way.
    """
    quotient = divide_truncated(numerator, denominator)
    twice_remainder = 2 * F.abs(F.try_mod(numerator, denominator))
    round_away_from_zero = (twice_remainder > denominator) | (
        (twice_remainder == denominator) & (quotient % 2 != 0)
    )
    return quotient + F.when(
        round_away_from_zero, F.signum(numerator).cast("bigint")
    ).otherwise(0)


def format_amount(
    value: str | Column, unit: str = "", digits: int = 0, thousands: str = " "
) -> Column:
    """Format a number like ``1 300 000 EUR`` or ``12.34%``, rounding half-even and appending ``unit`` as given."""
    formatted = F.replace(
        F.format_number(column(value), digits), F.lit(","), F.lit(thousands)
    )
    return F.concat(formatted, F.lit(unit))


def percent(part: Column, total: Column) -> Column:
    """Return ``100 * part / total``, or null if ``total`` is 0."""
    return F.try_divide(100.0 * part, total)


def percent_label(part: Column, total: Column) -> Column:
    """Format the ratio of two counts as a percentage such as ``17.50%``, using exact half-even rounding."""
    return format_amount(divide_half_even(10_000 * part, total) / 100, "%", digits=2)


def weighted_mean(value: Column, weight: Column) -> Column:
    """Aggregate function: return the weighted mean of the non-null values."""
    return F.try_divide(F.sum(weight * value), F.sum(F.when(value.isNotNull(), weight)))


def weighted_variance(value: Column, weight: Column) -> Column:
    """Aggregate function: return the weighted population variance of the non-null values.

    Uses Spark's online covariance for numerical stability; a mean of squares loses precision for large values.
    """
    centred = F.covar_pop(weight * value, value) - weighted_mean(
        value, weight
    ) * F.covar_pop(weight, value)
    return F.abs(centred / F.avg(F.when(value.isNotNull(), weight)))
