"""Column expressions for dates, timezone-naive timestamps and US federal holidays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabulon.functions.columns import column, nested_literal

WEEKDAY_PREFIXES = ["Mo", "Tu", "We", "Th", "Fr", "Sa", "Su"]
MONDAY, THURSDAY, FRIDAY = 0, 3, 4

# Fixed-date US federal holidays: (month, day, first year observed).
FIXED_HOLIDAYS = {
    "New Year's Day": (1, 1, 0),
    "Juneteenth": (6, 19, 2021),
    "Independence Day": (7, 4, 0),
    "Veterans Day": (11, 11, 0),
    "Christmas Day": (12, 25, 0),
}
# Floating US federal holidays: (month, weekday, earliest possible day of the month).
FLOATING_HOLIDAYS = {
    "Martin Luther King Jr. Day": (1, MONDAY, 15),
    "Presidents' Day": (2, MONDAY, 15),
    "Memorial Day": (5, MONDAY, 25),
    "Labor Day": (9, MONDAY, 1),
    "Columbus Day": (10, MONDAY, 8),
    "Thanksgiving": (11, THURSDAY, 22),
}


def parse_date(text: str | Column, pattern: str) -> Column:
    """Parse a date using ``pattern``, returning null for invalid input."""
    return F.try_to_date(column(text), pattern)


def parse_timestamp_ntz(text: str | Column, pattern: str) -> Column:
    """Parse a timezone-naive timestamp using ``pattern``, returning null for invalid input.

    The text is parsed as UTC so that the session time zone and its DST gaps cannot shift the result.
    """
    utc_timestamp = F.try_to_timestamp(
        F.concat(column(text), F.lit(" Z")), F.lit(f"{pattern} X")
    )
    return F.timestamp_add(
        "MICROSECOND",
        F.unix_micros(utc_timestamp),
        F.expr("TIMESTAMP_NTZ '1970-01-01'"),
    )


def calendar_parts(timestamp: str | Column, *parts: str) -> dict[str, Column]:
    """Extract any of ``year``, ``month``, ``day``, ``weekday`` (Monday = 0) and ``hour`` for ``withColumns``."""
    extractors = {
        "year": F.year,
        "month": F.month,
        "day": F.dayofmonth,
        "weekday": F.weekday,
        "hour": F.hour,
    }
    return {part: extractors[part](column(timestamp)) for part in parts}


def slot_label(weekday: str | Column, hour: str | Column) -> Column:
    """Format a weekday (Monday = 0) and an hour as a label such as ``Th22``."""
    return F.format_string(
        "%s%02d",
        nested_literal(WEEKDAY_PREFIXES, "array<string>")[column(weekday)],
        column(hour),
    )


def is_federal_holiday(date: str | Column) -> Column:
    """Check whether a US federal holiday is observed on the given date.

    Saturday holidays are observed on the preceding Friday and Sunday holidays on the following Monday. The rules
    are evaluated as an expression, so no calendar table join or fixed year range is needed.
    """
    date_col = column(date)
    weekday = F.weekday(date_col)
    observed = (
        ((weekday <= FRIDAY) & _is_fixed_holiday(date_col))
        | ((weekday == FRIDAY) & _is_fixed_holiday(F.date_add(date_col, 1)))
        | ((weekday == MONDAY) & _is_fixed_holiday(F.date_sub(date_col, 1)))
    )
    month = F.month(date_col)
    day_of_month = F.dayofmonth(date_col)
    for holiday_month, holiday_weekday, min_day in FLOATING_HOLIDAYS.values():
        observed |= (
            (month == holiday_month)
            & (weekday == holiday_weekday)
            & day_of_month.between(min_day, min_day + 6)
        )
    return observed


def _is_fixed_holiday(date: Column) -> Column:
    first_years = {
        f"{month}-{day}": year for month, day, year in FIXED_HOLIDAYS.values()
    }
    first_year = nested_literal(first_years, "map<string,int>")[
        F.concat_ws("-", F.month(date), F.dayofmonth(date))
    ]
    return first_year.isNotNull() & (F.year(date) >= first_year)
