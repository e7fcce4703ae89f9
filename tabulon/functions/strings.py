"""Column expressions for concatenating, splitting and cleaning strings."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabulon.functions.columns import column, columns
from tabulon.functions.numbers import parse_number


def concat_fields(
    fields: Sequence[str | Column], separator: str = " ", null_as: str | None = None
) -> Column:
    """Concatenate fields with ``separator``. Nulls are replaced with ``null_as`` if set, and propagate otherwise."""
    cols = columns(fields)
    if null_as is not None:
        return F.array_join(F.array(*cols), separator, null_as)
    return F.concat(
        cols[0], *(item for col in cols[1:] for item in (F.lit(separator), col))
    )


def text_contains(
    text: str | Column, substring: str, ignore_case: bool = False
) -> Column:
    """Check whether the text contains the literal ``substring``."""
    if ignore_case:
        return column(text).rlike("(?iu)" + re.escape(substring))
    return column(text).contains(substring)


def without_query(url: str | Column) -> Column:
    """Strip the query string from a URL by removing everything from the first question mark onward."""
    return F.substring_index(column(url), "?", 1)


def fill_url(template: str, *terms: str | Column) -> Column:
    """Build a URL by substituting a search term for each ``%s`` in ``template``, encoding spaces as plus signs."""
    return F.format_string(
        template, *(F.translate(term, " ", "+") for term in columns(terms))
    )


def parse_position(text: str | Column) -> Column:
    """Parse ``lat,lon`` into a struct of two doubles, returning null unless the text is exactly two numbers."""
    parts = F.split(column(text), ",")
    lat = parse_number(F.get(parts, 0))
    lon = parse_number(F.get(parts, 1))
    is_valid = (F.size(parts) == 2) & lat.isNotNull() & lon.isNotNull()
    return F.when(is_valid, F.struct(lat.alias("lat"), lon.alias("lon")))


def clean_text(text: str | Column) -> Column:
    """Remove everything except letters, numbers and plain spaces, then lowercase and trim.

    Other whitespace is removed along with punctuation. Repeated internal spaces are preserved.
    """
    return F.trim(F.lower(F.regexp_replace(column(text), r"[^\p{L}\p{N} ]+", "")))
