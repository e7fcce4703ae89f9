"""Column expressions for strict JSON parsing."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabulon.functions.columns import column, holds, quote_identifier

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Maps each target type to a regex matching the variant type prefixes it accepts.
_JSON_TYPES = {
    "string": "^STRING",
    "boolean": "^BOOLEAN",
    "double": "^(BIGINT|DECIMAL|DOUBLE)",
}


def is_complete_json(text: str | Column) -> Column:
    """Check that the text is exactly one JSON value, with no truncation or trailing content."""
    with_sentinel = F.concat(F.lit("["), column(text), F.lit(",0]"))
    return holds(F.json_array_length(with_sentinel) == 2)


def parse_document(text: str | Column, schema: str) -> Column:
    """Parse a JSON array or object with the given schema.

    Returns null unless the entire text is valid JSON of the expected top-level type; ``from_json`` alone would
    return partial results for truncated input. Missing or unparseable fields are null; extra fields are ignored.
    """
    start_pattern = r"^\s*\[" if schema.lstrip().startswith("array<") else r"^\s*\{"
    body = column(text)
    return F.when(
        body.rlike(start_pattern) & is_complete_json(body),
        F.from_json(body, schema, _STRICT_JSON_OPTIONS),
    )


def parse_variant_fields(text: str | Column, fields: Mapping[str, str]) -> Column:
    """Parse the given fields of a JSON object as variants, preserving their original JSON types."""
    return parse_document(
        text, ", ".join(f"{quote_identifier(name)} variant" for name in fields)
    )


def cast_variant_strict(value: Column, data_type: str) -> Column:
    """Cast a variant to ``string``, ``double`` or ``boolean``, returning null if its JSON type does not match."""
    return F.when(
        F.schema_of_variant(value).rlike(_JSON_TYPES[data_type]),
        value.try_cast(data_type),
    )


def json_field(text: str | Column, path: str, data_type: str) -> Column:
    """Extract a JSON path such as ``$[0].lat`` as ``data_type``, returning null if it is missing or invalid."""
    return F.get_json_object(column(text), path).try_cast(data_type)
