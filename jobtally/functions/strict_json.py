"""Strict JSON parsing that distinguishes malformed JSON from a field type mismatch.

``from_json`` alone cannot: it ignores trailing content after the first value, and returns partial
results for some syntax errors. The extra checks require another parse, so they only run on the few
rows where the first parse is inconclusive.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    json_array_length,
    lit,
    octet_length,
    substring_index,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

_ERROR = StructField("_parse_error", StringType())
_STANDARD_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _ERROR.name,
}


def parse_object(text: Column, schema: StructType) -> Column:
    """Parse JSON into a struct with ``schema``; validate it with :func:`is_single_object`."""
    return from_json(text, StructType([*schema, _ERROR]), _STANDARD_JSON)


def is_single_object(text: Column, parsed: Column) -> Column:
    """Check that ``text``, the source of ``parsed``, is exactly one well-formed JSON object."""
    syntax_error = parse_object(text, StructType([]))[_ERROR.name]
    ends_at_first_brace = (
        octet_length(substring_index(text, "}", 1)) == octet_length(text) - 1
    )
    return (
        parsed.isNotNull()
        & (parsed[_ERROR.name].isNull() | syntax_error.isNull())
        & (ends_at_first_brace | _has_no_trailing_content(text))
    )


def parse_array_elements(text: Column) -> Column:
    """Parse a single well-formed JSON array into variants; return null for any other input."""
    elements = try_variant_get(try_parse_json(text), "$", "array<variant>")
    return when(_has_no_trailing_content(text), elements)


def _has_no_trailing_content(text: Column) -> Column:
    """Check that ``text`` ends after its first value, by parsing it as a single array element."""

    def wrapped_length(suffix: str) -> Column:
        return json_array_length(concat(lit("["), text, lit(suffix)))

    return (wrapped_length("]") == 1) & (wrapped_length(",0]") == 2)
