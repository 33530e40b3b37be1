"""Strict JSON parsing. Spark's defaults also accept single quotes, ``NaN`` and trailing text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json(text: Column) -> Column:
    """Check whether the text is exactly one complete JSON value. Never returns null.

    The parser stops after the first value, so the text is wrapped in an array with its hash as a
    sentinel. The sentinel parses as the second and last element only if the text was one value.
    """
    sentinel = F.xxhash64(text).cast("string")
    wrapped = F.concat(F.lit("["), text, F.lit(',"'), sentinel, F.lit('"]'))
    trailing_elements = F.slice(
        F.from_json(wrapped, "array<string>", _STRICT_JSON_OPTIONS), 2, 2
    )
    return trailing_elements.eqNullSafe(F.array(sentinel))


def is_non_empty_object(text: Column) -> Column:
    """Check whether valid JSON text is an object with at least one field."""
    return text.rlike(r'\A\s*\{\s*"')


def parse_object(text: Column, schema: str) -> Column:
    """Parse a JSON object into a struct. Missing fields and type mismatches become null."""
    return F.from_json(text, schema, _STRICT_JSON_OPTIONS)


def extract_array_elements(text: Column) -> Column:
    """Extract each array element as JSON text, so a bad element does not affect the others."""
    return F.from_json(text, "array<string>", _STRICT_JSON_OPTIONS)


def parse_object_array(text: Column, schema: str) -> Column:
    """Parse a valid JSON array of objects into structs, returning null for any other input."""
    objects = F.from_json(text, f"array<struct<{schema}>>", _STRICT_JSON_OPTIONS)
    is_array = text.rlike(r"\A\s*\[") & is_json(text)
    valid_arrays = F.filter(
        F.array(objects), lambda array: F.forall(array, F.isnotnull)
    )
    return F.when(is_array, F.get(valid_arrays, 0))
