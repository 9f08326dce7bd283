"""Strict, lossless JSON parsing using Spark's variant type.

``from_json`` coerces any value to a string on request, losing its original JSON type. A variant
preserves the type, and the full precision of all numbers except those with an exponent or more
than 38 digits; ``get_number_literal`` re-extracts those from the raw JSON.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Scalar types that a variant parsed from JSON can hold.
STRING = "STRING"
BOOLEAN = "BOOLEAN"
INTEGER = "BIGINT"
DECIMAL = "DECIMAL"
DOUBLE = "DOUBLE"

_NEXT_NUMBER = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++)*+)(-?[0-9][0-9.eE+-]*+)'
_HUGE_EXPONENT = r"(?<=[eE]|[eE][-+])0*[1-9][0-9]{4,}\z"

# Spark's size limit for a variant value.
MAX_DOCUMENT_BYTES = 128 << 20

_UNLIMITED_LENGTH_OPTIONS = dict.fromkeys(["maxStringLen", "maxNumLen"], str(2**31 - 1))
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Allow duplicate JSON keys, keeping the last value. Spark only supports this per session."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def _parse_without_limits(text: Column) -> Column:
    """Parse JSON with no string or number length limits. Slower than ``try_parse_json``."""
    array_text = F.concat(F.lit("["), text, F.lit("]"))
    return F.get(
        F.from_json(
            array_text,
            "array<variant>",
            _UNLIMITED_LENGTH_OPTIONS | _STRICT_JSON_OPTIONS,
        ),
        0,
    )


def parse_with_sentinel(text: Column) -> Column:
    """Parse ``text`` wrapped as ``[text, hash of text]``; the document is at path ``$[0]``.

    Spark ignores trailing content after the first JSON value. The hash is a sentinel that appears
    at ``$[1]`` only if there is no trailing content, which ``has_valid_sentinel`` checks.
    """
    sentinel = F.xxhash64(text).cast("string")
    wrapped = F.concat(F.lit("["), text, F.lit(","), sentinel, F.lit("]"))
    return F.coalesce(F.try_parse_json(wrapped), _parse_without_limits(wrapped))


def has_valid_sentinel(parsed: Column, text: Column) -> Column:
    """Check that the text passed to ``parse_with_sentinel`` was exactly one JSON value."""
    return F.try_variant_get(parsed, "$[1]", "long").eqNullSafe(F.xxhash64(text))


def json_type_of(value: Column) -> Column:
    """Return the variant's type name; nulls, objects and arrays match none of the scalar types."""
    return F.substring_index(F.schema_of_variant(value), "(", 1)


def value_at(document: Column, path: str) -> Column:
    """Return the value at ``path`` as a variant, regardless of its type."""
    return F.try_variant_get(document, path, "variant")


def get_json_string(document: Column, path: str) -> Column:
    """Return the string at ``path``, or null if it is missing or has another type."""
    actual_type = F.schema_of_variant(value_at(document, path))
    return F.when(actual_type == STRING, F.try_variant_get(document, path, "string"))


def get_json_integer(document: Column, path: str) -> Column:
    """Return the 64-bit integer at ``path``, or null if it is missing or has another type."""
    actual_type = F.schema_of_variant(value_at(document, path))
    return F.when(actual_type == INTEGER, F.try_variant_get(document, path, "long"))


def is_object_at(document: Column, path: str) -> Column:
    return F.try_variant_get(document, path, "struct<>").isNotNull()


def get_json_fields(value: Column) -> Column:
    """Return a JSON object as a map of field name to variant, or null if it is not an object.

    Use the map within a single expression. When materialized in a row, every value stores its own
    copy of all the field names.
    """
    return F.try_variant_get(value, "$", "map<string,variant>")


def get_json_field(value: Column, name: str) -> Column:
    """Return the field of a JSON object whose key exactly matches ``name``."""
    is_path_safe = name and not set(name) & set('"?')
    return (
        value_at(value, f'$["{name}"]')
        if is_path_safe
        else get_json_fields(value)[name]
    )


def get_number_literal(text: Column, object_path: Column, field_name: Column) -> Column:
    """Extract a number's original literal from JSON ``text`` by quoting all numbers and parsing.

    Exponents are capped at 9999 in magnitude. The value is outside every decimal type either way,
    and a larger exponent would take unbounded time to expand.
    """
    document = _parse_without_limits(F.regexp_replace(text, _NEXT_NUMBER, '$1"$2"'))
    literal = F.try_variant_get(document, object_path, "map<string,string>")[field_name]
    return F.regexp_replace(literal, _HUGE_EXPONENT, "9999")
