"""Strict JSON parsing helpers."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    from_json,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    substring,
    to_json,
    try_element_at,
    try_validate_utf8,
    try_variant_get,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# The first character of a JSON value determines its type. Any unlisted character starts a number.
_TYPE_BY_FIRST_CHAR = {
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
    "[": "array",
    "{": "object",
}


def decode_utf8(payload: Column | str) -> Column:
    """Decode bytes to a string, or return null if they are not valid UTF-8."""
    return try_validate_utf8(payload)


def parse_object(text: Column, fields: Mapping[str, tuple[str, str]]) -> Column:
    """Parse a JSON object. ``fields`` maps each column to its case-sensitive JSON key and SQL type.

    Returns a struct of these columns plus the corrupt record field ``refused``, which holds the
    raw text if it is not an object or a field has the wrong type. Blank text gives a null struct.
    """
    source_schema = ", ".join(
        f"`{json_key}` {sql_type}" for json_key, sql_type in fields.values()
    )
    target_schema = ", ".join(
        f"{column}: {sql_type}" for column, (_, sql_type) in fields.items()
    )
    options = {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "_refused"}
    parsed = from_json(text, f"{source_schema}, _refused string", options)
    return parsed.cast(f"struct<{target_schema}, refused: string>")


def is_malformed(parsed_col: str) -> Column:
    """Check whether ``parsed_col``, a result of :func:`parse_object`, is null or a corrupt record."""
    return isnull(parsed_col) | isnotnull(f"{parsed_col}.refused")


def parse_array(text: Column | str) -> Column:
    """Parse a JSON array into an array of variants, or return null for any other input."""
    return from_json(text, "array<variant>", _STRICT_JSON_OPTIONS)


def object_members(value: Column | str) -> Column:
    """Convert a variant object to a map, or return null if the variant is not an object."""
    return try_variant_get(value, "$", "map<string, variant>")


def json_type(value: Column | str) -> Column:
    """Return the JSON type of a variant: string, number, boolean, null, array or object."""
    type_map = map_from_arrays(
        lit(list(_TYPE_BY_FIRST_CHAR)), lit(list(_TYPE_BY_FIRST_CHAR.values()))
    )
    first_char = coalesce(substring(to_json(value), 1, 1), lit("n"))
    return coalesce(try_element_at(type_map, first_char), lit("number"))
