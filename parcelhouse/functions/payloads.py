"""Strict JSON parsing.

By default, ``from_json`` accepts single quotes, ``NaN`` and trailing content after the first value. These
functions add stricter checks so that such malformed messages are not loaded as valid records.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    isnull,
    json_array_length,
    lit,
    map_entries,
    regexp_replace,
    struct,
    substr,
    substring,
    transform,
    when,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_STRING_TOKEN = r'"((?:[^"\\]++|\\.)*+")'

# Match a number with a decimal point or exponent, plus the text since the previous match, skipping string literals.
_FRACTION = r"-?[0-9]++[.eE][-+.eE0-9]*+"
_UP_TO_FRACTION = rf'\G((?:"(?:[^"\\]++|\\.)*+"|(?!{_FRACTION})[^"])*+)({_FRACTION})'
_RAW_NUMBER_MARKER = "<as-written-5f0c9d2e>"


def parse_json_fields(text: Column | str, schema: str) -> Column:
    """Parse well-formed JSON into a struct. A field with a type mismatch becomes null without affecting the others."""
    return from_json(text, schema, _STRICT_JSON_OPTIONS)


def parse_json_strict(text: Column | str, data_type: str) -> Column:
    """Parse exactly one JSON value of ``data_type``, returning null for any other input.

    Missing struct fields are null and unknown fields are ignored. A string field accepts any value as JSON text.
    To detect trailing content, the input is parsed as an object member and also checked as the only element of
    an array: no trailing content is valid in both contexts.
    """
    parsed_wrapper = from_json(
        concat(lit('{"value":'), text, lit("}")),
        f"value {data_type}, damage string",
        {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "damage"},
    )
    element_count = json_array_length(concat(lit("["), text, lit("]")))
    valid_records = F.filter(
        array(parsed_wrapper), lambda record: isnull(record["damage"])
    )
    return when(element_count == 1, get(valid_records, 0)["value"])


def preserve_number_literals(
    field: Column, text: Column | str, parse_field: Callable[[Column], Column]
) -> Column:
    """Restore the original number literals in a string ``field`` that ``parse_field`` extracted from ``text``.

    Spark converts floating-point literals to doubles, which can alter them. If the field contains one, the text is
    parsed again with all such literals quoted, and the quotes are removed afterwards.
    """
    quoted_json = regexp_replace(text, _UP_TO_FRACTION, f'$1"{_RAW_NUMBER_MARKER}$2"')
    restored = regexp_replace(
        parse_field(quoted_json), f'"?{_RAW_NUMBER_MARKER}({_FRACTION})"?', "$1"
    )
    return when(field.rlike(r"[0-9]\.[0-9]|Infinity"), restored).otherwise(field)


def parse_json_map(text: Column | str) -> Column:
    """Parse a JSON object into a map of strings, returning null if the input is not a valid object."""
    return parse_json_strict(text, "map<string, string>")


def infer_json_field_types(text: Column | str) -> Column:
    """Return an array of ``(field_name, json_type)`` for the top-level fields of a JSON object, in source order.

    Every string is prefixed with ``s`` before parsing, so the first character of a parsed value identifies its
    type. This distinguishes ``"12"`` from ``12``.
    """

    def describe_field(entry: Column) -> Column:
        first_char = substring(entry["value"], 1, 1)
        json_type = (
            when(first_char.isNull(), "null")
            .when(first_char == "s", "string")
            .when(first_char == "{", "object")
            .when(first_char == "[", "array")
            .when(first_char.isin("t", "f"), "boolean")
            .otherwise("number")
        )
        return struct(
            substr(entry["key"], lit(2)).alias("field_name"),
            json_type.alias("json_type"),
        )

    prefixed_json = regexp_replace(text, _STRING_TOKEN, '"s$1')
    return transform(map_entries(parse_json_map(prefixed_json)), describe_field)
