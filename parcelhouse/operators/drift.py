"""Parsing and profiling of raw JSON messages subject to schema drift."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, isnotnull, reverse, when
from pyspark.sql.types import StringType, StructField, StructType

from parcelhouse.functions.payloads import (
    infer_json_field_types,
    parse_json_map,
    parse_json_fields,
    parse_json_strict,
    preserve_number_literals,
)


def with_parsed_column(df: DataFrame, name: str, parse_expr: Column) -> DataFrame:
    """Add an expensive column that is evaluated only once per row.

    The optimizer inlines a regular column's expression into every filter on it; a generator prevents that.
    """
    return df.withColumn(name, explode(array(parse_expr)))


def _extract_field(
    parsed_column: str, payload_column: str, field: StructField, *parent_path: str
) -> Column:
    """Extract a field from a parsed payload, optionally nested under ``parent_path``."""

    def get_nested_field(message: Column) -> Column:
        return reduce(
            lambda value, name: value[name], [*parent_path, field.name], message
        )

    if not isinstance(field.dataType, StringType):
        return get_nested_field(col(parsed_column))
    schema = reduce(
        lambda inner, name: f"struct<`{name}`: {inner}>",
        [field.name, *reversed(parent_path)],
        "string",
    )
    return preserve_number_literals(
        get_nested_field(col(parsed_column)),
        payload_column,
        lambda text: get_nested_field(parse_json_fields(text, schema)),
    )


def parse_messages(
    messages: DataFrame, payload_column: str, schema: str, required: Sequence[str] = ()
) -> DataFrame:
    """Parse the payload into columns and add an ``is_valid`` flag. Malformed payloads never fail the job.

    A message is valid if it is a single well-formed JSON object that matches the schema and whose ``required``
    fields are not null. Missing fields become null and unknown fields are ignored.
    """
    row_type = StructType.fromDDL(schema)
    parsed = with_parsed_column(
        messages, "_parsed", parse_json_strict(payload_column, row_type.simpleString())
    )
    fields = [
        _extract_field("_parsed", payload_column, field).alias(field.name)
        for field in row_type
    ]
    not_null_checks = [
        "_parsed IS NOT NULL",
        *(f"_parsed.`{name}` IS NOT NULL" for name in required),
    ]
    return parsed.select(
        *messages.columns, *fields, expr(f"{' AND '.join(not_null_checks)} AS is_valid")
    )


def parse_change_messages(
    messages: DataFrame, payload_column: str, row_schema: str
) -> DataFrame:
    """Replace a CDC payload with its ``op``, row fields and timestamp (``cdc_time`` or ``ts_ms``).

    An object with a ``before`` or ``after`` field is an envelope: its row is ``after``, falling back to ``before``,
    and its timestamp is ``ts_ms``. Any other object is a flat row with its timestamp in ``cdc_time``. Fields of
    the wrong type become null; a payload that is not a JSON object yields all nulls.
    """
    row_type = StructType.fromDDL(row_schema)
    envelope_schema = f"before {row_type.simpleString()}, after {row_type.simpleString()}, ts_ms bigint"
    typed_message = parse_json_fields(
        payload_column, f"op string, cdc_time string, {row_schema}, {envelope_schema}"
    )
    with_fields = with_parsed_column(
        messages, "_fields", parse_json_map(payload_column)
    )
    parsed = with_parsed_column(
        with_fields, "_message", when(isnotnull("_fields"), typed_message)
    ).withColumn(
        "_is_flat",
        expr("NOT arrays_overlap(map_keys(_fields), array('before', 'after'))"),
    )
    row_fields = [
        when(col("_is_flat"), _extract_field("_message", payload_column, field))
        .when(
            expr("try_element_at(_fields, 'after') IS NULL"),
            _extract_field("_message", payload_column, field, "before"),
        )
        .otherwise(_extract_field("_message", payload_column, field, "after"))
        .alias(field.name)
        for field in row_type
    ]
    return parsed.select(
        *messages.drop(payload_column).columns,
        _extract_field(
            "_message", payload_column, StructField("op", StringType())
        ).alias("op"),
        *row_fields,
        expr("IF(_is_flat, _message.cdc_time, NULL) AS cdc_time"),
        expr("IF(_is_flat, NULL, _message.ts_ms) AS ts_ms"),
    )


def profile_payload_fields(
    messages: DataFrame, payload_column: str, time_column: str
) -> DataFrame:
    """Return the message count and first and last seen times for each top-level field name and JSON type.

    If an object has duplicate field names, the last occurrence is used.
    """
    with_field_types = with_parsed_column(
        messages.select(payload_column, time_column),
        "_fields",
        reverse(infer_json_field_types(payload_column)),
    )
    exploded = with_field_types.selectExpr(
        time_column,
        "_fields.field_name AS _names",
        "posexplode(_fields) AS (_index, _field)",
    )
    deduplicated = exploded.filter(
        "array_position(_names, _field.field_name) = _index + 1"
    )
    return deduplicated.groupBy("_field.field_name", "_field.json_type").agg(
        expr("count(*) AS messages"),
        F.min(time_column).alias("first_seen"),
        F.max(time_column).alias("last_seen"),
    )
