"""Tests for JSON payload parsing. All payloads, valid or malformed, are synthetic."""

import pytest

from parcelhouse.functions.payloads import (
    infer_json_field_types,
    parse_json_map,
    parse_json_strict,
)

MALFORMED_PAYLOADS = [
    None,
    "",
    "null",
    "12",
    '[{"a": 1}]',
    '{"a": 1',
    '{"a": 1} junk',
    '{"a": 1}}',
    '{"a": 1}]',
    '{"a": 1}, {"a": 2}',
    '{"a": 1}, "value": {"a": 2}',
    "{'a': 1}",
    '{"a": 1,}',
    '{"a": 1, "b": NaN}',
]


@pytest.mark.parametrize("text", MALFORMED_PAYLOADS)
def test_returns_null_unless_payload_is_single_valid_json_object(table, text):
    parsed = table("text string", (text,)).select(
        parse_json_strict("text", "struct<a: int>"), parse_json_map("text")
    )
    assert parsed.first() == (None, None)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ('\n{"n": 1, "s": "\\u0110", "other": []} ', (1, "Đ")),
        ('{"N": 1}', (None, None)),
        ('{"s": {"z": [1, true]}}', (None, '{"z":[1,true]}')),
        ('{"n": "1"}', None),
        ('{"n": 1.0}', None),
        ('{"n": 9223372036854775808}', None),
    ],
)
def test_strict_parsing_enforces_schema_types(table, text, expected):
    parsed = table("text string", (text,)).select(
        parse_json_strict("text", "struct<n: bigint, s: string>")
    )
    assert parsed.first()[0] == expected


def test_type_inference_distinguishes_quoted_and_unquoted_values(table):
    text = r'{"a": "12", "b": -12, "c": "true", "d": false, "e": null, "f\"": ["{"], "g": {"h": 1}, "": ""}'
    (field_types,) = (
        table("text string", (text,)).select(infer_json_field_types("text")).first()
    )
    assert dict(field_types) == {
        "a": "string",
        "b": "number",
        "c": "string",
        "d": "boolean",
        "e": "null",
        'f"': "array",
        "g": "object",
        "": "string",
    }
