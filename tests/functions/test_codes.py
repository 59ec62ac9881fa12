"""Tests for the text, key and lookup functions."""

import hashlib

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from parcelhouse.functions.keys import surrogate_key, weighted_choice
from parcelhouse.functions.lookups import convert_currency, lookup, lookup_prefix
from parcelhouse.functions.text import clean_code, clean_label, fixed_width_id


@pytest.fixture
def evaluate(table):
    """Return a helper that evaluates a column expression on the given codes."""

    def evaluate_expression(expression, *codes):
        return [
            value
            for (value,) in table("code string", *zip(codes))
            .select(expression)
            .collect()
        ]

    return evaluate_expression


def test_trimming_removes_only_spaces(evaluate):
    assert evaluate(clean_code("code"), " đa ", "a\t", " ", None) == [
        "ĐA",
        "A\t",
        "",
        None,
    ]
    assert evaluate(clean_label("code"), " Đa ", "a ") == ["Đa", "a "]


def test_fixed_width_id_zero_pads_and_raises_on_overflow(evaluate):
    padded_id = fixed_width_id(col("code"), "N", 3)
    assert evaluate(padded_id, "7", "123") == ["N007", "N123"]
    with pytest.raises(PySparkException, match="more than 3 digits"):
        evaluate(padded_id, "1234")


def test_surrogate_key_hashes_utf8(evaluate):
    assert evaluate(surrogate_key("code"), "Đ1", None) == [
        hashlib.md5("Đ1".encode()).hexdigest(),
        None,
    ]


def test_lookup_matches_exactly(evaluate):
    assert evaluate(lookup("code", {"A": 1}, 0), "A", "a", "A ", None) == [1, 0, 0, 0]
    assert evaluate(lookup("code", {}, 0), "A") == [0]


def test_lookup_prefix_uses_first_match_and_treats_underscore_as_literal(evaluate):
    zones = lookup_prefix("code", {"P_A": 1, "P_": 2}, 3)
    assert evaluate(zones, "P_A1", "P_B1", "PXA1", None) == [1, 2, 3, 3]


def test_unknown_currency_uses_default_rate(evaluate):
    assert evaluate(convert_currency("2D", "code", {"X": 1.5}), "X", "Y", None) == [
        3.0,
        2.0,
        2.0,
    ]


def test_weighted_choice_never_selects_zero_weight_labels(evaluate):
    choice = weighted_choice("code", {"none": 0, "one": 1, "three": 3, "last": 0})
    assert set(evaluate(choice, *map(str, range(200)))) == {"one", "three"}


@pytest.mark.parametrize("weights", [{}, {"a": 0}, {"a": 2, "b": -1}])
def test_weighted_choice_rejects_invalid_weights(weights):
    with pytest.raises(ValueError, match="Weights"):
        weighted_choice("code", weights)
