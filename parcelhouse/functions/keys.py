"""Deterministic surrogate keys, salts and weighted sampling based on hashes of business keys and rows."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    lit,
    md5,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
)

UNKNOWN_MEMBER = "UNKNOWN"
"""Business key of the unknown member, the placeholder for missing dimension members."""

_HASH_BUCKETS = 1 << 40


def surrogate_key(business_key: Column | str) -> Column:
    """Return the surrogate key for a business key: its lowercase MD5 hex digest."""
    return md5(business_key)


def unknown_key() -> Column:
    """Return the surrogate key used for facts whose dimension member is unknown."""
    return surrogate_key(lit(UNKNOWN_MEMBER))


def deterministic_salt(df: DataFrame) -> Column:
    """Hash each row with its input partition id. Unlike a random salt, the result is stable across task retries."""
    hashable_cols = [
        f"`{name}`"
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    return xxhash64(spark_partition_id(), *hashable_cols)


def weighted_choice(
    key: Column | str, weights: Mapping[str, float], seed: int = 0
) -> Column:
    """Sample a label with probability proportional to its weight, deterministically for a given key and seed."""
    total_weight = sum(weights.values())
    if total_weight <= 0 or min(weights.values()) < 0:
        raise ValueError(
            "Weights must not be negative, and at least one must be positive."
        )
    bucket = pmod(xxhash64(lit(seed), key), lit(_HASH_BUCKETS))
    upper_bounds = [
        int(cumulative / total_weight * _HASH_BUCKETS)
        for cumulative in accumulate(weights.values())
    ]
    *labels, last_label = weights
    return coalesce(
        *[when(bucket < bound, label) for label, bound in zip(labels, upper_bounds)],
        lit(last_label),
    )
