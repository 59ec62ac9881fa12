"""Strategies for joining a large table to a lookup table of any size, with handling for key skew."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    explode,
    expr,
    isnull,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from parcelhouse.functions.columns import Expression, ColumnNames, as_column, names
from parcelhouse.functions.keys import deterministic_salt, unknown_key
from parcelhouse.operators.cleaning import fill_defaults

SALTS_PER_TASK = 16
"""Several salts can hash to the same partition, so each must cover only a small fraction of a task's rows."""

_SLOT_BYTES = 8
_BLOOM_FILTER_WORDS = 1 << 21


def _estimate_in_memory_bytes(df: DataFrame) -> int:
    """Estimate the in-memory size as one fixed-width slot per value plus any variable-length data."""
    row_bytes = lit(_SLOT_BYTES * (len(df.columns) + 1)).cast("bigint")
    for name, dtype in df.dtypes:
        if dtype in ("string", "binary", "variant") or "<" in dtype:
            row_bytes += coalesce(octet_length(df[f"`{name}`"].cast("string")), lit(0))
    return df.agg(F.sum(row_bytes)).first()[0] or 0


def fits_broadcast(df: DataFrame) -> bool:
    """Check the table's size against ``spark.sql.autoBroadcastJoinThreshold``.

    Spark's estimate uses compressed file sizes and can be far too low, so a table that passes is also measured.
    """
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    estimated_bytes = int(
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    return estimated_bytes <= threshold and _estimate_in_memory_bytes(df) <= threshold


def _count_rows_per_key(df: DataFrame, key: ColumnNames) -> DataFrame:
    return df.groupBy(*names(key)).agg(expr("count(*) AS key_rows"))


def find_frequent_keys(
    df: DataFrame, key: ColumnNames, min_fraction: float
) -> DataFrame:
    """Return the keys with at least ``min_fraction`` of all rows, with exact ``key_rows`` and ``total_rows``."""
    counts = _count_rows_per_key(df, key).withColumn(
        "total_rows", df.selectExpr("count(*)").scalar()
    )
    return counts.filter(col("key_rows") >= col("total_rows") * min_fraction)


def compute_salt_counts(df: DataFrame, key: ColumnNames) -> DataFrame:
    """Return each ``_hot_key`` larger than an average shuffle partition, with ``_salts`` proportional to its size.

    There are always fewer hot keys than shuffle partitions, regardless of table size.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = _count_rows_per_key(df, key)
    skew_ratios = counts.withColumn(
        "_shares",
        col("key_rows") * num_partitions / counts.agg(F.sum("key_rows")).scalar(),
    )
    salt_count = expr(f"ceil(_shares * {SALTS_PER_TASK}) AS _salts")
    return skew_ratios.filter("_shares > 1").select(
        struct(*names(key)).alias("_hot_key"), salt_count
    )


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    key: ColumnNames,
    how: str = "inner",
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Shuffle join with the hot keys of ``df`` salted to mitigate skew. The result matches an unsalted join.

    Only lookup rows for hot keys are replicated, once per salt. Salts derive from a row's values and input
    partition, so duplicate rows are also distributed and task retries are deterministic. Hot keys are detected in
    ``key_source`` if given: a DataFrame with the same keys as ``df`` that is cheaper to scan.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A {how} join would repeat the copied lookup rows.")
    key = names(key)
    hot_keys = broadcast(
        compute_salt_counts(df if key_source is None else key_source, key)
    )

    def with_salt(side: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = side.join(hot_keys, struct(*key) == col("_hot_key"), "left")
        return with_salt_counts.withColumn("_salt", salt).drop("_hot_key", "_salts")

    salt_count = expr("coalesce(_salts, 1)")
    salted_df = with_salt(df, pmod(deterministic_salt(df), salt_count))
    replicated_lookup = with_salt(lookup, explode(sequence(lit(0), salt_count - 1)))
    return salted_df.join(replicated_lookup.hint("merge"), [*key, "_salt"], how).drop(
        "_salt"
    )


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    key: ColumnNames,
    how: str = "inner",
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Equi-join on non-null keys, using a broadcast join if the lookup is small enough and a salted join otherwise.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    if fits_broadcast(lookup):
        return df.join(broadcast(lookup), names(key), how)
    return salted_join(df, lookup, key, how, key_source)


def split_by_bloom_filter(
    df: DataFrame, batch: DataFrame, key: ColumnNames
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose key may be in ``batch`` (null keys included) and rows whose key is definitely not.

    Broadcasts a Bloom filter with a bounded number of 64-bit words, so ``df`` is not shuffled. The false positive
    rate is low up to roughly ten million keys and rises gradually beyond that.
    """

    def get_word_index_and_mask(key_columns: list[Column]) -> tuple[Column, Column]:
        key_hash = xxhash64(*key_columns)
        bits = [
            call_function(
                "shiftleft", lit(1).cast("bigint"), F.hash(key_hash, lit(seed))
            )
            for seed in range(3)
        ]
        return pmod(key_hash, lit(_BLOOM_FILTER_WORDS)), bits[0].bitwiseOR(
            bits[1]
        ).bitwiseOR(bits[2])

    word_index, mask = get_word_index_and_mask(
        [batch[name].try_cast(df.schema[name].dataType) for name in names(key)]
    )
    bloom_filter = batch.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    word_index, mask = get_word_index_and_mask([col(name) for name in names(key)])
    may_match = (col("_word") == word_index) & (col("_bits").bitwiseAND(mask) == mask)
    return df.join(broadcast(bloom_filter), may_match, "left_semi"), df.join(
        broadcast(bloom_filter), may_match, "left_anti"
    )


def sort_merge_join(
    left: DataFrame, right: DataFrame, key: ColumnNames, how: str = "inner"
) -> DataFrame:
    """Sort-merge join two large tables with unique keys, without broadcasting either side.

    Tables that were just deduplicated on the join key are already partitioned and sorted by it, so the join needs
    no additional shuffle or sort.
    """
    return left.join(right.hint("merge"), names(key), how)


def anti_join_without_pushdown(
    df: DataFrame, other: DataFrame, on: list[str] | Column
) -> DataFrame:
    """Emulate an anti join with a left join, for a ``df`` that was just aggregated or deduplicated.

    Spark would push a native anti join below that step, where the data is still skewed by hot keys.
    """
    joined = df.join(other.withColumn("_matched", lit(True)), on, "left")
    return joined.filter("_matched IS NULL").select(df["*"])


def enrich(
    df: DataFrame, lookup: DataFrame, key: ColumnNames, defaults: Mapping[str, object]
) -> DataFrame:
    """Left join the lookup table, applying defaults to unmatched rows and null values."""
    return fill_defaults(lookup_join(df, lookup, key, "left"), defaults)


def flag_matching_keys(
    df: DataFrame, lookup: DataFrame, key: ColumnNames, flag_column: str
) -> DataFrame:
    """Flag whether each row's key exists in ``lookup``. Duplicate lookup keys do not cause join fan-out."""
    distinct_keys = (
        lookup.select(*names(key)).distinct().withColumn(flag_column, lit(True))
    )
    return enrich(df, distinct_keys, key, {flag_column: False})


def lookup_surrogate_key(
    facts: DataFrame,
    dimension: DataFrame,
    key: ColumnNames,
    surrogate_key: str,
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Add the dimension's surrogate key and ``is_unknown``. Null or unmatched keys map to the unknown member."""
    joined = lookup_join(
        facts, dimension.select(*names(key), surrogate_key), key, "left", key_source
    )
    return joined.withColumns(
        {
            surrogate_key: coalesce(surrogate_key, unknown_key()),
            "is_unknown": isnull(surrogate_key),
        }
    )


def partition_pruned_join(
    facts: DataFrame, calendar: DataFrame, partition_column: str, condition: Expression
) -> DataFrame:
    """Join a partitioned table to the calendar rows matching ``condition``, scanning only their partitions.

    Uses dynamic partition pruning if the filtered calendar can be broadcast. Otherwise its distinct partition values
    are collected into a static filter, whose size is bounded by the number of partitions a table can have.
    """
    # Dynamic partition pruning requires a filter Spark considers selective; a bare boolean column does not qualify.
    filtered_calendar = calendar.filter(as_column(condition).cast("string") == "true")
    if fits_broadcast(filtered_calendar):
        return facts.join(broadcast(filtered_calendar), partition_column)
    partition_values = [
        value
        for (value,) in filtered_calendar.select(partition_column).distinct().collect()
    ]
    return salted_join(
        facts.filter(facts[partition_column].isin(partition_values)),
        filtered_calendar,
        partition_column,
    )
