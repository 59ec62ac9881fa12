"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, struct, xxhash64

from parcelhouse.operators.joins import split_by_bloom_filter

_HASH_BUCKETS = 1 << 40


class ColumnAliases:
    """Aliases an operator's input columns so they cannot collide with its intermediate columns.

    ``ColumnAliases(pages, text="html").rows`` exposes the ``html`` column as ``text`` and the rest as ``_carried_N``.
    """

    def __init__(self, df: DataFrame, **columns_by_alias: str):
        input_names = [name.lower() for name in df.columns]
        aliases = [f"_carried_{index}" for index in range(len(input_names))]
        for alias, name in columns_by_alias.items():
            if name.lower() not in input_names:
                raise ValueError(f"There is no column {name} among {df.columns}.")
            aliases[input_names.index(name.lower())] = alias
        self._original = dict(zip(aliases, df.columns))
        self.rows = df.toDF(*aliases)

    def restore(self, result_df: DataFrame, *added: str) -> DataFrame:
        """Restore the input column names and append the ``added`` columns, replacing any with the same name."""
        restored = [
            col(alias).alias(name)
            for alias, name in self._original.items()
            if name.lower() not in added
        ]
        return result_df.select(*restored, *added)


def document_key() -> Column:
    """Build a join key from ``id`` and a hash of ``text``, so results join back even with null or duplicate ids."""
    return struct("id", xxhash64("text").alias("digest"))


def join_document_results(df: DataFrame, results_df: DataFrame) -> DataFrame:
    """Left join ``results_df`` to ``df`` on ``document_key``.

    A Bloom filter on the ids selects the rows to join, so few texts without a result are shuffled.
    """
    candidates_df, unmatched_df = split_by_bloom_filter(
        df, results_df.select("key.id"), "id"
    )
    joined_df = (
        candidates_df.withColumn("key", document_key())
        .join(results_df, "key", "left")
        .drop("key")
    )
    return joined_df.unionByName(unmatched_df, allowMissingColumns=True)


def uniform_hash(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic, uniformly distributed value in [0, 1)."""
    return pmod(xxhash64(*columns), lit(_HASH_BUCKETS)) / _HASH_BUCKETS


def oversampling_fraction(sample_size: int, total_rows: int) -> float:
    """Return a sampling fraction that includes the ``sample_size`` lowest hashes with high probability."""
    return (2 * sample_size + 32) / max(total_rows, 1)


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` rows by hashing their values. Only about twice that many are shuffled."""
    row_hash = uniform_hash(*df.columns)
    return (
        df.filter(row_hash < oversampling_fraction(max_rows, df.count()))
        .orderBy(row_hash, *df.columns)
        .limit(max_rows)
    )
