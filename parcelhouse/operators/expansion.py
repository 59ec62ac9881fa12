"""Row expansion and unique ID assignment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, monotonically_increasing_id

from parcelhouse.functions.columns import ColumnNames, names
from parcelhouse.functions.text import fixed_width_id

COPIES_PER_CHUNK = 10_000


def expand_rows(df: DataFrame, key: ColumnNames, count: str, number: str) -> DataFrame:
    """Explode each row into ``count`` copies, numbered from 1. Rows whose count is null or below 1 are dropped.

    Copies are generated in chunks repartitioned across the cluster, so a very large count does not cause skew.
    """
    chunk_starts = expr(f"explode(sequence(1L, `{count}`, {COPIES_PER_CHUNK}L))")
    chunks = (
        df.filter(f"`{count}` >= 1")
        .withColumn("_first", chunk_starts)
        .repartition(*names(key), "_first")
    )
    copy_numbers = expr(
        f"explode(sequence(_first, least(_first + {COPIES_PER_CHUNK - 1}, `{count}`)))"
    )
    return chunks.withColumn(number, copy_numbers).drop("_first")


def assign_ids(
    df: DataFrame, key: ColumnNames, id_column: str, prefix: str, width: int
) -> DataFrame:
    """Assign each row a unique fixed-width ID without coordination between tasks. IDs are not consecutive.

    Each partition is sorted by ``key``, which must be unique, so IDs are stable across task retries.
    """
    numbered = df.sortWithinPartitions(*names(key)).withColumn(
        id_column, monotonically_increasing_id()
    )
    return numbered.withColumn(id_column, fixed_width_id(col(id_column), prefix, width))
