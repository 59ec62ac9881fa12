"""Additive schema evolution: new columns are allowed, but type changes are not."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructField, StructType


class SchemaConflictError(ValueError):
    """Raised when a batch changes the data type of an existing column."""


def merge_schemas(existing: StructType, incoming: StructType) -> StructType:
    """Return the existing columns followed by the new columns from ``incoming``, all nullable."""
    fields: dict[str, StructField] = {}
    for field in [*existing, *incoming]:
        existing_field = fields.setdefault(
            field.name.lower(), StructField(field.name, field.dataType)
        )
        existing_type = existing_field.dataType.simpleString()
        new_type = field.dataType.simpleString()
        if existing_type != new_type:
            raise SchemaConflictError(
                f"Column {field.name} is stored as {existing_type} but arrived as {new_type}."
            )
    return StructType(list(fields.values()))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching by name and preserving duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def union_labelled(
    dfs_by_label: Mapping[str | int, DataFrame], label_column: str
) -> DataFrame:
    """Union DataFrames, prepending ``label_column`` to identify each row's source."""
    return union_all(
        df.select(lit(label).alias(label_column), "*")
        for label, df in dfs_by_label.items()
    )


def union_with_schema_evolution(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Union two DataFrames using their merged schema, filling missing columns with nulls."""
    schema = merge_schemas(left_df.schema, right_df.schema)
    return left_df.unionByName(right_df, allowMissingColumns=True).select(*schema.names)
