"""Small, manually maintained seed tables defined inline or in CSV files."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# RFC 4180 with a header row, preserving leading and trailing whitespace.
_CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def create_inline_table(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from literal rows. They are embedded in the plan, so reading them starts no Python worker."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def load_seed(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a CSV lookup table with an explicit schema. Empty fields are null, and ``""`` is an empty string.

    The load fails if the header does not match the schema or a value has the wrong type.
    """
    reader = spark.read.schema(schema).options(**_CSV_DIALECT)
    # Spark also reads quoted empty strings as null by default. A sentinel that never occurs in the data prevents this.
    return reader.csv(
        path, multiLine=True, nullValue="\0", enforceSchema=False, mode="FAILFAST"
    )


def export_seed(df: DataFrame, destination: str) -> None:
    """Write a lookup table to a new directory as CSV that round-trips through ``load_seed``."""
    df.write.options(**_CSV_DIALECT).csv(destination)
