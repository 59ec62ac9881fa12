"""Read and write directories of JSON documents.

Each file contains either one document, which may span multiple lines, or several delimited by the RFC 7464
record separator. The delimited format avoids the small files problem for archives with millions of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, replace

_RECORD_SEPARATOR = "\x1e"

# Replaces embedded separators. Both control characters are illegal in JSON, so malformed documents stay malformed.
_SUBSTITUTE = "\x1a"


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read the documents under ``path`` into a ``document`` string column. The directory may be empty."""
    return spark.read.text(
        path, lineSep=_RECORD_SEPARATOR, recursiveFileLookup=True
    ).toDF("document")


def export_documents(documents_df: DataFrame, destination: str) -> None:
    """Write the ``document`` column to a new directory in the format expected by ``read_documents``."""
    sanitized_df = documents_df.select(
        replace("document", lit(_RECORD_SEPARATOR), lit(_SUBSTITUTE))
    )
    sanitized_df.write.text(destination, lineSep=_RECORD_SEPARATOR)
