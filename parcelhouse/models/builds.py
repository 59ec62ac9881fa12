"""Parsing and aggregation of the run result artifacts produced by warehouse builds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from parcelhouse.functions.payloads import parse_json_strict
from parcelhouse.operators.drift import with_parsed_column

# The variant type distinguishes a missing field (SQL null) from an explicit JSON null.
DOCUMENT_TYPE = """struct<
    metadata: struct<invocation_id: string, generated_at: string>,
    args: struct<full_refresh: boolean>,
    results: array<struct<
        unique_id: variant, status: variant, message: variant, execution_time: double,
        adapter_response: struct<rows_affected: bigint>>>>"""


def parse_build_steps(documents: DataFrame) -> DataFrame:
    """Parse each well-formed ``document`` into one row per step. Missing strings default to empty and numbers to 0."""
    runs = with_parsed_column(
        documents, "run", parse_json_strict("document", DOCUMENT_TYPE)
    )
    steps = runs.selectExpr("run.metadata", "run.args", "explode(run.results) AS step")
    string_exprs = [
        f"IF(step.{name} IS NULL, '', CAST(step.{name} AS STRING)) AS {name}"
        for name in ("unique_id", "status", "message")
    ]
    return steps.selectExpr(
        "metadata.*",
        "IF(args.full_refresh, 'FULL', 'INCREMENTAL') AS load_type",
        *string_exprs,
        "coalesce(step.execution_time, 0D) AS execution_time_seconds",
        "coalesce(step.adapter_response.rows_affected, 0L) AS rows_affected",
    )


def summarize_step_health(steps: DataFrame) -> DataFrame:
    """Aggregate runs, failures, durations and affected rows by step and load type. Negative row counts mean unknown."""
    return steps.groupBy(expr("coalesce(unique_id, '') AS unique_id"), "load_type").agg(
        expr("count(*) AS runs"),
        expr("count_if(status IN ('error', 'fail')) AS failures"),
        expr("avg(execution_time_seconds) AS mean_seconds"),
        expr("max(execution_time_seconds) AS max_seconds"),
        expr("sum(greatest(rows_affected, 0)) AS rows_affected"),
    )
