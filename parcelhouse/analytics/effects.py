"""Decomposition of a measure into additive factor effects."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from parcelhouse.session import materialize


def fit_additive_effects(
    df: DataFrame, measure: str, factors: Mapping[str, str], sweeps: int
) -> DataFrame:
    """Model ``measure`` as its overall mean plus one effect per factor, using backfitting.

    ``factors`` maps factor names to columns. Effects are initialised to 0, and each sweep updates one factor
    at a time to the mean partial residual per level. The input is scanned once, because the sweeps only need
    a count and a sum per combination of factor levels.
    """
    cell_stats_df = materialize(
        df.groupBy(*factors.values()).agg(
            expr("count(*) AS size"), expr(f"sum({measure}) AS total")
        ),
        "cells",
    )
    overall_mean = cell_stats_df.selectExpr(
        "CAST(sum(total) AS DOUBLE) / sum(size)"
    ).scalar()
    effect_cols = {column: f"{column}_effect" for column in factors.values()}
    fitted_df = cell_stats_df.withColumn(
        "excess", col("total") - col("size") * overall_mean
    )
    fitted_df = fitted_df.withColumns(dict.fromkeys(effect_cols.values(), lit(0.0)))
    for _ in range(sweeps):
        for column, effect_col in effect_cols.items():
            other_effects = " + ".join(
                ["0", *(other for other in effect_cols.values() if other != effect_col)]
            )
            window_sql = f"OVER (PARTITION BY {column})"
            mean_residual = expr(
                f"sum(excess - size * ({other_effects})) {window_sql} / sum(size) {window_sql}"
            )
            fitted_df = fitted_df.withColumn(effect_col, mean_residual)

    stack_args = ", ".join(
        f"'{factor}', {column}, {effect_cols[column]}"
        for factor, column in factors.items()
    )
    long_df = fitted_df.selectExpr(
        "size", f"stack({len(factors)}, {stack_args}) AS (factor, member_id, effect)"
    )
    return long_df.groupBy("factor", "member_id").agg(
        expr("sum(size) AS row_count"), expr("max(effect) AS effect")
    )
