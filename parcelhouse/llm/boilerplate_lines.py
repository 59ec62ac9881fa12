"""Remove boilerplate lines that recur across a site's pages, using only DataFrame functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    col,
    collect_list,
    expr,
    lit,
    replace,
    split,
    transform,
    trim,
    when,
    xxhash64,
)

from parcelhouse.llm.frames import ColumnAliases
from parcelhouse.llm.workspace import Workspace
from parcelhouse.operators.joins import lookup_join

# Spark searches arrays linearly, so each site's line hashes are bucketed into short arrays.
_NUM_BUCKETS = 256


def _hash_lines(lines: Column | str) -> Column:
    """Hash each line after removing carriage returns and surrounding spaces. Blank lines map to null."""
    trimmed_lines = transform(lines, lambda line: trim(replace(line, lit("\r"))))
    return transform(
        trimmed_lines, lambda content: when(content != "", xxhash64(content))
    )


def _find_boilerplate_by_site(
    pages_df: DataFrame, ratio: float, min_pages: int, workspace: Workspace
) -> DataFrame:
    """Return one row per ``site`` with a ``boilerplate`` map from bucket to line hashes.

    A site's boilerplate line count is bounded by its average lines per page divided by ``ratio``, at any page count.
    """
    hashes = array_distinct(array_compact(_hash_lines(split("text", "\n"))))
    distinct_pages_df = (
        pages_df.filter("site IS NOT NULL")
        .select("site", hashes.alias("hashes"))
        .distinct()
    )
    # Append a null sentinel to each non-blank page, so that the sentinel's count is the site's page count.
    line_expr = expr(
        "explode(if(size(hashes) > 0, concat(hashes, array(NULL)), array())) AS line"
    )
    counts_df = workspace.store(
        distinct_pages_df.select("site", line_expr)
        .groupBy("site", "line")
        .count()
        .filter(col("count") >= min_pages)
    )
    totals_df = counts_df.filter("line IS NULL").selectExpr("site", "count AS total")
    frequent_df = (
        counts_df.filter("line IS NOT NULL")
        .join(totals_df, "site")
        .filter(expr("count / total") > ratio)
    )
    buckets_df = frequent_df.groupBy(
        "site", expr(f"line % {_NUM_BUCKETS} AS shelf")
    ).agg(collect_list("line").alias("lines"))
    boilerplate = expr(
        "map_from_entries(collect_list(struct(shelf, lines))) AS boilerplate"
    )
    boilerplate_df = workspace.store(buckets_df.groupBy("site").agg(boilerplate))
    workspace.discard(counts_df)
    return boilerplate_df


def remove_boilerplate_lines(
    df: DataFrame,
    ratio: float = 0.02,
    min_pages: int = 5,
    site_column: str = "source",
    text_column: str = "text",
) -> DataFrame:
    """Remove lines that appear on more than ``ratio`` of their site's pages and on at least ``min_pages`` pages.

    The site can be a host, such as from ``url_filter.url_host``, or any other source identifier. Lines are split on
    line feeds and compared by 64-bit hash, ignoring carriage returns and surrounding spaces. Adds ``n_lines``,
    ``n_removed`` and ``kept_text``, which holds the remaining lines unchanged.

    A line is counted once per page. Pages with the same lines, such as duplicate rows, are also counted once, so
    fetching a page many times does not turn its content into boilerplate. Blank lines and lines with a frequency of
    exactly ``ratio`` are kept; entirely blank pages are not counted. Null text stays null and has no lines, rows with
    a null site keep every line, and long texts are not truncated. Empty input gives an empty result. Added columns
    overwrite existing columns of the same name, and all others pass through.
    """
    if not 0 < ratio < 1:
        raise ValueError("The ratio must lie between 0 and 1.")
    aliases = ColumnAliases(df, site=site_column, text=text_column)
    boilerplate_df = _find_boilerplate_by_site(
        aliases.rows, ratio, min_pages, Workspace(df.sparkSession, "boilerplate")
    )
    result_df = (
        lookup_join(aliases.rows, boilerplate_df, "site", "left")
        .withColumn("lines", split("text", "\n"))
        .withColumn("hashes", _hash_lines("lines"))
        .withColumn(
            "flags",
            expr(
                f"transform(hashes, h -> array_contains(boilerplate[h % {_NUM_BUCKETS}], h) IS TRUE)"
            ),
        )
        .withColumn(
            "kept",
            expr("filter(arrays_zip(lines, flags), pair -> NOT pair.flags).lines"),
        )
        .withColumns(
            {
                "n_lines": expr("bigint(coalesce(array_size(lines), 0))"),
                "n_removed": expr(
                    "bigint(coalesce(array_size(lines) - array_size(kept), 0))"
                ),
                "kept_text": array_join("kept", "\n"),
            }
        )
    )
    return aliases.restore(result_df, "n_lines", "n_removed", "kept_text")
