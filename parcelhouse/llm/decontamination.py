"""Find and remove benchmark word n-grams in a corpus, using only DataFrame functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count_if,
    explode,
    expr,
    flatten,
    lit,
    octet_length,
    regexp_extract_all,
    size,
    sort_array,
    substr,
    transform,
    when,
    xxhash64,
    zip_with,
)

from parcelhouse.llm.frames import ColumnAliases, document_key, join_document_results
from parcelhouse.llm.text import one_based_range, lower_ascii, extract_words
from parcelhouse.llm.workspace import Workspace
from parcelhouse.operators.joins import salted_join

BROADCAST_BYTES = 256 << 20

# All ASCII characters other than letters and digits.
_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_WORD_PATTERN = r"[a-z\P{ASCII}0-9A-Z]+"
_BYTES_PER_ENTRY = 64


def _with_words(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "words", extract_words(lower_ascii(col("text")), _WORD_PATTERN)
    )


def _explode_window_starts(df: DataFrame) -> DataFrame:
    """Explode to one row per n-gram of ``width`` words, with its 1-based ``start`` in ``words``."""
    return df.withColumn(
        "start", explode(one_based_range(expr("size(words) - width + 1")))
    )


def _window_words() -> Column:
    return expr("slice(words, start, width)")


class BenchmarkIndex:
    """An index of the n-grams in a benchmark's items: ``width`` consecutive words, or all words of a shorter item.

    Words are runs of ASCII letters, ASCII digits and non-ASCII characters, with A to Z lower-cased. An item without
    words has no n-grams. A null item id is treated as the empty string, and duplicate items are counted once.

    The n-grams are broadcast as a hash set if their estimated size fits in ``broadcast_bytes``. Larger benchmarks
    use a salted shuffle join, with the same results.
    """

    def __init__(
        self,
        items_df: DataFrame,
        width: int = 10,
        id_column: str = "item_id",
        text_column: str = "text",
        broadcast_bytes: int = BROADCAST_BYTES,
    ):
        self._space = Workspace(items_df.sparkSession, "decontamination")
        words_df = _with_words(
            ColumnAliases(items_df, id=id_column, text=text_column).rows
        )
        ngrams_df = _explode_window_starts(
            words_df.withColumn(
                "width", expr(f"greatest(least(size(words), {width}), 1)")
            )
        ).select(
            expr("coalesce(string(id), '') AS item"),
            "width",
            xxhash64(_window_words()).alias("hash"),
            concat_ws(" ", _window_words()).alias("gram"),
        )
        self._windows = self._space.store(ngrams_df.distinct())
        estimated_size = F.sum(octet_length("gram") + _BYTES_PER_ENTRY)
        widths, n_bytes = self._windows.agg(
            collect_set("width"), estimated_size
        ).first()
        self._widths = array(*map(lit, sorted(widths) or [width]))
        self._fits_broadcast = (n_bytes or 0) <= broadcast_bytes

    def find(
        self, df: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Add ``n_words``, the ``hit_spans`` covered by benchmark n-grams, and the ``item_ids`` of those n-grams.

        Spans are maximal half-open intervals of 0-based word indices, and ids are sorted as strings. Null text has no
        words, and long texts are searched in full. Rows with null or duplicate ids are each matched on their own text.
        Empty input gives an empty result, and an empty benchmark gives no hits. Added columns overwrite existing
        columns of the same name, and all others pass through.
        """
        aliases = ColumnAliases(df, id=id_column, text=text_column)
        hits_df = self._hits(aliases.rows)
        ngrams_df = hits_df.select("key", "gram").distinct()
        items_by_key = salted_join(
            ngrams_df, self._windows.select("gram", "item"), "gram", key_source=hits_df
        ).groupBy("key")
        matches_df = _merge_hit_spans(hits_df).join(
            items_by_key.agg(sort_array(collect_set("item")).alias("item_ids")), "key"
        )

        n_words = size(extract_words("text", _WORD_PATTERN)).cast("bigint")
        keyed_df = aliases.rows.withColumns({"key": document_key(), "n_words": n_words})
        joined_df = keyed_df.join(self._space.store(matches_df), "key", "left")
        self._space.discard(hits_df)
        result_df = joined_df.withColumns(
            {name: coalesce(name, array()) for name in ("hit_spans", "item_ids")}
        )
        return aliases.restore(result_df, "n_words", "hit_spans", "item_ids")

    def drop_documents(
        self, df: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Drop the documents that contain any benchmark n-gram, as matched by ``find``."""
        aliases = ColumnAliases(df, id=id_column, text=text_column)
        hits_df = self._hits(aliases.rows)
        contaminated_df = self._space.store(
            hits_df.selectExpr("key", "true AS contaminated").distinct()
        )
        self._space.discard(hits_df)
        return aliases.restore(
            join_document_results(aliases.rows, contaminated_df).filter(
                "contaminated IS NULL"
            )
        )

    def remove_spans(
        self, df: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Add ``kept_text``, the text without the words matched by ``find`` and their trailing separators."""
        aliases = ColumnAliases(df, id=id_column, text=text_column)
        hits_df = self._hits(aliases.rows)
        spans_df = self._space.store(_merge_hit_spans(hits_df))
        self._space.discard(hits_df)
        # Prepend a sentinel word to capture any leading separators, so word n is part n + 1.
        parts = regexp_extract_all(
            concat(lit("x "), "text"), lit(f"{_WORD_PATTERN}[{_SEPARATORS}]*"), 0
        )
        gap_starts = expr(
            "concat(array(0), transform(hit_spans, span -> int(span.end) + 1))"
        )
        gap_ends = expr(
            "concat(transform(hit_spans, span -> int(span.start) + 1), array(length(text) + 1))"
        )

        def concat_unmatched_words(words: Column) -> Column:
            gaps = zip_with(
                gap_starts,
                gap_ends,
                lambda start, end: F.slice(words, start + 1, end - start),
            )
            return substr(array_join(flatten(gaps), ""), lit(3))

        cleaned_text = transform(array(parts), concat_unmatched_words)[0]
        kept_text = when(col("hit_spans").isNull(), col("text")).otherwise(cleaned_text)
        return aliases.restore(
            join_document_results(aliases.rows, spans_df).withColumn(
                "kept_text", kept_text
            ),
            "kept_text",
        )

    def _hits(self, df: DataFrame) -> DataFrame:
        """Materialise the document ``key``, ``start``, ``width`` and ``gram`` of each benchmark n-gram match."""
        words_df = _with_words(df.select(document_key().alias("key"), "text"))
        ngrams_df = _explode_window_starts(
            words_df.withColumn("width", explode(self._widths))
        )
        ngram = concat_ws(" ", _window_words())
        columns = ["key", "start", "width", ngram.alias("gram")]
        if not self._fits_broadcast:
            return self._space.store(
                salted_join(
                    ngrams_df.select(*columns), self._windows, "gram", "left_semi"
                )
            )
        lookup_df = broadcast(
            self._windows.groupBy("hash").agg(collect_set("gram").alias("grams"))
        )
        join_condition = (xxhash64(_window_words()) == col("hash")) & array_contains(
            "grams", ngram
        )
        return self._space.store(
            ngrams_df.join(lookup_df, join_condition).select(*columns)
        )


def _merge_hit_spans(hits_df: DataFrame) -> DataFrame:
    """Merge each document's hits into spans. Hits are deduplicated first, so text length bounds the group size."""
    intervals_df = hits_df.groupBy("key", "start").agg(
        expr("bigint(start - 1 + max(width)) AS end")
    )
    window_spec = Window.partitionBy("key").orderBy("start")
    previous_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = intervals_df.withColumn(
        "begins", coalesce(col("start") - 1 > previous_max_end, lit(True))
    )
    span_groups = flagged_df.withColumn(
        "number", count_if("begins").over(window_spec)
    ).groupBy("key", "number")
    spans_df = span_groups.agg(
        expr("struct(bigint(min(start) - 1) AS start, max(end) AS end) AS span")
    )
    return spans_df.groupBy("key").agg(
        sort_array(collect_list("span")).alias("hit_spans")
    )
