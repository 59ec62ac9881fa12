"""Filter documents by quality with two fixed rules and a learned decision list, using only DataFrame functions."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    concat_ws,
    expr,
    inline,
    length,
    lit,
    regexp_replace,
    size,
    split,
    struct,
    when,
)

from parcelhouse.llm.decision_list import Rule, first_matching_rule, learn_rules
from parcelhouse.llm.frames import ColumnAliases, bounded_sample, uniform_hash
from parcelhouse.llm.text import WORD_PATTERN, extract_words

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

STATISTICS = {
    "mean_word_length": "word_chars / n_words",
    "symbol_share": "n_symbols / word_chars",
    "capital_share": "n_capitals / word_chars",
    "digit_share": "n_digits / word_chars",
    "punctuation_share": "n_punctuation / word_chars",
    "dup_line_share": "n_dup_lines / n_lines",
    "repeat_share": "n_repeat_words / n_words",
    "words_per_line": "n_words / n_lines",
}
"""Features available to the learned rules, as SQL expressions."""

# Sorting makes duplicate word trigrams adjacent. Each duplicate covers its start position and the next two.
_SORTED_TRIGRAMS_SQL = """
    sort_array(arrays_zip(
        slice(words, 1, size(words) - 2), slice(words, 2, size(words) - 2), slice(words, 3, size(words) - 2),
        sequence(1, size(words) - 2)))"""
_REPEAT_WORDS_SQL = """
    size(array_distinct(flatten(transform(
        filter(
            sequence(1, size(windows) - 1),
            n -> windows[n].`2` = windows[n - 1].`2` AND windows[n].`1` = windows[n - 1].`1`
                AND windows[n].`0` = windows[n - 1].`0`),
        n -> concat(sequence(windows[n].`3`, windows[n].`3` + 2), sequence(windows[n - 1].`3`, windows[n - 1].`3` + 2))
    ))))"""


def _count_matching_chars(column_name: str, character_class: str) -> Column:
    return length(regexp_replace(column_name, f"[^{character_class}]+", ""))


def _with_statistics(df: DataFrame) -> DataFrame:
    """Add ``COUNT_COLUMNS``, ``base_failed`` and ``STATISTICS`` (null if ``base_failed``), computed from ``text``."""
    text = coalesce("text", lit(""))
    tokenized_df = df.withColumns(
        {
            "words": extract_words(text),
            "lines": F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
            # Stripping lowercase letters and spaces leaves few characters, so the character class counts are cheap.
            "marks": regexp_replace(text, "[a-z ]+", ""),
        }
    ).withColumn("windows", expr(f"if(size(words) > 3, {_SORTED_TRIGRAMS_SQL}, NULL)"))
    counts = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": _count_matching_chars("marks", "#*$%&|<>"),
        "n_capitals": _count_matching_chars("marks", r"\p{Lu}"),
        "n_digits": _count_matching_chars("marks", r"\p{Nd}"),
        "n_punctuation": _count_matching_chars("marks", r"\p{P}"),
        "n_lines": size("lines"),
        "n_dup_lines": expr("size(lines) - size(array_distinct(lines))"),
        "n_repeat_words": expr(f"if(windows IS NULL, 0, {_REPEAT_WORDS_SQL})"),
    }
    # The inline generator blocks predicate pushdown, which would duplicate these expressions and recompute them.
    counts_struct = struct(
        *[count.cast("bigint").alias(name) for name, count in counts.items()]
    )
    counts_df = tokenized_df.select("*", inline(array(counts_struct)))
    base_failed = expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    )
    ratios = {
        name: when(~base_failed, expr(formula)) for name, formula in STATISTICS.items()
    }
    return counts_df.withColumns({"base_failed": base_failed, **ratios})


def learn_quality_rules(
    documents: DataFrame,
    labels: DataFrame,
    sample_rows: int = 10_000,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> list[Rule]:
    """Learn rejection rules for documents that pass the fixed rules, from at most ``sample_rows`` labelled examples.

    A label of 0 means bad and any other number means good. Null ids, null labels and labels with no matching document
    are ignored. Duplicate rows count once. No rules are returned unless both classes are present.
    """
    docs_df = ColumnAliases(documents, id=id_column, text=text_column).rows.select(
        "id", "text"
    )
    labels_df = (
        ColumnAliases(labels, id=id_column, label=label_column)
        .rows.selectExpr("id", "label = 0 AS bad")
        .dropna()
    )
    sample_df = bounded_sample(
        labels_df.join(docs_df.select("id"), "id", "left_semi").distinct(), sample_rows
    )
    passed_df = _with_statistics(docs_df.join(broadcast(sample_df), "id")).filter(
        "NOT base_failed"
    )
    train_df = passed_df.select(
        uniform_hash("id").alias("draw"), "bad", *STATISTICS
    ).distinct()
    matrix = np.array(
        train_df.orderBy(*train_df.columns).take(sample_rows), float
    ).reshape(-1, len(train_df.columns))
    _, is_bad, *features = matrix.T
    return learn_rules(dict(zip(STATISTICS, features)), is_bad > 0)


def apply_quality_rules(
    documents: DataFrame, rules: Sequence[Rule], text_column: str = "text"
) -> DataFrame:
    """Evaluate the fixed and learned rules, adding ``COUNT_COLUMNS``, ``base_failed``, ``rejected_by`` and ``kept``.

    Words are delimited by ASCII whitespace, and ``word_chars`` counts their code points. Symbols are ``#*$%&|<>``.
    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts words covered by
    trigrams that occur more than once in the text. ``base_failed`` is true if there are fewer than ``MIN_WORDS``
    words, or if repeated trigrams cover more than ``MAX_REPEAT_PERCENT`` percent of them. ``rejected_by`` is the first
    matching learned rule. ``kept`` is true if the document passes both the fixed and the learned rules.

    Null or empty text has all-zero counts and fails. Long text is not truncated. The result for a row depends only on
    its text, so duplicate rows get the same result. Empty input returns an empty result. Output columns overwrite
    input columns of the same name, and all others pass through. No shuffle is required.
    """
    aliases = ColumnAliases(documents, text=text_column)
    evaluated_df = _with_statistics(aliases.rows).withColumn(
        "rejected_by", first_matching_rule(rules)
    )
    result_df = evaluated_df.withColumn(
        "kept", expr("NOT base_failed AND rejected_by IS NULL")
    )
    return aliases.restore(
        result_df, *COUNT_COLUMNS, "base_failed", "rejected_by", "kept"
    )
