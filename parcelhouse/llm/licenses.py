"""Licence notice detection: classify each paragraph by licence family, then verify it against known notices.

The model is trained on a bounded number of examples. The scan uses DataFrame functions only.
"""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    expr,
    left,
    lit,
    lower,
    posexplode,
    posexplode_outer,
    sort_array,
    split,
    struct,
    zip_with,
)

from parcelhouse.llm import logistic
from parcelhouse.llm.frames import ColumnAliases, bounded_sample, document_key
from parcelhouse.llm.license_notices import (
    NOTICE_SUFFIXES,
    GRANT_PHRASES,
    HARD_NEGATIVES,
    NOTICES,
    NOTICE_PREFIXES,
)
from parcelhouse.llm.text import extract_words
from parcelhouse.llm.workspace import Workspace
from parcelhouse.sources.seeds import create_inline_table

UNKNOWN = "unknown"

_WORD_PATTERN = "[a-z0-9]+"
# A mid-sentence newline is line wrapping, not a paragraph break.
_PARAGRAPH_BREAK = r"\n(?:(?<=[.!?]\r?\n)\s*|\s*\n)"
_LICENSE_KEYWORD_PATTERN = (
    "(?i)licen[cs]|copyright|rights|permi|public domain|creative commons"
)

_NUM_VARIANTS = 40
_EXCERPT_CHARACTERS = 400
_COMMON_TERM_FRACTION = 0.005


def _extract_bigrams(text: str) -> set[str]:
    return set(map(" ".join, pairwise(re.findall(_WORD_PATTERN, text.lower()))))


def _extract_ngrams(text: str) -> set[str]:
    return _extract_bigrams(text).union(re.findall(_WORD_PATTERN, text.lower()))


@dataclass(frozen=True)
class LicenseModel:
    """Calibrated intercepts and weights for the ``classes`` (``unknown`` first), plus each notice's bigrams."""

    classes: Sequence[str]
    intercepts: Sequence[float]
    weights: Mapping[str, Sequence[float]]
    templates: Mapping[str, Sequence[Sequence[str]]]


def _build_training_examples(
    notices: Mapping[str, Sequence[str]], background: Sequence[str]
) -> list[tuple[str, str]]:
    """Return shuffled (class, text) pairs: augmented notices embedded in background text, and negative examples."""
    rng = random.Random(0)

    def augment(notice: str) -> str:
        context = [rng.choice(background) for _ in range(rng.choice((0, 0, 1, 4)))]
        words = notice.replace(GRANT_PHRASES[0], rng.choice(GRANT_PHRASES)).split()
        truncated = words[rng.randint(0, (len(words) - 1) // 3) :]
        return " ".join(
            [
                *context[::2],
                rng.choice(NOTICE_PREFIXES),
                *truncated,
                rng.choice(NOTICE_SUFFIXES),
                *context[1::2],
            ]
        )

    seed_examples = [
        (family, text)
        for family, texts in {**notices, UNKNOWN: HARD_NEGATIVES}.items()
        for text in texts
    ]
    examples = [
        (family, augment(text)) for family, text in seed_examples * _NUM_VARIANTS
    ]
    examples += [(UNKNOWN, text) for text in background]
    rng.shuffle(examples)
    return examples


def train_license_model(
    documents: DataFrame,
    notices: Mapping[str, Sequence[str]] = NOTICES,
    background_rows: int = 1_000,
    text_column: str = "text",
) -> LicenseModel:
    """Fit a logistic regression on the unigrams and bigrams of ``notices``, which is keyed by licence family.

    The unknown class is trained on hard negatives and on up to ``background_rows`` document excerpts that contain no
    licence keywords and resemble no notice. N-grams that are common in those excerpts are dropped, so most paragraphs
    have no features. A quarter of the examples is held out to calibrate the probabilities. Null texts are ignored. If
    the corpus has no text, the unknown class is trained on the hard negatives alone.
    """
    df = ColumnAliases(documents, text=text_column).rows
    excerpts_df = bounded_sample(
        df.select(left("text", lit(_EXCERPT_CHARACTERS)).alias("text")), background_rows
    )
    templates = [_extract_bigrams(text) for texts in notices.values() for text in texts]

    def is_background(text: str) -> bool:
        bigrams = _extract_bigrams(text)
        return not re.search(_LICENSE_KEYWORD_PATTERN, text) and all(
            2 * len(bigrams & template) <= len(template) for template in templates
        )

    return _fit(
        notices,
        [text for (text,) in excerpts_df.collect() if text and is_background(text)],
    )


def _fit(
    notices: Mapping[str, Sequence[str]], background: Sequence[str]
) -> LicenseModel:
    doc_freqs = Counter(ngram for text in background for ngram in _extract_ngrams(text))
    seed_texts = [
        *HARD_NEGATIVES,
        *GRANT_PHRASES,
        *(text for texts in notices.values() for text in texts),
    ]
    vocabulary = sorted(
        ngram
        for ngram in set().union(*map(_extract_ngrams, seed_texts))
        if doc_freqs[ngram] <= _COMMON_TERM_FRACTION * len(background)
    )
    classes = [UNKNOWN, *notices]
    feature_index = {ngram: index for index, ngram in enumerate(vocabulary)}
    examples = _build_training_examples(notices, [*background, *HARD_NEGATIVES])
    labels = np.array([classes.index(family) for family, _ in examples])
    features = np.zeros((len(examples), len(vocabulary) + 1), np.float32)
    for row, (_, text) in zip(features, examples):
        row[
            [
                -1,
                *(
                    feature_index[ngram]
                    for ngram in _extract_ngrams(text) & feature_index.keys()
                ),
            ]
        ] = 1

    n_holdout = len(examples) // 4
    weights = logistic.fit_weights(
        features[n_holdout:], labels[n_holdout:], len(classes)
    ).astype(float)
    scale, bias = logistic.calibrate(features[:n_holdout] @ weights, labels[:n_holdout])
    weights *= scale
    weights[-1, 0] += bias
    templates = {
        family: [
            sorted(_extract_bigrams(text) & feature_index.keys())
            for text in notices[family]
        ]
        for family in notices
    }
    return LicenseModel(
        classes,
        weights[-1].tolist(),
        dict(zip(vocabulary, weights.tolist())),
        templates,
    )


def _classify_paragraphs(df: DataFrame, model: LicenseModel) -> DataFrame:
    """Predict the ``family`` and its ``probability`` for each paragraph with ``grams`` in the model's vocabulary."""
    schema = "gram string, weights array<double>"
    vocabulary_df = broadcast(
        create_inline_table(df.sparkSession, list(model.weights.items()), schema)
    )
    paragraphs = posexplode(split(lower("text"), _PARAGRAPH_BREAK)).alias(
        "paragraph", "content"
    )
    ngrams_df = (
        df.withColumn("key", document_key())
        .select("key", paragraphs)
        .withColumn("words", extract_words("content", _WORD_PATTERN))
        .select("*", posexplode_outer("words").alias("place", "word"))
        .withColumn(
            "gram",
            expr("explode(array(word, concat(word, ' ', get(words, place + 1))))"),
        )
    )
    by_paragraph = ngrams_df.join(vocabulary_df, "gram").groupBy("key", "paragraph")
    scores = aggregate(
        "features",
        array(*map(lit, model.intercepts)),
        lambda acc, feature: zip_with(
            acc, feature.weights, lambda score, weight: score + weight
        ),
    )
    return (
        by_paragraph.agg(
            sort_array(collect_set(struct("gram", "weights"))).alias("features")
        )
        .withColumn("scores", scores)
        .select(
            "key",
            "paragraph",
            col("features.gram").alias("grams"),
            lit(list(model.classes))[
                expr("array_position(scores, array_max(scores)) - 1")
            ].alias("family"),
            expr(
                "1 / aggregate(scores, 0D, (sum, score) -> sum + exp(score - array_max(scores))) AS probability"
            ),
        )
    )


def scan_licenses(
    documents: DataFrame,
    model: LicenseModel,
    min_probability: float = 0.5,
    min_similarity: float = 0.6,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add each document's verified ``notices`` and its ``license``: the most probable notice's family, or ``unknown``.

    Paragraphs end at a blank line or a line that ends a sentence. A paragraph is a notice if its predicted family
    reaches ``min_probability`` and it contains at least a ``min_similarity`` fraction of the in-vocabulary bigrams of
    one of that family's templates. Each notice has a zero-based ``paragraph`` index, ``family``, ``probability`` and
    ``similarity``. Ties in probability go to the earliest notice.

    Null or empty texts have no notices, and long texts are not truncated. Rows with null or duplicate ids are each
    classified by their own text. Empty input produces an empty result. Added columns replace existing columns of the
    same name, and all others pass through. Broadcast size grows only with the notices.
    """
    spark = documents.sparkSession
    aliases = ColumnAliases(documents, id=id_column, text=text_column)
    schema = "family string, templates array<array<string>>"
    templates_df = broadcast(
        create_inline_table(spark, list(model.templates.items()), schema)
    )
    similarities_sql = "transform(templates, pairs -> try_divide(size(array_intersect(pairs, grams)), size(pairs)))"
    verified_df = (
        _classify_paragraphs(aliases.rows, model)
        .join(templates_df, "family")
        .withColumn("similarity", array_max(expr(similarities_sql)))
        .filter(
            (col("probability") >= min_probability)
            & (col("similarity") >= min_similarity)
        )
    )
    results_df = verified_df.groupBy("key").agg(
        sort_array(
            collect_list(struct("paragraph", "family", "probability", "similarity"))
        ).alias("notices"),
        expr("max_by(family, (probability, -paragraph)) AS license"),
    )
    joined_df = aliases.rows.withColumn("key", document_key()).join(
        Workspace(spark, "licenses").store(results_df), "key", "left"
    )
    filled_columns = {
        "license": coalesce("license", lit(UNKNOWN)),
        "notices": coalesce("notices", array()),
    }
    return aliases.restore(joined_df.withColumns(filled_columns), "license", "notices")
