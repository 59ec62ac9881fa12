"""URL classification using host and path rules, with a fallback to character n-gram models trained on rule labels."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    exp,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    right,
    split,
    try_divide,
    when,
)

from parcelhouse.llm.frames import ColumnAliases, uniform_hash
from parcelhouse.llm.text import lower_ascii
from parcelhouse.llm.workspace import Workspace
from parcelhouse.operators.joins import lookup_join

ALLOW, BLOCK = VERDICTS = ("allow", "block")

_AUTHORITY_AND_PATH = r"://([^/?#]*)([^?#]*)"
_BEGIN, _END = "\x02", "\x03"

# Store log-ratios as fixed-point integers so that their sum does not depend on row order.
_LOG_RATIO_SCALE = 1_000_000
_CALIBRATION_STEPS = 1_000


class UrlRule(NamedTuple):
    """A rule that assigns ``verdict`` to a lowercase host and its subdomains, for paths starting with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        """The rule's display name, such as ``example.com/en/``."""
        return self.host + self.path


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``. Empty without ``://``."""
    return lower_ascii(regexp_extract(coalesce(url, lit("")), _AUTHORITY_AND_PATH, 1))


def url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return regexp_extract(coalesce(url, lit("")), _AUTHORITY_AND_PATH, 2)


def _with_matching_rule(df: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, the longest matching ``rule``, and its verdict as ``ruled``."""
    host, path = col("host"), col("path")
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    )
    matches = [
        ((host == rule.host) | host.endswith(f".{rule.host}"))
        & path.startswith(rule.path)
        for rule in sorted_rules
    ]

    def get_first_match(values: list[str]) -> Column:
        return coalesce(*map(when, matches, values), lit(None).cast("string"))

    parsed = df.withColumns({"host": url_host("url"), "path": url_path("url")})
    names = [rule.name for rule in sorted_rules]
    verdicts = [rule.verdict for rule in sorted_rules]
    return parsed.withColumns(
        {"rule": get_first_match(names), "ruled": get_first_match(verdicts)}
    )


def _explode_char_ngrams(urls: DataFrame, order: int, *keep_columns: str) -> DataFrame:
    """Emit one ``gram`` per URL character and end marker, including the ``order`` preceding characters as context."""
    padded = split(concat(lit(_BEGIN * order), lower_ascii(col("url")), lit(_END)), "")
    positions = urls.withColumn("framed", padded).selectExpr(
        "*", f"explode(sequence(1, size(framed) - {order})) AS place"
    )
    return positions.select(
        *keep_columns, expr(f"concat_ws('', slice(framed, place, {order + 1})) AS gram")
    )


def _compute_smoothing_terms(counts: DataFrame, order: int) -> DataFrame:
    """Compute Witten-Bell smoothing terms for every n-gram length: ``P = own + escape * P(lower-order n-gram)``.

    An unseen context backs off entirely to the lower-order n-gram, which makes each model variable-order.
    """
    suffixes = explode(
        array(*[right("gram", lit(length + 1)) for length in range(order + 1)])
    )
    ngrams = (
        counts.withColumn("gram", suffixes)
        .groupBy("gram")
        .agg(*[F.sum(model).alias(model) for model in VERDICTS])
    )
    # Each window partition is bounded: a context has at most one row per character.
    context_window = Window.partitionBy(expr("left(gram, length(gram) - 1)"))
    terms = {"uniform": 1 / count("*").over(context_window)}
    for model in VERDICTS:
        n_distinct_chars = count_if(col(model) > 0).over(context_window)
        denominator = F.sum(model).over(context_window) + n_distinct_chars
        terms[f"own_{model}"] = coalesce(try_divide(model, denominator), lit(0.0))
        terms[f"escape_{model}"] = coalesce(
            try_divide(n_distinct_chars, denominator), lit(1.0)
        )
    return ngrams.withColumns(terms).drop(*VERDICTS)


def _compute_log_ratios(terms: DataFrame, order: int) -> DataFrame:
    """Compute the scaled block-to-allow log-likelihood ratio of each highest-order n-gram's last character."""

    def interpolate(df: DataFrame, backoff_template: str) -> DataFrame:
        exprs = [
            f"own_{model} + escape_{model} * {backoff_template.format(model)} AS {model}"
            for model in VERDICTS
        ]
        return df.selectExpr("gram AS shorter", *exprs)

    probabilities = interpolate(terms.filter("length(gram) = 1"), "uniform")
    for length in range(2, order + 2):
        ngrams = terms.filter(F.length("gram") == length).withColumn(
            "shorter", expr("substring(gram, 2)")
        )
        probabilities = interpolate(ngrams.join(probabilities, "shorter"), "{}")
    return probabilities.selectExpr(
        "shorter AS gram",
        f"bigint(round(ln({BLOCK} / {ALLOW}) * {_LOG_RATIO_SCALE})) AS ratio",
    )


def _calibrate(held_out: DataFrame) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept that map ``log_ratio`` to the log-odds of being blocked.

    The fit uses a histogram of all held-out URLs, so the collected size depends only on the range of the ratios.
    """
    ratio_bin = F.round(col("log_ratio") * _CALIBRATION_STEPS) / _CALIBRATION_STEPS
    histogram = held_out.groupBy(ratio_bin, col("ruled") == BLOCK).count().collect()
    ratios, is_blocked, counts = np.array(sorted(histogram), float).reshape(-1, 3).T
    n_blocked = counts @ is_blocked
    n_allowed = counts @ (1 - is_blocked)
    targets = np.where(
        is_blocked, (n_blocked + 1) / (n_blocked + 2), 1 / (n_allowed + 2)
    )
    features = np.column_stack([ratios, np.ones_like(ratios)])
    prior = np.array([1.0, 0.0])
    # Newton's method. Weak L2 regularization towards the uncalibrated ratio stabilizes the fit on small held-out sets.
    weights, reg_param = np.zeros(2), 0.01
    for _ in range(50):
        predicted = (1 + np.tanh(features @ weights / 2)) / 2
        gradient = features.T @ (counts * (predicted - targets)) + reg_param * (
            weights - prior
        )
        hessian = (
            features.T * (counts * predicted * (1 - predicted))
        ) @ features + reg_param * np.eye(2)
        weights -= np.linalg.solve(hessian, gradient)
    return float(weights[0]), float(weights[1])


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    order: int = 4,
    block_threshold: float = 0.5,
    held_out_share: float = 0.2,
    url_column: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, the longest matching ``rule``, ``log_ratio``, ``p_block`` and ``verdict`` to each row.

    One Markov model is trained on rule-allowed URLs and another on rule-blocked URLs, with contexts of up to ``order``
    characters, using all distinct URLs except a ``held_out_share``. ``log_ratio`` is their mean log-likelihood ratio
    per character, calibrated to ``p_block`` on the held-out URLs. Matching rules take precedence; any other URL is
    blocked if ``p_block`` exceeds ``block_threshold``. The models are stored as tables and grow with the crawl.

    Block rules win ties on length. Null URLs are treated as empty strings, long URLs are not truncated, and duplicates
    are counted once and get the same result. If no rule matches any URL, ``p_block`` is 0.5. Empty input returns an
    empty result. Output columns overwrite input columns of the same name, and all others pass through.
    """
    if any(rule.verdict not in VERDICTS for rule in rules):
        raise ValueError(f"A rule's verdict must be one of {VERDICTS}.")
    aliases = ColumnAliases(pages, given=url_column)
    df = aliases.rows.withColumn("url", coalesce("given", lit("")))
    workspace = Workspace(pages.sparkSession, "url-filter")

    distinct_urls = _with_matching_rule(df.select("url").distinct(), rules).select(
        "url", "ruled"
    )
    id_and_split_columns = {
        "number": monotonically_increasing_id(),
        "held_out": uniform_hash("url") < held_out_share,
    }
    urls = workspace.store(distinct_urls.withColumns(id_and_split_columns))
    counts = [
        count_if((col("ruled") == model) & ~col("held_out")).alias(model)
        for model in VERDICTS
    ]
    terms = workspace.store(
        _compute_smoothing_terms(
            _explode_char_ngrams(urls, order, "ruled", "held_out")
            .groupBy("gram")
            .agg(*counts),
            order,
        )
    )
    ngram_ratios = lookup_join(
        _explode_char_ngrams(urls, order, "number"),
        workspace.store(_compute_log_ratios(terms, order)),
        "gram",
    )
    mean_ratios = ngram_ratios.groupBy("number").agg(
        expr(f"sum(ratio) / count(*) / {_LOG_RATIO_SCALE} AS log_ratio")
    )
    scores = workspace.store(urls.join(mean_ratios, "number"))
    workspace.discard_all_but(scores)

    slope, intercept = _calibrate(scores.filter("held_out AND ruled IS NOT NULL"))
    scored = _with_matching_rule(
        lookup_join(df, scores.select("url", "log_ratio"), "url"), rules
    )
    classified = scored.withColumn(
        "p_block", 1 / (1 + exp(-slope * col("log_ratio") - intercept))
    ).withColumn(
        "verdict",
        coalesce(
            "ruled", when(col("p_block") > block_threshold, BLOCK).otherwise(ALLOW)
        ),
    )
    return aliases.restore(
        classified, "host", "path", "rule", "log_ratio", "p_block", "verdict"
    )
