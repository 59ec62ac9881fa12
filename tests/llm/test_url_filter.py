"""Tests for URL classification. All URLs are synthetic."""

import math
from collections import Counter, defaultdict
from random import Random

import pytest

from parcelhouse.llm.queries import URL_RULES
from parcelhouse.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls
from tests.llm.support import (
    assert_rows_equal,
    add_conflicting_columns,
    check_and_drop_conflicting_columns,
)
from tests.support import assert_rows

RULES = [UrlRule(ALLOW, "good.test", ""), UrlRule(BLOCK, "bad.test", "")]
URLS = [
    "x://good.test/news",
    "x://a.good.test/new",
    "x://bad.test/win",
    "x://other.test/newswin",
]


def test_longest_matching_rule_takes_precedence(table):
    cases = [
        (
            "HTTP://A.Example.COM/en/X?q=/y",
            "a.example.com",
            "/en/X",
            "example.com/en/",
            BLOCK,
        ),
        *[
            (
                "http://m.www.example.com/en/#top",
                "m.www.example.com",
                "/en/",
                "www.example.com/en/",
                ALLOW,
            )
        ]
        * 2,
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", ALLOW),
        (
            "http://Ü.net/fr/" + "x" * 50_000,
            "Ü.net",
            "/fr/" + "x" * 50_000,
            "net/fr/",
            BLOCK,
        ),
        ("http://example.net/FR/", "example.net", "/FR/", None, None),
        ("http://example.com?to=http://a.net/es/", "example.com", "", None, None),
        ("http://tie.test/", "tie.test", "/", "tie.test/", BLOCK),
        *[(url, "", "", None, None) for url in ("example.com/en/", "", None)],
    ]
    rules = [
        *URL_RULES,
        UrlRule(ALLOW, "tie.test", "/"),
        UrlRule(BLOCK, "tie.test", "/"),
    ]
    pages_df = add_conflicting_columns(
        table("url string", *[case[:1] for case in cases]), "host"
    )
    classified_rows = check_and_drop_conflicting_columns(classify_urls(pages_df, rules))
    assert_rows_equal(
        [(*row[:4], row[3] and row[-1]) for row in classified_rows], cases
    )
    assert all(
        verdict in (ALLOW, BLOCK) and 0 <= p_block <= 1
        for *_, p_block, verdict in classified_rows
    )


def log_likelihood(url: str, training_urls: list[str], order: int) -> float:
    def extract_contexts(text: str):
        padded = "^" * order + text + "$"
        return [
            ([padded[i - n : i] for n in range(order + 1)], padded[i])
            for i in range(order, len(padded))
        ]

    counts = defaultdict(Counter)
    for contexts, symbol in (
        pair
        for training_url in training_urls
        for pair in extract_contexts(training_url)
    ):
        for context in contexts:
            counts[context][symbol] += 1
    total = 0.0
    for contexts, symbol in extract_contexts(url):
        probability = 1 / len(set("".join(URLS) + "$"))
        for symbol_counts in filter(None, map(counts.get, contexts)):
            probability = (symbol_counts[symbol] + len(symbol_counts) * probability) / (
                symbol_counts.total() + len(symbol_counts)
            )
        total += math.log(probability)
    return total


def test_log_ratio_matches_reference_markov_models(table, no_broadcast):
    classified_df = classify_urls(
        table("url string", *zip(URLS * 2)), RULES, order=3, held_out_share=0
    )
    for url, log_ratio in classified_df.select("url", "log_ratio").collect():
        difference = log_likelihood(url, URLS[2:3], 3) - log_likelihood(
            url, URLS[:2], 3
        )
        assert log_ratio == pytest.approx(difference / (len(url) + 1), abs=1e-5)


def test_classifier_generalizes_to_unlabeled_hosts(table):
    rng = Random(0)
    topics = {
        ALLOW: ["science", "history", "recipe"],
        BLOCK: ["casino", "jackpot", "bonus"],
    }

    def generate_pages(host: str, verdict: str) -> list[tuple]:
        return [
            (
                f"http://{host}/{'-'.join(rng.choices(topics[verdict], k=3))}/{n}",
                verdict,
            )
            for n in range(80)
        ]

    rows = [
        *generate_pages("good.test", ALLOW),
        *generate_pages("bad.test", BLOCK),
        *generate_pages("new.test", ALLOW),
        *generate_pages("new.test", BLOCK),
    ]
    assert_rows(
        classify_urls(table("url string, due string", *rows), RULES).select(
            "url", "verdict"
        ),
        rows,
    )


def test_empty_table_and_no_rules(table):
    assert classify_urls(table("url string"), RULES).isEmpty()
    assert classify_urls(table("url string", ("x://a/",)), []).first()[-2:] == (
        0.5,
        ALLOW,
    )
