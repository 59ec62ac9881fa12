from random import Random

import pyarrow as pa
import pytest

from parcelhouse.llm.arrays import TextBuffer
from parcelhouse.llm.cross_parsing import CrossParser
from parcelhouse.llm.language_id import identify_languages, train_language_id_model
from tests.llm import brute_force
from tests.llm.support import (
    random_text,
    add_conflicting_columns,
    check_and_drop_conflicting_columns,
)

LABELLED_SCHEMA = "text string, lang string"

# Synthetic languages with nearly identical alphabets.
SYLLABLES = {
    "kalo": ("ka", "lo", "mi", "nö"),
    "akol": ("ak", "ol", "im", "ön"),
    "klam": ("kla", "mno", "io", "la"),
}


@pytest.mark.parametrize(
    "sample", [b"aaaaaaa", b"abcabbcbacab" * 3, random_text(Random(0), 200).encode()]
)
def test_vectorized_phrase_counts_match_sequential_parse(sample):
    rng = Random(1)
    texts = [
        b"",
        b"?",
        b"a" * 2000,
        sample * 3,
        *(bytes(rng.choices(b"aabc?", k=n)) for n in (255, 256, 257, 900)),
    ]
    phrase_counts = CrossParser(sample).count_phrases(TextBuffer.of(pa.array(texts)))
    assert list(phrase_counts) == [
        brute_force.count_phrases(text, sample) for text in texts
    ]


def test_long_text_parses_in_linear_time_when_speculation_always_fails():
    assert list(
        CrossParser(b"a" * 7).count_phrases(TextBuffer.of(pa.array([b"a" * 7_000_000])))
    ) == [1_000_000]


def test_classifies_held_out_and_edge_case_texts(table):
    rng = Random(2)
    rows = [
        (random_text(rng, rng.randint(3, 80), SYLLABLES[name]), name)
        for name in SYLLABLES
        for _ in range(60)
    ]
    ignored_rows = [(None, "none"), ("12 34", "digits"), ("kalo", None)]
    model = train_language_id_model(
        table(LABELLED_SCHEMA, *rows[::2], *rows[::2], *ignored_rows),
        sample_characters=15_000,
    )
    assert (
        set(model.languages) == set(SYLLABLES)
        and sum(map(len, model.samples)) < 2 * 15_000
    )

    mixed_text = f"{random_text(rng, 5_000, SYLLABLES['kalo'])} {random_text(rng, 20_000, SYLLABLES['klam'])}"
    edge_cases = [
        (None, "und"),
        ("", "und"),
        ("12 + 3 😀", "und"),
        (rows[1][0].upper(), "kalo"),
        (mixed_text, "klam"),
    ]
    predictions = identify_languages(
        add_conflicting_columns(
            table(LABELLED_SCHEMA, *rows[1::2], *edge_cases, *edge_cases), "score"
        ),
        model,
    )
    results = check_and_drop_conflicting_columns(predictions)
    assert len(results) == len(rows) // 2 + 2 * len(edge_cases)
    for _, language, prediction, score in results:
        assert prediction == language and (
            score == 0 if prediction == "und" else 0.5 < score <= 1
        )


def test_breaks_ties_by_language_frequency_then_name(table):
    for labels, expected in (("abb", "b"), ("ba", "a")):
        labelled_df = table(
            LABELLED_SCHEMA, *[("same text", label) for label in labels]
        )
        assert (
            identify_languages(labelled_df, train_language_id_model(labelled_df))
            .first()
            .lang_pred
            == expected
        )


def test_empty_tables(table):
    empty_df = table(LABELLED_SCHEMA)
    non_empty_df = table(LABELLED_SCHEMA, ("text", "en"))
    assert identify_languages(non_empty_df, train_language_id_model(empty_df)).first()[
        2:
    ] == ("und", 0)
    assert identify_languages(empty_df, train_language_id_model(non_empty_df)).isEmpty()
