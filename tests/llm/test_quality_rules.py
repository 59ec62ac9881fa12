from random import Random

import numpy as np

from parcelhouse.llm.decision_list import Condition, Rule, learn_rules
from parcelhouse.llm.quality_rules import apply_quality_rules, learn_quality_rules
from tests.llm import brute_force
from tests.llm.support import (
    assert_rows_equal,
    random_text,
    add_conflicting_columns,
    check_and_drop_conflicting_columns,
)
from tests.support import assert_rows, plan_of, count_shuffles

LABELS_SCHEMA = "doc_id bigint, quality int"


def test_counts_match_brute_force(documents, corpus):
    rng = Random(0)
    repeated_words = [str(i) for i in range(15)]
    noise_texts = [
        "".join(rng.choices("ab#<é  \n\r", k=size)) for size in range(0, 400, 7)
    ]
    boundary_texts = [
        " ".join(
            map(str, [*repeated_words, *range(100, 100 + n_unique), *repeated_words])
        )
        for n_unique in (19, 20, 29, 30)
    ]
    rows = [*corpus, *enumerate([*noise_texts, *boundary_texts, "a a a", "a a a a"])]
    expected = []
    for doc_id, text in rows:
        counts = brute_force.quality_counts(text)
        failed = counts[0] < 50 or 2 * counts[-1] > counts[0]
        expected.append((doc_id, text, *counts, failed, None, not failed))
    assert_rows_equal(
        check_and_drop_conflicting_columns(
            apply_quality_rules(add_conflicting_columns(documents(rows), "kept"), [])
        ),
        expected,
    )


def test_learns_conjunction_and_second_rule_despite_label_noise():
    rng = np.random.default_rng(0)
    train, held_out = ({name: rng.random(3000) for name in "xyz"} for _ in range(2))
    is_bad = [
        (features["x"] > 0.7) & (features["y"] <= 0.4) | (features["z"] > 0.9)
        for features in (train, held_out)
    ]
    rules = learn_rules(train, is_bad[0] ^ (rng.random(3000) < 0.03))
    assert len(rules) <= 3
    assert (
        np.mean(np.any([rule.covers(held_out) for rule in rules], axis=0) == is_bad[1])
        > 0.99
    )


def test_learned_rules_reject_held_out_low_quality_documents(table, documents):
    rng = Random(1)
    # Simulate low-quality text with all caps or symbols between words.
    transforms = [str, str, str, str.upper, lambda text: text.replace(" ", " | ")]
    texts = [
        (doc_id, transforms[doc_id % 5](random_text(rng, 80))) for doc_id in range(300)
    ]
    df = documents([*texts, (None, None), (300, None)])
    label_rows = [(doc_id, int(doc_id % 5 < 3)) for doc_id in range(150)]
    labels = table(
        LABELS_SCHEMA, *label_rows, *label_rows, (None, 0), (300, 0), (1, None)
    )
    accepted_df = apply_quality_rules(
        df, learn_quality_rules(df, labels, sample_rows=100)
    ).filter("kept")
    assert_rows(
        accepted_df.select("doc_id"),
        [(doc_id,) for doc_id in range(300) if doc_id % 5 < 3],
    )
    assert (
        count_shuffles(accepted_df) == 0
        and plan_of(accepted_df).count("sort_array") == 1
    )


def test_rejected_by_reports_first_matching_rule(documents):
    rules = [
        Rule((Condition(name, "<=", 0.0),))
        for name in ("mean_word_length", "digit_share", "symbol_share")
    ]
    assert (
        apply_quality_rules(documents([(1, random_text(Random(2), 60))]), rules)
        .first()
        .rejected_by
        == "digit_share <= 0"
    )


def test_empty_tables(table, documents):
    assert learn_quality_rules(documents([]), table(LABELS_SCHEMA, (1, 0))) == []
    assert learn_quality_rules(documents([(1, "text")]), table(LABELS_SCHEMA)) == []
    assert apply_quality_rules(documents([]), []).isEmpty()
