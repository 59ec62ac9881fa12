"""Tests for license detection. The notices are synthetic and worded differently from the training data."""

from random import Random

import pytest

from parcelhouse.llm.licenses import UNKNOWN, scan_licenses, train_license_model
from tests.llm.support import (
    random_text,
    add_conflicting_columns,
    check_and_drop_conflicting_columns,
)

HELD_OUT = {
    "This project is distributed under the MIT license; have fun.": "MIT",
    'Licensed under the Apache\nLicense, Version 2.0 (the "License");': "Apache",
    "You can redistribute it under the terms of the GNU General Public License, version 2.": "GPL",
    "This library is covered by the GNU Lesser General Public License.": "LGPL",
    "The server is offered under the GNU Affero General Public License v3.": "AGPL",
    "Photos are shared under CC BY-NC 4.0.": "CC-BY-NC",
    "Text is available under CC BY-SA 4.0; additional terms may apply.": "CC-BY-SA",
    "The dataset is released under CC BY 4.0.": "CC-BY",
    "© 1999 Example Ltd. ALL RIGHTS RESERVED.": "proprietary",
    "He lost his driving license last year.": UNKNOWN,
    "Licensed under the Example Community Agreement.": UNKNOWN,
    "Researchers at MIT met the Apache council.": UNKNOWN,
}


def test_classifies_held_out_notices_and_edge_case_rows(documents, corpus):
    rng = Random(0)
    expected = {
        f"{random_text(rng, 40)}.\n{notice}\n\n{random_text(rng, 9)}": name
        for notice, name in HELD_OUT.items()
    }
    expected[
        f"{random_text(rng, 30_000)}.\nAll rights reserved.\nAll rights reserved."
    ] = "proprietary"
    rows = [
        *corpus,
        *((None, text) for text in expected),
        *((1, text) for text in [*expected, *expected]),
    ]
    pages = add_conflicting_columns(documents(rows), "license")
    results = check_and_drop_conflicting_columns(
        scan_licenses(pages, train_license_model(pages))
    )
    assert len(results) == len(rows)
    for _, text, family, notices in results:
        assert family == expected.get(text, UNKNOWN), text[-200:]
        assert [notice.paragraph for notice in notices] in (
            [[]] if family == UNKNOWN else [[1], [1, 2]]
        )


@pytest.mark.parametrize(("min_similarity", "family"), [(0.0, "MPL"), (0.6, UNKNOWN)])
def test_prediction_requires_minimum_template_similarity(
    documents, min_similarity, family
):
    model = train_license_model(documents([]))
    df = documents([(1, "The Mozilla Public thing is subject to a form")])
    assert (
        scan_licenses(df, model, min_similarity=min_similarity).first().license
        == family
    )


def test_empty_table(documents):
    assert scan_licenses(documents([]), train_license_model(documents([]))).isEmpty()
