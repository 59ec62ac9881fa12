import pytest

from parcelhouse.llm.boilerplate_lines import remove_boilerplate_lines
from tests.llm.support import (
    assert_rows_equal,
    add_conflicting_columns,
    check_and_drop_conflicting_columns,
)

PAGES_SCHEMA = "source string, text string"


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_removes_line_only_on_sites_where_its_frequency_exceeds_ratio(
    table, settings, broadcast_limit
):
    settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    long_page = "\n".join(map(str, range(50_000)))
    expected = [
        ("big", "Menu\nfirst\n\nMenu", 4, 2, "first\n"),
        ("big", " Menu \r\nHalf\n\nsecond", 4, 1, "Half\n\nsecond"),
        ("big", f"{long_page}\nMenu\n", 50_002, 1, f"{long_page}\n"),
        *[("big", "Half\nfetched often", 2, 0, "Half\nfetched often")] * 9,
        ("big", None, 0, 0, None),
        ("big", "", 1, 0, ""),
        ("small", "Half", 1, 1, ""),
        ("small", "Half\nMenu", 2, 1, "Menu"),
        ("alone", "Menu", 1, 0, "Menu"),
        *[(None, f"Menu\n{i}", 2, 0, f"Menu\n{i}") for i in range(3)],
    ]
    pages = add_conflicting_columns(
        table(PAGES_SCHEMA, *[row[:2] for row in expected]), "kept_text"
    )
    assert_rows_equal(
        check_and_drop_conflicting_columns(
            remove_boilerplate_lines(pages, ratio=0.5, min_pages=2)
        ),
        expected,
    )


def test_empty_table(table):
    assert remove_boilerplate_lines(table(PAGES_SCHEMA)).isEmpty()
