from functools import partial

import pytest
from pyspark.errors import PySparkException

from parcelhouse.operators import merge as merges
from parcelhouse.operators.merge import Delete, Insert, Update, merge
from parcelhouse.operators.schemas import SchemaConflictError
from tests.support import assert_rows

STOCK_SCHEMA = "id string, amount int"


@pytest.mark.parametrize("merge", [merge, merges.merge_distinct])
def test_applies_first_matching_clause_and_preserves_other_rows(table, merge):
    target_df = table(
        STOCK_SCHEMA, ("gone", 1), ("raised", 1), ("ignored", 1), ("absent", 1)
    )
    source_df = table(
        STOCK_SCHEMA,
        ("gone", 9),
        ("raised", 5),
        ("ignored", None),
        ("new", 2),
        ("refused", -1),
    )
    clauses = [
        Delete(when="s.amount > 8"),
        Update({"amount": "t.amount + s.amount"}, when="s.amount > 0"),
        Insert(when="s.amount > 0"),
    ]
    change_set = merge(target_df, source_df, "id", clauses)
    assert_rows(
        change_set.result(), [("raised", 6), ("ignored", 1), ("absent", 1), ("new", 2)]
    )
    assert_rows(
        change_set.images(),
        [
            ("gone", 1, "delete"),
            ("raised", 1, "update_preimage"),
            ("raised", 6, "update_postimage"),
            ("new", 2, "insert"),
        ],
    )


@pytest.mark.parametrize(
    "merge", [partial(merge, unique_inserts=True), merges.merge_distinct]
)
def test_null_keys_never_match_and_all_null_rows_are_preserved(table, merge):
    source_df = table(STOCK_SCHEMA, (None, 2), (None, 3))
    change_set = merge(
        table(STOCK_SCHEMA, (None, None)), source_df, "id", [Update(), Insert()]
    )
    assert_rows(change_set.result(), [(None, None), (None, 2), (None, 3)])


def test_additional_join_condition_restricts_matches(table):
    target_df = table(STOCK_SCHEMA, ("a", 1), ("a", -1), ("b", -1))
    source_df = table(STOCK_SCHEMA, ("a", 5), ("b", 5))
    change_set = merge(
        target_df, source_df, "id", [Update(), Insert()], also_matching="t.amount > 0"
    )
    assert_rows(change_set.result(), [("a", 5), ("a", -1), ("b", -1), ("b", 5)])


@pytest.mark.parametrize("merge", [merge, merges.merge_distinct])
def test_multiple_updates_to_same_row_raise_even_on_count(table, merge):
    change_set = merge(
        table(STOCK_SCHEMA, ("a", 1)),
        table(STOCK_SCHEMA, ("a", 2), ("a", 3)),
        "id",
        [Update()],
    )
    with pytest.raises(PySparkException, match="several source rows"):
        change_set.result().count()


def test_duplicate_matches_are_allowed_when_only_one_applies(table):
    target_df = table(STOCK_SCHEMA, ("a", 1), ("a", 1))
    source_df = table(STOCK_SCHEMA, ("a", 2), ("a", -3), ("a", -4))
    assert_rows(
        merges.update_matched(
            target_df, source_df, "id", {"amount": "s.amount"}, "s.amount > 0"
        ),
        [("a", 2)] * 2,
    )


def test_duplicate_insert_keys_raise_only_with_unique_inserts(table):
    target_df = table(STOCK_SCHEMA)
    source_df = table(STOCK_SCHEMA, ("a", 2), ("a", 3))
    assert merge(target_df, source_df, "id", [Insert()]).result().count() == 2
    with pytest.raises(PySparkException, match="several source rows"):
        merge(
            target_df, source_df, "id", [Insert()], unique_inserts=True
        ).result().count()


def test_update_rejects_unknown_column(table):
    with pytest.raises(ValueError, match="no column price"):
        merges.update_where(table(STOCK_SCHEMA), "true", {"price": "1"})


def test_update_uses_original_values_and_skips_rows_with_null_condition(table):
    pairs_df = table("a int, b int", (1, 2), (None, 3))
    assert_rows(
        merges.update_where(pairs_df, "a < b", {"a": "b", "b": "a"}).result(),
        [(2, 1), (None, 3)],
    )


def test_delete_skips_rows_with_null_condition(table):
    change_set = merges.delete_where(
        table(STOCK_SCHEMA, ("a", 1), ("b", None)), "amount > 0"
    )
    assert_rows(change_set.result(), [("b", None)])
    assert_rows(change_set.images(), [("a", 1, "delete")])


def test_insert_logs_only_new_rows(table):
    change_set = merges.insert_rows(
        table(STOCK_SCHEMA, ("a", 1)), table("amount int, id string", (2, "b"))
    )
    assert_rows(change_set.result(), [("a", 1), ("b", 2)])
    assert_rows(change_set.images(), [("b", 2, "insert")])


def test_upsert_replaces_whole_rows_and_is_idempotent(table):
    source_df = table(STOCK_SCHEMA, ("a", None), ("c", 3))
    first_run_df = merges.upsert(
        table(STOCK_SCHEMA, ("a", 1), ("b", 2)), source_df, "id"
    )
    assert_rows(
        merges.upsert(first_run_df, source_df, "id"), [("a", None), ("b", 2), ("c", 3)]
    )


def test_upsert_or_delete_removes_flagged_keys(table):
    source_df = table(
        f"{STOCK_SCHEMA}, is_deleted boolean",
        ("a", 0, True),
        ("x", 0, True),
        ("c", 3, None),
    )
    assert_rows(
        merges.upsert_or_delete(
            table(STOCK_SCHEMA, ("a", 1), ("b", 2)), source_df, "id"
        ),
        [("b", 2), ("c", 3)],
    )


def test_upsert_if_newer_ignores_older_rows(table):
    merged_df = merges.upsert_if_newer(
        table(STOCK_SCHEMA, ("a", 5), ("b", 5)),
        table(STOCK_SCHEMA, ("a", 4), ("b", 6)),
        "id",
        "amount",
    )
    assert_rows(merged_df, [("a", 5), ("b", 6)])


def test_schema_evolution_adds_columns_but_rejects_type_changes(table):
    target_df = table(STOCK_SCHEMA, ("a", 1), ("b", 2))
    evolved_df = merges.upsert_evolving(
        target_df, table("id string, note string", ("a", "new")), "id"
    )
    assert_rows(evolved_df, [("a", None, "new"), ("b", 2, None)])
    with pytest.raises(SchemaConflictError, match="amount"):
        merges.upsert_evolving(target_df, table("id string, amount string"), "id")


def test_find_rows_to_insert_matches_on_composite_key(table):
    target_df = table(STOCK_SCHEMA, ("a", 1), ("a", None))
    source_df = table(STOCK_SCHEMA, ("a", 1), ("a", 2), ("a", None))
    assert_rows(
        merges.find_rows_to_insert(target_df, source_df, ["id", "amount"]),
        [("a", 2), ("a", None)],
    )


@pytest.mark.parametrize("cut", range(4))
def test_upsert_patches_is_unaffected_by_batching(table, cut):
    schema = "id string, city string, points int, position int"
    patches = [("a", "Hue", 1, 1), ("a", "", None, 2), ("a", None, None, 3)]
    first_run_df = merges.upsert_patches(
        None, table(schema, *patches[:cut]), "id", "position"
    )
    assert_rows(
        merges.upsert_patches(
            first_run_df, table(schema, *patches[cut:]), "id", "position"
        ),
        [("a", "", 1, 3)],
    )
