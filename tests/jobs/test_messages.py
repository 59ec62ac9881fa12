"""Tests for the jobs that load raw messages and documents. The malformed inputs are synthetic."""

import json
from functools import partial

import pyarrow.parquet as pq
import pytest

from parcelhouse.jobs.accounts import AccountTable
from parcelhouse.jobs.audits import log_build_results
from parcelhouse.jobs.profiles import ProfileLoader
from parcelhouse.models.customers import (
    account_events,
    parse_account_messages,
    parse_profiles,
    build_profile_view,
)
from parcelhouse.operators.incremental import LoadWindow
from parcelhouse.plans import customers, customers_sql, quality, quality_sql
from parcelhouse.sources.feeds import SCHEMAS
from parcelhouse.sources.tables import StoredTable
from tests.support import (
    assert_matches_sql,
    assert_rows,
    at,
    collect_sorted,
    stopping_before_commit_of,
)

FIRST_BATCH = [
    (1, at("08:00"), '{"customer_id": "A", "customer_name": "Ann", "city": "Hue"}'),
    (2, at("08:00"), '{"customer_id": "B", "customer_name": "Bao", "city": "Vinh"}'),
]
SECOND_BATCH = [
    (
        3,
        at("09:00"),
        '{"customer_id": "A", "customer_name": "Ann", "tax_code": "007", "loyalty_points": 9}',
    ),
    (4, at("09:00"), '{"customer_id": "C", "customer_na'),
]
SELECTED_COLUMNS = ("customer_id", "city", "tax_code")


def test_replace_upserts_latest_profile_and_is_idempotent(spark, table, folder):
    loader = ProfileLoader(spark, folder)
    loader.replace(
        table(SCHEMAS["profile_messages"], *FIRST_BATCH),
        ["customer_id", "customer_name", "city"],
    )
    assert collect_sorted(build_profile_view(loader.profiles.read()))[0] == (
        "A",
        "Ann",
        "Hue",
        "Không có",
        0,
    )
    for _ in range(2):
        loader.replace(table(SCHEMAS["profile_messages"], *SECOND_BATCH))
    assert collect_sorted(loader.profiles.read(), *SELECTED_COLUMNS) == [
        ("A", None, "007"),
        ("B", "Vinh", None),
    ]
    assert_rows(loader.quarantine.read(), SECOND_BATCH[1:])


def test_patch_preserves_omitted_fields(spark, table, folder):
    loader = ProfileLoader(spark, folder)
    for batch in (FIRST_BATCH, SECOND_BATCH, SECOND_BATCH):
        loader.patch(table(SCHEMAS["profile_messages"], *batch))
    assert collect_sorted(loader.profiles.read(), *SELECTED_COLUMNS) == [
        ("A", "Hue", "007"),
        ("B", "Vinh", None),
    ]


def test_deleted_accounts_are_flagged(spark, feeds):
    accounts = customers.customer_soft_delete(spark, feeds).filter(
        "_ingest_at IS NOT NULL"
    )
    assert_matches_sql(
        accounts.drop("_ingest_at"), customers_sql.SOFT_DELETE_ACCOUNTS, feeds
    )


@pytest.fixture
def account_changes(table):
    """Return CDC events that insert customers A, B and C, update A, then delete and update B."""
    changes = [("i", "A"), ("i", "B"), ("i", "C"), ("u", "A"), ("d", "B"), ("u", "B")]
    payloads = [
        json.dumps({"op": op, "customer_id": key, "cdc_time": "2026-01-01 08:00:00"})
        for op, key in changes
    ]
    return account_events(table(SCHEMAS["cdc_messages"], *enumerate(payloads)))


@pytest.mark.parametrize(
    "remove", [AccountTable.remove_deleted, partial(AccountTable.apply, policy="hard")]
)
def test_hard_delete_purges_customer_from_all_files(
    spark, account_changes, tmp_path, folder, remove
):
    accounts = AccountTable(spark, folder)
    accounts.start(account_changes)
    remove(accounts, account_changes)
    stored_ids = [
        key
        for file in tmp_path.rglob("*.parquet")
        for key in pq.read_table(file)["customer_id"].to_pylist()
    ]
    assert sorted(stored_ids) == ["A", "C"]


def test_ingest_timestamp_updates_only_for_changed_accounts(
    spark, account_changes, folder
):
    accounts = AccountTable(spark, folder)
    accounts.start(account_changes, at=at("07:00"))
    for cutoff in (at("09:00"), at("10:00")):
        accounts.apply(account_changes, "soft", LoadWindow(cutoff=cutoff))
    ingest_times = accounts.read().select("customer_id", "_ingest_at")
    assert_rows(
        ingest_times, [("A", at("09:00")), ("B", at("09:00")), ("C", at("07:00"))]
    )


def test_profile_job_recovers_from_failure_before_each_commit(spark, table, folder):
    loader = ProfileLoader(spark, folder)
    loader.run(table(SCHEMAS["profile_messages"], *FIRST_BATCH))
    messages = table(
        SCHEMAS["profile_messages"], *FIRST_BATCH, *SECOND_BATCH, *SECOND_BATCH
    )
    for table_name in (
        "raw_profiles",
        "profile_quarantine",
        "silver_profiles",
        "offsets",
    ):
        with stopping_before_commit_of(table_name):
            loader.run(messages)
    assert_rows(loader.run(messages), [(2, 4, 6, 1, 2, 1, 9)])
    assert_rows(loader.run(messages), [(0, 4, 6, 1, 2, 1, 9)])


def test_offset_gaps_add_no_files_and_cross_month_redelivery_is_deduplicated(
    spark, table, folder
):
    loader = ProfileLoader(spark, folder)
    for day in ("2026-01-01", "2026-02-01"):
        loader.land(
            table(
                SCHEMAS["profile_messages"],
                *[(n * 10**9, at("08:00", day), "{}") for n in range(40)],
            )
        )
    assert loader.raw.read().count() == 40
    assert len(loader.raw.read().inputFiles()) == 1


def test_retry_keeps_malformed_messages_with_null_timestamps(spark, table, folder):
    loader = ProfileLoader(spark, folder)
    loader.run(
        table(
            SCHEMAS["profile_messages"],
            *FIRST_BATCH,
            (3, None, '{"CUSTOMER_ID": "C"}'),
            (4, None, "{"),
        )
    )
    loader.retry_quarantine()
    assert_rows(loader.quarantine.read(), [(4, None, "{")])


def test_repaired_messages_stay_quarantined_until_merged(spark, table, folder):
    older = '{"CUSTOMER_ID": "A"}'
    newer = '{"customer_id": "B", "loyalty_points": "07"}'
    loader = ProfileLoader(spark, folder)
    loader.run(
        table(
            SCHEMAS["profile_messages"],
            (0, at("07:00"), older),
            *FIRST_BATCH,
            SECOND_BATCH[1],
            (5, at("10:00"), newer),
        )
    )
    with stopping_before_commit_of("silver_profiles"):
        loader.retry_quarantine()
    assert loader.quarantine.read().count() == 3
    for _ in range(2):
        loader.retry_quarantine()
        assert collect_sorted(
            loader.profiles.read(), "kafka_offset", "loyalty_points"
        ) == [(1, None), (5, 7)]
        assert_rows(loader.quarantine.read(), SECOND_BATCH[1:])


@pytest.mark.parametrize(
    "number",
    ["12345678.5", "12345678901234567890.12", "1.50", "-1e999", '[1e2,{"a":"2.5"}]'],
)
def test_numbers_in_string_fields_are_preserved_verbatim(table, number):
    payload = f'{{"note": "\\" 0.5", "customer_id": "1.5", "customer_name": {number}, "credit_limit": 2.50}}'
    profile = parse_profiles(table("raw_payload string", (payload,)))
    assert collect_sorted(profile, "customer_id", "customer_name", "is_valid") == [
        ("1.5", number, True)
    ]
    events = parse_account_messages(
        table("raw_payload string", (payload,), (f'{{"after": {payload}}}',))
    )
    assert (
        collect_sorted(events, "customer_name", "credit_limit") == [(number, 2.5)] * 2
    )


def test_archived_builds_are_logged(spark, feeds):
    run_log = quality.run_results_audit_log(spark, feeds).filter(
        "logged_at IS NOT NULL"
    )
    assert_matches_sql(run_log.drop("logged_at"), quality_sql.BUILD_STEP_ROWS, feeds)


def test_build_log_tolerates_empty_directory_and_malformed_file(
    spark, tmp_path, folder
):
    results_dir = tmp_path / "results"
    run_log = StoredTable(spark, folder)
    (results_dir / "day").mkdir(parents=True)
    log_build_results(str(results_dir), run_log)

    text = json.dumps(
        {
            "args": {"full_refresh": True},
            "results": [{"unique_id": "step", "message": None}],
        },
        indent=1,
    )
    (results_dir / "day" / "whole.json").write_text(text)
    (results_dir / "cut.json").write_text(text[:-1])
    log_build_results(str(results_dir), run_log, at("08:00"))
    assert_rows(
        run_log.read(), [(None, None, "FULL", "step", "", None, 0.0, 0, at("08:00"))]
    )
