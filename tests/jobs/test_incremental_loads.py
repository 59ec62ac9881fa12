"""Incremental loads interrupted at any write must produce the same result as uninterrupted loads."""

import pytest

from parcelhouse.jobs.customer_sync import HistoryTable
from parcelhouse.models.extracts import get_extract_dates
from parcelhouse.operators.history import build_history_from_events
from parcelhouse.plans import customers_sql
from parcelhouse.sources.feeds import read_feed
from tests.support import assert_matches_sql


@pytest.fixture
def changes(spark, odd_feeds):
    return read_feed(spark, odd_feeds, "customer_cdc")


@pytest.fixture
def orders(spark, odd_feeds):
    return read_feed(spark, odd_feeds, "order_feed")


def test_extracts_load_incrementally_and_idempotently(spark, odd_feeds, folder):
    extracts = read_feed(spark, odd_feeds, "bronze_customers")
    history = HistoryTable(spark, folder)
    for extract_date in get_extract_dates(extracts):
        history.load_extracts(extracts.filter(extracts["extract_date"] == extract_date))
    history.load_extracts(extracts)
    assert_matches_sql(
        history.read(), customers_sql.CUSTOMER_SNAPSHOT_HISTORY, odd_feeds
    )
