from pyspark import TaskContext

from parcelhouse.jobs.audits import validate_and_store_orders
from parcelhouse.plans.quality_sql import ORDER_QUALITY_COUNTS
from parcelhouse.sources.feeds import read_feed
from parcelhouse.sources.tables import StoredTable
from tests.support import run_sql


def test_task_retries_do_not_duplicate_rows_or_inflate_counts(spark, odd_feeds, folder):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    orders = read_feed(spark, odd_feeds, "order_feed")
    valid_orders = StoredTable(spark, folder)
    counts = validate_and_store_orders(
        orders.mapInArrow(fail_first_attempt, orders.schema), valid_orders
    )
    assert [tuple(counts.values())] == run_sql(
        ORDER_QUALITY_COUNTS, odd_feeds
    ).fetchall()
    assert valid_orders.read().count() == counts["clean_records"]
