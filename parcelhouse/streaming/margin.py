"""Daily profit per service, updated incrementally from streams of bills, deliveries and their corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_list, expr

from parcelhouse.models.silver import DELIVERY, REVENUE
from parcelhouse.operators.cleaning import standardize
from parcelhouse.sources.tables import StoredTable
from parcelhouse.streaming.runtime import RunningTotals, StreamJob, run_available_now

# The max struct is the row that deduplication keeps during cleaning. Columns after the amount are omitted
# because they could only break ties between rows with the same contribution.
_BILL_STRUCT = "struct(created_at, customer_id, service_id, origin_pos_id, dest_pos_id, revenue_amount) AS bill"
_PAYMENT_STRUCT = (
    "struct(delivered_at, delivery_pos_id, service_id, delivery_fee) AS payment"
)


class DailyMargin(StreamJob):
    """Matches bills to delivery payments regardless of arrival order, without dropping late data.

    Each batch is pre-aggregated to one entry per shipment, even for hot keys, and appended to a journal. A second
    stream reads each entry once into keyed state. For each shipment with a new entry, the previous contribution is
    retracted from the daily totals and the new one is added, so a batch affects only its own shipments.
    """

    feeds = (REVENUE.feed, DELIVERY.feed)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._journal = StoredTable(spark, f"{folder}/journal")
        group_columns = ["created_date", "service_id"]
        amount_columns = ["revenue", "cost", "profit"]
        self._daily = RunningTotals(
            spark, f"{folder}/daily", group_columns, "shipments", amount_columns
        )

    def events(self, *streams: DataFrame) -> DataFrame:
        """Union both feeds into one stream where each row holds either a shipment's ``bill`` or its ``payment``."""
        revenue, delivery = streams
        bills = standardize(revenue, REVENUE.rules).selectExpr(
            "shipment_id", _BILL_STRUCT
        )
        payments = standardize(delivery, DELIVERY.rules).selectExpr(
            "shipment_id", _PAYMENT_STRUCT
        )
        return bills.unionByName(payments, allowMissingColumns=True)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Append the batch to the journal and update the daily totals.

        Replays are safe because duplicate entries do not change a shipment's latest bill or payment.
        """
        latest = batch.groupBy("shipment_id").agg(
            expr("max(bill) AS bill"), expr("max(payment) AS payment")
        )
        self._journal.append(latest)
        deltas = _compute_margin_deltas(
            self.spark.readStream.schema(latest.schema).parquet(self._journal.path)
        )
        writer = deltas.writeStream.outputMode("update").foreachBatch(self._daily.add)
        run_available_now(
            writer.option("checkpointLocation", f"{self.folder}/shipment_state")
        )

    def read(self) -> DataFrame:
        return self._daily.read()


def _compute_margin_deltas(entries: DataFrame) -> DataFrame:
    """For each shipment with new entries, retract its previous contribution and emit its updated one."""
    # In a streaming query, current_timestamp() is the micro-batch timestamp and stays the same on replay.
    timestamped = entries.selectExpr(
        "shipment_id", "struct(bill, payment, current_timestamp() AS seen) AS entry"
    )
    shipment_state = timestamped.groupBy("shipment_id").agg(
        collect_list("entry").alias("known")
    )
    before_and_after = shipment_state.selectExpr(
        "stack(2, -1, filter(known, entry -> entry.seen != current_timestamp()), 1, known) AS (sign, entries)"
    ).selectExpr(
        "sign",
        "array_max(entries.bill) AS bill",
        "array_max(entries.payment) AS payment",
    )
    deltas = before_and_after.filter("bill IS NOT NULL").selectExpr(
        "to_date(bill.created_at) AS created_date",
        "bill.service_id",
        "sign AS shipments",
        "sign * coalesce(bill.revenue_amount, 0) AS revenue",
        "sign * coalesce(payment.delivery_fee, 0) AS cost",
    )
    return deltas.withColumn("profit", expr("revenue - cost"))
