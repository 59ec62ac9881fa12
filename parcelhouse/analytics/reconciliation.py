"""Reconciliation checks between related tables."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame

from parcelhouse.models.silver import REVENUE
from parcelhouse.operators.cleaning import clean, standardize
from parcelhouse.operators.incremental import get_lookback_start, split_by_cutoffs
from parcelhouse.operators.joins import lookup_join, sort_merge_join
from parcelhouse.session import materialize


def find_unmatched_shipments(
    revenue_df: DataFrame, delivery_df: DataFrame
) -> DataFrame:
    """Return shipments that are ``undelivered`` (billed only) or ``unbilled`` (delivered only)."""

    def build_issue_struct(
        issue: str, office_col: str, amount_col: str, time_col: str
    ) -> str:
        return f"struct('{issue}' AS issue, {office_col} AS pos_id, {amount_col} AS amount, to_date({time_col}) AS event_date)"

    bill_sql = build_issue_struct(
        "undelivered", "dest_pos_id", "revenue_amount", "created_at"
    )
    payment_sql = build_issue_struct(
        "unbilled", "delivery_pos_id", "delivery_fee", "delivered_at"
    )
    joined_df = sort_merge_join(
        revenue_df.selectExpr("shipment_id", f"{bill_sql} AS bill"),
        delivery_df.selectExpr("shipment_id", f"{payment_sql} AS payment"),
        "shipment_id",
        "full",
    )
    unmatched_df = joined_df.filter("bill IS NULL OR payment IS NULL")
    return unmatched_df.selectExpr(
        "shipment_id", "coalesce(bill, payment) AS found"
    ).select("shipment_id", "found.*")


def find_inconsistent_deliveries(
    revenue_df: DataFrame, delivery_df: DataFrame
) -> DataFrame:
    """Return deliveries that conflict with their bill, flagged ``other_office``, ``other_service`` or ``too_early``.

    A null id on either side is not treated as a mismatch.
    """
    delivered_df = delivery_df.selectExpr(
        "shipment_id", "delivery_pos_id", "service_id AS delivered_as", "delivered_at"
    )
    flagged_df = sort_merge_join(revenue_df, delivered_df, "shipment_id").selectExpr(
        "shipment_id",
        "(delivery_pos_id <> dest_pos_id) IS TRUE AS other_office",
        "(delivered_as <> service_id) IS TRUE AS other_service",
        "delivered_at < created_at AS too_early",
    )
    return flagged_df.filter("other_office OR other_service OR too_early")


def find_missed_late_arrivals(
    raw_bills_df: DataFrame, loaded_at: datetime
) -> DataFrame:
    """Return shipments ``missing`` or ``stale`` in the fact as of ``loaded_at`` and outside its next lookback window.

    Only shipments with a late-arriving bill older than the window can qualify, so only those are deduplicated.
    """
    bills_df = standardize(raw_bills_df, REVENUE.rules)
    processed_df, pending_df = split_by_cutoffs(bills_df, "ingested_at", loaded_at)
    lookback_start = get_lookback_start(
        processed_df.selectExpr("to_date(created_at) AS day"), "day"
    )
    late_df = pending_df.filter(f"created_at < DATE '{lookback_start}'")
    candidate_ids_df = materialize(
        late_df.select("shipment_id").distinct(), "late_shipments"
    )
    candidate_bills_df = materialize(
        lookup_join(bills_df, candidate_ids_df, "shipment_id", "left_semi"),
        "late_bills",
    )
    loaded_df, _ = split_by_cutoffs(candidate_bills_df, "ingested_at", loaded_at)
    stored_df, expected_df = (
        clean(df, REVENUE.rules, "revenue_amount")
        for df in (loaded_df, candidate_bills_df)
    )
    return _find_differences_before(lookback_start, stored_df, expected_df)


def _find_differences_before(
    cutoff: date, stored_df: DataFrame, expected_df: DataFrame
) -> DataFrame:
    target_df = stored_df.selectExpr(
        "shipment_id",
        "revenue_amount AS stored_revenue",
        "to_date(created_at) AS stored_date",
    )
    source_df = expected_df.selectExpr(
        "shipment_id", "revenue_amount", "to_date(created_at) AS created_date"
    )
    joined_df = sort_merge_join(
        source_df.filter(source_df["created_date"] < cutoff),
        target_df,
        "shipment_id",
        "left",
    )
    return joined_df.filter(
        "NOT (stored_revenue <=> revenue_amount AND stored_date <=> created_date)"
    ).selectExpr(
        "shipment_id",
        "IF(stored_date IS NULL, 'missing', 'stale') AS issue",
        "created_date",
        "revenue_amount",
        "stored_revenue",
    )
