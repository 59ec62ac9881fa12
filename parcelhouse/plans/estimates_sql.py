"""DuckDB reference SQL for the estimation queries: their expected results or the exact values they approximate."""

from parcelhouse.plans.shared_sql import DELIVERY, REVENUE


def _pagerank_iteration_sql(iteration: int) -> str:
    return f"""scores_{iteration} AS MATERIALIZED (
        SELECT pos_id, inbound, outbound, 0.15 / count(*) OVER () + 0.85 * (
            coalesce(received, 0) + coalesce(sum(score) FILTER (outbound = 0) OVER (), 0) / count(*) OVER ()) AS score
        FROM scores_{iteration - 1} LEFT JOIN (
            SELECT dest_pos_id AS pos_id, sum(score / outbound) AS received
            FROM links JOIN scores_{iteration - 1} ON origin_pos_id = pos_id GROUP BY 1) USING (pos_id))"""


OFFICE_FLOW_RANK = f"""
WITH {REVENUE},
links AS MATERIALIZED (SELECT origin_pos_id, dest_pos_id FROM revenue WHERE origin_pos_id <> dest_pos_id),
ends(pos_id, is_origin) AS (SELECT origin_pos_id, true FROM links UNION ALL SELECT dest_pos_id, false FROM links),
scores_0 AS MATERIALIZED (
    SELECT pos_id, count(*) FILTER (NOT is_origin) AS inbound, count(*) FILTER (is_origin) AS outbound,
        1 / count(*) OVER () AS score
    FROM ends GROUP BY pos_id),
{", ".join(_pagerank_iteration_sql(iteration) for iteration in range(1, 21))}
SELECT * FROM scores_20"""

TARIFF_FIT = f"""
WITH {REVENUE}
SELECT service_id, count(*) AS shipments,
    CASE WHEN count(DISTINCT weight_kg) > 1 THEN regr_intercept(revenue_amount, weight_kg) END AS base_price,
    CASE WHEN count(DISTINCT weight_kg) > 1 THEN regr_slope(revenue_amount, weight_kg) END AS price_per_kg
FROM revenue WHERE revenue_amount > 0 AND weight_kg > 0 GROUP BY service_id"""

EXACT_ACTIVE_CUSTOMERS = f"""
WITH {REVENUE}
SELECT service_id, period, count(*) AS shipments, count(DISTINCT customer_id) AS active_customers
FROM (SELECT *, unnest([strftime(created_at, '%Y-%m'), 'all']) AS period FROM revenue) GROUP BY ALL"""

SORTED_TRANSIT_HOURS = f"""
WITH {REVENUE}, {DELIVERY}
SELECT revenue.service_id, list_sort(list((epoch_us(delivered_at) - epoch_us(created_at)) / 3.6e9)) AS hours
FROM revenue JOIN delivery USING (shipment_id) WHERE delivered_at >= created_at GROUP BY ALL"""

OFFICE_VOLUMES_AND_FEES = f"""
WITH {DELIVERY}
SELECT delivery_pos_id, count(*) AS deliveries, avg(coalesce(delivery_fee, 0)) AS mean_fee
FROM delivery WHERE delivery_pos_id IS NOT NULL GROUP BY ALL"""

LOSSES_WITH_SERVICE_SHARE = f"""
WITH {REVENUE}, {DELIVERY}
SELECT shipment_id, delivery_fee > revenue_amount AS is_loss,
    coalesce(
        avg(CAST(is_loss AS INT)) FILTER (year(created_at) < 2026) OVER (PARTITION BY revenue.service_id),
        avg(CAST(is_loss AS INT)) FILTER (year(created_at) < 2026) OVER ()) AS earlier_share
FROM revenue JOIN delivery USING (shipment_id) WHERE is_loss IS NOT NULL QUALIFY year(created_at) >= 2026"""

DAILY_SERVICE_VOLUMES = f"""
WITH {REVENUE}
SELECT service_id, CAST(created_at AS DATE) AS day, count(*) AS shipments
FROM revenue WHERE service_id IS NOT NULL GROUP BY ALL"""
