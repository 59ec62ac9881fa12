"""DuckDB reference SQL for the profit queries."""

from parcelhouse.plans.shared_sql import (
    CUSTOMER_EXTRACTS,
    CUSTOMERS,
    DELIVERY,
    LEDGER,
    OFFICES,
    SERVICES_WITH_SLA,
    REVENUE,
    SERVICES,
)

_TOTALS = """count(*) AS shipments, CAST(sum(billed) AS DECIMAL(28, 2)) AS revenue,
    CAST(sum(paid) AS DECIMAL(28, 2)) AS cost, CAST(sum(gain) AS DECIMAL(28, 2)) AS profit,
    CAST(sum(gain) AS DOUBLE) / nullif(CAST(sum(billed) AS DOUBLE), 0) AS margin"""

REVENUE_BY_SERVICE = f"""
WITH {REVENUE}, {SERVICES_WITH_SLA}
SELECT service_name, service_category, count(*) AS total_shipments,
    CAST(sum(revenue_amount) AS DECIMAL(28, 2)) AS total_revenue_vnd, avg(weight_kg) AS avg_weight_kg
FROM revenue JOIN promised_services USING (service_id) GROUP BY ALL ORDER BY total_revenue_vnd DESC"""

REVENUE_PER_CUSTOMER = f"""
WITH {REVENUE}
SELECT customer_id, count(*) AS shipments, CAST(sum(revenue_amount) AS DECIMAL(28, 2)) AS revenue,
    max(created_at) AS last_created_at
FROM revenue GROUP BY customer_id"""

PROFIT_MATRIX = f"""
WITH {LEDGER}, {SERVICES}, {OFFICES}
SELECT service_id, dest_pos_id, service_name, province, {_TOTALS}
FROM ledger LEFT JOIN services USING (service_id) LEFT JOIN offices ON dest_pos_id = pos_id GROUP BY ALL"""

PROFIT_LEAKAGE = f"""
WITH {LEDGER}
SELECT origin_pos_id, dest_pos_id, service_id, count(*) AS shipments, count(*) FILTER (gain < 0) AS loss_shipments,
    CAST(-sum(gain) FILTER (gain < 0) AS DECIMAL(28, 2)) AS total_loss,
    CAST(sum(gain) AS DECIMAL(28, 2)) AS net_profit
FROM ledger GROUP BY ALL HAVING min(gain) < 0"""

OFFICE_EFFICIENCY = f"""
WITH {DELIVERY}, {OFFICES}
SELECT delivery_pos_id, pos_name, region, count(*) AS deliveries,
    CAST(sum(coalesce(delivery_fee, 0)) AS DECIMAL(28, 2)) AS total_fee,
    avg(coalesce(delivery_fee, 0)) AS fee_per_shipment
FROM delivery LEFT JOIN offices ON delivery_pos_id = pos_id GROUP BY ALL"""

SEGMENT_PROFIT = f"""
WITH {LEDGER}, {CUSTOMERS}
SELECT customer_type, service_id, count(*) AS shipments, CAST(sum(gain) AS DECIMAL(28, 2)) AS profit,
    CAST(rank() OVER (PARTITION BY customer_type ORDER BY sum(gain) DESC) AS INT) AS profit_rank
FROM ledger LEFT JOIN customers USING (customer_id) GROUP BY customer_type, service_id"""

SEGMENT_MARGIN_AT_BOOKING = f"""
WITH {LEDGER}, {CUSTOMER_EXTRACTS},
booked AS (
    SELECT * FROM ledger ASOF LEFT JOIN (SELECT DISTINCT extract_date FROM bronze_customers)
    ON CAST(created_at AS DATE) >= extract_date)
SELECT CAST(year(created_at) AS INT) AS year, customer_type, {_TOTALS}
FROM booked LEFT JOIN extracts USING (customer_id, extract_date) GROUP BY 1, 2"""

MONTHLY_SERVICE_MARGIN = f"""
WITH {LEDGER}
SELECT 'month' AS row_level, service_id, strftime(created_at, '%Y-%m') AS created_month, {_TOTALS}
FROM ledger GROUP BY ALL
UNION ALL SELECT 'service', service_id, NULL, {_TOTALS} FROM ledger GROUP BY service_id
UNION ALL SELECT 'total', NULL, NULL, {_TOTALS} FROM ledger HAVING count(*) > 0"""

TOP_LOSS_SHIPMENTS = f"""
WITH {LEDGER}
SELECT CAST(row_number() OVER (ORDER BY gain, shipment_id) AS INT) AS loss_rank, shipment_id, customer_id,
    ledger.service_id, CAST(-gain AS DECIMAL(28, 2)) AS loss_amount
FROM ledger JOIN delivery USING (shipment_id) WHERE delivery_fee > revenue_amount ORDER BY loss_rank LIMIT 100"""

SLA_BREACH_PENALTIES = f"""
WITH {REVENUE}, {DELIVERY},
promises AS (
    SELECT service_id, min(max_delivery_hours) AS promised, min(penalty_rate) AS rate FROM service_sla GROUP BY ALL),
judged AS (
    SELECT revenue.service_id, coalesce(promised, 48) AS max_delivery_hours, coalesce(rate, 0) AS rate,
        revenue_amount, delivered_at > created_at + to_hours(max_delivery_hours) AS is_late
    FROM revenue JOIN delivery USING (shipment_id) LEFT JOIN promises ON revenue.service_id = promises.service_id
    WHERE delivered_at >= created_at)
SELECT service_id, max_delivery_hours, count(*) AS delivered, count(*) FILTER (is_late) AS breaches,
    breaches / delivered AS breach_rate, rate * coalesce(sum(revenue_amount) FILTER (is_late), 0) AS penalty
FROM judged GROUP BY service_id, max_delivery_hours, rate"""


def _backfitting_iteration_sql(iteration: int) -> str:
    return f"""service_{iteration} AS MATERIALIZED (
        SELECT service_id AS member_id, count(*) AS shipments, avg(excess - effect) AS effect
        FROM centred JOIN destination_{iteration - 1} ON dest_pos_id IS NOT DISTINCT FROM member_id GROUP BY 1),
    destination_{iteration} AS MATERIALIZED (
        SELECT dest_pos_id AS member_id, count(*) AS shipments, avg(excess - effect) AS effect
        FROM centred JOIN service_{iteration} ON service_id IS NOT DISTINCT FROM member_id GROUP BY 1)"""


PROFIT_EFFECTS = f"""
WITH {LEDGER},
centred AS MATERIALIZED (SELECT service_id, dest_pos_id, gain - avg(gain) OVER () AS excess FROM ledger),
destination_0 AS (SELECT DISTINCT dest_pos_id AS member_id, 0 AS effect FROM centred),
{", ".join(_backfitting_iteration_sql(iteration) for iteration in range(1, 11))}
SELECT 'service' AS factor, * FROM service_10 UNION ALL SELECT 'destination', * FROM destination_10"""
