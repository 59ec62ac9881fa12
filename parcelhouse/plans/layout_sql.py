"""DuckDB reference SQL for the layout query results that do not depend on physical files or partitions."""

from parcelhouse.plans.shared_sql import CURRENT_ORDERS, CUSTOMERS, REVENUE

HOLIDAY_ORDERS = f"""
WITH {CURRENT_ORDERS}
SELECT order_id, order_amount, strftime(order_timestamp, '%Y-%m-%d') AS order_date, 'Tết Dương Lịch' AS holiday_name
FROM current_orders WHERE order_date IN ('2026-01-01', '2026-01-02')"""

SKEWED_CUSTOMER_JOIN = f"""
WITH {REVENUE}, {CUSTOMERS}
SELECT shipment_id, customer_id, revenue_amount, customer_name, customer_type
FROM revenue JOIN customers USING (customer_id)"""

HOT_KEY_DETECTION = """
SELECT upper(trim(customer_id, ' ')) AS customer_id, count(*) AS estimated_rows,
    (SELECT count(*) FROM bronze_revenue) AS total_rows
FROM bronze_revenue WHERE customer_id IS NOT NULL GROUP BY 1
HAVING count(*) >= CAST(0.0075 AS DOUBLE) * (SELECT count(*) FROM bronze_revenue)"""

COMPACT_SMALL_FILES = "SELECT * FROM order_feed"

DELIVERIES_PER_MONTH = """
SELECT strftime(delivered_at, '%Y-%m') AS delivered_month, count(*) AS row_count FROM bronze_delivery GROUP BY ALL"""

SHIPMENT_IDS = """
SELECT DISTINCT upper(trim(shipment_id, ' ')) AS shipment_id FROM bronze_revenue WHERE shipment_id IS NOT NULL"""

SHIPMENT_PIECES = f"""
WITH {REVENUE}
SELECT shipment_id, unnest(generate_series(1, piece_count)) AS piece_no, piece_count
FROM (SELECT shipment_id, CAST(ceil(weight_kg / 5) AS BIGINT) AS piece_count FROM revenue WHERE weight_kg > 0)"""
