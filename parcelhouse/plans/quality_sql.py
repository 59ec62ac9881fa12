"""DuckDB reference SQL for the data quality queries."""

from parcelhouse.plans.shared_sql import (
    CALENDAR,
    CUSTOMERS,
    DELIVERY,
    OFFICES,
    SERVICES_WITH_SLA,
    REVENUE,
    SERVICES,
    json_object_or_null,
)


def _orphan_check_sql(column: str, dim_keys_sql: str) -> str:
    return f"CASE WHEN {column} IS NOT NULL AND {column} NOT IN ({dim_keys_sql}) THEN 'relationship:{column}' END"


GOLD_COLUMN_TESTS = f"""
WITH {REVENUE}, {DELIVERY}, {CUSTOMERS}, {SERVICES_WITH_SLA}, {OFFICES}, {CALENDAR},
tested(table_name, column_name, all_values) AS (
    SELECT 'dim_customer', 'customer_id', list(customer_id) FROM customers
    UNION ALL SELECT 'dim_service', 'service_id', list(service_id) FROM promised_services
    UNION ALL SELECT 'dim_pos_location', 'pos_id', list(pos_id) FROM offices
    UNION ALL SELECT 'dim_date', 'date_id', list(CAST(date_id AS VARCHAR)) FROM calendar
    UNION ALL SELECT 'fact_revenue', 'shipment_id', list(shipment_id) FROM revenue
    UNION ALL SELECT 'fact_revenue', 'customer_id', list(customer_id) FROM revenue
    UNION ALL SELECT 'fact_revenue', 'service_id', list(service_id) FROM revenue
    UNION ALL SELECT 'fact_revenue', 'revenue_amount', list(CAST(revenue_amount AS VARCHAR)) FROM revenue
    UNION ALL SELECT 'fact_delivery_remuneration', 'shipment_id', list(shipment_id) FROM delivery
    UNION ALL SELECT 'fact_delivery_remuneration', 'delivery_pos_id', list(delivery_pos_id) FROM delivery
    UNION ALL SELECT 'fact_delivery_remuneration', 'delivery_fee', list(CAST(delivery_fee AS VARCHAR)) FROM delivery),
occurrences AS (
    SELECT table_name, column_name, item, count(*) AS times
    FROM (SELECT table_name, column_name, unnest(all_values) AS item FROM tested) GROUP BY ALL),
outcomes AS (
    SELECT table_name, column_name, 'not_null' AS test_name,
        CAST(coalesce(sum(times) FILTER (item IS NULL), 0) AS BIGINT) AS failures
    FROM (SELECT table_name, column_name FROM tested) LEFT JOIN occurrences USING (table_name, column_name)
    GROUP BY ALL
    UNION ALL
    SELECT table_name, column_name, 'unique', count(item) FILTER (times > 1)
    FROM (SELECT table_name, column_name FROM tested) LEFT JOIN occurrences USING (table_name, column_name)
    WHERE starts_with(table_name, 'dim_') GROUP BY ALL)
SELECT *, failures = 0 AS passed FROM outcomes"""

CHECK_REVENUE_MEASURES = f"""
WITH {REVENUE}
SELECT shipment_id, revenue_amount, weight_kg FROM revenue WHERE revenue_amount < 0 OR weight_kg <= 0"""

CHECK_FEE_WITHIN_REVENUE = f"""
WITH {REVENUE}, {DELIVERY}
SELECT shipment_id, delivery_fee, revenue_amount,
    CAST(CAST(delivery_fee AS DECIMAL(28, 2)) - revenue_amount AS DECIMAL(28, 2)) AS loss_amount
FROM revenue JOIN delivery USING (shipment_id) WHERE delivery_fee > revenue_amount"""

CHECK_FACT_RELATIONSHIPS = f"""
WITH {REVENUE}, {DELIVERY}, {CUSTOMERS}, {SERVICES}, {OFFICES},
orphans(table_name, column_name, missing_id) AS (
    SELECT 'fact_revenue', 'customer_id', customer_id FROM revenue ANTI JOIN customers USING (customer_id)
    UNION ALL SELECT 'fact_revenue', 'service_id', service_id FROM revenue ANTI JOIN services USING (service_id)
    UNION ALL SELECT 'fact_revenue', 'origin_pos_id', origin_pos_id
    FROM revenue ANTI JOIN offices ON origin_pos_id = pos_id
    UNION ALL SELECT 'fact_revenue', 'dest_pos_id', dest_pos_id
    FROM revenue ANTI JOIN offices ON dest_pos_id = pos_id
    UNION ALL SELECT 'fact_delivery_remuneration', 'delivery_pos_id', delivery_pos_id
    FROM delivery ANTI JOIN offices ON delivery_pos_id = pos_id
    UNION ALL SELECT 'fact_delivery_remuneration', 'service_id', service_id
    FROM delivery ANTI JOIN services USING (service_id))
SELECT *, count(*) AS fact_rows FROM orphans WHERE missing_id IS NOT NULL GROUP BY ALL"""

CHECK_REPEATED_KEYS = """
WITH raw(table_name, shipment_id, amount) AS (
    SELECT 'bronze_revenue', upper(trim(shipment_id, ' ')), revenue_amount FROM bronze_revenue
    UNION ALL SELECT 'bronze_delivery', upper(trim(shipment_id, ' ')), delivery_fee FROM bronze_delivery)
SELECT table_name, shipment_id, count(*) AS row_count, count(DISTINCT amount) AS distinct_amounts
FROM raw WHERE shipment_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1"""

UNMATCHED_SHIPMENTS = f"""
WITH {REVENUE}, {DELIVERY}
SELECT shipment_id, 'undelivered' AS issue, dest_pos_id AS pos_id, revenue_amount AS amount,
    CAST(created_at AS DATE) AS event_date
FROM revenue ANTI JOIN delivery USING (shipment_id)
UNION ALL
SELECT shipment_id, 'unbilled', delivery_pos_id, delivery_fee, CAST(delivered_at AS DATE)
FROM delivery ANTI JOIN revenue USING (shipment_id)"""

CHECK_DELIVERY_AGAINST_BILL = f"""
WITH {REVENUE}, {DELIVERY}
SELECT shipment_id, coalesce(delivery_pos_id <> dest_pos_id, false) AS other_office,
    coalesce(delivery.service_id <> revenue.service_id, false) AS other_service, delivered_at < created_at AS too_early
FROM revenue JOIN delivery USING (shipment_id) WHERE other_office OR other_service OR too_early"""

_FEED_TIMES = """times(table_name, happened, arrived) AS (
    SELECT 'bronze_revenue', created_at, ingested_at FROM bronze_revenue
    UNION ALL SELECT 'bronze_delivery', delivered_at, ingested_at FROM bronze_delivery
    UNION ALL SELECT 'customer_cdc', cdc_timestamp, ingested_at FROM customer_cdc
    UNION ALL SELECT 'order_feed', order_timestamp, _ingested_at FROM order_feed)"""

SOURCE_FRESHNESS = f"""
WITH {_FEED_TIMES},
names(table_name) AS (VALUES ('bronze_revenue'), ('bronze_delivery'), ('customer_cdc'), ('order_feed'))
SELECT table_name, count(arrived) AS row_count, min(happened) AS first_event, max(happened) AS last_event,
    max(arrived) AS last_arrival, count(*) FILTER (arrived > happened + INTERVAL 48 HOUR) AS late_rows
FROM names LEFT JOIN times USING (table_name) GROUP BY table_name"""

LOOKBACK_COVERAGE = f"""
WITH {_FEED_TIMES},
delays AS (
    SELECT table_name, CAST(greatest(date_diff('day', happened, arrived), 0) AS INT) AS days_late
    FROM times WHERE happened IS NOT NULL)
SELECT DISTINCT table_name, days_late, count(*) OVER (PARTITION BY table_name, days_late) AS row_count,
    cume_dist() OVER (PARTITION BY table_name ORDER BY days_late) AS share_arrived
FROM delays"""

_VALIDATED_ORDERS = """judged AS (
    SELECT *, coalesce(email LIKE '%@%', false) AS good_email, coalesce(shipping_fee >= 0, false) AS good_fee,
        coalesce(regexp_matches(pos_code, '[^ ]'), false) AS good_office
    FROM order_feed)"""

ORDER_QUALITY_COUNTS = f"""
WITH {_VALIDATED_ORDERS}
SELECT count(*) AS total_rows, count(*) FILTER (NOT good_email) AS err_email,
    count(*) FILTER (NOT good_fee) AS err_fee, count(*) FILTER (NOT good_office) AS err_pos,
    count(*) FILTER (good_email AND good_fee AND good_office) AS clean_records
FROM judged"""

ORDER_VALID_ROWS = f"""
WITH {_VALIDATED_ORDERS}
SELECT order_id, customer_id, email, shipping_fee, pos_code FROM judged
WHERE good_email AND good_fee AND good_office"""

_BUILD_STEPS = f"""steps AS (
    SELECT body, unnest(json_extract(body, '$.results[*]')) AS step,
        CASE WHEN (body ->> '$.args.full_refresh') = 'true' THEN 'FULL' ELSE 'INCREMENTAL' END AS load_type
    FROM (SELECT {json_object_or_null("document")} AS body FROM build_run_results))"""

BUILD_STEP_ROWS = f"""
WITH {_BUILD_STEPS}
SELECT body ->> '$.metadata.invocation_id' AS invocation_id, body ->> '$.metadata.generated_at' AS generated_at,
    load_type,
    CASE WHEN json_exists(step, '$.unique_id') THEN step ->> '$.unique_id' ELSE '' END AS unique_id,
    CASE WHEN json_exists(step, '$.status') THEN step ->> '$.status' ELSE '' END AS status,
    CASE WHEN json_exists(step, '$.message') THEN step ->> '$.message' ELSE '' END AS message,
    coalesce(CAST(step ->> '$.execution_time' AS DOUBLE), 0) AS execution_time_seconds,
    coalesce(CAST(step ->> '$.adapter_response.rows_affected' AS BIGINT), 0) AS rows_affected
FROM steps"""

BUILD_STEP_HEALTH = f"""
SELECT coalesce(unique_id, '') AS unique_id, load_type, count(*) AS runs,
    count(*) FILTER (status IN ('error', 'fail')) AS failures, avg(execution_time_seconds) AS mean_seconds,
    max(execution_time_seconds) AS max_seconds,
    CAST(coalesce(sum(rows_affected) FILTER (rows_affected > 0), 0) AS BIGINT) AS rows_affected
FROM ({BUILD_STEP_ROWS}) GROUP BY 1, 2"""

GOLD_TEST_RUN = f"""
WITH {REVENUE}, {DELIVERY}, {CUSTOMERS}, {SERVICES_WITH_SLA}, {OFFICES},
tested(table_name, row_id, names) AS (
    SELECT 'dim_service', service_id, ['unique'] FROM promised_services GROUP BY service_id HAVING count(*) > 1
    UNION ALL
    SELECT 'fact_revenue', shipment_id, [
        CASE WHEN revenue_amount < 0 OR weight_kg <= 0 THEN 'measures' END,
        CASE WHEN customer_id IS NULL THEN 'not_null:customer_id' END,
        CASE WHEN revenue_amount IS NULL THEN 'not_null:revenue_amount' END,
        CASE WHEN service_id IS NULL THEN 'not_null:service_id' END,
        {_orphan_check_sql("customer_id", "SELECT customer_id FROM customers")},
        {_orphan_check_sql("dest_pos_id", "SELECT pos_id FROM offices")},
        {_orphan_check_sql("origin_pos_id", "SELECT pos_id FROM offices")},
        {_orphan_check_sql("service_id", "SELECT service_id FROM services")}]
    FROM revenue
    UNION ALL
    SELECT 'fact_delivery_remuneration', shipment_id, [
        CASE WHEN delivery_fee > revenue_amount THEN 'fee_within_revenue' END,
        CASE WHEN delivery_fee IS NULL THEN 'not_null:delivery_fee' END,
        CASE WHEN delivery_pos_id IS NULL THEN 'not_null:delivery_pos_id' END,
        {_orphan_check_sql("delivery_pos_id", "SELECT pos_id FROM offices")},
        {_orphan_check_sql("service_id", "SELECT service_id FROM services")}]
    FROM delivery LEFT JOIN (SELECT shipment_id, revenue_amount FROM revenue) USING (shipment_id))
SELECT table_name, row_id, array_to_string(names, ',') AS failed_tests FROM tested WHERE failed_tests <> ''"""
