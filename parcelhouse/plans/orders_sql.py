"""DuckDB reference SQL for the order queries."""

from parcelhouse.plans.shared_sql import (
    CHANGES,
    CURRENT_ORDERS,
    IS_LATEST_CHANGE,
    IS_LATEST_VERSION,
    loyalty_state,
)


def _load_cutoff_sql(ingestion_column: str) -> str:
    return f"""CASE
        WHEN {ingestion_column} <= TIMESTAMP '2026-02-01' THEN TIMESTAMP '2026-02-01'
        WHEN {ingestion_column} <= TIMESTAMP '2026-03-01' THEN TIMESTAMP '2026-03-01'
        ELSE TIMESTAMP '2026-05-01' END"""


_KNOWN_CUSTOMERS = f"""{CHANGES}, known AS (
    SELECT customer_id, min(ingested_at) AS known_since FROM changes WHERE cdc_op <> 'D' GROUP BY customer_id)"""

GOLD_CUSTOMER_UPSERT = f"""
WITH {CHANGES}
SELECT md5(customer_id) AS customer_dim_key, customer_id, customer_name, address, credit_limit,
    ingested_at AS effective_date, {_load_cutoff_sql("ingested_at")} AS _gold_inserted_at
FROM changes WHERE cdc_op <> 'D' AND ingested_at <= TIMESTAMP '2026-05-01'
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY ingested_at DESC, cdc_scn DESC) = 1"""

GOLD_ORDERS_UPSERT = f"""
WITH {_KNOWN_CUSTOMERS},
loaded AS (
    SELECT *, {_load_cutoff_sql("_ingested_at")} AS _gold_inserted_at FROM order_feed
    WHERE _ingested_at <= TIMESTAMP '2026-05-01' QUALIFY {IS_LATEST_VERSION})
SELECT order_id,
    md5(CASE WHEN known_since <= _gold_inserted_at THEN customer_id ELSE 'UNKNOWN' END) AS customer_dim_key,
    CAST(strftime(order_timestamp, '%Y%m%d') AS INT) AS date_key, order_amount, order_status, order_timestamp,
    _gold_inserted_at
FROM loaded LEFT JOIN known USING (customer_id)"""

CDC_TO_GOLD_RUN = f"""
WITH {CHANGES},
runs(cutoff) AS (VALUES (TIMESTAMP '2026-02-01'), (TIMESTAMP '2026-03-01'), (TIMESTAMP '2026-05-01')),
alive AS (
    SELECT cutoff AS alive_at, customer_id FROM runs JOIN changes ON cdc_timestamp <= cutoff
    QUALIFY row_number() OVER (PARTITION BY cutoff, customer_id ORDER BY cdc_timestamp DESC, cdc_scn DESC) = 1
        AND cdc_op <> 'D'),
members AS (SELECT customer_id, min(alive_at) AS member_since FROM alive GROUP BY customer_id),
facts AS (
    SELECT cutoff AS held_at, coalesce(member_since <= {_load_cutoff_sql("_ingested_at")}, false) AS is_known
    FROM runs JOIN order_feed ON _ingested_at <= cutoff LEFT JOIN members USING (customer_id)
    QUALIFY row_number() OVER (PARTITION BY cutoff, order_id ORDER BY _ingested_at DESC) = 1)
SELECT cutoff,
    (SELECT count(*) FROM alive WHERE alive_at = cutoff) AS value_rows,
    (SELECT count(*) FROM members WHERE member_since <= cutoff) AS dimension_rows,
    (SELECT count(*) FROM facts WHERE held_at = cutoff) AS fact_rows,
    (SELECT count(*) FROM facts WHERE held_at = cutoff AND NOT is_known) AS unknown_orders
FROM runs"""

UNKNOWN_MEMBER_REPAIR = f"""
WITH {_KNOWN_CUSTOMERS}, {CURRENT_ORDERS}
SELECT order_id, customer_id, known_since IS NOT NULL AS repaired,
    md5(CASE WHEN repaired THEN customer_id ELSE 'UNKNOWN' END) AS customer_dim_key
FROM current_orders LEFT JOIN known USING (customer_id) WHERE known_since IS NULL OR known_since > _ingested_at"""

SERVING_STAGED_UPSERT = f"""
WITH {CURRENT_ORDERS} SELECT order_id, customer_id, order_amount, order_status, order_timestamp FROM current_orders"""

ORDER_STAR_PUBLISH_RUN = f"""
WITH {CHANGES},
runs(previous, cutoff) AS (
    VALUES (TIMESTAMP '-infinity', TIMESTAMP '2026-02-01'), (TIMESTAMP '2026-02-01', TIMESTAMP '2026-03-01'),
        (TIMESTAMP '2026-03-01', TIMESTAMP '2026-05-01')),
arrivals(table_name, id, arrived, turn, measure) AS (
    SELECT 'dim_customer', customer_id, ingested_at, cdc_scn, credit_limit FROM changes WHERE cdc_op <> 'D'
    UNION ALL SELECT 'fact_orders', order_id, _ingested_at, 0, order_amount FROM order_feed),
served AS (
    SELECT cutoff, table_name, max(arrived) > previous AS is_sent, min(arrived) <= previous AS was_there,
        last(measure ORDER BY arrived, turn) AS measure
    FROM runs JOIN arrivals ON arrived <= cutoff GROUP BY previous, cutoff, table_name, id)
SELECT cutoff, table_name, count(*) FILTER (is_sent) AS staged_rows,
    count(*) FILTER (is_sent AND was_there) AS replaced_rows, count(is_sent) AS serving_rows,
    coalesce(sum(measure), 0) AS control_total
FROM (SELECT cutoff, unnest(['dim_customer', 'fact_orders']) AS table_name FROM runs)
LEFT JOIN served USING (cutoff, table_name) GROUP BY cutoff, table_name"""

CONDITIONAL_MERGE = f"""
WITH held AS (SELECT * FROM order_feed WHERE _ingested_at <= TIMESTAMP '2026-03-01' QUALIFY {IS_LATEST_VERSION}),
sent AS (SELECT * FROM order_feed WHERE _ingested_at > TIMESTAMP '2026-03-01' QUALIFY {IS_LATEST_VERSION}),
decided AS (
    SELECT order_id, held, sent, CASE
        WHEN held._ingested_at IS NULL THEN CASE WHEN sent.order_status <> 'VOIDED' THEN 'inserted' END
        WHEN sent.order_status = 'VOIDED' THEN NULL
        WHEN sent.order_amount < held.order_amount THEN 'repriced'
        WHEN sent.order_status = 'FULFILLED' THEN 'closed'
        ELSE 'kept' END AS action
    FROM held FULL JOIN sent USING (order_id))
SELECT order_id,
    CASE WHEN action IN ('inserted', 'repriced') THEN sent.order_amount ELSE held.order_amount END AS order_amount,
    CASE WHEN action = 'kept' THEN held.order_status ELSE sent.order_status END AS order_status, action
FROM decided WHERE action IS NOT NULL"""

ORDER_STATUS_INSERT_MISSING = """
WITH entries AS (SELECT order_id, order_status, order_amount, _ingested_at AS first_seen_at FROM order_feed),
first_batch AS (
    SELECT * FROM entries WHERE first_seen_at <= TIMESTAMP '2026-03-01'
    QUALIFY row_number() OVER (PARTITION BY order_id, order_status ORDER BY first_seen_at) = 1),
second_batch AS (
    SELECT * FROM entries WHERE first_seen_at > TIMESTAMP '2026-02-01'
    QUALIFY row_number() OVER (PARTITION BY order_id, order_status ORDER BY first_seen_at) = 1)
SELECT * FROM first_batch
UNION ALL SELECT * FROM second_batch ANTI JOIN first_batch USING (order_id, order_status)"""

ORDERS_REPLACING_VIEW = f"""
WITH {CURRENT_ORDERS}
SELECT order_id, customer_id, order_amount, order_status, order_timestamp, _ingested_at FROM current_orders"""

ORDER_CURRENCY_BLACKLIST = """
SELECT order_id, customer_id, currency, order_amount,
    order_amount * CASE currency WHEN 'USD' THEN 25450 WHEN 'EUR' THEN 27300 WHEN 'JPY' THEN 168
        WHEN 'GBP' THEN 32500 WHEN 'SGD' THEN 18900 ELSE 1 END AS amount_vnd,
    coalesce(customer_id IN (SELECT customer_id FROM customer_change_feed WHERE tier = 'BLOCKED'), false) AS is_fraud
FROM order_feed"""

ORDER_COUNTRY_LABELS = """
SELECT order_id, country_code,
    CASE country_code WHEN 'VN' THEN 'Việt Nam' WHEN 'US' THEN 'Hoa Kỳ' WHEN 'JP' THEN 'Nhật Bản'
        WHEN 'KR' THEN 'Hàn Quốc' ELSE 'Unknown' END AS country_name
FROM order_feed"""

ORDERS_WITH_LOYALTY_TIER = f"""
WITH {loyalty_state("members")}
SELECT order_id, customer_id, order_amount, tier FROM order_feed LEFT JOIN members USING (customer_id)"""

ORDERS_CREDIT_AS_OF = f"""
WITH {CHANGES}, {CURRENT_ORDERS},
settled AS (SELECT * FROM changes QUALIFY cdc_scn = max(cdc_scn) OVER (PARTITION BY customer_id, cdc_timestamp))
SELECT order_id, current_orders.customer_id, order_timestamp, CASE WHEN cdc_op <> 'D' THEN address END AS address,
    CASE WHEN cdc_op <> 'D' THEN credit_limit END AS credit_limit,
    CASE WHEN cdc_op <> 'D' THEN cdc_timestamp END AS valid_from
FROM current_orders ASOF LEFT JOIN settled
    ON current_orders.customer_id = settled.customer_id AND order_timestamp >= cdc_timestamp"""

DELETED_CUSTOMER_ORDERS = f"""
WITH {CHANGES}, {CURRENT_ORDERS},
deleted AS (SELECT customer_id, cdc_timestamp AS deleted_at FROM changes QUALIFY {IS_LATEST_CHANGE} AND cdc_op = 'D'),
last_known AS (SELECT customer_id, customer_name, address FROM changes WHERE cdc_op <> 'D' QUALIFY {IS_LATEST_CHANGE})
SELECT customer_id, customer_name, address, deleted_at, count(*) AS order_count,
    count(*) FILTER (order_timestamp > deleted_at) AS orders_after_deletion
FROM deleted JOIN current_orders USING (customer_id) LEFT JOIN last_known USING (customer_id) GROUP BY ALL"""
