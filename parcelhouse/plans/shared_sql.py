"""DuckDB common table expressions (CTEs) shared by multiple queries."""


def revenue_rows(name: str = "revenue", seen: str = "true") -> str:
    """Build a CTE that cleans and deduplicates the raw revenue rows matching the ``seen`` predicate."""
    return f"""{name} AS (
        SELECT * FROM (
            SELECT upper(trim(shipment_id, ' ')) AS shipment_id, upper(trim(customer_id, ' ')) AS customer_id,
                upper(trim(service_id, ' ')) AS service_id, upper(trim(origin_pos_id, ' ')) AS origin_pos_id,
                upper(trim(dest_pos_id, ' ')) AS dest_pos_id, revenue_amount, weight_kg, created_at, partition_ym
            FROM bronze_revenue WHERE shipment_id IS NOT NULL AND created_at IS NOT NULL AND {seen})
        QUALIFY row_number() OVER (
            PARTITION BY shipment_id
            ORDER BY created_at DESC, customer_id DESC, service_id DESC, origin_pos_id DESC, dest_pos_id DESC,
                revenue_amount DESC, weight_kg DESC, partition_ym DESC) = 1)"""


def delivery_rows(name: str = "delivery", seen: str = "true") -> str:
    """Build a CTE that cleans and deduplicates the raw delivery rows matching the ``seen`` predicate."""
    return f"""{name} AS (
        SELECT * FROM (
            SELECT upper(trim(shipment_id, ' ')) AS shipment_id,
                upper(trim(delivery_pos_id, ' ')) AS delivery_pos_id, upper(trim(service_id, ' ')) AS service_id,
                delivery_fee, delivered_at, partition_ym
            FROM bronze_delivery WHERE shipment_id IS NOT NULL AND delivered_at IS NOT NULL AND {seen})
        QUALIFY row_number() OVER (
            PARTITION BY shipment_id
            ORDER BY delivered_at DESC, delivery_pos_id DESC, service_id DESC, delivery_fee DESC,
                partition_ym DESC) = 1)"""


def json_object_or_null(expr: str) -> str:
    """Build a SQL expression that returns ``expr`` if it is a valid JSON object and NULL otherwise."""
    return f"CASE WHEN json_valid({expr}) THEN CASE WHEN json_type({expr}) = 'OBJECT' THEN {expr} END END"


def loyalty_state(name: str, seen: str = "true") -> str:
    """Build a CTE of the latest row image per customer among changes matching ``seen``, excluding deleted customers."""
    return f"""{name} AS (
        SELECT * FROM customer_change_feed WHERE _change_type <> 'update_preimage' AND {seen}
        QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY _commit_version DESC, _change_type DESC) = 1
            AND _change_type <> 'delete')"""


REVENUE = revenue_rows()
DELIVERY = delivery_rows()

CUSTOMER_EXTRACTS = """extracts AS (
    SELECT * FROM (
        SELECT upper(trim(customer_id, ' ')) AS customer_id, trim(customer_name, ' ') AS customer_name,
            upper(trim(customer_type, ' ')) AS customer_type, extract_date
        FROM bronze_customers WHERE customer_id IS NOT NULL)
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, extract_date ORDER BY customer_name DESC, customer_type DESC) = 1)"""

CUSTOMERS = f"""{CUSTOMER_EXTRACTS}, customers AS (
    SELECT * EXCLUDE (extract_date) FROM extracts
    WHERE extract_date = (SELECT max(extract_date) FROM bronze_customers))"""

SERVICES = """services AS (
    SELECT * FROM (
        SELECT upper(trim(service_id, ' ')) AS service_id, trim(service_name, ' ') AS service_name,
            trim(service_group, ' ') AS service_group
        FROM bronze_services WHERE service_id IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY service_id ORDER BY service_name DESC, service_group DESC) = 1)"""

OFFICES = """offices AS (
    SELECT * FROM (
        SELECT upper(trim(pos_id, ' ')) AS pos_id, trim(pos_name, ' ') AS pos_name,
            trim(province, ' ') AS province, trim(region, ' ') AS region
        FROM bronze_pos_locations WHERE pos_id IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY pos_id ORDER BY pos_name DESC, province DESC, region DESC) = 1)"""

SERVICES_WITH_SLA = f"""{SERVICES}, promised_services AS (
    SELECT services.*, left(coalesce(service_category, 'Khac'), 50) AS service_category,
        coalesce(max_delivery_hours, 48) AS max_delivery_hours, coalesce(penalty_rate, 0) AS penalty_rate
    FROM services LEFT JOIN service_sla ON services.service_id = service_sla.service_id)"""

CALENDAR = """calendar AS (
    SELECT CAST(day AS DATE) AS date_id
    FROM generate_series(DATE '2024-01-01', DATE '2026-12-31', INTERVAL 1 DAY) AS days(day))"""

LEDGER = f"""{REVENUE}, {DELIVERY}, ledger AS (
    SELECT revenue.*, coalesce(revenue_amount, 0) AS billed, coalesce(delivery_fee, 0) AS paid,
        CAST(billed AS DECIMAL(28, 2)) - paid AS gain
    FROM revenue LEFT JOIN delivery ON revenue.shipment_id = delivery.shipment_id)"""

CHANGES = """changes AS (
    SELECT DISTINCT * REPLACE (upper(cdc_op) AS cdc_op) FROM customer_cdc WHERE upper(cdc_op) IN ('I', 'U', 'D'))"""

IS_LATEST_CHANGE = "row_number() OVER (PARTITION BY customer_id ORDER BY cdc_timestamp DESC, cdc_scn DESC) = 1"

IS_LATEST_VERSION = (
    "row_number() OVER (PARTITION BY order_id ORDER BY _ingested_at DESC) = 1"
)

CURRENT_ORDERS = (
    f"current_orders AS (SELECT * FROM order_feed QUALIFY {IS_LATEST_VERSION})"
)

PROFILES = f"""judged AS (
    SELECT kafka_offset, ingest_timestamp, raw_payload, body ->> 'customer_id' AS customer_id,
        body ->> 'customer_name' AS customer_name, body ->> 'city' AS city, body ->> 'tax_code' AS tax_code,
        CASE WHEN json_type(body, 'loyalty_points') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(body ->> 'loyalty_points' AS BIGINT) END AS loyalty_points,
        customer_id IS NOT NULL AND (loyalty_points IS NOT NULL OR (body ->> 'loyalty_points') IS NULL) AS is_valid
    FROM (SELECT DISTINCT *, {json_object_or_null("raw_payload")} AS body FROM profile_messages)),
profiles AS (SELECT * FROM judged WHERE is_valid)"""
