"""DuckDB reference SQL for the expected results of the mart queries."""

from collections.abc import Callable

from parcelhouse.plans.shared_sql import (
    CALENDAR,
    CUSTOMERS,
    DELIVERY,
    OFFICES,
    SERVICES_WITH_SLA,
    REVENUE,
    SERVICES,
    delivery_rows,
    revenue_rows,
)

_BY_MAY = "ingested_at <= TIMESTAMP '2026-05-01 05:00:00'"
_BY_AUGUST = "ingested_at <= TIMESTAMP '2026-08-01 05:00:00'"


def _incremental_fact_sql(
    name: str,
    build_clean_cte: Callable[[str, str], str],
    time_col: str,
    run_filters: list[str],
) -> str:
    """Build CTEs for a fact table with one run per filter: an initial load, then upserts within the lookback window."""
    ctes = [build_clean_cte(f"{name}_0", run_filters[0])]
    for run_index, run_filter in enumerate(run_filters[1:], 1):
        previous_cte = f"{name}_{run_index - 1}"
        batch_cte = f"{name}_due_{run_index}"
        ctes += [
            build_clean_cte(f"{name}_seen_{run_index}", run_filter),
            f"""{batch_cte} AS (
                SELECT * FROM {name}_seen_{run_index} WHERE CAST({time_col} AS DATE) >= (
                    SELECT coalesce(CAST(max({time_col}) AS DATE) - 2, DATE '1900-01-01') FROM {previous_cte}))""",
            f"""{name}_{run_index} AS (
                SELECT * FROM {previous_cte} ANTI JOIN {batch_cte} USING (shipment_id) UNION ALL SELECT * FROM {batch_cte})""",
        ]
    return ", ".join(
        [*ctes, f"{name} AS (SELECT * FROM {name}_{len(run_filters) - 1})"]
    )


BRONZE_PRICED_LOAD = """
SELECT shipment_id, service_id, dest_pos_id AS delivery_pos_id,
    TRY_CAST(
        CASE service_id WHEN 'SVC_RAPID' THEN 30000 WHEN 'SVC_BASIC' THEN 20000 ELSE 50000 END
        + 5000 * TRY_CAST(CAST(weight_kg AS VARCHAR) AS DECIMAL(33, 19)) AS DECIMAL(18, 2)) AS revenue_amount,
    CAST(
        CASE WHEN starts_with(dest_pos_id, 'PO_KE') THEN 10000 WHEN starts_with(dest_pos_id, 'PO_SUL') THEN 12000
        ELSE 15000 END AS DECIMAL(18, 2)) AS delivery_fee,
    strftime(created_at, '%Y-%m') AS partition_ym
FROM bronze_revenue"""

BRONZE_TO_SILVER_JOB = """
WITH raw(table_name, id, is_timed) AS (
    SELECT 'silver_customers', customer_id, true FROM bronze_customers
    WHERE extract_date = (SELECT max(extract_date) FROM bronze_customers)
    UNION ALL SELECT 'silver_services', service_id, true FROM bronze_services
    UNION ALL SELECT 'silver_pos_locations', pos_id, true FROM bronze_pos_locations
    UNION ALL SELECT 'silver_revenue', shipment_id, created_at IS NOT NULL FROM bronze_revenue
    UNION ALL SELECT 'silver_delivery', shipment_id, delivered_at IS NOT NULL FROM bronze_delivery),
names(table_name) AS (
    VALUES ('silver_customers'), ('silver_services'), ('silver_pos_locations'), ('silver_revenue'),
        ('silver_delivery')),
counts AS (
    SELECT table_name, count(is_timed) AS rows_read, count(id) FILTER (is_timed) AS accepted,
        count(DISTINCT upper(trim(id, ' '))) FILTER (is_timed) AS rows_written
    FROM names LEFT JOIN raw USING (table_name) GROUP BY table_name)
SELECT table_name, rows_read, rows_read - accepted AS rows_rejected, accepted - rows_written AS rows_superseded,
    rows_written
FROM counts"""

SILVER_REVENUE_LOAD = f"WITH {REVENUE} SELECT * FROM revenue"

SILVER_DELIVERY_LOAD = f"WITH {DELIVERY} SELECT * FROM delivery"

DIM_CUSTOMER_BUILD = f"WITH {CUSTOMERS} SELECT * FROM customers"

DIM_POS_LOCATION_BUILD = f"WITH {OFFICES} SELECT * FROM offices"

DIM_SERVICE_BUILD = f"WITH {SERVICES_WITH_SLA} SELECT * FROM promised_services"

DIM_DATE_DAILY_VOLUME = f"""
WITH {REVENUE}, {CALENDAR}
SELECT date_id, CAST(year(date_id) AS INT) AS year, CAST(month(date_id) AS INT) AS month,
    CAST(day(date_id) AS INT) AS day, CAST(quarter(date_id) AS INT) AS quarter,
    CAST(dayofweek(date_id) + 1 AS INT) AS day_of_week, isodow(date_id) >= 6 AS is_weekend,
    count(shipment_id) AS shipments
FROM calendar LEFT JOIN revenue ON date_id = CAST(created_at AS DATE) GROUP BY date_id"""

FACT_REVENUE_INCREMENTAL = f"""
WITH {_incremental_fact_sql("fact", revenue_rows, "created_at", [_BY_MAY, _BY_AUGUST, "true"])}
SELECT * EXCLUDE (created_at, partition_ym), CAST(created_at AS DATE) AS created_date FROM fact"""

FACT_DELIVERY_INCREMENTAL = f"""
WITH {_incremental_fact_sql("fact", delivery_rows, "delivered_at", [_BY_MAY, _BY_AUGUST, "true"])}
SELECT * EXCLUDE (delivered_at, partition_ym), CAST(delivered_at AS DATE) AS delivered_date FROM fact"""

LOOKBACK_RECONCILIATION = f"""
WITH {REVENUE}, {revenue_rows("held", _BY_MAY)}
SELECT shipment_id, CASE WHEN held.created_at IS NULL THEN 'missing' ELSE 'stale' END AS issue,
    CAST(revenue.created_at AS DATE) AS created_date, revenue.revenue_amount, held.revenue_amount AS stored_revenue
FROM revenue LEFT JOIN held USING (shipment_id)
WHERE created_date < (SELECT coalesce(CAST(max(created_at) AS DATE) - 2, DATE '1900-01-01') FROM held)
    AND (revenue.revenue_amount IS DISTINCT FROM held.revenue_amount
        OR created_date IS DISTINCT FROM CAST(held.created_at AS DATE))"""

GOLD_STAR_FULL_REFRESH = f"""
WITH {REVENUE}, {DELIVERY}, {CUSTOMERS}, {SERVICES}, {OFFICES}
SELECT revenue.shipment_id, revenue_amount, CAST(created_at AS DATE) AS created_date,
    CASE WHEN year(created_at) BETWEEN 2024 AND 2026 THEN CAST(quarter(created_at) AS INT) END AS quarter,
    customer_type, service_name, origin.province AS origin_province, dest.province AS dest_province,
    delivery_fee, CAST(delivered_at AS DATE) AS delivered_date
FROM revenue
LEFT JOIN delivery ON revenue.shipment_id = delivery.shipment_id
LEFT JOIN customers ON revenue.customer_id = customers.customer_id
LEFT JOIN services ON revenue.service_id = services.service_id
LEFT JOIN offices AS origin ON origin_pos_id = origin.pos_id
LEFT JOIN offices AS dest ON dest_pos_id = dest.pos_id"""

MONTHLY_REVENUE_FROM_STAR = f"""
WITH {REVENUE}, {SERVICES_WITH_SLA}
SELECT CAST(year(created_at) AS INT) AS year, CAST(month(created_at) AS INT) AS month, service_category,
    count(*) AS shipments, CAST(sum(revenue_amount) AS DECIMAL(28, 2)) AS revenue
FROM revenue JOIN promised_services USING (service_id) WHERE year(created_at) BETWEEN 2024 AND 2026
GROUP BY 1, 2, 3 ORDER BY 1 DESC, 2 DESC, 3"""

DAILY_MART_RUN = f"""
WITH {CUSTOMERS}, {SERVICES_WITH_SLA}, {OFFICES}, {CALENDAR},
    {_incremental_fact_sql("bills", revenue_rows, "created_at", [_BY_AUGUST, "true"])},
    {_incremental_fact_sql("fees", delivery_rows, "delivered_at", [_BY_AUGUST, "true"])}
SELECT 'fact_revenue' AS table_name, count(*) AS row_count,
    CAST(sum(revenue_amount) AS DECIMAL(28, 2)) AS amount_total, CAST(max(created_at) AS DATE) AS last_date
FROM bills
UNION ALL SELECT 'fact_delivery_remuneration', count(*), CAST(sum(delivery_fee) AS DECIMAL(28, 2)),
    CAST(max(delivered_at) AS DATE) FROM fees
UNION ALL SELECT 'dim_customer', count(*), NULL, NULL FROM customers
UNION ALL SELECT 'dim_service', count(*), NULL, NULL FROM promised_services
UNION ALL SELECT 'dim_pos_location', count(*), NULL, NULL FROM offices
UNION ALL SELECT 'dim_date', count(*), NULL, NULL FROM calendar"""

FACT_MONTH_BACKFILL = f"""
WITH {REVENUE}, {revenue_rows("held", _BY_MAY)},
due AS (
    SELECT shipment_id FROM (FROM revenue UNION ALL FROM held)
    WHERE created_at >= DATE '2026-03-01' AND created_at < DATE '2026-05-01'),
fact AS (
    SELECT *, true AS backfilled FROM revenue SEMI JOIN due USING (shipment_id)
    UNION ALL SELECT *, false FROM held ANTI JOIN due USING (shipment_id))
SELECT * EXCLUDE (created_at, partition_ym, backfilled), CAST(created_at AS DATE) AS created_date, backfilled
FROM fact"""

# Maps each bronze table to (silver CTE, gold table name, gold CTE, space-separated ID columns).
_LINEAGES = {
    "customers": ("customers", "dim_customer", "customers", "customer_id"),
    "services": ("services", "dim_service", "promised_services", "service_id"),
    "pos_locations": ("offices", "dim_pos_location", "offices", "pos_id"),
    "revenue": (
        "revenue",
        "fact_revenue",
        "revenue",
        "shipment_id customer_id service_id origin_pos_id dest_pos_id",
    ),
    "delivery": (
        "delivery",
        "fact_delivery_remuneration",
        "delivery",
        "shipment_id delivery_pos_id service_id",
    ),
}


def _id_counts_sql(layer: str, table_name: str, relation: str, column: str) -> str:
    return f"""
    SELECT '{layer}' AS layer, '{table_name}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
        count(*) - count({column}) AS null_ids, count(DISTINCT {column}) AS distinct_ids FROM {relation}"""


_ID_COUNTS_BY_LAYER = " UNION ALL ".join(
    _id_counts_sql(*table_spec, column)
    for name, (silver_cte, *gold_spec, id_columns) in _LINEAGES.items()
    for table_spec in [
        ("bronze", *[f"bronze_{name}"] * 2),
        ("silver", f"silver_{name}", silver_cte),
        ("gold", *gold_spec),
    ]
    for column in id_columns.split()
)

CATALOG_MART_RUN = f"""
WITH {REVENUE}, {DELIVERY}, {CUSTOMERS}, {SERVICES_WITH_SLA}, {OFFICES}, {CALENDAR}
{_ID_COUNTS_BY_LAYER} UNION ALL {_id_counts_sql("gold", "dim_date", "calendar", "date_id")}"""
