"""DuckDB SQL that computes the expected final results of the streaming queries over the complete feeds."""

from parcelhouse.plans.shared_sql import (
    CHANGES,
    IS_LATEST_CHANGE,
    LEDGER,
    PROFILES,
    loyalty_state,
)

STREAM_CHANGE_PREVIEW = """
SELECT customer_id, customer_name, tier, _change_type, _commit_version FROM customer_change_feed
WHERE _commit_version >= 0"""

STREAM_CHANGE_AUDIT = "SELECT * FROM customer_change_feed"

STREAM_BEFORE_AFTER_AUDIT = """
SELECT customer_id, _commit_version, _commit_timestamp,
    CASE WHEN leaving._change_type IS NULL THEN 'insert' WHEN entering._change_type IS NULL THEN 'delete'
        ELSE 'update' END AS operation,
    leaving.tier AS old_tier, entering.tier AS new_tier,
    leaving.credit_limit AS old_credit_limit, entering.credit_limit AS new_credit_limit
FROM (FROM customer_change_feed WHERE _change_type IN ('update_preimage', 'delete')) AS leaving
FULL JOIN (FROM customer_change_feed WHERE _change_type IN ('update_postimage', 'insert')) AS entering
    USING (customer_id, _commit_version, _commit_timestamp)
WHERE _commit_version >= 120"""

STREAM_CUSTOMER_REPLICA = f"""
WITH {loyalty_state("present")}
SELECT customer_id, customer_name, tier, city, credit_limit, created_at, _commit_version AS last_version
FROM present"""

STREAM_TIER_TOTALS = """
WITH signed AS (
    SELECT tier, city, CASE WHEN _change_type IN ('delete', 'update_preimage') THEN -1 ELSE 1 END AS direction,
        CAST(CAST(coalesce(credit_limit, 0) AS VARCHAR) AS DECIMAL(28, 2)) AS credit
    FROM customer_change_feed)
SELECT tier, city, CAST(sum(direction) AS BIGINT) AS customers,
    CAST(sum(direction * credit) AS DECIMAL(28, 2)) AS total_credit
FROM signed GROUP BY ALL HAVING sum(direction) <> 0"""

STREAM_CDC_CURRENT_VALUES = f"""
WITH {CHANGES}
SELECT customer_id, customer_name, address, credit_limit, cdc_timestamp AS updated_at, cdc_scn
FROM changes QUALIFY {IS_LATEST_CHANGE} AND cdc_op <> 'D'"""

STREAM_PROFILE_INGEST = f"""
WITH {PROFILES}
SELECT CAST(ingest_timestamp AS DATE) AS ingest_date, count(*) FILTER (is_valid) AS valid_messages,
    count(*) FILTER (NOT is_valid) AS quarantined_messages
FROM judged GROUP BY ALL"""

STREAM_DAILY_MARGIN = f"""
WITH {LEDGER}
SELECT CAST(created_at AS DATE) AS created_date, service_id, count(*) AS shipments,
    CAST(sum(billed) AS DECIMAL(28, 2)) AS revenue, CAST(sum(paid) AS DECIMAL(28, 2)) AS cost,
    CAST(sum(gain) AS DECIMAL(28, 2)) AS profit
FROM ledger GROUP BY ALL"""
