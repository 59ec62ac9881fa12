"""DuckDB reference SQL for the change feed queries."""

from parcelhouse.plans.shared_sql import loyalty_state

_TABLE_COLUMNS = "customer_id, customer_name, tier, city, credit_limit, created_at"

VERSIONED_TABLE_CHANGES = """
WITH members AS (
    SELECT *, coalesce(tier = 'PLUS' AND credit_limit >= 5000000, false) AS is_promoted
    FROM customer_change_feed WHERE _change_type = 'insert'
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY _commit_version) = 1)
SELECT customer_id, customer_name, tier, credit_limit, _change_type, least(_commit_version, 1) AS _commit_version
FROM members
UNION ALL SELECT customer_id, customer_name, tier, credit_limit, 'update_preimage', 2 FROM members WHERE is_promoted
UNION ALL SELECT customer_id, customer_name, 'PRIME', 2 * credit_limit, 'update_postimage', 2
FROM members WHERE is_promoted
UNION ALL SELECT customer_id, customer_name, tier, credit_limit, 'delete', 3
FROM members WHERE credit_limit < 1000000"""

CHANGE_FEED_RANGE = """
SELECT * FROM customer_change_feed WHERE _commit_version BETWEEN 1 AND 120 ORDER BY _commit_version, customer_id"""

CHANGE_UPDATE_AUDIT = """
SELECT customer_id, tier, credit_limit, _change_type, _commit_version FROM customer_change_feed
WHERE _commit_version >= 1 AND starts_with(_change_type, 'update_')"""

STATE_AT_VERSION = f"WITH {loyalty_state('past', '_commit_version <= 120')} SELECT {_TABLE_COLUMNS} FROM past"

_BY_MARCH = "_commit_timestamp <= TIMESTAMP '2026-03-01'"

STATE_AT_TIME = (
    f"WITH {loyalty_state('past', _BY_MARCH)} SELECT {_TABLE_COLUMNS} FROM past"
)

NET_CHANGES_SINCE_VERSION = f"""
WITH {loyalty_state("past", "_commit_version <= 120")}, {loyalty_state("present")}
SELECT *, CASE WHEN customer_id IN (SELECT customer_id FROM past) THEN 'update_postimage' ELSE 'insert' END
    AS _change_type
FROM (SELECT {_TABLE_COLUMNS} FROM present EXCEPT SELECT {_TABLE_COLUMNS} FROM past)
UNION ALL
SELECT *, CASE WHEN customer_id IN (SELECT customer_id FROM present) THEN 'update_preimage' ELSE 'delete' END
FROM (SELECT {_TABLE_COLUMNS} FROM past EXCEPT SELECT {_TABLE_COLUMNS} FROM present)"""

COMMIT_HISTORY_SUMMARY = """
SELECT _commit_version AS commit_version, max(_commit_timestamp) AS committed_at,
    CASE WHEN count(DISTINCT left(_change_type, 6)) = 1 THEN upper(min(left(_change_type, 6))) ELSE 'MERGE' END
        AS operation,
    count(*) FILTER (_change_type = 'insert') AS rows_inserted,
    count(*) FILTER (_change_type = 'update_postimage') AS rows_updated,
    count(*) FILTER (_change_type = 'delete') AS rows_deleted
FROM customer_change_feed GROUP BY _commit_version"""

CHANGE_FEED_HISTORY = """
SELECT customer_id, customer_name, tier, credit_limit, _commit_timestamp AS valid_from,
    lead(_commit_timestamp) OVER (PARTITION BY customer_id ORDER BY _commit_version, _change_type) AS valid_to,
    valid_to IS NULL AS is_current
FROM customer_change_feed WHERE _change_type <> 'update_preimage' QUALIFY _change_type <> 'delete'"""

CHANGE_FEED_RETENTION = f"""
WITH {loyalty_state("base", "_commit_version <= 180")}
SELECT * FROM customer_change_feed WHERE _commit_version > 180
UNION ALL
SELECT {_TABLE_COLUMNS}, 'insert', 180,
    (SELECT max(_commit_timestamp) FROM customer_change_feed WHERE _commit_version <= 180)
FROM base"""

CUSTOMER_ERASURE = f"""
WITH {loyalty_state("present")} SELECT * FROM customer_change_feed SEMI JOIN present USING (customer_id)"""

_DIFFERENCES = ", ".join(
    f"CASE WHEN checked.{name} IS DISTINCT FROM earlier.{name} THEN '{name}' END"
    for name in _TABLE_COLUMNS.split(", ")[1:]
)

CHANGE_FEED_CONTINUITY_CHECK = f"""
WITH images AS (
    SELECT 'customer_change_feed' AS table_name, * FROM customer_change_feed
    UNION SELECT 'partner_change_feed', * FROM partner_change_feed),
compared AS (
    SELECT checked.table_name, checked.customer_id, checked._commit_version, checked._change_type,
        earlier._commit_version AS previous_version, coalesce(earlier._change_type <> 'delete', false) AS is_live,
        nullif(concat_ws(',', {_DIFFERENCES}), '') AS differences
    FROM (FROM images WHERE _change_type <> 'update_postimage') AS checked
    ASOF LEFT JOIN (FROM images WHERE _change_type <> 'update_preimage') AS earlier
        ON checked.table_name = earlier.table_name AND checked.customer_id = earlier.customer_id
        AND checked._commit_version > earlier._commit_version)
SELECT table_name, customer_id, _commit_version, _change_type,
    CASE WHEN _change_type = 'insert' THEN 'already_present' WHEN is_live THEN 'values_differ'
        ELSE 'not_present' END AS issue,
    previous_version, CASE WHEN issue = 'values_differ' THEN differences END AS differing_columns
FROM compared WHERE CASE WHEN _change_type = 'insert' THEN is_live ELSE NOT is_live OR differences IS NOT NULL END"""
