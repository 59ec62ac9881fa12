"""DuckDB reference SQL for the expected results of the customer queries."""

from parcelhouse.plans.shared_sql import (
    CHANGES,
    CUSTOMER_EXTRACTS,
    IS_LATEST_CHANGE,
    json_object_or_null,
)

_BY_APRIL = "cdc_timestamp <= TIMESTAMP '2026-04-01'"

_LOAD_CUTOFF = """CASE
    WHEN cdc_timestamp <= TIMESTAMP '2026-02-01' THEN TIMESTAMP '2026-02-01'
    WHEN cdc_timestamp <= TIMESTAMP '2026-03-01' THEN TIMESTAMP '2026-03-01'
    ELSE TIMESTAMP '2026-04-01' END"""

_DEDUPED_CHANGES = f"""{CHANGES}, settled AS (
    SELECT * FROM changes QUALIFY cdc_scn = max(cdc_scn) OVER (PARTITION BY customer_id, cdc_timestamp))"""

_VERSION_COLUMNS = """customer_id, customer_name, address, credit_limit, cdc_timestamp AS valid_from,
    lead(cdc_timestamp) OVER (PARTITION BY customer_id ORDER BY cdc_timestamp) AS valid_to,
    valid_to IS NULL AS is_current"""

CDC_CURRENT_VALUE_LOAD = f"""
WITH {CHANGES}
SELECT customer_id, customer_name, address, credit_limit, cdc_timestamp AS updated_at,
    {_LOAD_CUTOFF} AS _ingest_at
FROM changes WHERE {_BY_APRIL} QUALIFY {IS_LATEST_CHANGE} AND cdc_op <> 'D'"""

CDC_HISTORY_LOAD = f"""
WITH {_DEDUPED_CHANGES}
SELECT {_VERSION_COLUMNS}, {_LOAD_CUTOFF} AS _inserted_at FROM settled WHERE {_BY_APRIL} QUALIFY cdc_op <> 'D'"""

CDC_LATE_EVENT_REPAIR = f"WITH {_DEDUPED_CHANGES} SELECT {_VERSION_COLUMNS} FROM settled QUALIFY cdc_op <> 'D'"

CDC_WATERMARK_SYNC = f"""
WITH {_DEDUPED_CHANGES},
runs(cutoff, window_start) AS (
    VALUES (TIMESTAMP '2026-02-01', NULL), (TIMESTAMP '2026-03-01', TIMESTAMP '2026-02-01'),
        (TIMESTAMP '2026-04-01', TIMESTAMP '2026-03-01')),
loaded AS (SELECT *, {_LOAD_CUTOFF} AS loaded_at FROM changes WHERE {_BY_APRIL}),
versions AS (SELECT {_VERSION_COLUMNS} FROM settled QUALIFY cdc_op <> 'D')
SELECT cutoff, window_start,
    (SELECT count(*) FROM loaded WHERE loaded_at = cutoff) AS event_count,
    (SELECT count(DISTINCT customer_id) FROM loaded WHERE loaded_at = cutoff) AS customer_count,
    (SELECT count(*) FROM versions WHERE valid_from <= cutoff AND (is_current OR valid_to > cutoff)) AS value_rows,
    (SELECT count(*) FROM versions WHERE valid_from <= cutoff) AS history_rows,
    'SUCCESS' AS status
FROM runs"""

CDC_SYNC_WITH_LATE_CHANGES = f"""
WITH {CHANGES}
SELECT customer_id, customer_name, address, credit_limit, cdc_timestamp AS updated_at, cdc_scn
FROM changes WHERE greatest(cdc_timestamp, ingested_at) <= TIMESTAMP '2026-05-01'
QUALIFY {IS_LATEST_CHANGE} AND cdc_op <> 'D'"""

CDC_STRICT_MERGE = f"""
WITH {CHANGES},
held AS (
    SELECT * FROM changes WHERE cdc_timestamp <= TIMESTAMP '2026-03-01'
    QUALIFY {IS_LATEST_CHANGE} AND cdc_op <> 'D'),
batch AS (SELECT * FROM changes WHERE cdc_timestamp > TIMESTAMP '2026-03-01' QUALIFY {IS_LATEST_CHANGE}),
both_versions AS (
    SELECT 0 AS number, * FROM held
    UNION ALL SELECT 1, * FROM held WHERE customer_id NOT IN (SELECT customer_id FROM batch WHERE cdc_op <> 'I')
    UNION ALL SELECT 1, * FROM batch SEMI JOIN held USING (customer_id) WHERE cdc_op = 'U'
    UNION ALL SELECT 1, * FROM batch ANTI JOIN held USING (customer_id) WHERE cdc_op = 'I')
SELECT CAST(number AS BIGINT) AS table_version, customer_id, customer_name, address, credit_limit,
    cdc_timestamp AS updated_at
FROM both_versions"""

CDC_FIRST_CHANGE = f"""
WITH {CHANGES}
SELECT strftime(cdc_timestamp, '%Y-%m') AS batch_month, customer_id, cdc_op, cdc_timestamp, cdc_scn
FROM changes WHERE cdc_op <> 'I'
QUALIFY row_number() OVER (PARTITION BY batch_month, customer_id ORDER BY cdc_timestamp, cdc_scn) = 1"""

CDC_MESSAGE_PARSE = rf"""
WITH bodies AS (SELECT DISTINCT event_id, {json_object_or_null("raw_payload")} AS body FROM cdc_messages),
located AS (
    SELECT *, json_exists(body, '$.before') OR json_exists(body, '$.after') AS is_enveloped,
        CASE WHEN NOT is_enveloped THEN json(body) WHEN (body ->> '$.after') IS NULL THEN body -> '$.before'
            ELSE body -> '$.after' END AS image,
        body ->> '$.cdc_time' AS written_time,
        CASE WHEN json_type(body, '$.ts_ms') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(body ->> '$.ts_ms' AS BIGINT) END AS millis
    FROM bodies)
SELECT event_id, lower(body ->> '$.op') AS op, image ->> '$.customer_id' AS customer_id,
    image ->> '$.customer_name' AS customer_name, image ->> '$.address' AS address,
    CASE WHEN json_type(image, '$.credit_limit') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN TRY_CAST(image ->> '$.credit_limit' AS DOUBLE) END AS credit_limit,
    CASE
        WHEN is_enveloped AND millis BETWEEN -62135596800000 AND 253402300799999 THEN epoch_ms(millis)
        WHEN NOT is_enveloped AND regexp_full_match(written_time, '\d{{4}}-\d\d-\d\d \d\d?:\d\d?:\d\d')
            THEN try_strptime(written_time, '%Y-%m-%d %H:%M:%S')
    END AS cdc_timestamp
FROM located"""

_ACCOUNTS = f"""messages AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY cdc_timestamp, event_id) AS turn
    FROM ({CDC_MESSAGE_PARSE}) WHERE op IS NOT NULL AND customer_id IS NOT NULL AND cdc_timestamp IS NOT NULL),
applied AS (
    SELECT *, min(turn) FILTER (op IN ('r', 'i')) OVER (PARTITION BY customer_id) AS first_turn FROM messages
    QUALIFY turn = first_turn OR (turn > first_turn AND op IN ('u', 'd'))),
accounts AS (
    SELECT customer_id, last(customer_name ORDER BY turn) FILTER (op <> 'd') AS customer_name,
        last(address ORDER BY turn) FILTER (op <> 'd') AS address,
        last(credit_limit ORDER BY turn) FILTER (op <> 'd') AS credit_limit,
        last(op ORDER BY turn) = 'd' AS is_deleted,
        CASE WHEN is_deleted THEN max(cdc_timestamp) END AS deleted_at
    FROM applied GROUP BY customer_id)"""

SOFT_DELETE_ACCOUNTS = f"WITH {_ACCOUNTS} SELECT * FROM accounts"

CUSTOMER_ACTIVE_VIEW = f"WITH {_ACCOUNTS} SELECT * EXCLUDE (is_deleted, deleted_at) FROM accounts WHERE NOT is_deleted"

CUSTOMER_HARD_DELETE = f"""
WITH {_ACCOUNTS}
SELECT * EXCLUDE (is_deleted, deleted_at) FROM accounts
WHERE customer_id NOT IN (SELECT customer_id FROM messages WHERE op = 'd')"""

ACCOUNT_DELETE_RUN = f"""
WITH {_ACCOUNTS},
runs(previous, cutoff) AS (
    VALUES (TIMESTAMP '-infinity', TIMESTAMP '2026-02-01'), (TIMESTAMP '2026-02-01', TIMESTAMP '2026-03-01'),
        (TIMESTAMP '2026-03-01', TIMESTAMP '2026-04-01')),
standing AS (
    SELECT cutoff AS held_at, last(credit_limit ORDER BY turn) FILTER (op <> 'd') AS credit,
        last(op ORDER BY turn) <> 'd' AS is_active, bool_or(op = 'd') AS was_deleted,
        bool_or(turn > first_turn AND cdc_timestamp > previous) AS is_stamped
    FROM runs JOIN applied ON turn = first_turn OR cdc_timestamp <= cutoff GROUP BY cutoff, customer_id)
SELECT policy, cutoff, count(held_at) AS stored_rows, count(*) FILTER (is_active) AS active_rows,
    coalesce(sum(credit) FILTER (is_active), 0) AS active_credit, count(*) FILTER (is_stamped) AS stamped_rows
FROM (SELECT unnest(['soft', 'hard']) AS policy, cutoff FROM runs)
LEFT JOIN standing ON held_at = cutoff AND (policy = 'soft' OR NOT was_deleted)
GROUP BY policy, cutoff"""

EXTRACT_DIFF_FEED = f"""
WITH {CUSTOMER_EXTRACTS},
commits AS (
    SELECT extract_date AS commit_date, lag(extract_date) OVER (ORDER BY extract_date) AS previous_date,
        row_number() OVER (ORDER BY extract_date) - 1 AS _commit_version
    FROM (SELECT DISTINCT extract_date FROM bronze_customers)),
earlier AS (SELECT * FROM extracts JOIN commits ON extract_date = previous_date),
later AS (SELECT * FROM extracts JOIN commits ON extract_date = commit_date)
SELECT customer_id, later.customer_name, later.customer_type,
    CASE WHEN earlier.extract_date IS NULL THEN 'insert' ELSE 'update_postimage' END AS _change_type,
    _commit_version, later.commit_date
FROM later LEFT JOIN earlier USING (customer_id, _commit_version)
WHERE earlier.extract_date IS NULL OR earlier.customer_name IS DISTINCT FROM later.customer_name
    OR earlier.customer_type IS DISTINCT FROM later.customer_type
UNION ALL
SELECT customer_id, earlier.customer_name, earlier.customer_type,
    CASE WHEN later.extract_date IS NULL THEN 'delete' ELSE 'update_preimage' END, _commit_version,
    earlier.commit_date
FROM earlier LEFT JOIN later USING (customer_id, _commit_version)
WHERE later.extract_date IS NULL OR earlier.customer_name IS DISTINCT FROM later.customer_name
    OR earlier.customer_type IS DISTINCT FROM later.customer_type"""

CUSTOMER_SNAPSHOT_HISTORY = f"""
SELECT customer_id, customer_name, customer_type, commit_date AS valid_from,
    lead(commit_date) OVER (PARTITION BY customer_id ORDER BY commit_date) AS valid_to,
    valid_to IS NULL AS is_current
FROM ({EXTRACT_DIFF_FEED}) WHERE _change_type <> 'update_preimage' QUALIFY _change_type <> 'delete'"""
