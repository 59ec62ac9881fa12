"""DuckDB reference SQL for the profile queries."""

from parcelhouse.plans.shared_sql import PROFILES, json_object_or_null

_AFTER_SCHEMA_CHANGE = "ingest_timestamp >= TIMESTAMP '2026-02-01'"
_LANDING_RUN = f"1 + ({_AFTER_SCHEMA_CHANGE})::INT + (ingest_timestamp >= TIMESTAMP '2026-03-01')::INT"

RAW_MESSAGE_LANDING = f"""
SELECT * FROM profile_messages
WHERE kafka_offset >= (SELECT min(kafka_offset) FROM profile_messages WHERE {_AFTER_SCHEMA_CHANGE})"""

PROFILE_DRIFT_MERGE = f"""
WITH {PROFILES}
SELECT customer_id, customer_name, city, ingest_timestamp, CASE WHEN {_AFTER_SCHEMA_CHANGE} THEN tax_code END AS tax_code,
    CASE WHEN {_AFTER_SCHEMA_CHANGE} THEN loyalty_points END AS loyalty_points,
    CASE WHEN {_AFTER_SCHEMA_CHANGE} THEN kafka_offset END AS kafka_offset
FROM profiles
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY {_AFTER_SCHEMA_CHANGE} DESC, profiles.kafka_offset DESC) = 1"""

PROFILE_QUARANTINE = f"""
WITH {PROFILES} SELECT kafka_offset, ingest_timestamp, raw_payload FROM judged WHERE NOT is_valid"""

PROFILE_LANDING_TO_SILVER_RUN = f"""
WITH {PROFILES},
landed AS (SELECT *, {_LANDING_RUN} AS landed_in FROM judged),
taken AS (
    SELECT * FROM landed QUALIFY coalesce(
        kafka_offset > max(kafka_offset) OVER (ORDER BY landed_in RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
        true)),
runs(run_no) AS (VALUES (1), (2), (3)),
silver AS (
    SELECT run_no AS held_after, city, loyalty_points FROM runs JOIN taken ON landed_in <= run_no AND is_valid
    QUALIFY kafka_offset = max(kafka_offset) OVER (PARTITION BY run_no, customer_id))
SELECT run_no,
    (SELECT count(*) FROM taken WHERE landed_in = run_no) AS messages_taken,
    (SELECT max(kafka_offset) FROM taken WHERE landed_in <= run_no) AS offset_mark,
    (SELECT count(*) FROM profile_messages WHERE {_LANDING_RUN} <= run_no) AS raw_rows,
    (SELECT count(*) FROM taken WHERE landed_in <= run_no AND NOT is_valid) AS quarantine_rows,
    (SELECT count(*) FROM silver WHERE held_after = run_no) AS silver_rows,
    (SELECT count(city) FROM silver WHERE held_after = run_no) AS rows_with_city,
    (SELECT coalesce(sum(loyalty_points), 0)::DECIMAL(38, 0) FROM silver WHERE held_after = run_no) AS points_total
FROM runs"""

PROFILE_QUARANTINE_REPLAY = f"""
WITH {PROFILES},
retried AS (
    SELECT * EXCLUDE (customer_id, loyalty_points), body ->> 'loyalty_points' AS written,
        CASE WHEN json_exists(body, 'customer_id') THEN customer_id ELSE body ->> 'CUSTOMER_ID' END AS id,
        coalesce(loyalty_points, TRY_CAST(regexp_extract(written, '^[0-9]{{1,18}}$') AS BIGINT)) AS points
    FROM (SELECT *, {json_object_or_null("raw_payload")} AS body FROM judged))
SELECT id AS customer_id, kafka_offset, customer_name, city, tax_code, points AS loyalty_points,
    NOT is_valid AS recovered
FROM retried WHERE id IS NOT NULL AND (written IS NULL OR points IS NOT NULL)
QUALIFY kafka_offset = max(kafka_offset) OVER (PARTITION BY id)"""

PROFILE_GOLD_VIEW = f"""
WITH {PROFILES}
SELECT customer_id, customer_name, coalesce(city, 'Chưa cập nhật') AS city,
    coalesce(tax_code, 'Không có') AS tax_code, coalesce(loyalty_points, 0) AS loyalty_points
FROM profiles QUALIFY kafka_offset = max(kafka_offset) OVER (PARTITION BY customer_id)"""

PROFILE_PATCH_MERGE = f"""
WITH {PROFILES}
SELECT customer_id, arg_max(customer_name, kafka_offset) AS customer_name, arg_max(city, kafka_offset) AS city,
    arg_max(tax_code, kafka_offset) AS tax_code, arg_max(loyalty_points, kafka_offset) AS loyalty_points,
    max(kafka_offset) AS last_offset
FROM profiles GROUP BY customer_id"""

PROFILE_APPEND_EVOLVING = f"""
WITH {PROFILES}
SELECT kafka_offset, customer_id, customer_name, city FROM profiles WHERE NOT {_AFTER_SCHEMA_CHANGE}
UNION ALL BY NAME
SELECT kafka_offset, customer_id, customer_name, tax_code, loyalty_points FROM profiles WHERE {_AFTER_SCHEMA_CHANGE}"""

PAYLOAD_FIELD_CENSUS = f"""
WITH bodies AS (
    SELECT DISTINCT kafka_offset, ingest_timestamp, {json_object_or_null("raw_payload")} AS body
    FROM profile_messages),
mentions AS (
    SELECT ingest_timestamp, field.key AS field_name, field.type AS kind FROM bodies, json_each(body) AS field
    QUALIFY field.id = max(field.id) OVER (PARTITION BY kafka_offset, field.key))
SELECT field_name,
    CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(kind) END AS json_type,
    count(*) AS messages, min(ingest_timestamp) AS first_seen, max(ingest_timestamp) AS last_seen
FROM mentions GROUP BY ALL"""
