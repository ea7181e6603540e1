"""Expected results of the streaming jobs, as DuckDB batch queries for the tests to compare against."""

from tillhouse.plans.expected_sql import (
    DISCOUNT_TYPES,
    INGESTED_EFFECTS,
    SESSIONS_WITH_CUSTOMER,
    SESSIONS_WITH_DISCOUNTS,
    parse_amount_sql,
    parse_timestamp_sql,
)

INGESTED_VALUES = f"SELECT * EXCLUDE (_load_ts) FROM ({INGESTED_EFFECTS})"

LIVE_REPORTING = SESSIONS_WITH_DISCOUNTS

DAILY_ORDERS = f"""
    SELECT created_at::DATE AS order_date, channel, count(*) AS order_count,
           count(*) FILTER (state = 'closed') AS closed_count, count(*) FILTER (state = 'cancelled') AS cancelled_count,
           coalesce(sum(total_usd) FILTER (state = 'closed'), 0) AS gmv
    FROM ({SESSIONS_WITH_CUSTOMER}) WHERE created_at IS NOT NULL GROUP BY ALL"""

DISTINCT_MESSAGES = "SELECT DISTINCT * EXCLUDE (_file_name, _load_ts) FROM effects_raw"

HOURLY_EFFECTS = f"""
    WITH effects AS (
        SELECT {parse_timestamp_sql("created_ts")} AS fired_at, trim(effect_type, ' ') AS kind, {parse_amount_sql("value")} AS amount,
               _load_ts > fired_at + INTERVAL 72 HOUR AS late
        FROM effects_raw)
    SELECT date_trunc('hour', fired_at) AS hour_start, kind AS effect_type, count(*) FILTER (NOT late) AS effect_count,
           count(*) FILTER (late) AS late_count,
           coalesce(sum(amount) FILTER (NOT late AND kind IN {DISCOUNT_TYPES}), 0) AS discount
    FROM effects WHERE fired_at IS NOT NULL GROUP BY ALL"""

EARLY_EFFECTS = f"""
    SELECT DISTINCT session_id, session_at, effect_id, effect_at, epoch_ms(effect_at) - epoch_ms(session_at) AS delay_ms
    FROM (SELECT DISTINCT session_id, {parse_timestamp_sql("created")} AS session_at FROM customer_sessions_raw)
    JOIN (SELECT session_fk, effect_id, {parse_timestamp_sql("created_ts")} AS effect_at FROM effects_raw)
        ON session_fk = session_id AND effect_at BETWEEN session_at AND session_at + INTERVAL 30 MINUTE
    WHERE effect_id IS NOT NULL"""

CUSTOMER_VISITS = f"""
    WITH events AS (
        SELECT *, fired_at > lag(fired_at) OVER (PARTITION BY customer_profile_fk ORDER BY fired_at)
                      + INTERVAL 30 MINUTE AS after_gap
        FROM (SELECT customer_profile_fk, {parse_timestamp_sql("created_ts")} AS fired_at FROM effects_raw)
        WHERE customer_profile_fk IS NOT NULL AND fired_at IS NOT NULL
    ), numbered AS (
        SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY customer_profile_fk ORDER BY fired_at) AS visit
        FROM events)
    SELECT customer_profile_fk, min(fired_at) AS visit_start, max(fired_at) AS visit_end, count(*) AS row_count
    FROM numbered GROUP BY customer_profile_fk, visit"""

LOAD_QUALITY = f"""
    SELECT _load_ts, count(*) AS row_count, count(*) - count(session_id) AS null_key_rows,
           count(*) - count(created_at) AS bad_time_rows, count(*) - count(amount) AS bad_total_rows,
           count(*) FILTER (session_id IS NULL OR created_at IS NULL OR amount IS NULL) AS bad_rows,
           bad_rows > 0.03 * row_count AS alert
    FROM (SELECT *, {parse_timestamp_sql("created")} AS created_at, {parse_amount_sql("total_usd")} AS amount FROM customer_sessions_raw)
    GROUP BY _load_ts"""
