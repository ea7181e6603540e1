"""DuckDB reference queries that fully recompute the expected results of the maintenance jobs for tests."""

from tillhouse.plans.expected_sql import (
    ALL_EFFECTS,
    DATE_DIMENSION,
    CLEAN_SESSIONS,
    DELIVERED_SESSIONS,
    EFFECTS_SUMMARY,
    KPI_COLUMNS,
    ORDER_FACT,
    REPORTING_AFTER_DELIVERY,
    SESSION_FIELDS,
    SESSIONS_WITH_DISCOUNTS,
    STORE_DIMENSION,
    STORE_KEY,
    clean_sessions_sql,
    row_count_sql,
    fact_orders_sql,
    reporting_sql,
    dim_store_sql,
    effects_summary_sql,
    latest_effects_sql,
    latest_sessions_sql,
)

_CLEAN_DELIVERY = clean_sessions_sql(latest_sessions_sql(DELIVERED_SESSIONS))
_TRACKED_COLUMNS = (
    "state",
    "total_usd",
    "number_of_cart_items",
    "store_integration_id",
    "channel",
)


def _store_seen_range_sql(sessions_sql: str) -> str:
    return f"""
    SELECT {STORE_KEY} AS store, min(created_at) AS first_seen, max(created_at) AS last_seen
    FROM ({sessions_sql}) WHERE created_at IS NOT NULL AND store IS NOT NULL GROUP BY store"""


def _quarter_metrics_sql(start: str, end: str) -> str:
    date_filter = (
        f"created_at >= TIMESTAMP '{start}' AND created_at < TIMESTAMP '{end}'"
    )
    return f"""
    SELECT DATE '{start}' AS quarter_start, DATE '{end}' - DATE '{start}' AS day_count,
           {row_count_sql(dim_store_sql("FROM reporting", date_filter))} AS store_count, {KPI_COLUMNS}
    FROM ({fact_orders_sql("FROM reporting", date_filter)})"""


MERGED_REPORTING = REPORTING_AFTER_DELIVERY

MERGED_SESSIONS = f"""
    WITH stored AS ({CLEAN_SESSIONS}), merged AS (
        FROM (SELECT *, 0 AS is_sent FROM stored UNION ALL SELECT *, 1 FROM ({_CLEAN_DELIVERY}))
        QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY _src_load_ts DESC, is_sent DESC) = 1)
    SELECT m.* EXCLUDE (is_sent),
           CASE WHEN s.session_id IS NULL THEN 'inserted'
                WHEN {" OR ".join(f"m.{name} IS DISTINCT FROM s.{name}" for name in ("created_at", *_TRACKED_COLUMNS))}
                THEN 'updated' ELSE 'unchanged' END AS merge_action
    FROM merged m LEFT JOIN stored s ON m.session_id = s.session_id"""

MERGED_SUMMARY = f"""
    SELECT a.*, b.discount_amount_usd AS previous_discount_usd
    FROM ({effects_summary_sql(latest_effects_sql(ALL_EFFECTS))}) a
    LEFT JOIN ({EFFECTS_SUMMARY}) b ON a.session_id = b.session_id"""

CHANGED_FACT_DAYS = f"""
    WITH earlier AS ({ORDER_FACT}), later AS ({fact_orders_sql(REPORTING_AFTER_DELIVERY)}), days AS (
        SELECT date_key FROM (FROM earlier EXCEPT ALL FROM later)
        UNION SELECT date_key FROM (FROM later EXCEPT ALL FROM earlier))
    SELECT date_key,
           (SELECT count(*) FROM earlier f WHERE f.date_key = days.date_key) AS rows_before,
           (SELECT count(*) FROM later f WHERE f.date_key = days.date_key) AS rows_after,
           coalesce((SELECT sum(net_revenue) FROM earlier f WHERE f.date_key = days.date_key), 0) AS net_before,
           coalesce((SELECT sum(net_revenue) FROM later f WHERE f.date_key = days.date_key), 0) AS net_after
    FROM days"""

MERGED_STORES = f"""
    SELECT store AS store_integration_id, store = 'ONLINE' AS is_online,
           least(a.first_seen, b.first_seen) AS first_seen, greatest(a.last_seen, b.last_seen) AS last_seen,
           CASE WHEN a.first_seen IS NULL THEN 'inserted'
                WHEN b.first_seen < a.first_seen OR b.last_seen > a.last_seen THEN 'updated'
                ELSE 'unchanged' END AS merge_action
    FROM ({_store_seen_range_sql(CLEAN_SESSIONS)}) a FULL JOIN ({_store_seen_range_sql(_CLEAN_DELIVERY)}) b USING (store)"""

SESSION_VERSIONS = f"""
    WITH changes AS (
        FROM ({clean_sessions_sql(latest_sessions_sql(per="r.session_id, r._load_ts"))})
        WINDOW loads AS (PARTITION BY session_id ORDER BY _src_load_ts)
        QUALIFY row_number() OVER loads = 1
            OR {" OR ".join(f"{name} IS DISTINCT FROM lag({name}) OVER loads" for name in _TRACKED_COLUMNS)})
    SELECT session_id, (row_number() OVER loads)::INTEGER AS version_no, {", ".join(_TRACKED_COLUMNS)},
           _src_load_ts AS valid_from, lead(_src_load_ts) OVER loads AS valid_to, valid_to IS NULL AS is_current
    FROM changes WINDOW loads AS (PARTITION BY session_id ORDER BY _src_load_ts)"""

COMPACTED_SESSIONS = f"""
    SELECT *, min(_load_ts) OVER copies AS first_load_ts, count(*) OVER copies AS copy_count
    FROM customer_sessions_raw WINDOW copies AS (PARTITION BY {", ".join(SESSION_FIELDS)})
    QUALIFY row_number() OVER (copies ORDER BY _load_ts DESC, _file_name DESC NULLS LAST) = 1"""

QUARTER_METRICS = f"""
    WITH reporting AS ({SESSIONS_WITH_DISCOUNTS})
    {_quarter_metrics_sql("2024-10-01", "2025-01-01")}
    UNION ALL {_quarter_metrics_sql("2025-01-01", "2025-04-01")}
    UNION ALL {_quarter_metrics_sql("2025-04-01", "2025-07-01")}"""

ORDER_EXTRACT = f"""
    SELECT f.*, full_date, month_name, is_online
    FROM ({ORDER_FACT}) f LEFT JOIN ({DATE_DIMENSION}) d ON f.date_key = d.date_key
    LEFT JOIN ({STORE_DIMENSION}) s ON f.store_integration_id = s.store_integration_id"""

_VALID_LOAD_FILTER = (
    "_load_ts::DATE NOT IN (DATE '2025-01-22', DATE '2025-03-01', DATE '2025-03-18')"
)
_VALID_LOADS = (
    f"(FROM {table} WHERE {_VALID_LOAD_FILTER})"
    for table in ("customer_sessions_raw", "effects_raw")
)
ROLLBACK_OUTCOMES = f"""
    WITH earlier AS ({SESSIONS_WITH_DISCOUNTS}), later AS ({reporting_sql(*_VALID_LOADS)}),
    same AS (SELECT * EXCLUDE (_src_load_ts) FROM earlier INTERSECT SELECT * EXCLUDE (_src_load_ts) FROM later)
    SELECT earlier.session_id, later.* EXCLUDE (session_id),
           CASE WHEN later.session_id IS NULL THEN 'removed'
                WHEN later.session_id IN (SELECT session_id FROM same) THEN 'unchanged' ELSE 'restated' END AS outcome
    FROM earlier LEFT JOIN later ON earlier.session_id = later.session_id"""
