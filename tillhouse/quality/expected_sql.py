"""Independent DuckDB SQL implementations of the quality checks, used as expected results in tests."""

from tillhouse.plans.expected_sql import (
    DATE_DIMENSION,
    CLEAN_SESSIONS,
    DISCOUNT_TYPES,
    EFFECT_DETAILS,
    EFFECT_FIELDS,
    EFFECTS_SUMMARY,
    KPI_COLUMNS,
    ORDER_FACT,
    REPORTING_AFTER_DELIVERY,
    SESSION_FIELDS,
    SESSIONS_WITH_DISCOUNTS,
    STORE_DIMENSION,
    parse_amount_sql,
    row_count_sql,
    parse_integer_sql,
    validated_records_sql,
    latest_effects_sql,
    latest_sessions_sql,
    parse_timestamp_sql,
)

_ORPHANS = "FROM effects_raw e WHERE NOT EXISTS (FROM customer_sessions_raw s WHERE s.session_id = e.session_fk)"
_IMPLAUSIBLE_DISCOUNT_FILTER = (
    "discount_amount_usd < 0 OR discount_amount_usd > total_usd AND state = 'closed'"
)


def _latest_rows_sql(
    table_label: str, table: str, timestamp_column: str, key_column: str
) -> str:
    return f"""(
    SELECT '{table_label}' AS table_name,
           (row_number() OVER (ORDER BY {timestamp_column} DESC NULLS LAST, {key_column} DESC NULLS LAST))::INTEGER AS position,
           {key_column} AS row_key, {timestamp_column} AS sort_ts
    FROM {table} QUALIFY position <= 5)"""


def _schema_listing_sql(table: str, fields: dict[str, int]) -> str:
    string_column_queries = [
        f"""SELECT '{table}' AS table_name, {position} AS column_id, '{name}' AS column_name, 'string' AS data_type,
            {max_length} AS max_length, max(length({name}))::INTEGER AS longest_value,
            count(*) - count({name}) AS null_count FROM {table}"""
        for position, (name, max_length) in enumerate(
            (fields | {"_file_name": 260}).items(), start=1
        )
    ]
    load_ts_query = f"""SELECT '{table}', {len(string_column_queries) + 1}, '_load_ts', 'timestamp_ntz', NULL, NULL,
            count(*) - count(_load_ts) FROM {table}"""
    return " UNION ALL ".join([*string_column_queries, load_ts_query])


def _reconciliation_sql(
    table: str, deduplicated_query: str, quarantine_condition: str
) -> str:
    return f"""
    SELECT '{table}' AS table_name, _load_ts, raw_rows, quarantined_rows, coalesce(kept, 0) AS kept_rows,
           raw_rows - quarantined_rows - kept_rows AS superseded_rows
    FROM (SELECT _load_ts, count(*) AS raw_rows, count(*) FILTER ({quarantine_condition}) AS quarantined_rows
          FROM {table} GROUP BY _load_ts)
    LEFT JOIN (SELECT _load_ts, count(*) AS kept FROM ({deduplicated_query}) GROUP BY _load_ts) USING (_load_ts)"""


def _rejected_records_sql(feed: str, fields: dict[str, int]) -> str:
    return f"""
    SELECT '{feed}' AS feed, record_id, file_name, record_no, reason, column_name, record_text
    FROM ({validated_records_sql(f"{feed}_csv", fields)}) WHERE reason IS NOT NULL"""


def _rule_violations_sql(rule_name: str, table: str, violation_count_expr: str) -> str:
    return f"SELECT '{rule_name}' AS rule, count(*) AS rows_checked, {violation_count_expr} AS violations FROM {table}"


def _parse_failures_sql(table: str, column: str, parse_expr: str) -> str:
    return f"""(
    WITH cells AS (SELECT {column} AS sent, {parse_expr} AS parsed FROM {table})
    SELECT '{column}' AS column_name, count(*) - count(sent) AS null_count, count(parsed) AS parsed_count,
           count(sent) - count(parsed) AS failed_count,
           (SELECT sent FROM cells WHERE sent IS NOT NULL AND parsed IS NULL
            GROUP BY sent ORDER BY count(*) DESC, sent LIMIT 1) AS top_failed_text
    FROM cells)"""


DUPLICATE_SESSIONS = """
    FROM (SELECT session_id, count(*) AS dup_count FROM customer_sessions_raw GROUP BY ALL) WHERE dup_count > 1"""

BRONZE_CHECKS = f"""
    SELECT count(*) AS session_rows, {row_count_sql("FROM effects_raw")} AS effect_rows,
           count(*) FILTER (lower(state) = 'closed') AS orders_closed,
           count(*) FILTER (lower(state) = 'open') AS sessions_open,
           sum({parse_amount_sql("total_usd")}) AS sum_total_usd,
           min({parse_timestamp_sql("created", rounded=False)}) AS min_created,
           max({parse_timestamp_sql("created", rounded=False)}) AS max_created,
           {row_count_sql(DUPLICATE_SESSIONS)} AS duplicate_session_ids,
           (SELECT count(DISTINCT session_fk) FROM effects_raw) AS distinct_sessions_referenced,
           (SELECT count({parse_amount_sql("value")}) FROM effects_raw WHERE effect_type IN {DISCOUNT_TYPES})
               AS discount_rows_numeric,
           (SELECT count(*) - count({parse_amount_sql("value")}) FROM effects_raw) AS non_numeric_value_rows,
           {row_count_sql(_ORPHANS)} AS effects_without_matching_session
    FROM customer_sessions_raw"""

SILVER_CHECKS = f"""
    WITH sessions AS ({CLEAN_SESSIONS}), summary AS ({EFFECTS_SUMMARY}), reporting AS ({SESSIONS_WITH_DISCOUNTS})
    SELECT count(*) AS silver_sessions, {row_count_sql("FROM summary")} AS silver_effects_sessions,
           {row_count_sql("FROM reporting")} AS silver_swd,
           {row_count_sql("SELECT DISTINCT session_id FROM customer_sessions_raw")} AS bronze_deduped_sessions,
           min(created_at) AS min_created, max(created_at) AS max_created, sum(total_usd) AS sum_total_usd,
           count(*) FILTER (state = 'closed') AS closed_cnt, count(*) - count(created_at) AS null_created_at,
           count(*) - count(state) AS null_state, count(*) - count(total_usd) AS null_total_usd,
           count(*) FILTER (total_usd < 0) AS negative_total_usd,
           {row_count_sql(f"FROM reporting WHERE {_IMPLAUSIBLE_DISCOUNT_FILTER}")} AS discount_violations,
           (SELECT count(*) FROM reporting WHERE state = 'closed'
               AND abs(total_usd - discount_amount_usd - coalesce(net_revenue, 0)) > 0.005) AS net_revenue_mismatches,
           {row_count_sql("FROM summary ANTI JOIN sessions USING (session_id)")} AS effects_without_session
    FROM sessions"""

GOLD_CHECKS = f"""
    SELECT {KPI_COLUMNS}, count(*) - count(full_date) AS unknown_day_rows,
           count(store_integration_id) - count(is_online) AS unknown_store_rows,
           count(*) - count(store_integration_id) AS no_store_rows
    FROM ({ORDER_FACT}) LEFT JOIN ({DATE_DIMENSION}) USING (date_key)
    LEFT JOIN ({STORE_DIMENSION}) USING (store_integration_id)"""

LATEST_ROW_KEYS = " UNION ALL ".join(
    [
        _latest_rows_sql(
            "customer_sessions_raw", "customer_sessions_raw", "_load_ts", "session_id"
        ),
        _latest_rows_sql("effects_raw", "effects_raw", "_load_ts", "effect_id"),
        _latest_rows_sql(
            "silver.customer_sessions",
            f"({CLEAN_SESSIONS})",
            "created_at",
            "session_id",
        ),
        _latest_rows_sql(
            "silver.effects_summary",
            f"({EFFECTS_SUMMARY})",
            "_src_load_ts",
            "session_id",
        ),
        _latest_rows_sql(
            "silver.sessions_with_discounts",
            f"({SESSIONS_WITH_DISCOUNTS})",
            "created_at",
            "session_id",
        ),
    ]
)

SCHEMA_LISTING = f"""
    {_schema_listing_sql("customer_sessions_raw", SESSION_FIELDS)} UNION ALL {_schema_listing_sql("effects_raw", EFFECT_FIELDS)}"""

STATE_MIX = "SELECT lower(r.state) AS state, count(*) AS cnt FROM customer_sessions_raw r GROUP BY 1"

TOP_EFFECT_TYPES = """
    SELECT (row_number() OVER (ORDER BY cnt DESC, effect_type NULLS FIRST))::INTEGER AS position, effect_type, cnt
    FROM (SELECT effect_type, count(*) AS cnt FROM effects_raw GROUP BY ALL) QUALIFY position <= 10"""

ORPHAN_EFFECTS = f"""
    SELECT session_fk, count(*) AS effect_rows, min(_load_ts) AS first_load_ts, max(_load_ts) AS last_load_ts
    {_ORPHANS} GROUP BY session_fk"""

STATE_CHANNEL_MIX = (
    f"SELECT state, channel, count(*) AS cnt FROM ({CLEAN_SESSIONS}) GROUP BY ALL"
)

IMPLAUSIBLE_DISCOUNTS = f"""
    SELECT * FROM ({SESSIONS_WITH_DISCOUNTS}) WHERE {_IMPLAUSIBLE_DISCOUNT_FILTER}
    ORDER BY created_at DESC NULLS LAST, session_id LIMIT 20"""

LOAD_RECONCILIATION = f"""
    {_reconciliation_sql("customer_sessions_raw", latest_sessions_sql(), "session_id IS NULL OR length(trim(state, ' ')) > 20")}
    UNION ALL {_reconciliation_sql("effects_raw", latest_effects_sql(), "session_fk IS NULL")}"""

UNDERSTATED_DISCOUNTS = f"""
    SELECT session_id, discount_amount_usd AS reported_usd, count(effect_id) AS effect_count,
           coalesce(sum(discount_usd), 0) AS itemised_usd, itemised_usd - reported_usd AS gap_usd
    FROM ({EFFECTS_SUMMARY}) LEFT JOIN ({EFFECT_DETAILS}) USING (session_id)
    GROUP BY session_id, discount_amount_usd HAVING gap_usd != 0"""

REJECTED_RECORDS = f"{_rejected_records_sql('sessions', SESSION_FIELDS)} UNION ALL {_rejected_records_sql('effects', EFFECT_FIELDS)}"

_STAGE_VALIDATION_RULES = [
    _rule_violations_sql(
        "session_id_null", "customer_sessions_stage", "count(*) - count(session_id)"
    ),
    _rule_violations_sql(
        "state_too_long",
        "customer_sessions_stage",
        "count(*) FILTER (length(trim(state, ' ')) > 20)",
    ),
    _rule_violations_sql(
        "session_id_repeated",
        "customer_sessions_stage",
        "count(session_id) - count(DISTINCT session_id)",
    ),
    _rule_violations_sql(
        "session_fk_null", "effects_stage", "count(*) - count(session_fk)"
    ),
    _rule_violations_sql(
        "name_too_long", "effects_stage", "count(*) FILTER (length(name) > 256)"
    ),
    _rule_violations_sql(
        "value_too_long", "effects_stage", "count(*) FILTER (length(value) > 128)"
    ),
]
STAGE_VALIDATION = f"""
    SELECT *, violations > 0 AND rule != 'session_id_repeated' AS blocks_load
    FROM ({" UNION ALL ".join(_STAGE_VALIDATION_RULES)})"""

_DISCOUNTS = f"(FROM effects_raw WHERE trim(effect_type, ' ') IN {DISCOUNT_TYPES})"
PARSE_FAILURES = " UNION ALL ".join(
    [
        *(
            _parse_failures_sql(
                "customer_sessions_raw", name, parse_timestamp_sql(name)
            )
            for name in ("created", "closedat", "cancelledat")
        ),
        _parse_failures_sql(
            "customer_sessions_raw", "total_usd", parse_amount_sql("total_usd")
        ),
        _parse_failures_sql(
            "customer_sessions_raw",
            "number_of_cart_items",
            parse_integer_sql("number_of_cart_items"),
        ),
        _parse_failures_sql(
            "effects_raw", "created_ts", parse_timestamp_sql("created_ts")
        ),
        _parse_failures_sql(_DISCOUNTS, "value", parse_amount_sql("value")),
    ]
)

DIMENSION_COVERAGE = f"""
    SELECT channel,
           CASE WHEN is_online THEN 'online' WHEN NOT is_online THEN 'physical' ELSE 'missing' END AS member_kind,
           {KPI_COLUMNS}
    FROM ({ORDER_FACT}) LEFT JOIN ({STORE_DIMENSION}) USING (store_integration_id) GROUP BY ALL"""

DELIVERY_DELAYS = f"""
    WITH delays AS (
        SELECT 'sessions' AS feed, _load_ts::DATE - ({parse_timestamp_sql("created", rounded=False)})::DATE AS days
        FROM customer_sessions_raw
        UNION ALL SELECT 'effects', _load_ts::DATE - ({parse_timestamp_sql("created_ts", rounded=False)})::DATE FROM effects_raw)
    SELECT feed, days::INTEGER AS days_late, count(*) AS row_count,
           (SELECT avg((other.days <= d.days)::INTEGER) FROM delays other WHERE other.feed = d.feed) AS share_loaded
    FROM delays d GROUP BY feed, days"""

_REPORTING_VALUES = (
    "created_at state number_of_cart_items store_integration_id channel total_usd discount_amount_usd net_revenue "
    "discount_depth _src_load_ts"
).split()
_UPDATES_PER_COLUMN = " UNION ALL ".join(
    f"""SELECT 'updated', '{name}', count(*) FROM earlier JOIN later USING (session_id)
        WHERE earlier.{name} IS DISTINCT FROM later.{name}"""
    for name in _REPORTING_VALUES
)
DELIVERY_IMPACT = f"""
    WITH earlier AS ({SESSIONS_WITH_DISCOUNTS}), later AS ({REPORTING_AFTER_DELIVERY})
    SELECT 'inserted' AS change, NULL::VARCHAR AS column_name, count(*) AS key_count
    FROM later ANTI JOIN earlier USING (session_id)
    UNION ALL SELECT 'deleted', NULL, count(*) FROM earlier ANTI JOIN later USING (session_id)
    UNION ALL SELECT 'updated', NULL, count(*)
    FROM (FROM later EXCEPT FROM earlier) SEMI JOIN earlier USING (session_id)
    UNION ALL SELECT 'unchanged', NULL, count(*) FROM (FROM later INTERSECT FROM earlier)
    UNION ALL {_UPDATES_PER_COLUMN}"""
