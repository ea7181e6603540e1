"""Expected results of the layer queries, implemented independently in DuckDB SQL for the tests."""

DISCOUNT_TYPES = "('setDiscountPerItem', 'setDiscountPerAdditionalCost')"
LOAD_TIME = "TIMESTAMP '2025-04-07 02:00:00'"
IN_PERIOD_FILTER = (
    "created_at >= TIMESTAMP '2025-01-01' AND created_at < TIMESTAMP '2025-04-01'"
)
STORE_KEY = (
    "coalesce(store_integration_id, CASE WHEN channel = 'Online' THEN 'ONLINE' END)"
)
MONTH = "(date_key // 100 % 100)::INTEGER"
KPI_COLUMNS = """
    count(*) AS order_count,
    count(*) FILTER (state = 'closed') AS closed_count,
    sum(total_usd) FILTER (state = 'closed') AS gmv,
    sum(discount_amount_usd) AS discount,
    sum(net_revenue) FILTER (state = 'closed') AS net"""

# The fields of each feed in file order, with their maximum lengths.
SESSION_FIELDS = {
    "session_id": 64,
    "created": 64,
    "closedat": 64,
    "cancelledat": 64,
    "state": 40,
    "total_usd": 50,
    "customer_profile_fk": 64,
    "store_integration_id": 64,
    "number_of_cart_items": 50,
    "channel": 64,
}
EFFECT_FIELDS = {
    "effect_id": 64,
    "session_fk": 64,
    "customer_profile_fk": 64,
    "created_ts": 64,
    "effect_type": 128,
    "name": 256,
    "value": 128,
}


def parse_timestamp_sql(column: str, rounded: bool = True) -> str:
    text = f"replace(trim({column}, ' '), ' UTC', '')"
    pattern = r"\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,9})?(Z|[+-]\d\d:\d\d)?)?"
    micros = rf"rpad(regexp_extract({text}, '\.(\d+)', 1), 6, '0')::BIGINT"
    fraction = f"({micros} + 500) // 1000 * 1000" if rounded else micros
    return f"""CASE WHEN regexp_full_match({text}, '{pattern}') AND {text} NOT LIKE '0000%'
        THEN try_cast(left({text}, 19) AS TIMESTAMP) + to_microseconds({fraction}) END"""


def parse_amount_sql(column: str) -> str:
    return rf"""CASE WHEN regexp_full_match(trim({column}, ' '), '[+-]?(\d+\.?\d*|\.\d+)')
        THEN try_cast(trim({column}, ' ') AS DECIMAL(18,2)) END"""


def parse_integer_sql(column: str) -> str:
    return rf"CASE WHEN regexp_full_match(trim({column}, ' '), '[+-]?\d+') THEN try_cast({column} AS INTEGER) END"


def order_by_latest_sql(fields: dict[str, int]) -> str:
    return "ORDER BY " + ", ".join(
        f"r.{name} DESC NULLS LAST" for name in ("_load_ts", *fields)
    )


def latest_sessions_sql(
    raw_table: str = "customer_sessions_raw", per: str = "r.session_id"
) -> str:
    return f"""
    SELECT * FROM {raw_table} r
    WHERE session_id IS NOT NULL AND coalesce(length(trim(state, ' ')), 0) <= 20
    QUALIFY row_number() OVER (PARTITION BY {per} {order_by_latest_sql(SESSION_FIELDS)}) = 1"""


def clean_sessions_sql(sessions_query: str, extra_columns: str = "") -> str:
    return f"""
    SELECT session_id, {parse_timestamp_sql("created")} AS created_at, lower(trim(r.state, ' ')) AS state,
           {parse_amount_sql("r.total_usd")} AS total_usd,
           {parse_integer_sql("r.number_of_cart_items")} AS number_of_cart_items,
           nullif(trim(r.store_integration_id, ' '), '') AS store_integration_id,
           CASE WHEN contains(lower(r.channel), 'store') THEN 'Offline'
                WHEN contains(lower(r.channel), 'ecom') THEN 'Online'
                WHEN trim(r.store_integration_id, ' ') != '' THEN 'Offline'
                ELSE 'Online' END AS channel,
           _load_ts AS _src_load_ts {extra_columns}
    FROM ({sessions_query}) r"""


def latest_effects_sql(
    raw_table: str = "effects_raw", per: str = "r.session_fk, r.effect_type"
) -> str:
    return f"""
    SELECT * FROM {raw_table} r WHERE session_fk IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY {per} {order_by_latest_sql(EFFECT_FIELDS)}) = 1"""


def effects_summary_sql(
    effects_query: str,
    discount_filter: str = f"trim(effect_type, ' ') IN {DISCOUNT_TYPES}",
) -> str:
    return f"""
    SELECT session_fk AS session_id,
           coalesce(sum({parse_amount_sql("value")}) FILTER ({discount_filter}), 0)::DECIMAL(18,2) AS discount_amount_usd,
           max(trim(effect_type, ' ')) AS representative_effect_type, max(_load_ts) AS _src_load_ts
    FROM ({effects_query}) GROUP BY session_fk"""


def join_discounts_sql(
    sessions_query: str, summary_query: str, extra_columns: str = ""
) -> str:
    """Join sessions to discounts. Discount depth uses integer arithmetic because DuckDB divides decimals as doubles."""
    return f"""
    SELECT session_id, created_at, state, number_of_cart_items, store_integration_id, channel, total_usd,
           given AS discount_amount_usd,
           CASE WHEN state = 'closed' THEN (total_usd::DECIMAL(38,2) - given)::DECIMAL(18,2) END AS net_revenue,
           CASE WHEN state = 'closed' AND total_usd > 0 THEN (
               (sign(given) * ((abs(given_cents) * 2000000 + total_cents) // (2 * total_cents)))::DECIMAL(30,0)
               * 0.000001)::DECIMAL(18,6) END AS discount_depth,
           coalesce(effects_load_ts, _src_load_ts) AS _src_load_ts {extra_columns}
    FROM (
        SELECT s.*, e._src_load_ts AS effects_load_ts, coalesce(e.discount_amount_usd, 0)::DECIMAL(18,2) AS given,
               (given::DECIMAL(30,2) * 100)::HUGEINT AS given_cents,
               (total_usd::DECIMAL(30,2) * 100)::HUGEINT AS total_cents
        FROM ({sessions_query}) s LEFT JOIN ({summary_query}) e ON s.session_id = e.session_id)"""


def reporting_sql(raw_sessions: str, raw_effects: str) -> str:
    return join_discounts_sql(
        clean_sessions_sql(latest_sessions_sql(raw_sessions)),
        effects_summary_sql(latest_effects_sql(raw_effects)),
    )


def fact_orders_sql(reporting_query: str, period_filter: str = IN_PERIOD_FILTER) -> str:
    return f"""
    SELECT strftime(created_at, '%Y%m%d')::INTEGER AS date_key, {STORE_KEY} AS store_integration_id, channel,
           state, number_of_cart_items AS items, total_usd, discount_amount_usd, net_revenue, discount_depth
    FROM ({reporting_query}) WHERE {period_filter}"""


def dim_store_sql(sessions_query: str, period_filter: str = IN_PERIOD_FILTER) -> str:
    return f"""
    SELECT DISTINCT store AS store_integration_id, store = 'ONLINE' AS is_online
    FROM (SELECT {STORE_KEY} AS store FROM ({sessions_query}) WHERE {period_filter}) WHERE store IS NOT NULL"""


def control_totals_sql(raw_sessions: str, raw_effects: str) -> str:
    return f"""
    SELECT 'silver.customer_sessions' AS table_name, count(*) AS row_count, sum(total_usd) AS control_total
    FROM ({clean_sessions_sql(latest_sessions_sql(raw_sessions))})
    UNION ALL SELECT 'silver.effects_summary', count(*), sum(discount_amount_usd)
    FROM ({effects_summary_sql(latest_effects_sql(raw_effects))})
    UNION ALL SELECT 'silver.sessions_with_discounts', count(*), sum(net_revenue)
    FROM ({reporting_sql(raw_sessions, raw_effects)})"""


def validated_records_sql(archive_table: str, fields: dict[str, int]) -> str:
    """Build a query that parses every data record and sets `reason` and `column_name` for invalid ones."""
    field_pattern = r'("([^"]|"")*"|[^",\n]*)'
    value_exprs = ", ".join(
        f"""CASE WHEN cells[{position}] LIKE '"%' THEN replace(cells[{position}][2:-2], '""', '"')
            ELSE nullif(cells[{position}], '') END AS {name}"""
        for position, name in enumerate(fields, start=1)
    )
    length_checks = " ".join(
        f"WHEN length({name}) > {max_length} THEN '{name}'"
        for name, max_length in fields.items()
    )
    return rf"""
    WITH terminated AS (
        SELECT *, regexp_replace(record_text, '\r$', '') || ',' AS body FROM {archive_table} WHERE record_no != 1
    ), split AS (
        SELECT *, regexp_full_match(body, '({field_pattern},){{{len(fields)}}}') AS well_formed,
               regexp_extract_all(body, '{field_pattern},', 1) AS cells
        FROM terminated
    ), valued AS (SELECT *, {value_exprs} FROM split)
    SELECT *, CASE WHEN NOT well_formed THEN NULL {length_checks} END AS column_name,
           CASE WHEN NOT well_formed THEN 'malformed' WHEN column_name IS NOT NULL THEN 'too_long' END AS reason
    FROM valued"""


def ingested_rows_sql(archive_table: str, fields: dict[str, int]) -> str:
    return f"""
    SELECT {", ".join(fields)}, file_name AS _file_name, {LOAD_TIME} AS _load_ts
    FROM ({validated_records_sql(archive_table, fields)}) QUALIFY count(reason) OVER (PARTITION BY file_name) = 0"""


def load_summary_sql(
    table_name: str, archive_table: str, fields: dict[str, int]
) -> str:
    return f"""
    SELECT '{table_name}' AS table_name, (SELECT count(*) FROM ({ingested_rows_sql(archive_table, fields)})) AS row_count,
           (SELECT count(DISTINCT file_name) FROM {archive_table}) - count(DISTINCT file_name) AS files_loaded,
           count(DISTINCT file_name) AS files_refused
    FROM ({validated_records_sql(archive_table, fields)}) WHERE reason IS NOT NULL"""


def row_count_sql(query: str) -> str:
    return f"(SELECT count(*) FROM ({query}))"


TYPED_SESSIONS = f"""
    SELECT session_id, {parse_timestamp_sql("created")} AS created_at, {parse_amount_sql("r.total_usd")} AS total_usd,
           {parse_integer_sql("r.number_of_cart_items")} AS number_of_cart_items, _load_ts
    FROM customer_sessions_raw r"""

CLEAN_SESSIONS = clean_sessions_sql(latest_sessions_sql())
EFFECTS_SUMMARY = effects_summary_sql(latest_effects_sql())
SESSIONS_WITH_DISCOUNTS = join_discounts_sql(CLEAN_SESSIONS, EFFECTS_SUMMARY)
SESSIONS_WITH_CUSTOMER = clean_sessions_sql(
    latest_sessions_sql(), ", customer_profile_fk, closedat, cancelledat"
)
REPORTING_WITH_CUSTOMER = join_discounts_sql(
    SESSIONS_WITH_CUSTOMER, EFFECTS_SUMMARY, ", customer_profile_fk"
)

_CASE_FOLDED_SESSIONS = f"""
    SELECT * REPLACE (lower(rtrim(session_id, ' ')) AS session_id)
    FROM ({latest_sessions_sql(per="lower(rtrim(r.session_id, ' '))")})"""
_CASE_FOLDED_EFFECTS = f"""
    SELECT * REPLACE (lower(rtrim(session_fk, ' ')) AS session_fk)
    FROM ({latest_effects_sql(per="lower(rtrim(r.session_fk, ' ')), lower(rtrim(r.effect_type, ' '))")})"""
CASELESS_SESSIONS_WITH_DISCOUNTS = join_discounts_sql(
    clean_sessions_sql(_CASE_FOLDED_SESSIONS),
    effects_summary_sql(
        _CASE_FOLDED_EFFECTS,
        f"lower(trim(effect_type, ' ')) IN {DISCOUNT_TYPES.lower()}",
    ),
)

EFFECT_DETAILS = f"""
    SELECT effect_id, session_fk AS session_id, customer_profile_fk, {parse_timestamp_sql("created_ts")} AS created_at,
           nullif(trim(r.effect_type, ' '), '') AS effect_type, nullif(trim(r.name, ' '), '') AS name,
           coalesce(CASE WHEN trim(r.effect_type, ' ') IN {DISCOUNT_TYPES} THEN {parse_amount_sql("value")} END, 0)
               ::DECIMAL(18,2) AS discount_usd,
           _load_ts AS _src_load_ts
    FROM effects_raw r WHERE effect_id IS NOT NULL AND session_fk IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY effect_id {order_by_latest_sql(EFFECT_FIELDS)}) = 1"""

DATE_DIMENSION = """
    SELECT strftime(d, '%Y%m%d')::INTEGER AS date_key, d::DATE AS full_date, year(d)::INTEGER AS year,
           quarter(d)::INTEGER AS quarter, month(d)::INTEGER AS month, monthname(d) AS month_name,
           day(d)::INTEGER AS day_of_month
    FROM range(DATE '2025-01-01', DATE '2025-04-01', INTERVAL 1 DAY) days(d)"""
STORE_DIMENSION = dim_store_sql(CLEAN_SESSIONS)
ORDER_FACT = fact_orders_sql(SESSIONS_WITH_DISCOUNTS)
OVERALL_KPIS = f"SELECT {KPI_COLUMNS} FROM ({ORDER_FACT})"

INGESTED_SESSIONS = ingested_rows_sql("sessions_csv", SESSION_FIELDS)
INGESTED_EFFECTS = ingested_rows_sql("effects_csv", EFFECT_FIELDS)
BRONZE_LOAD_SUMMARY = f"""
    {load_summary_sql("customer_sessions_raw", "sessions_csv", SESSION_FIELDS)}
    UNION ALL {load_summary_sql("effects_raw", "effects_csv", EFFECT_FIELDS)}"""

_CSV_CTES = f"WITH landed_sessions AS ({INGESTED_SESSIONS}), landed_effects AS ({INGESTED_EFFECTS})"
_CSV_REPORTING = reporting_sql("landed_sessions", "landed_effects")
ORDER_FACT_FROM_CSV = f"{_CSV_CTES} {fact_orders_sql(_CSV_REPORTING)}"
COUNTS_BEFORE_AFTER_RESTART = f"""
    {_CSV_CTES}, counts(table_name, row_count) AS (
        SELECT 'bronze.customer_sessions_raw', {row_count_sql("FROM landed_sessions")}
        UNION ALL SELECT 'bronze.effects_raw', {row_count_sql("FROM landed_effects")}
        UNION ALL SELECT 'silver.customer_sessions', {row_count_sql(latest_sessions_sql("landed_sessions"))}
        UNION ALL SELECT 'silver.effects_summary', {row_count_sql(effects_summary_sql(latest_effects_sql("landed_effects")))}
        UNION ALL SELECT 'silver.sessions_with_discounts', {row_count_sql(_CSV_REPORTING)}
        UNION ALL SELECT 'gold.dim_store', {row_count_sql(dim_store_sql(_CSV_REPORTING))}
        UNION ALL SELECT 'gold.fact_orders', {row_count_sql(fact_orders_sql(_CSV_REPORTING))})
    SELECT table_name, if(table_name LIKE 'bronze%', row_count, 0) AS rows_after_stop, row_count FROM counts"""

DELIVERED_SESSIONS = f"""(
    SELECT *, 'customer_sessions.csv' AS _file_name, {LOAD_TIME} AS _load_ts FROM customer_sessions_stage)"""
DELIVERED_EFFECTS = f"""(
    SELECT *, 'effects.csv' AS _file_name, {LOAD_TIME} AS _load_ts FROM effects_stage
    WHERE coalesce(length(name), 0) <= 256 AND coalesce(length(value), 0) <= 128)"""
ALL_SESSIONS = f"(FROM customer_sessions_raw UNION ALL FROM {DELIVERED_SESSIONS})"
ALL_EFFECTS = f"(FROM effects_raw UNION ALL FROM {DELIVERED_EFFECTS})"
REPORTING_AFTER_DELIVERY = reporting_sql(ALL_SESSIONS, ALL_EFFECTS)

INGESTION_COUNTS = f"""
    WITH counts(table_name, rows_before, staged, rows_landed) AS (
        SELECT 'customer_sessions_raw', {row_count_sql("FROM customer_sessions_raw")},
               {row_count_sql("FROM customer_sessions_stage")}, {row_count_sql(DELIVERED_SESSIONS)}
        UNION ALL SELECT 'effects_raw', {row_count_sql("FROM effects_raw")},
               {row_count_sql("FROM effects_stage")}, {row_count_sql(DELIVERED_EFFECTS)})
    SELECT table_name, rows_before, rows_landed, staged - rows_landed AS rows_quarantined,
           rows_before + rows_landed AS rows_after
    FROM counts"""

CONTROL_TOTALS = control_totals_sql("customer_sessions_raw", "effects_raw")
CONTROL_TOTALS_AFTER_STRICT_RELOAD = f"""
    WITH offenders AS (
        SELECT 1 FROM {DELIVERED_EFFECTS} WHERE session_fk IS NULL
        UNION ALL SELECT 1 FROM {DELIVERED_SESSIONS} WHERE session_id IS NULL
        UNION ALL SELECT 1 FROM {DELIVERED_SESSIONS} r
        QUALIFY row_number() OVER (PARTITION BY session_id {order_by_latest_sql(SESSION_FIELDS)}) = 1
            AND length(trim(state, ' ')) > 20)
    SELECT table_name, 'rolled_back' AS outcome, row_count, control_total
    FROM ({CONTROL_TOTALS}) WHERE EXISTS (FROM offenders)
    UNION ALL SELECT table_name, 'committed', row_count, control_total
    FROM ({control_totals_sql(DELIVERED_SESSIONS, DELIVERED_EFFECTS)}) WHERE NOT EXISTS (FROM offenders)"""

VIEW_COUNTS_BEFORE_AFTER_RELOAD = f"""
    SELECT 'gold.dim_date' AS view_name, {row_count_sql(DATE_DIMENSION)} AS rows_before, {row_count_sql(DATE_DIMENSION)} AS rows_after
    UNION ALL SELECT 'gold.dim_store', {row_count_sql(STORE_DIMENSION)}, {row_count_sql(dim_store_sql(REPORTING_AFTER_DELIVERY))}
    UNION ALL SELECT 'gold.fact_orders', {row_count_sql(ORDER_FACT)}, {row_count_sql(fact_orders_sql(REPORTING_AFTER_DELIVERY))}"""

COUNTS_BEFORE_AFTER_VACUUM = f"""
    WITH counts(table_name, rows_replaced, row_count) AS (
        SELECT 'bronze.' || table_name, rows_before, rows_after FROM ({INGESTION_COUNTS})
        UNION ALL SELECT table_name, earlier.row_count, later.row_count
        FROM ({CONTROL_TOTALS}) earlier JOIN ({control_totals_sql(ALL_SESSIONS, ALL_EFFECTS)}) later USING (table_name))
    SELECT *, row_count AS rows_stored FROM counts"""
