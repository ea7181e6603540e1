"""Brute-force DuckDB reference queries that compute the expected report results for tests."""

from tillhouse.plans.expected_sql import (
    DATE_DIMENSION,
    CLEAN_SESSIONS,
    EFFECT_DETAILS,
    IN_PERIOD_FILTER,
    KPI_COLUMNS,
    MONTH,
    ORDER_FACT,
    REPORTING_WITH_CUSTOMER,
    SESSIONS_WITH_CUSTOMER,
    SESSIONS_WITH_DISCOUNTS,
    fact_orders_sql,
    reporting_sql,
    parse_timestamp_sql,
)

_ORDERS = f"FROM ({REPORTING_WITH_CUSTOMER}) WHERE state = 'closed' AND customer_profile_fk IS NOT NULL"


def _kpis_as_of_sql(as_of_date: str) -> str:
    raw_subqueries = (
        f"(FROM {table} WHERE _load_ts < TIMESTAMP '{as_of_date}')"
        for table in ("customer_sessions_raw", "effects_raw")
    )
    return f"""
    SELECT DATE '{as_of_date}' AS as_of, {MONTH} AS month, {KPI_COLUMNS}
    FROM ({fact_orders_sql(reporting_sql(*raw_subqueries))}) GROUP BY 2"""


KPI_BRIDGE = f"""
    SELECT {MONTH} AS month, coalesce(sum(total_usd) FILTER (state = 'closed'), 0) AS gmv,
           sum(discount_amount_usd) AS discount,
           coalesce(sum(discount_amount_usd) FILTER (state IS DISTINCT FROM 'closed'), 0) AS discount_not_closed,
           coalesce(sum(discount_amount_usd) FILTER (state = 'closed' AND total_usd IS NULL), 0)
               AS discount_without_total,
           discount - discount_not_closed - discount_without_total AS discount_realised,
           gmv - discount_realised AS net
    FROM ({ORDER_FACT}) GROUP BY 1"""

KPI_CUBE = f"""
    SELECT grouping(month, channel, store_integration_id)::INTEGER AS total_level,
           month, channel, store_integration_id, {KPI_COLUMNS}
    FROM (SELECT *, {MONTH} AS month FROM ({ORDER_FACT}))
    GROUP BY CUBE (month, channel, store_integration_id) HAVING count(*) > 0"""

DAILY_KPIS = f"""
    WITH days AS (
        SELECT full_date, channel, coalesce(COLUMNS(['order_count', 'closed_count', 'gmv', 'discount', 'net']), 0)
        FROM (SELECT date_key, full_date, unnest(['Online', 'Offline']) AS channel FROM ({DATE_DIMENSION}))
        LEFT JOIN (SELECT date_key, channel, {KPI_COLUMNS} FROM ({ORDER_FACT}) GROUP BY ALL) USING (date_key, channel))
    SELECT *,
           (SELECT sum(net) FROM days e WHERE e.channel = d.channel AND e.full_date <= d.full_date) AS net_to_date,
           (SELECT sum(net) FROM days e WHERE e.channel = d.channel AND d.full_date - e.full_date BETWEEN 0 AND 6)
               AS net_7d
    FROM days d"""

RESTATED_KPIS = f"""
    WITH figures AS ({" UNION ALL ".join(_kpis_as_of_sql(f"2025-0{month}-02") for month in (2, 3, 4, 5))})
    SELECT f.*, f.net - p.net AS net_change
    FROM figures f LEFT JOIN figures p ON p.month = f.month AND month(p.as_of) = month(f.as_of) - 1"""

STORE_RANKING = f"""
    WITH months AS (
        SELECT {MONTH} AS month, store_integration_id, coalesce(sum(net_revenue), 0) AS net
        FROM ({ORDER_FACT}) WHERE store_integration_id IS NOT NULL GROUP BY ALL)
    SELECT m.*, (1 + (SELECT count(*) FROM months o WHERE o.month = m.month AND o.net > m.net))::INTEGER AS net_rank,
           m.net / nullif((SELECT sum(net) FROM months o WHERE o.month = m.month), 0) AS net_share,
           m.net - p.net AS net_change
    FROM months m LEFT JOIN months p ON p.month = m.month - 1 AND p.store_integration_id = m.store_integration_id"""

DISCOUNT_ANOMALIES = f"""
    WITH fact AS ({ORDER_FACT}), days AS (
        SELECT store_integration_id, full_date, coalesce(sum(discount_amount_usd), 0) AS discount
        FROM (SELECT store_integration_id, unnest((SELECT list(date_key) FROM ({DATE_DIMENSION}))) AS date_key
              FROM (SELECT DISTINCT store_integration_id FROM fact WHERE store_integration_id IS NOT NULL))
        JOIN ({DATE_DIMENSION}) USING (date_key) LEFT JOIN fact USING (store_integration_id, date_key) GROUP BY ALL)
    SELECT d.*, avg(b.discount) AS baseline_mean, stddev_samp(b.discount) AS baseline_sd
    FROM days d JOIN days b
        ON b.store_integration_id = d.store_integration_id AND d.full_date - b.full_date BETWEEN 1 AND 28
    WHERE d.full_date >= DATE '2025-01-29' GROUP BY ALL
    HAVING count(DISTINCT b.discount) > 1 AND abs(d.discount - baseline_mean) > 3 * baseline_sd"""

DEPTH_BANDS = f"""
    SELECT channel,
           CASE WHEN discount_depth > 1 THEN 'excess' WHEN discount_depth > 0.25 THEN 'high'
                WHEN discount_depth > 0.10 THEN 'medium' WHEN discount_depth > 0 THEN 'low'
                WHEN discount_depth = 0 THEN 'none' ELSE 'negative' END AS depth_band,
           count(*) AS order_count, sum(total_usd) AS gmv, sum(discount_amount_usd) AS discount,
           avg(items) AS mean_items, list_sort(list(total_usd))[(count(*) + 1) // 2] AS median_total_usd
    FROM ({ORDER_FACT}) WHERE discount_depth IS NOT NULL GROUP BY 1, 2"""

CLOSING_TIMES = f"""
    WITH timed AS (
        SELECT channel, state,
               epoch_ms(if(state = 'closed', {parse_timestamp_sql("closedat")}, {parse_timestamp_sql("cancelledat")}))
                   - epoch_ms(created_at) AS ms
        FROM ({SESSIONS_WITH_CUSTOMER}) WHERE state IN ('closed', 'cancelled')
    ), sorted AS (
        SELECT channel, state, count(*) AS session_count, count(*) FILTER (ms >= 0) AS n,
               list_sort(list(ms) FILTER (ms >= 0)) AS usable
        FROM timed GROUP BY ALL)
    SELECT channel, state, session_count, session_count - n AS unusable_count, usable[(n + 1) // 2] AS p50_ms,
           usable[(9 * n + 9) // 10] AS p90_ms, usable[(99 * n + 99) // 100] AS p99_ms
    FROM sorted"""

AUDIT_SAMPLE = f"""
    SELECT session_id, month(created_at)::INTEGER AS month, channel, total_usd, discount_amount_usd,
           greatest(count(*) OVER stratum / 25, 1) AS weight
    FROM ({SESSIONS_WITH_DISCOUNTS}) WHERE state = 'closed' AND {IN_PERIOD_FILTER}
    WINDOW stratum AS (PARTITION BY month(created_at), channel)
    QUALIFY row_number() OVER (stratum ORDER BY sha256('audit:' || session_id)) <= 25"""

RFM_SCORES = f"""
    WITH buyers AS (
        SELECT customer_profile_fk, (DATE '2025-04-01' - max(created_at)::DATE)::INTEGER AS recency_days,
               count(*) AS order_count, coalesce(sum(net_revenue), 0) AS net
        {_ORDERS} AND {IN_PERIOD_FILTER} GROUP BY 1)
    SELECT *, (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS recency_score,
           (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INTEGER AS frequency_score,
           (1 + 5 * (rank() OVER (ORDER BY net) - 1) // count(*) OVER ())::INTEGER AS spend_score
    FROM buyers"""

COHORT_RETENTION = f"""
    WITH placed AS (SELECT *, date_trunc('week', created_at)::DATE AS week {_ORDERS} AND created_at IS NOT NULL),
    won AS (
        SELECT DISTINCT ON (customer_profile_fk) customer_profile_fk, week AS cohort_week,
               discount_amount_usd > 0 AS first_discounted
        FROM placed ORDER BY created_at, session_id),
    sizes AS (SELECT cohort_week, first_discounted, count(*) AS cohort_size FROM won GROUP BY ALL)
    SELECT cohort_week, first_discounted, ((week - cohort_week) // 7)::INTEGER AS week_offset,
           count(DISTINCT customer_profile_fk) AS active_customers, cohort_size,
           active_customers / cohort_size AS retention
    FROM placed JOIN won USING (customer_profile_fk) JOIN sizes USING (cohort_week, first_discounted)
    GROUP BY 1, 2, 3, cohort_size"""

CART_RECOVERY = f"""
    WITH sessions AS (FROM ({SESSIONS_WITH_CUSTOMER}) WHERE customer_profile_fk IS NOT NULL AND created_at IS NOT NULL)
    SELECT c.session_id, c.customer_profile_fk, c.created_at, o.session_id AS order_session_id,
           o.created_at AS order_created_at, o.channel AS order_channel, o.total_usd AS order_total_usd
    FROM sessions c LEFT JOIN sessions o ON o.customer_profile_fk = c.customer_profile_fk AND o.state = 'closed'
        AND o.created_at > c.created_at AND o.created_at <= c.created_at + INTERVAL 168 HOUR
    WHERE c.state = 'open'
    QUALIFY row_number() OVER (PARTITION BY c.session_id ORDER BY o.created_at, o.session_id) = 1"""

REFUSAL_BURSTS = f"""
    WITH refusals AS (FROM ({EFFECT_DETAILS}) WHERE effect_type = 'couponRefused'), bursts AS (
        SELECT r.effect_id, r.customer_profile_fk, r.created_at, count(*) AS burst
        FROM refusals r JOIN refusals o ON o.customer_profile_fk = r.customer_profile_fk
            AND o.created_at BETWEEN r.created_at - INTERVAL 10 MINUTE AND r.created_at
        GROUP BY ALL)
    SELECT customer_profile_fk, max(burst) AS peak_burst, first(created_at ORDER BY burst DESC, created_at) AS peak_at,
           count(*) AS refusal_count
    FROM bursts GROUP BY 1 HAVING peak_burst >= 5"""

IDENTITY_GROUPS = """
    WITH RECURSIVE placed(session, profile) AS (
        SELECT session_id, customer_profile_fk FROM customer_sessions_raw
        UNION SELECT session_fk, customer_profile_fk FROM effects_raw
    ), labels(profile, group_id) USING KEY (profile) AS (
        SELECT DISTINCT profile, profile FROM placed WHERE profile IS NOT NULL
        UNION ALL
        SELECT profile, min(offer)
        FROM (SELECT session, min(group_id) AS offer FROM labels JOIN placed USING (profile) GROUP BY session)
        JOIN placed USING (session) JOIN recurring.labels known USING (profile)
        WHERE session != '' AND offer < known.group_id GROUP BY profile)
    SELECT profile AS customer_profile_fk, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM labels"""

PROMOTION_PERFORMANCE = f"""
    WITH effects AS (
        SELECT name, session_id, state, total_usd, discount_usd,
               row_number() OVER (PARTITION BY name, session_id) = 1 AS is_first
        FROM ({EFFECT_DETAILS}) JOIN (FROM ({CLEAN_SESSIONS}) WHERE {IN_PERIOD_FILTER}) USING (session_id))
    SELECT name, count(*) AS effect_count, count(DISTINCT session_id) AS session_count,
           count(DISTINCT session_id) FILTER (state = 'closed') AS closed_count,
           coalesce(sum(total_usd) FILTER (state = 'closed' AND is_first), 0) AS gmv,
           coalesce(sum(discount_usd) FILTER (state = 'closed'), 0) AS discount
    FROM effects GROUP BY name"""

FREQUENT_ITEMSETS = f"""
    WITH RECURSIVE members AS (SELECT DISTINCT session_id, name FROM ({EFFECT_DETAILS}) WHERE name IS NOT NULL),
    baskets AS (SELECT count(DISTINCT session_id) AS n FROM members),
    singles AS (SELECT name, list(session_id) AS holders, count(*) / (FROM baskets) AS share FROM members GROUP BY 1),
    grown(names, holders, share) AS (
        SELECT [name], holders, share FROM singles
        UNION ALL SELECT list_append(g.names, s.name), list_intersect(g.holders, s.holders) AS shared, g.share * s.share
        FROM grown g JOIN singles s ON s.name > g.names[-1]
        WHERE len(shared) >= 5 AND len(shared) * 100 >= (FROM baskets))
    SELECT names, len(names)::INTEGER AS set_size, len(holders) AS session_count,
           len(holders) / (FROM baskets) / share AS lift
    FROM grown WHERE len(names) >= 2"""


def _treatment_effect_sql(outcome: str, column: str) -> str:
    treated, holdout = (
        f"({column}) FILTER (arms = ['{arm}'])" for arm in ("treated", "holdout")
    )
    return f"""avg{treated} - avg{holdout} AS {outcome}_effect,
        sqrt(var_samp{treated} / count{treated} + var_samp{holdout} / count{holdout}) AS {outcome}_se"""


HOLDOUT_READOUT = f"""
    WITH members AS (
        SELECT trim(a.name, ' ') AS name, session_id, list(DISTINCT arm) AS arms,
               if(state = 'closed', 1, 0) AS ordered, coalesce(net_revenue, 0)::DOUBLE AS net
        FROM promotion_assignments a JOIN ({SESSIONS_WITH_DISCOUNTS}) ON session_fk = session_id
        WHERE {IN_PERIOD_FILTER} AND arm IN ('treated', 'holdout') AND trim(a.name, ' ') != '' GROUP BY ALL)
    SELECT name, count(*) FILTER (arms = ['treated']) AS treated_count,
           count(*) FILTER (arms = ['holdout']) AS holdout_count, count(*) FILTER (len(arms) = 2) AS conflict_count,
           {_treatment_effect_sql("order", "ordered")}, {_treatment_effect_sql("net", "net")}
    FROM members GROUP BY name"""
