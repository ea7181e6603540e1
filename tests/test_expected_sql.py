"""Compare each exact query with independent reference SQL on the sample, edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparison import assert_same_table, connect_duckdb
from tillhouse.maintenance import expected_sql as maintenance_sql
from tillhouse.maintenance import queries as maintenance
from tillhouse.models import expected_sql as models_sql
from tillhouse.models import queries as models
from tillhouse.plans import expected_sql as plans_sql
from tillhouse.plans import queries as plans
from tillhouse.quality import expected_sql as quality_sql
from tillhouse.quality import queries as quality
from tillhouse.reports import expected_sql as reports_sql
from tillhouse.reports import queries as reports
from tillhouse.streaming import expected_sql as streaming_sql
from tillhouse.streaming import queries as streaming

EXPECTED_SQL = {
    plans.warehouse_full_run: plans_sql.ORDER_FACT_FROM_CSV,
    plans.warehouse_restart: plans_sql.COUNTS_BEFORE_AFTER_RESTART,
    plans.warehouse_space_reclaim: plans_sql.COUNTS_BEFORE_AFTER_VACUUM,
    plans.bronze_load: plans_sql.BRONZE_LOAD_SUMMARY,
    plans.bronze_load_sessions: plans_sql.INGESTED_SESSIONS,
    plans.bronze_load_effects: plans_sql.INGESTED_EFFECTS,
    plans.bronze_land_stage: plans_sql.INGESTION_COUNTS,
    plans.silver_load: plans_sql.CONTROL_TOTALS,
    plans.silver_load_rollback: plans_sql.CONTROL_TOTALS_AFTER_STRICT_RELOAD,
    plans.gold_build: plans_sql.VIEW_COUNTS_BEFORE_AFTER_RELOAD,
    plans.typed_sessions: plans_sql.TYPED_SESSIONS,
    plans.silver_customer_sessions: plans_sql.CLEAN_SESSIONS,
    plans.silver_effects_summary: plans_sql.EFFECTS_SUMMARY,
    plans.silver_sessions_with_discounts: plans_sql.SESSIONS_WITH_DISCOUNTS,
    plans.silver_caseless_keys: plans_sql.CASELESS_SESSIONS_WITH_DISCOUNTS,
    plans.silver_effect_details: plans_sql.EFFECT_DETAILS,
    plans.gold_dim_store: plans_sql.STORE_DIMENSION,
    plans.gold_fact_orders: plans_sql.ORDER_FACT,
    plans.gold_kpis: plans_sql.OVERALL_KPIS,
    quality.bronze_check_suite: quality_sql.BRONZE_CHECKS,
    quality.silver_check_suite: quality_sql.SILVER_CHECKS,
    quality.gold_check_suite: quality_sql.GOLD_CHECKS,
    quality.bronze_schema_listing: quality_sql.SCHEMA_LISTING,
    quality.bronze_state_mix: quality_sql.STATE_MIX,
    quality.bronze_top_effect_types: quality_sql.TOP_EFFECT_TYPES,
    quality.bronze_orphan_effects: quality_sql.ORPHAN_EFFECTS,
    quality.bronze_duplicate_sessions: quality_sql.DUPLICATE_SESSIONS,
    quality.bronze_delivery_delays: quality_sql.DELIVERY_DELAYS,
    quality.silver_delivery_impact: quality_sql.DELIVERY_IMPACT,
    quality.silver_state_channel_mix: quality_sql.STATE_CHANNEL_MIX,
    quality.silver_discount_sanity: quality_sql.IMPLAUSIBLE_DISCOUNTS,
    quality.silver_reconciliation: quality_sql.LOAD_RECONCILIATION,
    quality.discount_understatement: quality_sql.UNDERSTATED_DISCOUNTS,
    quality.csv_rejected_records: quality_sql.REJECTED_RECORDS,
    quality.stage_constraint_gate: quality_sql.STAGE_VALIDATION,
    quality.parse_failure_report: quality_sql.PARSE_FAILURES,
    quality.gold_dimension_coverage: quality_sql.DIMENSION_COVERAGE,
    quality.latest_rows_peek: quality_sql.LATEST_ROW_KEYS,
    maintenance.warehouse_nightly_run: maintenance_sql.MERGED_REPORTING,
    maintenance.warehouse_load_withdrawal: maintenance_sql.ROLLBACK_OUTCOMES,
    maintenance.silver_sessions_upsert: maintenance_sql.MERGED_SESSIONS,
    maintenance.silver_effects_upsert: maintenance_sql.MERGED_SUMMARY,
    maintenance.gold_fact_refresh: maintenance_sql.CHANGED_FACT_DAYS,
    maintenance.dim_store_merge: maintenance_sql.MERGED_STORES,
    maintenance.session_state_history: maintenance_sql.SESSION_VERSIONS,
    maintenance.bronze_compaction: maintenance_sql.COMPACTED_SESSIONS,
    maintenance.gold_quarter_backfill: maintenance_sql.QUARTER_METRICS,
    maintenance.gold_star_export: maintenance_sql.ORDER_EXTRACT,
    reports.gold_kpi_bridge: reports_sql.KPI_BRIDGE,
    reports.kpi_cube: reports_sql.KPI_CUBE,
    reports.daily_kpi_calendar: reports_sql.DAILY_KPIS,
    reports.kpi_restatement: reports_sql.RESTATED_KPIS,
    reports.store_month_ranking: reports_sql.STORE_RANKING,
    reports.store_day_anomalies: reports_sql.DISCOUNT_ANOMALIES,
    reports.discount_depth_bands: reports_sql.DEPTH_BANDS,
    reports.time_to_close: reports_sql.CLOSING_TIMES,
    reports.order_audit_sample: reports_sql.AUDIT_SAMPLE,
    reports.customer_value_scores: reports_sql.RFM_SCORES,
    reports.cohort_retention: reports_sql.COHORT_RETENTION,
    reports.abandoned_cart_recovery: reports_sql.CART_RECOVERY,
    reports.coupon_refusal_bursts: reports_sql.REFUSAL_BURSTS,
    reports.profile_identity_groups: reports_sql.IDENTITY_GROUPS,
    reports.promotion_performance: reports_sql.PROMOTION_PERFORMANCE,
    reports.promotion_holdout_readout: reports_sql.HOLDOUT_READOUT,
    reports.frequent_promotion_sets: reports_sql.FREQUENT_ITEMSETS,
    models.discount_response_fit: models_sql.BASKET_RESPONSE,
    streaming.stream_sessions_with_discounts: streaming_sql.LIVE_REPORTING,
    streaming.stream_daily_orders: streaming_sql.DAILY_ORDERS,
    streaming.stream_effect_dedupe: streaming_sql.DISTINCT_MESSAGES,
    streaming.stream_hourly_effects: streaming_sql.HOURLY_EFFECTS,
    streaming.stream_session_effect_join: streaming_sql.EARLY_EFFECTS,
    streaming.stream_customer_visits: streaming_sql.CUSTOMER_VISITS,
    streaming.stream_load_monitor: streaming_sql.LOAD_QUALITY,
    streaming.stream_bronze_ingest: streaming_sql.INGESTED_VALUES,
}
# Excluded from the comparison because the reference SQL cannot reproduce their values.
NONDETERMINISTIC_COLUMNS = {
    quality.latest_rows_peek: ["row_text"],
    streaming.stream_bronze_ingest: ["_load_ts"],
    plans.warehouse_space_reclaim: ["bytes_freed"],
}


@pytest.fixture(
    scope="module", params=["sample_folder", "awkward_folder", "empty_folder"]
)
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(request, spark, folder):
    """Yield a future per selected query. Queries run concurrently because each one leaves most cores idle."""
    selected = {
        item.callspec.params["query"]
        for item in request.session.items
        if item.module is request.module
    }
    with ThreadPoolExecutor(6) as pool:
        yield {
            query: pool.submit(lambda query: query(spark, folder).toArrow(), query)
            for query in EXPECTED_SQL
            if query in selected
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", EXPECTED_SQL, ids=lambda query: query.__name__)
def test_query_matches_expected_sql(results, folder, query):
    actual = (
        results[query].result().drop_columns(NONDETERMINISTIC_COLUMNS.get(query, []))
    )
    assert_same_table(
        actual, connect_duckdb(folder).sql(EXPECTED_SQL[query]).to_arrow_table()
    )
