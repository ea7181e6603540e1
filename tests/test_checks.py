"""Tests that each data quality check detects the defect it targets. All defects are synthetic."""

import json
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.comparison import to_multiset, get_physical_plan
from tests.rows import make_effect, make_raw_effects_df, make_raw_sessions_df, report
from tillhouse.cli import main
from tillhouse.period import Period
from tillhouse.plans import gold, silver
from tillhouse.plans.queries import gold_dim_store, gold_kpis
from tillhouse.plans.silver_load import load_silver
from tillhouse.plans.steps import StepLog
from tillhouse.quality.gold import check_gold
from tillhouse.quality.peek import preview_latest_rows
from tillhouse.quality.published import REPORTS, run_published_report
from tillhouse.quality.queries import silver_check_suite
from tillhouse.schemas import EFFECTS, SESSIONS, SESSIONS_WITH_DISCOUNTS, SILVER_TABLES


def test_counts_fact_rows_with_unmatched_date_or_store(spark):
    store_by_session = {"a": "A", "b": "B", "c": "B", "d": None}
    raw_rows = [
        report(session_id, store_integration_id=store_id, channel="store")
        for session_id, store_id in store_by_session.items()
    ]
    raw_rows += [report(session_id, created="2025-03-01") for session_id in "efg"]
    sessions_df = silver.sessions_with_discounts(
        make_raw_sessions_df(spark, *raw_rows), make_raw_effects_df(spark)
    )
    dim_date_df = gold.build_dim_date(spark).filter("month = 1")
    dim_store_df = gold.build_dim_store(sessions_df).filter(
        "store_integration_id != 'B'"
    )
    result_df = check_gold(dim_date_df, dim_store_df, gold.fact_orders(sessions_df))
    assert to_multiset(
        result_df, "unknown_day_rows", "unknown_store_rows", "no_store_rows"
    ) == {(3, 2, 1): 1}


def test_preview_includes_all_columns(spark):
    effects_df = make_raw_effects_df(
        spark, make_effect(load=1), make_effect(load=2, name='say "hi"')
    )
    preview = json.loads(
        preview_latest_rows(effects_df, "_load_ts", "effect_id", count=1)
        .first()
        .row_text
    )
    assert preview == dict.fromkeys(effects_df.columns) | make_effect(
        name='say "hi"'
    ) | {"_load_ts": "2025-01-03T02:00:00.000"}


def test_silver_load_logs_step_and_total_durations(spark, store):
    load_silver(
        store,
        make_raw_sessions_df(spark, report()),
        make_raw_effects_df(spark),
        log=(log := StepLog()),
    )
    durations = {step.step: step.seconds for step in log.to_frame(spark).collect()}
    sessions_secs, summary_secs, reporting_secs = (
        durations[f"silver.{table.name}"] for table in SILVER_TABLES
    )
    assert (
        0 < min(sessions_secs, summary_secs, reporting_secs)
        and max(sessions_secs, summary_secs) + reporting_secs < durations["silver"]
    )


def test_reports_read_published_tables_using_warehouse_rules_and_period(
    spark, warehouse, capsys
):
    sessions_df = make_raw_sessions_df(
        spark, report(created="2025-05-05"), report("winter")
    )
    effects_df = make_raw_effects_df(
        spark, make_effect(), make_effect(effect_id="2", value="7")
    )
    warehouse.bronze.replace_all({SESSIONS.raw: sessions_df, EFFECTS.raw: effects_df})
    published = load_silver(
        warehouse.silver,
        sessions_df,
        effects_df,
        silver.Rules(effect_identity=("effect_id",)),
    )
    gold.build_gold(warehouse, Period(date(2025, 5, 1), date(2025, 6, 1)))

    kpis_df = gold_kpis(spark, warehouse.root)
    assert (
        to_multiset(kpis_df)
        == to_multiset(gold.compute_kpis(warehouse.table("gold.fact_orders")))
        == {(1, 1, 100, 12, 88): 1}
    )
    report_dfs = [run_published_report(spark, warehouse.root, name) for name in REPORTS]
    for df in (kpis_df, gold_dim_store(spark, warehouse.root), *report_dfs):
        assert "/silver/" in get_physical_plan(
            df, "formatted"
        ) and "/bronze/" not in get_physical_plan(df, "formatted")

    corrupted_revenue = F.expr("if(session_id = 'winter', 1, net_revenue)")
    corrupted_df = published.read(SESSIONS_WITH_DISCOUNTS).withColumn(
        "net_revenue", corrupted_revenue
    )
    warehouse.silver.replace(SESSIONS_WITH_DISCOUNTS, corrupted_df)
    assert silver_check_suite(spark, warehouse.root).first().net_revenue_mismatches == 1
    assert main(["report", "drift", "--warehouse", warehouse.root], spark) == 0
    assert "winter" in (stdout := capsys.readouterr().out) and "s1" not in stdout


def test_report_raises_for_non_warehouse_directory(spark, tmp_path):
    with pytest.raises(LookupError):
        run_published_report(spark, str(tmp_path), "kpis")
