"""Test that built-in queries match the published warehouse tables under custom silver rules and reporting periods."""

from datetime import date
from uuid import uuid4

import pytest

from tests.comparison import to_multiset
from tests.rows import make_effect, make_raw_effects_df, make_raw_sessions_df, report
from tillhouse.cli import main
from tillhouse.maintenance.queries import gold_star_export
from tillhouse.models.queries import conversion_model
from tillhouse.period import Period
from tillhouse.plans import gold
from tillhouse.plans.layers import PERIOD_SETTING, open_layers
from tillhouse.plans.silver import Rules
from tillhouse.plans.silver_load import load_silver
from tillhouse.plans.warehouse import Warehouse
from tillhouse.quality.queries import discount_understatement, silver_reconciliation
from tillhouse.reports.kpis import get_month_end_close_dates
from tillhouse.reports.queries import kpi_restatement
from tillhouse.schemas import EFFECTS, SESSIONS
from tillhouse.session import with_settings
from tillhouse.sources.dataset import ASSIGNMENTS_DDL

IN_MAY, IN_JUNE = 130, 160


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    """Publish one May order with three session key variants. A June load corrects its total and reverses a discount."""
    sessions_df = make_raw_sessions_df(
        spark,
        report("A", IN_MAY, created="2025-05-05"),
        report("a ", IN_JUNE, created="2025-05-05", total_usd="90"),
    )
    effects_df = make_raw_effects_df(
        spark,
        make_effect("A", IN_MAY),
        make_effect(
            "a", IN_MAY, effect_id="2", effect_type="setdiscountperitem", value="7"
        ),
        make_effect("A", IN_MAY, effect_id="3", value="1"),
        make_effect("a ", IN_JUNE, effect_id="3", effect_type="couponRefused"),
    )
    warehouse = Warehouse(
        spark, str(tmp_path_factory.mktemp("published")), prefix=f"test_{uuid4().hex}_"
    )
    warehouse.bronze.replace_all({SESSIONS.raw: sessions_df, EFFECTS.raw: effects_df})
    load_silver(
        warehouse.silver,
        sessions_df,
        effects_df,
        Rules(effect_identity=("effect_id",), caseless=True),
    )
    gold.build_gold(warehouse, Period(date(2025, 5, 1), date(2025, 6, 1)))
    return warehouse.root


def test_final_restatement_matches_published_fact(spark, root):
    assert to_multiset(
        kpi_restatement(spark, root),
        "as_of",
        "order_count",
        "discount",
        "net",
        "net_change",
    ) == {
        (date(2025, 6, 2), 1, 13, 87, None): 1,
        (date(2025, 7, 2), 1, 12, 78, -9): 1,
    }
    assert to_multiset(open_layers(spark, root).fact(), "net_revenue") == {(78,): 1}


def test_reconciliation_matches_silver_deduplication(spark, root):
    loads_df = silver_reconciliation(spark, root).selectExpr(
        "*", "month(_load_ts) AS month"
    )
    assert to_multiset(
        loads_df, "table_name", "month", "kept_rows", "superseded_rows"
    ) == {
        ("customer_sessions_raw", 5, 0, 1): 1,
        ("customer_sessions_raw", 6, 1, 0): 1,
        ("effects_raw", 5, 2, 1): 1,
        ("effects_raw", 6, 1, 0): 1,
    }


def test_no_discount_understatement_when_deduplicating_by_effect_id(spark, root):
    assert discount_understatement(spark, root).isEmpty()


def test_promotion_assignment_keys_are_normalized_to_match_sessions(spark, root):
    assignments_df = spark.createDataFrame(
        [(1, "A ", "Spring", "treated")], ASSIGNMENTS_DDL
    )
    assignments_df.write.parquet(f"{root}/promotion_assignments.parquet")
    layers = open_layers(spark, root)
    assert (
        to_multiset(layers.draws(), "session_fk")
        == to_multiset(layers.reporting(), "session_id")
        == {("a",): 1}
    )


def test_export_contains_published_orders(spark, root):
    assert to_multiset(gold_star_export(spark, root), "net_revenue") == {(78,): 1}


@pytest.mark.parametrize(
    ("period", "orders"), [("2025Q2", 1), ("2025-05-06/2025-06-01", 0)]
)
def test_period_override_applies_to_single_query_run(
    spark, root, tmp_path, period, orders
):
    output_path = str(tmp_path / "orders")
    with with_settings(spark, {PERIOD_SETTING: "2020Q1"}):
        assert (
            main(
                [
                    "query",
                    "gold_fact_orders",
                    "--tables",
                    root,
                    "--period",
                    period,
                    "--output",
                    output_path,
                ],
                spark,
            )
            == 0
        )
        assert open_layers(spark, root).period == Period.quarter(2020, 1)
    assert spark.read.parquet(output_path).count() == orders
    assert open_layers(spark, root).period == Period(date(2025, 5, 1), date(2025, 6, 1))


def test_model_holdout_starts_at_last_month_of_period(spark, sample_folder):
    february_df = (
        open_layers(spark, sample_folder).reporting().filter("month(created_at) = 2")
    )
    with with_settings(spark, {PERIOD_SETTING: "2025-01-01/2025-03-01"}):
        scored_df = conversion_model(spark, sample_folder)
    assert not scored_df.join(february_df, "session_id", "left_semi").isEmpty()


def test_month_end_close_dates_cover_period_plus_one_month():
    expected = [
        date(2024, 11, 2),
        date(2024, 12, 2),
        date(2025, 1, 2),
        date(2025, 2, 2),
    ]
    assert get_month_end_close_dates(Period.quarter(2024, 4)) == expected
