"""Tests for silver and gold business rules, using datasets small enough to verify by hand."""

from datetime import date
from decimal import Decimal

import pytest

from tests.comparison import (
    assert_same_table,
    to_multiset,
    collect_as_map,
    connect_duckdb,
)
from tests.rows import (
    make_effect,
    nightly_load_ts,
    make_raw_effects_df,
    make_raw_sessions_df,
    report,
)
from tillhouse.operators.constraints import ConstraintViolation
from tillhouse.period import Period
from tillhouse.plans import expected_sql, gold, silver
from tillhouse.plans.silver import Rules
from tillhouse.plans.silver_load import (
    DETAIL_QUARANTINE,
    compute_control_totals,
    load_effect_details,
    load_silver,
    quarantine_table,
)
from tillhouse.quality.profile import SchemaMismatch, profile_schema
from tillhouse.quality.silver import find_net_revenue_mismatches
from tillhouse.schemas import EFFECTS, SESSIONS

STORE_COL = "store_integration_id"


def reporting(spark, sessions, effects=(), rules=silver.DEFAULT_RULES):
    return silver.sessions_with_discounts(
        make_raw_sessions_df(spark, *sessions),
        make_raw_effects_df(spark, *effects),
        rules,
    )


def test_channel_and_store_use_first_matching_rule(spark):
    cases = {
        ("ecom store", None): ("Offline", None),
        ("ECOM", " A "): ("Online", "A"),
        ("kiosk", "  "): ("Online", "ONLINE"),
        (None, "online"): ("Offline", "online"),
    }
    sessions = [
        report(str(case), channel=case[0], store_integration_id=case[1])
        for case in cases
    ]
    fact_df = gold.fact_orders(reporting(spark, sessions), carry=("session_id",))
    assert to_multiset(fact_df, "session_id", "channel", STORE_COL) == {
        (str(case), *expected): 1 for case, expected in cases.items()
    }
    assert dict(gold.build_dim_store(reporting(spark, sessions)).collect()) == {
        "A": False,
        "ONLINE": True,
        "online": False,
    }


@pytest.mark.parametrize(
    ("rules", "discount"),
    [
        (Rules(), 2 + 4 + 8),
        (Rules(effect_identity=("effect_id",)), 1 + 2 + 4 + 8),
        (Rules(caseless=True), 4 + 8 + 32),
        (Rules(discount_types=("grantPoints",)), 16),
    ],
)
def test_rules_determine_effects_included_in_discount(spark, rules, discount):
    effects = [
        make_effect(effect_id="1", value="1"),
        make_effect(effect_id="2", value="2"),
        make_effect(effect_id="3", value="4", effect_type=" setDiscountPerItem"),
        make_effect(
            effect_id="4", value="8", effect_type="setDiscountPerAdditionalCost"
        ),
        make_effect(effect_id="5", value="16", effect_type="grantPoints"),
        make_effect("S1 ", effect_id="6", value="32", effect_type="setdiscountperitem"),
    ]
    assert to_multiset(
        reporting(spark, [report()], effects, rules), "discount_amount_usd"
    ) == {(discount,): 1}


def test_metrics_are_computed_only_for_orders(spark):
    totals = {"paid": "30", "free": "0", "unknown": "n/a"}
    sessions = [
        report(session_id, total_usd=total) for session_id, total in totals.items()
    ] + [report("open", state="open")]
    result_df = reporting(
        spark, sessions, [make_effect(row["session_id"]) for row in sessions]
    )
    assert collect_as_map(result_df, "session_id", "net_revenue") == {
        "paid": 25,
        "free": -5,
        "unknown": None,
        "open": None,
    }
    assert collect_as_map(
        result_df.dropna(subset="discount_depth"), "session_id", "discount_depth"
    ) == {"paid": Decimal("0.166667")}
    assert find_net_revenue_mismatches(result_df).isEmpty()
    assert to_multiset(
        find_net_revenue_mismatches(
            result_df.withColumn("net_revenue", result_df.total_usd)
        ),
        "calc",
    ) == {(25,): 1, (-5,): 1}


def test_effect_load_timestamp_takes_precedence_even_when_older(spark):
    result_df = reporting(
        spark,
        [report("a", load=9), report("b", load=9)],
        [make_effect("a", load=2, effect_type=None)],
    )
    assert collect_as_map(result_df, "session_id", "_src_load_ts") == {
        "a": nightly_load_ts(2),
        "b": nightly_load_ts(9),
    }


def test_period_filter_applies_after_timestamp_rounding(spark):
    timestamps = [
        "2024-12-31 23:59:59.9994",
        "2024-12-31 23:59:59.9995",
        "2025-03-31 23:59:59.9995",
        None,
    ]
    fact_df = gold.fact_orders(
        reporting(spark, [report(str(ts), created=ts) for ts in timestamps])
    )
    assert to_multiset(fact_df, "date_key") == {(20250101,): 1}


def test_date_dimension_covers_every_day_in_period(spark, empty_folder):
    assert_same_table(
        gold.build_dim_date(spark).toArrow(),
        connect_duckdb(empty_folder).sql(expected_sql.DATE_DIMENSION).to_arrow_table(),
    )
    leap_day_df = gold.build_dim_date(
        spark, Period(date(2024, 2, 29), date(2024, 3, 1))
    )
    assert to_multiset(leap_day_df) == {
        (20240229, date(2024, 2, 29), 2024, 1, 2, "February", 29): 1
    }


def test_invalid_rows_are_quarantined_with_reason_and_older_valid_record_is_kept(
    spark, store
):
    sessions_df = make_raw_sessions_df(
        spark, report(load=1), report(load=2, state="x" * 21), report(None)
    )
    effects_df = make_raw_effects_df(
        spark, make_effect(), make_effect(None), make_effect(effect_id=None)
    )
    snapshot = load_silver(store, sessions_df, effects_df)
    assert to_multiset(snapshot.read(quarantine_table(SESSIONS)), "reason") == {
        ("state_too_long",): 1,
        ("session_id_null",): 1,
    }
    assert to_multiset(snapshot.read(quarantine_table(EFFECTS)), "reason") == {
        ("session_fk_null",): 1
    }
    assert to_multiset(
        compute_control_totals(snapshot), "row_count", "control_total"
    ) == {(1, 100): 1, (1, 5): 1, (1, 95): 1}
    assert load_effect_details(store, effects_df).count() == 1
    assert to_multiset(store.read(DETAIL_QUARANTINE), "reason") == {
        ("session_fk_null",): 1,
        ("effect_id_null",): 1,
    }


def test_strict_load_aborts_only_if_invalid_row_would_be_published(spark, store):
    session_versions = [report(load=1, state="x" * 21), report(load=2)]
    committed = load_silver(
        store,
        make_raw_sessions_df(spark, *session_versions),
        make_raw_effects_df(spark),
        Rules(strict=True),
    )
    with pytest.raises(ConstraintViolation) as exc_info:
        load_silver(
            store,
            make_raw_sessions_df(spark, session_versions[0]),
            make_raw_effects_df(spark, make_effect(None)),
            Rules(strict=True),
        )
    assert ("customer_sessions", "state_too_long") in exc_info.value.violations
    assert ("effects_summary", "session_id_null") in exc_info.value.violations
    assert store.snapshot().version == committed.version


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_metric_overflow_fails_job(spark, configure, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    with pytest.raises(Exception, match="discount_depth does not fit"):
        reporting(
            spark, [report(total_usd="0.01")], [make_effect(value="9" * 15)]
        ).collect()


def test_profile_schema_rejects_mismatched_columns(spark):
    with pytest.raises(SchemaMismatch):
        profile_schema(make_raw_sessions_df(spark).drop("channel"), SESSIONS.raw)
