"""Shared helpers for end-to-end warehouse tests."""

from tests.comparison import to_multiset
from tests.rows import nightly_load_ts, make_raw_effects_df, make_raw_sessions_df
from tillhouse.maintenance.effects import DEDUPLICATED_EFFECTS
from tillhouse.plans import silver
from tillhouse.plans.delivery import Delivery
from tillhouse.plans.silver_load import quarantine_table
from tillhouse.plans.warehouse import Warehouse
from tillhouse.schemas import EFFECTS, FEEDS, SESSIONS, SILVER_TABLES


def delivery(
    spark, load_number: int, sessions: list[dict], effects: list[dict]
) -> Delivery:
    return Delivery(
        {
            SESSIONS: make_raw_sessions_df(spark, *sessions),
            EFFECTS: make_raw_effects_df(spark, *effects),
        },
        nightly_load_ts(load_number),
    )


def assert_equals_full_reload(
    warehouse: Warehouse, rules: silver.Rules = silver.DEFAULT_RULES
) -> None:
    sessions_df, effects_df = (warehouse.bronze.read(feed.raw) for feed in FEEDS)
    clean_sessions_df = silver.customer_sessions(sessions_df, rules)
    summary_df = silver.effects_summary(effects_df, rules)
    for table, expected_df in zip(
        SILVER_TABLES,
        (
            clean_sessions_df,
            summary_df,
            silver.join_discounts(clean_sessions_df, summary_df),
        ),
    ):
        assert to_multiset(warehouse.table(f"silver.{table.name}")) == to_multiset(
            expected_df
        )
    assert to_multiset(warehouse.silver.read(DEDUPLICATED_EFFECTS)) == to_multiset(
        silver.deduplicate_effects(effects_df, rules)
    )
    assert to_multiset(
        warehouse.silver.read(quarantine_table(SESSIONS))
    ) == to_multiset(silver.get_quarantined_rows(sessions_df, SESSIONS, rules))
