"""Test the scope and idempotency of merges, refreshes, backfills and exports."""

from pathlib import Path

import pytest

from tests.comparison import to_multiset, collect_as_map
from tests.rows import (
    make_effect,
    nightly_load_ts,
    make_raw_effects_df,
    make_raw_sessions_df,
    report,
)
from tillhouse.maintenance import (
    backfill,
    effects,
    export,
    fact,
    history,
    sessions,
    stores,
)
from tillhouse.period import Period
from tillhouse.plans import gold, silver
from tillhouse.plans.delivery import Delivery
from tillhouse.plans.silver_load import quarantine_table
from tillhouse.schemas import EFFECTS, SESSIONS
from tillhouse.sources.dataset import Dataset
from tillhouse.storage import scratch
from tillhouse.storage.store import TableStore


def reporting(spark, *session_rows):
    return scratch.materialize(
        silver.sessions_with_discounts(
            make_raw_sessions_df(spark, *session_rows), make_raw_effects_df(spark)
        )
    )


def test_session_upsert_preserves_newer_rows_and_is_idempotent(spark, store):
    with store.publishing() as draft:
        sessions.start_sessions(
            draft,
            make_raw_sessions_df(
                spark, report("same"), report("changed"), report("later", load=50)
            ),
        )
    incoming_rows = [
        report("same"),
        report("changed", total_usd=None),
        report("later", state=""),
        report("new"),
        report(None),
    ]
    first, second = (
        sessions.upsert_sessions(
            store,
            Delivery(
                {SESSIONS: make_raw_sessions_df(spark, *incoming_rows)},
                nightly_load_ts(load),
            ),
        )
        for load in (20, 60)
    )
    assert second.version == first.version
    assert to_multiset(
        sessions.get_sessions_with_merge_actions(second),
        "session_id",
        "total_usd",
        "_src_load_ts",
        "merge_action",
    ) == {
        ("same", 100, nightly_load_ts(20), "unchanged"): 1,
        ("changed", None, nightly_load_ts(20), "updated"): 1,
        ("later", 100, nightly_load_ts(50), "unchanged"): 1,
        ("new", 100, nightly_load_ts(20), "inserted"): 1,
    }
    assert second.read(quarantine_table(SESSIONS)).count() == 1


def test_effect_upsert_replaces_only_matching_effect_type(spark, store):
    shipping_effect = make_effect(effect_type="setDiscountPerAdditionalCost", value="2")
    with store.publishing() as draft:
        effects.start_summary(
            draft, make_raw_effects_df(spark, make_effect(), shipping_effect)
        )
    incoming_df = make_raw_effects_df(
        spark,
        make_effect(value="1"),
        make_effect("new"),
        make_effect(None),
        make_effect(value="9" * 129),
    )
    for _ in range(2):
        snapshot = effects.upsert_effects(
            store, Delivery({EFFECTS: incoming_df}, nightly_load_ts(20))
        )
    amounts = to_multiset(
        effects.summary_with_previous(snapshot),
        "discount_amount_usd",
        "previous_discount_usd",
    )
    assert amounts == {(3, 7): 1, (5, None): 1}
    assert to_multiset(snapshot.read(quarantine_table(EFFECTS)), "reason") == {
        ("session_fk_null",): 1,
        ("value_too_long",): 1,
    }


@pytest.mark.parametrize("broadcast_limit", [10**6, 0], ids=["broadcast", "shuffled"])
def test_fact_refresh_moves_rows_and_rewrites_only_affected_partitions(
    spark, store, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(scratch, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    created_dates = {
        "stays": "2025-01-01",
        "moves": "2025-01-02",
        "leaves": "2025-01-03",
        "neighbour": "2025-01-03",
    }
    session_rows = [
        report(session_id, created=day) for session_id, day in created_dates.items()
    ]
    effects_df = make_raw_effects_df(spark, make_effect("moves"))
    fact.initialize_fact(
        store,
        silver.sessions_with_discounts(
            make_raw_sessions_df(spark, *session_rows), effects_df
        ),
    )
    unaffected_folders = store.snapshot().folders(fact.DAILY_FACT, {20250101})
    corrections_df = make_raw_sessions_df(
        spark, report("moves", created="2025-01-04"), report("leaves", created=None)
    )
    merged_df = silver.sessions_with_discounts(corrections_df, effects_df)

    changed_days_df = fact.refresh_fact(store, merged_df)

    assert to_multiset(changed_days_df) == {
        (20250102, 1, 0, 95, 0): 1,
        (20250103, 2, 1, 200, 100): 1,
        (20250104, 0, 1, 0, 95): 1,
    }
    assert store.snapshot().folders(fact.DAILY_FACT, {20250101}) == unaffected_folders
    assert fact.refresh_fact(store, merged_df).isEmpty()


def test_store_merge_is_idempotent(spark, store):
    sessions_df = silver.customer_sessions(make_raw_sessions_df(spark, report()))
    actions = [
        to_multiset(
            stores.merge_stores(store, sessions_df), "is_online", "merge_action"
        )
        for _ in range(2)
    ]
    assert actions == [{(True, "inserted"): 1}, {(True, "unchanged"): 1}]


def test_bronze_compaction_preserves_silver_output(spark, awkward_folder):
    raw_df = Dataset(spark, awkward_folder).sessions
    compacted_df = history.compact(raw_df, SESSIONS)
    assert compacted_df.count() < raw_df.count()
    assert to_multiset(silver.customer_sessions(compacted_df)) == to_multiset(
        silver.customer_sessions(raw_df)
    )


def test_backfill_resumes_and_rebuilds_only_requested_period(spark, tmp_path):
    q1 = Period.quarter(2025, 1)
    q2 = Period.quarter(2025, 2)
    root = str(tmp_path)
    backfill.backfill_periods(reporting(spark, report()), root, [q1])
    restated_df = reporting(
        spark, report(total_usd="7"), report("s2", created="2025-04-01")
    )

    resumed_df = backfill.backfill_periods(restated_df, root, [q1, q2])
    assert collect_as_map(resumed_df, "period_start", "gmv") == {
        q1.start: 100,
        q2.start: 100,
    }
    assert (
        backfill.backfill_periods(restated_df, root, [q1], rebuild=True).first().gmv
        == 7
    )
    assert (
        TableStore(spark, backfill.get_period_folder(root, q2)).snapshot().version == 1
    )


def test_export_overwrites_previous_output_and_preserves_special_characters(
    spark, tmp_path
):
    def run_export(*session_rows: dict) -> str:
        df = reporting(spark, *session_rows)
        return export.export_star_schema(
            str(tmp_path),
            gold.build_dim_date(spark),
            gold.build_dim_store(df),
            gold.fact_orders(df),
        )

    # Synthetic state values that a CSV round trip is likely to corrupt.
    states = [
        None,
        "",
        "null",
        '""',
        "a\r\nb",
        "\r",
        "\n",
        "\tx\t",
        "\\",
        '\\"',
        "#",
        "a,\x00",
        "\ufeff",
        "\uffff",
    ]
    folder = run_export(report(created="2025-03-01"))
    assert (
        run_export(*(report(f"s{i}", state=state) for i, state in enumerate(states)))
        == folder
    )
    assert {path.parent.name for path in Path(folder).rglob("*.csv")} == {
        "month=202501"
    }
    assert to_multiset(export.read_export(spark, folder), "month_name", "state") == {
        ("January", state): 1 for state in states
    }
