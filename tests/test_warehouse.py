"""End-to-end warehouse tests: full loads, failure recovery, incremental loads and the CLI."""

from contextlib import suppress
from datetime import UTC, date, datetime, timedelta
from functools import partial
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.comparison import to_multiset, collect_as_map
from tests.rows import (
    make_effect,
    nightly_load_ts,
    make_raw_effects_df,
    make_raw_sessions_df,
    make_raw_table,
    report,
    write_feed,
)
from tests.warehouses import assert_equals_full_reload, delivery
from tillhouse.cli import build_parser, main, parse_period
from tillhouse.commands import discover_queries
from tillhouse.maintenance.nightly import DELIVERY_CHECKS, run_nightly, update_silver
from tillhouse.operators.constraints import ConstraintViolation
from tillhouse.period import Period
from tillhouse.plans import bronze, full_run, silver
from tillhouse.plans.delivery import Delivery
from tillhouse.plans.drills import RunStopped, stop_after
from tillhouse.plans.queries import gold_kpis
from tillhouse.plans.silver_load import load_silver, quarantine_table
from tillhouse.schemas import (
    EFFECTS,
    FEEDS,
    SESSIONS,
    SESSIONS_WITH_DISCOUNTS,
    SILVER_TABLES,
)


def source(
    base_dir: Path,
    sessions: list[dict],
    effects: list[dict],
    file_name: str = "feed.csv",
) -> dict:
    rows_by_feed = {SESSIONS: sessions, EFFECTS: effects}
    return {
        feed: str(
            write_feed(
                base_dir / feed.name / file_name, feed, rows_by_feed[feed]
            ).parent
        )
        for feed in FEEDS
    }


def test_interrupted_run_keeps_previous_load_visible_until_resumed(warehouse, tmp_path):
    steps_df = full_run.run_warehouse(
        source(tmp_path / "first", [report()], [make_effect()]),
        warehouse,
        nightly_load_ts(1),
    )
    row_counts = collect_as_map(steps_df, "step", "row_count")
    assert (
        row_counts["bronze.effects_raw"]
        == row_counts["silver.customer_sessions"]
        == row_counts["gold.fact_orders"]
        == 1
    )
    assert [warehouse.audit.read(table).count() for table in full_run.CHECK_TABLES] == [
        1,
        1,
        1,
    ]

    second_paths = source(tmp_path / "second", [report("a"), report("b")], [])
    with pytest.raises(RunStopped):
        full_run.run_warehouse(
            second_paths,
            warehouse,
            nightly_load_ts(2),
            log=stop_after("silver.sessions_with_discounts"),
        )
    assert to_multiset(warehouse.table("silver.customer_sessions"), "session_id") == {
        ("s1",): 1
    }
    assert to_multiset(warehouse.table("gold.fact_orders"), "net_revenue") == {(95,): 1}

    steps_df = full_run.run_warehouse(
        second_paths, warehouse, nightly_load_ts(2), resume=True
    )
    assert steps_df.filter("step LIKE 'bronze%'").isEmpty()
    assert to_multiset(warehouse.table("gold.fact_orders"), "net_revenue") == {
        (100,): 2
    }
    assert warehouse.audit.read(full_run.GOLD_CHECKS).first().net == 200
    assert gold_kpis(warehouse.spark, warehouse.root).first().net == 200


def test_missing_feed_fails_entire_bronze_load(warehouse, tmp_path):
    paths = source(tmp_path, [report()], []) | {EFFECTS: str(tmp_path / "nowhere")}
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        bronze.load_bronze(warehouse.bronze, paths)
    assert warehouse.table("bronze.customer_sessions_raw").isEmpty()


def test_invalid_file_aborts_strict_run_before_bronze_is_overwritten(
    warehouse, tmp_path
):
    paths = source(tmp_path, [report()], [make_effect(), make_effect(name="n" * 257)])
    with pytest.raises(
        ConstraintViolation,
        match="effects_raw: faulty records in .*/effects/feed.csv from line 3",
    ):
        full_run.run_warehouse(paths, warehouse, rules=silver.Rules(strict=True))
    assert warehouse.bronze.snapshot().version == 0


def test_delivery_appends_idempotently_to_existing_bronze_with_current_timestamp(
    spark, warehouse, tmp_path
):
    pq.write_table(
        make_raw_table(EFFECTS, [make_effect("earlier")]), tmp_path / "effects.parquet"
    )
    before = bronze.register_existing_bronze(
        warehouse.bronze, {EFFECTS: str(tmp_path / "effects.parquet")}
    )
    staged_rows = [make_effect(), make_effect(), make_effect(name="n" * 257)]
    for rows in (staged_rows, staged_rows[::-1]):
        after = bronze.ingest_delivery(
            warehouse.bronze, Delivery({EFFECTS: make_raw_effects_df(spark, *rows)})
        )

    assert to_multiset(bronze.summarize_ingestion(before, after, (EFFECTS,))) == {
        ("effects_raw", 1, 2, 1, 3): 1
    }
    assert to_multiset(warehouse.table("bronze.effects_raw"), "session_fk") == {
        ("earlier",): 1,
        ("s1",): 2,
    }
    (quarantined_row,) = after.read(bronze.stage_quarantine_table(EFFECTS)).collect()
    assert (len(quarantined_row.name), quarantined_row.reason) == (257, "name_too_long")
    assert abs(
        quarantined_row["_load_ts"].replace(tzinfo=UTC) - datetime.now(UTC)
    ) < timedelta(minutes=10)


@pytest.mark.parametrize(
    "rules", [silver.Rules(), silver.Rules(caseless=True)], ids=["exact", "caseless"]
)
def test_nightly_runs_match_full_reload(spark, warehouse, rules):
    run_incremental = partial(run_nightly, warehouse, rules=rules, check_layers=False)
    run_incremental(delivery(spark, 1, [report("old", created="2024-12-01")], []))
    batch = [report("a", total_usd="9"), report(None)], [
        make_effect("a"),
        make_effect("b"),
    ]
    unchanged_partition = run_incremental(delivery(spark, 20, *batch)).folders(
        SESSIONS_WITH_DISCOUNTS
    )[0]
    # Simulate two runs that stopped before silver. One has the same timestamp as a merged load; the other is older.
    bronze.ingest_delivery(
        warehouse.bronze, delivery(spark, 20, [report("a", total_usd="1")], [])
    )
    bronze.ingest_delivery(
        warehouse.bronze, delivery(spark, 15, [], [make_effect("a", value="7")])
    )
    snapshot = run_incremental(
        delivery(spark, 30, [report("b")], [make_effect("A ", value="2")])
    )

    assert_equals_full_reload(warehouse, rules)
    assert snapshot.read(quarantine_table(SESSIONS)).count() == 1
    assert unchanged_partition in snapshot.folders(SESSIONS_WITH_DISCOUNTS)
    assert update_silver(warehouse, rules).version == snapshot.version


def test_strict_nightly_run_rejects_entire_invalid_delivery_and_accepts_next(
    spark, warehouse
):
    with pytest.raises(ConstraintViolation, match="session_id_null"):
        run_nightly(
            warehouse,
            delivery(spark, 1, [report(), report(None)], []),
            silver.Rules(strict=True),
        )
    assert (
        warehouse.bronze.snapshot().version == warehouse.silver.snapshot().version == 0
    )
    assert to_multiset(
        warehouse.audit.read(DELIVERY_CHECKS).filter("blocks_load"), "violations"
    ) == {(1,): 1}

    run_nightly(
        warehouse,
        delivery(spark, 2, [report()], [make_effect()]),
        silver.Rules(strict=True),
    )
    assert warehouse.audit.read(full_run.GOLD_CHECKS).first().net == 95


@pytest.mark.parametrize("statements_allowed", [0, 1])
def test_silver_views_stay_consistent_on_catalog_failure(
    spark, warehouse, monkeypatch, statements_allowed
):
    def load_session(session_id: str) -> None:
        load_silver(
            warehouse.silver,
            make_raw_sessions_df(spark, report(session_id)),
            make_raw_effects_df(spark, make_effect(session_id)),
        )

    def failing_sql(statement: str, original_sql=spark.sql, **kwargs):
        if " VIEW " in statement and next(statement_counter) >= statements_allowed:
            raise ConnectionError("the catalog is down")
        return original_sql(statement, **kwargs)

    load_session("first")
    statement_counter = count()
    monkeypatch.setattr(spark, "sql", failing_sql)
    with suppress(ConnectionError):
        load_session("second")
    visible_session_ids = {
        warehouse.table(f"silver.{table.name}").first().session_id
        for table in SILVER_TABLES
    }
    assert visible_session_ids == {"second" if statements_allowed else "first"}


def test_cli_ingests_checks_queries_and_exports(spark, tmp_path, capsys):
    def run_cli(command: str, *args: object) -> str:
        warehouse_args = [
            "--warehouse",
            str(tmp_path / "my warehouse"),
            "--prefix",
            "command_line_",
        ]
        assert main([command, *warehouse_args, *map(str, args)], spark) == 0
        return capsys.readouterr().out

    paths = source(tmp_path, [report(created="2025-05-01")], [make_effect()])
    assert "95.00" in run_cli(
        "ingest",
        "--sessions",
        paths[SESSIONS],
        "--effects",
        paths[EFFECTS],
        "--period=2025Q2",
    )
    assert "|20250501|" in run_cli(
        "sql", "SELECT date_key FROM command_line_gold.fact_orders"
    )
    assert "effects_without_session" in run_cli("check")
    assert "95.00" in run_cli("backfill", "2025Q2", "--target", tmp_path / "stars")
    assert (
        Path(run_cli("export", "--target", tmp_path / "exports").strip())
        / "month=202505"
    ).is_dir()


def test_cli_returns_nonzero_exit_code_on_rollback(spark, tmp_path):
    paths = source(tmp_path, [report(None)], [])
    feed_args = ["--sessions", paths[SESSIONS], "--effects", paths[EFFECTS]]
    assert (
        main(
            [
                "run",
                "--warehouse",
                str(tmp_path / "w"),
                "--prefix",
                "strict_",
                "--strict",
                *feed_args,
            ],
            spark,
        )
        == 1
    )


def test_cli_writes_full_query_result(spark, tmp_path, awkward_folder):
    assert (
        main(
            [
                "query",
                "typed_sessions",
                "--tables",
                awkward_folder,
                "--output",
                str(tmp_path / "out"),
            ],
            spark,
        )
        == 0
    )
    raw_table = pq.read_table(f"{awkward_folder}/customer_sessions_raw.parquet")
    assert pq.read_table(tmp_path / "out").num_rows == raw_table.num_rows


def test_docs_list_every_builtin_query():
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert [
        name for name in discover_queries() if f"| `{name}` |" not in query_docs
    ] == []


def test_parse_period_accepts_only_valid_quarters_and_date_ranges():
    fourth_quarter = Period(date(2024, 10, 1), date(2025, 1, 1))
    assert (
        parse_period("2024Q4")
        == parse_period("2024-10-01/2025-01-01")
        == fourth_quarter
    )
    for invalid_period in ("2024Q5", "2025-02-01/2025-01-01"):
        with pytest.raises(SystemExit):
            build_parser().parse_args(
                ["check", "--warehouse", "w", "--period", invalid_period]
            )
