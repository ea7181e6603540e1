"""Nightly incremental load: ingest a delivery and recompute only the affected sessions."""

from dataclasses import asdict
from datetime import datetime
from functools import partial

from pyspark.sql import functions as F

from tillhouse.concurrency import run_concurrently
from tillhouse.functions.times import timestamp_literal
from tillhouse.maintenance.effects import WEEKLY_SUMMARY, merge_effects, start_summary
from tillhouse.maintenance.sessions import (
    WEEKLY_SESSIONS,
    merge_sessions,
    start_sessions,
)
from tillhouse.operators.constraints import ConstraintViolation
from tillhouse.plans.bronze import ingest_delivery
from tillhouse.plans.delivery import Delivery
from tillhouse.plans.full_run import run_checks
from tillhouse.plans.silver import (
    Rules,
    join_discounts,
    get_distinct_session_ids,
    filter_by_session_ids,
    get_quarantined_rows,
)
from tillhouse.plans.silver_load import (
    quarantine_table,
    get_stored_rules,
    write_and_validate,
)
from tillhouse.plans.steps import StepLog
from tillhouse.plans.warehouse import Warehouse
from tillhouse.quality.intake import validate_staged_delivery
from tillhouse.schemas import (
    BRONZE_TABLES,
    EFFECTS,
    FEEDS,
    SESSIONS,
    SESSIONS_WITH_DISCOUNTS,
)
from tillhouse.storage.merge import MergeMatch
from tillhouse.storage.store import Draft, Snapshot
from tillhouse.storage.table import Table

DELIVERY_CHECKS = Table("delivery_checks")
# Change feed for downstream tables: the reporting rows of the sessions affected by the last merge.
REPORTING_CHANGES = Table(
    "sessions_with_discounts_changes",
    SESSIONS_WITH_DISCOUNTS.fields,
    key=("session_id",),
)


def run_nightly(
    warehouse: Warehouse,
    delivery: Delivery,
    rules: Rules | None = None,
    log: StepLog | None = None,
    check_layers: bool = True,
) -> Snapshot:
    """Validate a delivery, ingest it into bronze, and update silver and therefore the gold views.

    Under strict `rules`, a delivery that violates a constraint raises `ConstraintViolation` and
    nothing is ingested. Validation results are written to the audit store. With `check_layers`, so are
    the quality checks on all three layers, the only step whose shuffles grow with the history. The job
    is idempotent. If it fails between bronze and silver, any later run catches up.
    """
    rules = rules or get_stored_rules(warehouse.silver.snapshot())
    log = log or StepLog()
    with log.step("gate"):
        results_df = warehouse.audit.replace(
            DELIVERY_CHECKS, validate_staged_delivery(*map(delivery.staged, FEEDS))
        )
        if rules.strict and (
            blocking_failures := results_df.filter("blocks_load").collect()
        ):
            raise ConstraintViolation(
                {("delivery", row.rule): row.violations for row in blocking_failures}
            )
    with log.step("bronze"):
        ingest_delivery(warehouse.bronze, delivery)
    with log.step("silver"):
        silver_snapshot = update_silver(warehouse, rules)
    if check_layers:
        with log.step("checks"):
            run_checks(warehouse)
    return silver_snapshot


def update_silver(warehouse: Warehouse, rules: Rules | None = None) -> Snapshot:
    """Atomically merge the bronze rows added since the last call into all silver tables.

    The result always matches a full reload, and written rows are validated the same way. Silver is rebuilt
    in the merge layout on the first call, after a full reload of either layer, and when `rules`
    change. `rules` defaults to the stored rules.
    """
    bronze = warehouse.bronze.snapshot()
    silver = warehouse.silver.snapshot()
    rules = rules or get_stored_rules(silver)
    last_merged_bronze = warehouse.bronze.snapshot(
        silver.notes.get("bronze_version", 0)
    )
    can_merge = (
        "latest_load" in silver.notes
        and rules == get_stored_rules(silver)
        and all(
            set(last_merged_bronze.folders(table)) <= set(bronze.folders(table))
            for table in BRONZE_TABLES
        )
    )
    if can_merge and last_merged_bronze.version == bronze.version:
        return silver
    with warehouse.silver.publishing() as draft:
        latest_load_ts = (
            _merge_silver(draft, bronze, last_merged_bronze, rules)
            if can_merge
            else _rebuild_silver(draft, bronze, rules)
        )
        draft.notes.update(
            bronze_version=bronze.version,
            silver_rules=asdict(rules),
            latest_load=str(latest_load_ts),
        )
    return draft


def _rebuild_silver(draft: Draft, bronze: Snapshot, rules: Rules) -> datetime:
    """Rebuild all silver tables and return the latest session load timestamp."""
    draft.clear()
    run_concurrently(
        draft.spark,
        partial(start_sessions, draft, bronze.read(SESSIONS.raw), rules),
        partial(start_summary, draft, bronze.read(EFFECTS.raw), rules),
    )
    sessions_df = draft.read(WEEKLY_SESSIONS)
    write_and_validate(
        draft,
        {
            SESSIONS_WITH_DISCOUNTS: join_discounts(
                sessions_df, draft.read(WEEKLY_SUMMARY)
            )
        },
    )
    return sessions_df.agg(F.max("_src_load_ts")).first()[0] or datetime.min


def _merge_silver(
    draft: Draft, bronze: Snapshot, last_merged_bronze: Snapshot, rules: Rules
) -> datetime:
    """Merge the sessions affected by new bronze rows and return the latest session load timestamp.

    The session ID lookup is built and size-checked once, then reused for all tables.
    """
    new_rows_by_feed = {
        feed: bronze.read_added_since(last_merged_bronze, feed.raw) for feed in FEEDS
    }
    raw_sessions_df = new_rows_by_feed[SESSIONS]
    latest_load_ts = datetime.fromisoformat(draft.notes["latest_load"])
    min_load_ts, max_load_ts = raw_sessions_df.agg(
        F.min("_load_ts"), F.max("_load_ts")
    ).first()
    session_ids_df = draft.scratch.lookup(
        get_distinct_session_ids(new_rows_by_feed, rules)
    ).rows
    if min_load_ts is not None and min_load_ts <= latest_load_ts:
        # A late-arriving load may share a timestamp with a merged one, and the tie-break needs the raw values.
        overlapping_df = last_merged_bronze.read(SESSIONS.raw).filter(
            F.col("_load_ts").between(
                timestamp_literal(min_load_ts), timestamp_literal(max_load_ts)
            )
        )
        raw_sessions_df = raw_sessions_df.unionByName(
            filter_by_session_ids(overlapping_df, SESSIONS, session_ids_df, rules)
        )
    sessions_df, summary_df, reporting_match, _ = run_concurrently(
        draft.spark,
        partial(merge_sessions, draft, raw_sessions_df, session_ids_df, rules),
        partial(merge_effects, draft, new_rows_by_feed[EFFECTS], session_ids_df, rules),
        partial(MergeMatch, draft, SESSIONS_WITH_DISCOUNTS, session_ids_df),
        partial(
            draft.append_all,
            {
                quarantine_table(feed): get_quarantined_rows(raw_df, feed, rules)
                for feed, raw_df in new_rows_by_feed.items()
            },
        ),
    )
    write_and_validate(
        draft, {REPORTING_CHANGES: join_discounts(sessions_df, summary_df)}
    )
    reporting_match.replace_with(draft.read(REPORTING_CHANGES))
    return max(latest_load_ts, max_load_ts or latest_load_ts)
