"""Delete warehouse rows to roll back bad loads and fulfil customer erasure requests.

Both jobs rewrite only the bronze folders that contain matching rows and then recompute only the
affected sessions. Both are idempotent. If one fails between bronze and silver, rerunning it or the
nightly job rebuilds silver from the remaining rows.
"""

from collections.abc import Collection, Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.concurrency import run_concurrently
from tillhouse.functions.retail import CUSTOMER_COL
from tillhouse.maintenance.effects import (
    DEDUPLICATED_EFFECTS,
    SUMMARY_CHANGES,
    WEEKLY_SUMMARY,
    counted_effects_of,
)
from tillhouse.maintenance.nightly import REPORTING_CHANGES, update_silver
from tillhouse.maintenance.sessions import SESSION_CHANGES, WEEKLY_SESSIONS
from tillhouse.operators.constraints import verified
from tillhouse.plans import silver
from tillhouse.plans.bronze import stage_quarantine_table
from tillhouse.plans.screening import fault_log
from tillhouse.plans.silver_load import quarantine_table, get_stored_rules
from tillhouse.plans.warehouse import Warehouse
from tillhouse.schemas import EFFECTS, FEEDS, SESSIONS, SESSIONS_WITH_DISCOUNTS, Feed
from tillhouse.storage.merge import Marker, MergeMatch, delete_rows
from tillhouse.storage.scratch import ScratchSpace
from tillhouse.storage.space import Unused
from tillhouse.storage.store import Draft, Snapshot
from tillhouse.storage.table import Table


def rollback_quarantine_table(feed: Feed) -> Table:
    """Return the quarantine table for bronze rows from rolled-back loads."""
    return Table(f"{feed.stem}_withdrawn", feed.raw.fields)


def roll_back_loads(warehouse: Warehouse, load_dates: Collection[date]) -> Snapshot:
    """Move bronze rows loaded on `load_dates` to `rollback_quarantine_table`; return the new silver snapshot.

    Session records and effects that were superseded only by those rows are restored.
    """

    def flag_for_deletion(rows: DataFrame) -> DataFrame:
        return rows.withColumn("goes", F.to_date("_load_ts").isin(*load_dates))

    update_silver(warehouse)
    with warehouse.bronze.publishing() as bronze:
        deleted_by_feed = _delete_raw_rows(
            bronze, dict.fromkeys(FEEDS, flag_for_deletion)
        )
        bronze.append_all(
            {
                rollback_quarantine_table(feed): rows
                for feed, rows in deleted_by_feed.items()
            }
        )
    return _rebuild_affected_sessions(
        warehouse, bronze, deleted_by_feed, dict.fromkeys(FEEDS, flag_for_deletion)
    )


def erase_customers(warehouse: Warehouse, requests_df: DataFrame) -> list[Unused]:
    """Delete all rows for the profiles in `requests_df` and for every session that any record links to them.

    Rows are deleted from all tables, including quarantines, and superseded files written by this run are removed.
    Returns the superseded folders from earlier runs; erasure is complete only once those are deleted too.
    """
    update_silver(warehouse)
    with ScratchSpace(warehouse.spark) as scratch:
        profiles_df = scratch.lookup(
            requests_df.select(CUSTOMER_COL).dropna().distinct()
        ).rows
        raw_sessions_df = warehouse.bronze.read(SESSIONS.raw).join(
            profiles_df, CUSTOMER_COL, "left_semi"
        )
        session_ids_df = scratch.lookup(
            raw_sessions_df.select("session_id").filter("session_id != ''").distinct()
        ).rows
        markers = {
            feed: partial(_flag_customer_rows, feed, profiles_df, session_ids_df)
            for feed in FEEDS
        }
        with warehouse.bronze.publishing() as bronze:
            deleted_by_feed = _delete_raw_rows(bronze, markers)
            for feed in FEEDS:
                delete_rows(bronze, stage_quarantine_table(feed), markers[feed])
                delete_rows(bronze, rollback_quarantine_table(feed), markers[feed])
                delete_rows(
                    bronze,
                    fault_log(feed),
                    partial(
                        _flag_matching_corrupt_records,
                        profiles_df.union(session_ids_df),
                    ),
                )
        _rebuild_affected_sessions(warehouse, bronze, deleted_by_feed, markers)
    warehouse.free_space()
    return warehouse.unused_folders()


def _flag_customer_rows(
    feed: Feed, profiles: DataFrame, keys: DataFrame, rows: DataFrame
) -> DataFrame:
    joined_df = rows.join(
        profiles.toDF("asked"), F.col(CUSTOMER_COL) == F.col("asked"), "left"
    )
    joined_df = joined_df.join(
        keys.toDF("erased"), F.col(feed.session_key) == F.col("erased"), "left"
    )
    return joined_df.withColumn(
        "goes", F.expr("asked IS NOT NULL OR erased IS NOT NULL")
    )


def _flag_matching_corrupt_records(names: DataFrame, faults: DataFrame) -> DataFrame:
    """Flag a corrupt record for deletion if any token matches an ID in `names`, since its fields cannot be parsed."""
    tokens_df = faults.select(
        "record_text", F.explode(F.split("record_text", r'[,"\r\n]')).alias("name")
    )
    matched_df = tokens_df.join(names.toDF("name"), "name", "left_semi").selectExpr(
        "record_text", "true AS goes"
    )
    return faults.join(matched_df.distinct(), "record_text", "left")


def _delete_raw_rows(
    bronze: Draft, markers: Mapping[Feed, Marker]
) -> dict[Feed, DataFrame]:
    delete_tasks = (
        partial(delete_rows, bronze, feed.raw, markers[feed]) for feed in FEEDS
    )
    return dict(zip(FEEDS, run_concurrently(bronze.spark, *delete_tasks)))


def _rebuild_affected_sessions(
    warehouse: Warehouse,
    bronze: Snapshot,
    deleted_by_feed: Mapping[Feed, DataFrame],
    markers: Mapping[Feed, Marker],
) -> Snapshot:
    """Recompute the sessions referenced in `deleted_by_feed` from their remaining `bronze` rows."""
    with warehouse.silver.publishing() as draft:
        rules = get_stored_rules(draft)
        scratch = draft.scratch
        session_ids_df = scratch.lookup(
            silver.get_distinct_session_ids(deleted_by_feed, rules)
        ).rows
        remaining_by_feed = {
            feed: silver.filter_by_session_ids(
                bronze.read(feed.raw), feed, session_ids_df, rules
            )
            for feed in FEEDS
        }

        def replace_rows(table: Table, rows: DataFrame) -> DataFrame:
            with verified({table: rows}) as validated:
                rows = scratch.materialize(validated[table])
            merge_match = (
                counted_effects_of(draft, session_ids_df)
                if table is DEDUPLICATED_EFFECTS
                else MergeMatch(draft, table, session_ids_df)
            )
            merge_match.replace_with(rows)
            return rows

        def replace_effects() -> DataFrame:
            deduplicated_df = replace_rows(
                DEDUPLICATED_EFFECTS,
                silver.deduplicate_effects(remaining_by_feed[EFFECTS], rules),
            )
            return replace_rows(
                WEEKLY_SUMMARY, silver.aggregate_effects(deduplicated_df, rules)
            )

        sessions_df, summary_df, *_ = run_concurrently(
            draft.spark,
            partial(
                replace_rows,
                WEEKLY_SESSIONS,
                silver.customer_sessions(remaining_by_feed[SESSIONS], rules),
            ),
            replace_effects,
            *(
                partial(delete_rows, draft, quarantine_table(feed), markers[feed])
                for feed in FEEDS
            ),
        )
        replace_rows(
            SESSIONS_WITH_DISCOUNTS, silver.join_discounts(sessions_df, summary_df)
        )
        for change_table in (SESSION_CHANGES, SUMMARY_CHANGES, REPORTING_CHANGES):
            draft.drop(change_table)
        draft.notes["bronze_version"] = bronze.version
    return draft
