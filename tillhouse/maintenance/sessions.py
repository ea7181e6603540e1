"""Incrementally upsert deliveries into the cleaned sessions table without rereading bronze."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.concurrency import run_concurrently
from tillhouse.plans.delivery import Delivery
from tillhouse.plans.silver import (
    DEFAULT_RULES,
    Rules,
    customer_sessions,
    get_distinct_session_ids,
    get_quarantined_rows,
)
from tillhouse.plans.silver_load import quarantine_table, write_and_validate
from tillhouse.schemas import CUSTOMER_SESSIONS, SESSIONS
from tillhouse.storage.merge import MergeMatch, with_weekly_slices
from tillhouse.storage.store import Draft, Snapshot, TableStore
from tillhouse.storage.table import Field, Table

WEEKLY_SESSIONS = with_weekly_slices(CUSTOMER_SESSIONS, "_src_load_ts")
# Current state of the sessions affected by the last merge.
SESSION_CHANGES = Table(
    "customer_sessions_changes",
    (*CUSTOMER_SESSIONS.fields, Field("merge_action")),
    key=CUSTOMER_SESSIONS.key,
)


def start_sessions(draft: Draft, raw: DataFrame, rules: Rules = DEFAULT_RULES) -> None:
    """Write the cleaned sessions from all existing loads, partitioned for later merges."""
    draft.drop(SESSION_CHANGES)
    tables = {
        WEEKLY_SESSIONS: customer_sessions(raw, rules),
        quarantine_table(SESSIONS): get_quarantined_rows(raw, SESSIONS, rules),
    }
    write_and_validate(draft, tables)


def merge_sessions(
    draft: Draft, raw: DataFrame, named: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Upsert the sessions in `raw`, keeping existing rows that have a later load timestamp.

    `named` is a lookup that must include every session ID in `raw`. Returns the post-merge rows for all its IDs.
    """
    merge_match = MergeMatch(draft, WEEKLY_SESSIONS, named)
    write_and_validate(
        draft,
        {
            SESSION_CHANGES: _resolve_session_updates(
                customer_sessions(raw, rules), merge_match.rows
            )
        },
    )
    merged_df = draft.read(SESSION_CHANGES).drop("merge_action")
    merge_match.replace_with(merged_df)
    return merged_df


def upsert_sessions(store: TableStore, delivery: Delivery) -> Snapshot:
    """Merge a delivery's sessions and quarantine its invalid rows in one atomic, idempotent commit."""
    raw = delivery.accepted(SESSIONS)

    def apply_delivery(draft: Draft) -> None:
        quarantine_invalid_rows = partial(
            draft.append,
            quarantine_table(SESSIONS),
            get_quarantined_rows(raw, SESSIONS),
        )
        session_ids_df = draft.scratch.lookup(
            get_distinct_session_ids({SESSIONS: raw})
        ).rows
        run_concurrently(
            draft.spark,
            partial(merge_sessions, draft, raw, session_ids_df),
            quarantine_invalid_rows,
        )

    return delivery.apply_once(store, WEEKLY_SESSIONS, apply_delivery)


def get_sessions_with_merge_actions(snapshot: Snapshot) -> DataFrame:
    """Return all stored sessions with their `merge_action` from the last merge."""
    actions_df = snapshot.read(SESSION_CHANGES).select("session_id", "merge_action")
    return (
        snapshot.read(WEEKLY_SESSIONS)
        .join(actions_df, "session_id", "left")
        .fillna({"merge_action": "unchanged"})
    )


def _resolve_session_updates(
    incoming_df: DataFrame, existing_df: DataFrame
) -> DataFrame:
    """Return the latest row and merge action per session. A newer load timestamp alone is not an update."""
    value_struct = F.struct(
        *(name for name in CUSTOMER_SESSIONS.values if name != "_src_load_ts")
    )

    def pack_values(df: DataFrame, alias: str) -> DataFrame:
        return df.select(
            "session_id",
            value_struct.alias(alias),
            F.col("_src_load_ts").alias(f"{alias}_load_ts"),
        )

    merge_action = F.when(F.isnull("stored"), "inserted").when(
        F.equal_null("kept", "stored"), "unchanged"
    )
    return (
        pack_values(incoming_df, "sent")
        .join(pack_values(existing_df, "stored"), "session_id", "full")
        .withColumn(
            "kept",
            F.expr("if(sent IS NULL OR stored_load_ts > sent_load_ts, stored, sent)"),
        )
        .select(
            "session_id",
            "kept.*",
            F.greatest("stored_load_ts", "sent_load_ts").alias("_src_load_ts"),
            merge_action.otherwise("updated").alias("merge_action"),
        )
    )
