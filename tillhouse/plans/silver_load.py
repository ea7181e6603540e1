"""Jobs that publish the silver tables together with their quarantine tables."""

from collections.abc import Mapping
from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.concurrency import run_concurrently
from tillhouse.functions.money import total
from tillhouse.operators.constraints import get_invalid_rows, verified
from tillhouse.operators.stack import union_with_label
from tillhouse.plans import silver
from tillhouse.plans.silver import DEFAULT_RULES, Rules, get_quarantined_rows
from tillhouse.plans.steps import StepLog
from tillhouse.schemas import (
    CUSTOMER_SESSIONS,
    EFFECT_DETAILS,
    EFFECTS,
    EFFECTS_SUMMARY,
    SESSIONS,
    SESSIONS_WITH_DISCOUNTS,
    SILVER_TABLES,
    Feed,
)
from tillhouse.storage.store import Draft, Snapshot, TableStore
from tillhouse.storage.table import Field, Table

# The column summed as each table's control total when comparing loads.
CONTROL_COLUMNS = {
    CUSTOMER_SESSIONS: "total_usd",
    EFFECTS_SUMMARY: "discount_amount_usd",
    SESSIONS_WITH_DISCOUNTS: "net_revenue",
}
DETAIL_QUARANTINE = Table(
    "effect_details_quarantine", (*EFFECTS.raw.fields, Field("reason"))
)


def quarantine_table(feed: Feed) -> Table:
    """Return the definition of a feed's quarantine table: its raw fields plus `reason`."""
    return Table(f"{feed.stem}_quarantine", (*feed.raw.fields, Field("reason")))


def load_silver(
    store: TableStore,
    raw_sessions_df: DataFrame,
    raw_effects_df: DataFrame,
    rules: Rules = DEFAULT_RULES,
    log: StepLog | None = None,
) -> Snapshot:
    """Rebuild the three silver tables and publish them atomically.

    Unique keys, required columns and lengths are validated before anything is published. A
    `ConstraintViolation`, like any other error, propagates to the caller and readers still see the
    previous tables. `log` records each step's row count and duration, with the total as step 'silver'.
    """
    log = log or StepLog()
    base_tables = {
        CUSTOMER_SESSIONS: silver.customer_sessions(raw_sessions_df, rules),
        EFFECTS_SUMMARY: silver.effects_summary(raw_effects_df, rules),
        quarantine_table(SESSIONS): get_quarantined_rows(
            raw_sessions_df, SESSIONS, rules
        ),
        quarantine_table(EFFECTS): get_quarantined_rows(raw_effects_df, EFFECTS, rules),
    }
    with log.step("silver"), store.publishing() as draft:
        draft.clear()
        draft.notes["silver_rules"] = asdict(rules)
        write_and_validate(draft, base_tables, log)
        reporting_df = silver.join_discounts(
            draft.read(CUSTOMER_SESSIONS), draft.read(EFFECTS_SUMMARY)
        )
        write_and_validate(draft, {SESSIONS_WITH_DISCOUNTS: reporting_df}, log)
    return draft


def get_stored_rules(snapshot: Snapshot) -> Rules:
    """Read the rules used to build silver from the snapshot metadata."""
    stored_rules = snapshot.notes.get("silver_rules", {})
    return Rules(
        **{
            name: tuple(value) if isinstance(value, list) else value
            for name, value in stored_rules.items()
        }
    )


def compute_control_totals(snapshot: Snapshot) -> DataFrame:
    """Return the row count and control total of each silver table."""

    def compute_table_totals(table: Table) -> DataFrame:
        control_column = CONTROL_COLUMNS[table]
        return snapshot.read(table).agg(
            F.count("*").alias("row_count"),
            total(control_column).alias("control_total"),
        )

    return union_with_label(
        {
            f"silver.{table.name}": compute_table_totals(table)
            for table in SILVER_TABLES
        },
        "table_name",
    )


def load_customer_sessions(store: TableStore, raw_df: DataFrame) -> DataFrame:
    """Overwrite only the customer sessions and their quarantine table, and return the stored sessions."""
    tables = {
        CUSTOMER_SESSIONS: silver.customer_sessions(raw_df),
        quarantine_table(SESSIONS): get_quarantined_rows(raw_df, SESSIONS),
    }
    return store.replace_all(tables).read(CUSTOMER_SESSIONS)


def load_effects_summary(store: TableStore, raw_df: DataFrame) -> DataFrame:
    """Overwrite only the effects summary and its quarantine table, and return the stored summary."""
    tables = {
        EFFECTS_SUMMARY: silver.effects_summary(raw_df),
        quarantine_table(EFFECTS): get_quarantined_rows(raw_df, EFFECTS),
    }
    return store.replace_all(tables).read(EFFECTS_SUMMARY)


def load_effect_details(store: TableStore, raw_df: DataFrame) -> DataFrame:
    """Overwrite the effect details and their quarantine table, and return the stored details."""
    invalid_df = get_invalid_rows(raw_df, silver.DETAIL_QUARANTINE_RULES)
    tables = {
        EFFECT_DETAILS: silver.effect_details(raw_df),
        DETAIL_QUARANTINE: invalid_df,
    }
    return store.replace_all(tables).read(EFFECT_DETAILS)


def write_and_validate(
    draft: Draft, tables: Mapping[Table, DataFrame], log: StepLog | None = None
) -> None:
    """Write independent tables concurrently, logging one step per table, and validate their constraints."""
    log = log or StepLog()

    def write_table(table: Table, df: DataFrame) -> None:
        with log.step(f"silver.{table.name}") as step:
            step.row_count = draft.replace(table, df)

    with verified(tables) as checked_tables:
        run_concurrently(
            draft.spark,
            *(partial(write_table, table, df) for table, df in checked_tables.items()),
        )
