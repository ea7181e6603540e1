"""Incrementally update the discount summary by merging deliveries, without rereading bronze.

An aggregate alone does not show which contribution a later effect supersedes, so the deduplicated
effects are stored alongside the summary. A merge reaggregates only the sessions in its delivery.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.concurrency import run_concurrently
from tillhouse.plans import silver
from tillhouse.plans.delivery import Delivery
from tillhouse.plans.silver import (
    DEFAULT_RULES,
    Rules,
    deduplicate_effects,
    get_quarantined_rows,
    aggregate_effects,
)
from tillhouse.plans.silver_load import quarantine_table, write_and_validate
from tillhouse.schemas import EFFECTS, EFFECTS_SUMMARY, MONEY
from tillhouse.storage.merge import MergeMatch, with_weekly_slices
from tillhouse.storage.store import Draft, Snapshot, TableStore
from tillhouse.storage.table import Field, Table

WEEKLY_SUMMARY = with_weekly_slices(EFFECTS_SUMMARY, "_src_load_ts")
DEDUPLICATED_EFFECTS = with_weekly_slices(
    Table("counted_effects", EFFECTS.survivor_fields), "_load_ts"
)
# Current summary rows for the sessions in the last merge, along with their pre-merge discount.
SUMMARY_CHANGES = Table(
    "effects_summary_changes",
    (*EFFECTS_SUMMARY.fields, Field("previous_discount_usd", MONEY)),
    key=EFFECTS_SUMMARY.key,
)


def start_summary(draft: Draft, raw: DataFrame, rules: Rules = DEFAULT_RULES) -> None:
    """Initialize the summary from all loads so far, partitioned for later merges."""
    draft.drop(SUMMARY_CHANGES)
    draft.replace_all(
        {
            DEDUPLICATED_EFFECTS: deduplicate_effects(raw, rules),
            quarantine_table(EFFECTS): get_quarantined_rows(raw, EFFECTS, rules),
        }
    )
    write_and_validate(
        draft,
        {WEEKLY_SUMMARY: aggregate_effects(draft.read(DEDUPLICATED_EFFECTS), rules)},
    )


def merge_effects(
    draft: Draft, raw: DataFrame, named: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Merge the `raw` effects into the summary, replacing earlier effects with the same session and type.

    `named` is a session id lookup that must cover every session in `raw`. Return the updated summary
    rows for the sessions in `named`.
    """
    existing_effects, upsert_candidates, existing_summary = run_concurrently(
        draft.spark,
        partial(counted_effects_of, draft, named),
        partial(_find_upsert_candidates, draft, raw, rules),
        partial(MergeMatch, draft, WEEKLY_SUMMARY, named),
    )
    raw = raw.select(DEDUPLICATED_EFFECTS.columns)

    def replace_summary() -> None:
        previous = existing_summary.rows.selectExpr(
            "session_id", "discount_amount_usd AS previous_discount_usd"
        )
        updated_summary = silver.effects_summary(
            existing_effects.rows.union(raw), rules
        )
        write_and_validate(
            draft,
            {SUMMARY_CHANGES: updated_summary.join(previous, "session_id", "left")},
        )
        existing_summary.replace_with(draft.read(SUMMARY_CHANGES))

    deduplicated = deduplicate_effects(upsert_candidates.rows.union(raw), rules)
    run_concurrently(
        draft.spark,
        replace_summary,
        partial(upsert_candidates.replace_with, deduplicated),
    )
    return draft.read(SUMMARY_CHANGES).drop("previous_discount_usd")


def counted_effects_of(draft: Draft, named: DataFrame) -> MergeMatch:
    """Find the stored, deduplicated effects for the sessions in `named`."""
    return MergeMatch(
        draft,
        DEDUPLICATED_EFFECTS,
        named,
        F.expr("stored.session_fk = probe.session_id"),
    )


def upsert_effects(store: TableStore, delivery: Delivery) -> Snapshot:
    """Merge a delivery's effects and quarantine its invalid rows in one atomic, idempotent operation."""
    raw = delivery.accepted(EFFECTS)
    invalid_rows = get_quarantined_rows(raw, EFFECTS).unionByName(
        delivery.over_long(EFFECTS)
    )

    def apply_delivery(draft: Draft) -> None:
        write_quarantine = partial(
            draft.append, quarantine_table(EFFECTS), invalid_rows
        )
        session_ids = draft.scratch.lookup(
            silver.get_distinct_session_ids({EFFECTS: raw})
        ).rows
        run_concurrently(
            draft.spark,
            partial(merge_effects, draft, raw, session_ids),
            write_quarantine,
        )

    return delivery.apply_once(store, WEEKLY_SUMMARY, apply_delivery)


def summary_with_previous(snapshot: Snapshot) -> DataFrame:
    """Return the full summary with each row's discount before the last merge (null for newly inserted rows)."""
    changes = snapshot.read(SUMMARY_CHANGES).selectExpr(
        "session_id", "previous_discount_usd", "true AS merged"
    )
    return (
        snapshot.read(WEEKLY_SUMMARY)
        .join(changes, "session_id", "left")
        .withColumn(
            "previous_discount_usd",
            F.expr("if(merged, previous_discount_usd, discount_amount_usd)"),
        )
        .drop("merged")
    )


def _find_upsert_candidates(draft: Draft, raw: DataFrame, rules: Rules) -> MergeMatch:
    """Find the stored effects that the `raw` effects may supersede.

    Only their weekly partitions are rewritten, regardless of the session's age. An effect matched only
    by a hash collision is not superseded and is written back unchanged.
    """
    key_hash = F.xxhash64(*map(rules.compared, ("session_fk", *rules.effect_identity)))
    incoming_hashes = draft.scratch.lookup(
        raw.select(key_hash.alias("identity")).distinct()
    ).rows
    return MergeMatch(
        draft,
        DEDUPLICATED_EFFECTS,
        incoming_hashes,
        key_hash == F.col("probe.identity"),
    )
