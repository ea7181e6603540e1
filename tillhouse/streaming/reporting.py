"""Incrementally maintain the reporting table from the session and effect streams.

Each stored row retains the raw session report and raw effects it was derived from. Each micro-batch
unions these with its incoming rows and reapplies the silver batch rules to the affected sessions, so
the result is independent of arrival order.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.concurrency import run_concurrently
from tillhouse.functions.retail import is_discount
from tillhouse.functions.times import week_key_sql
from tillhouse.plans import silver
from tillhouse.plans.silver_load import quarantine_table
from tillhouse.schemas import EFFECTS, SESSIONS, SESSIONS_WITH_DISCOUNTS
from tillhouse.storage.merge import MergeMatch
from tillhouse.storage.store import Draft, TableStore
from tillhouse.storage.table import Field, Table, fields_to_ddl
from tillhouse.streaming.sink import publish_batches

LIVE_SESSIONS = Table(
    "live_sessions_with_discounts",
    (
        *SESSIONS_WITH_DISCOUNTS.fields,
        Field("report", f"struct<{fields_to_ddl(SESSIONS.survivor_fields)}>"),
        Field("effects", f"array<struct<{fields_to_ddl(EFFECTS.survivor_fields)}>>"),
    ),
    key=("session_id",),
    slice_by=week_key_sql("_src_load_ts"),
)


def maintain_reporting(
    store: TableStore, sessions: DataFrame, effects: DataFrame
) -> DataStreamWriter:
    """Upsert the sessions affected by each micro-batch of the two raw streams."""
    combined_df = sessions.selectExpr("session_id", "struct(*) AS report").unionByName(
        effects.selectExpr("session_fk AS session_id", "struct(*) AS effect"),
        allowMissingColumns=True,
    )
    return publish_batches(combined_df, store, LIVE_SESSIONS.name, _process_batch)


def live_reporting(store: TableStore) -> DataFrame:
    """Return the reporting table as of the last batch, excluding effects whose session has not arrived."""
    return (
        store.read(LIVE_SESSIONS)
        .filter("channel IS NOT NULL")
        .select(SESSIONS_WITH_DISCOUNTS.columns)
    )


def _process_batch(draft: Draft, batch: DataFrame) -> None:
    incoming = {
        SESSIONS: _flatten_struct(batch, "report"),
        EFFECTS: _flatten_struct(batch, "effect"),
    }

    def upsert() -> None:
        matched = MergeMatch(
            draft,
            LIVE_SESSIONS,
            draft.scratch.merge_keys(batch.select("session_id").distinct()),
        )
        reports = _flatten_struct(matched.rows, "report").unionByName(
            incoming[SESSIONS], allowMissingColumns=True
        )
        effects = matched.rows.select(F.inline("effects")).unionByName(
            incoming[EFFECTS], allowMissingColumns=True
        )
        matched.replace_with(_build_live_sessions(reports, effects))

    quarantined = {
        quarantine_table(feed): silver.get_quarantined_rows(df, feed)
        for feed, df in incoming.items()
    }
    run_concurrently(draft.spark, upsert, partial(draft.append_all, quarantined))


def _build_live_sessions(reports: DataFrame, effects: DataFrame) -> DataFrame:
    """Build `LIVE_SESSIONS` rows from raw session reports and effects.

    Non-discount effects contribute only their load time, so they are deduplicated as a single type. This
    bounds each session's stored effects to one per spelling of a discount type, plus one non-discount effect.
    """
    sessions = silver.parse_raw_sessions(
        silver.deduplicate_sessions(reports).withColumn("report", F.struct("*"))
    )
    deduped_effects = silver.deduplicate_effects(
        effects.withColumn("effect_type", F.when(is_discount(), F.col("effect_type")))
    )
    effects_array = F.collect_list(F.struct(*deduped_effects.columns)).alias("effects")
    return silver.join_discounts(
        sessions,
        silver.aggregate_effects(deduped_effects, silver.DEFAULT_RULES, effects_array),
        "full",
    )


def _flatten_struct(df: DataFrame, column: str) -> DataFrame:
    return df.filter(F.isnotnull(column)).select(f"{column}.*")
