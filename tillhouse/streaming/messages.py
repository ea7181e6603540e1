"""Deduplicate the effect stream, regardless of how often or how late a message is redelivered."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.functions.times import week_key_sql
from tillhouse.schemas import EFFECTS
from tillhouse.storage.merge import find_slice_folders
from tillhouse.storage.store import Draft, TableStore
from tillhouse.storage.table import Table
from tillhouse.streaming.sink import publish_batches

_CREATED_WEEK_SQL = week_key_sql(
    "try_cast(regexp_substr(created_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AS date)"
)
MESSAGES = Table(
    "effect_messages", EFFECTS.fields, slice_by=f"coalesce({_CREATED_WEEK_SQL}, 0)"
)


def pass_new_messages(store: TableStore, effects: DataFrame) -> DataStreamWriter:
    """Append new messages to `MESSAGES`, deduplicating on all feed columns.

    The table itself is the deduplication state. Duplicates share the same `created_ts` string, so each
    micro-batch is deduplicated (within each task first) and then compared only with its own weekly partitions.
    """
    return publish_batches(
        effects.select(EFFECTS.columns), store, MESSAGES.name, _append_new_messages
    )


def _append_new_messages(draft: Draft, batch: DataFrame) -> None:
    incoming_df = draft.scratch.materialize(batch.distinct())
    seen_df = draft.read(MESSAGES, find_slice_folders(draft, MESSAGES, incoming_df))
    join_condition = [
        incoming_df[name].eqNullSafe(seen_df[name]) for name in MESSAGES.columns
    ]
    draft.append(MESSAGES, incoming_df.join(seen_df, join_condition, "left_anti"))
