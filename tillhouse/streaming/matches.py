"""Join the effect stream to the session stream, regardless of arrival order.

No row may be evicted, so Spark's stream-stream join would keep both feeds in full in the executors'
state store. Instead, both sides are persisted in a table partitioned by event time. Matching events
are close in time, so a micro-batch reads only the weekly partitions containing or adjacent to its rows.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.functions.parsing import parse_time
from tillhouse.functions.times import (
    MILLISECOND,
    interval_literal,
    millis_between,
    time_bucket,
    week_key_sql,
)
from tillhouse.schemas import TIME
from tillhouse.storage.merge import find_slice_folders
from tillhouse.storage.store import Draft, TableStore
from tillhouse.storage.table import Field, Table
from tillhouse.streaming.sink import publish_batches

EARLY_EFFECTS = Table(
    "early_effects",
    (
        Field("session_id"),
        Field("session_at", TIME),
        Field("effect_id"),
        Field("effect_at", TIME),
        Field("delay_ms", "bigint"),
    ),
)
# Join state: the distinct effect events and session starts seen so far. Session starts have a null `effect_id`.
SEEN_EVENTS = Table(
    "seen_events",
    (Field("session_id"), Field("effect_id"), Field("event_at", TIME)),
    slice_by=week_key_sql("event_at"),
)


def match_early_effects(
    store: TableStore,
    sessions: DataFrame,
    effects: DataFrame,
    within: timedelta = timedelta(minutes=30),
) -> DataStreamWriter:
    """Append effects that fired at most `within` after their session started to `EARLY_EFFECTS`, exactly once."""
    if not MILLISECOND <= within <= timedelta(weeks=1):
        raise ValueError(
            f"effects are matched within a millisecond to a week, not {within}"
        )
    starts_df = sessions.filter("session_id IS NOT NULL").select(
        "session_id", parse_time("created").alias("event_at")
    )
    effects_df = effects.filter(
        "session_fk IS NOT NULL AND effect_id IS NOT NULL"
    ).select(
        F.col("session_fk").alias("session_id"),
        "effect_id",
        parse_time("created_ts").alias("event_at"),
    )
    events_df = starts_df.unionByName(effects_df, allowMissingColumns=True)
    return publish_batches(
        events_df, store, EARLY_EFFECTS.name, partial(_process_batch, within=within)
    )


def _process_batch(draft: Draft, batch: DataFrame, within: timedelta) -> None:
    """Store new events and append only matches with at least one new side, so each is written once."""
    incoming_df = draft.scratch.materialize(
        batch.filter("event_at IS NOT NULL").distinct()
    )
    ts = F.col("event_at")
    max_delay = interval_literal(within)
    lookup_times_df = incoming_df.select(
        F.explode(F.array(ts - max_delay, ts, ts + max_delay)).alias("event_at")
    )
    seen_df = draft.read(
        SEEN_EVENTS, find_slice_folders(draft, SEEN_EVENTS, lookup_times_df)
    )

    join_condition = [
        incoming_df[name].eqNullSafe(seen_df[name]) for name in SEEN_EVENTS.columns
    ]
    new_df = draft.append(
        SEEN_EVENTS, incoming_df.join(seen_df, join_condition, "left_anti")
    )
    draft.append(
        EARLY_EFFECTS,
        _join_sessions_to_effects(new_df, new_df.union(seen_df), within).union(
            _join_sessions_to_effects(seen_df, new_df, within)
        ),
    )


def _join_sessions_to_effects(
    left_df: DataFrame, right_df: DataFrame, within: timedelta
) -> DataFrame:
    """Range-join the session starts in `left_df` to the effects in `right_df`.

    The join key includes a time bucket of width `within`. A start can only match its own bucket and
    the next, which avoids skew and a scan of every effect for long-running sessions.
    """
    bucket = time_bucket("event_at", within)
    starts_df = left_df.filter("effect_id IS NULL").select(
        "session_id",
        F.col("event_at").alias("session_at"),
        F.explode(F.array(bucket, bucket + 1)).alias("cell"),
    )
    effects_df = right_df.filter("effect_id IS NOT NULL").select(
        "session_id",
        "effect_id",
        F.col("event_at").alias("effect_at"),
        bucket.alias("cell"),
    )
    return (
        starts_df.join(effects_df, ["session_id", "cell"])
        .withColumn("delay_ms", millis_between("session_at", "effect_at"))
        .filter(F.col("delay_ms").between(0, within // MILLISECOND))
    )
