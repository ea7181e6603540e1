"""Daily order metrics, corrected incrementally when a session is updated."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.concurrency import run_concurrently
from tillhouse.functions.money import TOTAL_TYPE
from tillhouse.functions.times import week_key_sql
from tillhouse.operators.stack import union_all
from tillhouse.plans.silver import deduplicate_sessions, parse_raw_sessions
from tillhouse.schemas import SESSIONS
from tillhouse.storage.merge import MergeMatch
from tillhouse.storage.store import Draft, TableStore
from tillhouse.storage.table import Field, Table
from tillhouse.streaming.sink import publish_batches

# The current raw record of each session after deduplication. The daily metrics are derived from these.
COUNTED_REPORTS = Table(
    "counted_reports",
    SESSIONS.survivor_fields,
    key=("session_id",),
    slice_by=week_key_sql("_load_ts"),
)
DAILY_ORDERS = Table(
    "daily_orders",
    (
        Field("order_date", "date"),
        Field("channel"),
        Field("order_count", "bigint"),
        Field("closed_count", "bigint"),
        Field("cancelled_count", "bigint"),
        Field("gmv", TOTAL_TYPE),
    ),
    key=("order_date", "channel"),
)


def maintain_daily_orders(store: TableStore, sessions: DataFrame) -> DataStreamWriter:
    """Update `DAILY_ORDERS` from a raw stream, counting only each session's current deduplicated record."""
    return publish_batches(sessions, store, DAILY_ORDERS.name, _process_batch)


def _process_batch(draft: Draft, batch: DataFrame) -> None:
    """Retract the previous contributions of the batch's sessions and add those of their deduplicated records."""
    existing = MergeMatch(
        draft,
        COUNTED_REPORTS,
        draft.scratch.merge_keys(batch.select("session_id").distinct()),
    )
    deduped_df = draft.scratch.materialize(
        deduplicate_sessions(batch.unionByName(existing.rows, allowMissingColumns=True))
    )
    metrics_df = (
        union_all(
            [
                draft.read(DAILY_ORDERS),
                _compute_order_deltas(deduped_df, sign=1),
                _compute_order_deltas(existing.rows, sign=-1),
            ]
        )
        .groupBy(*DAILY_ORDERS.key)
        .agg(
            *(F.sum(name).alias(name) for name in DAILY_ORDERS.values),
            F.count("order_date").alias("dated")
        )
        .filter("order_count > 0 AND dated > 0")
    )
    run_concurrently(
        draft.spark,
        partial(existing.replace_with, deduped_df),
        partial(draft.replace, DAILY_ORDERS, metrics_df),
    )


def _compute_order_deltas(raw_sessions_df: DataFrame, sign: int) -> DataFrame:
    signed_df = parse_raw_sessions(raw_sessions_df).withColumn("sign", F.lit(sign))
    return signed_df.selectExpr(
        "to_date(created_at) AS order_date",
        "channel",
        "sign AS order_count",
        "if(state = 'closed', sign, 0) AS closed_count",
        "if(state = 'cancelled', sign, 0) AS cancelled_count",
        "if(state = 'closed', sign * coalesce(total_usd, 0), 0) AS gmv",
    )
