"""Hourly effect counts and discounts by event time, with late-arriving rows tracked separately."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.concurrency import run_concurrently
from tillhouse.functions.money import TOTAL_TYPE, sum_or_zero
from tillhouse.functions.parsing import parse_time
from tillhouse.functions.retail import effect_discount
from tillhouse.functions.times import truncate_to_hour, interval_literal, week_key_sql
from tillhouse.schemas import EFFECTS, TIME
from tillhouse.storage.merge import MergeMatch
from tillhouse.storage.store import Draft, TableStore
from tillhouse.storage.table import Field, Table
from tillhouse.streaming.sink import publish_batches

HOURLY_EFFECTS = Table(
    "hourly_effects",
    (
        Field("hour_start", TIME),
        Field("effect_type"),
        Field("effect_count", "bigint"),
        Field("late_count", "bigint"),
        Field("discount", TOTAL_TYPE),
    ),
    key=("hour_start", "effect_type"),
    slice_by=week_key_sql("hour_start"),
)
REJECTED_EFFECTS = Table("set_aside_effects", (*EFFECTS.raw.fields, Field("reason")))


def count_hourly(
    store: TableStore, effects: DataFrame, grace: timedelta = timedelta(hours=72)
) -> DataStreamWriter:
    """Merge each micro-batch into the counts by event-time hour and effect type.

    A row loaded more than `grace` after its event time counts as late. Late rows and rows without
    a valid timestamp are also written to `REJECTED_EFFECTS`, published atomically with the counts.
    """
    is_late = F.col("_load_ts") > F.col("fired_at") + interval_literal(grace)
    flagged_df = effects.withColumn("fired_at", parse_time("created_ts")).withColumn(
        "is_late", is_late
    )
    return publish_batches(flagged_df, store, HOURLY_EFFECTS.name, _process_batch)


def _process_batch(draft: Draft, batch: DataFrame) -> None:
    rejected_df = batch.filter("is_late IS NOT FALSE").withColumn(
        "reason", F.expr("if(is_late, 'late', 'no_time')")
    )
    run_concurrently(
        draft.spark,
        partial(_merge_hourly_counts, draft, batch),
        partial(draft.append, REJECTED_EFFECTS, rejected_df),
    )


def _merge_hourly_counts(draft: Draft, batch: DataFrame) -> None:
    group_keys = truncate_to_hour("fired_at").alias("hour_start"), F.trim(
        "effect_type"
    ).alias("effect_type")
    counts_df = batch.groupBy(*group_keys).agg(
        F.count_if(~F.col("is_late")).alias("effect_count"),
        F.count_if("is_late").alias("late_count"),
        sum_or_zero(F.when(~F.col("is_late"), effect_discount())).alias("discount"),
    )
    counts_df = draft.scratch.materialize(counts_df).filter("hour_start IS NOT NULL")
    existing = MergeMatch(draft, HOURLY_EFFECTS, counts_df)
    sum_exprs = (F.sum(name).alias(name) for name in HOURLY_EFFECTS.values)
    existing.replace_with(
        counts_df.unionByName(existing.rows)
        .groupBy(*HOURLY_EFFECTS.key)
        .agg(*sum_exprs)
    )
