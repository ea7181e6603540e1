"""Incrementally maintained store dimension. Members are upserted and never deleted."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.retail import ONLINE_STORE, STORE_COL, store_key
from tillhouse.schemas import TIME
from tillhouse.storage.store import TableStore
from tillhouse.storage.table import Field, Table

DIM_STORE = Table(
    "dim_store",
    (
        Field(STORE_COL, required=True),
        Field("is_online", "boolean"),
        Field("first_seen", TIME),
        Field("last_seen", TIME),
    ),
    key=(STORE_COL,),
)
_SEEN_RANGE_COLUMNS = [STORE_COL, "first_seen", "last_seen"]


def merge_stores(target: TableStore, sessions_df: DataFrame) -> DataFrame:
    """Idempotently upsert stores from cleaned sessions, extending existing `first_seen`/`last_seen` ranges.

    Returns every member with its `merge_action`. The first call creates the dimension.
    """
    incoming_df = (
        sessions_df.select(store_key().alias(STORE_COL), "created_at", "created_at")
        .toDF(*_SEEN_RANGE_COLUMNS)
        .dropna()
    )
    with target.publishing() as draft:
        existing_df = draft.read(DIM_STORE).select(_SEEN_RANGE_COLUMNS)
        merged_df = (
            incoming_df.union(existing_df)
            .groupBy(STORE_COL)
            .agg(
                F.min("first_seen").alias("first_seen"),
                F.max("last_seen").alias("last_seen"),
            )
            .withColumn("is_online", F.col(STORE_COL) == ONLINE_STORE)
        )
        draft.replace(DIM_STORE, merged_df)
    return _with_merge_action(draft.read(DIM_STORE), existing_df)


def _with_merge_action(merged_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    seen_range = F.struct("first_seen", "last_seen")
    merge_action = (
        F.when(F.isnull("earlier"), "inserted")
        .when(F.col("earlier") == seen_range, "unchanged")
        .otherwise("updated")
    )
    joined_df = merged_df.join(
        existing_df.select(STORE_COL, seen_range.alias("earlier")), STORE_COL, "left"
    )
    return joined_df.withColumn("merge_action", merge_action).drop("earlier")
