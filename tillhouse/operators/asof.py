"""A forward as-of join that avoids a per-key Cartesian product."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.times import interval_literal, time_bucket
from tillhouse.storage.scratch import materialize

_BUCKET_DURATION = timedelta(hours=1)


def join_next_event(
    df: DataFrame, events_df: DataFrame, key: str, time_col: str, within: timedelta
) -> DataFrame:
    """Add a `next` struct holding the first strictly later event with the same key, or null.

    `within` is the inclusive join tolerance. Timestamp ties are broken by the remaining event
    columns. Keys and timestamps must not be null. `df` is scanned twice.

    Both sides are deduplicated by key and timestamp, then sorted within one-hour buckets per key.
    Window size is therefore bounded by the distinct timestamps in an hour, even for a hot key.
    """
    event = F.struct(
        time_col, *(name for name in events_df.columns if name not in (key, time_col))
    )
    timestamps_df = (
        df.select(key, time_col, F.lit(True).alias("_asked"))
        .unionByName(
            events_df.select(key, time_col, event.alias("_event")),
            allowMissingColumns=True,
        )
        .groupBy(key, time_col)
        .agg(F.min("_event").alias("_event"), F.bool_or("_asked").alias("_asked"))
        .withColumn("_cell", time_bucket(time_col, _BUCKET_DURATION))
    )
    lookahead_window = (
        Window.partitionBy(key, "_cell")
        .orderBy(F.desc(time_col))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    matches_df = (
        timestamps_df.unionByName(
            _get_next_event_per_bucket(timestamps_df, key, time_col),
            allowMissingColumns=True,
        )
        .withColumn("next", F.min("_event").over(lookahead_window))
        .filter(
            F.col("_asked")
            & (F.col(f"next.{time_col}") <= F.col(time_col) + interval_literal(within))
        )
        .select(key, time_col, "next")
    )
    # Materialize so that adaptive query execution can split partitions skewed by a hot timestamp.
    return df.join(materialize(matches_df), [key, time_col], "left").select(
        *df.columns, "next"
    )


def _get_next_event_per_bucket(
    timestamps_df: DataFrame, key: str, time_col: str
) -> DataFrame:
    """For each bucket with left-side rows, find the first event after it, windowing over one row per bucket."""
    lookahead_window = (
        Window.partitionBy(key)
        .orderBy(F.desc("_cell"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        timestamps_df.groupBy(key, "_cell")
        .agg(F.min("_event").alias("_event"), F.bool_or("_asked").alias("_asked"))
        .withColumn("_event", F.min("_event").over(lookahead_window))
        .filter("_asked AND _event IS NOT NULL")
        .select(key, f"_event.{time_col}", "_cell", "_event")
    )
