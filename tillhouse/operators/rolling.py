"""Sliding-window counts that run in linear time, even for hot keys."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.times import MILLISECOND, epoch_millis

_LOOKBACKS_PER_BUCKET = 12


def compute_rolling_counts(
    df: DataFrame, key: str, time_col: str, lookback: timedelta
) -> DataFrame:
    """Return `row_count` and the `rolling_count` over `lookback` for each key and distinct timestamp.

    Both window bounds are inclusive. Timestamps have millisecond precision; null timestamps are dropped.

    Each key is split into time buckets that are counted independently, with the tail of each bucket
    replicated into the next. The count is the difference of two running sums, because Spark would
    recompute a sliding frame for every row.
    """
    lookback_ms = lookback // MILLISECOND
    bucket_ms = lookback_ms * _LOOKBACKS_PER_BUCKET
    source_bucket = F.floor(F.col("_at") / bucket_ms)
    last_bucket = F.floor((F.col("_at") + lookback_ms) / bucket_ms)

    bucket_window = Window.partitionBy(key, "_cell").orderBy("_at")
    running_count = F.sum("row_count").over(
        bucket_window.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    expired_count = F.sum("row_count").over(
        bucket_window.rangeBetween(Window.unboundedPreceding, -lookback_ms - 1)
    )
    return (
        df.groupBy(key, time_col)
        .agg(F.count(time_col).alias("row_count"))
        .filter("row_count > 0")
        .withColumn("_at", epoch_millis(time_col))
        .withColumn("_cell", F.explode(F.sequence(source_bucket, last_bucket)))
        .withColumn("rolling_count", running_count - F.zeroifnull(expired_count))
        .filter(F.col("_cell") == source_bucket)
        .drop("_at", "_cell")
    )


def with_exclusive_prefix_sum(
    df: DataFrame,
    key: str,
    position_col: str,
    value: Column,
    output_col: str,
    cell: int = 2**16,
) -> DataFrame:
    """Add `output_col`, the sum of `value` over rows with the same `key` and a lower `position_col`.

    Positions must be unique integers per key. Buckets of `cell` positions split a hot key across windows.
    """
    df = df.withColumns({"_cell": F.floor(F.col(position_col) / cell), "_value": value})
    bucket_totals_df = df.groupBy(key, "_cell").agg(F.sum("_value").alias("_value"))
    bucket_offset = F.sum("_value").over(
        Window.partitionBy(key).orderBy("_cell")
    ) - F.col("_value")
    local_prefix_sum = F.sum("_value").over(
        Window.partitionBy(key, "_cell").orderBy(position_col)
    ) - F.col("_value")
    joined_df = df.join(
        bucket_totals_df.select(key, "_cell", bucket_offset.alias("_carried")),
        [key, "_cell"],
    )
    return joined_df.withColumn(output_col, F.col("_carried") + local_prefix_sum).drop(
        "_cell", "_value", "_carried"
    )
