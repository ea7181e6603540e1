"""Sessionize events into activity spans separated by an inactivity gap."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.times import interval_literal, time_bucket


def build_activity_spans(
    events_df: DataFrame, key: str, time_col: str, gap: timedelta
) -> DataFrame:
    """Aggregate events into one span (`start`, `end`, `row_count`) per key and `gap`-sized time bucket.

    Events in the same bucket are less than `gap` apart, so no gap is missed. The number of spans per
    key is bounded by the time range, regardless of event count. Events with a null timestamp are dropped.
    """
    return (
        events_df.groupBy(key, time_bucket(time_col, gap).alias("_cell"))
        .agg(
            F.min(time_col).alias("start"),
            F.max(time_col).alias("end"),
            F.count(time_col).alias("row_count"),
        )
        .filter("row_count > 0")
        .drop("_cell")
    )


def merge_spans(spans_df: DataFrame, key: str, gap: timedelta) -> DataFrame:
    """Merge each key's spans that overlap or are at most `gap` apart, summing their row counts."""
    key_window = Window.partitionBy(key).orderBy("start", "end")
    max_previous_end = F.max("end").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans_df.withColumn(
            "_after_gap", F.col("start") > max_previous_end + interval_literal(gap)
        )
        .withColumn("_stretch", F.count_if("_after_gap").over(key_window))
        .groupBy(key, "_stretch")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.sum("row_count").alias("row_count"),
        )
        .drop("_stretch")
    )
