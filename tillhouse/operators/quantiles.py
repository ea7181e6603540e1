"""Exact percentiles for groups that are too large to sort in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.storage.scratch import broadcast_if_small

# Log-scale buckets are about 0.4% wide; 45,000 of them cover every decimal and bigint value.
_BUCKETS_PER_LOG_UNIT = 256


def compute_exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute exact nearest-rank percentiles of the non-null values in each group.

    `percentiles` maps output column names to integers from 1 to 100. All-null groups are omitted.
    `df` is scanned twice, so it should be a stored table or materialized.

    To avoid sorting whole groups, the first scan builds a histogram to find the bucket containing
    each percentile. The second ranks the distinct values in those buckets only.
    """
    bucketed_df = df.filter(F.isnotnull(value_col)).select(
        F.struct(*keys).alias("group"),
        _log_bucket(value_col).alias("band"),
        F.col(value_col).alias("value"),
    )
    bucket_window = Window.partitionBy("group", "band").orderBy("value")
    ranked_df = (
        bucketed_df.join(
            broadcast_if_small(
                _find_percentile_buckets(bucketed_df, list(percentiles.values()))
            ),
            ["group", "band"],
        )
        .groupBy("group", "size", "band", "rows_below", "value")
        .count()
        .withColumn(
            "last_position", F.col("rows_below") + F.sum("count").over(bucket_window)
        )
    )
    aggregates = [
        F.min(
            F.when(F.col("last_position") >= _percentile_rank(percent), F.col("value"))
        ).alias(name)
        for name, percent in percentiles.items()
    ]
    return ranked_df.groupBy("group").agg(*aggregates).select("group.*", *percentiles)


def _find_percentile_buckets(
    bucketed_df: DataFrame, percentiles: list[int]
) -> DataFrame:
    """Return the buckets containing a percentile, with their rank offset (`rows_below`) and group `size`."""
    group_window = Window.partitionBy("group")
    histogram_df = (
        bucketed_df.groupBy("group", "band")
        .count()
        .withColumn("size", F.sum("count").over(group_window))
        .withColumn(
            "rows_below",
            F.sum("count").over(group_window.orderBy("band")) - F.col("count"),
        )
    )
    ranks = F.array(*map(_percentile_rank, percentiles))
    contains_percentile = F.exists(
        ranks, lambda rank: (rank - F.col("rows_below")).between(1, F.col("count"))
    )
    return histogram_df.filter(contains_percentile).drop("count")


def _log_bucket(value_col: str) -> Column:
    value = F.col(value_col).cast("double")
    return F.floor(F.signum(value) * F.log1p(F.abs(value)) * _BUCKETS_PER_LOG_UNIT)


def _percentile_rank(percent: int) -> Column:
    """Return the nearest rank, ceil(size * percent / 100), using integer arithmetic."""
    return F.expr(f"(size * {percent} + 99) div 100")
