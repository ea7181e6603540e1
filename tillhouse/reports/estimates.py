"""Approximate aggregations using mergeable sketches, so only bounded-size summaries are shuffled or stored."""

import math
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.retail import (
    CUSTOMER_COL,
    STORE_COL,
    explode_channels,
    is_closed,
    store_key,
)
from tillhouse.period import DEFAULT_PERIOD, Period
from tillhouse.schemas import MONEY
from tillhouse.storage.table import Table

DAILY_REACH = Table("daily_reach", key=("day", "channel"))

# HyperLogLog with 2^14 registers takes 16 KB and has a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
# A KLL sketch of this size has a normalized rank error below 0.1%.
_QUANTILE_SKETCH_SIZE = 4096
# Per-partition sketches are merged into this many groups before the final merge.
_MERGE_GROUPS = 64


def estimate_distinct_sessions(effects: DataFrame) -> DataFrame:
    """Return exact row counts and approximate distinct session counts for raw effects, per type and in total."""
    per_type = effects.groupBy(
        F.lit(False).alias("is_total"), F.trim("effect_type").alias("effect_type")
    ).agg(
        F.count("*").alias("row_count"), _distinct_sketch("session_fk").alias("sketch")
    )
    overall = per_type.agg(
        F.lit(True).alias("is_total"),
        F.zeroifnull(F.sum("row_count")).alias("row_count"),
        F.hll_union_agg("sketch").alias("sketch"),
    )
    combined = per_type.unionByName(overall, allowMissingColumns=True)
    return combined.withColumn(
        "session_estimate", F.hll_sketch_estimate("sketch")
    ).drop("sketch")


def build_daily_reach_sketches(sessions: DataFrame) -> DataFrame:
    """Build one HyperLogLog sketch of active customers per day and channel."""
    visits = sessions.select(
        F.to_date("created_at").alias("day"), "channel", CUSTOMER_COL
    ).dropna()
    return visits.groupBy("day", "channel").agg(
        _distinct_sketch(CUSTOMER_COL).alias("sketch")
    )


def estimate_rolling_reach(
    daily_sketches: DataFrame, dim_date: DataFrame, window_days: int = 28
) -> DataFrame:
    """Estimate daily and rolling distinct customers using only the output of `build_daily_reach_sketches`."""
    same_day_sketch = F.when(F.col("day") == F.col("full_date"), F.col("sketch"))
    estimates = (
        daily_sketches.withColumn(
            "full_date",
            F.explode(F.sequence("day", F.date_add("day", window_days - 1))),
        )
        .groupBy("full_date", "channel")
        .agg(
            F.hll_sketch_estimate(F.hll_union_agg(same_day_sketch)).alias(
                "customers_1d"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias(
                f"customers_{window_days}d"
            ),
        )
    )
    return (
        dim_date.select("full_date", explode_channels())
        .join(estimates, ["full_date", "channel"], "left")
        .fillna(0)
    )


def estimate_order_quantiles(
    sessions: DataFrame, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Estimate the p50, p90 and p99 order totals per store.

    The sketch stores integer cents rather than doubles, so each result is an actual order total.
    """
    orders = sessions.filter(is_closed() & F.isnotnull("total_usd")).filter(
        period.covers("created_at")
    )
    sketches = orders.groupBy(store_key().alias(STORE_COL)).agg(
        F.count("*").alias("order_count"),
        F.kll_sketch_agg_bigint(
            F.expr("bigint(total_usd * 100)"), _QUANTILE_SKETCH_SIZE
        ).alias("sketch"),
    )

    def estimate_percentile(percent: int) -> Column:
        cents = F.kll_sketch_get_quantile_bigint("sketch", F.lit(percent / 100))
        return (cents * F.lit(Decimal("0.01"))).cast(MONEY).alias(f"p{percent}_usd")

    return sketches.select(
        STORE_COL, "order_count", *map(estimate_percentile, (50, 90, 99))
    )


def find_hot_keys(
    df: DataFrame, columns: tuple[str, ...], min_share: float = 0.001
) -> DataFrame:
    """Find the values of `columns` that occur in at least `min_share` of the rows, in a single scan.

    The frequent-items sketch overcounts by less than 25% of `min_share`. Filtering at 75% of it
    therefore gives no false negatives and returns no value whose true share is below half of `min_share`.
    """
    max_items_tracked = F.lit(math.ceil(12 / min_share))
    partial_sketch = F.call_function(
        "approx_top_k_accumulate", "key_value", max_items_tracked
    )
    merged_sketch = F.call_function("approx_top_k_combine", "sketch", max_items_tracked)
    estimates = F.call_function("approx_top_k_estimate", "sketch", max_items_tracked)
    return (
        df.select(
            *columns, (F.spark_partition_id() % _MERGE_GROUPS).alias("merge_group")
        )
        .unpivot("merge_group", list(columns), "key_column", "key_value")
        .groupBy("key_column", "merge_group")
        .agg(partial_sketch.alias("sketch"), F.count("*").alias("row_count"))
        .groupBy("key_column")
        .agg(merged_sketch.alias("sketch"), F.sum("row_count").alias("row_count"))
        .select(
            "key_column",
            "row_count",
            F.inline(estimates).alias("key_value", "row_estimate"),
        )
        .filter(
            F.isnotnull("key_value")
            & (F.col("row_estimate") >= F.col("row_count") * (0.75 * min_share))
        )
        .drop("row_count")
    )


def _distinct_sketch(column: str) -> Column:
    """Build a HyperLogLog sketch of `column`, hashing values first because the sketch ignores empty strings."""
    return F.hll_sketch_agg(
        F.when(F.isnotnull(column), F.xxhash64(column)), _HLL_LG_CONFIG_K
    )
