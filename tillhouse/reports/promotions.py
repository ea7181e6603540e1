"""Promotion reports built from individual effects rather than the per-session summary."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import sum_or_zero
from tillhouse.functions.retail import if_closed, is_closed
from tillhouse.period import DEFAULT_PERIOD, Period
from tillhouse.storage.scratch import broadcast_if_small, materialize


def compute_promotion_performance(
    details_df: DataFrame, sessions_df: DataFrame, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Compute effect, session and order counts, GMV and discount cost for each promotion.

    Effects are pre-aggregated by session and promotion before the join, so each session counts once
    per promotion and a hot session key contributes at most one row per promotion.
    """
    return (
        details_df.groupBy("session_id", "name")
        .agg(F.count("*").alias("effects"), F.sum("discount_usd").alias("given"))
        .join(sessions_df.filter(period.covers("created_at")), "session_id")
        .groupBy("name")
        .agg(
            F.sum("effects").alias("effect_count"),
            F.count("*").alias("session_count"),
            F.count_if(is_closed()).alias("closed_count"),
            sum_or_zero(if_closed("total_usd")).alias("gmv"),
            sum_or_zero(if_closed("given")).alias("discount"),
        )
    )


def find_frequent_itemsets(
    details_df: DataFrame,
    min_support: Fraction = Fraction(1, 100),
    min_sessions: int = 5,
) -> DataFrame:
    """Find sets of two or more promotions that frequently co-occur in a session, with their lift.

    Each session's promotions form a basket. Infrequent promotions cannot be in a frequent itemset, so they
    are pruned first. This caps basket size at the number of frequent promotions, even for hot session keys.
    """
    items_df = materialize(details_df.select("session_id", "name").dropna().distinct())
    basket_count = items_df.select("session_id").distinct().count()
    min_count = max(min_sessions, math.ceil(basket_count * min_support))
    item_counts_df = items_df.groupBy("name").agg(F.count("*").alias("baskets"))
    item_counts_df = broadcast_if_small(
        item_counts_df.filter(F.col("baskets") >= min_count)
    )

    itemsets_df = _run_fp_growth(
        items_df.join(item_counts_df, "name", "left_semi"), min_count
    )
    expected_support = F.product(F.col("baskets") / basket_count)
    return (
        itemsets_df.withColumn("name", F.explode("names"))
        .join(item_counts_df, "name")
        .groupBy("names", F.size("names").alias("set_size"), "session_count")
        .agg((F.col("session_count") / basket_count / expected_support).alias("lift"))
    )


def _run_fp_growth(items_df: DataFrame, min_count: int) -> DataFrame:
    """Run FP-growth to find itemsets (`names`) of two or more promotions in at least `min_count` sessions."""
    baskets_df = items_df.groupBy("session_id").agg(
        F.collect_list("name").alias("items")
    )
    baskets_df = materialize(baskets_df.select("items").filter("size(items) >= 2"))
    # FP-growth rounds fractional support up to a count; subtracting 0.5 makes that count exactly `min_count`.
    min_support = min(1.0, (min_count - 0.5) / max(baskets_df.count(), 1))
    itemsets_df = FPGrowth(minSupport=min_support).fit(baskets_df).freqItemsets
    frequent_df = itemsets_df.filter(
        (F.size("items") >= 2) & (F.col("freq") >= min_count)
    )
    return frequent_df.select(
        F.sort_array("items").alias("names"), F.col("freq").alias("session_count")
    )
