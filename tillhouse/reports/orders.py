"""Order-level distributions and samples."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import total
from tillhouse.functions.parsing import parse_time
from tillhouse.functions.retail import is_closed
from tillhouse.functions.times import millis_between
from tillhouse.operators.latest import get_top_n_per_key
from tillhouse.operators.quantiles import compute_exact_percentiles
from tillhouse.period import DEFAULT_PERIOD, Period
from tillhouse.storage.scratch import materialize

# Discount depth bands; upper bounds are inclusive.
_DEPTH_BAND = """
    CASE WHEN discount_depth < 0 THEN 'negative'
         WHEN discount_depth = 0 THEN 'none'
         WHEN discount_depth <= 0.10 THEN 'low'
         WHEN discount_depth <= 0.25 THEN 'medium'
         WHEN discount_depth <= 1 THEN 'high'
         ELSE 'excess' END
"""


def summarize_discount_depth_bands(fact_df: DataFrame) -> DataFrame:
    """Aggregate order count, GMV, discount, mean basket size and exact median total by channel and depth band."""
    keys = ["channel", "depth_band"]
    banded_df = fact_df.filter("discount_depth IS NOT NULL").withColumn(
        "depth_band", F.expr(_DEPTH_BAND)
    )
    orders_df = materialize(
        banded_df.select(*keys, "total_usd", "discount_amount_usd", "items")
    )
    metrics_df = orders_df.groupBy(keys).agg(
        F.count("*").alias("order_count"),
        total("total_usd").alias("gmv"),
        total("discount_amount_usd").alias("discount"),
        F.avg("items").alias("mean_items"),
    )
    return metrics_df.join(
        compute_exact_percentiles(
            orders_df, keys, "total_usd", {"median_total_usd": 50}
        ),
        keys,
    )


def compute_closing_time_percentiles(sessions_df: DataFrame) -> DataFrame:
    """Compute exact percentiles of the time to close or cancel a session, in milliseconds, by channel and state.

    `sessions_df` must contain cleaned sessions with `closedat` and `cancelledat`. A duration is
    counted as unusable if either timestamp is null or the duration is negative.
    """
    keys = ["channel", "state"]
    durations_df = materialize(
        sessions_df.filter("state IN ('closed', 'cancelled')")
        .withColumn("ended", F.expr("if(state = 'closed', closedat, cancelledat)"))
        .withColumn("ended_at", parse_time("ended"))
        .select(*keys, millis_between("created_at", "ended_at").alias("duration"))
    )
    counts_df = durations_df.groupBy(keys).agg(
        F.count("*").alias("session_count"),
        F.count_if(F.expr("duration IS NULL OR duration < 0")).alias("unusable_count"),
    )
    percentiles = {"p50_ms": 50, "p90_ms": 90, "p99_ms": 99}
    return counts_df.join(
        compute_exact_percentiles(
            durations_df.filter("duration >= 0"), keys, "duration", percentiles
        ),
        keys,
        "left",
    )


def draw_audit_sample(
    sessions_df: DataFrame,
    discounts_df: DataFrame,
    period: Period = DEFAULT_PERIOD,
    size: int = 25,
    salt: str = "audit:",
) -> DataFrame:
    """Return a deterministic sample of closed orders, stratified by month and channel.

    Each stratum keeps the `size` orders whose salted ID has the smallest SHA-256 digest. `weight` is the
    number of orders each sampled order represents. `discounts_df` has one amount per session and is
    evaluated only for the sampled orders.
    """
    strata_cols = ["month_start", "channel"]
    orders_df = (
        sessions_df.filter(is_closed())
        .filter(period.covers("created_at"))
        .withColumn("month_start", F.trunc(F.to_date("created_at"), "month"))
        .select("session_id", "state", "total_usd", *strata_cols)
    )
    weights_df = orders_df.groupBy(strata_cols).agg(
        (F.count("*") / F.least(F.count("*"), F.lit(size))).alias("weight")
    )
    digest = F.sha2(F.concat(F.lit(salt), "session_id"), 256)
    sample_df = materialize(
        get_top_n_per_key(orders_df, strata_cols, [digest], size).join(
            weights_df, strata_cols
        )
    )
    # Safe to broadcast: at most `size` keys per month and channel.
    sample_discounts_df = discounts_df.join(
        F.broadcast(sample_df.select("session_id")), "session_id", "left_semi"
    )
    return (
        sample_df.join(sample_discounts_df, "session_id", "left")
        .fillna(0, ["discount_amount_usd"])
        .select(
            "session_id",
            F.month("month_start").alias("month"),
            "channel",
            "total_usd",
            "discount_amount_usd",
            "weight",
        )
    )
