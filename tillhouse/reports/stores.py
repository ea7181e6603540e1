"""Store reports. The fact table is pre-aggregated by store, so window functions never run over individual orders."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import TOTAL_TYPE, sum_or_zero
from tillhouse.functions.retail import STORE_COL
from tillhouse.functions.times import date_from_key, month_from_key
from tillhouse.period import DEFAULT_PERIOD, Period

# Prevents floating-point error from flagging a value exactly at the threshold as an anomaly.
_THRESHOLD_TOLERANCE_FACTOR = 1 + 1e-12


def rank_stores_by_month(fact_df: DataFrame) -> DataFrame:
    """Compute each store's monthly net revenue, rank, revenue share and month-over-month change."""
    monthly_df = (
        fact_df.filter(F.isnotnull(STORE_COL))
        .groupBy(
            F.expr("date_key div 10000 AS year"),
            month_from_key().alias("month"),
            STORE_COL,
        )
        .agg(sum_or_zero("net_revenue").alias("net"))
    )
    month_window = Window.partitionBy("year", "month")
    prev_month_window = (
        Window.partitionBy(STORE_COL)
        .orderBy(F.expr("year * 12 + month"))
        .rangeBetween(-1, -1)
    )
    return monthly_df.select(
        "month",
        STORE_COL,
        "net",
        F.rank().over(month_window.orderBy(F.desc("net"))).alias("net_rank"),
        F.try_divide(
            F.col("net").cast("double"), F.sum("net").over(month_window).cast("double")
        ).alias("net_share"),
        (F.col("net") - F.max("net").over(prev_month_window))
        .cast(TOTAL_TYPE)
        .alias("net_change"),
    )


def aggregate_by_store_day(
    fact_df: DataFrame,
    amount_col: Column | str,
    output_col: str,
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Compute `row_count` and the sum of `amount_col` (as `output_col`) per store and day, zero-filled over `period`."""
    metrics = F.struct(
        F.count("*").alias("row_count"), sum_or_zero(amount_col).alias("amount")
    )
    # The map has at most one entry per calendar day.
    metrics_by_day = F.map_from_entries(
        F.collect_list(F.struct(date_from_key(), "figures"))
    )
    day_metrics = F.try_element_at("by_day", "full_date")
    return (
        fact_df.filter(F.isnotnull(STORE_COL))
        .groupBy(STORE_COL, "date_key")
        .agg(metrics.alias("figures"))
        .groupBy(STORE_COL)
        .agg(metrics_by_day.alias("by_day"))
        .withColumn("full_date", F.explode(F.expr(period.days())))
        .withColumns(
            {
                "row_count": F.zeroifnull(day_metrics["row_count"]),
                output_col: F.zeroifnull(day_metrics["amount"]),
            }
        )
        .drop("by_day")
    )


def detect_discount_anomalies(
    fact_df: DataFrame,
    period: Period = DEFAULT_PERIOD,
    baseline_days: int = 28,
    z_threshold: float = 3,
) -> DataFrame:
    """Find days on which a store's discount is more than `z_threshold` standard deviations from its trailing mean."""
    baseline_window = (
        Window.partitionBy(STORE_COL)
        .orderBy("full_date")
        .rowsBetween(-baseline_days, -1)
    )
    daily_df = aggregate_by_store_day(
        fact_df, "discount_amount_usd", "discount", period
    ).withColumns(
        {
            "baseline_mean": F.sum("discount").over(baseline_window).cast("double")
            / baseline_days,
            "baseline_sd": F.stddev_samp("discount").over(baseline_window),
            "is_complete": F.count("discount").over(baseline_window) == baseline_days,
            "varies": F.min("discount").over(baseline_window)
            != F.max("discount").over(baseline_window),
        }
    )
    is_outlier = F.expr("abs(discount - baseline_mean)") > F.col("baseline_sd") * (
        z_threshold * _THRESHOLD_TOLERANCE_FACTOR
    )
    return daily_df.filter(F.expr("is_complete AND varies") & is_outlier).drop(
        "row_count", "is_complete", "varies"
    )
