"""Predefined report queries over a folder of tables."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.retail import CUSTOMER_COL
from tillhouse.plans.layers import open_layers
from tillhouse.reports import (
    customers,
    estimates,
    kpis,
    orders,
    promotions,
    stores,
    trials,
)
from tillhouse.storage.store import TableStore


def gold_kpi_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile GMV minus discount with net revenue for each month."""
    return kpis.compute_kpi_bridge(open_layers(spark, folder).fact())


def kpi_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate KPIs by month, channel and store, with all subtotals."""
    return kpis.compute_kpi_cube(open_layers(spark, folder).fact())


def daily_kpi_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Compute KPIs for every day and channel, with cumulative and rolling seven-day net revenue."""
    layers = open_layers(spark, folder)
    return kpis.compute_daily_kpis(layers.fact(), layers.calendar())


def kpi_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly KPIs as of each month-end close, with the changes caused by late-arriving data."""
    layers = open_layers(spark, folder)
    return kpis.compute_restated_kpis(
        layers.sessions,
        layers.effects,
        kpis.get_month_end_close_dates(layers.period),
        layers.period,
        layers.rules,
    )


def store_month_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank stores by monthly net revenue."""
    return stores.rank_stores_by_month(open_layers(spark, folder).fact())


def store_day_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Find days on which a store's total discount is an outlier relative to the previous four weeks."""
    layers = open_layers(spark, folder)
    return stores.detect_discount_anomalies(layers.fact(), layers.period)


def discount_depth_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize order count, value and basket size by channel and discount depth band."""
    return orders.summarize_discount_depth_bands(open_layers(spark, folder).fact())


def time_to_close(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact percentiles of the time to close or cancel a session."""
    return orders.compute_closing_time_percentiles(
        open_layers(spark, folder).clean_sessions()
    )


def order_audit_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return a reproducible sample of 25 closed orders per month and channel, with sampling weights."""
    layers = open_layers(spark, folder)
    return orders.draw_audit_sample(
        layers.clean_sessions(), layers.discounts(), layers.period
    )


def customer_value_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and net spend (RFM)."""
    layers = open_layers(spark, folder)
    return customers.compute_rfm_scores(layers.reporting(), layers.period)


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute retention for weekly cohorts of new buyers, acquired with or without a discount."""
    return customers.compute_cohort_retention(open_layers(spark, folder).reporting())


def abandoned_cart_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Match each open cart to the same customer's next order within a week."""
    return customers.compute_cart_recovery(open_layers(spark, folder).clean_sessions())


def coupon_refusal_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Find customers with five or more coupon refusals within ten minutes."""
    return customers.detect_coupon_refusal_bursts(
        open_layers(spark, folder).effect_details()
    )


def profile_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve guest and customer profiles linked by shared sessions into identity groups."""
    layers = open_layers(spark, folder)
    return customers.resolve_identity_groups(layers.sessions, layers.effects)


def promotion_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute reach, order count, GMV and discount cost for each promotion."""
    layers = open_layers(spark, folder)
    return promotions.compute_promotion_performance(
        layers.effect_details(), layers.clean_sessions(), layers.period
    )


def promotion_holdout_readout(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each promotion's treatment effect on orders and net revenue from its randomized holdout trial."""
    layers = open_layers(spark, folder)
    return trials.compute_holdout_readout(
        layers.draws(), layers.reporting(), layers.period
    )


def frequent_promotion_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Find sets of promotions that are frequently stacked in one session."""
    return promotions.find_frequent_itemsets(
        open_layers(spark, folder).effect_details()
    )


def approx_distinct_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the distinct session count in the raw effects, by effect type and overall."""
    return estimates.estimate_distinct_sessions(open_layers(spark, folder).effects)


def approx_customer_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Store daily customer sketches, and estimate daily and 28-day reach from them."""
    layers = open_layers(spark, folder)
    sketches_df = estimates.build_daily_reach_sketches(layers.clean_sessions())
    return estimates.estimate_rolling_reach(
        TableStore.temporary(spark).replace(estimates.DAILY_REACH, sketches_df),
        layers.calendar(),
    )


def approx_order_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and upper percentiles of order value per store."""
    layers = open_layers(spark, folder)
    return estimates.estimate_order_quantiles(layers.clean_sessions(), layers.period)


def approx_hot_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find hot keys in the effects feed, caused by stuck sessions and shared profiles."""
    return estimates.find_hot_keys(
        open_layers(spark, folder).effects, ("session_fk", CUSTOMER_COL)
    )
