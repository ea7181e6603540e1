"""Silver checks for completeness, consistency with bronze and compliance with business rules."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import TOTAL_TYPE, total
from tillhouse.functions.retail import is_closed, net_revenue
from tillhouse.operators.constraints import violates_any_rule, get_valid_rows
from tillhouse.operators.stack import row_count, union_with_label
from tillhouse.plans.silver import DEFAULT_RULES, Rules
from tillhouse.schemas import (
    CUSTOMER_SESSIONS,
    EFFECTS_SUMMARY,
    FEEDS,
    SESSIONS_WITH_DISCOUNTS,
    Feed,
)
from tillhouse.storage.store import Snapshot

# Stored and recomputed net revenue may differ by half a cent.
NET_REVENUE_TOLERANCE = "0.005"


def check_silver(snapshot: Snapshot, raw_sessions: DataFrame) -> DataFrame:
    """Run all checks on the published silver tables and return the results in one row."""
    sessions = snapshot.read(CUSTOMER_SESSIONS)
    summary = snapshot.read(EFFECTS_SUMMARY)
    reporting_metrics = snapshot.read(SESSIONS_WITH_DISCOUNTS).agg(
        F.struct(
            F.count("*").alias("silver_swd"),
            F.count_if(_has_implausible_discount()).alias("discount_violations"),
            F.count_if(_has_net_revenue_mismatch()).alias("net_revenue_mismatches"),
        )
    )
    session_metrics = sessions.agg(
        F.count("*").alias("silver_sessions"),
        F.min("created_at").alias("min_created"),
        F.max("created_at").alias("max_created"),
        total("total_usd").alias("sum_total_usd"),
        F.count_if(is_closed()).alias("closed_cnt"),
        *(
            F.count_if(F.isnull(name)).alias(f"null_{name}")
            for name in ("created_at", "state", "total_usd")
        ),
        F.count_if(F.col("total_usd") < 0).alias("negative_total_usd"),
    )
    return session_metrics.withColumn("reporting", reporting_metrics.scalar()).select(
        "silver_sessions",
        row_count(summary).alias("silver_effects_sessions"),
        "reporting.silver_swd",
        row_count(raw_sessions.select("session_id").distinct()).alias(
            "bronze_deduped_sessions"
        ),
        *session_metrics.columns[1:],
        "reporting.discount_violations",
        "reporting.net_revenue_mismatches",
        row_count(summary.join(sessions, "session_id", "left_anti")).alias(
            "effects_without_session"
        ),
    )


def find_implausible_discounts(reporting: DataFrame, count: int = 20) -> DataFrame:
    """Return the latest sessions whose discount is negative or exceeds the total of a closed order."""
    return (
        reporting.filter(_has_implausible_discount())
        .orderBy(F.desc("created_at"), "session_id")
        .limit(count)
    )


def find_net_revenue_mismatches(
    reporting: DataFrame, count: int | None = 20
) -> DataFrame:
    """Return the `count` largest mismatches (all if None) between net revenue and `calc`, total minus discount."""
    mismatches = reporting.filter(_has_net_revenue_mismatch())
    top_mismatches = (
        mismatches
        if count is None
        else mismatches.orderBy(_net_revenue_abs_diff().desc(), "session_id").limit(
            count
        )
    )
    return top_mismatches.select(
        "session_id",
        "state",
        "total_usd",
        "discount_amount_usd",
        "net_revenue",
        net_revenue().alias("calc"),
    )


def reconcile_loads(
    sessions: DataFrame, effects: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count each load's bronze rows as quarantined, retained in silver or superseded."""
    counts_by_table = {
        feed.raw.name: _reconcile_feed(raw_df, feed, rules)
        for feed, raw_df in zip(FEEDS, (sessions, effects))
    }
    return union_with_label(counts_by_table, "table_name")


def find_discount_mismatches(
    summary: DataFrame, effect_details: DataFrame
) -> DataFrame:
    """Return the sessions whose effect-level discounts do not sum to the discount in the summary."""
    effect_totals = effect_details.groupBy("session_id").agg(
        F.count("*").alias("effects"), F.sum("discount_usd").alias("amount")
    )
    comparison = summary.join(effect_totals, "session_id", "left").select(
        "session_id",
        F.col("discount_amount_usd").alias("reported_usd"),
        F.zeroifnull("effects").alias("effect_count"),
        F.zeroifnull("amount").cast(TOTAL_TYPE).alias("itemised_usd"),
        (F.zeroifnull("amount") - F.col("discount_amount_usd"))
        .cast(TOTAL_TYPE)
        .alias("gap_usd"),
    )
    return comparison.filter("gap_usd != 0")


def _reconcile_feed(raw_df: DataFrame, feed: Feed, rules: Rules) -> DataFrame:
    """Reconcile one feed's row counts per load.

    Deduplication retains a row from each key's latest load regardless of tie-breaking, so no ranking is needed.
    """
    quarantine_rules = rules.quarantine_rules(feed)
    key_cols = map(rules.compared, rules.key(feed))
    load_counts = raw_df.groupBy("_load_ts").agg(
        F.count("*").alias("raw_rows"),
        F.count_if(violates_any_rule(quarantine_rules)).alias("quarantined_rows"),
    )
    latest_loads = (
        get_valid_rows(raw_df, quarantine_rules)
        .groupBy(*key_cols)
        .agg(F.max("_load_ts").alias("_load_ts"))
    )
    retained_counts = latest_loads.groupBy("_load_ts").agg(
        F.count("*").alias("kept_rows")
    )
    return (
        load_counts.join(retained_counts, "_load_ts", "left")
        .fillna({"kept_rows": 0})
        .withColumn(
            "superseded_rows", F.expr("raw_rows - quarantined_rows - kept_rows")
        )
    )


def _has_implausible_discount() -> Column:
    return F.expr("discount_amount_usd < 0") | (
        is_closed() & F.expr("discount_amount_usd > total_usd")
    )


def _net_revenue_abs_diff() -> Column:
    return F.abs(net_revenue() - F.expr("coalesce(net_revenue, 0)"))


def _has_net_revenue_mismatch() -> Column:
    return _net_revenue_abs_diff() > F.expr(NET_REVENUE_TOLERANCE)
