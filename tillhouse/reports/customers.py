"""Customer reports. Shared profiles, such as a walk-in account, are treated as regular customers at any volume."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import TOTAL_TYPE, sum_or_zero
from tillhouse.functions.retail import CUSTOMER_COL, is_closed
from tillhouse.operators.asof import join_next_event
from tillhouse.operators.components import connected_components
from tillhouse.operators.quantiles import compute_exact_percentiles
from tillhouse.operators.rolling import compute_rolling_counts
from tillhouse.period import DEFAULT_PERIOD, Period
from tillhouse.storage.scratch import materialize

# The metric behind each score, signed so that higher is better.
_RFM_METRICS = {
    "recency_score": "-recency_days",
    "frequency_score": "order_count",
    "spend_score": "net",
}
_QUINTILES = {"p20": 20, "p40": 40, "p60": 60, "p80": 80}


def get_customer_orders(reporting: DataFrame) -> DataFrame:
    """Return the closed sessions with a non-null customer key."""
    return reporting.filter(is_closed() & F.isnotnull(CUSTOMER_COL))


def compute_rfm_scores(
    reporting: DataFrame, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Assign the period's buyers recency, frequency and spend scores from 1 to 5 by quintile.

    A buyer ranks strictly above k fifths of all buyers exactly when their value exceeds the k-th
    quintile, so twelve thresholds replace three global sorts.
    """
    buyers = materialize(
        get_customer_orders(reporting)
        .filter(period.covers("created_at"))
        .groupBy(CUSTOMER_COL)
        .agg(
            F.datediff(F.lit(period.end), F.to_date(F.max("created_at"))).alias(
                "recency_days"
            ),
            F.count("*").alias("order_count"),
            sum_or_zero("net_revenue").alias("net"),
        )
    )
    metrics = buyers.select(
        [
            F.expr(metric).cast(TOTAL_TYPE).alias(score_col)
            for score_col, metric in _RFM_METRICS.items()
        ]
    )
    quintiles = compute_exact_percentiles(
        metrics.unpivot([], None, "score", "merit"), ["score"], "merit", _QUINTILES
    )
    thresholds = {score_col: values for score_col, *values in quintiles.collect()}

    def compute_score(score_col: str) -> Column:
        exceeded_flags = (
            (F.expr(_RFM_METRICS[score_col]) > threshold).cast("int")
            for threshold in thresholds.get(score_col, [])
        )
        return sum(exceeded_flags, start=F.lit(1))

    return buyers.withColumns(
        {score_col: compute_score(score_col) for score_col in _RFM_METRICS}
    )


def compute_cohort_retention(reporting: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts defined by first-order week and whether that order was discounted.

    Orders are pre-aggregated to one row per customer and week, so each window partition has at most one row per week.
    """
    customer_weeks = (
        get_customer_orders(reporting)
        .filter("created_at IS NOT NULL")
        .groupBy(CUSTOMER_COL, F.trunc(F.to_date("created_at"), "week").alias("week"))
        .agg(
            F.min_by(
                F.col("discount_amount_usd") > 0, F.struct("created_at", "session_id")
            ).alias("discounted")
        )
    )
    customer_window = Window.partitionBy(CUSTOMER_COL).orderBy("week")
    cohort_cols = ["cohort_week", "first_discounted"]
    return (
        customer_weeks.withColumn("cohort_week", F.first("week").over(customer_window))
        .withColumn("first_discounted", F.first("discounted").over(customer_window))
        .groupBy(
            *cohort_cols,
            (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset"),
        )
        .agg(F.count("*").alias("active_customers"))
        .withColumn(
            "cohort_size",
            F.first("active_customers").over(
                Window.partitionBy(cohort_cols).orderBy("week_offset")
            ),
        )
        .withColumn("retention", F.col("active_customers") / F.col("cohort_size"))
    )


def compute_cart_recovery(
    sessions: DataFrame, within: timedelta = timedelta(days=7)
) -> DataFrame:
    """Join each open cart to the same customer's next order, if one is placed no more than `within` later."""
    order_cols = ["session_id", "created_at", "channel", "total_usd"]
    eligible = sessions.filter("state IN ('open', 'closed')").dropna(
        subset=[CUSTOMER_COL, "created_at"]
    )
    eligible = materialize(eligible.select(CUSTOMER_COL, "state", *order_cols))
    carts = eligible.filter("state = 'open'").select(
        "session_id", CUSTOMER_COL, "created_at"
    )
    joined = join_next_event(
        carts,
        eligible.filter(is_closed()).drop("state"),
        CUSTOMER_COL,
        "created_at",
        within,
    )
    return joined.select(
        *carts.columns,
        *(F.col(f"next.{name}").alias(f"order_{name}") for name in order_cols),
    )


def detect_coupon_refusal_bursts(
    effect_details: DataFrame,
    within: timedelta = timedelta(minutes=10),
    min_refusals: int = 5,
) -> DataFrame:
    """Find customers who may be guessing coupon codes: at least `min_refusals` refusals in a rolling window."""
    refusals = effect_details.filter("effect_type = 'couponRefused'").filter(
        F.isnotnull(CUSTOMER_COL)
    )
    return (
        compute_rolling_counts(refusals, CUSTOMER_COL, "created_at", within)
        .groupBy(CUSTOMER_COL)
        .agg(
            F.max("rolling_count").alias("peak_burst"),
            F.min_by(
                "created_at", F.struct(-F.col("rolling_count"), "created_at")
            ).alias("peak_at"),
            F.sum("row_count").alias("refusal_count"),
        )
        .filter(F.col("peak_burst") >= min_refusals)
    )


def resolve_identity_groups(
    raw_sessions: DataFrame, raw_effects: DataFrame
) -> DataFrame:
    """Group the profiles that are connected by shared sessions, directly or transitively.

    Each profile is linked only to the minimum profile ID in its session, which yields the same
    connected components as linking every pair.
    """
    session_profiles = raw_sessions.select("session_id", CUSTOMER_COL).union(
        raw_effects.select("session_fk", CUSTOMER_COL)
    )
    distinct_pairs = materialize(
        session_profiles.filter(F.isnotnull(CUSTOMER_COL)).distinct()
    )
    valid_pairs = distinct_pairs.filter("session_id != ''").toDF("session_id", "b")
    session_stats = valid_pairs.groupBy("session_id").agg(
        F.min("b").alias("a"), F.count("*").alias("profiles")
    )
    edges = valid_pairs.join(
        materialize(session_stats.filter("profiles > 1")), "session_id"
    ).filter("a != b")
    components = connected_components(edges).withColumnRenamed("node", CUSTOMER_COL)
    profiles = (
        distinct_pairs.select(CUSTOMER_COL)
        .distinct()
        .join(components, CUSTOMER_COL, "left")
    )
    return profiles.select(
        CUSTOMER_COL,
        F.coalesce("component", CUSTOMER_COL).alias("group_id"),
        F.coalesce("size", F.lit(1)).alias("group_size"),
    )
