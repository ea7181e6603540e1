"""Estimate each promotion's incremental orders and net revenue using coarsened exact matching."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.period import DEFAULT_PERIOD, Period
from tillhouse.storage.scratch import broadcast_if_small, materialize

# Sessions that match on all covariates form a stratum. None of these is affected by a promotion.
_COVARIATES = {
    "channel": "channel",
    "month": "trunc(to_date(created_at), 'month')",
    "at_night": "hour(created_at) < 6",
    "value_band": "floor(log2(total_usd))",
}
_OUTCOMES = {"orders": "state <=> 'closed'", "net_revenue": "coalesce(net_revenue, 0)"}


def estimate_promotion_uplift(
    reporting_df: DataFrame, details_df: DataFrame, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Estimate each promotion's uplift in orders and net revenue against matched control sessions.

    Control totals are stratum totals minus treated totals, so control sessions are never enumerated.
    A refused coupon does not count as treatment. Sessions in a stratum with no controls are excluded
    from `matched_sessions`. The `_se` columns are standard errors. The estimates are causal only to
    the extent that the covariates explain treatment assignment.
    """
    stratum = F.struct(
        [F.expr(covariate).alias(name) for name, covariate in _COVARIATES.items()]
    ).alias("stratum")
    outcomes = (
        F.expr(outcome).cast("double").alias(name)
        for name, outcome in _OUTCOMES.items()
    )
    sessions_df = materialize(
        reporting_df.filter(period.covers("created_at")).select(
            "session_id", stratum, *outcomes
        )
    )
    strata_df = sessions_df.groupBy("stratum").agg(
        F.count("*").alias("everyone"),
        *(F.sum(name).alias(f"all_{name}") for name in _OUTCOMES),
        *(F.var_samp(name).alias(f"variance_{name}") for name in _OUTCOMES),
    )
    granted_df = details_df.filter(
        "name IS NOT NULL AND effect_type IS DISTINCT FROM 'couponRefused'"
    )
    treated_df = (
        granted_df.select("session_id", "name")
        .distinct()
        .join(sessions_df, "session_id")
        .groupBy("name", "stratum")
        .agg(
            F.count("*").alias("treated"),
            *(F.sum(name).alias(name) for name in _OUTCOMES),
        )
    )
    return (
        treated_df.join(broadcast_if_small(strata_df), "stratum")
        .withColumn("controls", F.expr("nullif(everyone - treated, 0)"))
        .groupBy("name")
        .agg(
            F.sum("treated").alias("session_count"),
            F.sum(F.expr("if(controls IS NULL, 0, treated)")).alias("matched_sessions"),
            F.sum("orders").cast("bigint").alias("closed_count"),
            *(estimate for name in _OUTCOMES for estimate in _uplift_aggregates(name)),
        )
    )


def _uplift_aggregates(outcome: str) -> tuple[Column, Column]:
    """Return aggregate expressions for the uplift in `outcome` across strata and its standard error."""
    treated_count = F.col("treated")
    control_count = F.col("controls")
    expected = (
        treated_count * (F.col(f"all_{outcome}") - F.col(outcome)) / control_count
    )
    variance = (
        F.col(f"variance_{outcome}")
        * treated_count
        * (1 + treated_count / control_count)
    )
    return (
        F.sum(F.col(outcome) - expected).alias(f"extra_{outcome}"),
        F.sqrt(F.sum(variance)).alias(f"extra_{outcome}_se"),
    )
