"""Promotion treatment effects estimated from randomized holdout trials."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.parsing import blank_to_null
from tillhouse.period import DEFAULT_PERIOD, Period

_ARMS = ("treated", "holdout")
_OUTCOMES = {"order": "state <=> 'closed'", "net": "coalesce(net_revenue, 0)"}


def compute_holdout_readout(
    assignments_df: DataFrame, reporting_df: DataFrame, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Estimate each promotion's treatment effect on orders and net revenue per session, with standard errors.

    The estimate is the treated mean minus the holdout mean, by intention to treat: only assignment is
    randomized, so a session counts in its assigned arm regardless of the effects it received. A session
    logged in both arms counts only as a conflict. The estimate is null if either arm is empty, and its
    standard error is null if either arm has fewer than two sessions. Assignments are deduplicated by
    session and promotion first, so duplicates add no cost to the join.
    """
    valid_df = (
        assignments_df.filter(F.col("arm").isin(*_ARMS))
        .withColumn("name", blank_to_null("name"))
        .dropna(subset="name")
    )
    arms_df = valid_df.groupBy(F.col("session_fk").alias("session_id"), "name").agg(
        F.expr(
            "CASE WHEN every(arm = 'treated') THEN 'treated' WHEN every(arm = 'holdout') THEN 'holdout' END AS arm"
        )
    )
    outcome_cols = (
        F.expr(outcome_sql).cast("double").alias(name)
        for name, outcome_sql in _OUTCOMES.items()
    )
    sessions_df = reporting_df.filter(period.covers("created_at")).select(
        "session_id", *outcome_cols
    )
    return (
        arms_df.join(sessions_df, "session_id")
        .groupBy("name")
        .agg(
            *(F.count_if(F.col("arm") == arm).alias(f"{arm}_count") for arm in _ARMS),
            F.count_if(F.isnull("arm")).alias("conflict_count"),
            *(
                estimate
                for name in _OUTCOMES
                for estimate in _treatment_effect_aggregates(name)
            ),
        )
    )


def _treatment_effect_aggregates(outcome: str) -> tuple[Column, Column]:
    treated, holdout = (F.when(F.col("arm") == arm, F.col(outcome)) for arm in _ARMS)
    variance = sum(
        F.try_divide(F.var_samp(values), F.count(values))
        for values in (treated, holdout)
    )
    return (F.avg(treated) - F.avg(holdout)).alias(f"{outcome}_effect"), F.sqrt(
        variance
    ).alias(f"{outcome}_se")
