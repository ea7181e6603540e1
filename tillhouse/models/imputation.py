"""Impute cart totals that are null because the raw value could not be parsed."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.retail import CUSTOMER_COL
from tillhouse.functions.times import timestamp_literal
from tillhouse.storage.scratch import broadcast_if_small, materialize

_BASKET_KEYS = ["channel", "size_band"]
# Pseudo-count of zero-residual sessions added to each group, which shrinks small groups' effects towards zero.
_SHRINKAGE = 2


def impute_totals(sessions_df: DataFrame, cutoff_date: date) -> DataFrame:
    """Estimate null totals, plus positive totals from `cutoff_date` onwards as a holdout to measure accuracy.

    The log total is modelled as the global mean, plus a channel and basket size effect, plus a
    customer effect. All three are fitted only on positive totals from before the cutoff.
    `sessions_df` must contain cleaned sessions with the customer column.
    """
    features_df = sessions_df.withColumns(
        {"size_band": _size_band(), "row_kind": _split_label(cutoff_date)}
    )
    dataset_df = materialize(
        features_df.select(
            "session_id", CUSTOMER_COL, *_BASKET_KEYS, "total_usd", "row_kind"
        )
    )
    training_df = dataset_df.filter("row_kind = 'training'")
    (mean_log_total,) = training_df.agg(F.zeroifnull(F.avg(F.log("total_usd")))).first()

    residuals_df = training_df.withColumn(
        "residual", F.log("total_usd") - mean_log_total
    )
    basket_effects_df = broadcast_if_small(
        _estimate_group_effects(residuals_df, _BASKET_KEYS, "basket_effect")
    )
    residuals_df = residuals_df.join(basket_effects_df, _BASKET_KEYS).withColumn(
        "residual", F.expr("residual - basket_effect")
    )
    # Materialize so that AQE can split partitions skewed by a shared profile in the join below.
    customer_effects_df = materialize(
        _estimate_group_effects(
            residuals_df.filter(F.isnotnull(CUSTOMER_COL)),
            [CUSTOMER_COL],
            "customer_effect",
        )
    )

    scoring_df = (
        dataset_df.filter("row_kind != 'training'")
        .join(basket_effects_df, _BASKET_KEYS, "left")
        .join(customer_effects_df, CUSTOMER_COL, "left")
    )
    estimate = F.exp(
        F.zeroifnull("basket_effect") + F.zeroifnull("customer_effect") + mean_log_total
    )
    return scoring_df.select(
        "session_id", "row_kind", "total_usd", estimate.alias("estimate_usd")
    )


def _size_band() -> Column:
    """Bucket the item count on a log scale, three buckets per doubling; null or non-positive counts map to -1."""
    return F.coalesce(F.floor(3 * F.log2("number_of_cart_items")), F.lit(-1))


def _split_label(cutoff_date: date) -> Column:
    has_positive_total = F.col("total_usd") > 0
    is_before_cutoff = F.col("created_at") < timestamp_literal(cutoff_date)
    return (
        F.when(F.isnull("total_usd"), "missing")
        .when(has_positive_total & is_before_cutoff, "training")
        .when(has_positive_total & ~is_before_cutoff, "holdout")
    )


def _estimate_group_effects(
    residuals_df: DataFrame, group_keys: list[str], output_column: str
) -> DataFrame:
    return residuals_df.groupBy(group_keys).agg(
        (F.sum("residual") / (F.count("*") + _SHRINKAGE)).alias(output_column)
    )
