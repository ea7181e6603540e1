"""Referential integrity checks between the order fact table and its dimensions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.retail import STORE_COL
from tillhouse.plans.gold import compute_kpis, kpi_rollup_aggregates


def check_gold(
    dim_date_df: DataFrame, dim_store_df: DataFrame, fact_df: DataFrame
) -> DataFrame:
    """Return the KPIs in one row, with counts of the fact rows that have no matching dimension row."""
    dates_df = dim_date_df.selectExpr("date_key", "true AS known_day")
    stores_df = dim_store_df.selectExpr(STORE_COL, "true AS known_store")
    joined_df = (
        compute_kpis(fact_df, "date_key", STORE_COL)
        .join(dates_df, "date_key", "left")
        .join(stores_df, STORE_COL, "left")
    )
    unmatched_conditions = {
        "unknown_day_rows": "known_day IS NULL",
        "unknown_store_rows": f"known_store IS NULL AND {STORE_COL} IS NOT NULL",
        "no_store_rows": f"{STORE_COL} IS NULL",
    }
    unmatched_counts = [
        F.expr(f"coalesce(sum(order_count) FILTER (WHERE {condition}), 0)").alias(name)
        for name, condition in unmatched_conditions.items()
    ]
    return joined_df.agg(*kpi_rollup_aggregates(), *unmatched_counts)


def compute_dimension_coverage(
    fact_df: DataFrame, dim_store_df: DataFrame
) -> DataFrame:
    """Compute the KPIs by channel and store dimension member type: online, physical or missing.

    The fact table is aggregated per store first, so the online store's volume does not skew the join.
    """
    member_kind = F.expr(
        "CASE is_online WHEN true THEN 'online' WHEN false THEN 'physical' ELSE 'missing' END"
    )
    joined_df = compute_kpis(fact_df, "channel", STORE_COL).join(
        dim_store_df, STORE_COL, "left"
    )
    return joined_df.groupBy("channel", member_kind.alias("member_kind")).agg(
        *kpi_rollup_aggregates()
    )
