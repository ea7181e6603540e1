"""Recommend unseen promotions based on their popularity among customers with similar preferences."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.retail import CUSTOMER_COL
from tillhouse.functions.times import timestamp_literal
from tillhouse.operators.latest import get_top_n_per_key
from tillhouse.storage.scratch import broadcast_if_small, materialize

# Pseudo-count of average customers added to each preference group to smooth the scores of small groups.
_PRIOR_CUSTOMERS = 50
# Key of the group of all customers. It cannot collide with a promotion name, as empty names are null in silver.
_GLOBAL_GROUP = ""


def recommend_promotions(
    effect_details_df: DataFrame, cutoff_date: date, top_n: int = 5
) -> DataFrame:
    """For each customer with effects before `cutoff_date`, return the `top_n` promotions unseen as of that date.

    Customers who share a favourite promotion form a preference group (`taste`), and a promotion is scored
    by how many group members have seen it. For a customer who has seen h promotions, the best unseen ones
    are within the first h + `top_n` of the group and global rankings. The cost is therefore linear in the
    history, with no promotion pairs or customer-promotion cross join.
    """
    history_df = materialize(
        effect_details_df.filter(
            (F.col("created_at") < timestamp_literal(cutoff_date))
            & F.isnotnull(CUSTOMER_COL)
            & F.isnotnull("name")
        )
        .groupBy(CUSTOMER_COL, "name")
        .agg(F.count_distinct("session_id").alias("sessions"))
    )
    reach_df = broadcast_if_small(
        history_df.groupBy("name").agg(F.count("*").alias("reach"))
    )
    favourite_promotion = F.max_by("name", F.struct("sessions", "reach", "name"))
    customers_df = materialize(
        history_df.join(reach_df, "name")
        .groupBy(CUSTOMER_COL)
        .agg(favourite_promotion.alias("taste"), F.count("*").alias("met"))
    )
    candidates_df = (
        customers_df.withColumn(
            "taste", F.explode(F.array("taste", F.lit(_GLOBAL_GROUP)))
        )
        .withColumn("place", F.explode(F.sequence(F.lit(1), F.col("met") + top_n)))
        .join(
            _rank_promotions_by_group(history_df, reach_df, customers_df),
            ["taste", "place"],
        )
        .groupBy(CUSTOMER_COL, "name")
        .agg(F.max("score").alias("score"))
        .join(history_df, [CUSTOMER_COL, "name"], "left_anti")
    )
    return get_top_n_per_key(
        candidates_df, [CUSTOMER_COL], [F.desc("score"), "name"], top_n
    ).select(CUSTOMER_COL, "position", "name")


def _rank_promotions_by_group(
    history_df: DataFrame, reach_df: DataFrame, customers_df: DataFrame
) -> DataFrame:
    """Rank promotions within each preference group as `place`; each group has at most one row per promotion."""
    prior_weight = _PRIOR_CUSTOMERS / max(customers_df.count(), 1)
    group_counts_df = (
        history_df.join(customers_df, CUSTOMER_COL)
        .groupBy("taste", "name")
        .agg(F.count("*").alias("members"))
    )
    global_group_df = group_counts_df.select(
        F.lit(_GLOBAL_GROUP).alias("taste"), "name", F.lit(0).alias("members")
    ).distinct()
    return broadcast_if_small(
        group_counts_df.unionByName(global_group_df)
        .join(reach_df, "name")
        .select(
            "taste",
            "name",
            (F.col("members") + F.col("reach") * prior_weight).alias("score"),
        )
        .withColumn(
            "place",
            F.row_number().over(
                Window.partitionBy("taste").orderBy(F.desc("score"), "name")
            ),
        )
    )
