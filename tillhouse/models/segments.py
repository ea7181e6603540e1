"""Buyer segmentation by purchasing behaviour."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.retail import CUSTOMER_COL, ONLINE
from tillhouse.reports.customers import get_customer_orders
from tillhouse.storage.scratch import materialize


def build_buyer_profiles(reporting_df: DataFrame) -> DataFrame:
    """Compute order frequency, order value, channel and discount features per customer with a paid order."""
    return (
        get_customer_orders(reporting_df)
        .filter("total_usd > 0")
        .groupBy(CUSTOMER_COL)
        .agg(
            F.count("*").alias("order_count"),
            (F.sum("total_usd").cast("double") / F.count("*")).alias("mean_total_usd"),
            (F.count_if(F.col("channel") == ONLINE) / F.count("*")).alias(
                "online_share"
            ),
            (F.count_if(F.col("discount_amount_usd") > 0) / F.count("*")).alias(
                "discounted_share"
            ),
        )
    )


def segment_buyers(
    reporting_df: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Return buyer profiles with a `segment` assigned by k-means on the standardised features."""
    profiles_df = materialize(build_buyer_profiles(reporting_df))
    features = [
        F.log("order_count"),
        F.log("mean_total_usd"),
        F.col("online_share"),
        F.col("discounted_share"),
    ]
    feature_stats = profiles_df.agg(
        *(F.struct(F.avg(feature), F.stddev_pop(feature)) for feature in features)
    ).first()
    if not any(stddev for _, stddev in feature_stats):
        return profiles_df.withColumn("segment", F.lit(0))
    scaled = [
        (feature - mean) / stddev
        for feature, (mean, stddev) in zip(features, feature_stats)
        if stddev
    ]
    features_df = profiles_df.withColumn("features", array_to_vector(F.array(scaled)))
    model = KMeans(
        k=num_segments, seed=seed, maxIter=50, tol=5e-3, predictionCol="segment"
    ).fit(features_df)
    return model.transform(features_df).drop("features")
