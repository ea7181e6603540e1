"""Model the response of basket size to discount depth."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.retail import STORE_COL


def fit_basket_response(fact_df: DataFrame, min_orders: int = 10) -> DataFrame:
    """Fit a least-squares regression of log basket size on discount depth per store, using mergeable moments.

    Stores with fewer than `min_orders` orders or a constant discount depth are excluded. Variation is checked
    with the exact min and max, because the floating-point variance of a constant may not be exactly 0.
    """
    log_items = F.log("items")
    discount_depth = F.col("discount_depth").cast("double")
    basket_size_varies = F.min("items") < F.max("items")
    return (
        fact_df.filter(
            F.isnotnull(STORE_COL)
            & F.expr("items >= 1 AND discount_depth BETWEEN 0 AND 1")
        )
        .groupBy(STORE_COL)
        .agg(
            F.count("*").alias("order_count"),
            F.when(basket_size_varies, F.regr_slope(log_items, discount_depth))
            .otherwise(0.0)
            .alias("slope"),
            F.regr_intercept(log_items, discount_depth).alias("intercept"),
            F.when(basket_size_varies, F.regr_r2(log_items, discount_depth)).alias(
                "r_squared"
            ),
            (F.min("discount_depth") < F.max("discount_depth")).alias("depth_varies"),
        )
        .filter(F.col("depth_varies") & (F.col("order_count") >= min_orders))
        .drop("depth_varies")
    )
