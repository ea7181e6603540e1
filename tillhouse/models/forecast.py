"""Forecast daily gross merchandise value (GMV) per store."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.retail import STORE_COL, if_closed
from tillhouse.period import DEFAULT_PERIOD, Period
from tillhouse.reports.stores import aggregate_by_store_day
from tillhouse.storage.scratch import materialize

# A store is treated as closed once it has been inactive long enough to miss this many sessions at its usual rate.
_CLOSURE_MISSED_SESSIONS_THRESHOLD = 8


def forecast_gmv(
    fact_df: DataFrame,
    start_date: date,
    period: Period = DEFAULT_PERIOD,
    lookback_days: int = 42,
) -> DataFrame:
    """Return actual and forecast daily GMV for each known store, from `start_date` to the end of the period.

    The forecast is the store's level times a weekday factor shared by all stores. The level is the
    median deseasonalized GMV over its last `lookback_days` open days, so it is robust to outliers
    such as a total sent in cents. Only days before `start_date` are used for training.
    """
    daily_df = materialize(
        aggregate_by_store_day(fact_df, if_closed("total_usd"), "actual_gmv", period)
    ).withColumns(
        {
            "weekday": F.weekday("full_date"),
            "days_ago": F.datediff(F.lit(start_date), "full_date"),
        }
    )
    training_df = daily_df.filter("days_ago > 0")
    # Session counts show weekly seasonality with far less noise than amounts. Only seven rows are broadcast.
    sessions_per_day = F.sum("row_count") / F.count_distinct("full_date")
    weekday_factors_df = F.broadcast(
        training_df.groupBy("weekday").agg(sessions_per_day.alias("factor"))
    )
    levels_df = _estimate_store_levels(
        training_df.join(weekday_factors_df, "weekday"), lookback_days
    )
    horizon_df = (
        daily_df.filter("days_ago <= 0")
        .join(levels_df, STORE_COL)
        .join(weekday_factors_df, "weekday", "left")
    )
    forecast = F.greatest(F.col("level") * F.col("factor"), F.lit(0.0))
    return horizon_df.select(
        STORE_COL, "full_date", "actual_gmv", forecast.alias("forecast_gmv")
    )


def _estimate_store_levels(training_df: DataFrame, lookback_days: int) -> DataFrame:
    """Estimate `level` for each store with sessions, ignoring days before its first; null for closed stores."""
    has_opened = (
        F.sum("row_count").over(Window.partitionBy(STORE_COL).orderBy("full_date")) > 0
    )
    recent_deseasonalized_gmv = F.when(
        F.col("days_ago") <= lookback_days, F.try_divide("actual_gmv", "factor")
    )
    inactive_days = F.min(F.when(F.col("row_count") > 0, F.col("days_ago"))) - 1
    is_active = inactive_days * F.avg("row_count") < _CLOSURE_MISSED_SESSIONS_THRESHOLD
    return (
        training_df.withColumn("has_opened", has_opened)
        .filter("has_opened")
        .groupBy(STORE_COL)
        .agg(F.when(is_active, F.median(recent_deseasonalized_gmv)).alias("level"))
    )
