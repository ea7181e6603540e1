"""Predefined models over a folder of tables. Each is trained on earlier rows and evaluated on later ones."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.parsing import add_pushdown_barrier
from tillhouse.models import (
    conversion,
    forecast,
    imputation,
    recommendations,
    response,
    segments,
    uplift,
)
from tillhouse.plans.layers import Layers, open_layers
from tillhouse.storage.scratch import materialize, create_scratch_folder

FORECAST_LENGTH = timedelta(weeks=2)


def conversion_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train the cart conversion model on earlier sessions and score the holdout sessions."""
    layers = open_layers(spark, folder)
    labelled_df = materialize(conversion.build_labelled_sessions(layers.reporting()))
    model_path = f"{create_scratch_folder(spark)}/conversion"
    conversion.train_conversion_model(labelled_df, _holdout_start(layers), model_path)
    return conversion.score_conversion(labelled_df, _holdout_start(layers), model_path)


def missing_total_imputation(spark: SparkSession, folder: str) -> DataFrame:
    """Impute cart totals that failed to parse, and estimate known holdout totals for comparison."""
    layers = open_layers(spark, folder)
    return imputation.impute_totals(layers.clean_sessions(), _holdout_start(layers))


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Group buyers into five segments by frequency, order value, channel and discount use."""
    return segments.segment_buyers(open_layers(spark, folder).reporting())


def promotion_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend five unseen promotions for each customer."""
    layers = open_layers(spark, folder)
    effect_details_df = add_pushdown_barrier(layers.effect_details(), "created_at")
    return recommendations.recommend_promotions(
        effect_details_df, _holdout_start(layers)
    )


def store_gmv_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Return forecast and actual daily GMV per store for the last two weeks of the period."""
    layers = open_layers(spark, folder)
    return forecast.forecast_gmv(
        layers.fact(), layers.period.end - FORECAST_LENGTH, layers.period
    )


def discount_response_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate how basket size varies with discount depth for each store."""
    return response.fit_basket_response(open_layers(spark, folder).fact())


def promotion_uplift(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each promotion's incremental orders and net revenue against similar sessions without it."""
    layers = open_layers(spark, folder)
    return uplift.estimate_promotion_uplift(
        layers.reporting(), layers.effect_details(), layers.period
    )


def _holdout_start(layers: Layers) -> date:
    """Return the first day of the period's last month. Models are trained only on rows before this date."""
    return layers.period.last_day.replace(day=1)
