"""Predict the probability that a cart converts to an order."""

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.retail import ONLINE
from tillhouse.functions.times import timestamp_literal
from tillhouse.storage.scratch import ScratchSpace

# A small set of coarse features avoids overfitting on a short history and is robust to outliers.
# Null features are filled with 0; `has_total` distinguishes a missing total from a small one.
_FEATURES = {
    "online": f"channel = '{ONLINE}'",
    "discounted": "discount_amount_usd > 0",
    "at_night": "hour(created_at) < 6",
    "has_total": "total_usd > 0",
    "log_total": "round(ln(total_usd), 1)",
}


def build_labelled_sessions(reporting_df: DataFrame) -> DataFrame:
    """Return `session_id`, `created_at`, the `is_closed` label and the features for each reporting row."""
    feature_columns = (
        F.zeroifnull(F.expr(expression).cast("double")).alias(name)
        for name, expression in _FEATURES.items()
    )
    return reporting_df.select(
        "session_id",
        "created_at",
        F.expr("state <=> 'closed'").alias("is_closed"),
        *feature_columns,
    )


def train_conversion_model(
    labelled_df: DataFrame, cutoff_date: date, model_path: str
) -> None:
    """Fit a logistic regression on sessions created before `cutoff_date` and save it to a new `model_path`.

    Sessions with identical features and label are first aggregated into weighted rows. The fit is the
    same, but each iteration scans at most a few thousand combinations instead of all sessions.
    """
    spark = labelled_df.sparkSession
    weighted_df = (
        labelled_df.filter(F.col("created_at") < timestamp_literal(cutoff_date))
        .groupBy(*_FEATURES, F.col("is_closed").cast("int").alias("label"))
        .agg(F.count("*").alias("weight"))
    )
    # A pseudo-count of 0.5 per class, with all-zero features, keeps the fit defined on any training set.
    prior_df = spark.range(2, numPartitions=1).selectExpr(
        "id AS label", "0.5D AS weight"
    )
    with ScratchSpace(spark) as scratch:
        training_df = scratch.materialize(
            weighted_df.unionByName(prior_df, allowMissingColumns=True).fillna(0)
        )
        regression = LogisticRegression(
            weightCol="weight", regParam=1e-3, maxIter=25, tol=1e-5
        )
        regression.fit(_with_feature_vector(training_df)).save(model_path)


def score_conversion(
    labelled_df: DataFrame, start_date: date, model_path: str
) -> DataFrame:
    """Predict `close_probability` for sessions created on or after `start_date`, using the model at `model_path`."""
    features_df = _with_feature_vector(
        labelled_df.filter(F.col("created_at") >= timestamp_literal(start_date))
    )
    scored_df = LogisticRegressionModel.load(model_path).transform(features_df)
    return scored_df.select(
        "session_id",
        "is_closed",
        vector_to_array(F.col("probability"))[1].alias("close_probability"),
    )


def _with_feature_vector(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector(F.array(*_FEATURES)))
