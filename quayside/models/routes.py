"""Models that predict a road route's risk level and driving time."""

from __future__ import annotations

import sys

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, exp, lit, log, try_divide, when

from quayside.cleaning.routes import (
    DISTANCE_COLUMN,
    DURATION_COLUMN,
    PLAUSIBLE_SPEED_RANGE_KMH,
    RISK_LEVELS,
    TYPICAL_SPEED_KMH,
    is_implausible_duration,
    estimate_duration_minutes,
)
from quayside.functions.labels import map_values
from quayside.functions.numbers import clamp, round_half_even
from quayside.models import training
from quayside.operators.ranking import top_frequent
from quayside.sources.tables import ROUTES, ROW_NO, load
from quayside.storage import new_unique_path

# Log distance is centred on a typical route to reduce collinearity with its square.
_REFERENCE_DISTANCE_KM = 200


def _is_valid_route() -> Column:
    return (
        (col(DISTANCE_COLUMN) > 0)
        & (col(DURATION_COLUMN) > 0)
        & ~is_implausible_duration()
    )


def _build_distance_features() -> list[Column]:
    log_distance = log(col(DISTANCE_COLUMN) / _REFERENCE_DISTANCE_KM)
    return [log_distance, log_distance * log_distance]


def _log_speed() -> Column:
    return log(try_divide(DISTANCE_COLUMN, DURATION_COLUMN) * 60)


def _build_risk_features() -> Column:
    return training.build_feature_vector([*_build_distance_features(), _log_speed()])


def _build_speed_features() -> Column:
    risk_flags = [col("risk_level") == level for level in RISK_LEVELS]
    return training.build_feature_vector([*_build_distance_features(), *risk_flags])


def predict_risk_levels(
    routes_df: DataFrame, model: LogisticRegressionModel | None
) -> DataFrame:
    """Add ``predicted_level``, which defaults to the middle risk level if ``model`` is ``None``."""
    level = map_values(col("prediction"), dict(enumerate(RISK_LEVELS)), RISK_LEVELS[1])
    scored_df = training.predict(model, routes_df, _build_risk_features())
    return scored_df.withColumn("predicted_level", level).drop("prediction")


def predict_durations(
    routes_df: DataFrame, model: LinearRegressionModel | None
) -> DataFrame:
    """Add ``predicted_minutes`` from the clamped predicted speed, or the typical speed if no model."""
    speed = coalesce(
        clamp(exp("prediction"), *PLAUSIBLE_SPEED_RANGE_KMH), lit(TYPICAL_SPEED_KMH)
    )
    minutes = clamp(
        round_half_even(col(DISTANCE_COLUMN) / speed * 60, 2), 0.0, sys.float_info.max
    )
    scored_df = training.predict(model, routes_df, _build_speed_features())
    return scored_df.withColumn("predicted_minutes", minutes).drop("prediction")


def route_risk_classifier(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a risk classifier on distance and speed, and score every valid route, labelled or not.

    Risk increases with distance, and with lower speed at a given distance. The baseline always
    predicts the majority class.
    """
    output_path = f"{out_dir or new_unique_path(spark, 'models')}/route_risk"
    level = col("risk_level")
    routes_df = load(spark, data_dir, ROUTES).filter(_is_valid_route())
    routes_df = routes_df.withColumn(
        "split", training.split(level.isin(*RISK_LEVELS), "unlabelled")
    )
    label = map_values(level, {name: index for index, name in enumerate(RISK_LEVELS)})
    estimator = LogisticRegression(
        family="multinomial", regParam=1e-4, maxIter=30, tol=1e-4
    )
    model = training.fit(estimator, routes_df, _build_risk_features(), label)

    train_df = routes_df.filter(col("split") == training.TRAIN)
    majority_class = (
        top_frequent(train_df, "risk_level", 1).select("risk_level").scalar()
    )
    return training.save_model_outputs(
        output_path,
        model,
        predict_risk_levels(routes_df, model).select(
            ROW_NO, "split", "risk_level", "predicted_level"
        ),
        "accuracy",
        level == col("predicted_level"),
        level == majority_class,
    )


def route_duration_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict driving time from distance and risk level, to improve on constant-speed imputation.

    The regression target is log speed, which increases with route distance.
    """
    output_path = f"{out_dir or new_unique_path(spark, 'models')}/route_duration"
    routes_df = load(spark, data_dir, ROUTES).filter(col(DISTANCE_COLUMN) > 0)
    routes_df = routes_df.withColumns(
        {
            "split": training.split(_is_valid_route(), "repair"),
            "actual_minutes": when(_is_valid_route(), col(DURATION_COLUMN)),
        }
    )
    model = training.fit(
        training.build_linear_regression(),
        routes_df,
        _build_speed_features(),
        _log_speed(),
    )
    actual = col("actual_minutes")
    return training.save_model_outputs(
        output_path,
        model,
        predict_durations(routes_df, model).select(
            ROW_NO, "split", DISTANCE_COLUMN, actual, "predicted_minutes"
        ),
        "mean_absolute_error",
        F.abs(col("predicted_minutes") - actual),
        F.abs(estimate_duration_minutes() - actual),
    )
