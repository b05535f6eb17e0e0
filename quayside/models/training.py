"""Shared helpers for supervised models: train/test split, feature assembly and saving outputs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, col, count, lit, when, zeroifnull

from quayside.runtime import run_concurrently
from quayside.sources.csv_files import write_csv
from quayside.sources.tables import ROW_NO
from quayside.storage import write_table

TRAIN = "train"
TEST = "test"
HOLD_OUT_EVERY = 5


def split(has_label: Column, unlabelled_split: str) -> Column:
    """Split labelled rows into train and test deterministically, holding out every fifth row number."""
    is_holdout = col(ROW_NO) % HOLD_OUT_EVERY == 0
    return (
        when(has_label & is_holdout, TEST)
        .when(has_label, TRAIN)
        .otherwise(unlabelled_split)
    )


def build_feature_vector(features: Sequence[Column]) -> Column:
    """Assemble numeric and boolean columns into a feature vector, replacing nulls with 0."""
    return array_to_vector(
        array(*(zeroifnull(feature.cast("double")) for feature in features))
    )


def build_linear_regression() -> LinearRegression:
    """Build a single-pass linear regression, lightly regularized to handle collinear features."""
    return LinearRegression(solver="normal", regParam=1e-6)


def fit(
    estimator: Estimator, df: DataFrame, features: Column, label: Column
) -> Model | None:
    """Fit the estimator on the training split, or return ``None`` if that split is empty."""
    train_df = df.filter(col("split") == TRAIN).select(
        features.alias("features"), label.cast("double").alias("label")
    )
    return None if train_df.isEmpty() else estimator.fit(train_df)


def predict(model: Model | None, df: DataFrame, features: Column) -> DataFrame:
    """Add the model's raw ``prediction``, which is null if there is no model."""
    if model is None:
        return df.withColumn("prediction", lit(None).cast("double"))
    scored_df = model.transform(df.withColumn("features", features))
    return scored_df.select(*df.columns, "prediction")


def evaluate_holdout(
    test_df: DataFrame, metric: str, model_score: Column, baseline_score: Column
) -> DataFrame:
    """Average a per-row metric over the test set, for both the model and the baseline."""
    return test_df.agg(
        lit(metric).alias("metric"),
        count("*").alias("n_test"),
        avg(model_score.cast("double")).alias("model"),
        avg(baseline_score.cast("double")).alias("baseline"),
    )


def save_model_outputs(
    output_path: str,
    model: Model | None,
    predictions_df: DataFrame,
    metric: str,
    *scores: Column,
) -> DataFrame:
    """Save the ``model``, ``predictions`` and ``held_out`` metrics, and return the predictions.

    ``scores`` are the per-row metric columns of the model and the baseline, in that order.
    """

    def save_model() -> None:
        if model is not None:
            model.write().overwrite().save(f"{output_path}/model")

    def save_results() -> DataFrame:
        saved_df = write_table(predictions_df, f"{output_path}/predictions")
        metrics_df = evaluate_holdout(
            saved_df.filter(col("split") == TEST), metric, *scores
        )
        write_csv(metrics_df, f"{output_path}/held_out")
        return saved_df

    return run_concurrently(predictions_df.sparkSession, save_results, save_model)[0]
