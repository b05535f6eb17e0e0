"""Port models: regression to impute missing depths, and k-means segmentation."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    lit,
    log,
    stddev_pop,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from quayside.cleaning import load_clean
from quayside.cleaning.ports import FACILITY_WEIGHTS, parse_max_depth
from quayside.functions.numbers import clamp, finite, round_half_even
from quayside.functions.parsing import encode_yes_no
from quayside.functions.statistics import is_non_constant
from quayside.models import training
from quayside.operators.median import exact_median
from quayside.plans.ports import CONGESTION, HARBOR_SIZES, VOLUME
from quayside.runtime import run_concurrently
from quayside.sources.tables import PORTS, ROW_NO, load, create_small_df
from quayside.storage import materialize, new_unique_path, write_table

# Depths in metres are clamped to this range so that a single outlier cannot distort the fit.
PLAUSIBLE_DEPTH_RANGE = (0.0, 100.0)
PROFILE_MEASURES = ("max_depth", CONGESTION, VOLUME, "infrastructure_score")


def _build_depth_features() -> Column:
    log_volume = log(VOLUME)
    size_flags = [col("harbor_size") == size for size in HARBOR_SIZES]
    facility_flags = [encode_yes_no(col(name)) for name in FACILITY_WEIGHTS]
    return training.build_feature_vector(
        [log_volume, log_volume.isNull(), *size_flags, *facility_flags]
    )


def predict_depths(
    raw_ports_df: DataFrame, model: LinearRegressionModel | None
) -> DataFrame:
    """Add a ``predicted_depth`` column, which defaults to 0 if ``model`` is ``None``."""
    depth = zeroifnull(
        clamp(round_half_even(col("prediction"), 2), *PLAUSIBLE_DEPTH_RANGE)
    )
    scored_df = training.predict(model, raw_ports_df, _build_depth_features())
    return scored_df.withColumn("predicted_depth", depth).drop("prediction")


def port_depth_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict depth from harbor size, volume and facilities, to improve on median imputation."""
    output_path = f"{out_dir or new_unique_path(spark, 'models')}/port_depth"
    actual = col("actual_depth")
    ports_df = (
        parse_max_depth(load(spark, data_dir, PORTS))
        .withColumnRenamed("max_depth", "actual_depth")
        .withColumn("split", training.split(actual.isNotNull(), "missing"))
    )
    label = clamp(actual, *PLAUSIBLE_DEPTH_RANGE)
    model, median = run_concurrently(
        spark,
        lambda: training.fit(
            training.build_linear_regression(), ports_df, _build_depth_features(), label
        ),
        lambda: exact_median(
            ports_df.filter(col("split") == training.TRAIN), "actual_depth"
        ),
    )
    return training.save_model_outputs(
        output_path,
        model,
        predict_depths(ports_df, model).select(
            ROW_NO, "split", actual, "predicted_depth"
        ),
        "mean_absolute_error",
        F.abs(col("predicted_depth") - actual),
        F.abs(lit(median) - actual),
    )


def _compute_scaling_stats(
    ports_df: DataFrame,
) -> list[tuple[str, float | None, float | None]]:
    """Return ``(name, mean, stddev)`` per profile measure; stddev is ``None`` if it is constant."""
    stats_exprs = [
        struct(lit(name), avg(name), when(is_non_constant(col(name)), stddev_pop(name)))
        for name in PROFILE_MEASURES
    ]
    return [tuple(stats) for stats in ports_df.agg(*stats_exprs).first()]


def port_segments(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    k: int = 4,
    seed: int = 7,
) -> DataFrame:
    """Cluster ports with k-means on standardized depth, congestion, volume and infrastructure.

    The ``scaling`` and ``centres`` tables are saved so that new ports can be assigned later.
    """
    output_path = f"{out_dir or new_unique_path(spark, 'models')}/port_segments"
    complete_df = load_clean(spark, data_dir, PORTS).dropna(subset=PROFILE_MEASURES)
    ports_df = materialize(
        complete_df.select(ROW_NO, "risk_category", *PROFILE_MEASURES)
    )
    scaling_stats = _compute_scaling_stats(ports_df)
    standardized_df = ports_df.withColumns(
        {
            name: zeroifnull(finite(try_divide(col(name) - lit(mean), lit(stddev))))
            for name, mean, stddev in scaling_stats
        }
    ).withColumn(
        "features",
        training.build_feature_vector([col(name) for name in PROFILE_MEASURES]),
    )

    if all(stddev is None for _, _, stddev in scaling_stats):
        clustered_df = standardized_df.withColumn("segment", lit(0))
    else:
        kmeans = KMeans(k=k, seed=seed, maxIter=20, tol=1e-2, predictionCol="segment")
        clustered_df = kmeans.fit(standardized_df).transform(standardized_df)
    centroids_df = clustered_df.groupBy("segment").agg(
        *(avg(name).alias(f"centre_{name}") for name in PROFILE_MEASURES)
    )
    scaling_df = create_small_df(
        spark, scaling_stats, "measure string, mean double, deviation double"
    )
    centroids_df, _ = run_concurrently(
        spark,
        lambda: write_table(centroids_df, f"{output_path}/centres"),
        lambda: write_table(scaling_df.coalesce(1), f"{output_path}/scaling"),
    )
    squared_distance = sum(
        (col(name) - col(f"centre_{name}")) ** 2 for name in PROFILE_MEASURES
    )
    return clustered_df.join(broadcast(centroids_df), "segment").select(
        ROW_NO, "risk_category", "segment", squared_distance.alias("squared_distance")
    )
