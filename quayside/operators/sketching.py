"""Whole-table sketches, built per task and merged with a two-level tree aggregation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    explode,
    expr,
    floor,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    split,
    when,
)

TASKS_PER_BUNDLE = 1024


def aggregate_per_bundle(df: DataFrame, *aggregates: Column) -> DataFrame:
    """Run the first aggregation level: one row per bundle of ``TASKS_PER_BUNDLE`` partitions."""
    bundle_id = floor(spark_partition_id() / TASKS_PER_BUNDLE)
    return (
        df.withColumn("_bundle", bundle_id)
        .groupBy("_bundle")
        .agg(*aggregates)
        .drop("_bundle")
    )


def frequent_items(
    df: DataFrame, item: Column, k: int, max_items_tracked: int
) -> DataFrame:
    """Estimate the ``k`` most frequent values.

    Returns each ``item``, its estimated ``count`` and the total row count ``n_rows``.
    """
    sketch = call_function("approx_top_k_accumulate", item, lit(max_items_tracked))
    merged_sketch = call_function(
        "approx_top_k_combine", col("sketch"), lit(max_items_tracked)
    )
    top_items = call_function("approx_top_k_estimate", col("sketch"), lit(k))
    return (
        aggregate_per_bundle(df, sketch.alias("sketch"), count("*").alias("n_rows"))
        .groupBy(lit(True))
        .agg(merged_sketch.alias("sketch"), F.sum("n_rows").alias("n_rows"))
        .select(inline(top_items), "n_rows")
    )


def quantiles(
    df: DataFrame, value: Column, probabilities: Sequence[float], accuracy: int
) -> DataFrame:
    """Return one row with the non-null count ``n`` and approximate quantiles in ``estimates``.

    There is one estimate per probability. Each is an actual input value with a rank error of at
    most ``n / accuracy``. Half of the error comes from the per-bundle sketch, and half from
    summarizing each bundle as evenly spaced quantiles.
    """
    grid_csv = ",".join(repr((step + 0.5) / accuracy) for step in range(accuracy))
    quantile_grid = split(lit(grid_csv), ",").cast("array<double>")
    points_df = aggregate_per_bundle(
        df,
        count(value).alias("weight"),
        percentile_approx(value, quantile_grid, 2 * accuracy).alias("points"),
    ).select("weight", explode("points").alias("point"))
    running_window = Window.orderBy("point")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cdf = F.sum("weight").over(running_window) / F.sum("weight").over(full_window)
    estimates = (F.min(when(col("reached") >= p, col("point"))) for p in probabilities)
    return points_df.withColumn("reached", cdf).agg(
        expr(f"zeroifnull(sum(weight)) div {accuracy}").alias("n"),
        array(*estimates).alias("estimates"),
    )
