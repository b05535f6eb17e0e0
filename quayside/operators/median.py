"""Distributed exact median that avoids collecting a whole column on one node."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, lit, percentile, when

from quayside.functions.numbers import clamp, finite
from quayside.operators.sketching import quantiles
from quayside.runtime import block_rows


def exact_median(df: DataFrame, column: str, accuracy: int = 4000) -> float | None:
    """Return the exact median of a column's finite values, averaging the middle two if needed.

    Spark's ``median`` collects every distinct value in one buffer. Clamping the column to a range
    around the median preserves the result and leaves only the few distinct values in that range.
    The range is found using a quantile sketch with bounded rank error. Each pass narrows it about
    500-fold at the default ``accuracy``, which affects the cost but not the result.
    """
    value = col(column)
    values_df = df.select(finite(value.cast("double")).alias(column))
    margin = 3 / accuracy
    max_rows = block_rows(df.sparkSession)
    low, high = -math.inf, math.inf
    # Quantile positions of the two middle ranks among the values strictly between low and high.
    lower_quantile = upper_quantile = 0.5

    def mask_out_of_range() -> Column:
        return when((value > low) & (value < high), value)

    while True:
        probabilities = [
            min(max(p, 0.0), 1.0)
            for p in (lower_quantile - margin, upper_quantile + margin)
        ]
        n_candidates, bounds = quantiles(
            values_df, mask_out_of_range(), probabilities, accuracy
        ).first()
        if n_candidates == 0:
            return None
        low = bounds[0] if lower_quantile > 0 else low
        high = bounds[1] if upper_quantile <= 1 else high
        if low == high:
            return low
        if 3 * margin * n_candidates <= max_rows:
            break
        counts_df = values_df.agg(
            count(value), count_if(value <= low), count(mask_out_of_range())
        )
        n, n_below, n_in_range = counts_df.first()
        if n_in_range <= max_rows:
            break
        lower_quantile = ((n + 1) // 2 - n_below) / n_in_range
        upper_quantile = (n // 2 + 1 - n_below) / n_in_range
    frequencies_df = values_df.groupBy(clamp(value, low, high).alias("clamped")).count()
    return frequencies_df.agg(percentile("clamped", 0.5, col("count"))).first()[0]


def impute_median(df: DataFrame, column: str) -> DataFrame:
    """Fill nulls in a double column with its exact median."""
    median = lit(exact_median(df, column)).cast("double")
    return df.withColumn(column, coalesce(column, median))


def median_split(
    df: DataFrame, column: str, label_col: str
) -> tuple[DataFrame, float | None]:
    """Label rows ``high`` at or above the median and ``low`` below it; also return the median.

    Null values get a null label.
    """
    median = exact_median(df, column)
    value = col(column)
    threshold = lit(median).cast("double")
    label = when(value >= threshold, "high").when(value < threshold, "low")
    return df.withColumn(label_col, label), median
