"""Top-k operators with explicit tie-breaking."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, count, desc, row_number

from quayside.functions.numbers import total


def first_k(df: DataFrame, order_by: Sequence[Column | str], k: int) -> DataFrame:
    """Return the first ``k`` rows by ``order_by``, with a 1-based ``position`` column.

    Each task keeps its local top ``k``, so only the final ``k`` rows reach the global window.
    """
    position = row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(k).withColumn("position", position)


def first_k_rows_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    position_col: str = "position",
) -> DataFrame:
    """Return the first ``k`` rows per key, numbered from 1. Null keys are treated as equal.

    Spark applies the limit both before and after the shuffle, so each task shuffles at most
    ``k`` rows for a hot key.
    """
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(position_col, row_number().over(window)).filter(
        col(position_col) <= k
    )


def top_k(df: DataFrame, column: str, k: int, tie_break: str) -> DataFrame:
    """Return the ``k`` rows with the largest non-null values; smaller ``tie_break`` wins ties."""
    return first_k(df.filter(col(column).isNotNull()), [desc(column), tie_break], k)


def top_groups(df: DataFrame, key: str, column: str, k: int) -> DataFrame:
    """Return the ``k`` non-null keys with the largest ``total``; the smaller key wins ties."""
    grouped = df.filter(col(key).isNotNull()).groupBy(key)
    return top_k(grouped.agg(total(col(column)).alias("total")), "total", k, key)


def top_frequent(df: DataFrame, key: str, k: int, *aggregates: Column) -> DataFrame:
    """Return the ``k`` most frequent non-null keys, with their count ``n`` and ``aggregates``."""
    grouped = df.filter(col(key).isNotNull()).groupBy(key)
    return top_k(grouped.agg(count("*").alias("n"), *aggregates), "n", k, key)


def argmax_group(df: DataFrame, key: str, column: str) -> Column:
    """Return the key with the largest sum as a scalar subquery, or null if there is none."""
    return top_groups(df, key, column, 1).select(key).scalar()
