"""Summary statistics, frequency tables and histograms."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    struct,
    when,
)

from quayside.functions.expressions import explode_records, record
from quayside.functions.numbers import bounded_mean
from quayside.operators.joins import salted_lookup_join, with_global_stats


def summarize_column(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Return the row count, non-null count, mean, minimum and maximum, overall or per group."""
    return df.groupBy(*by).agg(
        count("*").alias("n_rows"),
        count(column).alias("n_values"),
        bounded_mean(column).alias("mean_value"),
        F.min(column).alias("min_value"),
        F.max(column).alias("max_value"),
    )


def conditional_means(column: str, conditions: Mapping[str, Column]) -> list[Column]:
    """Build aggregate expressions for the mean of a column under each named condition."""
    value = col(column)
    return [
        avg(when(condition, value)).alias(name)
        for name, condition in conditions.items()
    ]


def value_counts(
    df: DataFrame, column: str, domain: Sequence | None = None
) -> DataFrame:
    """Return the count ``n`` of each non-null value.

    If ``domain`` is given, the result has exactly those values, including any with a zero count,
    along with their 1-based ``position``.
    """
    value = col(column)
    if domain is None:
        return df.filter(value.isNotNull()).groupBy(column).agg(count("*").alias("n"))
    return df.agg(
        explode_records(
            record(
                position=position, **{column: category}, n=count_if(value == category)
            )
            for position, category in enumerate(domain, start=1)
        )
    )


def crosstab(
    df: DataFrame,
    row: str,
    column: str,
    column_names: Mapping[str, str],
    other_column: str,
) -> DataFrame:
    """Count rows by two non-null keys and return a zero-filled pivot table.

    ``column_names`` maps each expected value to its output column. All other values are counted in
    ``other_column``, so unexpected values cannot change the schema.
    """
    value = col(column)
    counts = [
        count_if(value == category).alias(name)
        for category, name in column_names.items()
    ]
    return (
        df.filter(col(row).isNotNull() & value.isNotNull())
        .groupBy(row)
        .agg(*counts, count_if(~value.isin(*column_names)).alias(other_column))
    )


def histogram(df: DataFrame, column: str, bins: Sequence[int] = (10,)) -> DataFrame:
    """Compute an equal-width histogram over a column's range for each bin count in ``bins``.

    Returns ``bins``, ``bin``, ``lower_edge``, ``upper_edge`` and ``n``. Each bin includes its lower
    edge, and the last also includes the maximum. A constant column spans its value +/- 0.5.
    """
    values_df = _select_non_null_values(df, column, [])
    with_range_df = with_global_stats(
        values_df, low=F.min("_value"), high=F.max("_value")
    )
    return _count_bins(with_range_df, [], bins)


def grouped_histogram(
    df: DataFrame,
    key: str,
    column: str,
    bins: Sequence[int] = (10,),
    groups: Sequence | None = None,
) -> DataFrame:
    """Compute a ``histogram`` for each non-null key, over that key's own range.

    Passing ``groups`` limits the range lookup table to those keys, so it can be broadcast.
    """
    values_df = _select_non_null_values(df, column, [key])
    ranges_df = values_df.groupBy(key).agg(
        F.min("_value").alias("low"), F.max("_value").alias("high")
    )
    if groups is None:
        with_range_df = salted_lookup_join(
            values_df, ranges_df, [key], "_value", "inner"
        )
    else:
        with_range_df = values_df.join(
            broadcast(ranges_df.filter(col(key).isin(*groups))), key
        )
    return _count_bins(with_range_df, [key], bins)


def _select_non_null_values(
    df: DataFrame, column: str, keys: Sequence[str]
) -> DataFrame:
    value = col(column)
    return df.filter(value.isNotNull()).select(
        *keys, value.cast("double").alias("_value")
    )


def _count_bins(
    with_range_df: DataFrame, keys: Sequence[str], bins: Sequence[int]
) -> DataFrame:
    """Compute bin counts as differences between the counts of values at or above each edge.

    Comparing against the same edges that are reported avoids the rounding errors that would put
    boundary values in the wrong bin when dividing by the bin width.
    """
    low, high = col("low"), col("high")
    padding = when(low == high, 0.5).otherwise(0.0)

    def edge_sql(index: int | str, n_bins: int | str) -> str:
        return f"low + ({index}) * ((high - low) / {n_bins})"

    def build_cumulative_counts(n_bins: int) -> Column:
        counts = ", ".join(
            f"count_if(_value >= {edge_sql(index, n_bins)})" for index in range(n_bins)
        )
        return struct(
            lit(n_bins).alias("bins"), expr(f"array({counts}, 0)").alias("reach")
        )

    return (
        with_range_df.withColumns({"low": low - padding, "high": high + padding})
        .groupBy(*keys, "low", "high")
        .agg(array(*map(build_cumulative_counts, bins)).alias("histograms"))
        .select(*keys, "low", "high", inline("histograms"))
        .withColumn("bin", expr("explode(sequence(0, bins - 1))"))
        .selectExpr(
            *keys,
            "bins",
            "bin",
            f"{edge_sql('bin', 'bins')} AS lower_edge",
            f"if(bin = bins - 1, high, {edge_sql('bin + 1', 'bins')}) AS upper_edge",
            "reach[bin] - reach[bin + 1] AS n",
        )
    )
