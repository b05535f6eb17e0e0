"""Correlations, linear regressions and t-tests, each computed in a single aggregation."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    count,
    explode,
    expr,
    lit,
    posexplode,
    regr_count,
    regr_intercept,
    regr_slope,
    reverse,
    rint,
    sequence,
    var_pop,
    when,
)

from quayside.functions.expressions import record
from quayside.functions.statistics import (
    mask_incomplete_pairs,
    correlation_p_value,
    pearson,
    t_p_value,
    is_non_constant,
    zero_if_negligible,
)

ALPHA = 0.05


def with_significance(
    df: DataFrame, p_value: Column, alpha: float = ALPHA
) -> DataFrame:
    """Add ``p_value`` (set to 0 when negligible) and a boolean ``significant`` column."""
    p = col("p_value")
    return df.withColumn("p_value", p_value).withColumns(
        {"p_value": zero_if_negligible(p), "significant": p < alpha}
    )


def corr_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute Pearson's ``r`` for each column pair (``a``, ``b``) over its ``n`` complete rows."""
    pairs = list(combinations_with_replacement(columns, 2))
    points = array(*(record(x=col(a), y=col(b)) for a, b in pairs))
    # An all-null row does not affect the statistics, and ensures empty input yields a full matrix.
    null_row_df = df.sparkSession.range(1).select()
    padded_df = df.select(*columns).unionByName(null_row_df, allowMissingColumns=True)
    x, y = col("point.x"), col("point.y")
    names = lit([list(pair) for pair in pairs])[col("pair")]
    a = col("names")[0]
    b = col("names")[1]
    r = col("r")
    return (
        padded_df.select(posexplode(points).alias("pair", "point"))
        .groupBy("pair")
        .agg(regr_count(y, x).alias("n"), pearson(x, y).alias("r"))
        .withColumn("names", explode(array_distinct(array(names, reverse(names)))))
        .select(
            a.alias("a"),
            b.alias("b"),
            "n",
            when(a == b, rint(r)).otherwise(r).alias("r"),
        )
    )


def linear_fit(x: str, y: str) -> list[Column]:
    """Return aggregates for the least-squares ``slope`` and ``intercept`` of y on x.

    Both are null if x is constant.
    """
    xs, ys = mask_incomplete_pairs(col(x), col(y))
    is_defined = is_non_constant(xs)
    return [
        when(is_defined, regr_slope(ys, xs)).alias("slope"),
        when(is_defined, regr_intercept(ys, xs)).alias("intercept"),
    ]


def pearson_test(
    df: DataFrame, x: str, y: str, by: Sequence[str] = (), alpha: float = ALPHA
) -> DataFrame:
    """Run a Pearson correlation test, overall or per group.

    Returns ``n``, ``r``, ``slope``, ``intercept``, ``p_value`` and ``significant``.
    """
    stats_df = df.groupBy(*by).agg(
        regr_count(y, x).alias("n"),
        pearson(col(x), col(y)).alias("r"),
        *linear_fit(x, y),
    )
    return with_significance(
        stats_df, correlation_p_value(col("r"), col("n") - 2), alpha
    )


def fit_line(df: DataFrame, x: str, y: str, num_points: int = 50) -> DataFrame:
    """Evaluate the least-squares line at evenly spaced x values, including both endpoints.

    ``seq`` is the zero-based index of each point.
    """
    seq = col("seq")
    x_min = col("low")
    x_max = col("high")
    last_idx = num_points - 1
    x_value = when(seq == last_idx, x_max).otherwise(
        x_min + seq * ((x_max - x_min) / last_idx)
    )
    y_pred = col("slope") * x_value + col("intercept")
    return (
        df.dropna(subset=[x, y])
        .agg(F.min(x).alias("low"), F.max(x).alias("high"), *linear_fit(x, y))
        .filter(col("slope").isNotNull())
        .withColumn("seq", explode(sequence(lit(0), lit(last_idx))))
        .select(seq.cast("bigint"), x_value.alias(x), y_pred.alias(y))
    )


def ttest_pooled(
    df: DataFrame,
    column: str,
    in_sample_a: Column,
    by: Sequence[str] = (),
    alpha: float = ALPHA,
) -> DataFrame:
    """Run a two-sided Student's t-test with pooled variance, overall or per group.

    Rows belong to sample ``a`` if ``in_sample_a`` is true and to sample ``b`` if it is false.
    Returns the sample sizes and means, ``t_stat`` (a minus b), ``dof``, ``p_value`` and
    ``significant``. The test result is null if either sample is empty or both are constant.
    """
    a = when(in_sample_a, col(column))
    b = when(~in_sample_a, col(column))
    sum_of_squares = var_pop(a) * count(a) + var_pop(b) * count(b)
    stats_df = df.groupBy(*by).agg(
        count(a).alias("n_a"),
        count(b).alias("n_b"),
        avg(a).alias("mean_a"),
        avg(b).alias("mean_b"),
        when(is_non_constant(a) | is_non_constant(b), sum_of_squares).alias("squares"),
    )
    dof = when(col("squares").isNotNull(), expr("n_a + n_b - 2"))
    t_stat = expr(
        "try_divide(mean_a - mean_b,"
        " sqrt(squares / dof * (try_divide(1, n_a) + try_divide(1, n_b))))"
    )
    result_df = (
        stats_df.withColumn("dof", dof).withColumn("t_stat", t_stat).drop("squares")
    )
    return with_significance(result_df, t_p_value(col("t_stat"), col("dof")), alpha)
