"""Statistical aggregates and p-values. Undefined statistics are null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import covar_pop, lit, reflect, stddev_pop, try_divide, when

from quayside.functions.numbers import clamp, finite

EPSILON = 1e-6


def is_non_constant(value: Column) -> Column:
    """Aggregate: check whether there are at least two distinct values.

    Compares min and max, because merging partial variances of a constant column can give a result
    slightly above 0.
    """
    return F.min(value) < F.max(value)


def mask_incomplete_pairs(x: Column, y: Column) -> tuple[Column, Column]:
    """Return both columns, each set to null where the other is null."""
    return when(y.isNotNull(), x), when(x.isNotNull(), y)


def pearson(x: Column, y: Column) -> Column:
    """Aggregate: compute Pearson's r over complete pairs; null if either column is constant."""
    x, y = mask_incomplete_pairs(x, y)
    r = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return when(is_non_constant(x) & is_non_constant(y), clamp(finite(r), -1.0, 1.0))


def zero_if_negligible(value: Column) -> Column:
    """Replace values within ``EPSILON`` of zero with 0 to suppress floating-point noise."""
    return when(F.abs(value) < EPSILON, 0.0).otherwise(value)


def correlation_p_value(r: Column, dof: Column) -> Column:
    """Return the two-sided p-value of Pearson's r from a t-test with ``dof`` degrees of freedom."""
    return _two_sided_tail_probability(r * r, dof)


def t_p_value(t_stat: Column, dof: Column) -> Column:
    """Return the two-sided p-value of a Student's t statistic."""
    t_squared = t_stat * t_stat
    return _two_sided_tail_probability(try_divide(t_squared, t_squared + dof), dof)


def _two_sided_tail_probability(r_squared: Column, dof: Column) -> Column:
    """Compute ``1 - I(r_squared; 1/2, dof/2)`` with Spark's bundled incomplete beta function."""
    beta_cdf = reflect(
        lit("org.apache.commons.math3.special.Beta"),
        lit("regularizedBeta"),
        r_squared,
        lit(0.5),
        dof / 2.0,
    )
    return when(r_squared.isNotNull() & (dof >= 1), 1 - beta_cdf.cast("double"))
