"""Numeric expressions that represent missing or undefined values as null."""

from __future__ import annotations

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    isnotnull,
    lit,
    min_by,
    rint,
    try_divide,
    when,
)

BILLION = 1e9
TRILLION = 1e12


def finite(value: Column) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return when(F.abs(value) < math.inf, value)


def all_not_null(*columns: str) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, this supports predicate pushdown."""
    return reduce(operator.and_, map(isnotnull, columns))


def round_half_even(value: Column, decimals: int = 0) -> Column:
    """Round half to even by scaling in double precision, matching NumPy.

    Spark's ``round`` and ``bround`` use the decimal representation of a double and differ near
    ties, which would move scores across category thresholds.
    """
    if decimals == 0:
        return rint(value)
    scale = lit(10.0**decimals)
    return rint(value * scale) / scale


def clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clip a value to ``[low, high]``. Unlike ``least`` and ``greatest``, this preserves nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def to_indicator(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def weighted_score(terms: Iterable[tuple[Column, float]], decimals: int = 3) -> Column:
    """Sum ``(value, weight)`` products in order and round the result; null if any value is null."""
    weighted_terms = (value * weight for value, weight in terms)
    return round_half_even(reduce(operator.add, weighted_terms), decimals)


def scale_by_max(value: Column, maximum: Column, invert: bool = False) -> Column:
    """Return ``value / maximum``, or 1 minus that if ``invert`` is set; null if maximum is 0."""
    ratio = try_divide(value, maximum)
    return 1 - ratio if invert else ratio


def percent(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``; null if the denominator is 0."""
    return try_divide(numerator * 100.0, denominator)


def relative_change(value: Column, previous: Column) -> Column:
    """Return the fractional change from ``previous``; null if ``previous`` is 0."""
    return try_divide(value, previous) - 1


def total(value: Column) -> Column:
    """Aggregate: sum an amount, returning 0 if there are no values.

    Integer and fractional parts are summed separately. Integers add exactly in doubles, so cents
    are not lost against a large running sum and rankings do not depend on the partitioning.
    """
    integer_part = rint(value)
    return coalesce(F.sum(integer_part) + F.sum(value - integer_part), lit(0.0))


def bounded_mean(column: str) -> Column:
    """Aggregate: compute the mean clamped to ``[min, max]``, so it is exact for constant input.

    Floating-point error in the sum would otherwise break ties and make a constant appear to vary.
    """
    return clamp(finite(avg(column)), F.min(column), F.max(column))


def first_where(value: Column, condition: Column, order_by: str) -> Column:
    """Aggregate: return the value, even if null, from the first row that matches the condition."""
    return min_by(value, when(condition, col(order_by)))
