"""Column expressions for category labels and display formatting."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import pairwise
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, format_string, lit, replace, substring, when

from quayside.functions.numbers import round_half_even


def case_when(cases: Sequence[tuple[Column, Any]], default: Any = None) -> Column:
    """Build a CASE WHEN expression from ``(condition, result)`` pairs. The first match applies."""
    case_expr = when(*cases[0])
    for condition, result in cases[1:]:
        case_expr = case_expr.when(condition, result)
    return case_expr.otherwise(default)


def cut(value: Column, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Bin a value into labeled ``(low, high]`` intervals between edges; null if out of range."""
    bins = zip(pairwise(edges), labels, strict=True)
    return case_when(
        [((value > low) & (value <= high), label) for (low, high), label in bins]
    )


def threshold_label(
    value: Column, thresholds: Sequence[float], labels: Sequence[str]
) -> Column:
    """Label a value by the first threshold above it. Other values and nulls get the last label."""
    bands = zip(thresholds, labels[:-1], strict=True)
    return case_when(
        [(value < threshold, label) for threshold, label in bands], labels[-1]
    )


def map_values(code: Column, mapping: Mapping, default: Any = None) -> Column:
    """Look up a code in a small static mapping."""
    return case_when(
        [(code == lit(key), result) for key, result in mapping.items()], default
    )


def display_name(port_name: Column, qualifier: Column | None = None) -> Column:
    """Remove ``Port of`` from a port name and optionally append a qualifier in parentheses."""
    short_name = replace(port_name, lit("Port of "))
    return (
        short_name
        if qualifier is None
        else concat(short_name, lit(" ("), qualifier, lit(")"))
    )


def format_value(
    value: Column, decimals: int, prefix: str = "", suffix: str = ""
) -> Column:
    """Format a number as fixed-point, e.g. ``$1.25T``, rounding half to even. Preserves nulls."""
    formatted = format_string(f"%.{decimals}f", round_half_even(value, decimals))
    return when(value.isNotNull(), concat(lit(prefix), formatted, lit(suffix)))


def year_month(date_col: Column) -> Column:
    """Format a date as ``yyyy-MM``."""
    return substring(date_col.cast("string"), 1, 7)


def calendar_columns(date_col: Column) -> dict[str, Column]:
    """Derive the ``quarter``, ``quarter_label`` and ``year_month`` columns from a date."""
    quarter = F.quarter(date_col)
    return {
        "quarter": quarter,
        "quarter_label": concat(lit("Q"), quarter.cast("string")),
        "year_month": year_month(date_col),
    }
