"""Expression helpers for structs, array literals, quoted identifiers and exploding structs."""

from __future__ import annotations

from collections.abc import Iterable
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import array, inline, lit, split, struct


def record(**fields: Any) -> Column:
    """Build a struct from named columns and literals."""
    return struct(*(lit(value).alias(name) for name, value in fields.items()))


def string_array_literal(values: Iterable[str]) -> Column:
    """Build a string array literal without a JVM call per element. Values must have no newlines."""
    return split(lit("\n".join(values)), "\n")


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def explode_records(records: Iterable[Column]) -> Column:
    """Explode structs into one row each. Inside ``agg``, the structs may contain aggregates."""
    return inline(array(*records))
