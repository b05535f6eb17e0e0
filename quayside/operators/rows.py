"""Row filtering, deduplication and column name normalization for clean tables."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, xxhash64

from quayside.operators.ranking import first_k_rows_per_group
from quayside.operators.screening import split_duplicate_candidates


def normalize_columns(df: DataFrame) -> DataFrame:
    """Strip and lowercase column names, and replace spaces with underscores."""
    names = [name.strip().lower().replace(" ", "_") for name in df.columns]
    duplicates = sorted(name for name, n in Counter(names).items() if n > 1)
    if duplicates:
        raise ValueError(
            f"Columns share a name once normalized: {', '.join(duplicates)}"
        )
    return df if names == df.columns else df.toDF(*names)


def has_non_positive(df: DataFrame, column: str) -> bool:
    """Return whether any amount is zero or negative. The scan stops at the first match."""
    return not df.filter(col(column) <= 0).isEmpty()


def is_invalid_amount(column: str, drop_missing: Column | bool) -> Column:
    """Return a predicate for non-positive amounts. Null amounts evaluate to ``drop_missing``."""
    return coalesce(col(column) <= 0, lit(drop_missing))


def fails_positive_check(df: DataFrame, column: str) -> Column:
    """Return a predicate for the rows of ``df`` that have an invalid amount.

    Non-positive amounts are always invalid. Null amounts are invalid only if the table also
    contains a non-positive amount.
    """
    return is_invalid_amount(column, df.filter(col(column) <= 0).exists())


def filter_positive_amounts(
    df: DataFrame, column: str, drop_missing: bool | None = None
) -> DataFrame:
    """Drop the rows flagged by ``fails_positive_check``.

    If the result of ``has_non_positive`` is already known, pass it as ``drop_missing``.
    """
    if drop_missing is None:
        return df.filter(~fails_positive_check(df, column))
    return df.filter(~is_invalid_amount(column, drop_missing))


def dedup_first(
    df: DataFrame, keys: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row by ``order_by``. Null keys compare equal.

    Each task deduplicates locally before the shuffle, so a hot key costs one row per task. The
    leading hash lets the sorts compare numbers instead of strings with a long common prefix.
    """
    hashed_df = df.withColumn("_hash", xxhash64(*keys))
    deduped_df = first_k_rows_per_group(
        hashed_df, ["_hash", *keys], order_by, 1, "_position"
    )
    return deduped_df.drop("_hash", "_position")


def sparse_dedup_first(
    df: DataFrame, keys: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Run a ``dedup_first`` optimized for wide rows with few duplicates.

    Trades extra scans for a much smaller shuffle.
    """
    candidates_df, unique_df = split_duplicate_candidates(df, keys)
    return dedup_first(candidates_df, keys, *order_by).unionByName(unique_df)
