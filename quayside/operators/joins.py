"""Join operators that handle skewed keys."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    desc,
    explode,
    isnull,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
)

from quayside.functions.expressions import quoted
from quayside.operators.screening import build_bloom_filter, split_by_bloom_filter
from quayside.operators.skew import HotKeys


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def lookup_join(
    df: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    nulls_equal: bool = False,
) -> DataFrame:
    """Join ``df`` to a lookup ``table`` with one or a few rows per key. Strings must match exactly.

    Adaptive query execution (AQE) broadcasts ``table`` if it is small. Otherwise it splits the
    skewed partitions of ``df``, but only if the join reads directly from two shuffles of its own,
    which is not the case when ``table`` has just been grouped by the same key. Adding the key's
    hash to the join key forces those shuffles and gives the sorts a cheap numeric prefix.
    """
    aliases = {name: f"_other_{name}" for name in on}
    left_keys = list(map(quoted, on))
    right_keys = list(map(quoted, aliases.values()))
    dtypes = dict(df.dtypes)
    right_casts = (
        f"try_cast({key} AS {dtypes[name]})" for name, key in zip(on, right_keys)
    )
    conditions = [
        f"xxhash64({', '.join(left_keys)}) = xxhash64({', '.join(right_casts)})"
    ]
    conditions += [
        f"{a} {'<=>' if nulls_equal else '='} {b}"
        for a, b in zip(left_keys, right_keys)
    ]
    joined_df = df.join(
        table.withColumnsRenamed(aliases), F.expr(" AND ".join(conditions)), how
    )
    return joined_df.drop(*aliases.values())


def salted_lookup_join(
    df: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    salt_by: str,
    how: str = "left",
    nulls_equal: bool = False,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Run a ``lookup_join``, salting the hot keys of ``df`` to mitigate skew.

    AQE detects skew by compressed size, so it misses large numbers of similar rows. Here, hot-key
    rows are salted with the hash of ``salt_by``, which is deterministic across task retries. Only
    the hot-key rows of ``table`` are replicated, once per salt bucket. Pass ``hot`` if the hot keys
    are already known or are cheaper to detect on another table.
    """
    hot = HotKeys.of(df, on) if hot is None else hot
    if not hot:
        return lookup_join(df, table, on, how, nulls_equal)
    salted_df = df.withColumn("_slice", pmod(F.hash(salt_by), hot.n_slices()))
    replicated_df = table.withColumn(
        "_slice", explode(sequence(lit(0), hot.n_slices() - 1))
    )
    return lookup_join(
        salted_df, replicated_df, [*on, "_slice"], how, nulls_equal
    ).drop("_slice")


def _prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows that may match ``keys_df`` and the rest."""
    dtypes = dict(df.dtypes)
    bloom_filter = build_bloom_filter(
        keys_df, [col(quoted(name)).try_cast(dtypes[name]) for name in on]
    )
    return split_by_bloom_filter(df, list(map(quoted, on)), bloom_filter)


def sparse_lookup_join(
    df: DataFrame, table: DataFrame, on: Sequence[str], nulls_equal: bool = False
) -> DataFrame:
    """Run a left ``lookup_join`` optimized for cases where few rows match.

    Scans ``df`` twice and shuffles only the candidate matches.
    """
    candidates_df, unmatched_df = _prefilter_by_keys(df, table, on)
    joined_df = lookup_join(candidates_df, table, on, nulls_equal=nulls_equal)
    return joined_df.unionByName(unmatched_df, allowMissingColumns=True)


def semi_join(df: DataFrame, keys_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` whose key is in ``keys_df``, using null-safe equality."""
    candidates_df, _ = _prefilter_by_keys(df, keys_df, on)
    distinct_keys_df = keys_df.select(*on).distinct()
    # Spark pushes a semi join below the Bloom filter, which would shuffle every row. An inner join
    # returns the same rows, unless a cast could make two distinct keys equal.
    how = "inner" if distinct_keys_df.dtypes == df.select(*on).dtypes else "left_semi"
    return lookup_join(candidates_df, distinct_keys_df, on, how, nulls_equal=True)


def anti_join(df: DataFrame, keys_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` whose key is not in ``keys_df``, using null-safe equality."""
    return lookup_join(
        df, keys_df.select(*on).distinct(), on, "left_anti", nulls_equal=True
    )


def sparse_anti_join(df: DataFrame, keys_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Run an ``anti_join`` optimized for cases where few rows are removed.

    Scans ``df`` twice and shuffles only the candidate matches.
    """
    distinct_keys_df = keys_df.select(*on).distinct().withColumn("_listed", lit(True))
    flagged_df = sparse_lookup_join(df, distinct_keys_df, on, nulls_equal=True)
    return flagged_df.filter(isnull("_listed")).drop("_listed")


def with_global_stats(df: DataFrame, **aggregates: Column) -> DataFrame:
    """Add whole-table aggregates to every row.

    The aggregates run as scalar subqueries, which Spark merges into one extra scan of the required
    columns. The rows themselves are neither shuffled nor joined.
    """
    return df.withColumns(
        {name: df.agg(expr).scalar() for name, expr in aggregates.items()}
    )


def asof_join_forward(
    events_df: DataFrame,
    series_df: DataFrame,
    key: str,
    event_date: str,
    series_date: str,
    order_by: str,
    event_id: str,
) -> DataFrame:
    """Join each event to the first series row, by ``order_by``, dated on or after the event.

    The matched row, excluding ``key``, is added as the struct ``match``, which is null if there is
    no match. Both sides are first aggregated to one row per key and date, so each window partition
    is bounded by the number of dates, regardless of how many rows and events the key has.
    """
    value_cols = [
        name for name in series_df.columns if name not in (key, series_date, order_by)
    ]
    event_dates_df = events_df.select(
        key, col(event_date).alias(series_date), lit(True).alias("_asked")
    )
    daily_df = (
        series_df.unionByName(event_dates_df, allowMissingColumns=True)
        .dropna(subset=[key, series_date])
        .groupBy(key, series_date)
        .agg(
            bool_or("_asked").alias("_asked"),
            F.min(order_by).alias(order_by),
            *(min_by(name, order_by).alias(name) for name in value_cols),
        )
    )
    forward_window = Window.partitionBy(key).orderBy(desc(series_date))
    first_match = min_by(struct(order_by, series_date, *value_cols), order_by).over(
        forward_window
    )
    matches_df = (
        daily_df.withColumn("match", first_match)
        .filter("_asked")
        .select(key, col(series_date).alias(event_date), "match")
    )
    return salted_lookup_join(events_df, matches_df, [key, event_date], event_id)
