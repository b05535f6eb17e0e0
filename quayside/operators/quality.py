"""Data quality metrics. Each uses partial aggregation before any shuffle."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    struct,
    when,
    zeroifnull,
)

from quayside.functions.expressions import explode_records, quoted, record
from quayside.functions.numbers import percent
from quayside.operators.screening import with_duplicate_candidate_flag


def _count_row_occurrences(df: DataFrame) -> DataFrame:
    return df.groupBy(*map(quoted, df.columns)).agg(count("*").alias("_copies"))


def count_in_profile(condition: Column) -> Column:
    """Return an aggregate for ``quality_profile`` that counts the rows matching a condition."""
    return count_if(condition)


def quality_profile(
    df: DataFrame,
    table_name: str,
    *extra_aggregates: Column,
    distinct: Column | bool = False,
) -> DataFrame:
    """Return a single-row profile with counts of rows, columns, null cells and exact duplicates.

    All metrics, including ``extra_aggregates``, are computed in one scan that shuffles only the
    duplicate candidates. Finding those candidates takes an additional scan, which ``distinct``
    skips: pass True if the table cannot contain duplicates, or a condition that only unique rows
    can satisfy.
    """
    columns = list(map(quoted, df.columns))
    null_count_sql = " + ".join(f"int({name} IS NULL)" for name in columns)
    if distinct is False:
        flagged_df = with_duplicate_candidate_flag(df, "_may_repeat", columns)
    else:
        flagged_df = df.withColumn("_may_repeat", ~lit(distinct).eqNullSafe(True))
    candidate_row = when(col("_may_repeat"), struct(*columns))
    return flagged_df.agg(
        lit(table_name).alias("table_name"),
        count("*").alias("n_rows"),
        lit(len(columns)).alias("n_columns"),
        expr(f"zeroifnull(sum({null_count_sql})) AS null_cells"),
        (count_if("_may_repeat") - count_distinct(candidate_row)).alias(
            "duplicate_rows"
        ),
        *extra_aggregates,
    )


def count_violations(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Return one row per rule with the count and percentage of rows that violate it."""
    counts = {rule: count_if(is_violation) for rule, is_violation in rules.items()}
    return df.agg(
        explode_records(
            record(rule=rule, violations=n, share_pct=percent(n, count("*")))
            for rule, n in counts.items()
        )
    )


def count_duplicates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return a single-row summary of duplicate keys, including how many have conflicting rows."""
    key_counts_df = (
        _count_row_occurrences(df)
        .groupBy(*keys)
        .agg(F.sum("_copies").alias("_rows"), count("*").alias("_versions"))
    )
    n_rows = zeroifnull(F.sum("_rows"))
    n_keys = count("*")
    return key_counts_df.agg(
        n_rows.alias("n_rows"),
        n_keys.alias("n_keys"),
        (n_rows - n_keys).alias("duplicates"),
        count_if(col("_versions") > 1).alias("conflicting_keys"),
        zeroifnull(F.max("_rows")).alias("most_repeats"),
    )
