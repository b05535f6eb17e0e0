"""Skew-tolerant helpers for adding group-level aggregates to rows."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, lit, pmod, when, xxhash64

from quayside.llm.arrays import find_run_starts
from quayside.operators.joins import lookup_join

OCCURRENCES_SCHEMA = "key long, doc_id long, batch_first long, reported long"


def add_group_aggregates(
    df: DataFrame,
    group_cols: Sequence[str],
    salt_col: str,
    aggregations: Mapping[str, tuple[Callable[[Column], Column], Column]],
    having: Column | None = None,
) -> DataFrame:
    """Add group-level sums, minima or maxima to each row, or nulls if its group fails ``having``.

    ``aggregations`` maps each output column to an aggregate function and its input. Rows are salted
    by the hash of ``salt_col`` and pre-aggregated per salt. This spreads a hot key over all tasks
    without a skew detection pass, and the final aggregation sees only one row per group and salt.
    """
    n_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_df = df.withColumn("_salt", pmod(F.hash(salt_col), lit(n_salts)))
    group_window = Window.partitionBy(xxhash64(*group_cols), *group_cols)
    partial_aggs_df = salted_df.groupBy(*group_cols, "_salt").agg(
        *(
            agg_func(value).alias(name)
            for name, (agg_func, value) in aggregations.items()
        )
    )
    group_aggs_df = partial_aggs_df.withColumns(
        {
            name: agg_func(col(name)).over(group_window)
            for name, (agg_func, _) in aggregations.items()
        }
    )
    if having is not None:
        group_aggs_df = group_aggs_df.filter(having)
    return lookup_join(
        salted_df, group_aggs_df, [*group_cols, "_salt"], nulls_equal=True
    ).drop("_salt")


def aggregate_occurrences(
    keys: np.ndarray, doc_ids: np.ndarray, counts: np.ndarray
) -> pa.RecordBatch:
    """Pre-aggregate one batch's occurrences of 64-bit keys for ``find_duplicate_keys``.

    For each key, ``reported`` holds the batch total on one row and 0 on the others. If a key has
    multiple rows, ``batch_first`` is their smallest ``doc_id``; otherwise it is null.
    """
    order = np.argsort(keys)
    keys, doc_ids = keys[order], doc_ids[order]
    run_starts = find_run_starts(keys)
    run_lengths = np.diff(run_starts, append=len(keys))
    batch_totals = np.zeros(len(keys), np.int64)
    batch_totals[run_starts] = np.add.reduceat(counts[order], run_starts)
    min_doc_ids = np.repeat(np.minimum.reduceat(doc_ids, run_starts), run_lengths)
    return pa.record_batch(
        {
            "key": keys.view(np.int64),
            "doc_id": doc_ids,
            "batch_first": pa.array(
                min_doc_ids, mask=np.repeat(run_lengths == 1, run_lengths)
            ),
            "reported": batch_totals,
        }
    )


def find_duplicate_keys(occurrences_df: DataFrame) -> DataFrame:
    """Return the occurrences of keys that occur more than once, with ``total`` and ``first_id``.

    The input comes from ``aggregate_occurrences``. All rows are shuffled once, but to limit skew,
    the task that aggregates a key receives only one row for it per batch. After filtering, these
    rows propagate the result to the other rows with the same key and batch.
    """
    cross_batch_window = Window.partitionBy("key", "silent_in")
    batch_window = Window.partitionBy("key", coalesce("batch_first", "doc_id"))
    min_ids = (
        F.min(name).over(cross_batch_window) for name in ("batch_first", "doc_id")
    )
    return (
        occurrences_df.withColumn(
            "silent_in", when(col("reported") == 0, col("batch_first"))
        )
        .select(
            "key",
            "doc_id",
            "batch_first",
            F.sum("reported").over(cross_batch_window).alias("total"),
            least(*min_ids).alias("first_id"),
        )
        .filter(col("total") != 1)
        .select(
            "key",
            "doc_id",
            F.max("total").over(batch_window).alias("total"),
            F.min("first_id").over(batch_window).alias("first_id"),
        )
    )
