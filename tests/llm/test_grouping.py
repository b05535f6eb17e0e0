"""Tests that group aggregates are joined to every row without partition skew from hot keys."""

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, when

from quayside.llm.arrays import slices, slice_by_group
from quayside.llm.grouping import (
    aggregate_occurrences,
    find_duplicate_keys,
    add_group_aggregates,
)
from tests.llm.corpus import to_sorted_tuples
from tests.support import settings


@pytest.fixture
def many_tasks(spark):
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "24",
    }
    with settings(spark, overrides):
        yield


def largest_task_share(rows):
    return np.bincount([row.task for row in rows]).max() / len(rows)


def test_hot_key_aggregates_are_joined_back_without_skew(spark, many_tasks):
    key = when(col("id") % 3 > 0, col("id"))
    df = spark.range(9000).withColumn("key", key)
    totals_df = add_group_aggregates(
        df, ["key"], "id", {"n": (F.sum, lit(1))}, col("n") > 1
    )
    rows = totals_df.withColumn("task", spark_partition_id()).collect()
    assert (
        all(row.n == (3000 if row.key is None else None) for row in rows)
        and len(rows) == 9000
    )
    assert largest_task_share(rows) < 0.1


def test_finds_duplicate_keys_across_batches_without_skew(spark, many_tasks):
    rng = random.Random(16)
    rows = [
        (rng.randrange(6000) * (rng.random() > 1 / 3), i // 2, rng.choice([1, 1, 1, 2]))
        for i in rng.sample(range(6000), 6000)
    ]
    batches = [
        aggregate_occurrences(batch[:, 0].astype(np.uint64), batch[:, 1], batch[:, 2])
        for batch in np.split(np.array(rows), 100)
    ]
    by_key = defaultdict(list)
    for key, doc_id, count in rows:
        by_key[key] += [doc_id] * count
    expected = [
        (k, i, len(by_key[k]), min(by_key[k])) for k, i, _ in rows if len(by_key[k]) > 1
    ]
    actual = find_duplicate_keys(spark.createDataFrame(pa.Table.from_batches(batches)))
    actual = actual.withColumn("task", spark_partition_id()).collect()
    assert to_sorted_tuples(row[:4] for row in actual) == to_sorted_tuples(expected)
    assert largest_task_share(actual) < 0.15


def test_batches_are_resized_without_losing_rows_or_splitting_groups():
    keys = sorted(random.Random(17).choices(range(40), k=300))
    table = pa.table({"key": keys, "text": ["x" * key for key in keys]})
    batches = table.to_batches(max_chunksize=70)
    assert pa.Table.from_batches(slices(batches, 500)) == table
    assert max(len(chunk) for chunk in slices(batches, 500)) < 20
    chunks = list(slice_by_group(batches, "key", 500))
    assert pa.Table.from_batches(chunks) == table
    assert sum(len(chunk["key"].unique()) for chunk in chunks) == len(set(keys))
