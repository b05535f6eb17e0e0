"""Tests that duplicate detection is exact and avoids shuffling unique rows in full."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from quayside.operators import screening
from quayside.operators.quality import count_in_profile, quality_profile
from quayside.operators.rows import dedup_first, sparse_dedup_first
from quayside.sources.tables import create_small_df
from quayside.storage import materialize
from tests.support import collect_column, track_rows_read, measure_shuffle


def test_unique_rows_are_not_shuffled_in_full(spark):
    df = materialize(
        spark.range(3000).selectExpr("id", "rpad(id % 2990, 1000, '.') AS text")
    )
    profile_df = quality_profile(df.drop("id"), "t")
    deduped_df = sparse_dedup_first(df, ["text"], "id")
    assert (
        max(measure_shuffle(profile_df)[1], measure_shuffle(deduped_df)[1]) < 3000 * 100
    )
    assert profile_df.collect() == [("t", 3000, 1, 0, 10)]
    assert sorted(row.id for row in deduped_df.collect()) == list(range(2990))


@pytest.mark.parametrize("bits", [1, 40])
def test_fingerprint_collisions_are_not_treated_as_duplicates(spark, monkeypatch, bits):
    monkeypatch.setattr(screening, "_FINGERPRINT_BITS", bits)
    nan = float("nan")
    rows = [("a", None, 0.0), (None, "a", 0.0), ("a", None, -0.0), ("b", "c", 1.0)]
    rows += [("b", "b", nan), ("b", "b", -nan), *[(None, None, None)] * 3]
    numbered_rows = [(i, *row) for i, row in enumerate(rows)]
    df = create_small_df(
        spark, numbered_rows, "row_no bigint, x string, y string, z double"
    )
    assert quality_profile(df.drop("row_no"), "t").collect() == [("t", 9, 3, 12, 4)]
    for dedup in (dedup_first, sparse_dedup_first):
        assert collect_column(dedup(df, ["x", "y"], "row_no"), "row_no") == [
            0,
            1,
            3,
            4,
            6,
        ]


def test_profile_scans_twice_and_includes_duplicates_in_all_metrics(spark):
    rows = [
        ("a", 1),
        ("a", 1),
        ("", 2),
        (None, 2),
        (None, None),
        (None, None),
        ("b", 3),
    ]
    rows_read = spark.sparkContext.accumulator(0)
    df = track_rows_read(create_small_df(spark, rows, "x string, y bigint"), rows_read)
    profile_df = quality_profile(df, "t", count_in_profile(col("y") < 3), F.max("y"))
    assert profile_df.collect() == [("t", 7, 2, 5, 2, 4, 3)]
    assert rows_read.value == 2 * len(rows)


def test_profile_checks_for_duplicates_unless_rows_are_known_distinct(spark):
    df = create_small_df(spark, [(None,), (None,), (1,), (1,), (2,)], "x bigint")
    assert quality_profile(df, "t", distinct=col("x") > 1).collect() == [
        ("t", 5, 1, 2, 2)
    ]
