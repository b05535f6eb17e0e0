"""DataFrame operators, checked against NumPy, pandas and plain Python on random and fixed input."""

import random
import statistics

import numpy as np
import pandas as pd
import pytest
from hypothesis import example, given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql.functions import avg, col

from quayside.operators import aggregates, joins, quality, ranking
from quayside.operators.median import exact_median
from quayside.operators.rows import dedup_first, normalize_columns
from quayside.operators.series import Series
from quayside.runtime import BLOCK_ROWS_SETTING
from quayside.sources.tables import create_small_df
from tests.support import collect_column, collect_dicts, settings

property_test_settings = hypothesis_settings(
    max_examples=20, deadline=None, derandomize=True, database=None
)
float_strategy = st.floats(-1e6, 1e6, width=32) | st.integers(-3, 3).map(float)


def make_values_df(spark, values):
    return create_small_df(spark, enumerate(values), "row_no bigint, value double")


@property_test_settings
@given(st.lists(st.none() | float_strategy, max_size=40))
def test_median_is_exact_for_small_inputs(spark, values):
    non_null = [value for value in values if value is not None]
    expected = statistics.median(non_null) if non_null else None
    assert exact_median(make_values_df(spark, values), "value") == expected


@pytest.mark.parametrize(
    "shape",
    [
        lambda rng: rng.lognormal(10, 5, 20_000),
        lambda rng: rng.normal(size=20_001),
        lambda rng: 1e9 + rng.random(20_000) * 1e-4,
        lambda rng: np.repeat([1.0, 2.0], 10_000),
        lambda rng: np.r_[np.zeros(10_000), rng.random(10_000)],
        lambda rng: np.r_[np.ones(10_000), rng.random(10_000)],
        lambda rng: np.r_[np.zeros(10_050), rng.random(10_000)],
        lambda rng: np.r_[np.ones(10_050), rng.random(10_000)],
    ],
    ids=[
        "skewed",
        "odd",
        "narrow",
        "two",
        "low-half",
        "high-half",
        "low-tie",
        "high-tie",
    ],
)
def test_median_is_exact_after_many_narrowing_passes(spark, tiny_blocks, shape):
    values = shape(np.random.default_rng(3))
    assert exact_median(
        make_values_df(spark, values), "value", accuracy=100
    ) == np.median(values)


@property_test_settings
@given(st.lists(float_strategy, min_size=1, max_size=40), st.integers(1, 12))
@example([3.0, 3.0], 2)
@example([i / 10 for i in range(11)], 10)
def test_histogram_matches_numpy(spark, values, bins):
    counts, edges = np.histogram(values, bins)
    histogram_df = aggregates.histogram(
        make_values_df(spark, [*values, None]), "value", [bins]
    )
    actual = [(r.lower_edge, r.upper_edge, r.n) for r in sorted(histogram_df.collect())]
    assert actual == list(zip(edges, edges[1:], counts))


def test_grouped_histogram_computes_bin_edges_per_group(spark):
    rows = [("a", 0), ("a", 4), ("a", 2), ("b", 3), (None, 9), ("c", None)]
    df = create_small_df(spark, rows, "key string, value double")
    bins = aggregates.grouped_histogram(df, "key", "value", [2]).drop("bins", "bin")
    assert sorted(map(tuple, bins.collect())) == [
        ("a", 0, 2, 1),
        ("a", 2, 4, 2),
        ("b", 2.5, 3, 0),
        ("b", 3, 3.5, 1),
    ]


@property_test_settings
@given(st.lists(st.sampled_from([None, "", "a", "A", "a "]), max_size=30))
def test_dedup_keeps_first_row_per_key_regardless_of_partitioning(spark, keys):
    df = create_small_df(
        spark, enumerate(keys), "row_no bigint, key string"
    ).repartition(5)
    actual = collect_column(dedup_first(df, ["key"], "row_no"), "row_no")
    assert actual == sorted({keys.index(key) for key in keys})


@pytest.mark.parametrize("block_rows", [3, 40, 10_000])
def test_series_match_pandas_at_any_block_size(spark, block_rows):
    rng = random.Random(block_rows)
    rows = [
        (
            rng.choice([1, 1, 1, 2, i]),
            i * 7 - 500,
            None if 60 < i < 130 else rng.choice([None, 0, i, -i]),
        )
        for i in range(200)
    ]
    df = create_small_df(
        spark, rng.sample(rows, len(rows)), "key bigint, at bigint, value bigint"
    )
    value = col("value")
    with settings(spark, {BLOCK_ROWS_SETTING: block_rows}):
        series = Series.of(df, "key", "at")
    assert (series.long is None) == (block_rows > len(rows))
    actual = (
        series.with_stats(mean=avg(value))
        .with_max_before("highest", value)
        .with_sum_before("so_far", value)
        .with_change("change", "value")
        .with_rolling_means("value", {"short": 3, "wide": 12})
        .rows()
    )

    expected = pd.DataFrame(rows, columns=["key", "at", "value"], dtype=float)
    groups = expected.groupby("key").value
    expected = expected.assign(
        mean=groups.transform("mean"),
        highest=groups.transform(lambda s: s.cummax().ffill().shift()),
        so_far=groups.transform(lambda s: s.fillna(0).cumsum().shift(fill_value=0)),
        change=groups.transform(
            lambda s: s.ffill() / s.ffill().shift().replace(0, np.nan) - 1
        ),
        short=groups.transform(lambda s: s.rolling(3, min_periods=1).mean()),
        wide=groups.transform(lambda s: s.rolling(12, min_periods=1).mean()),
    )
    pd.testing.assert_frame_equal(
        pd.DataFrame(collect_dicts(actual.orderBy("at")), dtype=float), expected
    )


def test_group_rankings_break_ties_by_ascending_key(spark):
    rows = [("b", 1), ("b", 1), ("a", 2), ("c", None), ("d", -1), (None, 99)]
    df = create_small_df(spark, rows, "key string, value double")
    top_df = ranking.top_groups(df, "key", "value", 3)
    assert collect_column(top_df, "key", "position") == ["a", "b", "c"]
    assert collect_column(ranking.top_frequent(df, "key", 2), "key", "position") == [
        "b",
        "a",
    ]
    assert dict(aggregates.value_counts(df, "key").collect()) == {
        "a": 1,
        "b": 2,
        "c": 1,
        "d": 1,
    }


def test_null_join_keys_match_only_in_null_safe_joins(spark):
    facts_df = create_small_df(
        spark, enumerate([1, None, 3]), "row_no bigint, key bigint"
    )
    lookup_df = create_small_df(
        spark, [(1, "one"), (None, "none")], "key int, name string"
    )
    assert collect_column(joins.lookup_join(facts_df, lookup_df, ["key"]), "name") == [
        "one",
        None,
        None,
    ]
    null_safe_df = joins.lookup_join(facts_df, lookup_df, ["key"], nulls_equal=True)
    assert collect_column(null_safe_df, "name") == ["one", "none", None]
    assert collect_column(joins.semi_join(facts_df, lookup_df, ["key"]), "key") == [
        1,
        None,
    ]
    assert collect_column(joins.anti_join(facts_df, lookup_df, ["key"]), "key") == [3]


def test_column_names_are_normalized_unless_they_collide(spark):
    df = spark.range(1).select("id", "id")
    normalized = normalize_columns(df.toDF(" LPI Score ", "Max-Depth"))
    assert normalized.columns == ["lpi_score", "max-depth"]
    with pytest.raises(ValueError, match="lpi_score"):
        normalize_columns(df.toDF("LPI Score", "lpi_score"))


def test_quality_profile_counts_duplicates_containing_nulls(spark):
    df = create_small_df(
        spark, [(1, None), (1, None), (2, "x")], "`a.b` int, count string"
    )
    assert tuple(quality.quality_profile(df, "t").first()) == ("t", 3, 2, 2, 1)
