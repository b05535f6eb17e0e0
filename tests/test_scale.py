"""Query plan properties that matter at scale: skew handling, pushdown and shuffle counts."""

import os
import re

import pytest
from pyspark.sql.functions import col, count, lit, spark_partition_id, when

from quayside.cleaning import load_clean
from quayside.operators import sketching
from quayside.operators.joins import lookup_join, salted_lookup_join
from quayside.operators.running import with_running_total
from quayside.operators.series import Series
from quayside.operators.skew import HotKeys
from quayside.plans import ports, quality, sketches, trade
from quayside.runtime import BLOCK_ROWS_SETTING
from quayside.sources.deliveries import get_table_files, load_deliveries, parse_records
from quayside.sources.tables import CANAL, LOGISTICS, PORTS, RAW_TABLES, ROUTES, TRADE
from quayside.storage import materialize
from tests.support import get_final_plan, settings

N_ROWS = 90_000
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "24",
    BLOCK_ROWS_SETTING: "4000",
}


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame where a third of the rows share one key.

    Automatic broadcast joins and partition coalescing are disabled to simulate large tables.
    """
    key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    with settings(spark, LARGE_TABLE_CONF):
        yield spark.range(0, N_ROWS, numPartitions=12).withColumn("key", key)


def largest_task_share(df):
    partition_counts = df.groupBy(spark_partition_id()).agg(count(df.columns[-1]))
    sizes = [n for _, n in partition_counts.collect()]
    assert sum(sizes) == N_ROWS
    return max(sizes) / N_ROWS


def get_initial_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_only_keys_too_large_for_a_task_are_hot(skewed):
    hot_keys = HotKeys.of(skewed, ["key"])
    assert skewed.filter(hot_keys.is_hot()).select("key").distinct().collect() == [(0,)]
    assert not HotKeys.of(skewed, ["id"])


def test_salted_lookup_join_spreads_hot_key_across_partitions(skewed):
    lookup_df = skewed.groupBy("key").count()
    assert largest_task_share(skewed.join(lookup_df, "key")) > 1 / 3
    assert (
        largest_task_share(salted_lookup_join(skewed, lookup_df, ["key"], "id")) < 0.1
    )


def test_lookup_join_allows_aqe_skew_join_optimization(spark, skewed):
    skew_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with settings(spark, skew_conf):
        assert "skew=true" in get_final_plan(
            lookup_join(skewed, skewed.groupBy("key").count(), ["key"])
        )


def test_long_series_is_split_across_partitions(skewed):
    series = Series.of(skewed, "key", "id").with_rolling_means("id", {"mean": 12})
    assert largest_task_share(series.rows()) < 0.1


def test_long_series_is_split_regardless_of_compressed_size(skewed):
    compressible_df = materialize(
        skewed.selectExpr("1 AS key", "id div 20000 AS id").coalesce(1)
    )
    assert (
        os.path.getsize(compressible_df.inputFiles()[0].removeprefix("file://")) < 2000
    )
    assert Series.of(compressible_df, "key", "id").long.count() == N_ROWS


def test_running_total_spreads_hot_key_across_partitions(skewed):
    totals = with_running_total(skewed, ["key"], ["id"], lit(3)).drop("group_weight")
    assert totals.filter("weight_before != if(key = 0, id, 0)").isEmpty()
    assert largest_task_share(totals) < 0.2


def test_sketches_keep_scan_parallelism_and_merge_in_bundles(skewed, monkeypatch):
    monkeypatch.setattr(sketching, "TASKS_PER_BUNDLE", 5)
    sizes = sketching.aggregate_per_bundle(skewed, count("*"))
    assert sorted(n for (n,) in sizes.collect()) == [15_000, 37_500, 37_500]
    assert "Coalesce" not in get_final_plan(sizes)
    n, estimates = sketching.quantiles(
        skewed, col("id"), [0.01, 0.5, 0.99], 200
    ).first()
    assert n == N_ROWS and estimates == pytest.approx(
        [900, 45_000, 89_100], abs=N_ROWS / 200
    )
    most_frequent = sketching.frequent_items(skewed, col("key"), 1, 1000).first()
    assert tuple(most_frequent) == (0, pytest.approx(N_ROWS / 3, rel=0.02), N_ROWS)


@pytest.mark.parametrize(
    ("table", "shuffles"),
    [(LOGISTICS, 1), (PORTS, 1), (TRADE, 2), (CANAL, 1), (ROUTES, 1)],
)
def test_cleaning_plan_has_no_joins_or_python_udfs(spark, sample, table, shuffles):
    plan = get_initial_plan(load_clean(spark, sample, table))
    assert plan.count("Exchange hashpartitioning") == shuffles
    assert not re.search("Join|Cartesian|Python", plan)
    if table.key:
        assert re.search(
            r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*, 1, Partial", plan
        )


@pytest.mark.parametrize("table", RAW_TABLES, ids=lambda table: table.name)
def test_codegen_methods_stay_under_jit_size_limit(spark, sample, table):
    """The JVM interprets methods over 8,000 bytes, which is several times slower than JIT code."""
    files = get_table_files(load_deliveries(spark, sample), table)
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        for df in (parse_records(files, table), load_clean(spark, sample, table)):
            code = spark._jvm.PythonSQLUtils.explainString(
                df._jdf.queryExecution(), "codegen"
            )
            assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code))) < 8000


def test_predicate_pushdown_and_column_pruning(spark, sample):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_initial_plan(trade.top_exporters(spark, sample))
    assert "EqualTo(year,2023), EqualTo(flow,Export)" in plan
    assert (
        "struct<year:bigint,reporter:string,flow:string,trade_value_usd:double>" in plan
    )


@pytest.mark.parametrize(
    ("report", "pushed"),
    [
        (ports.congested_ports, "GreaterThan(congestion_index,0.6)"),
        (quality.ports_bad_coordinates, "GreaterThan(latitude,90.0)"),
        (sketches.approx_reporter_profile, "GreaterThan(trade_value_usd,0.0)"),
    ],
)
def test_predicate_pushdown_on_double_columns(spark, sample, report, pushed):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert pushed in get_initial_plan(report(spark, sample))


def test_top_k_ranking_avoids_full_sort_and_shuffle(spark, sample):
    plan = get_initial_plan(ports.riskiest_ports(spark, sample))
    assert "TakeOrderedAndProject" in plan
    assert not re.search("hashpartitioning|rangepartitioning", plan)


def test_pair_reports_use_one_shuffle(spark, sample):
    for report in (trade.trade_pair_balance, trade.trade_mirror_gaps):
        assert get_initial_plan(report(spark, sample)).count("Exchange") == 1
