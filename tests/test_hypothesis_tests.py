"""Check Pearson tests and t-tests against the statistics module and closed-form Student's t."""

import math
import statistics
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, lit

from quayside.functions.statistics import t_p_value
from quayside.operators.inference import pearson_test, ttest_pooled
from quayside.plans.canal import canal_crisis_ttest
from quayside.plans.logistics import logistics_depth_test, timeliness_ttest
from quayside.plans.ports import congestion_volume_by_country
from quayside.sources.tables import create_small_df
from tests.support import assert_same_rows, run_reference_sql, write_tables

NULL_TEST_RESULT = {"p_value": None, "significant": None}


def reference_significance(angle, dof):
    """Return the two-sided p-value and significance flag for t = sqrt(dof) * tan(angle).

    Uses the finite series for Student's t distribution, which requires an integer dof.
    """
    angle, is_odd = abs(angle), dof % 2
    term, series_sum = math.cos(angle) ** is_odd, 0.0
    for power in range(is_odd, dof - 1, 2):
        series_sum += term
        term *= math.cos(angle) ** 2 * (power + 1) / (power + 2)
    scaled_sum = math.sin(angle) * series_sum
    p = 1 - ((angle + scaled_sum) * 2 / math.pi if is_odd else scaled_sum)
    return {"p_value": 0.0 if p < 1e-6 else p, "significant": p < 0.05}


def reference_pearson_test(points):
    xs = [x for x, _ in points]
    ys = [y for _, y in points]
    r = (
        statistics.correlation(xs, ys)
        if len(set(xs)) > 1 and len(set(ys)) > 1
        else None
    )
    is_testable = r is not None and len(points) > 2
    significance = (
        reference_significance(math.asin(min(abs(r), 1)), len(points) - 2)
        if is_testable
        else NULL_TEST_RESULT
    )
    return {"n": len(points), "r": r, **significance}


def reference_t_test(a, b):
    if not a or not b or len(set(a)) == len(set(b)) == 1:
        return {"t_stat": None, "dof": None, **NULL_TEST_RESULT}
    dof = len(a) + len(b) - 2
    pooled_var = (
        statistics.pvariance(a) * len(a) + statistics.pvariance(b) * len(b)
    ) / dof
    t = (statistics.fmean(a) - statistics.fmean(b)) / math.sqrt(
        pooled_var * (1 / len(a) + 1 / len(b))
    )
    return {
        "t_stat": t,
        "dof": dof,
        **reference_significance(math.atan(t / math.sqrt(dof)), dof),
    }


def test_logistics_depth_correlation_matches_reference(spark, data_dir):
    points = [
        (row["x"], row["y"]) for row in run_reference_sql(data_dir, "scores_with_depth")
    ]
    slope, intercept = (
        statistics.linear_regression(*zip(*points)) if points else (None, None)
    )
    expected = {
        **reference_pearson_test(points),
        "slope": slope,
        "intercept": intercept,
    }
    assert_same_rows(logistics_depth_test(spark, data_dir), [expected])


def test_correlation_is_null_for_constant_depth_regardless_of_port_count(
    spark, tmp_path
):
    lpi_rows = [{"iso3": f"C{n}", "lpi_score": n / 4} for n in range(1, 20)]
    ports = [
        {"iso3": f"C{n}", "max_depth": "12.3"} for n in range(1, 20) for _ in range(n)
    ]
    input_dir = write_tables(tmp_path, logistics_index=lpi_rows, ports=ports)
    result = logistics_depth_test(spark, input_dir).first()
    assert (result.n, result.r, result.p_value) == (19, None, None)


def test_congestion_volume_correlation_by_country_matches_reference(spark, data_dir):
    points_by_country = defaultdict(list)
    for port in run_reference_sql(data_dir, "clean_ports"):
        point = (port["annual_teu_millions"], port["congestion_index"])
        if None not in (port["iso3"], *point):
            points_by_country[port["iso3"]].append(point)
    expected = [
        {"iso3": c, **reference_pearson_test(p)}
        for c, p in points_by_country.items()
        if len(p) > 2
    ]
    assert_same_rows(congestion_volume_by_country(spark, data_dir), expected)


def test_timeliness_ttest_matches_reference(spark, data_dir):
    group_rows = run_reference_sql(data_dir, "timeliness_halves")
    high, low = (
        [r["timeliness"] for r in group_rows if r["lpi_group"] == g]
        for g in ("high", "low")
    )
    lpi_rows = run_reference_sql(data_dir, "typed_logistics")
    scores = [row["lpi_score"] for row in lpi_rows if row["lpi_score"] is not None]
    expected = {
        "median_score": statistics.median(scores) if scores else None,
        "n_high": len(high),
        "n_low": len(low),
        "mean_high": statistics.fmean(high) if high else None,
        "mean_low": statistics.fmean(low) if low else None,
        **reference_t_test(high, low),
    }
    assert_same_rows(timeliness_ttest(spark, data_dir), [expected])


def test_crisis_ttest_by_waterway_matches_reference(spark, data_dir):
    samples_by_waterway = defaultdict(lambda: ([], []))
    for row in run_reference_sql(data_dir, "clean_canal_traffic"):
        sample = samples_by_waterway[row["waterway_id"]][row["is_crisis"]]
        if row["total_transits"] is not None:
            sample.append(row["total_transits"])
    expected = []
    for waterway_id, (normal, crisis) in samples_by_waterway.items():
        sample_sizes = {
            "waterway_id": waterway_id,
            "n_normal": len(normal),
            "n_crisis": len(crisis),
        }
        expected.append(
            sample_sizes
            | {k: v for k, v in reference_t_test(normal, crisis).items() if k != "dof"}
        )
    assert_same_rows(canal_crisis_ttest(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("ys", "expected"),
    [
        ([2, 4, 5, 4, 5], (0.774597, 0.124027, 0.6, 2.2)),
        ([3, 2, 1], (-1, 0, -1, 4)),
        ([1, 3], (1, None, 2, -1)),
        ([7, 7, 7], (None, None, 0, 7)),
        ([7, None], (None, None, None, None)),
    ],
)
def test_pearson_test_matches_known_values(spark, ys, expected):
    points_df = create_small_df(spark, enumerate(ys, start=1), "x double, y double")
    result = (
        pearson_test(points_df, "x", "y")
        .select("r", "p_value", "slope", "intercept")
        .first()
    )
    assert tuple(result) == pytest.approx(expected, abs=1e-6)


@pytest.mark.parametrize(
    ("a", "b", "expected"),
    [
        ([4, 5, 6], [1, 2, 3], (3.674235, 4, 0.021312)),
        ([5], [1, 3], (1.732051, 1, 0.333333)),
        ([5], [1], (None, None, None)),
        ([0.1] * 3, [0.7] * 3, (None, None, None)),
        ([], [1, 2, 3], (None, None, None)),
    ],
)
def test_pooled_ttest_matches_known_values(spark, a, b, expected):
    rows = [(True, x) for x in a] + [(False, x) for x in b] + [(None, 99), (True, None)]
    samples_df = create_small_df(spark, rows, "is_a boolean, x double")
    result = (
        ttest_pooled(samples_df, "x", col("is_a"))
        .select("t_stat", "dof", "p_value")
        .first()
    )
    assert tuple(result) == pytest.approx(expected, abs=1e-6)


@pytest.mark.parametrize("t", [0.5, 1.96, 4.0])
def test_t_p_value_converges_to_normal_for_large_dof(spark, t):
    p = spark.range(1).select(t_p_value(lit(t), lit(10**9))).first()[0]
    assert p == pytest.approx(math.erfc(t / math.sqrt(2)), rel=1e-5)
