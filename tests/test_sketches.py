"""Sketch estimates stay within their error bounds, even on tables too large for exact results."""

import bisect
import random
from collections import Counter, defaultdict

import pytest

from quayside.plans import sketches
from tests.support import run_reference_sql, read_rows, write_tables


@pytest.fixture(scope="module")
def large(tmp_path_factory):
    rng = random.Random(8)
    flows = [
        {
            "reporter": f"R{int(rng.paretovariate(0.7))}",
            "partner": f"P{rng.randrange(90_000)}",
            "trade_value_usd": rng.lognormvariate(15, 3),
        }
        for _ in range(90_000)
    ]
    legs = [
        {
            "start_port": f"P{int(rng.paretovariate(0.12))}",
            "destination_city": f"C{i // 2}",
        }
        for i in range(90_000)
    ]
    return write_tables(
        tmp_path_factory.mktemp("large"), trade_flows=flows, road_routes=legs
    )


@pytest.fixture(params=["sample", "messy", "empty", "large"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_quantiles(spark, data_dir):
    values = defaultdict(list)
    for row in run_reference_sql(data_dir, "raw_measures"):
        if row["value"] is not None and row["measure"] in sketches.QUANTILE_MEASURES:
            values[row["measure"]].append(row["value"])
    rows = sketches.approx_quantiles(spark, data_dir).collect()
    assert Counter(row.measure for row in rows) == dict.fromkeys(values, 5)
    for measure, percentile, n, estimate in rows:
        sorted_values = sorted(values[measure])
        assert n == len(sorted_values) and estimate in sorted_values
        rank_tolerance = 0.001 * n + 1
        assert (
            bisect.bisect_left(sorted_values, estimate)
            <= percentile / 100 * n + rank_tolerance
        )
        assert (
            bisect.bisect_right(sorted_values, estimate)
            >= percentile / 100 * n - rank_tolerance
        )


def test_distinct_counts(spark, data_dir):
    estimates = sketches.approx_distinct_entities(spark, data_dir).collect()
    actual = {row.entity: row for row in estimates}
    assert len(actual) == 6
    for table, entities in sketches.ENTITY_KEYS:
        rows = read_rows(data_dir, table.name)
        for entity, columns in entities.items():
            keys = [
                key
                for row in rows
                if None not in (key := tuple(row[c] for c in columns))
            ]
            assert actual[entity].n_rows == len(keys)
            assert actual[entity].estimate == pytest.approx(
                len(set(keys)), rel=0.05, abs=2
            )


def test_reporter_profiles(spark, data_dir):
    flows = defaultdict(list)
    for row in run_reference_sql(data_dir, "typed_trade"):
        if (
            None not in (row["reporter"], row["partner"])
            and (row["trade_value_usd"] or 0) > 0
        ):
            flows[row["reporter"]].append((row["partner"], row["trade_value_usd"]))
    rows = sketches.approx_reporter_profile(spark, data_dir).collect()
    assert {r.reporter: r.n_rows for r in rows} == {
        name: len(f) for name, f in flows.items()
    }
    for reporter, n, n_partners, median in rows:
        partners, values = zip(*flows[reporter])
        assert n_partners == pytest.approx(len(set(partners)), rel=0.05, abs=2)
        assert median in values
        assert (
            max(sum(v < median for v in values), sum(v > median for v in values))
            <= 0.51 * n + 1
        )


def test_busiest_ports(spark, data_dir):
    counts = Counter(row["start_port"] for row in read_rows(data_dir, "road_routes"))
    del counts[None]
    n = counts.total()
    rows = sketches.approx_busiest_ports(spark, data_dir).collect()
    assert {port for port, k in counts.items() if k >= 0.005 * n} <= {
        r.start_port for r in rows
    }
    for port, estimate, n_total in rows:
        assert n_total == n and counts[port] >= 0.0025 * n
        assert abs(estimate - counts[port]) <= 0.0025 * n
