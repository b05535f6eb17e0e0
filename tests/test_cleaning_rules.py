"""Tests for the cleaning rules, using reference SQL and hand-computed expected values."""

import pytest
from pyspark.sql.functions import lit

from quayside.cleaning import CLEANING_RULES, load_clean
from quayside.sources.tables import (
    CANAL,
    LOGISTICS,
    PORTS,
    RAW_TABLES,
    ROUTES,
    TRADE,
    load,
)
from tests.support import (
    CLEAN_STATEMENTS,
    assert_same_rows,
    run_reference_sql,
    collect_column,
    write_tables,
)

parametrize_raw_tables = pytest.mark.parametrize(
    "table", RAW_TABLES, ids=lambda table: table.name
)


@pytest.fixture
def clean(spark, tmp_path_factory):
    def run(table, rows):
        input_dir = write_tables(tmp_path_factory.mktemp("case"), **{table.name: rows})
        return load_clean(spark, input_dir, table)

    return run


def flow(flow_type, value, **overrides):
    row = {
        "year": 2023,
        "reporter": "A",
        "partner": "B",
        "flow": flow_type,
        "trade_value_usd": value,
    }
    return {**row, **overrides}


def month(total, northbound=None, southbound=None, flag="Normal", waterway=1):
    return {
        "waterway_id": waterway,
        "date": "2021-11-01",
        "northbound": northbound,
        "southbound": southbound,
        "total_transits": total,
        "event_flag": flag,
    }


def legs(*km_and_minutes):
    return [
        {"destination_city": f"C{i}", "distance_km": km, "duration_minutes": minutes}
        for i, (km, minutes) in enumerate(km_and_minutes)
    ]


@parametrize_raw_tables
def test_clean_rows_match_reference_sql(spark, data_dir, table):
    expected = run_reference_sql(data_dir, CLEAN_STATEMENTS[table.name])
    assert_same_rows(load_clean(spark, data_dir, table), expected)


def test_waterways_spanning_multiple_blocks_match_reference_sql(
    spark, messy, tiny_blocks
):
    assert_same_rows(
        load_clean(spark, messy, CANAL), run_reference_sql(messy, "clean_canal_traffic")
    )


@parametrize_raw_tables
def test_extra_columns_are_preserved(spark, sample, table):
    raw_df = load(spark, sample, table).withColumn("source", lit("customs office"))
    assert CLEANING_RULES[table.name].clean(raw_df).first().source == "customs office"


def test_scores_are_clamped_and_bin_upper_bounds_are_inclusive(clean):
    scores = [0.4, 2.5, 3.0, 3.5, 4.0, 4.01, 5.7, None]
    df = clean(LOGISTICS, [{"country": str(s), "lpi_score": s} for s in scores])
    assert collect_column(df, "lpi_score") == [1, 2.5, 3.0, 3.5, 4.0, 4.01, 5, None]
    categories = [
        "Très faible",
        "Très faible",
        "Faible",
        "Moyen",
        "Bon",
        "Excellent",
        "Excellent",
        None,
    ]
    assert collect_column(df, "lpi_category") == categories


def test_resilience_score_is_weighted_average_of_four_dimensions(clean):
    scores = {
        "infrastructure": 4,
        "logistics_quality": 3,
        "timeliness": 3.6,
        "customs": 2.5,
    }
    df = clean(LOGISTICS, [scores, {**scores, "country": "B", "customs": None}])
    assert collect_column(df, "resilience_score") == [3.35, None]


def test_world_average_is_computed_before_deduplication(clean):
    scores = [("A", 2), ("A", 5), ("B", 3)]
    df = clean(
        LOGISTICS, [{"country": name, "lpi_score": score} for name, score in scores]
    )
    assert collect_column(df, "lpi_score") == [2, 3]
    assert collect_column(df, "above_world_avg") == [0, 0]


def test_score_equal_to_world_average_is_flagged_as_above(clean):
    df = clean(LOGISTICS, [{"country": str(i), "lpi_score": 3.1} for i in range(37)])
    assert set(collect_column(df, "above_world_avg")) == {1}


def test_missing_depths_are_imputed_with_median_before_scoring(clean):
    port_values = [("10", 0.5, "Yes"), ("20", 0, "yes"), ("unknown", 1, "\tYes")]
    df = clean(
        PORTS,
        [
            {
                "port_name": d,
                "max_depth": d,
                "congestion_index": c,
                "anchorage": a,
                "railway": a,
            }
            for d, c, a in port_values
        ],
    )
    assert collect_column(df, "max_depth") == [10, 20, 15]
    assert collect_column(df, "risk_score") == [0.5, 0, 0.7]
    assert collect_column(df, "risk_category") == ["Modéré", None, "Élevé"]
    assert collect_column(df, "infrastructure_score") == [0.6, 0.5, 0.725]


@pytest.mark.parametrize("depth", ["0", "unknown"])
def test_port_scores_are_null_when_max_depth_is_zero_or_missing(clean, depth):
    port = clean(PORTS, [{"max_depth": depth, "congestion_index": 0.5}]).first()
    assert (port.risk_score, port.infrastructure_score) == (None, None)


def test_null_amounts_are_dropped_only_if_any_amount_is_non_positive(clean):
    rows = [flow("Export", None), flow("Export", 9), flow("Import", 5)]
    assert collect_column(clean(TRADE, rows), "trade_value_usd") == [None, 5]
    assert collect_column(
        clean(TRADE, [*rows, flow("Import", -1)]), "trade_value_usd"
    ) == [9, 5]


def test_trade_balance_uses_first_of_duplicate_records(clean):
    df = clean(TRADE, [flow("Export", 100), flow("Export", 900), flow("Import", 50)])
    assert collect_column(df, "trade_balance") == [50, 50]
    assert collect_column(df, "dependency_ratio") == [0.331, 0.331]


def test_pair_metrics_require_both_countries_and_an_import_or_export(clean):
    rows = [
        flow("Import", 50),
        flow("Re-export", 7),
        flow("Re-export", 7, year=2022),
        flow("Export", 7, partner=None),
    ]
    df = clean(TRADE, rows)
    assert collect_column(df, "trade_balance") == [-50, -50, None, None]
    assert collect_column(df, "dependency_ratio") == [0.98, 0.98, None, None]


def test_self_trade_filter_drops_only_equal_non_null_iso_codes(clean):
    iso_pairs = [("A", "A"), ("A", None), (None, None)]
    rows = [flow(f"{a}{b}", 1, reporter_iso=a, partner_iso=b) for a, b in iso_pairs]
    assert collect_column(clean(TRADE, rows), "row_no") == [2, 3]


def test_single_mismatch_recomputes_all_totals_for_that_waterway_only(clean):
    within_tolerance = [(103, 50, 50), (125, 60, 60), (70, None, 30)]
    rows = [month(*row, waterway=1) for row in within_tolerance]
    rows += [month(*row, waterway=2) for row in [*within_tolerance, (96, 45, 45)]]
    assert collect_column(clean(CANAL, rows), "total_transits") == [
        103,
        125,
        70,
        100,
        120,
        None,
        90,
    ]


def test_trend_metrics_follow_row_order_and_handle_null_totals(clean):
    df = clean(CANAL, [month(total) for total in (100, 120, 90, None, 0, 10)])
    assert collect_column(df, "mom_change_pct") == [None, 0.2, -0.25, 0, -1, None]
    assert collect_column(df, "rolling_3m") == [100, 110, 103.3, 105, 45, 5]


def test_null_event_flag_is_treated_as_crisis(clean):
    df = clean(CANAL, [month(100), month(60, flag=None)])
    assert collect_column(df, "is_crisis") == [0, 1]
    assert collect_column(df, "transit_vs_normal") == [1, 0.6]
    first_row = df.first()
    assert (first_row.quarter, first_row.quarter_label, first_row.year_month) == (
        4,
        "Q4",
        "2021-11",
    )


def test_implausible_durations_are_recomputed(clean):
    df = clean(ROUTES, legs((140, 0), (140, None), (0.5, 60), (150.04, 60), (None, 0)))
    assert collect_column(df, "duration_minutes") == [120, None, 0, 60, 0]
    assert collect_column(df, "speed_kmh") == [70, None, None, 150, None]


def test_costs_round_half_to_even_and_corridor_upper_bounds_are_exclusive(clean):
    df = clean(ROUTES, legs(*((km, None) for km in (5, 99.9, 100, 500, None))))
    assert collect_column(df, "cost_estimate_usd") == [10, 210, 210, 1050, None]
    assert collect_column(df, "co2_kg") == [0.3, 6.2, 6.2, 31, None]
    corridors = [label.split()[0] for label in collect_column(df, "corridor")]
    assert corridors == ["Court", "Court", "Moyen", "Long", "Long"]
