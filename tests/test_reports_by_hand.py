"""Every descriptive report, checked against hand-computed results on a small synthetic dataset."""

from datetime import date

import pytest

from quayside.plans import (
    canal,
    countries,
    logistics,
    overview,
    ports,
    quality,
    repairs,
    trade,
)
from tests.support import write_tables

B = 1e9
JAN = date(2020, 1, 1)
APR = date(2020, 4, 1)
MAY = date(2020, 5, 1)
BLOCKAGE_MONTH = date(2021, 3, 1)
ISO3_BY_COUNTRY = {"Morocco": "MAR", "Spain": "ESP", "Chile": "CHL", "Peru": "PER"}


def table(columns, *rows):
    return [dict(zip(columns.split(), row)) for row in rows]


def flow(year, reporter, partner, flow_type, billions):
    return (
        year,
        reporter,
        partner,
        flow_type,
        ISO3_BY_COUNTRY[reporter],
        ISO3_BY_COUNTRY[partner],
        billions * B,
    )


@pytest.fixture(scope="module")
def world(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("world"),
        logistics_index=table(
            "country iso3 rank lpi_score timeliness customs infrastructure logistics_quality "
            "tracking_tracing",
            ("Morocco", "MAR", 7, 3, 2, 2, 2, 3, 3),
            ("Spain", "ESP", 2, 4, 5, 4, 4, 3, 1),
            ("Chile", "CHL", 9, 2, 2, 3, 3, 3, 2),
            ("Morocco", "MAR", 1, 6, 4),
        ),
        # The risk scores of the first four ports are 0.12, 0.84, 0.34 and 0.62.
        ports=table(
            "port_name country iso3 harbor_size max_depth congestion_index annual_teu_millions "
            "latitude longitude anchorage",
            ("Port of Tanger", "Morocco", "MAR", "VL", "20", 0.2, 8, 90, -180, "Yes"),
            ("Safi", "Morocco", "MAR", "S", "5", 0.9, 1, 95, 0, "yes"),
            ("Vigo", "Spain", "ESP", "L", "15", 0.4, 6, -91, 181, "Yes"),
            ("Arica", "Chile", "CHL", "XL", "10", 0.7, 3, None, -200),
            ("Vigo", "Spain", "ESP", "L", "unknown"),
        ),
        trade_flows=table(
            "year reporter partner flow reporter_iso partner_iso trade_value_usd",
            flow(2023, "Morocco", "Spain", "Export", 30),
            flow(2023, "Morocco", "Spain", "Import", 10),
            flow(2023, "Spain", "Morocco", "Import", 28),
            flow(2022, "Morocco", "Spain", "Export", 20),
            flow(2023, "Morocco", "Chile", "Export", 10),
            flow(2023, "Morocco", "Spain", "Export", 34),
            flow(2023, "Morocco", "Peru", "Import", 30),
            flow(999, "Spain", "Chile", "Export", 100),
            flow(2023, "Chile", "Chile", "Export", 2),
            flow(2023, "Spain", "Chile", "Export", 0),
        ),
        canal_traffic=table(
            "waterway_id date total_transits event_flag northbound southbound",
            (1, "2020-01-01", 100, "Normal"),
            (1, "2020-05-01", 60, "COVID-19"),
            (1, "2020-04-01", 80, "COVID-19"),
            (1, "2021-02-01", 120, "Normal"),
            (1, "2021-03-01", 70, "Ever Given Blockage"),
            (1, "2021-02-30", 500, "Normal"),
            (2, "2020-01-01", 10, "Normal", 4, 6),
            (2, "2020-01-15", 30, "Normal", 10, 10),
        ),
        canal_markers=table(
            "waterway_id marker_date", (1, APR), (2, JAN), (2, APR), (9, JAN), (1, None)
        ),
        road_routes=table(
            "start_port destination_city country_iso distance_km duration_minutes risk_level",
            ("Safi", "Fes", "MAR", 100, 100, "Low"),
            ("Port of Tanger", "Fes", "MAR", 300, 200, "High"),
            ("Vigo", "Fes", "ESP", 600, 400, "Medium"),
            ("Vigo", "Leon", "ESP", 200, 10, "low"),
            ("Safi", "Fes", "MAR", 100, 100, "Low"),
            ("Lima", "Leon", "PER", -40, 5),
        ),
    )


@pytest.fixture
def check(spark, world):
    """Return a helper that asserts a report's rows, optionally filtered and projected."""

    def assert_report_rows(report, *expected, where="true", columns="*", **options):
        actual = (
            report(spark, world, **options)
            .filter(where)
            .select(*columns.split())
            .collect()
        )
        assert len(actual) == len(expected)
        for row in expected:
            assert pytest.approx(row) in list(map(tuple, actual))

    return assert_report_rows


def test_logistics_rankings_and_summaries(check):
    leaders = (1, 4, "Morocco", 6, 3.75, True), (2, 2, "Spain", 4, 3.75, False)
    check(logistics.logistics_leaders, *leaders, k=2)
    check(logistics.logistics_summary, (4, 3.75, 2, 6, 3, 7))
    check(logistics.country_vs_world, ("timeliness", 2, 3.25, -1.25), where="gap < -1")


def test_correlations_use_pairwise_complete_rows(check):
    check(
        logistics.logistics_correlations,
        ("timeliness", "customs", 3, 3 / 12**0.5),
        ("timeliness", "infrastructure", 3, 3 / 12**0.5),
        ("timeliness", "logistics_quality", 3, None),
        ("timeliness", "tracking_tracing", 3, -3 / 12**0.5),
        ("timeliness", "timeliness", 4, 1),
        where="dimension_a = 'timeliness'",
    )


def test_depth_fit_returns_points_and_regression_line(check):
    points = [
        (1, "MAR", 3, 12.5),
        (2, "ESP", 4, 15),
        (3, "CHL", 2, 10),
        (4, "MAR", 6, 12.5),
    ]
    line = [
        ("line", i, None, 2 + 4 * i / 49, 11.5 + 4 / 7 * 4 * i / 49) for i in range(50)
    ]
    check(
        logistics.logistics_depth_fit, *(("point", *point) for point in points), *line
    )


def test_histograms(check):
    timeliness_bins = (
        ("high", 0, 4, 4.1, 1),
        ("high", 9, 4.9, 5, 1),
        ("low", 5, 2, 2.1, 2),
    )
    check(logistics.timeliness_histograms, *timeliness_bins, where="n > 0")
    check(ports.port_risk_histogram, (0, 0.12, 0.48, 2), (1, 0.48, 0.84, 2), bins=2)
    waterway_bins = (
        (1, 0, 60, 90, 3),
        (1, 1, 90, 120, 2),
        (2, 0, 10, 20, 1),
        (2, 1, 20, 30, 1),
    )
    check(canal.canal_traffic_histograms, *waterway_bins, bins=2)
    check(
        overview.overview_histograms,
        ("lpi_score", 2, 1, 4, 6, 2),
        ("congestion_index", 2, 1, 0.55, 0.9, 2),
        ("trade_value_usd", 2, 1, 50 * B, 100 * B, 1),
        ("total_transits", 2, 1, 65, 120, 4),
        ("distance_km", 2, 1, 280, 600, 2),
        where="bin = 1",
        bins=[2],
    )


def test_port_reports(check):
    sizes = (1, "VL", 1), (2, "L", 2), (3, "M", 0), (4, "S", 1)
    check(ports.port_size_counts, *sizes, columns="position harbor_size n_ports")
    check(ports.depth_by_country, (1, "Morocco", 2, 12.5), (2, "Spain", 2, 15), k=2)
    points = (1, None, -1), (2, "Safi", -1), (3, None, -1), (4, None, -1)
    check(ports.congestion_vs_volume, *points, columns="row_no label r", k=1)
    check(ports.congested_ports, (1, 2, "Safi", 0.9), (2, 4, "Arica", 0.7))
    check(ports.ports_summary, (5, 0.55, 2, 12.5))
    check(
        ports.riskiest_ports,
        (1, 2, "Safi (Morocco)", 0.84, True),
        (2, 4, "Arica (Chile)", 0.62, True),
        (3, 3, "Vigo (Spain)", 0.34, False),
        (4, 1, "Tanger (Morocco)", 0.12, False),
    )


def test_raw_trade_rankings_include_duplicates_and_invalid_rows(check):
    check(
        trade.top_exporters,
        (1, "Morocco", 0.074, "$0.07T"),
        (2, "Chile", 0.002, "$0.00T"),
        k=2,
    )
    check(trade.top_partners, (1, "Spain", 84), (2, "Chile", 10))
    check(trade.trade_summary, (10, 26.4, "Spain"))
    exports = (999, "Export", 0.1), (2022, "Export", 0.02), (2023, "Export", 0.076)
    check(trade.trade_by_year, *exports, (2023, "Import", 0.068))
    check(
        repairs.trade_revisions,
        (2023, "Morocco", "Spain", "Export", 2, 30 * B, 34 * B, 4 * B),
    )


def test_clean_trade_reports_use_first_valid_record(check):
    check(
        trade.trade_pair_balance,
        (2022, "Morocco", "Spain", 20 * B, 0, 20 * B, 0),
        (2023, "Morocco", "Spain", 30 * B, 10 * B, 20 * B, 0.25),
        (2023, "Morocco", "Chile", 10 * B, 0, 10 * B, 0),
        (2023, "Morocco", "Peru", 0, 30 * B, -30 * B, 1),
        (2023, "Spain", "Morocco", 0, 28 * B, -28 * B, 1),
    )
    partners = ("Morocco", 1, "Spain", 50 * B, 5 / 6), (
        "Morocco",
        2,
        "Chile",
        10 * B,
        1 / 6,
    )
    check(trade.top_partners_by_reporter, *partners)
    growth_row = ("Morocco", "Export", 2023, 40 * B, 20 * B, 1)
    check(trade.trade_growth, growth_row, where="growth IS NOT NULL")
    check(
        trade.trade_mirror_gaps,
        (2023, "Morocco", "Spain", 30 * B, 28 * B, -2 * B, "both"),
        (2023, "Morocco", "Chile", 10 * B, None, None, "exporter"),
        (2023, "Spain", "Morocco", None, 10 * B, None, "importer"),
        (2023, "Peru", "Morocco", None, 30 * B, None, "importer"),
        where="year = 2023",
    )


def test_markers_match_first_record_by_row_order_not_date(check):
    check(
        canal.canal_event_markers,
        (1, APR, "COVID-19", MAY, 60),
        (1, BLOCKAGE_MONTH, "Ever Given", BLOCKAGE_MONTH, 70),
        (1, date(2023, 12, 1), "Crise Houthi", None, None),
        where="waterway_id = 1",
    )
    unmatched = ((marker_id, None, None, None) for marker_id in (3, 4, 5))
    columns = "marker_id matched_row_no matched_date total_transits"
    check(
        canal.canal_marker_lookup,
        (1, 2, MAY, 60),
        (2, 7, JAN, 10),
        *unmatched,
        columns=columns
    )
    marker_rows = (3, 1, APR, 80, "COVID-19", 120), (
        5,
        1,
        BLOCKAGE_MONTH,
        70,
        "Ever Given",
        120,
    )
    check(canal.canal_timeline, *marker_rows, where="marker IS NOT NULL")


def test_crisis_metrics_use_normal_months_as_baseline(check):
    episodes = (1, 2, APR, MAY, 2, 60, 80), (
        1,
        5,
        BLOCKAGE_MONTH,
        BLOCKAGE_MONTH,
        1,
        70,
        40,
    )
    check(canal.canal_crisis_episodes, *episodes)
    check(canal.canal_crisis_impact, (1, 110, 70, 400 / 11), (2, 20, None, None))
    check(canal.canal_summary, (1, 5, 110, 70, None), (2, 2, 20, None, None))
    check(
        canal.canal_by_event,
        (1, "COVID-19", 2, 70, 60, 80, 10, 10),
        where="min_transits = 60",
    )
    check(
        canal.canal_outliers,
        (4, 34 / 464**0.5),
        columns="row_no z_score",
        threshold=1.5,
    )


def test_network_series_deduplicates_by_waterway_and_month(check):
    check(
        canal.canal_network_series,
        ("2020-01", 2, 0, 110, None, 110, 110),
        ("2020-04", 1, 1, 80, -0.2727, 95, 95),
        ("2020-05", 1, 1, 60, -0.25, 83.3, 83.3),
        ("2021-02", 1, 0, 120, 1, 86.7, 92.5),
        ("2021-03", 1, 1, 70, -0.4167, 83.3, 88),
    )


def test_country_reports(check):
    exposures = (2023, "Morocco", 2, 40 * B, 0.75, 0.25, 0.34), (
        2023,
        "Spain",
        1,
        28 * B,
        1,
        1,
        0.48,
    )
    check(countries.import_risk_exposure, *exposures)
    check(
        countries.country_risk_profile,
        ("MAR", "Morocco", 3, 2.25, 2, 0.48, 1, 60 * B, 40 * B, 2, 1),
        ("ESP", "Spain", 4, 4, 1, 0.34, 0, 0, 28 * B, 2, 0),
        ("CHL", "Chile", 2, 2.75, 1, 0.62, 0, 0, 0, 0, 0),
    )


def test_overview_reports(check):
    depths = ("max_depth", 4, 1, 12.5, 5, 20, 12.5)
    check(overview.numeric_column_summary, depths, where="measure = 'max_depth'")
    scores = ("lpi_score", "raw", 4, 4, 3.75, 2, 6), (
        "lpi_score",
        "clean",
        3,
        3,
        3,
        2,
        4,
    )
    check(overview.cleaning_effect, *scores, where="measure = 'lpi_score'")
    check(
        overview.risk_dashboard,
        ("lpi", 2, "Monde avg", 3.75),
        ("canal", 2, "En crise", 70),
        ("canal", 3, "Impact", -500 / 65),
        ("congestion", 2, "Arica", 0.7),
        ("partners", 2, "Chile", 10),
        ("risk", 2, "Arica (Chile)", 0.62),
        where="position = 2 OR label = 'Impact'",
    )


def test_counts_rule_violations_and_duplicates(check):
    check(
        quality.quality_rule_violations,
        ("logistics_index", "lpi_score_range", 1, 25),
        ("ports", "coordinates", 3, 60),
        ("ports", "depth_missing", 1, 20),
        ("trade_flows", "value_not_positive", 1, 10),
        ("trade_flows", "year_outside", 1, 10),
        ("trade_flows", "self_trade", 1, 10),
        ("canal_traffic", "date_invalid", 1, 12.5),
        ("canal_traffic", "total_mismatch", 1, 12.5),
        ("road_routes", "distance_not_positive", 1, 100 / 6),
        ("road_routes", "speed_implausible", 1, 100 / 6),
        where="violations > 0",
    )
    duplicates = ("ports", 5, 4, 1, 1, 2), ("road_routes", 6, 5, 1, 0, 2)
    check(quality.duplicate_key_counts, *duplicates, where="n_rows IN (5, 6)")
    check(
        quality.quality_profile_raw,
        ("road_routes", 6, 6, 1, 1),
        where="duplicate_rows > 0",
    )


def test_data_quality_detail_reports(check):
    problems = (2, "latitude"), (3, "both"), (4, "longitude")
    check(quality.ports_bad_coordinates, *problems, columns="row_no problem")
    check(
        quality.canal_calendar_check,
        (1, 6, 1, "2020-01", "2021-03", 10, 0, 1, False),
        (2, 2, 0, "2020-01", "2020-01", 0, 1, 0, False),
    )
    check(
        quality.category_values,
        ("ports", "anchorage", "Yes", 1, 2, 40),
        ("ports", "anchorage", "yes", 2, 1, 20),
        ("trade_flows", "year", "999", 1, 1, 10),
        ("trade_flows", "year", "2022", 2, 1, 10),
        ("trade_flows", "year", "2023", 3, 8, 80),
        where="column_name IN ('anchorage', 'year')",
    )
    check(
        repairs.repaired_values,
        ("logistics_index", 4, "clamped", "lpi_score", 6, 5),
        ("ports", 5, "median", "max_depth", None, 12.5),
        ("canal_traffic", 8, "reconciled", "total_transits", 30, 20),
        ("road_routes", 4, "typical_speed", "duration_minutes", 10, 171),
    )
    check(
        repairs.unmatched_keys,
        ("trade_flows", "partner_iso", "PER", "logistics_index", 1),
        ("road_routes", "country_iso", "PER", "logistics_index", 1),
        ("road_routes", "start_port", "Lima", "ports", 1),
        ("canal_markers", "waterway_id", "9", "canal_traffic", 1),
    )
