"""Tests for the output tables, profiles and audit logs of the cleaning and analysis jobs."""

import re
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import unhex

from quayside.jobs import analysis, cleaning
from quayside.plans import trade
from quayside.plans.countries import country_risk_profile
from quayside.plans.ports import ports_summary
from quayside.sources.csv_files import read_exported_csv
from quayside.sources.tables import RAW_TABLES, ROUTES, load
from tests.support import (
    CLEAN_STATEMENTS,
    simulate_csv_round_trip,
    assert_same_rows,
    run_reference_sql,
    track_rows_read,
    read_csv_folder,
    collect_dicts,
    write_tables,
)


def expected_profile(data_dir, table, n_columns):
    rows = [
        simulate_csv_round_trip(row)
        for row in run_reference_sql(data_dir, CLEAN_STATEMENTS[table.name])
    ]
    row_values = [tuple(row.values())[1:] for row in rows]
    return {
        "table_name": table.clean_name,
        "n_rows": len(row_values),
        "n_columns": n_columns,
        "null_cells": sum(row.count(None) for row in row_values),
        "duplicate_rows": len(row_values) - len(set(row_values)),
    }


def get_logged_steps(log, dataset):
    rows = sorted(
        (row for row in log if row["dataset"] == dataset), key=lambda row: row["step"]
    )
    assert [row["step"] for row in rows] == list(range(1, len(rows) + 1))
    return [
        (r["action"], r["affected"], r["lignes_avant"], r["lignes_apres"]) for r in rows
    ]


def make_info_step(action, affected=None):
    return action, affected, None, None


@pytest.mark.parametrize("table", RAW_TABLES, ids=lambda table: table.name)
def test_cleaning_job_returns_rows_and_writes_export_profile_and_log(
    spark, messy, tmp_path, table
):
    job_name = CLEAN_STATEMENTS[table.name]
    expected = run_reference_sql(messy, job_name)
    assert_same_rows(getattr(cleaning, job_name)(spark, messy, str(tmp_path)), expected)

    exported = read_csv_folder(tmp_path / table.clean_name)
    assert len(exported) == len(expected)
    assert list(exported[0]) == list(expected[0])[1:]
    before, after = read_csv_folder(tmp_path / "profiles" / table.clean_name)
    raw_profile = {
        row["table_name"]: row
        for row in run_reference_sql(messy, "quality_profile_raw")
    }[table.name]
    assert before == {key: str(value) for key, value in raw_profile.items()}
    assert int(after["n_rows"]) == len(expected)
    last_step = read_csv_folder(tmp_path / "logs" / table.clean_name)[-1]
    assert (last_step["action"], int(last_step["affected"])) == (
        "Export",
        len(expected),
    )


def test_etl_run_profiles_exported_tables(spark, data_dir, tmp_path):
    column_counts = (13, 15, 11, 14, 11)
    expected = [
        expected_profile(data_dir, *args) for args in zip(RAW_TABLES, column_counts)
    ]
    assert_same_rows(cleaning.etl_run(spark, data_dir, str(tmp_path)), expected)
    export_steps = [
        row
        for row in read_csv_folder(tmp_path / "etl_log")
        if row["action"] == "Export"
    ]
    assert [int(row["affected"]) for row in export_steps] == [
        row["n_rows"] for row in expected
    ]


def test_read_back_counts_round_trip_duplicates_in_single_scan(
    spark, tmp_path, monkeypatch
):
    cities = [
        None,
        None,
        "",
        "NA",
        " NA",
        "Kiel",
        "Kiel",
        "Kiel ",
        "Kiel\r",
        "Kiel\n",
        '"Kiel"',
    ]
    routes = [{"start_port": "P", "destination_city": city} for city in cities]
    raw_df = load(spark, write_tables(tmp_path, road_routes=routes), ROUTES)
    rows_read = spark.sparkContext.accumulator(0)
    monkeypatch.setattr(
        cleaning,
        "read_exported_csv",
        lambda *args: track_rows_read(read_exported_csv(*args), rows_read),
    )
    profile = cleaning.clean_and_export(
        raw_df, ROUTES, f"{tmp_path}/out", read_back=True
    ).profile
    assert (profile.n_rows, profile.duplicate_rows) == (9, 2)
    assert rows_read.value == 9


def test_keys_differing_only_in_invalid_utf8_read_back_as_duplicates(spark, tmp_path):
    # Synthetic hex-encoded city names, two of which end in an invalid UTF-8 byte.
    routes = [
        {"start_port": "P", "destination_city": city} for city in ("4BFE", "4BFF", "4B")
    ]
    raw_df = load(spark, write_tables(tmp_path, road_routes=routes), ROUTES)
    raw_df = raw_df.withColumn(
        "destination_city", unhex("destination_city").cast("string")
    )
    profile = cleaning.clean_and_export(
        raw_df, ROUTES, f"{tmp_path}/out", read_back=True
    ).profile
    assert (profile.n_rows, profile.duplicate_rows) == (3, 1)


def test_etl_run_temporarily_enables_shuffle_file_cleanup(spark, empty, monkeypatch):
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    conf_values = []
    clean_and_export = cleaning.clean_and_export

    def clean_and_export_spy(*args, **kwargs):
        conf_values.append(spark.conf.get(conf_key))
        return clean_and_export(*args, **kwargs)

    monkeypatch.setattr(cleaning, "clean_and_export", clean_and_export_spy)
    report = cleaning.etl_run(spark, empty).collect()
    assert [row.table_name for row in report] == [
        table.clean_name for table in RAW_TABLES
    ]
    assert (conf_values, spark.conf.get(conf_key)) == (
        ["true"] * len(RAW_TABLES),
        "false",
    )


def test_rerun_overwrites_output_and_reports_can_read_it(
    spark, sample, messy, tmp_path
):
    output_dir = str(tmp_path)
    cleaning.etl_run(spark, messy, output_dir)
    cleaning.etl_run(spark, sample, output_dir)
    n_ports = len(run_reference_sql(sample, "clean_ports"))
    assert len(read_csv_folder(tmp_path / "ports_clean")) == n_ports
    assert ports_summary(spark, output_dir).first().n_rows == n_ports
    assert_same_rows(
        country_risk_profile(spark, output_dir),
        run_reference_sql(sample, "country_risk_profile"),
    )


@pytest.mark.parametrize("job", [cleaning.etl_run, analysis.analysis_run])
def test_missing_required_column_fails_before_writing(spark, tmp_path, job):
    input_dir = write_tables(tmp_path / "in")
    path = f"{input_dir}/road_routes.parquet"
    pq.write_table(pq.read_table(path).drop_columns("distance_km"), path)
    with pytest.raises(
        ValueError, match="road_routes lacks required columns: distance_km"
    ):
        job(spark, input_dir, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_audit_log_counts_affected_rows_on_each_step_input(spark, tmp_path):
    trade_row = {
        "year": 2023,
        "reporter_iso": "A",
        "partner_iso": "B",
        "trade_value_usd": 1.0,
    }
    canal_row = {
        "waterway_id": 1,
        "date": "2021-01-01",
        "northbound": 0,
        "southbound": 0,
    }
    route_row = {"distance_km": 70.0, "duration_minutes": 60.0}
    input_dir = write_tables(
        tmp_path / "in",
        logistics_index=[
            {"lpi_score": 0.4},
            {"lpi_score": 5.7, "customs": 9.0},
            {"country": "B"},
        ],
        ports=[
            {"latitude": 91.0, "max_depth": "10"},
            {"max_depth": "13"},
            {"port_name": "B"},
        ],
        trade_flows=[
            trade_row,
            trade_row,
            {**trade_row, "trade_value_usd": 0.0, "year": 1999},
            {**trade_row, "trade_value_usd": None},
            {**trade_row, "year": None, "partner_iso": "A"},
            {**trade_row, "partner_iso": "A"},
        ],
        canal_traffic=[
            *[canal_row] * 10,
            {**canal_row, "northbound": 11, "total_transits": 0},
            {**canal_row, "date": "2021-02-30", "total_transits": 99},
        ],
        road_routes=[
            route_row,
            {**route_row, "duration_minutes": 0.0},
            {**route_row, "distance_km": -1.0},
            {},
        ],
    )
    log = collect_dicts(cleaning.etl_audit_log(spark, input_dir, str(tmp_path / "out")))

    enrichment_step = make_info_step("Enrichissement")
    assert get_logged_steps(log, "LPI") == [
        make_info_step("Colonnes"),
        *(make_info_step("Validation", n) for n in (2, 1, 0, 0, 0, 0, 0)),
        enrichment_step,
        ("Doublons", 1, 3, 2),
        make_info_step("Export", 2),
    ]
    assert get_logged_steps(log, "WPI") == [
        make_info_step("Coordonnées", 1),
        make_info_step("Imputation", 1),
        *[make_info_step("Encodage")] * 3,
        enrichment_step,
        ("Doublons", 1, 3, 2),
        make_info_step("Export", 2),
    ]
    assert get_logged_steps(log, "Trade") == [
        ("Filtrage", 1, 6, 4),
        ("Filtrage", 1, 6, 3),
        ("Filtrage", 1, 6, 2),
        enrichment_step,
        ("Doublons", 1, 6, 1),
        make_info_step("Export", 1),
    ]
    assert get_logged_steps(log, "Suez") == [
        ("Dates", 1, 12, 11),
        make_info_step("Correction", 1),
        make_info_step("Outliers", 1),
        enrichment_step,
        make_info_step("Export", 11),
    ]
    assert get_logged_steps(log, "Routes") == [
        ("Filtrage", 1, 4, 2),
        make_info_step("Correction", 1),
        enrichment_step,
        ("Doublons", 1, 4, 1),
        make_info_step("Export", 1),
    ]
    assert any("11.5" in row["detail"] for row in log if row["action"] == "Imputation")
    assert all(
        re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", row["timestamp"]) for row in log
    )
    assert len(read_csv_folder(tmp_path / "out" / "etl_log")) == len(log)


def test_custom_year_filter_applies_to_rows_and_audit_log(spark, tmp_path):
    flows = [{"year": year, "trade_value_usd": 1.0} for year in (2021, 2024, 2025)]
    input_dir = write_tables(tmp_path / "in", trade_flows=flows)
    rows = cleaning.clean_trade(spark, input_dir, str(tmp_path), years=[2025]).collect()
    assert [row.year for row in rows] == [2025]
    log = {
        row["action"]: row["affected"]
        for row in read_csv_folder(tmp_path / "logs/trade_clean")
    }
    assert (log["Filtrage"], log["Doublons"], log["Export"]) == ("2", "0", "1")


def test_trade_reports_keep_all_years_of_exported_clean_table(spark, tmp_path):
    export_row = {
        "reporter": "A",
        "partner": "B",
        "flow": "Export",
        "trade_value_usd": 5.0,
    }
    flows = [{**export_row, "year": year} for year in (2019, 2020, 2023)]
    output_dir = str(tmp_path / "out")
    cleaning.clean_trade(
        spark, write_tables(tmp_path, trade_flows=flows), output_dir, years=[2019, 2020]
    )
    for report in (
        trade.trade_pair_balance,
        trade.trade_growth,
        trade.trade_mirror_gaps,
    ):
        assert sorted(row.year for row in report(spark, output_dir).collect()) == [
            2019,
            2020,
        ]
    assert trade.top_partners_by_reporter(spark, output_dir).first().exports_usd == 10
    assert (
        trade.trade_centrality(spark, output_dir, year=2019, iterations=1).count() == 2
    )


def test_rows_with_recovered_dates_are_included_in_cleaning(spark, tmp_path):
    raw_dates = [
        "2021-01-01",
        "2021-02",
        "mars 2020",
        "01/03/2021",
        "2021-04-01 10:00:00",
        None,
    ]
    canal_rows = [
        {
            "waterway_id": 1,
            "date": raw_date,
            "total_transits": 10 * n,
            "event_flag": "Normal",
        }
        for n, raw_date in enumerate(raw_dates, start=1)
    ]
    input_dir = write_tables(tmp_path / "in", canal_traffic=canal_rows)
    output_dir = tmp_path / "out"
    rows = (
        cleaning.canal_recover_dates(spark, input_dir, str(output_dir))
        .orderBy("row_no")
        .collect()
    )
    assert [row[2:] for row in rows] == [
        (raw_dates[0], "yyyy-MM-dd", date(2021, 1, 1), 10, 10, 0.333),
        (raw_dates[1], "yyyy-MM", date(2021, 2, 1), 20, 15, 0.667),
        (raw_dates[2], None, None, None, None, None),
        (raw_dates[3], "MM/dd/yyyy", date(2021, 1, 3), 40, 23.3, 1.333),
        (raw_dates[4], "yyyy-MM-dd HH:mm:ss", date(2021, 4, 1), 50, 36.7, 1.667),
        (None, None, None, None, None, None),
    ]
    assert "2021-02-01" in [
        row["date"] for row in read_csv_folder(output_dir / "suez_clean")
    ]
    assert read_csv_folder(output_dir / "logs" / "suez_clean")[0]["affected"] == "2"


def test_observed_year_and_speed_ranges_are_reported_and_logged(spark, empty, tmp_path):
    flows = [
        (1999, 1.0),
        (2023, 1.0),
        (2023, 2.0),
        (None, 1.0),
        (2030, -1.0),
        (2022, None),
    ]
    routes = [
        (100.0, 60.0),
        (100.0, 10.0),
        (70.0, 0.0),
        (70.0, -60.0),
        (-5.0, 1.0),
        (9.0, None),
    ]
    input_dir = write_tables(
        tmp_path / "in",
        trade_flows=[{"year": year, "trade_value_usd": value} for year, value in flows],
        road_routes=[
            {"distance_km": km, "duration_minutes": minutes} for km, minutes in routes
        ],
    )
    assert cleaning.etl_observed_figures(spark, input_dir, str(tmp_path)).collect() == [
        ("year", "before", 3, 1999, 2023, [1999, 2023]),
        ("year", "after", 2, 2023, 2023, [2023]),
        ("speed_kmh", "before", 3, -70, 600, None),
        ("speed_kmh", "after", 4, 69.8, 100, None),
    ]
    log = read_csv_folder(tmp_path / "logs" / "observed_figures")
    assert [row["dataset"] for row in log] == ["Trade", "Trade", "Routes", "Routes"]
    details = " ".join(
        row.detail for row in cleaning.etl_audit_log(spark, input_dir).collect()
    )
    assert (
        "from 1999 to 2023; kept [2023]" in details
        and "from -70.0 to 600.0 km/h" in details
    )
    empty_stats = [
        row[2:] for row in cleaning.etl_observed_figures(spark, empty).collect()
    ]
    assert empty_stats == [(0, None, None, [])] * 2 + [(0, None, None, None)] * 2


def test_checks_without_violations_are_logged_as_validations(spark, empty):
    log = collect_dicts(cleaning.etl_audit_log(spark, empty))
    passed_step = make_info_step("Validation", 0)
    final_steps = [make_info_step("Doublons", 0), make_info_step("Export", 0)]
    assert get_logged_steps(log, "Trade") == [
        passed_step,
        passed_step,
        make_info_step("Enrichissement"),
        *final_steps,
    ]
    assert get_logged_steps(log, "Routes") == [
        passed_step,
        passed_step,
        make_info_step("Enrichissement"),
        *final_steps,
    ]
    assert get_logged_steps(log, "Suez")[:3] == [
        make_info_step("Dates", 0),
        passed_step,
        make_info_step("Outliers", 0),
    ]
    assert get_logged_steps(log, "WPI")[:2] == [
        make_info_step("Coordonnées", 0),
        passed_step,
    ]


def test_rejected_and_clean_trade_rows_reconcile_with_input(spark, data_dir):
    rejected = run_reference_sql(data_dir, "trade_rejected_rows")
    assert_same_rows(cleaning.trade_rejected_rows(spark, data_dir), rejected)
    all_row_nos = sorted(
        row["row_no"] for row in rejected + run_reference_sql(data_dir, "clean_trade")
    )
    assert all_row_nos == sorted(
        row["row_no"] for row in run_reference_sql(data_dir, "typed_trade")
    )


def test_ports_csv_round_trip_preserves_full_precision(spark, data_dir):
    expected = {
        row["row_no"]: simulate_csv_round_trip(row)
        for row in run_reference_sql(data_dir, "clean_ports")
    }
    actual = collect_dicts(cleaning.csv_export_round_trip(spark, data_dir))
    assert {row["row_no"]: row for row in actual} == expected


def test_refresh_dashboard_writes_parquet(spark, sample, tmp_path):
    analysis.refresh_dashboard(spark, sample, str(tmp_path))
    dashboard_df = spark.read.parquet(str(tmp_path / "risk_dashboard"))
    assert_same_rows(dashboard_df, run_reference_sql(sample, "risk_dashboard"))


def test_strict_analysis_fails_on_unparseable_date(spark, messy, tmp_path):
    with pytest.raises(PySparkException, match="Not a yyyy-MM-dd date"):
        analysis.analysis_run(spark, messy, str(tmp_path), strict_dates=True)
    assert not list(tmp_path.iterdir())


def test_analysis_run_writes_all_tables(spark, data_dir, tmp_path):
    manifest = collect_dicts(analysis.analysis_run(spark, data_dir, str(tmp_path)))
    assert len(manifest) == 23
    assert {row["figure"] for row in manifest} == {*range(1, 9), None}
    for row in manifest:
        name = row["table_name"]
        expected = (
            1 if name.endswith("test") else len(run_reference_sql(data_dir, name))
        )
        assert row["n_rows"] == pq.read_table(tmp_path / name).num_rows == expected
