"""Tests for shared intermediate storage, concurrent Spark actions and the CLI."""

import os
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException

from quayside.cli import discover_commands, main
from quayside.runtime import map_concurrently, get_or_compute, sharing_results
from quayside.storage import (
    SHARED_FOLDER_SETTING,
    IterationCheckpoint,
    materialize,
    materialize_result,
    get_shared_folder,
    temporary_stages,
)
from tests.support import read_csv_folder, list_shared_entries


def make_session_without_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf={}, sparkContext=context)


def test_materialize_writes_to_configured_folder(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get(SHARED_FOLDER_SETTING) in path for path in files
    )


def test_iteration_checkpoint_keeps_only_latest_state(spark):
    before = list_shared_entries(spark)
    checkpoint = IterationCheckpoint()
    df = spark.range(1)
    for _ in range(3):
        df = checkpoint.advance(df.selectExpr("id + 1 AS id"))
    assert df.first().id == 3
    assert len(list_shared_entries(spark) - before) == 1


def test_temporary_stages_cleans_up_only_its_own_stages_across_threads(spark):
    outer_df = materialize(spark.range(2))
    before = list_shared_entries(spark)
    with temporary_stages(spark):
        map_concurrently(spark, materialize, [outer_df, outer_df])
        assert len(list_shared_entries(spark) - before) == 2
    assert list_shared_entries(spark) == before
    assert outer_df.count() == 2


def test_materialize_result_keeps_result_and_deletes_intermediate_stages(spark):
    before = list_shared_entries(spark)
    result = materialize_result(
        spark, lambda: materialize(spark.range(3)).filter("id > 0")
    )
    assert len(list_shared_entries(spark) - before) == 1
    assert result.count() == 2


def test_results_are_cached_across_threads_only_within_context(spark):
    calls = []

    def get_cached(_):
        return get_or_compute("key", lambda: calls.append(1) or len(calls), keep=str)

    with sharing_results():
        assert map_concurrently(spark, get_cached, range(5)) == ["1"] * 5
    assert [get_cached(0), get_cached(0)] == [2, 3]


def test_shared_folder_falls_back_to_temp_dir_only_in_local_mode():
    assert os.path.isdir(
        get_shared_folder(make_session_without_checkpoint_dir("local[4]"))
    )
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(make_session_without_checkpoint_dir("yarn"))


def test_map_concurrently_preserves_order_and_propagates_exceptions(spark):
    assert map_concurrently(spark, lambda n: spark.range(n).count(), [3, 1, 2]) == [
        3,
        1,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, lambda n: 1 / n, [1, 0])


def test_list_command_shows_jobs_and_reports_but_not_helpers(capsys):
    main(["list"])
    commands = [line.split()[0] for line in capsys.readouterr().out.splitlines()]
    assert commands == list(discover_commands())
    assert {"etl_run", "riskiest_ports", "stream_clean_trade", "port_segments"} <= set(
        commands
    )
    assert not {"load_deliveries", "routes_with"} & set(commands)


def test_csv_is_imported_and_cleaned_and_reimport_fails(spark, tmp_path):
    csv_path = tmp_path / "legs.csv"
    data_dir = str(tmp_path / "data")
    out_dir = tmp_path / "out"
    header = "Start Port,Destination City,Country ISO,Distance KM,Duration Minutes,Risk Level"
    csv_path.write_text(
        f"{header}\nA,B,MAR,140,0,Low\nA,B,MAR,9,9,Low\nA,C,MAR,-1,9,Low\n"
    )
    main(["import", "road_routes", str(csv_path), data_dir])
    main(["run", "clean_routes", data_dir, "--out", str(out_dir)])
    (leg,) = read_csv_folder(out_dir / "routes_clean")
    assert (leg["duration_minutes"], leg["corridor"]) == ("120.0", "Moyen (100-500km)")
    with pytest.raises(AnalysisException, match="already exists"):
        main(["import", "road_routes", str(csv_path), data_dir])


def test_import_and_cleaning_preserve_extra_columns_and_monthly_dates(spark, tmp_path):
    csv_path = tmp_path / "canal.csv"
    data_dir = str(tmp_path / "data")
    out_dir = tmp_path / "out"
    csv_path.write_text(
        "Date,Northbound,Southbound,Total Transits,Event Flag,Net.Tons,Pilot,normal_mean,Quarter\n"
        '2021-03,4,5,9,Normal,1200,"Ames, J.",1.5,spring\n2021-04,5,6,11,Normal,1300,,,spring\n'
    )
    main(["import", "canal_traffic", str(csv_path), data_dir, "--keep-extra"])
    options = ["--set", "keep_extra=True", "--set", "date_formats=['yyyy-MM']"]
    main(["run", "clean_canal_traffic", data_dir, "--out", str(out_dir), *options])
    output_df = spark.read.parquet(str(out_dir / "suez_clean.parquet"))
    extra_dtypes = [
        ("net.tons", "bigint"),
        ("normal_mean", "double"),
        ("pilot", "string"),
    ]
    assert output_df.dtypes[-3:] == extra_dtypes
    columns = ("date", "quarter", "transit_vs_normal", *dict(extra_dtypes))
    assert sorted(
        [row[name] for name in columns]
        for row in read_csv_folder(out_dir / "suez_clean")
    ) == [
        ["2021-03-01", "1", "0.9", "1200", "1.5", "Ames, J."],
        ["2021-04-01", "2", "1.1", "1300", "", ""],
    ]


def test_report_accepts_parameters_and_writes_output(spark, sample, tmp_path):
    options = ["--set", "k=2", "--set", "reporter=Morocco", "--out", str(tmp_path)]
    main(["run", "top_partners", sample, *options])
    assert spark.read.parquet(str(tmp_path / "top_partners")).count() == 2


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (["nothing", "data"], "There is no nothing"),
        (["etl_run", "data"], "needs --out"),
        (["top_partners", "data", "--set", "colour=red"], "takes no colour"),
    ],
)
def test_invalid_arguments_exit_with_error_message(arguments, message):
    with pytest.raises(SystemExit, match=message):
        main(["run", *arguments])
