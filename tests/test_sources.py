"""Tests for table loading, CSV reads and writes, and UpsertTable."""

import csv
import io
import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when

from quayside.cleaning import load_clean
from quayside.functions.csv_text import split_fields
from quayside.functions.parsing import NULL_TOKENS
from quayside.jobs.intake import import_csv
from quayside.sources.csv_files import read_csv, read_exported_csv, write_csv
from quayside.sources.csv_records import read_records
from quayside.sources.tables import CANAL, ROUTES, load, create_small_df
from quayside.sources.upserts import (
    BUCKETS_SETTING,
    UpsertTable,
    list_superseded_versions,
)
from quayside.storage import get_shared_folder
from tests.support import (
    collect_column,
    read_csv_folder,
    collect_dicts,
    settings,
    list_shared_entries,
)

ROUTE_HEADER = "Risk Level, Start Port ,destination_city,notes,COUNTRY_ISO,Distance Km,duration_minutes"


def test_load_normalizes_column_names_and_casts_to_schema(spark, tmp_path):
    raw_columns = {
        "Risk Level": ["Low", None],
        "ROW_NO": pa.array([1, 2], pa.int32()),
        " Start Port": [7, 8],
        "destination_city": ["A", "B"],
        "Extra.Column": [0, 0],
        "country_iso": pa.nulls(2, pa.string()),
        "Distance Km": ["12.5", "12d"],
        "duration_minutes": [math.inf, 3.0],
    }
    data_dir = tmp_path / "[odd] {name}"
    data_dir.mkdir()
    pq.write_table(pa.table(raw_columns), data_dir / "road_routes.parquet")
    routes_df = load(spark, str(data_dir), ROUTES)
    assert dict(routes_df.dtypes) == ROUTES.columns
    assert routes_df.collect() == [
        (1, "7", "A", None, 12.5, None, "Low"),
        (2, "8", "B", None, None, 3, None),
    ]


@pytest.mark.parametrize(
    ("row_no", "failure"),
    [
        ([{"file": 1}], ValueError),
        (["first"], PySparkException),
        ([1, None], PySparkException),
    ],
)
def test_invalid_row_no_raises(spark, tmp_path, row_no, failure):
    null_columns = {name: pa.nulls(len(row_no), pa.string()) for name in ROUTES.columns}
    pq.write_table(
        pa.table(null_columns | {"row_no": row_no}), tmp_path / "routes_clean.parquet"
    )
    for loader in (load, load_clean):
        with pytest.raises(failure, match="row_no"):
            loader(spark, str(tmp_path), ROUTES).collect()


def test_read_csv_numbers_rows_in_file_order_across_partitions(spark, tmp_path):
    lines = [f'Low,"P, {i}",NA,,MAR,{i},?' for i in range(1, 3001)]
    path = tmp_path / "routes.csv"
    path.write_bytes(("\ufeff" + "\r\n".join([ROUTE_HEADER, *lines])).encode())
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "9000"}):
        routes_df = read_csv(spark, str(path), ROUTES)
    assert (
        collect_column(routes_df, "distance_km")
        == collect_column(routes_df, "row_no")
        == list(range(1, 3001))
    )
    assert tuple(routes_df.filter("row_no = 7").first()) == (
        7,
        "P, 7",
        None,
        "MAR",
        7,
        None,
        "Low",
    )


@pytest.mark.parametrize(
    "port", ["Pier", 'Q 12" pier', '"North\r\nPier"', '"left open']
)
def test_irregular_quotes_do_not_prevent_splitting_or_affect_other_rows(
    spark, tmp_path, port
):
    lines = [
        f"P,C,MAR,{i},9,High" + ("\n" if i % 1000 < 500 else "\r\n")
        for i in range(2000)
    ]
    lines[700] = f"{port},C,MAR,700,9,High\n"
    path = tmp_path / "a b%.csv"
    path.write_bytes((",".join(ROUTES.file_columns) + "\n" + "".join(lines)).encode())
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "5000"}):
        entries_before = list_shared_entries(spark)
        routes_df = read_csv(spark, str(path), ROUTES)
        staging_dirs = [
            Path(get_shared_folder(spark), name)
            for name in list_shared_entries(spark) - entries_before
        ]
    assert (
        max(len(list(staging_dir.glob("part-*"))) for staging_dir in staging_dirs) >= 8
    )
    assert collect_column(routes_df, "distance_km") == list(range(2000))
    assert set(collect_column(routes_df, "risk_level")) == {"High"}
    assert collect_column(routes_df, "start_port")[700] == (
        port[1:-1] if port.endswith('"') else port
    )


def test_read_records_handles_split_and_block_boundaries(spark, tiny_blocks, tmp_path):
    # Generate random fields from the characters that determine record boundaries.
    rng, buffer = random.Random(2), io.StringIO()
    tokens = ['"', ",", "\n", "\r\n", "a", ',"', "é"]
    values = ["".join(rng.choices(tokens, k=rng.randint(0, 4))) for _ in range(600)]
    records = [values[start : start + 2] for start in range(0, 600, 2)]
    for fields in records:
        csv.writer(
            buffer, lineterminator=rng.choice(["\n", "\r\n", "\n\r\n"])
        ).writerow(fields)
    (tmp_path / "_a.csv").write_bytes(buffer.getvalue().encode())
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        records_df = read_records(spark, {1: f"file:{tmp_path}/_a.csv"})
    assert collect_column(records_df, "record_no", "record_no") == list(range(300))
    assert (
        collect_column(
            records_df.withColumn("f", split_fields(col("record"))), "f", "record_no"
        )
        == records
    )


def test_read_csv_assigns_one_waterway_id_per_canal_file(spark, tmp_path):
    header = ",".join(CANAL.file_columns)
    (tmp_path / "a.csv").write_text(
        f'{header}\n2021-01-01,1,2,3.0,"Lock\nRepair"\nx,,,,Normal\n'
    )
    (tmp_path / "b.csv").write_text(f"{header}\n2021-01-01,4,5,9,Normal\n")
    canal_df = read_csv(spark, str(tmp_path), CANAL)
    assert collect_column(canal_df, "waterway_id") == [1, 1, 2]
    assert collect_column(canal_df, "total_transits") == [3, None, 9]
    assert collect_column(canal_df, "event_flag")[0] == "Lock\nRepair"


@pytest.mark.parametrize("port", ["A", '"A,\nB"'])
def test_short_records_are_padded_and_extra_fields_raise(spark, tmp_path, port):
    path = tmp_path / "routes.csv"
    path.write_text(f"{ROUTE_HEADER}\nLow,{port}\n")
    assert read_csv(spark, str(path), ROUTES).first().start_port == port.strip('"')
    path.write_text(f"{ROUTE_HEADER}\nLow,{port}\nLow,A,B,,MAR,1,234.5,60\n")
    with pytest.raises(PySparkException, match="more fields than its header: Low,A,B"):
        import_csv(spark, str(path), ROUTES, str(tmp_path / "data"))


def test_read_csv_raises_on_missing_required_columns(spark, tmp_path):
    (tmp_path / "a.csv").write_text("date,northbound\n")
    with pytest.raises(ValueError, match="southbound, total_transits, event_flag"):
        read_csv(spark, str(tmp_path), CANAL)


def test_csv_export_round_trips_strings_and_numbers(spark, tmp_path):
    # Random strings of the characters that CSV readers and writers treat specially.
    rng = random.Random(9)
    tokens = [
        '"',
        ",",
        "\\",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "#",
        "a",
        "é",
        "\ufeff",
        "'",
    ]
    tokens += ["\U0001f6a2", "\0", "\x1a", "\x85", "\u2028"]

    def random_string():
        return "".join(rng.choices(tokens, k=rng.randint(0, 5)))

    def random_double():
        return rng.random() * 10.0 ** rng.randint(-300, 300)

    rows = [(random_string(), i, random_double(), random_string()) for i in range(4000)]
    rows += [("NA", -1, None, None), (None, -2, 5e-324, "x" * 100_000)]
    df = create_small_df(
        spark, rows, "first string, row_no bigint, number double, last string"
    )
    write_csv(df, str(tmp_path))

    def get_row_no(row):
        return row[1]

    actual = read_exported_csv(spark, str(tmp_path), dict(df.dtypes)).collect()
    expected = [
        tuple(None if value in NULL_TOKENS else value for value in row) for row in rows
    ]
    assert sorted(actual, key=get_row_no) == sorted(expected, key=get_row_no)
    parsed_by_python = {
        int(r["row_no"]): (r["first"], r["last"]) for r in read_csv_folder(tmp_path)
    }
    assert parsed_by_python == {
        i: (first or "", last or "") for first, i, _, last in rows
    }


@pytest.fixture(params=[(), ("key",)], ids=["plain", "bucketed"])
def keyed(spark, tmp_path, request):
    def make_df(values_by_key):
        return create_small_df(spark, values_by_key.items(), "key string, value bigint")

    return (
        UpsertTable(
            spark, str(tmp_path), make_df({}).schema, ("key",), request.param, 2
        ),
        make_df,
    )


def test_upsert_keeps_latest_rows_across_compactions(keyed, tmp_path):
    table, make_df = keyed
    rng, expected = random.Random(1), {}
    assert collect_dicts(table.read()) == []
    for version, n_keys in enumerate([12, 2, 2, 2, 9, 2, 2]):
        batch = dict.fromkeys(rng.sample([None, *"abcdefghijk"], n_keys), version)
        table.upsert(make_df(batch), version)
        expected |= batch
        assert sorted(table.read().collect(), key=str) == sorted(
            make_df(expected).collect(), key=str
        )
    version_types = [path.suffix[1:] for path in sorted(tmp_path.iterdir())]
    assert version_types == [
        "snapshot",
        "changes",
        "changes",
        "folded",
        "changes",
        "snapshot",
        "changes",
    ]
    superseded = list_superseded_versions(table.spark, table.path)
    assert superseded == [f"file:{path}" for path in sorted(tmp_path.iterdir())[:5]]


def test_bucket_pruning_finds_row_after_bucket_count_changes(spark, tmp_path):
    df = spark.range(500).selectExpr("id AS key", "0L AS value")
    table = UpsertTable(spark, str(tmp_path), df.schema, ("key",), ("key",))
    table.upsert(df, 0)
    with settings(spark, {BUCKETS_SETTING: "7"}):
        table.upsert(df.filter("key % 2 = 0").selectExpr("key", "1L AS value"), 1)
    pruned_df = table.read(near=df.filter("key = 42"))
    assert len(pruned_df.inputFiles()) == 2 and pruned_df.count() < 100
    assert pruned_df.filter("key = 42").collect() == [(42, 1)]


def test_upsert_is_atomic_and_idempotent(keyed):
    table, make_df = keyed
    table.upsert(make_df({"a": 1}), 0)
    failing_expr = when(col("key") == "b", raise_error("stopped")).otherwise(
        col("value")
    )
    with pytest.raises(PySparkException):
        table.upsert(
            make_df({"a": 2, "b": 2}).repartition(2).withColumn("value", failing_expr),
            1,
        )
    assert (table.version(), dict(table.read().collect())) == (0, {"a": 1})
    table.upsert(make_df({"b": 3}), 1)
    table.upsert(make_df({"b": 4}), 1)
    assert dict(table.read().collect()) == {"a": 1, "b": 3}
