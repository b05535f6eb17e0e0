"""Helpers for building input tables and comparing results."""

from __future__ import annotations

import csv
import math
import os
import re
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from quayside import definitions
from quayside.functions.parsing import NULL_TOKENS
from quayside.sources.tables import CAPACITY, DELIVERIES, DEMAND, MARKERS, RAW_TABLES
from quayside.storage import get_shared_folder

TABLES = {table.name: table for table in (*RAW_TABLES, MARKERS, DELIVERIES)}
PLANNING_TABLES = {table.name: table for table in (DEMAND, CAPACITY)}
ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
}
CLEAN_STATEMENTS = {
    "logistics_index": "clean_logistics_index",
    "ports": "clean_ports",
    "trade_flows": "clean_trade",
    "canal_traffic": "clean_canal_traffic",
    "road_routes": "clean_routes",
}


def make_arrow_table(table_name, rows):
    """Build an input table. Omitted columns are null, except the first, which increments from 1."""
    columns = (TABLES | PLANNING_TABLES)[table_name].columns
    numbered_rows = [
        {next(iter(columns)): i, **row} for i, row in enumerate(rows, start=1)
    ]
    schema = pa.schema(
        [(column, ARROW_TYPES[data_type]) for column, data_type in columns.items()]
    )
    return pa.Table.from_pylist(numbered_rows, schema)


def write_tables(data_dir, **rows_by_table):
    """Write the input tables to a directory as Parquet. Unspecified tables are written empty."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for name in {*TABLES, *rows_by_table}:
        pq.write_table(
            make_arrow_table(name, rows_by_table.get(name, [])),
            f"{data_dir}/{name}.parquet",
        )
    return str(data_dir)


def read_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def read_csv_folder(folder):
    """Read the records of all CSV files in a folder using Python's ``csv`` module."""
    records = []
    for path in sorted(Path(folder).glob("*.csv")):
        with path.open(encoding="utf-8", newline="") as file:
            records += csv.DictReader(file)
    return records


def simulate_csv_round_trip(row):
    """Return the row as it would be read back from CSV, with null tokens replaced by None."""
    return {
        name: None if value in NULL_TOKENS else value for name, value in row.items()
    }


def run_reference_sql(data_dir, statement_name):
    """Run the named SQL statement in DuckDB against a data directory and return its rows."""
    with duckdb.connect() as conn:
        for table in TABLES:
            conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        result = conn.sql(definitions.statement(statement_name))
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def collect_dicts(df):
    return [row.asDict() for row in df.collect()]


def collect_column(df, column, order_by="row_no"):
    return [row[0] for row in df.orderBy(order_by).select(column).collect()]


def _values_equal(a, b):
    if isinstance(a, float) and isinstance(b, (int, float)):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def _sort_key(row):
    non_float_values = [
        repr(value) for value in row.values() if not isinstance(value, float)
    ]
    return non_float_values, [
        value for value in row.values() if isinstance(value, float)
    ]


def assert_same_rows(df, expected):
    """Assert that ``df`` has the expected rows and column order, ignoring row order."""
    actual = collect_dicts(df)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert list(actual_row) == list(expected_row)
        assert all(
            map(_values_equal, actual_row.values(), expected_row.values())
        ), f"{actual_row} is not {expected_row}"


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session config, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def list_shared_entries(spark):
    return set(os.listdir(get_shared_folder(spark)))


def get_final_plan(df):
    """Execute the query and return its final physical plan."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def track_rows_read(df, accumulator):
    """Return the same rows, adding the row count to ``accumulator`` on every scan."""

    def count_rows(batches):
        for batch in batches:
            accumulator.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema)


def measure_shuffle(df):
    """Return the rows and uncompressed bytes shuffled with automatic broadcast joins disabled."""
    spark = df.sparkSession
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        df.collect()
    plan = spark._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    stages = re.findall(
        r"ShuffleQueryStage.*sizeInBytes=(\S+) (\w+), rowCount=([\d.E+]+)", plan
    )
    assert stages
    bytes_per_unit = {"B": 1, "KiB": 2**10, "MiB": 2**20}
    n_bytes = sum(float(size) * bytes_per_unit[unit] for size, unit, _ in stages)
    return sum(float(n_rows) for _, _, n_rows in stages), n_bytes
