"""Read and write CSV files with headers, using RFC 4180 quoting (no backslash escapes)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, raise_error, size, when

from quayside.functions.expressions import quoted
from quayside.functions.numbers import all_not_null
from quayside.functions.parsing import null_if_missing
from quayside.operators.joins import lookup_join
from quayside.sources import deliveries
from quayside.sources.csv_records import read_records
from quayside.sources.extra_columns import infer_extra_column_types, cast_extra_columns
from quayside.sources.tables import ROW_NO, WATERWAY, TableSpec
from quayside.storage import escape_glob, list_files, materialize

_CSV_OPTIONS = {"header": True, "quote": '"', "escape": '"', "encoding": "UTF-8"}
# Without charToEscapeQuoteEscaping, the reader treats NUL as an escape and drops it from quoted text.
_CSV_READ_OPTIONS = {
    **_CSV_OPTIONS,
    "charToEscapeQuoteEscaping": '"',
    "enforceSchema": False,
}

# Files with quoted line breaks are not splittable across tasks, so limit the size of exported files.
RECORDS_PER_FILE = 1_000_000


def write_csv(df: DataFrame, path: str) -> None:
    """Write a directory of CSV files, overwriting existing output. Nulls become empty fields."""
    df.write.mode("overwrite").options(
        **_CSV_OPTIONS,
        lineSep="\n",
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        maxRecordsPerFile=RECORDS_PER_FILE,
    ).csv(path)


def read_exported_csv(
    spark: SparkSession, path: str, column_types: Mapping[str, str]
) -> DataFrame:
    """Read the output of ``write_csv`` using the given column names and types.

    Values round-trip unchanged, except that empty strings and missing-value tokens become null.
    A header mismatch or malformed record fails the read.
    """
    schema = ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in column_types.items()
    )
    reader = spark.read.schema(schema).options(
        **_CSV_READ_OPTIONS, lineSep="\n", multiLine=True, mode="FAILFAST"
    )
    return _nullify_missing_values(reader.csv(escape_glob(path)))


def is_lossless_read(string_columns: Sequence[str]) -> Column:
    """Check per row that ``read_exported_csv`` is guaranteed to have preserved these columns.

    A null may have been a missing-value token, and a replacement character any invalid byte.
    """
    return all_not_null(*string_columns) & ~concat(*string_columns).contains(
        "\N{REPLACEMENT CHARACTER}"
    )


def _nullify_missing_values(df: DataFrame) -> DataFrame:
    string_columns = [name for name, data_type in df.dtypes if data_type == "string"]
    return df.withColumns(
        {name: null_if_missing(df[quoted(name)]) for name in string_columns}
    )


def read_csv(
    spark: SparkSession, path: str, table: TableSpec, keep_extra: bool = False
) -> DataFrame:
    """Read a source CSV file, or all non-empty files in a directory, as a raw table.

    Columns are matched by normalized name and rows are numbered in file order. Each canal file
    gets its own waterway ID, starting at 1. An invalid header or a record with too many fields
    fails the read. With ``keep_extra``, undeclared columns are appended with inferred types.
    """
    file_sizes = list_files(spark, path)
    paths = [
        file
        for file in file_sizes
        if file_sizes[file] and not file.endswith("/_SUCCESS")
    ]
    if not paths:
        raise ValueError(f"There is nothing to read in {path}.")
    records_df = read_records(spark, dict(enumerate(paths, start=1)))
    files_df = materialize(_build_file_metadata(records_df, table))
    for file in (
        files_df.filter(col("status") != deliveries.STATUS_OK)
        .orderBy("file_id")
        .take(1)
    ):
        missing_columns = ", ".join(
            name for name in table.columns if name in file.missing_columns
        )
        reason = (
            f"lacks required columns: {missing_columns}"
            if missing_columns
            else "has two columns of one name"
        )
        raise ValueError(f"{paths[file.file_id - 1]} {reason}")

    layout_columns = size("header").alias("width"), *deliveries.build_column_layout(
        table, (), keep_extra
    )
    layout_df = files_df.select("file_id", "rows_before", *layout_columns)
    fields_df = deliveries.with_fields(
        lookup_join(records_df.filter("record_no > 0"), layout_df, ["file_id"])
    )
    overlong_error = raise_error(
        concat(lit("A record has more fields than its header: "), "record")
    )
    row_no = when(col("overlong"), overlong_error).otherwise(
        col("rows_before") + col("record_no")
    )
    leading_columns = [row_no.alias(ROW_NO), col("file_id").alias(WATERWAY)]
    typed_df = deliveries.typed_records(
        fields_df, table, leading_columns, (), keep_extra
    )
    extra_types = (
        infer_extra_column_types(
            deliveries.get_extra_column_names(files_df, table.columns), typed_df
        )
        if keep_extra
        else {}
    )
    return typed_df.select(*table.columns, *cast_extra_columns(extra_types))


def _build_file_metadata(records_df: DataFrame, table: TableSpec) -> DataFrame:
    """Return one row per file with its validated header and the data row count of earlier files."""
    row_counts_df = records_df.groupBy("file_id").agg(
        F.max("record_no").alias("n_rows")
    )
    rows_before = F.sum("n_rows").over(Window.orderBy("file_id")) - col("n_rows")
    headers_df = records_df.filter("record_no = 0").select(
        "file_id", lit(table.name).alias("dataset"), col("record").alias("content")
    )
    return deliveries.check_headers(headers_df).join(
        row_counts_df.withColumn("rows_before", rows_before), "file_id"
    )
