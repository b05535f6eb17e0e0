"""Parse raw CSV deliveries, stored as one row per file, each with its own header.

Spark's CSV reader applies one header to all files, so deliveries are parsed with regular
expression functions instead. Records are repartitioned before their fields are parsed, which
prevents one very large file from causing a straggler task.

When reading from a directory, a file too large for one row is split into parts. Each part repeats
the header, and ``records_before`` holds the number of data records in the preceding parts.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_position,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    floor,
    get,
    greatest,
    isnotnull,
    isnull,
    lit,
    map_filter,
    map_from_arrays,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
)

from quayside.functions.csv_text import split_fields, extract_first_record, records_of
from quayside.functions.expressions import string_array_literal
from quayside.functions.labels import map_values
from quayside.functions.parsing import normalize_name, null_if_missing, parse_as
from quayside.operators.running import with_running_total
from quayside.sources.csv_records import read_records
from quayside.sources.extra_columns import EXTRAS_COL
from quayside.sources.tables import (
    DELIVERIES,
    RAW_TABLES,
    ROW_NO,
    TableSpec,
    load,
    create_small_df,
)
from quayside.storage import (
    escape_glob,
    list_files,
    list_paths,
    materialize,
    materialize_result,
    ensure_readable_path,
)

STATUS_OK = "ok"
OVERLONG_RECORD = "overlong_record"

MAX_WHOLE_FILE_BYTES = 64 << 20
RECORDS_PER_PART = 50_000

_RECORDS_PER_SLICE = 1000
_ROW_NUMBERS_PER_FILE = 10**10


def _with_pushdown_barrier(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column via a generator so that predicate pushdown cannot duplicate it."""
    return df.withColumn(name, explode(array(expr)))


def check_headers(deliveries_df: DataFrame) -> DataFrame:
    """Validate each file's header, adding a normalized ``header``, ``missing_columns`` and ``status``."""
    columns_by_dataset = {
        table.name: string_array_literal(sorted(table.file_columns))
        for table in RAW_TABLES
    }
    required_columns = map_values(col("dataset"), columns_by_dataset)
    line = col("_line")
    header = col("header")
    empty_array = array().cast("array<string>")
    column_names = when(line == "", empty_array).otherwise(
        transform(split_fields(line), normalize_name)
    )
    status = (
        when(required_columns.isNull(), "unknown_dataset")
        .when(F.size(header) == 0, "empty")
        .when(F.size(array_distinct(header)) < F.size(header), "duplicate_column")
        .when(F.size("missing_columns") > 0, "missing_column")
        .otherwise(STATUS_OK)
    )
    header_lines_df = deliveries_df.withColumn(
        "_line", extract_first_record(col("content"))
    )
    return (
        _with_pushdown_barrier(header_lines_df, "header", column_names)
        .withColumn(
            "missing_columns",
            coalesce(array_except(required_columns, header), empty_array),
        )
        .withColumn("status", status)
        .drop("_line")
    )


def with_row_offsets(deliveries_df: DataFrame) -> DataFrame:
    """Add ``row_offset``, the start of a row number range reserved per file in delivery order."""
    ranked_df = with_running_total(
        deliveries_df.select("file_id").distinct(), [], ["file_id"], lit(1)
    )
    offset = (col("weight_before") * _ROW_NUMBERS_PER_FILE).alias("row_offset")
    return deliveries_df.join(
        materialize(ranked_df.select("file_id", offset)), "file_id"
    )


def select_first_parts(deliveries_df: DataFrame) -> DataFrame:
    """Return one row per file by keeping only its first part."""
    return deliveries_df.filter(_record_offset(deliveries_df) == 0)


def _record_offset(deliveries_df: DataFrame) -> Column:
    return (
        col("records_before") if "records_before" in deliveries_df.columns else lit(0)
    )


def split_records(
    files_df: DataFrame, *passthrough_columns: Column | str, header_row: bool = False
) -> DataFrame:
    """Explode validated files into one row per record, retaining ``passthrough_columns``.

    The output has ``file_id``, the header's ``width``, ``record_no``, the raw ``record``, its
    ``fields`` and an ``overlong`` flag. Data records are numbered from 1. ``header_row`` includes
    the header as record 0, so that files without data still produce a row.
    """
    record_offset = _record_offset(files_df).cast("bigint").alias("_before")
    contents_df = files_df.select(
        "file_id",
        F.size("header").alias("width"),
        *passthrough_columns,
        record_offset,
        "content",
    )
    position = col("_place")
    records_df = (
        contents_df.select(
            "*", posexplode(records_of(col("content"))).alias("_place", "record")
        )
        .filter((position > 0) | (lit(header_row) & (col("_before") == 0)))
        .withColumn("record_no", col("_before") + position)
        .drop("content", "_before", "_place")
    )
    repartitioned_df = records_df.repartition(
        "file_id", floor(col("record_no") / _RECORDS_PER_SLICE)
    )
    return with_fields(repartitioned_df)


def with_fields(records_df: DataFrame) -> DataFrame:
    """Split each ``record`` into ``fields``, flagging it ``overlong`` if their count exceeds ``width``."""
    fields_df = _with_pushdown_barrier(
        records_df, "fields", split_fields(col("record"))
    )
    return fields_df.withColumn("overlong", F.size("fields") > col("width"))


def padded_fields() -> Column:
    """Return a record's ``fields``, padded with nulls to the header width."""
    padding = array_repeat(lit(None).cast("string"), col("width") - F.size("fields"))
    return concat("fields", padding)


def get_table_files(deliveries_df: DataFrame, table: TableSpec) -> DataFrame:
    """Return the files delivered for ``table``, with their header validation results."""
    return check_headers(deliveries_df.filter(col("dataset") == table.name))


def parse_records(
    files_df: DataFrame,
    table: TableSpec,
    optional_columns: Sequence[str] = (),
    keep_extra: bool = False,
) -> DataFrame:
    """Parse the accepted files into typed records, matching each file's columns by name.

    ``optional_columns`` lists additional string columns, which are null for files that lack them.
    ``keep_extra`` collects all undeclared columns in ``extras``. Overlong records keep their raw
    text in ``rejected_text``; use ``accepted`` and ``quarantined`` to separate valid and rejected
    records. If the files have row offsets, a ``row_no`` column is added.
    """
    rejected_text = when(col("overlong"), col("record")).alias("rejected_text")
    passthrough_columns = build_column_layout(table, optional_columns, keep_extra)
    leading_columns = ["file_id", "record_no", rejected_text]
    if "row_offset" in files_df.columns:
        passthrough_columns.append(col("row_offset"))
        leading_columns.append((col("row_offset") + col("record_no")).alias(ROW_NO))
    records_df = split_records(
        files_df.filter(col("status") == STATUS_OK), *passthrough_columns
    )
    return typed_records(
        records_df, table, leading_columns, optional_columns, keep_extra
    )


def build_column_layout(
    table: TableSpec, optional_columns: Sequence[str], keep_extra: bool
) -> list[Column]:
    """Build the per-file layout that ``typed_records`` needs: the field index of each column."""
    column_names = string_array_literal([*table.file_columns, *optional_columns])
    field_indexes = transform(
        column_names, lambda name: array_position("header", name).cast("int") - 1
    )
    return [field_indexes.alias("places"), *([col("header")] if keep_extra else [])]


def typed_records(
    records_df: DataFrame,
    table: TableSpec,
    leading_columns: Sequence[Column | str],
    optional_columns: Sequence[str],
    keep_extra: bool,
) -> DataFrame:
    """Select ``leading_columns`` and the typed fields. Records must include their file's layout."""
    column_types = {**table.file_columns, **dict.fromkeys(optional_columns, "string")}
    # Extracting all cells in one expression keeps the generated code small enough for the JVM to compile.
    cells = transform("places", lambda index: null_if_missing(get("fields", index)))
    typed_columns = [
        parse_as(get("cells", index), data_type).alias(name)
        for index, (name, data_type) in enumerate(column_types.items())
    ]
    if keep_extra:
        fields = transform(
            "header", lambda _, index: null_if_missing(get("fields", index))
        )
        fields_by_name = map_from_arrays("header", fields)
        typed_columns.append(
            map_filter(fields_by_name, lambda name, _: ~name.isin(*column_types)).alias(
                EXTRAS_COL
            )
        )
    return records_df.withColumn("cells", cells).select(
        *leading_columns, *typed_columns
    )


def get_extra_column_names(
    files_df: DataFrame, known_columns: Iterable[str]
) -> DataFrame:
    """Return each non-empty header ``name`` in the accepted files that is not in ``known_columns``."""
    names_df = files_df.filter(col("status") == STATUS_OK).select(
        explode("header").alias("name")
    )
    return names_df.filter(~col("name").isin("", *known_columns))


def accepted(records_df: DataFrame) -> DataFrame:
    """Return the parsed records that are valid for loading."""
    return records_df.filter(isnull("rejected_text")).drop("rejected_text")


def quarantined(files_df: DataFrame, records_df: DataFrame) -> DataFrame:
    """Return rejected files and overlong records, each with its ``reason`` and raw ``text``."""
    rejected_records_df = records_df.filter(isnotnull("rejected_text")).select(
        "file_id",
        "record_no",
        lit(OVERLONG_RECORD).alias("reason"),
        col("rejected_text").alias("text"),
    )
    rejected_files_df = files_df.filter(col("status") != STATUS_OK).select(
        "file_id", col("status").alias("reason"), col("content").alias("text")
    )
    return rejected_records_df.unionByName(rejected_files_df, allowMissingColumns=True)


def read_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read every file under ``folder/DATASET`` as a delivery, assigning IDs in path order.

    Files are included regardless of name or size. Only Parquet table directories are skipped.
    """
    file_entries = [
        (subfolder.rpartition("/")[2], path, size)
        for subfolder in list_paths(spark, folder, "*")
        if not subfolder.endswith(".parquet")
        for path, size in list_files(spark, subfolder).items()
        if path != subfolder
    ]
    if not file_entries:
        raise ValueError(
            f"{folder} holds neither {DELIVERIES.name}.parquet nor folders of files."
        )
    small_files, large_files = {}, {}
    for file_id, (_, path, size) in enumerate(file_entries, start=1):
        if size:
            (large_files if size > MAX_WHOLE_FILE_BYTES else small_files)[
                file_id
            ] = path
    contents_df = create_small_df(
        spark, [], "file_id long, content string, records_before long"
    )
    if small_files:
        contents_df = contents_df.unionByName(
            _read_whole_files(spark, small_files), allowMissingColumns=True
        )
    if large_files:
        contents_df = contents_df.unionByName(_read_files_in_parts(spark, large_files))
    datasets = enumerate((dataset for dataset, _, _ in file_entries), start=1)
    return (
        create_small_df(spark, datasets, "file_id long, dataset string")
        .join(contents_df, "file_id", "left")
        .fillna({"content": "", "records_before": 0})
    )


def _read_whole_files(spark: SparkSession, paths_by_id: Mapping[int, str]) -> DataFrame:
    readable_paths = {
        file_id: ensure_readable_path(spark, path)
        for file_id, path in paths_by_id.items()
    }
    files_df = spark.read.format("binaryFile").load(
        list(map(escape_glob, readable_paths.values()))
    )
    file_ids_df = create_small_df(
        spark, readable_paths.items(), "file_id long, path string"
    )
    return files_df.join(file_ids_df, "path").select(
        "file_id", col("content").cast("string")
    )


def _read_files_in_parts(
    spark: SparkSession, paths_by_id: Mapping[int, str]
) -> DataFrame:
    records_df = read_records(spark, paths_by_id)
    part_index = floor(greatest(col("record_no") - 1, lit(0)) / RECORDS_PER_PART)
    data_record = when(col("record_no") > 0, struct("record_no", "record"))
    parts_df = records_df.groupBy(
        "file_id", (part_index * RECORDS_PER_PART).alias("records_before")
    ).agg(sort_array(collect_list(data_record))["record"].alias("data"))
    content = concat_ws("\r\n", "record", "data").alias("content")
    parts_with_header_df = parts_df.join(records_df.filter("record_no = 0"), "file_id")
    return parts_with_header_df.select("file_id", content, "records_before")


def load_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the deliveries table from ``data_dir``, falling back to the files in its subdirectories."""
    if list_paths(spark, data_dir, f"{DELIVERIES.name}.parquet"):
        return load(spark, data_dir, DELIVERIES)
    return materialize_result(spark, lambda: read_folder(spark, data_dir))
