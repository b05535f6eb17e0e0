"""Ingestion jobs for delivered CSV files. Rejected data is written to ``quarantine/DATASET``."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
)

from quayside.cleaning import trade
from quayside.cleaning.audit import count_rows
from quayside.functions.expressions import explode_records, quoted, record
from quayside.functions.numbers import first_where
from quayside.functions.parsing import ISO_DATE_FORMATS, parse_date
from quayside.jobs.cleaning import (
    CleaningResult,
    clean_and_export,
    get_table_options,
    write_audit_log,
)
from quayside.operators.joins import salted_lookup_join, sparse_anti_join, union_all
from quayside.runtime import map_concurrently, run_concurrently
from quayside.sources import deliveries
from quayside.sources.csv_files import read_csv, read_exported_csv
from quayside.sources.deliveries import load_deliveries
from quayside.sources.extra_columns import infer_extra_column_types, cast_extra_columns
from quayside.sources.tables import (
    CANAL,
    RAW_TABLES,
    ROW_NO,
    TRADE,
    WATERWAY,
    TableSpec,
    load,
    create_small_df,
)
from quayside.sources.upserts import UpsertTable
from quayside.storage import (
    materialize,
    new_unique_path,
    read_table,
    temporary_stages,
    write_table,
)

INGESTION_SUMMARY_SCHEMA = (
    "dataset string, n_files bigint, rejected_files bigint, rejected_records bigint, "
    "raw_rows bigint, clean_rows bigint, null_cells bigint"
)
EXTRA_CELLS_SCHEMA = (
    "dataset string, file_id bigint, record_no bigint, column_name string, column_type string, "
    "text_value string, number_value double"
)
# Record lineage. Normalized headers have no spaces, so these cannot collide with extra columns.
LINEAGE_COLUMNS = {"file_id": "delivered file", "record_no": "delivered record"}


@dataclass(frozen=True)
class _IngestionResult:
    """Ingestion counts and the cleaning result for one dataset."""

    table: TableSpec
    counts: tuple[int, ...]
    outcome: CleaningResult


def import_csv(
    spark: SparkSession,
    path: str,
    table: TableSpec,
    data_dir: str,
    keep_extra: bool = False,
) -> DataFrame:
    """Import a source CSV file as the raw table that all other jobs and reports read.

    Raw data cannot be recomputed, so an existing table is never overwritten.
    """
    target_path = f"{data_dir}/{table.name}.parquet"
    with temporary_stages(spark):
        read_csv(spark, path, table, keep_extra).write.mode("errorifexists").parquet(
            target_path
        )
    return read_table(spark, target_path)


def load_dataset(
    deliveries_df: DataFrame,
    table: TableSpec,
    out_dir: str,
    optional_columns: Sequence[str] = (),
    keep_extra: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Parse a dataset's files once, then write and return its loaded and quarantine tables."""
    files_df = deliveries.get_table_files(deliveries_df, table)
    with temporary_stages(deliveries_df.sparkSession):
        records_df = materialize(
            deliveries.parse_records(files_df, table, optional_columns, keep_extra)
        )
        loaded_df = write_table(
            deliveries.accepted(records_df), f"{out_dir}/loaded/{table.name}"
        )
        quarantine_df = deliveries.quarantined(files_df, records_df)
        return loaded_df, write_table(
            quarantine_df, f"{out_dir}/quarantine/{table.name}"
        )


def csv_load_trade(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load trade files with differing headers into one typed table, preserving file order."""
    out_dir = out_dir or new_unique_path(spark, "trade-load")
    loaded_df, _ = load_dataset(
        load_deliveries(spark, data_dir), TRADE, out_dir, ["notes"]
    )
    return loaded_df


def csv_load_canal_strict(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    date_formats: Sequence[str] = ISO_DATE_FORMATS,
) -> DataFrame:
    """Load canal series with typed dates, rejecting an entire file if any date is unparseable.

    Returns the validation result for each file with a valid header.
    """
    out_dir = out_dir or new_unique_path(spark, "canal-load")
    files_df = deliveries.get_table_files(load_deliveries(spark, data_dir), CANAL)
    is_invalid_date = isnotnull("date") & isnull("day")
    with temporary_stages(spark):
        records_df = materialize(deliveries.parse_records(files_df, CANAL))
        parsed_date = parse_date(col("date"), date_formats)
        parsed_df = deliveries.accepted(records_df).withColumn("day", parsed_date)
        file_stats_df = parsed_df.groupBy("file_id").agg(
            count("*").alias("n_rows"),
            count_if(is_invalid_date).alias("bad_dates"),
            first_where(col("date"), is_invalid_date, "record_no").alias(
                "first_bad_date"
            ),
            bool_and(~is_invalid_date).alias("accepted"),
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
        )
        valid_headers_df = deliveries.select_first_parts(files_df).filter(
            col("status") == deliveries.STATUS_OK
        )
        validation_df = write_table(
            valid_headers_df.select("file_id")
            .join(file_stats_df, "file_id", "left")
            .fillna(0)
            .fillna(True),
            f"{out_dir}/verdicts/{CANAL.name}",
        )
        rejected_files_df = validation_df.filter(~col("accepted")).select(
            "file_id", lit("bad_date").alias("refusal")
        )
        loaded_df = salted_lookup_join(
            parsed_df, rejected_files_df, ["file_id"], "record_no", "left_anti"
        )
        loaded_df = loaded_df.withColumn("date", col("day")).drop("day")
        flagged_files_df = files_df.join(rejected_files_df, "file_id", "left")
        quarantine_df = deliveries.quarantined(
            flagged_files_df.withColumn("status", coalesce("refusal", "status")),
            records_df,
        )
        run_concurrently(
            spark,
            lambda: write_table(loaded_df, f"{out_dir}/loaded/{CANAL.name}"),
            lambda: write_table(quarantine_df, f"{out_dir}/quarantine/{CANAL.name}"),
        )
    return validation_df


def _ingest_and_clean(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    keep_extra: bool,
    years: Sequence[int] = trade.YEARS,
    date_formats: Sequence[str] = ISO_DATE_FORMATS,
) -> list[_IngestionResult]:
    def process_table(table: TableSpec) -> _IngestionResult:
        files_df = deliveries.select_first_parts(
            deliveries.get_table_files(deliveries_df, table)
        )
        loaded_df, quarantine_df = load_dataset(
            deliveries_df, table, out_dir, keep_extra=keep_extra
        )
        extra_columns = []
        if keep_extra:
            extra_columns = [
                col(name).alias(header) for name, header in LINEAGE_COLUMNS.items()
            ]
            extra_names = deliveries.get_extra_column_names(files_df, table.columns)
            extra_columns += cast_extra_columns(
                infer_extra_column_types(extra_names, loaded_df)
            )
        # Treat each canal file as a separate waterway.
        raw_df = loaded_df.withColumn(WATERWAY, col("file_id")).select(
            *table.columns, *extra_columns
        )
        options = get_table_options(table, years, date_formats)
        cleaning_result, file_counts, rejected_count = run_concurrently(
            spark,
            lambda: clean_and_export(raw_df, table, out_dir, read_back=True, **options),
            lambda: count_rows(
                files_df, rejected=col("status") != deliveries.STATUS_OK
            ),
            quarantine_df.filter(isnotnull("record_no")).count,
        )
        profile_counts = (
            cleaning_result.trail.found.n_rows,
            cleaning_result.profile.n_rows,
            cleaning_result.profile.null_cells,
        )
        return _IngestionResult(
            table, (*file_counts, rejected_count, *profile_counts), cleaning_result
        )

    with temporary_stages(spark):
        deliveries_df = deliveries.with_row_offsets(load_deliveries(spark, data_dir))
        results = map_concurrently(spark, process_table, RAW_TABLES)
    write_audit_log(
        spark, (result.outcome.trail for result in results), f"{out_dir}/etl_log"
    )
    return results


def etl_run_from_csv(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    keep_extra: bool = False,
    years: Sequence[int] = trade.YEARS,
    date_formats: Sequence[str] = ISO_DATE_FORMATS,
) -> DataFrame:
    """Run the cleaning job on delivered CSV files, and return ingestion counts per dataset.

    With ``keep_extra``, the cleaned tables also include lineage columns and undeclared columns.
    """
    out_dir = out_dir or new_unique_path(spark, "etl-from-csv")
    results = _ingest_and_clean(
        spark, data_dir, out_dir, keep_extra, years, date_formats
    )
    return create_small_df(
        spark,
        ((result.table.name, *result.counts) for result in results),
        INGESTION_SUMMARY_SCHEMA,
    )


def etl_keep_extra_columns(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean delivered files, keeping undeclared columns, and unpivot those from the CSV exports."""
    out_dir = out_dir or new_unique_path(spark, "etl-extra-columns")
    cell_dfs = [create_small_df(spark, [], EXTRA_CELLS_SCHEMA)]
    for result in _ingest_and_clean(spark, data_dir, out_dir, keep_extra=True):
        cleaned_df = result.outcome.rows.drop(ROW_NO)
        extra_dtypes = cleaned_df.dtypes[
            cleaned_df.columns.index(LINEAGE_COLUMNS["record_no"]) + 1 :
        ]
        if extra_dtypes:
            path = f"{out_dir}/{result.table.clean_name}"
            reloaded_df = read_exported_csv(spark, path, dict(cleaned_df.dtypes))
            cells = explode_records(
                _build_extra_cell(result.table, *column) for column in extra_dtypes
            )
            cell_dfs.append(reloaded_df.select(cells))
    return union_all(cell_dfs)


def _build_extra_cell(table: TableSpec, name: str, data_type: str) -> Column:
    value = col(quoted(name))
    is_string = data_type == "string"
    return record(
        dataset=table.name,
        **{field: col(header) for field, header in LINEAGE_COLUMNS.items()},
        column_name=name,
        column_type=data_type,
        text_value=lit(value if is_string else None).cast("string"),
        number_value=lit(None if is_string else value).cast("double"),
    )


def merge_trade(target: UpsertTable, records_df: DataFrame) -> DataFrame:
    """Upsert loaded trade records into the cleaned target table, and return the changed rows.

    The first record for each key is kept, so existing keys retain their values and the merge is
    idempotent. Existing rows have no ``file_id``, so they sort before any delivered record.
    """
    valid_df = records_df.filter(
        trade.rejection_reason(trade.is_invalid_value()).isNull()
    )
    changes_df = materialize(
        trade.changes(target.read(near=valid_df), valid_df, "file_id", "record_no")
    )
    if not changes_df.isEmpty():
        target.upsert(changes_df, target.version() + 1)
    return changes_df


def trade_merge_deliveries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge delivered trade files into the cleaned table, initializing it on the first run.

    Returns the merged table, with each row's change type for this run in ``change``.
    """
    out_dir = out_dir or new_unique_path(spark, "trade-merge")
    initial_df = trade.clean(load(spark, data_dir, TRADE)).drop(ROW_NO)
    target = UpsertTable(
        spark, f"{out_dir}/trade_merged", initial_df.schema, TRADE.key, trade.PAIR_KEY
    )
    _, (records_df, _) = run_concurrently(
        spark,
        lambda: target.replace(initial_df, version=0),
        lambda: load_dataset(load_deliveries(spark, data_dir), TRADE, out_dir),
    )
    # This snapshot is pinned to the existing versions, as the merge only appends a new one.
    snapshot_df = target.read()
    changes_df = merge_trade(target, records_df).select(*snapshot_df.columns, "change")
    unchanged_df = sparse_anti_join(
        snapshot_df, changes_df.filter(col("change") == "updated"), TRADE.key
    )
    return unchanged_df.withColumn("change", lit("unchanged")).unionByName(changes_df)
