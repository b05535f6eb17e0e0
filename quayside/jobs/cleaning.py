"""Cleaning jobs for a single dataset or for all five.

For a dataset whose ``clean_name`` is NAME, the output directory contains:

* ``NAME.parquet``: the typed, cleaned rows with ``row_no``, for downstream Spark jobs;
* ``NAME``: the same rows without ``row_no``, as CSV with a header, for other tools;
* ``profiles/NAME``: the data quality profile before and after cleaning.

The audit log is written to ``logs/NAME`` for a single dataset and to ``etl_log`` for a full run.
Columns not declared in the schema are dropped unless ``keep_extra`` is set.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, sort_array, when

from quayside.cleaning import (
    CLEANING_RULES,
    canal,
    clean_table,
    load_clean,
    routes,
    trade,
)
from quayside.cleaning.audit import (
    VALIDATION,
    AuditTrail,
    build_audit_log,
    count_and_profile,
    count_rows,
)
from quayside.functions.expressions import explode_records, record
from quayside.functions.parsing import ISO_DATE_FORMATS, detect_date_format
from quayside.operators.quality import quality_profile
from quayside.operators.rows import filter_positive_amounts
from quayside.runtime import map_concurrently, run_concurrently
from quayside.sources import tables
from quayside.sources.csv_files import is_lossless_read, read_exported_csv, write_csv
from quayside.sources.tables import RAW_TABLES, ROW_NO, TableSpec, load, create_small_df
from quayside.storage import (
    COMPACT_CODEC,
    materialize_result,
    new_unique_path,
    write_table,
)

PROFILE_SCHEMA = "table_name string, n_rows bigint, n_columns int, null_cells bigint, duplicate_rows bigint"
OBSERVED_STATS_SCHEMA = (
    "measure string, stage string, n_values bigint, min_value double, max_value double, "
    "years array<bigint>"
)
COMMON_DATE_FORMATS = ("yyyy-MM-dd", "yyyy-MM-dd HH:mm:ss", "yyyy-MM", "MM/dd/yyyy")


@dataclass(frozen=True)
class CleaningResult:
    """The stored rows, audit trail and post-cleaning quality profile of one dataset."""

    rows: DataFrame
    trail: AuditTrail
    profile: Row


def _export_and_profile(
    cleaned_df: DataFrame, table: TableSpec, out_dir: str, read_back: bool
) -> Row:
    """Export the cleaned rows to CSV and profile them, re-reading the CSV if ``read_back``."""
    spark = cleaned_df.sparkSession
    name = table.clean_name
    export_df = cleaned_df.drop(ROW_NO)
    path = f"{out_dir}/{name}"
    if read_back:
        write_csv(export_df, path)
        reloaded_df = read_exported_csv(spark, path, dict(export_df.dtypes))
        # Keys are unique after cleaning, so duplicates can only appear if the export alters a key.
        is_distinct = is_lossless_read(table.key) if table.key else False
        return quality_profile(reloaded_df, name, distinct=is_distinct).first()
    profile_df = quality_profile(export_df, name, distinct=bool(table.key))
    return run_concurrently(
        spark, profile_df.first, lambda: write_csv(export_df, path)
    )[0]


def clean_and_export(
    raw: DataFrame, table: TableSpec, out_dir: str, read_back: bool, **options: Any
) -> CleaningResult:
    """Clean a raw table once, then export, profile and audit the stored result.

    ``options`` are passed to both the table's cleaning rules and their audit.
    """
    spark = raw.sparkSession
    rules = CLEANING_RULES[table.name]
    options |= rules.statistics(raw)
    path = f"{out_dir}/{table.clean_name}.parquet"
    clean = partial(clean_table, raw, table, **options, **rules.storing)
    cleaned_df, trail = run_concurrently(
        spark,
        lambda: write_table(clean(), path, compression=COMPACT_CODEC),
        lambda: rules.audit(partial(count_and_profile, raw, table), **options),
    )
    clean_profile, _ = run_concurrently(
        spark,
        lambda: _export_and_profile(cleaned_df, table, out_dir, read_back),
        lambda: rules.review(trail, cleaned_df),
    )
    profiles_df = create_small_df(
        spark, [trail.found[: len(clean_profile)], clean_profile], PROFILE_SCHEMA
    )
    write_csv(profiles_df.coalesce(1), f"{out_dir}/profiles/{table.clean_name}")
    return CleaningResult(
        cleaned_df,
        trail.finish(table, _get_added_columns(raw, cleaned_df), clean_profile.n_rows),
        clean_profile,
    )


def _get_added_columns(raw: DataFrame, cleaned_df: DataFrame) -> list[str]:
    raw_columns = set(raw.columns)
    return [name for name in cleaned_df.columns if name not in raw_columns]


def get_table_options(
    table: TableSpec, years: Sequence[int], date_formats: Sequence[str]
) -> dict[str, Any]:
    """Return the run-level options that apply to the given table's cleaning rules."""
    options_by_table = {
        tables.TRADE.name: {"years": years},
        tables.CANAL.name: {"date_formats": date_formats},
    }
    return options_by_table.get(table.name, {})


def write_audit_log(
    spark: SparkSession, trails: Iterable[AuditTrail], path: str
) -> DataFrame:
    """Write the audit log (only a few dozen rows) as a single CSV file and return it."""
    log_df = build_audit_log(spark, trails)
    write_csv(log_df.coalesce(1), path)
    return log_df


def _clean_dataset(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    table: TableSpec,
    keep_extra: bool,
    **options: Any,
) -> DataFrame:
    out_dir = out_dir or new_unique_path(spark, table.clean_name)
    raw = load(spark, data_dir, table, keep_extra=keep_extra)
    result = clean_and_export(raw, table, out_dir, read_back=False, **options)
    write_audit_log(spark, [result.trail], f"{out_dir}/logs/{table.clean_name}")
    return result.rows


def clean_logistics_index(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    keep_extra: bool = False,
) -> DataFrame:
    """Clean the logistics index: clamp and rate the scores, and deduplicate by country."""
    return _clean_dataset(spark, data_dir, out_dir, tables.LOGISTICS, keep_extra)


def clean_ports(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    keep_extra: bool = False,
) -> DataFrame:
    """Clean ports: impute depths, encode facilities, add scores and deduplicate by port."""
    return _clean_dataset(spark, data_dir, out_dir, tables.PORTS, keep_extra)


def clean_trade(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    keep_extra: bool = False,
    years: Sequence[int] = trade.YEARS,
) -> DataFrame:
    """Clean trade flows: drop invalid and duplicate rows, and add intensity and pair metrics."""
    return _clean_dataset(
        spark, data_dir, out_dir, tables.TRADE, keep_extra, years=years
    )


def clean_canal_traffic(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    keep_extra: bool = False,
    date_formats: Sequence[str] = ISO_DATE_FORMATS,
) -> DataFrame:
    """Clean canal traffic: drop invalid dates, reconcile totals, add trend and crisis features."""
    return _clean_dataset(
        spark, data_dir, out_dir, tables.CANAL, keep_extra, date_formats=date_formats
    )


def clean_routes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    keep_extra: bool = False,
) -> DataFrame:
    """Clean routes: drop invalid distances, impute durations, add costs and deduplicate by leg."""
    return _clean_dataset(spark, data_dir, out_dir, tables.ROUTES, keep_extra)


def canal_recover_dates(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    date_formats: Sequence[str] = COMMON_DATE_FORMATS,
) -> DataFrame:
    """Clean canal traffic with multiple date formats, and report how each raw date was parsed."""
    cleaned_df = clean_canal_traffic(
        spark, data_dir, out_dir, date_formats=date_formats
    )
    raw_dates_df = load(spark, data_dir, tables.CANAL).select(
        ROW_NO,
        tables.WATERWAY,
        col("date").alias("date_text"),
        detect_date_format(col("date"), date_formats).alias("date_format"),
    )
    results_df = cleaned_df.select(
        ROW_NO, "date", canal.TOTAL_COLUMN, "rolling_3m", "transit_vs_normal"
    )
    return raw_dates_df.join(results_df, ROW_NO, "left")


def etl_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    keep_extra: bool = False,
    years: Sequence[int] = trade.YEARS,
    date_formats: Sequence[str] = ISO_DATE_FORMATS,
) -> DataFrame:
    """Clean all five datasets, write the audit log, and return quality profiles of the exports.

    All inputs are validated for required columns before any output is written.
    """
    out_dir = out_dir or new_unique_path(spark, "etl")
    load_raw = partial(load, spark, data_dir, keep_extra=keep_extra)
    raw_dfs = {
        t.name: df
        for t, df in zip(RAW_TABLES, map_concurrently(spark, load_raw, RAW_TABLES))
    }

    def process_table(table: TableSpec) -> CleaningResult:
        options = get_table_options(table, years, date_formats)
        return clean_and_export(
            raw_dfs[table.name], table, out_dir, read_back=True, **options
        )

    def run_pipeline() -> DataFrame:
        results = map_concurrently(spark, process_table, RAW_TABLES)
        write_audit_log(
            spark, (result.trail for result in results), f"{out_dir}/etl_log"
        )
        profiles = (result.profile for result in results)
        return create_small_df(spark, profiles, PROFILE_SCHEMA).coalesce(1)

    # This releases each table's shuffle files before its much larger CSV export is written.
    return materialize_result(spark, run_pipeline)


def etl_audit_log(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Dry-run the cleaning job: write the audit log of each step without writing any tables."""

    def audit_table(table: TableSpec) -> AuditTrail:
        raw = load(spark, data_dir, table)
        rules = CLEANING_RULES[table.name]
        statistics = rules.statistics(raw)
        trail = rules.audit(partial(count_rows, raw), **statistics)
        cleaned_df = rules.clean(raw, **statistics)
        rules.review(trail, cleaned_df)
        clean_count = cleaned_df.count() if table.key else trail.valid_rows
        return trail.finish(table, _get_added_columns(raw, cleaned_df), clean_count)

    out_dir = out_dir or new_unique_path(spark, "audit")
    return write_audit_log(
        spark, map_concurrently(spark, audit_table, RAW_TABLES), f"{out_dir}/etl_log"
    )


def etl_observed_figures(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    years: Sequence[int] = trade.YEARS,
) -> DataFrame:
    """Log the distinct trade years and the range of route speeds before and after cleaning."""

    def build_stats(measure: str, before: Column, after: Column) -> Column:
        return explode_records(
            record(
                measure=measure,
                stage=stage,
                n_values=count(value),
                min_value=F.min(value).cast("double"),
                max_value=F.max(value).cast("double"),
                years=sort_array(collect_set(value)) if measure == "year" else None,
            )
            for stage, value in {"before": before, "after": after}.items()
        )

    trade_df = filter_positive_amounts(
        load(spark, data_dir, tables.TRADE), trade.VALUE_COLUMN
    )
    routes_df = filter_positive_amounts(
        load(spark, data_dir, tables.ROUTES), routes.DISTANCE_COLUMN
    )
    year = col("year")
    final_speed = routes.speed_kmh(routes.impute_duration_minutes())
    year_stats, speed_stats = run_concurrently(
        spark,
        trade_df.agg(
            build_stats("year", year, when(trade.is_in_period(years), year))
        ).collect,
        routes_df.agg(
            build_stats("speed_kmh", routes.speed_kmh(), final_speed)
        ).collect,
    )
    trade_trail = AuditTrail("Trade")
    routes_trail = AuditTrail("Routes")
    for row in year_stats:
        trade_trail.note(VALIDATION, f"years {row.stage} cleaning: {row.years}")
    for row in speed_stats:
        speed_range = f"{row.min_value} to {row.max_value} km/h"
        routes_trail.note(VALIDATION, f"speeds {row.stage} cleaning: {speed_range}")
    out_dir = out_dir or new_unique_path(spark, "observed")
    write_audit_log(
        spark, [trade_trail, routes_trail], f"{out_dir}/logs/observed_figures"
    )
    return create_small_df(spark, [*year_stats, *speed_stats], OBSERVED_STATS_SCHEMA)


def trade_rejected_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine rejected trade rows with the reason and, for duplicates, the retained row."""
    out_dir = out_dir or new_unique_path(spark, "rejected")
    rejected_df = trade.rejected(load(spark, data_dir, tables.TRADE))
    return write_table(rejected_df, f"{out_dir}/quarantine/trade_rejected_rows")


def csv_export_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the cleaned ports to CSV, including ``row_no``, and read the export back."""
    path = f"{out_dir or new_unique_path(spark, 'export')}/ports_export"
    ports_df = load_clean(spark, data_dir, tables.PORTS)
    write_csv(ports_df, path)
    return read_exported_csv(spark, path, dict(ports_df.dtypes))
