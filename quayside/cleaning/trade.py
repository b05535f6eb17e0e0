"""Cleaning rules and country-pair metrics for bilateral trade flows."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from quayside.cleaning.audit import FILTERING, AuditTrail, RowCounter
from quayside.functions.expressions import quoted
from quayside.functions.labels import cut, case_when
from quayside.functions.numbers import (
    BILLION,
    all_not_null,
    first_where,
    round_half_even,
)
from quayside.operators.joins import salted_lookup_join, semi_join
from quayside.operators.rows import (
    dedup_first,
    fails_positive_check,
    has_non_positive,
    filter_positive_amounts,
    is_invalid_amount,
)
from quayside.sources.tables import ROW_NO, TRADE, load, find_stored_clean_path

VALUE_COLUMN = "trade_value_usd"
COUNTRY_COLUMNS = ("reporter", "partner")
PAIR_KEY = ("year", *COUNTRY_COLUMNS)
EXPORT = "Export"
IMPORT = "Import"

# Analysis period, and trade intensity bins in USD.
YEARS = (2021, 2022, 2023, 2024)
INTENSITY_EDGES = (0, 1e9, 10e9, 50e9, math.inf)
INTENSITY_LABELS = ("Faible", "Modéré", "Fort", "Très fort")

REJECTION_REASONS = ("value", "year", "self_trade")

# Each pivoted year adds two aggregates per row, so longer periods pivot only their latest years.
_MAX_PIVOT_YEARS = 8


def is_in_period(years: Sequence[int] = YEARS) -> Column:
    """Check whether the year is non-null and in ``years``."""
    return col("year").isNotNull() & col("year").isin(*years)


def is_self_trade() -> Column:
    """Check whether the reporter and partner ISO codes are non-null and equal."""
    return coalesce(col("reporter_iso") == col("partner_iso"), lit(False))


def is_invalid_value() -> Column:
    """Flag invalid values in incremental loads. Without table statistics, null is always invalid."""
    return is_invalid_amount(VALUE_COLUMN, drop_missing=True)


def rejection_reason(has_invalid_value: Column, years: Sequence[int] = YEARS) -> Column:
    """Return the first of ``REJECTION_REASONS`` that applies, or null for a valid row."""
    violations = (has_invalid_value, ~is_in_period(years), is_self_trade())
    return case_when(list(zip(violations, REJECTION_REASONS)))


def value_for_flow(flow: str) -> Column:
    """Return the trade value if the row matches ``flow``, otherwise null."""
    return when(col("flow") == flow, col(VALUE_COLUMN))


def trade_intensity() -> dict[str, Column]:
    """Return columns for the trade value in billions and its intensity category."""
    value = col(VALUE_COLUMN)
    return {
        "trade_value_billion": round_half_even(value / BILLION, 3),
        "trade_intensity": cut(value, INTENSITY_EDGES, INTENSITY_LABELS),
    }


def pair_metric_columns(exports: Column, imports: Column) -> dict[str, Column]:
    """Return columns for a country pair's trade balance and import share of total trade."""
    return {
        "trade_balance": round_half_even(exports - imports),
        "dependency_ratio": round_half_even(imports / (exports + imports + 1), 3),
    }


def add_trade_metrics(flows_df: DataFrame) -> DataFrame:
    """Add flow-level and pair-level metrics to valid, deduplicated flows.

    After deduplication a pair has one row per flow type, so window partitions stay small however
    often the pair was reported.
    """
    pair_window = Window.partitionBy(xxhash64(*COUNTRY_COLUMNS), *PAIR_KEY)
    has_trade = bool_or(col("flow").isin(EXPORT, IMPORT)).over(pair_window)
    is_valid_pair = has_trade & all_not_null("reporter", "partner")
    exports, imports = (
        zeroifnull(F.max(value_for_flow(f)).over(pair_window)) for f in (EXPORT, IMPORT)
    )
    pair_metrics = {
        name: when(is_valid_pair, m)
        for name, m in pair_metric_columns(exports, imports).items()
    }
    return flows_df.withColumns(pair_metrics).select(
        *flows_df.columns,
        *(column.alias(name) for name, column in trade_intensity().items()),
        *pair_metrics,
    )


def filter_valid_reports(
    raw: DataFrame, years: Sequence[int] = YEARS, drop_missing: bool | None = None
) -> DataFrame:
    """Keep rows that pass the value, year and self-trade checks, without deduplicating."""
    return filter_positive_amounts(raw, VALUE_COLUMN, drop_missing).filter(
        is_in_period(years) & ~is_self_trade()
    )


def load_valid_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid trade reports. A persisted clean table is not refiltered, whatever its years."""
    flows_df = load(spark, data_dir, TRADE)
    return (
        flows_df
        if find_stored_clean_path(spark, data_dir, TRADE)
        else filter_valid_reports(flows_df)
    )


def first_value_for_flow(flow: str) -> Column:
    """Aggregate to the value of a group's first report of ``flow``, the one ``clean`` keeps.

    Queries that need only values can use this instead of the clean table to avoid a shuffle.
    """
    return first_where(col(VALUE_COLUMN), col("flow") == flow, ROW_NO)


def deduplicate_reports(valid_df: DataFrame, years: Sequence[int] = YEARS) -> DataFrame:
    """Keep the first report per key, partitioned so that ``add_trade_metrics`` needs no shuffle.

    Exports and imports are pivoted into one row per country pair, so each task shuffles the
    country names once, along with its first report for each year and flow. All other reports are
    deduplicated beforehand and collected into the same row. ``years`` affects performance but not
    the result.
    """
    year = col("year")
    flow = col("flow")
    pivot_years = sorted(set(years))[-_MAX_PIVOT_YEARS:]
    is_pivoted = (
        is_in_period(pivot_years) & flow.isNotNull() & flow.isin(EXPORT, IMPORT)
    )
    report_struct = struct(
        *(quoted(name) for name in valid_df.columns if name not in COUNTRY_COLUMNS)
    )
    pivot_conditions = (
        (year == y) & (flow == f) for y in pivot_years for f in (EXPORT, IMPORT)
    )
    pivoted_reports = array_compact(
        array(
            *(
                first_where(report_struct, condition, ROW_NO)
                for condition in pivot_conditions
            )
        )
    )
    return (
        valid_df.filter(is_pivoted)
        .unionByName(dedup_first(valid_df.filter(~is_pivoted), TRADE.key, ROW_NO))
        .groupBy(*COUNTRY_COLUMNS)
        .agg(
            concat(
                pivoted_reports, collect_list(when(~is_pivoted, report_struct))
            ).alias("_reports")
        )
        .select(*COUNTRY_COLUMNS, inline("_reports"))
        .select(*map(quoted, valid_df.columns))
    )


def statistics(raw: DataFrame) -> dict[str, bool]:
    """Determine whether to drop null trade values, which applies if any value is non-positive."""
    return {"drop_missing": has_non_positive(raw, VALUE_COLUMN)}


def clean(
    raw: DataFrame, years: Sequence[int] = YEARS, drop_missing: bool | None = None
) -> DataFrame:
    """Drop invalid flows, keep the first report per key and add trade metrics."""
    return add_trade_metrics(
        deduplicate_reports(filter_valid_reports(raw, years, drop_missing), years)
    )


def rejected(raw: DataFrame) -> DataFrame:
    """Return the rows ``clean`` drops, with a ``reason`` and, for duplicates, ``kept_row_no``."""
    flagged_df = raw.withColumn(
        "reason", rejection_reason(fails_positive_check(raw, VALUE_COLUMN))
    )
    valid_df = flagged_df.filter(isnull("reason"))
    duplicate_keys_df = (
        valid_df.groupBy(*TRADE.key)
        .agg(F.min(ROW_NO).alias("kept_row_no"), F.count("*").alias("reports"))
        .filter(col("reports") > 1)
        .drop("reports")
    )
    duplicates_df = (
        salted_lookup_join(
            valid_df, duplicate_keys_df, TRADE.key, ROW_NO, "inner", nulls_equal=True
        )
        .filter(col(ROW_NO) > col("kept_row_no"))
        .withColumn("reason", lit("duplicate"))
    )
    return duplicates_df.unionByName(
        flagged_df.filter(isnotnull("reason")), allowMissingColumns=True
    )


def changes(
    existing_df: DataFrame, incoming_df: DataFrame, *order_by: Column | str
) -> DataFrame:
    """Return the rows to upsert when merging valid incoming reports into an existing clean table.

    Only pairs present in ``incoming_df`` are recomputed. Existing and incoming rows are
    deduplicated by key, keeping the first by ``order_by``. ``change`` is ``inserted`` where an
    incoming row is kept, and ``updated`` where an existing row's pair metrics changed.
    """
    affected_df = semi_join(existing_df, incoming_df, PAIR_KEY)
    pair_metrics = struct("trade_balance", "dependency_ratio")
    candidates_df = (
        affected_df.withColumn("_before", pair_metrics)
        .drop(
            "trade_value_billion",
            "trade_intensity",
            "trade_balance",
            "dependency_ratio",
        )
        .unionByName(incoming_df, allowMissingColumns=True)
    )
    previous_metrics = col("_before")
    change_type = when(previous_metrics.isNull(), "inserted").when(
        previous_metrics != pair_metrics, "updated"
    )
    merged_df = add_trade_metrics(dedup_first(candidates_df, TRADE.key, *order_by))
    return (
        merged_df.withColumn("change", change_type)
        .filter(isnotnull("change"))
        .drop("_before")
    )


def audit(
    count: RowCounter, drop_missing: bool, years: Sequence[int] = YEARS
) -> AuditTrail:
    """Count the rows removed by each successive rule, and report the years found and kept."""
    has_invalid_value = is_invalid_amount(VALUE_COLUMN, drop_missing)
    reason = rejection_reason(has_invalid_value, years)
    year = when(~has_invalid_value, col("year"))
    retained_years = array_compact(
        array(*(F.max(when(year == y, y)) for y in sorted(years)))
    )
    counts = count(
        F.min(year).alias("earliest"),
        F.max(year).alias("latest"),
        retained_years.alias("studied"),
        not_positive=col(VALUE_COLUMN) <= 0,
        **{f"by_{name}": reason == name for name in REJECTION_REASONS},
    )
    rows_after_value_filter = counts.n_rows - counts.by_value
    rows_after_year_filter = rows_after_value_filter - counts.by_year
    trail = AuditTrail("Trade", counts, rows_after_year_filter - counts.by_self_trade)
    trail.check(
        FILTERING,
        "values must be positive",
        counts.not_positive,
        rows_after_value_filter,
    )
    detail = (
        f"years found from {counts.earliest} to {counts.latest}; kept {counts.studied}"
    )
    trail.check(FILTERING, detail, counts.by_year, rows_after_year_filter)
    if counts.by_self_trade:
        detail = "reporter and partner must differ"
        trail.note(FILTERING, detail, counts.by_self_trade, trail.valid_rows)
    return trail
