"""Reports on canal traffic and disruptions. Rows without a valid date are excluded."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    isnotnull,
    lag,
    min_by,
    try_divide,
    try_sum,
    when,
)

from quayside.cleaning import load_clean
from quayside.cleaning.canal import (
    OUTLIER_Z_SCORE,
    ROLLING_WINDOW_ROWS,
    TOTAL_COLUMN,
    partition_by_waterway,
    is_normal,
    load_dated_reports,
    find_outliers,
    reconcile_totals,
    rounded_trend_columns,
    add_normal_mean,
)
from quayside.functions.expressions import explode_records, record
from quayside.functions.labels import map_values
from quayside.functions.numbers import first_where, relative_change
from quayside.operators.aggregates import (
    summarize_column,
    conditional_means,
    grouped_histogram,
)
from quayside.operators.inference import ALPHA, ttest_pooled
from quayside.operators.joins import asof_join_forward
from quayside.operators.series import Series
from quayside.sources.tables import CANAL, MARKERS, ROW_NO, WATERWAY, load

# Major disruptions, keyed by start month.
DISRUPTION_EVENTS = {
    date(2020, 4, 1): "COVID-19",
    date(2021, 3, 1): "Ever Given",
    date(2023, 12, 1): "Crise Houthi",
}


def _load_reconciled_series(spark: SparkSession, data_dir: str) -> Series:
    return reconcile_totals(partition_by_waterway(load_dated_reports(spark, data_dir)))


def canal_event_markers(
    spark: SparkSession, data_dir: str, markers: Mapping[date, str] = DISRUPTION_EVENTS
) -> DataFrame:
    """Return each waterway's first published report dated on or after each marker date."""
    report_date = col("date")
    matches = explode_records(
        record(
            marker_date=marker_date,
            label=label,
            matched_date=first_where(report_date, report_date >= marker_date, ROW_NO),
            total_transits=first_where(
                col(TOTAL_COLUMN), report_date >= marker_date, ROW_NO
            ),
        )
        for marker_date, label in markers.items()
    )
    return load_dated_reports(spark, data_dir).groupBy(WATERWAY).agg(matches)


def canal_marker_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each marker table event to its waterway's first report on or after the marker date."""
    markers_df = load(spark, data_dir, MARKERS)
    reports_df = load_dated_reports(spark, data_dir).select(
        WATERWAY, "date", ROW_NO, TOTAL_COLUMN
    )
    matched_df = asof_join_forward(
        markers_df, reports_df, WATERWAY, "marker_date", "date", ROW_NO, "marker_id"
    )
    return matched_df.select(
        *markers_df.columns,
        col("match.row_no").alias("matched_row_no"),
        col("match.date").alias("matched_date"),
        "match.total_transits",
    )


def canal_timeline(
    spark: SparkSession, data_dir: str, markers: Mapping[date, str] = DISRUPTION_EVENTS
) -> DataFrame:
    """Return each waterway's traffic time series with disruption labels and peak transits."""
    series_with_peak = partition_by_waterway(
        load_dated_reports(spark, data_dir)
    ).with_stats(peak_transits=F.max(TOTAL_COLUMN))
    marker = map_values(col("date"), markers).alias("marker")
    return series_with_peak.rows().select(
        ROW_NO, WATERWAY, "date", TOTAL_COLUMN, marker, "peak_transits"
    )


def canal_by_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean, min and max traffic and the spread around the mean per waterway and event type."""
    flagged_df = load_dated_reports(spark, data_dir).filter(isnotnull("event_flag"))
    mean_value = col("mean_value")
    min_value = col("min_value")
    max_value = col("max_value")
    return summarize_column(flagged_df, TOTAL_COLUMN, [WATERWAY, "event_flag"]).select(
        WATERWAY,
        "event_flag",
        "n_rows",
        mean_value.alias("mean_transits"),
        min_value.alias("min_transits"),
        max_value.alias("max_transits"),
        (mean_value - min_value).alias("spread_below"),
        (max_value - mean_value).alias("spread_above"),
    )


def canal_traffic_histograms(
    spark: SparkSession, data_dir: str, bins: int = 12
) -> DataFrame:
    """Compute a monthly traffic histogram per waterway, since pooling would mask their differences."""
    return grouped_histogram(
        load_dated_reports(spark, data_dir), WATERWAY, TOTAL_COLUMN, [bins]
    ).drop("bins")


def compute_crisis_impact(reports_df: DataFrame, *group_cols: str) -> DataFrame:
    """Compute mean traffic in normal and crisis months, and the percentage loss."""
    mean_exprs = conditional_means(
        TOTAL_COLUMN, {"normal_mean": is_normal(), "crisis_mean": ~is_normal()}
    )
    loss_ratio = try_divide(col("normal_mean") - col("crisis_mean"), "normal_mean")
    return (
        reports_df.groupBy(*group_cols)
        .agg(*mean_exprs)
        .withColumn("impact_pct", loss_ratio * 100)
    )


def canal_crisis_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each waterway's traffic loss in crisis months."""
    return compute_crisis_impact(load_dated_reports(spark, data_dir), WATERWAY)


def canal_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each waterway's mean traffic in normal months and during the Ever Given and Houthi crises."""
    event_flag = col("event_flag")
    conditions = {
        "normal_mean": is_normal(),
        "blockage_mean": event_flag == "Ever Given Blockage",
        "houthi_mean": event_flag == "Houthi Crisis",
    }
    by_waterway = load_dated_reports(spark, data_dir).groupBy(WATERWAY)
    return by_waterway.agg(
        count("*").alias("n_rows"), *conditional_means(TOTAL_COLUMN, conditions)
    )


def canal_outliers(
    spark: SparkSession, data_dir: str, threshold: float = OUTLIER_Z_SCORE
) -> DataFrame:
    """Return the months whose reconciled traffic is a z-score outlier for their waterway."""
    outliers_df = find_outliers(_load_reconciled_series(spark, data_dir), threshold)
    return outliers_df.select(
        ROW_NO, WATERWAY, "date", TOTAL_COLUMN, "event_flag", "z_score"
    )


def canal_crisis_ttest(
    spark: SparkSession, data_dir: str, alpha: float = ALPHA
) -> DataFrame:
    """Run a pooled t-test comparing traffic in normal and crisis months for each waterway."""
    reports_df = _load_reconciled_series(spark, data_dir).rows()
    return ttest_pooled(
        reports_df, TOTAL_COLUMN, is_normal(), [WATERWAY], alpha
    ).select(
        WATERWAY,
        col("n_a").alias("n_normal"),
        col("n_b").alias("n_crisis"),
        "t_stat",
        "p_value",
        "significant",
    )


def canal_network_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all waterways into one monthly series, using the first report per waterway and month.

    The final window is unpartitioned, but covers only one row per calendar month regardless of input size.
    """
    deduplicated_df = (
        load_clean(spark, data_dir, CANAL)
        .filter(isnotnull(TOTAL_COLUMN))
        .groupBy(WATERWAY, "year_month")
        .agg(
            min_by(TOTAL_COLUMN, ROW_NO).alias(TOTAL_COLUMN),
            min_by("is_crisis", ROW_NO).alias("is_crisis"),
        )
    )
    monthly_df = deduplicated_df.groupBy("year_month").agg(
        count("*").alias("n_waterways"),
        F.sum("is_crisis").alias("crisis_waterways"),
        try_sum(TOTAL_COLUMN).alias(TOTAL_COLUMN),
    )
    month_window = Window.orderBy("year_month")
    trend_columns = {
        "mom_change_pct": relative_change(
            col(TOTAL_COLUMN), lag(TOTAL_COLUMN).over(month_window)
        )
    }
    for name, window_size in ROLLING_WINDOW_ROWS.items():
        trend_columns[name] = avg(TOTAL_COLUMN).over(
            month_window.rowsBetween(1 - window_size, 0)
        )
    return monthly_df.withColumns(trend_columns).withColumns(rounded_trend_columns())


def canal_crisis_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each run of consecutive crisis reports, with transits lost relative to the normal mean.

    Runs are identified by grouping on the most recent preceding normal report (gaps and islands).
    """
    series = add_normal_mean(_load_reconciled_series(spark, data_dir))
    runs_df = series.with_max_before(
        "last_normal", when(is_normal(), col(ROW_NO))
    ).rows()
    lost_transits = count(TOTAL_COLUMN) * F.max("normal_mean") - F.sum(
        col(TOTAL_COLUMN).cast("double")
    )
    return (
        runs_df.filter(~is_normal())
        .groupBy(WATERWAY, "last_normal")
        .agg(
            F.min(ROW_NO).alias("first_row_no"),
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            count("*").alias("n_rows"),
            F.min(TOTAL_COLUMN).alias("min_transits"),
            lost_transits.alias("lost_transits"),
        )
        .drop("last_normal")
    )
