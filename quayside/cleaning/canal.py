"""Cleaning rules and time series features for monthly canal traffic, partitioned by waterway."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    isnotnull,
    try_add,
    try_divide,
    try_subtract,
    when,
)

from quayside.cleaning.audit import CORRECTION, DATES, OUTLIERS, AuditTrail, RowCounter
from quayside.functions.labels import calendar_columns
from quayside.functions.numbers import to_indicator, round_half_even
from quayside.functions.parsing import ISO_DATE_FORMATS, parse_date
from quayside.operators.series import Series
from quayside.sources.tables import CANAL, ROW_NO, WATERWAY, load

TOTAL_COLUMN = "total_transits"
NORMAL_STATUS = "Normal"

# Maximum allowed difference between a total and its directional sum (in transits), the z-score
# threshold for outliers, and the rolling window sizes (in rows).
TOTAL_TOLERANCE = 5
OUTLIER_Z_SCORE = 3
ROLLING_WINDOW_ROWS = {"rolling_3m": 3, "rolling_12m": 12}


def filter_valid_dates(
    raw: DataFrame, date_formats: Sequence[str] = ISO_DATE_FORMATS
) -> DataFrame:
    """Parse ``date`` with the given formats and drop rows without a valid date."""
    parsed_df = raw.withColumn("date", parse_date(col("date"), date_formats))
    return parsed_df.filter(isnotnull("date"))


def load_dated_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the canal reports that have a valid date, without reconciling their totals."""
    return filter_valid_dates(load(spark, data_dir, CANAL))


def partition_by_waterway(reports_df: DataFrame) -> Series:
    """Partition reports into one series per waterway, in publication order."""
    return Series.of(reports_df, WATERWAY, ROW_NO)


def is_normal() -> Column:
    """Check whether ``event_flag`` is exactly ``Normal``. Any other month counts as a crisis."""
    return col("event_flag").eqNullSafe(NORMAL_STATUS)


def sum_directional_transits() -> Column:
    """Return northbound plus southbound transits, or null if either is null."""
    return try_add("northbound", "southbound")


def total_mismatch(tolerance: int = TOTAL_TOLERANCE) -> Column:
    """Check whether the total differs from the directional sum by more than ``tolerance``."""
    return ~try_subtract(sum_directional_transits(), TOTAL_COLUMN).between(
        -tolerance, tolerance
    )


def reconcile_totals(series: Series, tolerance: int = TOTAL_TOLERANCE) -> Series:
    """Replace all of a waterway's totals with directional sums if any total is a mismatch."""
    flagged_series = series.with_stats(_distrusted=bool_or(total_mismatch(tolerance)))
    reconciled_total = when(col("_distrusted"), sum_directional_transits()).otherwise(
        col(TOTAL_COLUMN)
    )
    return flagged_series.with_columns(total_transits=reconciled_total).drop(
        "_distrusted"
    )


def rounded_trend_columns() -> dict[str, Column]:
    """Return the month-over-month change and rolling means, rounded to output precision."""
    rolling_means = {
        name: round_half_even(col(name), 1) for name in ROLLING_WINDOW_ROWS
    }
    return {
        "mom_change_pct": round_half_even(col("mom_change_pct"), 4),
        **rolling_means,
    }


def add_trend_columns(series: Series) -> Series:
    """Add the fractional change from the previous report and the rolling means."""
    trend_series = series.with_change(
        "mom_change_pct", TOTAL_COLUMN
    ).with_rolling_means(TOTAL_COLUMN, ROLLING_WINDOW_ROWS)
    return trend_series.with_columns(**rounded_trend_columns())


def add_normal_mean(series: Series) -> Series:
    """Add ``normal_mean``, the waterway's mean traffic over non-crisis months."""
    return series.with_stats(normal_mean=avg(when(is_normal(), col(TOTAL_COLUMN))))


def find_outliers(series: Series, threshold: float = OUTLIER_Z_SCORE) -> DataFrame:
    """Return reports whose absolute ``z_score`` within their waterway exceeds the threshold."""
    return (
        series.with_z_score("z_score", TOTAL_COLUMN)
        .rows()
        .filter(F.abs("z_score") > threshold)
    )


def clean(raw: DataFrame, date_formats: Sequence[str] = ISO_DATE_FORMATS) -> DataFrame:
    """Drop invalid dates, reconcile totals and add calendar, trend and crisis features."""
    series = reconcile_totals(
        partition_by_waterway(filter_valid_dates(raw, date_formats))
    )
    calendar_features = [
        column.alias(name) for name, column in calendar_columns(col("date")).items()
    ]
    ratio_to_normal = round_half_even(try_divide(TOTAL_COLUMN, "normal_mean"), 3)
    return (
        add_trend_columns(add_normal_mean(series))
        .rows()
        .select(
            *raw.columns,
            *calendar_features,
            "mom_change_pct",
            *ROLLING_WINDOW_ROWS,
            to_indicator(~is_normal()).alias("is_crisis"),
            ratio_to_normal.alias("transit_vs_normal"),
        )
    )


def audit(
    count: RowCounter, date_formats: Sequence[str] = ISO_DATE_FORMATS
) -> AuditTrail:
    """Count invalid dates and inconsistent totals."""
    has_valid_date = parse_date(col("date"), date_formats).isNotNull()
    counts = count(dated=has_valid_date, mismatched=total_mismatch() & has_valid_date)
    trail = AuditTrail("Suez", counts, counts.dated)
    detail = f"dates must be real days written {' or '.join(date_formats)}"
    trail.note(DATES, detail, counts.n_rows - counts.dated, counts.dated)
    trail.check(
        CORRECTION, "totals must match northbound plus southbound", counts.mismatched
    )
    return trail


def review(trail: AuditTrail, cleaned: DataFrame) -> None:
    """Log the number of outliers among the reconciled totals."""
    n_outliers = find_outliers(
        partition_by_waterway(cleaned.select(ROW_NO, WATERWAY, TOTAL_COLUMN))
    ).count()
    trail.note(
        OUTLIERS,
        f"totals beyond {OUTLIER_Z_SCORE} deviations counted and kept",
        n_outliers,
    )
