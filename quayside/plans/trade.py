"""Reports on bilateral trade."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    isnotnull,
    min_by,
    try_divide,
    when,
    zeroifnull,
)

from quayside.cleaning.trade import (
    EXPORT,
    IMPORT,
    PAIR_KEY,
    VALUE_COLUMN,
    first_value_for_flow,
    load_valid_reports,
    pair_metric_columns,
)
from quayside.functions.labels import format_value
from quayside.functions.numbers import BILLION, TRILLION, relative_change, total
from quayside.operators.centrality import pagerank
from quayside.operators.ranking import argmax_group, first_k_rows_per_group, top_groups
from quayside.plans import FOCUS_COUNTRY
from quayside.runtime import get_or_compute
from quayside.sources.tables import ROW_NO, TRADE, load
from quayside.storage import materialize


def _load_valid_reports(spark: SparkSession, data_dir: str, *flows: str) -> DataFrame:
    reports_df = load_valid_reports(spark, data_dir)
    return reports_df.filter(col("flow").isin(*flows) & isnotnull("reporter"))


def _load_bilateral_reports(
    spark: SparkSession, data_dir: str, *flows: str
) -> DataFrame:
    return _load_valid_reports(spark, data_dir, *flows).filter(isnotnull("partner"))


def _select_clean_values(reports_df: DataFrame) -> DataFrame:
    """Deduplicate by business key, keeping the first row's value, then drop null values."""
    deduplicated_df = reports_df.groupBy(*TRADE.key).agg(
        min_by(VALUE_COLUMN, ROW_NO).alias(VALUE_COLUMN)
    )
    return deduplicated_df.filter(isnotnull(VALUE_COLUMN))


def _compute_yearly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum and count raw flows by year, reporter and flow type. Several reports share the result."""

    def aggregate_flows() -> DataFrame:
        counts = count("*").alias("n_rows"), count(VALUE_COLUMN).alias("n_values")
        grouped = load(spark, data_dir, TRADE).groupBy("year", "reporter", "flow")
        return grouped.agg(total(col(VALUE_COLUMN)).alias(VALUE_COLUMN), *counts)

    return get_or_compute(
        ("yearly totals", data_dir), aggregate_flows, keep=materialize
    )


def top_exporters(
    spark: SparkSession, data_dir: str, year: int = 2023, k: int = 10
) -> DataFrame:
    """Return the top ``k`` exporters for a year, with exports in trillions of dollars."""
    totals_df = _compute_yearly_totals(spark, data_dir)
    exports_df = totals_df.filter((col("year") == year) & (col("flow") == EXPORT))
    trillions = col("total") / TRILLION
    return top_groups(exports_df, "reporter", VALUE_COLUMN, k).select(
        "position",
        "reporter",
        trillions.alias("exports_trillion"),
        format_value(trillions, 2, "$", "T").alias("label"),
    )


def trade_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return world exports and imports per year, in trillions of dollars."""
    return (
        _compute_yearly_totals(spark, data_dir)
        .filter(isnotnull("year") & col("flow").isin(EXPORT, IMPORT))
        .groupBy("year", "flow")
        .agg((total(col(VALUE_COLUMN)) / TRILLION).alias("total_trillion"))
    )


def top_partners(
    spark: SparkSession, data_dir: str, reporter: str = FOCUS_COUNTRY, k: int = 5
) -> DataFrame:
    """Return a country's top ``k`` export partners across all years, in billions of dollars."""
    exports_df = load(spark, data_dir, TRADE).filter(
        (col("reporter") == reporter) & (col("flow") == EXPORT)
    )
    billions = (col("total") / BILLION).alias("exports_billion")
    return top_groups(exports_df, "partner", VALUE_COLUMN, k).select(
        "position", "partner", billions
    )


def trade_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flow count, mean flow value and top exporter across all years."""
    totals_df = _compute_yearly_totals(spark, data_dir)
    mean = try_divide(total(col(VALUE_COLUMN)), F.sum("n_values"))
    summary_df = totals_df.agg(
        zeroifnull(F.sum("n_rows")).alias("n_rows"),
        (mean / BILLION).alias("mean_flow_billion"),
    )
    exports_df = totals_df.filter(col("flow") == EXPORT)
    return summary_df.withColumn(
        "top_exporter", argmax_group(exports_df, "reporter", VALUE_COLUMN)
    )


def trade_pair_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare exports and imports per year and country pair, including one-way pairs."""
    return (
        _load_bilateral_reports(spark, data_dir, EXPORT, IMPORT)
        .groupBy(*PAIR_KEY)
        .agg(
            zeroifnull(first_value_for_flow(EXPORT)).alias("export_val"),
            zeroifnull(first_value_for_flow(IMPORT)).alias("import_val"),
        )
        .withColumns(pair_metric_columns(col("export_val"), col("import_val")))
    )


def top_partners_by_reporter(
    spark: SparkSession, data_dir: str, k: int = 5
) -> DataFrame:
    """Return each country's top ``k`` export partners and their shares of its total exports."""
    pair_totals_df = (
        _select_clean_values(_load_bilateral_reports(spark, data_dir, EXPORT))
        .groupBy("reporter", "partner")
        .agg(total(col(VALUE_COLUMN)).alias("exports_usd"))
    )
    reporter_totals_df = pair_totals_df.groupBy("reporter").agg(
        total(col("exports_usd")).alias("all_exports")
    )
    share = (col("exports_usd") / col("all_exports")).alias("share")
    return (
        first_k_rows_per_group(
            pair_totals_df, ["reporter"], [desc("exports_usd"), "partner"], k
        )
        .join(reporter_totals_df, "reporter")
        .select("reporter", "position", "partner", "exports_usd", share)
    )


def trade_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the year-over-year growth of each country's exports and imports."""
    previous_year_window = (
        Window.partitionBy("reporter", "flow").orderBy("year").rangeBetween(-1, -1)
    )
    return (
        _select_clean_values(_load_valid_reports(spark, data_dir, EXPORT, IMPORT))
        .groupBy("reporter", "flow", "year")
        .agg(total(col(VALUE_COLUMN)).alias("total_usd"))
        .withColumn("previous_usd", F.max("total_usd").over(previous_year_window))
        .withColumn("growth", relative_change(col("total_usd"), col("previous_usd")))
    )


def trade_mirror_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each reported export with the mirror import reported by the partner."""
    is_export = col("flow") == EXPORT
    reporter = col("reporter")
    partner = col("partner")
    exporter_usd = col("exporter_usd")
    importer_usd = col("importer_usd")
    reported_by = (
        when(exporter_usd.isNull(), "importer")
        .when(importer_usd.isNull(), "exporter")
        .otherwise("both")
    )
    return (
        _load_bilateral_reports(spark, data_dir, EXPORT, IMPORT)
        .groupBy(
            "year",
            when(is_export, reporter).otherwise(partner).alias("exporter"),
            when(is_export, partner).otherwise(reporter).alias("importer"),
        )
        .agg(
            first_value_for_flow(EXPORT).alias("exporter_usd"),
            first_value_for_flow(IMPORT).alias("importer_usd"),
        )
        .filter(exporter_usd.isNotNull() | importer_usd.isNotNull())
        .withColumns(
            {"gap_usd": importer_usd - exporter_usd, "reported_by": reported_by}
        )
    )


def trade_centrality(
    spark: SparkSession, data_dir: str, year: int = 2023, iterations: int = 20
) -> DataFrame:
    """Compute each country's centrality in a year's export network using weighted PageRank.

    Disruptions in highly central markets propagate furthest.
    """
    exports_df = _load_bilateral_reports(spark, data_dir, EXPORT).filter(
        col("year") == year
    )
    edges_df = (
        _select_clean_values(exports_df)
        .drop("year", "flow")
        .toDF("source", "target", "weight")
    )
    return pagerank(edges_df, iterations=iterations).toDF("country", "centrality")
