"""Cross-source reports: distributions of the main measures, and the risk dashboard."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from quayside.cleaning import load_clean
from quayside.cleaning.canal import load_dated_reports
from quayside.cleaning.ports import parse_max_depth
from quayside.functions.expressions import explode_records, record
from quayside.functions.labels import map_values
from quayside.operators.aggregates import summarize_column, grouped_histogram
from quayside.operators.joins import union_all
from quayside.operators.median import exact_median
from quayside.plans import FOCUS_COUNTRY, FOCUS_ISO3
from quayside.plans.canal import compute_crisis_impact
from quayside.plans.logistics import logistics_summary
from quayside.plans.ports import congested_ports, riskiest_ports
from quayside.plans.trade import top_partners
from quayside.runtime import map_concurrently
from quayside.sources.tables import CANAL, LOGISTICS, PORTS, ROUTES, TRADE, load

MEASURE_TABLES = {
    "lpi_score": LOGISTICS,
    "max_depth": PORTS,
    "congestion_index": PORTS,
    "annual_teu_millions": PORTS,
    "trade_value_usd": TRADE,
    "total_transits": CANAL,
    "distance_km": ROUTES,
    "duration_minutes": ROUTES,
}
HEADLINE_MEASURES = (
    "lpi_score",
    "congestion_index",
    "trade_value_usd",
    "total_transits",
    "distance_km",
)


def unpivot_measure(df: DataFrame, measure: str) -> DataFrame:
    """Unpivot one column into long format: ``measure`` and ``value``."""
    return df.select(
        lit(measure).alias("measure"), col(measure).cast("double").alias("value")
    )


def raw_measures(
    spark: SparkSession, data_dir: str, measures: Sequence[str]
) -> dict[str, DataFrame]:
    """Load each measure from its unfiltered raw table in long format, keyed by name."""

    def load_measure(measure: str) -> DataFrame:
        raw = load(spark, data_dir, MEASURE_TABLES[measure])
        return unpivot_measure(
            parse_max_depth(raw) if measure == "max_depth" else raw, measure
        )

    return dict(zip(measures, map_concurrently(spark, load_measure, measures)))


def overview_histograms(
    spark: SparkSession, data_dir: str, bins: Sequence[int] = (12, 10)
) -> DataFrame:
    """Compute a histogram of each source's headline measure for each bin count."""
    measures = raw_measures(spark, data_dir, HEADLINE_MEASURES)
    measures["total_transits"] = unpivot_measure(
        load_dated_reports(spark, data_dir), "total_transits"
    )
    values = union_all(measures.values())
    return grouped_histogram(values, "measure", "value", bins, HEADLINE_MEASURES)


def numeric_column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts, mean, range and exact median for each main measure in the raw tables."""
    measures = raw_measures(spark, data_dir, list(MEASURE_TABLES))
    medians = map_concurrently(
        spark, lambda df: exact_median(df, "value"), measures.values()
    )
    summaries = union_all(
        summarize_column(values, "value").withColumn("measure", lit(measure))
        for measure, values in measures.items()
    )
    median = map_values(col("measure"), dict(zip(measures, medians))).cast("double")
    return summaries.select(
        "measure",
        "n_values",
        (col("n_rows") - col("n_values")).alias("n_missing"),
        "mean_value",
        "min_value",
        "max_value",
        median.alias("median_value"),
    )


def cleaning_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each headline measure before and after cleaning, to quantify raw data errors."""

    def summarize_stage(df: DataFrame, measure: str, stage: str) -> DataFrame:
        stats = summarize_column(unpivot_measure(df, measure), "value")
        return stats.select(
            lit(measure).alias("measure"), lit(stage).alias("stage"), "*"
        )

    def compare_stages(measure: str) -> DataFrame:
        table = MEASURE_TABLES[measure]
        raw_stats = summarize_stage(load(spark, data_dir, table), measure, "raw")
        return raw_stats.unionByName(
            summarize_stage(load_clean(spark, data_dir, table), measure, "clean")
        )

    return union_all(map_concurrently(spark, compare_stages, HEADLINE_MEASURES))


def risk_dashboard(
    spark: SparkSession,
    data_dir: str,
    country: str = FOCUS_COUNTRY,
    iso3: str = FOCUS_ISO3,
    caption: str = "Maroc",
) -> DataFrame:
    """Return the dashboard metrics for a focus country as ``(panel, position, label, value)``."""
    scores = logistics_summary(spark, data_dir, iso3)
    traffic = compute_crisis_impact(load_dated_reports(spark, data_dir))
    panels = {
        "lpi": _unpivot_summary(
            scores, {caption: "focus_score", "Monde avg": "mean_score"}
        ),
        "canal": _unpivot_summary(
            traffic,
            {
                "Normal": "normal_mean",
                "En crise": "crisis_mean",
                "Impact": "impact_pct",
            },
        ),
        "congestion": congested_ports(spark, data_dir).drop("row_no"),
        "partners": top_partners(spark, data_dir, country),
        "risk": riskiest_ports(spark, data_dir).select(
            "position", "label", "risk_score"
        ),
    }
    return union_all(
        panel_df.select(lit(panel), "*").toDF("panel", "position", "label", "value")
        for panel, panel_df in panels.items()
    )


def _unpivot_summary(
    summary: DataFrame, columns_by_label: Mapping[str, str]
) -> DataFrame:
    """Unpivot a single-row summary into ``(position, label, value)`` rows."""
    return summary.select(
        explode_records(
            record(position=position, label=label, value=col(col_name))
            for position, (label, col_name) in enumerate(
                columns_by_label.items(), start=1
            )
        )
    )
