"""The analysis job: it stores the table behind every figure and summary. Nothing is drawn."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from quayside.functions.parsing import parse_date
from quayside.plans import canal, logistics, overview, ports, routes, trade
from quayside.runtime import map_concurrently, sharing_results
from quayside.sources.tables import CANAL, RAW_TABLES, load, create_small_df
from quayside.storage import new_unique_path, temporary_stages, write_table

# The reports behind each numbered figure. The summaries belong to none.
FIGURES = {
    1: [overview.overview_histograms],
    2: [logistics.logistics_leaders, logistics.logistics_correlations],
    3: [ports.port_size_counts, ports.depth_by_country, ports.congestion_vs_volume],
    4: [canal.canal_timeline, canal.canal_event_markers, canal.canal_by_event],
    5: [trade.top_exporters, trade.trade_by_year],
    6: [routes.route_points, routes.route_risk_by_country],
    7: [
        logistics.logistics_depth_test,
        logistics.logistics_depth_fit,
        logistics.timeliness_ttest,
        logistics.timeliness_histograms,
    ],
    8: [overview.risk_dashboard],
    None: [
        logistics.logistics_summary,
        ports.ports_summary,
        canal.canal_summary,
        trade.trade_summary,
        routes.routes_summary,
    ],
}


def refresh_dashboard(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store the dashboard's key figures in place of the earlier ones."""
    out_dir = out_dir or new_unique_path(spark, "dashboard")
    return write_table(
        overview.risk_dashboard(spark, data_dir), f"{out_dir}/risk_dashboard"
    )


def analysis_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    strict_dates: bool = False,
) -> DataFrame:
    """Store every report in a folder of its name, and list the stored tables with their sizes.

    Every input is checked for its required columns before any output is touched. Canal reports
    with an unreadable date are left out, or stop the run at that point if ``strict_dates`` is set.
    """
    out_dir = out_dir or new_unique_path(spark, "analysis")

    def store(entry: tuple) -> tuple[str, int | None, int]:
        figure, report = entry
        stored = write_table(report(spark, data_dir), f"{out_dir}/{report.__name__}")
        return report.__name__, figure, stored.count()

    entries = [
        (figure, report) for figure, reports in FIGURES.items() for report in reports
    ]
    with temporary_stages(spark), sharing_results():
        map_concurrently(spark, lambda table: load(spark, data_dir, table), RAW_TABLES)
        if strict_dates:
            load(spark, data_dir, CANAL).agg(
                F.max(parse_date(col("date"), strict=True))
            ).first()
        listing = map_concurrently(spark, store, entries)
    return create_small_df(
        spark, listing, "table_name string, figure int, n_rows bigint"
    )
