"""The whole chain in one job: delivered files, stored clean tables, stored reports."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from quayside.functions.numbers import total
from quayside.jobs.analysis import FIGURES
from quayside.jobs.intake import etl_run_from_csv
from quayside.plans import (
    canal,
    countries,
    logistics,
    overview,
    ports,
    rerouting,
    road_network,
    trade,
)
from quayside.runtime import map_concurrently, sharing_results
from quayside.sources.tables import create_small_df
from quayside.storage import new_unique_path, temporary_stages, write_table

# For some reports, the column whose sum shows at a glance that nothing was lost on the way.
CONTROL_TOTALS = {
    overview.risk_dashboard: "value",
    logistics.logistics_summary: "focus_score",
    ports.riskiest_ports: "risk_score",
    canal.canal_event_markers: "total_transits",
    trade.trade_by_year: "total_trillion",
    trade.trade_pair_balance: "export_val",
    trade.trade_growth: "total_usd",
    trade.trade_mirror_gaps: "importer_usd",
    trade.top_partners_by_reporter: "exports_usd",
    countries.country_risk_profile: "mean_port_risk",
    rerouting.city_alternative_ports: "alt_km",
    road_network.road_network_groups: "n_cities",
}


def deliveries_to_reports_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean the delivered files into ``clean``, and store the reports on them in ``reports``.

    Returns each report's rows and control total, as read back.
    """
    out_dir = out_dir or new_unique_path(spark, "deliveries-to-reports")
    clean_dir = f"{out_dir}/clean"
    etl_run_from_csv(spark, data_dir, clean_dir)

    def store(report: Callable[[SparkSession, str], DataFrame]) -> tuple:
        stored = write_table(
            report(spark, clean_dir), f"{out_dir}/reports/{report.__name__}"
        )
        summed = CONTROL_TOTALS.get(report)
        control = total(col(summed).cast("double")) if summed else lit(None)
        return report.__name__, *stored.agg(count("*"), control).first()

    analysis = [report for reports in FIGURES.values() for report in reports]
    with temporary_stages(spark), sharing_results():
        slowest_first = dict.fromkeys([*reversed(CONTROL_TOTALS), *analysis])
        listing = map_concurrently(spark, store, slowest_first)
    return create_small_df(
        spark, listing, "table_name string, n_rows bigint, total double"
    )
