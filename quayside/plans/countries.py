"""Country-level views that combine the clean tables. Each table is aggregated before joining."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, isnotnull, try_divide, when

from quayside.cleaning import load_clean
from quayside.cleaning.ports import CRITICAL_RISK
from quayside.cleaning.routes import is_high_risk
from quayside.cleaning.trade import EXPORT, IMPORT, VALUE_COLUMN, value_for_flow
from quayside.functions.numbers import all_not_null, total
from quayside.operators.joins import salted_lookup_join
from quayside.operators.rows import dedup_first
from quayside.operators.skew import HotKeys
from quayside.sources.tables import LOGISTICS, PORTS, ROUTES, ROW_NO, TRADE, load


def _port_risk_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        load_clean(spark, data_dir, PORTS)
        .groupBy("iso3")
        .agg(
            count("*").alias("n_ports"),
            avg("risk_score").alias("mean_port_risk"),
            count_if(col("risk_category") == CRITICAL_RISK).alias("critical_ports"),
        )
    )


def import_risk_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute supplier concentration and port risk exposure per importing country and year.

    ``exposure`` is the suppliers' mean port risk weighted by import value. ``covered_share`` is
    the fraction of import value for which that risk is known.
    """
    partner_risks = _port_risk_by_country(spark, data_dir).withColumnRenamed(
        "iso3", "partner_iso"
    )
    flows = load_clean(spark, data_dir, TRADE).filter(col("flow") == IMPORT)
    flows = flows.filter(all_not_null("reporter", "partner", VALUE_COLUMN))
    hot_keys = HotKeys.of(load(spark, data_dir, TRADE), ["partner_iso"])
    value = col(VALUE_COLUMN)
    risk = col("mean_port_risk")
    total_imports = total(value)
    covered_imports = total(when(risk.isNotNull(), value))
    return (
        salted_lookup_join(flows, partner_risks, ["partner_iso"], ROW_NO, hot=hot_keys)
        .groupBy("year", "reporter")
        .agg(
            count("*").alias("n_partners"),
            total_imports.alias("imports_usd"),
            (F.max(value) / total_imports).alias("top_share"),
            (covered_imports / total_imports).alias("covered_share"),
            try_divide(F.sum(value * risk), covered_imports).alias("exposure"),
        )
    )


def country_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per country in the logistics index, with port, trade and road metrics."""
    lpi = load_clean(spark, data_dir, LOGISTICS).filter(isnotnull("iso3"))
    trade_totals = (
        load_clean(spark, data_dir, TRADE)
        .groupBy(col("reporter_iso").alias("iso3"))
        .agg(
            total(value_for_flow(EXPORT)).alias("exports_usd"),
            total(value_for_flow(IMPORT)).alias("imports_usd"),
        )
    )
    route_counts = (
        load_clean(spark, data_dir, ROUTES)
        .groupBy(col("country_iso").alias("iso3"))
        .agg(
            count("*").alias("n_routes"),
            count_if(is_high_risk()).alias("high_risk_routes"),
        )
    )
    zero_fill_cols = [
        "n_ports",
        "critical_ports",
        *trade_totals.columns[1:],
        *route_counts.columns[1:],
    ]
    return (
        dedup_first(lpi, ["iso3"], ROW_NO)
        .select("iso3", "country", "lpi_score", "resilience_score")
        .join(_port_risk_by_country(spark, data_dir), "iso3", "left")
        .join(trade_totals, "iso3", "left")
        .join(route_counts, "iso3", "left")
        .fillna(0, subset=zero_fill_cols)
    )
