"""Reports on port size, depth, congestion and risk."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    broadcast,
    col,
    count,
    count_if,
    isnotnull,
)

from quayside.cleaning import load_clean
from quayside.cleaning.ports import (
    ACCEPTABLE_RISK_SCORE,
    CRITICAL_RISK,
    has_invalid_coordinates,
    risk_score,
    parse_max_depth,
)
from quayside.functions.labels import display_name, map_values
from quayside.functions.numbers import bounded_mean
from quayside.functions.statistics import pearson, zero_if_negligible
from quayside.operators.aggregates import histogram, value_counts
from quayside.operators.inference import ALPHA, pearson_test
from quayside.operators.joins import salted_lookup_join, with_global_stats
from quayside.operators.nearest import find_nearest_sites
from quayside.operators.ranking import first_k, top_frequent, top_k
from quayside.sources.tables import PORTS, ROW_NO, load
from quayside.storage import materialize

CONGESTION = "congestion_index"
VOLUME = "annual_teu_millions"

# Harbor size codes from largest to smallest, and the congestion above which a port is critical.
HARBOR_SIZES = {"VL": "Very Large", "L": "Large", "M": "Medium", "S": "Small"}
CRITICAL_CONGESTION_THRESHOLD = 0.6


def port_size_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ports in each harbor size class."""
    counts = value_counts(
        load(spark, data_dir, PORTS), "harbor_size", list(HARBOR_SIZES)
    )
    label = map_values(col("harbor_size"), HARBOR_SIZES).alias("label")
    return counts.select("position", "harbor_size", label, col("n").alias("n_ports"))


def depth_by_country(spark: SparkSession, data_dir: str, k: int = 8) -> DataFrame:
    """Rank the ``k`` countries with the most ports by mean port depth, shallowest first."""
    ports = parse_max_depth(load(spark, data_dir, PORTS))
    top_countries = top_frequent(
        ports, "country", k, bounded_mean("max_depth").alias("mean_depth")
    )
    ranked = first_k(top_countries, [asc_nulls_last("mean_depth"), "country"], k)
    return ranked.select("position", "country", col("n").alias("n_ports"), "mean_depth")


def congestion_vs_volume(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return congestion, volume and their correlation, labelling the ``k`` most congested ports."""
    ports = load(spark, data_dir, PORTS)
    labels = top_k(ports, CONGESTION, k, ROW_NO).select(
        ROW_NO, display_name(col("port_name")).alias("label")
    )
    points = ports.dropna(subset=[VOLUME, CONGESTION])
    return (
        with_global_stats(points, r=pearson(col(VOLUME), col(CONGESTION)))
        .join(broadcast(labels), ROW_NO, "left")
        .select(ROW_NO, VOLUME, CONGESTION, "label", "r")
    )


def congested_ports(
    spark: SparkSession,
    data_dir: str,
    k: int = 6,
    threshold: float = CRITICAL_CONGESTION_THRESHOLD,
) -> DataFrame:
    """Return the ``k`` most congested ports with congestion above ``threshold``."""
    critical_ports = load(spark, data_dir, PORTS, where=col(CONGESTION) > threshold)
    label = display_name(col("port_name")).alias("label")
    return top_k(critical_ports, CONGESTION, k, ROW_NO).select(
        "position", ROW_NO, label, CONGESTION
    )


def rank_by_risk(
    ports: DataFrame,
    global_max_depth: Column,
    k: int,
    threshold: float = ACCEPTABLE_RISK_SCORE,
) -> DataFrame:
    """Return the top ``k`` ports by risk score, with display labels. Depths must be numeric."""
    scored = ports.withColumn("risk_score", risk_score(global_max_depth))
    return top_k(scored, "risk_score", k, ROW_NO).select(
        "position",
        ROW_NO,
        display_name(col("port_name"), col("country")).alias("label"),
        "risk_score",
        (col("risk_score") > threshold).alias("is_critical"),
    )


def riskiest_ports(
    spark: SparkSession,
    data_dir: str,
    k: int = 8,
    threshold: float = ACCEPTABLE_RISK_SCORE,
) -> DataFrame:
    """Return the ``k`` ports most at risk from shallow water and congestion."""
    ports = parse_max_depth(load(spark, data_dir, PORTS))
    return rank_by_risk(ports, ports.agg(F.max("max_depth")).scalar(), k, threshold)


def port_risk_histogram(
    spark: SparkSession, data_dir: str, bins: int = 20
) -> DataFrame:
    """Compute a histogram of the clean ports' risk scores, for tuning risk category thresholds."""
    return histogram(load_clean(spark, data_dir, PORTS), "risk_score", [bins]).drop(
        "bins"
    )


def ports_summary(
    spark: SparkSession, data_dir: str, threshold: float = CRITICAL_CONGESTION_THRESHOLD
) -> DataFrame:
    """Return the port count, mean congestion, number of congested ports and mean depth."""
    return parse_max_depth(load(spark, data_dir, PORTS)).agg(
        count("*").alias("n_rows"),
        avg(CONGESTION).alias("mean_congestion"),
        count_if(col(CONGESTION) > threshold).alias("n_congested"),
        avg("max_depth").alias("mean_depth"),
    )


def congestion_volume_by_country(
    spark: SparkSession, data_dir: str, alpha: float = ALPHA
) -> DataFrame:
    """Test the correlation of volume and congestion in each country with at least three ports."""
    ports = load_clean(spark, data_dir, PORTS).filter(isnotnull("iso3"))
    return (
        pearson_test(ports, VOLUME, CONGESTION, ["iso3"], alpha)
        .filter(col("n") >= 3)
        .select(
            "iso3",
            "n",
            zero_if_negligible(col("r")).alias("r"),
            "p_value",
            "significant",
        )
    )


def nearest_safe_port(
    spark: SparkSession, data_dir: str, max_km: float = 300
) -> DataFrame:
    """Find the nearest acceptable-risk port that ships could divert to from each critical port."""
    ports = materialize(
        load_clean(spark, data_dir, PORTS)
        .filter(~has_invalid_coordinates())
        .select(
            col(ROW_NO).alias("id"),
            "port_name",
            "latitude",
            "longitude",
            (col("risk_category") == CRITICAL_RISK).alias("is_critical"),
            (col("risk_score") <= ACCEPTABLE_RISK_SCORE).alias("is_safe"),
        )
        .filter("is_critical OR is_safe")
    )
    critical_ports = ports.filter("is_critical")
    safe_ports = ports.filter("is_safe")
    name_lookup = safe_ports.select(
        col("id").alias("site_id"), col("port_name").alias("safe_port_name")
    )
    nearest = materialize(find_nearest_sites(critical_ports, safe_ports, max_km))
    diversions = salted_lookup_join(nearest, name_lookup, ["site_id"], "id")
    return critical_ports.join(diversions, "id", "left").select(
        col("id").alias(ROW_NO),
        "port_name",
        col("site_id").alias("safe_row_no"),
        "safe_port_name",
        "distance_km",
    )
