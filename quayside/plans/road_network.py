"""Graph reports on the road legs. A port and a city with the same name are distinct nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, shiftleft

from quayside.cleaning import load_clean
from quayside.cleaning.ports import LOW_RISK
from quayside.cleaning.routes import DISTANCE_COLUMN
from quayside.operators.graph import connected_components, shortest_distances
from quayside.operators.joins import salted_lookup_join
from quayside.operators.skew import HotKeys
from quayside.plans.routes import CITY, PORT, complete_legs
from quayside.runtime import run_concurrently
from quayside.sources.tables import PORTS, ROUTES, ROW_NO
from quayside.storage import materialize


def _build_road_graph(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Build the nodes ``(kind, name, first_leg, node)`` and edges ``(a, b, length)`` of the graph.

    Each node ID is derived from the node's first leg. If the source lists a region's legs together,
    this helps keep adjacent nodes in one task even when their component is too large to fit in it.
    """
    legs = complete_legs(load_clean(spark, data_dir, ROUTES))
    legs = materialize(legs.select(ROW_NO, PORT, CITY, DISTANCE_COLUMN))
    endpoints = legs.select(ROW_NO, col(PORT).alias("port"), col(CITY).alias("city"))
    node_id = shiftleft("first_leg", 1) + (col("kind") == "city").cast("bigint")
    nodes = materialize(
        endpoints.unpivot(ROW_NO, ["port", "city"], "kind", "name")
        .groupBy("kind", "name")
        .agg(F.min(ROW_NO).alias("first_leg"))
        .withColumn("node", node_id)
    )
    ports = nodes.filter(col("kind") == "port").select("name", "node").toDF(PORT, "b")
    cities = nodes.filter(col("kind") == "city").select("name", "node").toDF(CITY, "a")
    edges = salted_lookup_join(legs, ports, [PORT], ROW_NO)
    edges = salted_lookup_join(
        edges, cities, [CITY], ROW_NO, hot=HotKeys.of(legs, [CITY])
    )
    return nodes, materialize(
        edges.select("a", "b", col(DISTANCE_COLUMN).alias("length"))
    )


def road_network_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each port and city to its connected component, within which cargo can be rerouted."""
    nodes, edges = _build_road_graph(spark, data_dir)
    node_components = materialize(nodes.join(connected_components(edges), "node"))
    component_stats = node_components.groupBy("component").agg(
        F.min("first_leg").alias("network_id"),
        count_if(col("kind") == "port").alias("n_ports"),
        count_if(col("kind") == "city").alias("n_cities"),
    )
    enriched = salted_lookup_join(
        node_components, component_stats, ["component"], "node"
    )
    return enriched.select("kind", "name", "network_id", "n_ports", "n_cities")


def road_distance_to_low_risk_port(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's shortest road distance to a low-risk port, both direct and multi-hop."""

    def load_low_risk_names() -> DataFrame:
        ports = load_clean(spark, data_dir, PORTS).filter(
            col("risk_category") == LOW_RISK
        )
        return materialize(ports.select(col("port_name").alias("name")).distinct())

    (nodes, edges), low_risk_names = run_concurrently(
        spark, lambda: _build_road_graph(spark, data_dir), load_low_risk_names
    )
    targets = (
        nodes.filter(col("kind") == "port").join(low_risk_names, "name").select("node")
    )
    direct_distances = (
        salted_lookup_join(edges, targets.toDF("b"), ["b"], "a", "left_semi")
        .groupBy(col("a").alias("node"))
        .agg(F.min("length").alias("direct_km"))
    )
    path_distances = shortest_distances(edges, targets.withColumn("distance", lit(0.0)))
    return (
        nodes.filter(col("kind") == "city")
        .join(path_distances, "node", "left")
        .join(direct_distances, "node", "left")
        .select(
            col("name").alias(CITY), col("distance").alias("shortest_km"), "direct_km"
        )
    )
