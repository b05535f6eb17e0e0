"""Streaming jobs for road route records and delivered route files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, when

from quayside.cleaning import load_clean
from quayside.cleaning.ports import CRITICAL_RISK
from quayside.cleaning.routes import DISTANCE_COLUMN, is_high_risk
from quayside.operators.joins import salted_lookup_join
from quayside.plans.routes import PORT_KEY, start_ports
from quayside.runtime import cached
from quayside.sources import deliveries
from quayside.sources.tables import DELIVERIES, PORTS, ROUTES, ROW_NO
from quayside.storage import (
    materialize,
    new_unique_path,
    create_empty_df,
    temporary_stages,
)
from quayside.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    append_batch,
    read_appended,
    read_stream,
    run_stream,
)


def build_route_alerts(routes_df: DataFrame, ports_df: DataFrame) -> DataFrame:
    """Build alerts for positive-distance routes that are high-risk or start at a critical port."""
    at_critical_port = col("risk_category") == CRITICAL_RISK
    reason = (
        when(is_high_risk() & at_critical_port, "both")
        .when(is_high_risk(), "route")
        .when(at_critical_port, "port")
    )
    return (
        salted_lookup_join(
            routes_df.filter(col(DISTANCE_COLUMN) > 0), ports_df, PORT_KEY, ROW_NO
        )
        .select(
            ROW_NO,
            "start_port",
            "destination_city",
            "risk_level",
            col("risk_score").alias("port_risk_score"),
            reason.alias("reason"),
        )
        .filter(isnotnull("reason"))
    )


def stream_route_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Append one alert for each incoming route that is high-risk or starts at a critical port.

    The port lookup table is cleaned once, when the stream starts.
    """
    out_dir = out_dir or new_unique_path(spark, "alerts-stream")
    path = f"{out_dir}/route_alerts"
    ports_df = materialize(start_ports(load_clean(spark, data_dir, PORTS)))
    routes_df = read_stream(spark, data_dir, ROUTES, pace)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_batch(build_route_alerts(batch_df, ports_df), path, batch_id)

    run_stream(
        routes_df.writeStream.foreachBatch(process_batch), out_dir, "route_alerts", pace
    )
    return read_appended(
        spark,
        path,
        build_route_alerts(create_empty_df(spark, routes_df.schema), ports_df).schema,
    )


def stream_csv_intake(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Ingest delivered route files, deduplicating by ``file_id`` and quarantining invalid input."""
    out_dir = out_dir or new_unique_path(spark, "intake-stream")
    path = f"{out_dir}/route_records"
    deliveries_df = read_stream(spark, data_dir, DELIVERIES, pace)
    deduplicated_df = deliveries_df.filter(
        col("dataset") == ROUTES.name
    ).dropDuplicates(["file_id"])
    files_df = deliveries.check_headers(deduplicated_df)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df), temporary_stages(spark):
            records_df = materialize(deliveries.parse_records(batch_df, ROUTES))
            append_batch(deliveries.accepted(records_df), path, batch_id)
            quarantined_df = deliveries.quarantined(batch_df, records_df)
            append_batch(quarantined_df, f"{out_dir}/route_quarantine", batch_id)

    run_stream(
        files_df.writeStream.foreachBatch(process_batch), out_dir, "route_records", pace
    )
    schema = deliveries.accepted(deliveries.parse_records(files_df, ROUTES)).schema
    return read_appended(spark, path, schema)
