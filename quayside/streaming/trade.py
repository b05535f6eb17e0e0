"""Streaming jobs for trade reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnull

from quayside.cleaning import trade
from quayside.functions.numbers import all_not_null, total
from quayside.operators.aggregates import value_counts
from quayside.runtime import cached, run_concurrently
from quayside.sources.tables import ROW_NO, TRADE
from quayside.sources.upserts import UpsertTable
from quayside.storage import new_unique_path
from quayside.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    append_batch,
    read_stream,
    run_stream,
)


def stream_clean_trade(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the clean trade table. An earlier report that arrives late replaces the stored one.

    Each batch reads only the buckets for its pair keys and upserts only the rows that changed.
    Rejected row counts per rule and batch are written to ``trade_rejections``.
    """
    out_dir = out_dir or new_unique_path(spark, "trade-stream")
    reports_df = read_stream(spark, data_dir, TRADE, pace)
    schema = trade.add_trade_metrics(reports_df).schema
    target_table = UpsertTable(
        spark, f"{out_dir}/trade_current", schema, TRADE.key, trade.PAIR_KEY
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        rejection_counts_df = value_counts(
            batch_df, "reason", trade.REJECTION_REASONS
        ).drop("position")
        valid_df = batch_df.filter(isnull("reason")).drop("reason")
        run_concurrently(
            spark,
            lambda: append_batch(
                rejection_counts_df, f"{out_dir}/trade_rejections", batch_id
            ),
            lambda: target_table.upsert(
                trade.changes(target_table.read(near=valid_df), valid_df, ROW_NO),
                batch_id,
            ),
        )

    flagged_df = reports_df.withColumn(
        "reason", trade.rejection_reason(trade.is_invalid_value())
    )
    run_stream(
        flagged_df.writeStream.foreachBatch(process_batch),
        out_dir,
        "trade_current",
        pace,
    )
    return target_table.read()


def stream_trade_totals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain running export and import totals per country and year, upserting changed rows."""
    out_dir = out_dir or new_unique_path(spark, "totals-stream")
    totals_df = (
        read_stream(spark, data_dir, TRADE, pace)
        .filter(col("flow").isin(trade.EXPORT, trade.IMPORT))
        .filter(all_not_null("year", "reporter"))
        .groupBy("year", "reporter")
        .agg(
            count("*").alias("n_rows"),
            total(trade.value_for_flow(trade.EXPORT)).alias("exports_usd"),
            total(trade.value_for_flow(trade.IMPORT)).alias("imports_usd"),
        )
    )
    target_table = UpsertTable(
        spark, f"{out_dir}/trade_totals", totals_df.schema, ("year", "reporter")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            # Force evaluation so Spark commits the state store; a replayed upsert would skip it.
            batch_df.count()
            target_table.upsert(batch_df, batch_id)

    writer = totals_df.writeStream.outputMode("update").foreachBatch(process_batch)
    run_stream(writer, out_dir, "trade_totals", pace)
    return target_table.read()
