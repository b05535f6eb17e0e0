"""Streaming job for canal traffic reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnotnull, lit, struct
from pyspark.sql.types import StructType

from quayside.cleaning.canal import (
    ROLLING_WINDOW_ROWS,
    TOTAL_COLUMN,
    partition_by_waterway,
    add_trend_columns,
    filter_valid_dates,
)
from quayside.operators.joins import salted_lookup_join
from quayside.operators.ranking import first_k_rows_per_group
from quayside.runtime import cached
from quayside.sources.tables import CANAL, ROW_NO, WATERWAY
from quayside.sources.upserts import UpsertTable
from quayside.storage import new_unique_path, temporary_stages
from quayside.streaming.runner import AVAILABLE_NOW, Pace, read_stream, run_stream

REPORT_COLUMNS = (ROW_NO, WATERWAY, "date", TOTAL_COLUMN)
TREND_COLUMNS = ("mom_change_pct", *ROLLING_WINDOW_ROWS)


def _get_waterway_history(stored_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Return the stored reports for the waterways in a batch.

    Reports that precede their waterway's first row in the batch are flagged ``is_lead_in``.
    """
    batch_starts_df = batch_df.groupBy(WATERWAY).agg(F.min(ROW_NO).alias("start"))
    return salted_lookup_join(
        stored_df, batch_starts_df, [WATERWAY], ROW_NO, "inner"
    ).select(
        *REPORT_COLUMNS,
        struct(*TREND_COLUMNS).alias("before"),
        (col(ROW_NO) < col("start")).alias("is_lead_in"),
    )


def _select_recompute_window(history_df: DataFrame) -> DataFrame:
    """Select the reports a batch can affect, plus the lookback rows needed to recompute them.

    The lookback takes the latest rows both with and without a total, which covers the longest
    rolling window and the last non-null total.
    """
    preceding_df = history_df.filter("is_lead_in").withColumn(
        "has_total", isnotnull(TOTAL_COLUMN)
    )
    max_window_rows = max(ROLLING_WINDOW_ROWS.values())
    lookback_df = first_k_rows_per_group(
        preceding_df, [WATERWAY, "has_total"], [desc(ROW_NO)], max_window_rows
    )
    return history_df.filter(~col("is_lead_in")).unionByName(
        lookback_df.select(*history_df.columns)
    )


def stream_canal_rolling(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain each waterway's percent change and rolling means, recomputing for late reports."""
    out_dir = out_dir or new_unique_path(spark, "canal-stream")
    reports_df = filter_valid_dates(read_stream(spark, data_dir, CANAL, pace)).select(
        *REPORT_COLUMNS
    )
    schema = StructType(list(reports_df.schema))
    for name in TREND_COLUMNS:
        schema.add(name, "double")
    target_table = UpsertTable(
        spark, f"{out_dir}/canal_rolling", schema, (ROW_NO,), (WATERWAY,)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = batch_df.withColumn("is_lead_in", lit(False))
        history_df = _get_waterway_history(target_table.read(near=batch_df), batch_df)
        window_df = _select_recompute_window(history_df).unionByName(
            incoming_df, allowMissingColumns=True
        )
        with temporary_stages(spark), cached(history_df), cached(window_df):
            recomputed_df = (
                add_trend_columns(partition_by_waterway(window_df))
                .rows()
                .filter(~col("is_lead_in"))
            )
            target_table.upsert(
                recomputed_df.filter(~col("before").eqNullSafe(struct(*TREND_COLUMNS))),
                batch_id,
            )

    run_stream(
        reports_df.writeStream.foreachBatch(process_batch),
        out_dir,
        "canal_rolling",
        pace,
    )
    return target_table.read()
