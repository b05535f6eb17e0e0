"""Helpers for reading tables as streams and running streaming queries."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from quayside.sources.tables import TableSpec, conform_to_schema
from quayside.storage import escape_glob, list_paths, create_empty_df, read_table


@dataclass(frozen=True)
class Pace:
    """Trigger and micro-batch size settings for a file stream.

    By default the stream processes all available files and stops, which suits a scheduled job.
    With an ``interval`` such as ``"1 minute"``, it polls for new files until it is stopped.
    """

    files_per_batch: int | None = None
    interval: str | None = None


AVAILABLE_NOW = Pace()


def read_stream(
    spark: SparkSession, data_dir: str, table: TableSpec, trigger_config: Pace
) -> DataFrame:
    """Read ``data_dir/NAME.parquet`` as a stream with its declared schema."""
    reader = spark.readStream.schema(table.schema)
    if trigger_config.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", trigger_config.files_per_batch)
    # A streaming source must be a folder or a glob; the braces allow single-file tables too.
    df = reader.parquet(f"{escape_glob(data_dir)}/{{{table.name}.parquet}}")
    return conform_to_schema(df, table.columns, table.name)


def run_stream(
    writer: DataStreamWriter, out_dir: str, name: str, trigger_config: Pace
) -> None:
    """Run a query from its checkpoint under ``out_dir`` until it has caught up or is stopped."""
    trigger = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    writer = writer.option("checkpointLocation", f"{out_dir}/checkpoints/{name}")
    query = writer.trigger(**trigger).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def append_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Append a batch as its own partition. A replay overwrites it, so the write is idempotent."""
    df.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")


def read_appended(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read all appended batches, or return an empty DataFrame if there are none yet."""
    if not list_paths(spark, path, "batch=*"):
        return create_empty_df(spark, schema)
    return read_table(spark, path, schema=schema).drop("batch")
