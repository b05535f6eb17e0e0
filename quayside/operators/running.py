"""Running totals over groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from quayside.storage import materialize


def with_running_total(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str], weight: Column
) -> DataFrame:
    """Add the exclusive running total ``weight_before`` and the group total ``group_weight``.

    Rows are range-partitioned, so one group can span any number of tasks. Each partition's offset
    is the sum of the group's subtotals in earlier partitions. The ``by`` columns must be non-null.
    ``df`` is scanned twice, once to sample the range boundaries.
    """
    partitioned_df = df.repartitionByRange(*by, *order_by).withColumn(
        "_range", spark_partition_id()
    )
    partitioned_df = materialize(partitioned_df)
    group_window = Window.partitionBy(*by)
    subtotal = col("_subtotal")
    offsets_df = (
        partitioned_df.groupBy("_range", *by)
        .agg(F.sum(weight).alias("_subtotal"))
        .withColumn(
            "_offset", F.sum(subtotal).over(group_window.orderBy("_range")) - subtotal
        )
        .withColumn("group_weight", F.sum(subtotal).over(group_window))
    )
    running_window = (
        Window.partitionBy("_range", *by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        partitioned_df.join(offsets_df, ["_range", *by])
        .withColumn(
            "weight_before",
            col("_offset") + F.sum(weight).over(running_window) - weight,
        )
        .drop("_range", "_subtotal", "_offset")
    )
