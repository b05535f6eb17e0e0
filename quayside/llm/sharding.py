"""Partition documents into shards of nearly equal byte size using a k-d tree over metadata.

Each tree node represents a range of shards. It is split along its widest dimension, at the median
weighted by document size, until each leaf is one shard. A shard is therefore a bounding box in
metadata space, so readers filtering by language or length range can prune most shards. Only the
metadata is sorted; the texts are not shuffled until they are written.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    broadcast,
    col,
    crc32,
    element_at,
    lit,
    octet_length,
    shiftright,
    struct,
    when,
    zeroifnull,
)

from quayside.functions.expressions import quoted
from quayside.functions.numbers import finite
from quayside.llm.documents import select_with_doc_id, text_or_empty
from quayside.operators.running import with_running_total
from quayside.storage import IterationCheckpoint, materialize_result

MAX_SHARDS = 1 << 20

_COLUMNS = ("doc_id", "size", "text_crc32", "point")


def categorical_coordinate(category: Column) -> Column:
    """Hash an unordered category to a numeric coordinate, so that equal values are co-located."""
    return F.hash(category).cast("double")


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[Column],
    target_bytes: int = 1 << 30,
    n_shards: int | None = None,
) -> DataFrame:
    """Assign each row to a ``shard`` of about ``target_bytes``, or to one of exactly ``n_shards``.

    The result has ``doc_id``, ``size`` (the text's UTF-8 bytes plus one for a separator),
    ``text_crc32``, ``shard``, and ``slot`` (the zero-based position in the shard, ordered by id).
    ``dimensions`` are numeric expressions, each normalized by its range over the whole table.

    Medians are exact, so each split is off by at most half a document. Ties are broken by text
    checksum and then id. Duplicates with equal metadata share a shard unless a split falls among
    them, which lets a very large group span shards. Shards may be empty if there are few documents.

    Null text is treated as empty, and null or non-finite coordinates sort first. Duplicate rows
    each get a slot, rows without an id are dropped, and empty input gives an empty result.
    """
    if not dimensions:
        raise ValueError("A k-d tree needs at least one dimension.")
    text = text_or_empty().cast("binary")
    rows = select_with_doc_id(
        docs,
        (octet_length(text).cast("long") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
        array(*(finite(dimension.cast("double")) for dimension in dimensions)).alias(
            "point"
        ),
    )
    build_tree = partial(
        _build_partition_tree, rows, len(dimensions), target_bytes, n_shards
    )
    return materialize_result(docs.sparkSession, build_tree)


def write_shards(docs: DataFrame, assignments: DataFrame, out_dir: str) -> None:
    """Write the documents to a new ``out_dir`` as Parquet, partitioned by shard and sorted by slot.

    Columns of ``docs`` named ``shard`` or ``slot`` are replaced.
    """
    payload_df = docs.drop("shard", "slot")
    rows = select_with_doc_id(
        payload_df, struct(*map(quoted, payload_df.columns)).alias("row")
    )
    rows = rows.repartition("doc_id").dropDuplicates(["doc_id"])
    sharded_df = rows.join(assignments, "doc_id").select("row.*", "shard", "slot")
    sorted_df = sharded_df.repartition("shard").sortWithinPartitions("shard", "slot")
    sorted_df.write.partitionBy("shard").parquet(out_dir)


def _build_partition_tree(
    rows: DataFrame, n_dimensions: int, target_bytes: int, n_shards: int | None
) -> DataFrame:
    checkpoint = IterationCheckpoint()
    rows = checkpoint.advance(rows.withColumn("shard", lit(0)))
    total_bytes, *scales = rows.agg(
        F.sum("size"), *_coordinate_ranges(n_dimensions)
    ).first()
    if n_shards is None:
        n_shards = max(math.ceil((total_bytes or 0) / target_bytes), 1)
    if not 1 <= n_shards <= MAX_SHARDS:
        raise ValueError(f"The number of shards must be between 1 and {MAX_SHARDS}.")

    rows = rows.withColumn("span", lit(n_shards))
    for _ in range((n_shards - 1).bit_length()):
        rows = checkpoint.advance(_split_nodes(rows, scales))
    numbered_df = with_running_total(rows.drop("point"), ["shard"], ["doc_id"], lit(1))
    slot = col("weight_before").alias("slot")
    return numbered_df.select("doc_id", "size", "text_crc32", "shard", slot)


def _coordinate_ranges(n_dimensions: int) -> list[Column]:
    coordinates = (col("point")[axis] for axis in range(n_dimensions))
    return [zeroifnull(F.max(value) - F.min(value)) for value in coordinates]


def _split_nodes(rows: DataFrame, scales: Sequence[float]) -> DataFrame:
    """Split each node in two. A node is defined by its first ``shard`` and ``span`` of shards."""
    widths = [
        extent / (scale or 1.0)
        for extent, scale in zip(_coordinate_ranges(len(scales)), scales)
    ]
    widest_axis = array_position("widths", array_max("widths")).cast("int")
    split_axes = rows.groupBy("shard").agg(array(*widths).alias("widths"))
    # Safe to broadcast: one row per node, so at most MAX_SHARDS rows.
    split_axes = broadcast(split_axes.select("shard", widest_axis.alias("axis")))
    projected_df = rows.join(split_axes, "shard").withColumn(
        "along", element_at("point", col("axis"))
    )

    size, span = col("size"), col("span")
    cumulative_df = with_running_total(
        projected_df, ["shard"], ["along", "text_crc32", "doc_id"], size
    )
    lower_span = shiftright(span, 1)
    is_lower = col("weight_before") + size / 2 < col("group_weight") * (
        lower_span / span
    )
    return cumulative_df.select(
        *_COLUMNS,
        (col("shard") + when(is_lower, 0).otherwise(lower_span)).alias("shard"),
        when(is_lower, lower_span).otherwise(span - lower_span).alias("span"),
    )
