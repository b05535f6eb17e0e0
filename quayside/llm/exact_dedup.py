"""Exact deduplication by distributed most-significant-digit radix partitioning.

Documents are grouped by their leading bytes, and each group is repeatedly split by the next bytes
until it holds a single document or its texts are exhausted. Texts are compared byte by byte, so
hash collisions cannot cause false matches. A digit is a run of bytes that widens at each level:
most documents are resolved at the first level, and a one-megabyte text needs only four.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    octet_length,
    struct,
    substr,
    substring,
    when,
)

from quayside.functions.expressions import quoted
from quayside.llm.documents import (
    select_with_doc_id,
    filter_by_doc_ids,
    lower_ascii,
    text_or_empty,
)
from quayside.llm.grouping import add_group_aggregates
from quayside.operators.joins import union_all
from quayside.storage import materialize, materialize_result

_DIGIT_GROWTH_FACTOR = 16
_MAX_DIGIT_BYTES = 1 << 24


def find_exact_duplicates(
    docs: DataFrame,
    normalize: Callable[[Column], Column] = lower_ascii,
    carry: Sequence[str] = (),
    first_digit_bytes: int = 256,
) -> DataFrame:
    """Group the documents whose normalized texts are identical.

    Each output row has ``doc_id``, the pass-through ``carry`` columns, ``keep_id`` (the group's
    largest id), ``group_size`` (its row count), and ``kept`` (whether this document is retained).

    Null text is treated as empty. Duplicate rows each count towards the group size and get the same
    result. Rows with a null id are dropped, and empty input returns no rows.
    """
    if first_digit_bytes < 1:
        raise ValueError("A digit must have at least one byte.")
    unresolved_df = select_with_doc_id(
        docs,
        struct(col("doc_id").cast("long").alias("doc_id"), *map(quoted, carry)).alias(
            "row"
        ),
        lit(0).cast("long").alias("branch"),
        normalize(text_or_empty()).cast("binary").alias("rest"),
    )
    groups_df = materialize_result(
        docs.sparkSession, lambda: _radix_partition(unresolved_df, first_digit_bytes)
    )
    row = col("row").withField("keep_id", col("keep_id"))
    row = row.withField("group_size", col("group_size"))
    row = row.withField("kept", col("row.doc_id") == col("keep_id"))
    return groups_df.select(row.alias("row")).select("row.*")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Keep one row, with all its columns, per group found by ``find_exact_duplicates``."""
    return filter_by_doc_ids(docs, find_exact_duplicates(docs).filter("kept"))


def _radix_partition(unresolved_df: DataFrame, digit_bytes: int) -> DataFrame:
    """Partition level by level, passing on only the unresolved rows and their remaining text."""
    resolved_dfs = []
    while True:
        level_df = materialize(_split_branches(unresolved_df, digit_bytes))
        resolved_dfs.append(
            level_df.filter("is_decided").select("row", "keep_id", "group_size")
        )
        unresolved_df = level_df.filter("NOT is_decided").select(
            "row.doc_id", "row", col("keep_id").alias("branch"), "rest"
        )
        if unresolved_df.isEmpty():
            return union_all(resolved_dfs)
        digit_bytes = min(digit_bytes * _DIGIT_GROWTH_FACTOR, _MAX_DIGIT_BYTES)


def _split_branches(df: DataFrame, digit_bytes: int) -> DataFrame:
    """Split each branch by its next ``digit_bytes`` bytes, keying new branches by largest id."""
    digits_df = df.withColumns(
        {
            "digit": substring("rest", 1, digit_bytes),
            "rest": substr("rest", lit(digit_bytes + 1)),
        }
    )
    aggregations = {"keep_id": (F.max, col("doc_id")), "group_size": (F.sum, lit(1))}
    grouped_df = add_group_aggregates(
        digits_df,
        ["branch", "digit"],
        "doc_id",
        aggregations,
        having=col("group_size") > 1,
    )
    is_decided = col("group_size").isNull() | (octet_length("digit") < digit_bytes)
    return grouped_df.select(
        "row",
        coalesce("keep_id", "doc_id").alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        is_decided.alias("is_decided"),
        when(~is_decided, col("rest")).alias("rest"),
    )
