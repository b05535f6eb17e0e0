"""Tests for k-d tree sharding against a recursive, in-memory reference implementation."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import pyarrow.parquet as pq
from pyspark.sql.functions import col, length, lit

from quayside.llm.sharding import assign_shards, categorical_coordinate, write_shards
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, numbered


def reference_shards(points, first_shard, n_shards, scales):
    """Map each point's ID to its shard. Points are (coordinates, checksum, id, size) tuples."""
    if n_shards == 1 or not points:
        return {point[2]: first_shard for point in points}
    dimensions = zip(zip(*(point[0] for point in points)), scales)
    widths = [(max(values) - min(values)) / scale for values, scale in dimensions]
    axis = widths.index(max(widths))
    points = sorted(points, key=lambda point: (point[0][axis], *point[1:3]))
    sizes = [point[3] for point in points]
    n_left = n_shards // 2
    target_size = sum(sizes) * (n_left / n_shards)
    split_index = sum(
        end - size / 2 < target_size for end, size in zip(accumulate(sizes), sizes)
    )
    left = reference_shards(points[:split_index], first_shard, n_left, scales)
    return left | reference_shards(
        points[split_index:], first_shard + n_left, n_shards - n_left, scales
    )


def assert_contiguous_positions(assignments):
    slots_by_shard = defaultdict(list)
    for row in sorted(assignments, key=lambda row: (row.doc_id, row.slot)):
        slots_by_shard[row.shard].append(row.slot)
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())


def test_nodes_split_at_weighted_median_of_widest_dimension(spark):
    rng = random.Random(12)
    rows = numbered(
        ["x" * rng.randint(0, 90) for _ in range(400)] + ["hot copy " * 5] * 200
    )
    points = [
        ((len(t), i * i % 101), zlib.crc32(t.encode()), i, len(t) + 1) for i, t in rows
    ]
    scales = [
        max(values) - min(values) for values in zip(*(point[0] for point in points))
    ]
    total_size = sum(point[3] for point in points)
    dimensions = [length("text"), col("doc_id") * col("doc_id") % 101]
    assignments = assign_shards(
        documents(spark, rows), dimensions, total_size // 7 + 1
    ).collect()

    assert {row.doc_id: row.shard for row in assignments} == reference_shards(
        points, 0, 7, scales
    )
    assert {(r.text_crc32, r.doc_id, r.size) for r in assignments} == {
        point[1:] for point in points
    }
    shard_sizes = Counter()
    for row in assignments:
        shard_sizes[row.shard] += row.size
    assert all(abs(size - total_size / 7) <= 91 for size in shard_sizes.values())
    assert_contiguous_positions(assignments)


def test_edge_case_rows_are_assigned_and_written(spark, tmp_path):
    rows = [
        *numbered([*EDGE_CASE_TEXTS, "y" * 500_000]),
        (500, "twice", "en"),
        (500, "twice", "en"),
    ]
    docs_df = documents(spark, [*rows, (None, "no id")]).withColumn(
        "slot", lit("extra")
    )
    assignments_df = assign_shards(
        docs_df, [categorical_coordinate(col("lang")), length("text")], n_shards=4
    )
    assignments = assignments_df.collect()
    assert sorted(row.doc_id for row in assignments) == sorted(row[0] for row in rows)
    assert {row.shard for row in assignments} <= set(range(4))
    assert_contiguous_positions(assignments)

    write_shards(docs_df, assignments_df, str(tmp_path / "out"))
    texts = {row[0]: row[1] for row in rows}
    for shard in {row.shard for row in assignments}:
        expected = [
            texts[row.doc_id] for row in sorted(assignments) if row.shard == shard
        ]
        assert (
            pq.read_table(tmp_path / "out" / f"shard={shard}")["text"].to_pylist()
            == expected
        )


def test_empty_input_returns_no_shards(spark):
    assert (
        assign_shards(documents(spark, []), [length("text")], n_shards=2).collect()
        == []
    )
