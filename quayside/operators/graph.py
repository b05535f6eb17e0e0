"""Connected components and shortest paths for edge tables with ``bigint`` node ids.

Each iteration is checkpointed to shared storage, so query plans stay short and losing an executor
costs at most one step. Edges are range-partitioned by both endpoints, which splits a high-degree
node across many tasks and co-locates nodes with nearby ids.
"""

from __future__ import annotations

import math
from functools import partial
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    min_by,
    spark_partition_id,
    struct,
    when,
)

from quayside.operators import graph_blocks
from quayside.operators.joins import lookup_join, salted_lookup_join, union_all
from quayside.runtime import block_rows
from quayside.storage import IterationCheckpoint, materialize, materialize_result

# An edge is only a few numbers in NumPy arrays, so a task fits several times more edges than rows.
_EDGES_PER_BLOCK_ROW = 4
# After this many iterations, the search prunes settled edges and repartitions the rest.
_ITERATIONS_PER_SWEEP = 8
_ROOTS_SCHEMA = "node long, root long, home boolean"


def _get_edges_per_block(edges_df: DataFrame) -> int:
    return _EDGES_PER_BLOCK_ROW * block_rows(edges_df.sparkSession)


def _repartition_arcs(arcs_df: DataFrame, n_arcs: int | None, size: int) -> DataFrame:
    """Partition arcs into blocks of ``size``, or use the session's parallelism if uncounted."""
    if n_arcs and n_arcs <= size:
        return arcs_df.coalesce(1)
    partition_args = [math.ceil(n_arcs / size)] if n_arcs else []
    return arcs_df.repartitionByRange(*partition_args, "a", "b").sortWithinPartitions(
        "a"
    )


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges ``(a, b)`` with a node id from its ``component``.

    Each task contracts the nodes connected by its local edges, and the contracted nodes form the
    next, smaller graph. A task sees whole neighbourhoods and picks their representatives at random,
    so each level removes a constant fraction of the nodes and a long chain takes O(log n) levels.
    """
    levels = []
    n_arcs = None
    checkpoint = IterationCheckpoint()
    size = _get_edges_per_block(edges_df)
    for level in count():
        arcs_df = edges_df.selectExpr(
            "inline(array(struct(a, b), struct(b AS a, a AS b)))"
        )
        merge = partial(graph_blocks.merge_connected, max_rows=2 * size, seed=level)
        roots_df = materialize(
            _repartition_arcs(arcs_df, n_arcs, size).mapInArrow(merge, _ROOTS_SCHEMA)
        )
        parents_df = roots_df.groupBy("node").agg(
            coalesce(F.min(when(col("home"), col("root"))), F.min("root")).alias(
                "parent"
            )
        )
        levels.append(parents_df)
        edges_df = checkpoint.advance(
            roots_df.join(parents_df, "node")
            .filter(col("root") != col("parent"))
            .select(
                least("root", "parent").alias("a"),
                greatest("root", "parent").alias("b"),
            )
            .distinct()
        )
        n_arcs = 2 * edges_df.count()
        if n_arcs == 0:
            break

    labels_df = levels.pop().withColumnRenamed("parent", "component")
    for parents_df in reversed(levels):
        parent_labels_df = labels_df.withColumnRenamed("node", "parent")
        labelled_df = lookup_join(parents_df, parent_labels_df, ["parent"])
        labels_df = labelled_df.select(
            "node", coalesce("component", "parent").alias("component")
        )
    return labels_df


def partition_edges_by_component(edges_df: DataFrame, size: int) -> DataFrame:
    """Materialize the edges partitioned by ``block``, with about ``size`` edges per block.

    A component that fits in a block is kept together, regardless of its node ids. Larger components
    are split by id range.
    """
    n_blocks = math.ceil(edges_df.count() / size)
    if n_blocks <= 1:
        return materialize(edges_df.withColumn("block", lit(0)), "block")
    labels_df = materialize(
        connected_components(edges_df).withColumnRenamed("node", "a")
    )
    labelled_df = materialize(salted_lookup_join(edges_df, labels_df, ["a"], "b"))
    oversized_df = labelled_df.groupBy("component").count().filter(col("count") > size)
    split_key = when(isnotnull("count"), struct("a", "b"))
    salted_df = labelled_df.withColumn("_ends", F.hash("a", "b"))
    flagged_df = salted_lookup_join(salted_df, oversized_df, ["component"], "_ends")
    partitioned_df = flagged_df.repartitionByRange(n_blocks, "component", split_key)
    blocks_df = partitioned_df.select(
        *edges_df.columns, spark_partition_id().alias("block")
    )
    return materialize(blocks_df, "block")


def shortest_distances(edges_df: DataFrame, sources_df: DataFrame) -> DataFrame:
    """Return each reachable ``node`` with its shortest ``distance`` from any source.

    ``edges_df`` holds undirected ``(a, b, length)`` edges with non-negative lengths, and
    ``sources_df`` has one ``(node, distance)`` row per source. A task relaxes its whole block, so a
    component that fits in a block converges in one iteration. In larger components, blocks exchange
    improved distances, and only the blocks that received updates are read again.
    """

    def search() -> DataFrame:
        remaining_df = edges_df
        distances_df = sources_df.select("node", "distance")
        converged = False
        while not converged:
            blocks = partition_edges_by_component(
                remaining_df, _get_edges_per_block(edges_df)
            )
            distances_df, converged = _relax_distances(blocks, distances_df)
            remaining_df = (
                None if converged else _get_active_edges(blocks, distances_df)
            )
        return distances_df

    return materialize_result(edges_df.sparkSession, search)


def _relax_distances(
    blocks: DataFrame, distances_df: DataFrame
) -> tuple[DataFrame, bool]:
    """Run one sweep over fixed blocks and return the distances and whether they have converged."""
    endpoints = explode(array("a", "b")).alias("node")
    block_nodes_df = materialize(blocks.select("block", endpoints).distinct())
    frontier_df = distances_df.withColumn("found_in", lit(-1))
    distance_dfs = [distances_df]
    seed_dfs = []
    for _ in range(_ITERATIONS_PER_SWEEP):
        seed_dfs.append(materialize(block_nodes_df.join(frontier_df, "node")))
        updates_df = seed_dfs[-1].filter(col("block") != col("found_in"))
        active = [row.block for row in updates_df.select("block").distinct().collect()]
        if not active:
            break
        frontier_df = _relax(blocks, union_all(seed_dfs), active)
        distance_dfs.append(frontier_df.drop("found_in"))
    shortest_df = (
        union_all(distance_dfs).groupBy("node").agg(F.min("distance").alias("distance"))
    )
    return (materialize(shortest_df), False) if active else (shortest_df, True)


def _relax(blocks: DataFrame, seeds: DataFrame, active: list[int]) -> DataFrame:
    """Relax the active blocks and return each improved distance with its ``found_in`` block."""
    is_active = expr(f"block IN ({', '.join(map(str, active))})")
    edges, seeds = (df.filter(is_active).groupBy("block") for df in (blocks, seeds))
    schema = "node long, distance double, found_in int"
    candidates_df = edges.cogroup(seeds).applyInArrow(graph_blocks.relax, schema)
    min_exprs = F.min("distance").alias("distance"), min_by(
        "found_in", "distance"
    ).alias("found_in")
    return materialize(candidates_df.groupBy("node").agg(*min_exprs))


def _get_active_edges(edges_df: DataFrame, distances_df: DataFrame) -> DataFrame:
    """Return the edges that may still shorten a path."""
    for end, other_end in (("a", "b"), ("b", "a")):
        edges_df = salted_lookup_join(
            edges_df, distances_df.toDF(end, f"distance_{end}"), [end], other_end
        )
    edges_df = materialize(edges_df.fillna(math.inf, ["distance_a", "distance_b"]))
    candidate_distance = least("distance_a", "distance_b") + col("length")
    max_distance = greatest("distance_a", "distance_b")
    # The smallest pending candidate is a lower bound on any distance found later.
    lower_bound = (
        edges_df.filter(candidate_distance < max_distance)
        .agg(F.min(candidate_distance))
        .scalar()
    )
    is_active = (candidate_distance < max_distance) | (
        lower_bound + col("length") < max_distance
    )
    return materialize(edges_df.filter(is_active).select("a", "b", "length"))
