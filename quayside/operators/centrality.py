"""PageRank implemented with iterative joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnull,
    lit,
    monotonically_increasing_id,
    when,
)

from quayside.operators.joins import salted_lookup_join
from quayside.operators.skew import HotKeys
from quayside.storage import materialize

# Number of iterations in one query plan before the scores are checkpointed to shared storage.
_ITERATIONS_PER_STAGE = 5
_VIRTUAL_NODE_ID = -1


def pagerank(
    edges_df: DataFrame, damping: float = 0.85, iterations: int = 20
) -> DataFrame:
    """Compute each ``node``'s weighted PageRank ``score`` from ``(source, target, weight)`` edges.

    Nodes may be of any type and weights must be positive. A sink (a node with no outgoing edges)
    distributes its score uniformly over all nodes. A virtual node holds the total score of the
    sinks, so each iteration is a single join and aggregation with no separate pass for that total.
    """
    edges_df = materialize(edges_df)
    endpoints_df = edges_df.selectExpr(
        "inline(array(struct(source AS node, weight), struct(target AS node, NULL AS weight)))"
    )
    nodes_df = materialize(
        endpoints_df.groupBy("node")
        .agg(F.sum("weight").alias("sent"))
        .withColumn("id", monotonically_increasing_id())
    )
    n_nodes, n_sinks = nodes_df.agg(count("*"), count_if(isnull("sent"))).first()
    uniform_prob = 1 / max(n_nodes, 1)
    transitions_df = materialize(
        _build_transition_weights(edges_df, nodes_df, uniform_prob)
    )

    base_score = when(col("id") == _VIRTUAL_NODE_ID, n_sinks * uniform_prob).otherwise(
        uniform_prob
    )
    incoming_score = F.sum(col("share") * col("score"))
    next_score = ((1 - damping) * base_score + damping * incoming_score).alias("score")
    scores_df = transitions_df.select("id").distinct().withColumn("score", base_score)
    hot_sources = HotKeys.of(transitions_df, ["giver"])
    for iteration in range(1, iterations + 1):
        sources_df = scores_df.withColumnRenamed("id", "giver")
        contributions_df = salted_lookup_join(
            transitions_df, sources_df, ["giver"], "id", "inner", hot=hot_sources
        )
        scores_df = contributions_df.groupBy("id").agg(next_score)
        if iteration % _ITERATIONS_PER_STAGE == 0 and iteration < iterations:
            scores_df = materialize(scores_df)
    return nodes_df.join(scores_df, "id").select("node", "score")


def _build_transition_weights(
    edges_df: DataFrame, nodes_df: DataFrame, uniform_prob: float
) -> DataFrame:
    """Return the transition weight ``share`` from ``giver`` to ``id``, including virtual edges.

    The virtual node links to every node and receives a copy of every contribution to a sink.
    """
    sources_df = nodes_df.select(
        col("node").alias("source"), col("id").alias("giver"), "sent"
    )
    targets_df = nodes_df.select(
        col("node").alias("target"), "id", isnull("sent").alias("is_sink")
    )
    hot_targets = HotKeys.of(edges_df, ["target"])
    indexed_df = salted_lookup_join(edges_df, sources_df, ["source"], "target")
    indexed_df = salted_lookup_join(
        indexed_df, targets_df, ["target"], "giver", hot=hot_targets
    )
    share = col("weight") / col("sent")
    transitions_df = indexed_df.select(
        "giver", "id", "is_sink", share.alias("share")
    ).unionByName(
        targets_df.select(
            lit(_VIRTUAL_NODE_ID).alias("giver"),
            "id",
            "is_sink",
            lit(uniform_prob).alias("share"),
        )
    )
    sink_share = F.sum(when(col("is_sink"), col("share")).otherwise(0.0))
    to_virtual_df = (
        transitions_df.filter(col("is_sink") | (col("giver") == _VIRTUAL_NODE_ID))
        .groupBy("giver")
        .agg(lit(_VIRTUAL_NODE_ID).alias("id"), sink_share.alias("share"))
    )
    return transitions_df.drop("is_sink").unionByName(to_virtual_df)
