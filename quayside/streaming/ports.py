"""Streaming job for port records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from quayside.cleaning.ports import CONGESTION_WEIGHT, risk_score, parse_max_depth
from quayside.operators.ranking import first_k_rows_per_group, top_k
from quayside.plans.ports import CONGESTION, rank_by_risk
from quayside.sources.tables import PORTS, ROW_NO
from quayside.sources.upserts import UpsertTable
from quayside.storage import new_unique_path
from quayside.streaming.runner import AVAILABLE_NOW, Pace, read_stream, run_stream

# A risk score gap large enough that rounding to three decimals cannot turn it into a tie.
_SCORE_SAFETY_MARGIN = 0.003


def select_top_k_candidates(ports_df: DataFrame, k: int) -> DataFrame:
    """Select the ports that are in the top ``k`` by risk, or could be once a deeper port arrives.

    As the maximum depth grows, the score gap between two ports moves linearly from its current
    value to their weighted congestion gap. A port that trails the entire current top ``k`` at both
    extremes can never enter it and is pruned. The deepest port is always retained because scores
    are normalized by its depth.
    """
    depth = col("max_depth")
    congestion = col(CONGESTION)
    ports_df = ports_df.filter(depth.isNotNull())
    global_max_depth = ports_df.agg(F.max(depth)).first()[0]
    if global_max_depth is not None and global_max_depth > 0:
        score = risk_score(lit(global_max_depth))
        top_k_df = top_k(ports_df.withColumn("score", score), "score", k, ROW_NO)
        n, min_score, min_congestion = top_k_df.agg(
            count("*"), F.min("score"), F.min(congestion)
        ).first()
        is_candidate = congestion.isNotNull()
        if n == k:
            is_candidate = (score >= min_score - _SCORE_SAFETY_MARGIN) | (
                congestion >= min_congestion - _SCORE_SAFETY_MARGIN / CONGESTION_WEIGHT
            )
        ports_df = ports_df.filter(is_candidate | (depth == global_max_depth))
    return first_k_rows_per_group(
        ports_df, ["max_depth", CONGESTION], [ROW_NO], k
    ).drop("position")


def stream_riskiest_ports(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    k: int = 8,
) -> DataFrame:
    """Maintain the top ``k`` ports by risk, storing only the candidates that can still rank."""
    out_dir = out_dir or new_unique_path(spark, "ports-stream")
    ports_df = parse_max_depth(read_stream(spark, data_dir, PORTS, pace)).select(
        ROW_NO, "port_name", "country", "max_depth", CONGESTION
    )
    candidates_table = UpsertTable(
        spark, f"{out_dir}/risk_contenders", ports_df.schema, (ROW_NO,)
    )

    def rank_candidates() -> DataFrame:
        candidates_df = candidates_table.read()
        return rank_by_risk(
            candidates_df, candidates_df.agg(F.max("max_depth")).scalar(), k
        )

    ranking_table = UpsertTable(
        spark, f"{out_dir}/riskiest_ports", rank_candidates().schema, ("position",)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        candidates_table.replace(
            select_top_k_candidates(candidates_table.read().unionByName(batch_df), k),
            batch_id,
        )
        ranking_table.replace(rank_candidates(), batch_id)

    run_stream(
        ports_df.writeStream.foreachBatch(process_batch),
        out_dir,
        "riskiest_ports",
        pace,
    )
    return ranking_table.read()
