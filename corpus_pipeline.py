"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages
except the last preserve the input schema.

Edge cases: the first stage drops documents whose text is null or has no words. The first four
stages drop rows with a null ``doc_id``, and the first three deduplicate repeated rows. Nulls in
other columns and arbitrarily named columns pass through. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.llm.exact_dedup import drop_exact_duplicates
from quayside.llm.jaccard_join import drop_near_duplicates
from quayside.llm.mixing import apply_mix
from quayside.llm.quality import drop_low_quality
from quayside.llm.queries import (
    document_site_columns,
    load,
    pack_and_list_pieces,
    plan_training_mix,
)
from quayside.storage import IterationCheckpoint


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on the labels in ``sf_dir``."""
    return drop_low_quality(
        docs, load(spark, sf_dir, "labels"), *document_site_columns()
    )


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring ASCII case and keeping the largest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (0.8 Jaccard on five-word shingles)."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. A document sampled twice yields two rows."""
    return apply_mix(docs, plan_training_mix(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the resampled documents into sequences and return the position of each chunk."""
    return pack_and_list_pieces(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", remove_copies),
    ("jaccard_join", remove_near_copies),
    ("source_mix", mix_sources),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing after each stage."""
    docs = load(spark, sf_dir, "documents")
    checkpoint = IterationCheckpoint()
    for _, stage in STAGES:
        docs = checkpoint.advance(stage(spark, docs, sf_dir))
    return docs
