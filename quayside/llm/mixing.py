"""Weighted source mixing, with shards assigned by a hypergeometric splitting tree.

Each source is read in a seeded random order, over multiple epochs if needed, until it reaches its
target size. That stream is divided into equal-sized blocks. The exact block quotas of all sources
are then split recursively between the two halves of the shards by a multivariate hypergeometric
draw. Each shard gets the composition a global shuffle of blocks would give, without that shuffle.
A shard samples its share from each source's permuted blocks and shuffles its documents locally.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    floor,
    greatest,
    lit,
    sequence,
    struct,
    xxhash64,
)

from quayside.functions.expressions import quoted
from quayside.llm.arrays import Batches, lengths_to_segment_ids, concat_ranges
from quayside.llm.documents import select_with_doc_id, text_or_empty, word_count
from quayside.operators.joins import lookup_join
from quayside.operators.running import with_running_total
from quayside.sources.tables import create_small_df
from quayside.storage import materialize

MAX_SOURCES = 100_000

# NumPy's hypergeometric sampler requires a population of less than one billion.
_MAX_BLOCKS = 900_000_000
_SOURCES_SCHEMA = "source string, source_no long, source_size long, target double"


@dataclass(frozen=True)
class Corpus:
    """The ``doc_id``, ``source`` and ``size`` of all documents, and the total size of each source.

    Sources are sorted by code point, with the null source last.
    """

    documents: DataFrame
    source_sizes: Mapping[str | None, int]


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan for a mix.

    ``documents`` extends the corpus documents with ``source_size`` and ``target``. ``draws`` has
    one row per sample, with its ``doc_id``, ``epoch``, ``shard`` and ``order`` within the shard.
    """

    documents: DataFrame
    draws: DataFrame
    n_shards: int


def compute_corpus_sizes(docs: DataFrame, size: Column | None = None) -> Corpus:
    """Compute document and source sizes, in words by default. This is the only scan of the texts.

    Null is treated as a separate source, and a null text or size counts as 0. Duplicate rows are
    each counted, and rows with a null id are dropped. Raises ``ValueError`` if there are more than
    ``MAX_SOURCES`` sources.
    """
    size = (
        word_count(text_or_empty())
        if size is None
        else greatest(size.cast("long"), lit(0))
    )
    documents_df = materialize(
        select_with_doc_id(docs, col("source").cast("string"), size.alias("size"))
    )
    source_totals = (
        documents_df.groupBy("source").agg(F.sum("size")).take(MAX_SOURCES + 1)
    )
    if len(source_totals) > MAX_SOURCES:
        raise ValueError(
            f"A mix takes at most {MAX_SOURCES} sources; group them first."
        )
    return Corpus(
        documents_df,
        dict(sorted(source_totals, key=lambda row: (row[0] is None, row[0]))),
    )


def compute_source_targets(
    sizes: Mapping[str | None, int],
    weights: Mapping[str | None, float],
    total: float,
    max_epochs: int,
) -> dict[str | None, float]:
    """Allocate ``total`` by weight, capping each source at ``max_epochs`` times its size.

    Any excess is redistributed to the other sources, or left unallocated if all are capped. Sources
    without a weight get a target of 0.
    """
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("Weights must not be negative.")
    active_weights = {
        source: Fraction(weights[source]) for source in sizes if weights.get(source)
    }
    targets = dict.fromkeys(sizes, 0.0)
    remaining_size = Fraction(total)
    remaining_weight = sum(active_weights.values())
    for source in sorted(
        active_weights, key=lambda source: sizes[source] / active_weights[source]
    ):
        share = min(
            remaining_size * active_weights[source] / remaining_weight,
            max_epochs * sizes[source],
        )
        targets[source] = float(share)
        remaining_size = remaining_size - share
        remaining_weight = remaining_weight - active_weights[source]
    return targets


def plan_mix(
    corpus: Corpus,
    weights: Mapping[str | None, float],
    scale: float = 1.0,
    max_epochs: int = 2,
    shard_size: int = 8_000_000,
    blocks_per_shard: int = 512,
    seed: int = 0,
) -> MixPlan:
    """Plan the document samples and their shards for a mix of ``scale`` times the corpus size.

    Documents are sampled whole, and none is repeated until its source completes an epoch. The last
    document of a source is chosen by best fit, so the target is missed by at most half a document.
    Documents of size 0 are never sampled, and an empty corpus gives an empty mix. The plan depends
    on the ``seed`` and the rows, but not on their order or partitioning.
    """
    spark = corpus.documents.sparkSession
    sizes = corpus.source_sizes
    targets = compute_source_targets(
        sizes, weights, scale * sum(sizes.values()), max_epochs
    )
    n_shards = max(math.ceil(sum(targets.values()) / shard_size), 1)
    n_blocks = min(n_shards * blocks_per_shard, _MAX_BLOCKS)
    block_size = max(math.ceil(sum(targets.values()) / n_blocks), 1)
    quotas = np.array(
        [math.ceil(target / block_size) for target in targets.values()], np.int64
    )

    sources = [
        (source, source_no, sizes[source], targets[source])
        for source_no, source in enumerate(sizes)
    ]
    sources = broadcast(create_small_df(spark, sources, _SOURCES_SCHEMA))
    documents_df = lookup_join(corpus.documents, sources, ["source"], nulls_equal=True)
    size = col("size")
    random_order = [xxhash64("doc_id", lit(seed)), "doc_id"]
    candidates_df = (
        materialize(
            with_running_total(
                documents_df.filter(size > 0), ["source_no"], random_order, size
            )
        )
        .withColumn("epoch", explode(sequence(lit(0), lit(max_epochs - 1))))
        .withColumn("start", col("epoch") * col("source_size") + col("weight_before"))
    )
    sampled_df = _limit_to_targets(candidates_df).withColumn(
        "block", floor(col("start") / block_size)
    )
    sample_blocks = partial(_sample_blocks, quotas=quotas, n_shards=n_shards, seed=seed)
    blocks_df = spark.range(n_shards).mapInArrow(
        sample_blocks, "source_no long, block long, shard int"
    )
    draws_df = sampled_df.join(blocks_df, ["source_no", "block"]).select(
        "doc_id",
        "epoch",
        "shard",
        xxhash64(lit(seed), "source_no", "start").alias("order"),
    )
    return MixPlan(documents_df.drop("source_no"), draws_df, n_shards)


def apply_mix(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Return one row of ``docs`` per draw in the plan, with one shuffled shard per partition."""
    row_struct = struct(*map(quoted, docs.columns)).alias("row")
    deduplicated_df = (
        select_with_doc_id(docs, row_struct)
        .repartition("doc_id")
        .dropDuplicates(["doc_id"])
    )
    sharded_df = deduplicated_df.join(plan.draws, "doc_id").repartitionById(
        plan.n_shards, "shard"
    )
    return sharded_df.sortWithinPartitions("order").select("row.*")


def allocate_shard_slots(
    quotas: np.ndarray, n_shards: int, shard: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first slot and the slot count allocated to a shard from each source's quota.

    The draw at each tree node is seeded by that node, so shards can traverse the tree independently
    and still get consistent allocations.
    """
    low = 0
    high = n_shards
    first_slots = np.zeros_like(quotas)
    while high - low > 1:
        middle = (low + high) // 2
        n_blocks = int(quotas.sum()) * (middle - low) // (high - low)
        rng = np.random.default_rng([seed, low, high])
        left_quotas = rng.multivariate_hypergeometric(quotas, n_blocks)
        if shard < middle:
            high, quotas = middle, left_quotas
        else:
            low = middle
            first_slots = first_slots + left_quotas
            quotas = quotas - left_quotas
    return first_slots, quotas


def _limit_to_targets(candidates_df: DataFrame) -> DataFrame:
    """Keep the candidates that end within their source's target, plus the best fit for the gap."""
    size = col("size")
    gap = col("target") - col("start")
    # At most one candidate per source straddles the target.
    boundary_df = candidates_df.filter((gap > 0) & (size > gap)).select(
        "source_no", "epoch", "start"
    )
    best_fit_df = (
        candidates_df.filter(size > gap)
        .drop("start")
        .join(broadcast(boundary_df), ["source_no", "epoch"])
        .filter(size < 2 * gap)
        .groupBy(*boundary_df.columns)
        .agg(F.min(struct(F.abs(size - gap), "doc_id"))["doc_id"].alias("doc_id"))
    )
    return (
        candidates_df.filter(size <= gap)
        .select(*best_fit_df.columns)
        .unionByName(best_fit_df)
    )


def _sample_blocks(
    batches: Batches, quotas: np.ndarray, n_shards: int, seed: int
) -> Iterator[pa.RecordBatch]:
    """Map each shard's slots to block ids using an affine permutation of each source's quota."""
    moduli = np.maximum(quotas, 1)
    strides, shifts = np.random.default_rng(seed).integers(
        moduli, size=(2, len(moduli))
    )
    while (has_common_factor := np.gcd(strides, moduli) > 1).any():
        strides += has_common_factor
    for batch in batches:
        for shard in batch["id"].to_pylist():
            first_slots, slot_counts = allocate_shard_slots(
                quotas, n_shards, shard, seed
            )
            source_ids = lengths_to_segment_ids(slot_counts)
            block_ids = (
                concat_ranges(first_slots, slot_counts) * strides[source_ids]
                + shifts[source_ids]
            ) % moduli[source_ids]
            shard_ids = np.full(len(block_ids), shard, np.int32)
            yield pa.record_batch(
                {"source_no": source_ids, "block": block_ids, "shard": shard_ids}
            )
