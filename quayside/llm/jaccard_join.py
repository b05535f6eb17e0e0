"""Near-duplicate detection by an exact Jaccard similarity self-join on word shingles.

Documents that share a PartEnum signature are candidates. Instead of being expanded into pairs, each
is assigned to the *cluster* of the smallest id with that signature, and tasks compare exact shingle
sets within bounded tiles of a cluster. Pairs that are already connected are skipped, so a group of
near-duplicates costs about one comparison per member, regardless of its size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    inline,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from quayside.llm.arrays import (
    SLICE_BYTES,
    Batches,
    lengths_to_offsets,
    find_run_starts,
    slices,
    segment_sums,
    slice_by_group,
)
from quayside.llm.documents import filter_by_doc_ids, select_texts
from quayside.llm.grouping import (
    OCCURRENCES_SCHEMA,
    aggregate_occurrences,
    find_duplicate_keys,
    add_group_aggregates,
)
from quayside.llm.partenum import compute_signatures
from quayside.llm.words import ShingleSets
from quayside.operators.graph import connected_components
from quayside.operators.joins import salted_lookup_join
from quayside.storage import materialize, materialize_result

# A batch reports a shingle as common (boilerplate) if at least this many documents contain it.
_MIN_COMMON_BATCH_COUNT = 3
_MAX_COMMON_SHINGLES = 1 << 17
_COMMON_FILTER_BITS = 23
# Cap the block size because comparing dissimilar documents is quadratic in the number of rows.
_MAX_BLOCK_ROWS = 192

_SHINGLE_STATS_SCHEMA = (
    "doc_id long, n_shingles long, common array<struct<shingle long, n long>>"
)
_EDGE_COLUMNS = ("a", "b", "n_shared", "n_union")
_EDGE_SCHEMA = ", ".join(f"{name} long" for name in _EDGE_COLUMNS)


@dataclass(frozen=True)
class _SimilarityConfig:
    """Shingle size and Jaccard threshold that determine whether two texts are similar."""

    shingle_words: int
    threshold: Fraction

    @classmethod
    def of(cls, shingle_words: int, threshold: float) -> _SimilarityConfig:
        exact_threshold = Fraction(threshold).limit_denominator(1_000_000)
        if shingle_words < 1 or not 0 < exact_threshold <= 1:
            raise ValueError(
                "Shingles need a word, and the threshold must be above 0, up to 1."
            )
        return cls(shingle_words, exact_threshold)


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_bytes: int = 1 << 19,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, its group's smallest id.

    Each document is represented by its set of ``shingle_words``-word shingles after ASCII
    lowercasing; a shorter text is a single shingle. Two documents match if their Jaccard similarity
    is at least ``threshold``, compared in integer arithmetic. Groups are the connected components
    of these matches, with no false negatives. A task holds about two blocks of a cluster's text at
    a time, each of about ``block_bytes``.

    Texts that are null or have no words match nothing. Duplicate rows get the same result, rows
    with a null id are dropped, and empty input returns no rows.
    """
    likeness = _SimilarityConfig.of(shingle_words, threshold)

    def build_groups() -> DataFrame:
        stats_df, _, components_df = _similarity_self_join(docs, likeness, block_bytes)
        return stats_df.join(components_df, "doc_id", "left").select(
            "doc_id", "n_shingles", coalesce("label", "doc_id").alias("component_id")
        )

    return materialize_result(docs.sparkSession, build_groups)


def find_spanning_edges(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_bytes: int = 1 << 19,
) -> DataFrame:
    """Return similar pairs that span, and so explain, each ``find_near_duplicate_groups`` group.

    Each row has the smaller ``doc_id``, the ``other_id``, the exact intersection and union sizes of
    their shingle sets (``n_shared``, ``n_union``), and the ``similarity``. Only a few edges per
    member are returned, not all pairs: similar documents are always connected, possibly indirectly.

    Rows with a null id and texts that are null or have no words appear in no pair. Duplicate rows
    do not produce self-loops, and empty input returns no rows.
    """
    likeness = _SimilarityConfig.of(shingle_words, threshold)

    def build_edges() -> DataFrame:
        _, edges_df, _ = _similarity_self_join(docs, likeness, block_bytes)
        pairs_df = edges_df.distinct().withColumnsRenamed(
            {"a": "doc_id", "b": "other_id"}
        )
        return pairs_df.withColumn("similarity", col("n_shared") / col("n_union"))

    return materialize_result(docs.sparkSession, build_edges)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest id, with all its columns, from each near-duplicate group."""
    groups_df = find_near_duplicate_groups(docs, shingle_words, threshold)
    return filter_by_doc_ids(
        docs, groups_df.filter(col("doc_id") == col("component_id"))
    )


def _similarity_self_join(
    docs: DataFrame, likeness: _SimilarityConfig, block_bytes: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the shingle statistics, the verified edges, and their connected components."""
    texts_df = select_texts(docs)
    stats_df = materialize(
        texts_df.mapInArrow(
            partial(_compute_shingle_stats, likeness=likeness), _SHINGLE_STATS_SCHEMA
        )
    )
    candidates_df = _generate_candidates(
        texts_df, likeness, _broadcast_common_shingles(stats_df), block_bytes
    )
    return stats_df, *_verify_candidates(candidates_df, likeness)


def _generate_candidates(
    texts_df: DataFrame,
    likeness: _SimilarityConfig,
    common: Broadcast,
    block_bytes: int,
) -> DataFrame:
    """Return the texts that share a signature, with their ``clusters`` and ``size`` in blocks."""
    emit_signatures = partial(_emit_signatures, likeness=likeness, common=common)
    shared_signatures_df = find_duplicate_keys(
        texts_df.mapInArrow(emit_signatures, OCCURRENCES_SCHEMA)
    )
    clusters_df = shared_signatures_df.groupBy("doc_id").agg(
        collect_set("first_id").alias("clusters")
    )
    size_in_blocks = greatest(
        octet_length("text") / block_bytes, lit(1 / _MAX_BLOCK_ROWS)
    )
    return materialize(
        texts_df.join(clusters_df, "doc_id").withColumn("size", size_in_blocks)
    )


def _verify_candidates(
    candidates_df: DataFrame, likeness: _SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Compare candidates within each block, then across blocks where they are still unconnected."""
    members_df = candidates_df.select(
        "doc_id", "size", explode("clusters").alias("cluster")
    )
    sized_df = add_group_aggregates(
        members_df, ["cluster"], "doc_id", {"n_blocks": (F.sum, col("size"))}
    )
    members_df = materialize(
        sized_df.withColumn("n_blocks", ceil("n_blocks").cast("int"))
    )

    def find_edges(tiles_df: DataFrame) -> DataFrame:
        tile_texts_df = salted_lookup_join(
            tiles_df, candidates_df.select("doc_id", "text"), ["doc_id"], "tile"
        )
        sorted_df = tile_texts_df.repartition("tile").sortWithinPartitions(
            "tile", "doc_id"
        )
        return materialize(
            sorted_df.mapInArrow(partial(_emit_edges, likeness=likeness), _EDGE_SCHEMA)
        )

    edges_df = find_edges(_build_intra_block_tiles(members_df))
    components_df = _label_connected_components(edges_df)
    cross_tiles_df = materialize(_build_cross_block_tiles(members_df, components_df))
    if (
        cross_tiles_df.isEmpty()
        or (cross_edges_df := find_edges(cross_tiles_df)).isEmpty()
    ):
        return edges_df, components_df
    edges_df = edges_df.unionByName(cross_edges_df)
    return edges_df, _label_connected_components(edges_df)


def _broadcast_common_shingles(stats_df: DataFrame) -> Broadcast:
    """Broadcast shingles with a minimum share of all reported counts, which bounds their number."""
    batch_counts_df = stats_df.select(inline("common"))
    total_count = batch_counts_df.agg(F.sum("n")).scalar()
    counts_df = batch_counts_df.groupBy("shingle").agg(F.sum("n").alias("n_documents"))
    common_shingles = counts_df.filter(
        col("n_documents") >= total_count / _MAX_COMMON_SHINGLES
    ).toArrow()
    return stats_df.sparkSession.sparkContext.broadcast(
        common_shingles["shingle"].to_numpy()
    )


def _assign_block_id(n_blocks_col: str) -> Column:
    return pmod(xxhash64("doc_id", "cluster"), col(n_blocks_col)).cast("int")


def _all_block_ids(n_blocks_col: str) -> Column:
    return sequence(lit(0), col(n_blocks_col) - 1)


def _build_intra_block_tiles(members_df: DataFrame) -> DataFrame:
    """Build one tile per block, replicating the cluster's first document to connect the blocks."""
    is_first = col("doc_id") == col("cluster")
    block_ids = when(is_first, _all_block_ids("n_blocks")).otherwise(
        array(_assign_block_id("n_blocks"))
    )
    return members_df.withColumn("block", explode(block_ids)).select(
        xxhash64("cluster", "block").alias("tile"),
        "doc_id",
        col("doc_id").alias("label"),
    )


def _build_cross_block_tiles(
    members_df: DataFrame, components_df: DataFrame
) -> DataFrame:
    """Build tiles that compare the outliers of each multi-block cluster with all its members.

    An outlier is a member outside the cluster's largest component (see ``n_stray_blocks``). Every
    pair of members that is not yet connected includes at least one outlier.
    """
    multi_block_df = members_df.filter(col("n_blocks") > 1).join(
        components_df, "doc_id", "left"
    )
    multi_block_df = multi_block_df.withColumn("label", coalesce("label", "doc_id"))
    component_sizes_df = multi_block_df.groupBy("cluster", "label").agg(
        F.sum("size").alias("size")
    )
    split_clusters_df = (
        component_sizes_df.groupBy("cluster")
        .agg(
            F.max(struct("size", "label"))["label"].alias("main"),
            ceil(F.sum("size") - F.max("size")).cast("int").alias("n_stray_blocks"),
        )
        .filter(col("n_stray_blocks") > 0)
    )
    block_counts_df = members_df.filter(col("doc_id") == col("cluster")).select(
        "cluster", "n_blocks"
    )
    blocks_df = split_clusters_df.join(block_counts_df.distinct(), "cluster").select(
        "cluster",
        explode(_all_block_ids("n_blocks")).alias("block"),
        "main",
        "n_stray_blocks",
    )
    assigned_df = multi_block_df.withColumn("block", _assign_block_id("n_blocks")).join(
        blocks_df, ["cluster", "block"]
    )

    def make_tile_id(outlier_block: Column, block: Column) -> Column:
        return xxhash64("cluster", outlier_block, block)

    member_tiles = transform(
        _all_block_ids("n_stray_blocks"),
        lambda block_id: make_tile_id(block_id, col("block")),
    )
    outlier_tiles = transform(
        _all_block_ids("n_blocks"),
        lambda block_id: make_tile_id(_assign_block_id("n_stray_blocks"), block_id),
    )
    is_outlier = col("label") != col("main")
    tile_ids = when(is_outlier, array_union(member_tiles, outlier_tiles)).otherwise(
        member_tiles
    )
    return assigned_df.select(explode(tile_ids).alias("tile"), "doc_id", "label")


def _label_connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each ``doc_id`` that has an edge, with its component's smallest id as ``label``."""
    components_df = materialize(connected_components(edges_df.select("a", "b")))
    aggregations = {"label": (F.min, col("node"))}
    labelled_df = add_group_aggregates(
        components_df, ["component"], "node", aggregations
    )
    return materialize(labelled_df.select(col("node").alias("doc_id"), "label"))


def _compute_shingle_stats(
    batches: Batches, likeness: _SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Count each document's distinct shingles. A batch's first row also lists its common ones."""
    for batch in slices(batches):
        shingle_sets = ShingleSets(batch["text"], likeness.shingle_words)
        doc_counts = np.bincount(shingle_sets.members)
        common_indices = np.flatnonzero(doc_counts >= _MIN_COMMON_BATCH_COUNT)
        common_counts = pa.StructArray.from_arrays(
            [
                shingle_sets.fingerprints[common_indices].view(np.int64),
                doc_counts[common_indices],
            ],
            ["shingle", "n"],
        )
        offsets = np.append(0, np.full(len(batch), len(common_indices))).astype(
            np.int32
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": shingle_sets.sizes,
                "common": pa.ListArray.from_arrays(offsets, common_counts),
            }
        )


def _emit_signatures(
    batches: Batches, likeness: _SimilarityConfig, common: Broadcast
) -> Iterator[pa.RecordBatch]:
    common_filter = np.zeros(1 << _COMMON_FILTER_BITS, bool)
    bit_mask = len(common_filter) - 1
    common_filter[common.value & bit_mask] = True
    for batch in slices(batches):
        shingle_sets = ShingleSets(batch["text"], likeness.shingle_words)
        is_common = common_filter[shingle_sets.fingerprints.view(np.int64) & bit_mask]
        keys, row_indices = compute_signatures(
            shingle_sets, likeness.threshold, is_common
        )
        yield aggregate_occurrences(
            keys, batch["doc_id"].to_numpy()[row_indices], np.ones(len(keys), np.int64)
        )


def _emit_edges(
    batches: Batches, likeness: _SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    for batch in slice_by_group(batches, "tile", SLICE_BYTES):
        shingle_sets = ShingleSets(batch["text"], likeness.shingle_words)
        labels = batch["label"].to_numpy().copy()
        scratch_mask = np.zeros(len(shingle_sets.fingerprints), bool)
        tile_bounds = [*find_run_starts(batch["tile"].to_numpy()).tolist(), len(batch)]
        edges = [
            edge
            for start, end in pairwise(tile_bounds)
            for edge in _union_similar_sets(
                shingle_sets, start, labels[start:end], likeness.threshold, scratch_mask
            )
        ]
        left_rows, right_rows, n_shared, n_union = (
            np.array(edges, np.int64).reshape(-1, 4).T.copy()
        )
        doc_ids = batch["doc_id"].to_numpy()
        yield pa.record_batch(
            [doc_ids[left_rows], doc_ids[right_rows], n_shared, n_union], _EDGE_COLUMNS
        )


def _union_similar_sets(
    shingle_sets: ShingleSets,
    start: int,
    labels: np.ndarray,
    threshold: Fraction,
    scratch_mask: np.ndarray,
) -> Iterator[tuple[int, int, int, int]]:
    """Merge the labels of similar shingle sets within one tile, in place.

    For each merge, yields the two matching row indices and their intersection and union sizes.
    """
    for row in range(len(labels) - 1):
        other_rows = row + np.flatnonzero(labels[row:] != labels[row])
        if not len(other_rows):
            return
        row_shingles = shingle_sets.members[
            shingle_sets.first[start + row] : shingle_sets.first[start + row + 1]
        ]
        other_sizes = shingle_sets.sizes[start + other_rows]
        scratch_mask[row_shingles] = True
        n_shared = segment_sums(
            scratch_mask[shingle_sets.of(start + other_rows)],
            lengths_to_offsets(other_sizes),
        )
        scratch_mask[row_shingles] = False
        n_union = len(row_shingles) + other_sizes - n_shared
        matches = np.flatnonzero(
            n_shared * threshold.denominator >= n_union * threshold.numerator
        )
        match_by_label = dict(
            zip(labels[other_rows[matches]].tolist(), matches.tolist())
        )
        for index in match_by_label.values():
            yield start + row, start + other_rows[index], n_shared[index], n_union[
                index
            ]
        labels[np.isin(labels, list(match_by_label))] = labels[row]
