"""Exact top-k inner product search with pivot-based candidate pruning.

Each vector's distances to a set of pivots are precomputed. By the triangle inequality, the largest
difference between two vectors' pivot distances is a lower bound on the distance between them.
Combined with their norms, this gives an upper bound on their inner product. Each query scores
candidates in descending order of that bound and stops once all remaining bounds are below its k-th
best score.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from quayside.llm.arrays import Batches
from quayside.storage import materialize

_PIVOT_POOL_FACTOR = 16
# Pivot distances are stored as float32, so bounds are relaxed by more than the rounding error.
_ROUNDING_MARGIN = 1e-6


def quantize(vector: Column, scale: float) -> Column:
    """Map each component to ``floor(scale * x)``, or to null if it is non-finite or overflows."""

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return when(F.abs(scaled) < 2.0**63, floor(scaled))

    return transform(vector, quantize_component)


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    n_pivots: int = 32,
    block_rows: int = 8192,
) -> DataFrame:
    """Return each query's top ``k`` candidates as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``, and inner products must fit in 64
    bits. Ties are broken by the smaller id, and a query never matches its own id. Both sides are
    partitioned into blocks of about ``block_rows`` rows and searched one pair of blocks at a time,
    so no broadcast grows with the input. The pivots affect only pruning, never the result.

    Rows with a null id, null vector or null component are dropped. Shorter vectors are
    zero-padded, and duplicate rows count once. A query returns fewer than ``k`` rows if there are
    not enough candidates, so the result is empty if either input is empty.
    """
    if min(k, n_pivots, block_rows) < 1:
        raise ValueError("k, the number of pivots and the block size must be positive.")
    all_vectors = _filter_valid_vectors(queries, is_query=True).unionByName(
        _filter_valid_vectors(candidates, is_query=False)
    )
    pivots = _choose_pivots(_filter_valid_vectors(candidates, is_query=False), n_pivots)
    schema = "vec_id long, vector array<long>, is_query boolean, distances array<float>"
    deduplicated = all_vectors.dropDuplicates(["vec_id", "is_query"])
    with_distances = materialize(
        deduplicated.mapInArrow(partial(_add_pivot_distances, pivots=pivots), schema)
    )

    is_query = col("is_query")
    row_counts = with_distances.agg(count_if(is_query), count_if(~is_query)).first()
    n_query_blocks, n_candidate_blocks = (
        max(math.ceil(count / block_rows), 1) for count in row_counts
    )

    def assign_blocks(is_partitioned_side: Column, n_blocks: int) -> Column:
        hashed_block = array(pmod(F.hash("vec_id"), lit(n_blocks)))
        all_blocks = sequence(lit(0), lit(n_blocks - 1))
        return explode(when(is_partitioned_side, hashed_block).otherwise(all_blocks))

    local_top_k = (
        with_distances.withColumn(
            "query_block", assign_blocks(is_query, n_query_blocks)
        )
        .withColumn("candidate_block", assign_blocks(~is_query, n_candidate_blocks))
        .groupBy("query_block", "candidate_block")
        .applyInArrow(
            lambda tile: _search_tile(tile, k), "query_id long, vec_id long, score long"
        )
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    ranked = local_top_k.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= k
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


class PivotTable:
    """Search index over a block of candidate vectors and their precomputed pivot distances."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, distances: np.ndarray
    ) -> None:
        self._ids, self._vectors = ids, vectors
        self._squared_norms = _squared_norms(vectors)
        self._by_pivot = np.ascontiguousarray(distances.T)
        self._gaps = np.empty_like(self._by_pivot)
        self._reach = float(distances.max(initial=0))
        self.n_scored = 0

    def search(
        self, query_id: int, query: np.ndarray, distances: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` ids and scores, scoring candidates in batches of doubling size."""
        upper_bounds = self._score_bounds(query, distances)
        pending = np.argsort(-upper_bounds)
        pending = pending[self._ids[pending] != query_id]
        ids = np.empty(0, np.int64)
        scores = np.empty(0, np.int64)
        batch_size = 4 * k
        while len(pending):
            batch = pending[:batch_size]
            pending = pending[batch_size:]
            products = (self._vectors.take(batch, axis=0) @ query).astype(np.int64)
            self.n_scored += len(batch)
            if len(scores) == k:
                batch = batch[products >= scores[-1]]
                products = products[products >= scores[-1]]
            ids = np.append(ids, self._ids[batch])
            scores = np.append(scores, products)
            top_indices = np.lexsort((ids, -scores))[:k]
            ids = ids[top_indices]
            scores = scores[top_indices]
            if (
                len(scores) == k
                and len(pending)
                and upper_bounds[pending[-1]] < scores[-1]
            ):
                pending = pending[upper_bounds[pending] >= scores[-1]]
            batch_size *= 2
        return ids, scores

    def _score_bounds(self, query: np.ndarray, distances: np.ndarray) -> np.ndarray:
        diffs = np.subtract(self._by_pivot, distances[:, None], out=self._gaps)
        min_distances = np.abs(diffs, out=diffs).max(axis=0).astype(float)
        min_distances = np.maximum(
            min_distances - _ROUNDING_MARGIN * (self._reach + distances.max()), 0
        )
        squared_norm_sums = (self._squared_norms + _squared_norms(query)) * (
            1 + _ROUNDING_MARGIN
        )
        return (squared_norm_sums - min_distances**2) / 2


def _filter_valid_vectors(vectors: DataFrame, is_query: bool) -> DataFrame:
    typed = vectors.select(
        col("vec_id").cast("long"), col("vector").cast("array<long>")
    )
    is_valid = col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    return typed.filter(is_valid).withColumn("is_query", lit(is_query))


def _choose_pivots(candidates: DataFrame, n_pivots: int) -> np.ndarray:
    """Select pivots by farthest-first traversal of a small random sample, starting at the origin."""
    sample = candidates.orderBy(xxhash64("vec_id")).limit(_PIVOT_POOL_FACTOR * n_pivots)
    pool = _to_padded_matrix(
        sample.select("vector").toArrow()["vector"].combine_chunks()
    ).astype(float)
    pivots = [np.zeros(pool.shape[1])]
    min_sq_distances = _squared_norms(pool)
    while len(pivots) < n_pivots and min_sq_distances.any():
        pivots.append(pool[min_sq_distances.argmax()])
        min_sq_distances = np.minimum(
            min_sq_distances, _squared_norms(pool - pivots[-1])
        )
    return np.array(pivots)


def _add_pivot_distances(
    batches: Batches, pivots: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = _to_padded_matrix(batch["vector"], pivots.shape[1]).astype(float)
        padded_pivots = np.pad(
            pivots, [(0, 0), (0, vectors.shape[1] - pivots.shape[1])]
        )
        distances = np.sqrt(
            [_squared_norms(vectors - pivot) for pivot in padded_pivots]
        ).T
        offsets = np.arange(0, distances.size + 1, len(pivots), dtype=np.int32)
        distance_lists = pa.ListArray.from_arrays(
            offsets, distances.astype(np.float32).ravel()
        )
        yield batch.append_column("distances", distance_lists)


def _search_tile(tile: pa.Table, k: int) -> pa.Table:
    ids = tile["vec_id"].to_numpy()
    is_query = tile["is_query"].to_numpy()
    vectors = _cast_to_fastest_exact_dtype(
        _to_padded_matrix(tile["vector"].combine_chunks())
    )
    distances = _to_padded_matrix(tile["distances"].combine_chunks())
    index = PivotTable(ids[~is_query], vectors[~is_query], distances[~is_query])
    results = [np.empty((3, 0), np.int64)]
    for row in np.flatnonzero(is_query):
        top_ids, scores = index.search(ids[row], vectors[row], distances[row], k)
        results.append(np.stack([np.full(len(top_ids), ids[row]), top_ids, scores]))
    return pa.table(list(np.hstack(results)), ["query_id", "vec_id", "score"])


def _cast_to_fastest_exact_dtype(vectors: np.ndarray) -> np.ndarray:
    """Cast to the narrowest float dtype that keeps inner products exact, if there is one.

    Checking the largest squared norm is enough, as it bounds every partial sum of an inner product.
    """
    max_squared_norm = _squared_norms(vectors).max(initial=0)
    for dtype in (np.float32, np.float64):
        if max_squared_norm < 2.0 ** np.finfo(dtype).nmant:
            return vectors.astype(dtype)
    return vectors


def _to_padded_matrix(lists: pa.ListArray, min_width: int = 0) -> np.ndarray:
    """Convert a list array to a zero-padded matrix with one row per list."""
    lengths = lists.value_lengths().to_numpy()
    values = lists.flatten().to_numpy()
    matrix = np.zeros((len(lists), lengths.max(initial=min_width)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.square(vectors, dtype=float).sum(axis=-1)
