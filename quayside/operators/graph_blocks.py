"""NumPy routines that each task runs on its local block of graph edges."""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterable[pa.RecordBatch]

# Merging needs several temporary arrays per edge, so edges are processed in chunks of this size.
_EDGES_PER_CHUNK = 1 << 18


def merge_connected(
    batches: Batches, max_rows: int, seed: int
) -> Iterator[pa.RecordBatch]:
    """Map every node of a block to a ``root`` chosen at random from its component in that block.

    For a given ``seed``, all blocks rank the nodes in the same order. ``home`` flags the nodes
    that have outgoing edges in the block.
    """
    yield from map(
        _find_block_components, _iter_blocks(batches, max_rows), repeat(seed)
    )


def _find_block_components(block: pa.Table, seed: int) -> pa.RecordBatch:
    nodes = np.empty(0, np.int64)
    for endpoints in _iter_edge_chunks(block):
        nodes = np.concatenate([nodes, *endpoints])
        nodes.sort()
        nodes = nodes[np.append(True, nodes[1:] != nodes[:-1])]
    rank_order = np.argsort(_hash_node_ids(nodes, seed)).astype(np.int32)
    rank = np.argsort(rank_order).astype(np.int32)
    root = np.arange(len(nodes), dtype=np.int32)
    has_out_edges = np.zeros(len(nodes), bool)
    for endpoints in _iter_edge_chunks(block):
        a, b = (np.searchsorted(nodes, node_ids) for node_ids in endpoints)
        has_out_edges[a] = True
        left, right = rank[a], rank[b]
        while (unmerged := root[left] != root[right]).any():
            left = root[left[unmerged]]
            right = root[right[unmerged]]
            np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
            while ((grandparent := root[root]) != root).any():
                root = grandparent
    return pa.record_batch(
        {"node": nodes, "root": nodes[rank_order[root[rank]]], "home": has_out_edges}
    )


def relax(edges: pa.Table, seeds: pa.Table) -> pa.Table:
    """Relax a block's edges from the seeds until convergence and return the improved distances."""
    nodes, a, b = _index_nodes(edges)
    initial_distance = np.full(len(nodes), np.inf)
    seed_indices = np.searchsorted(nodes, seeds["node"].to_numpy())
    np.minimum.at(initial_distance, seed_indices, seeds["distance"].to_numpy())
    sources = np.concatenate([a, b])
    source_order = np.argsort(sources)
    targets = np.concatenate([b, a])[source_order]
    lengths = np.tile(edges["length"].to_numpy(), 2)[source_order]
    degree = np.bincount(sources)
    end_offsets = np.cumsum(degree)

    distance = initial_distance.copy()
    frontier = np.flatnonzero(np.isfinite(initial_distance))
    while frontier.size:
        fan_out = degree[frontier]
        arcs = np.repeat(
            end_offsets[frontier] - np.cumsum(fan_out), fan_out
        ) + np.arange(fan_out.sum())
        neighbours = targets[arcs]
        candidate_distance = np.repeat(distance[frontier], fan_out) + lengths[arcs]
        frontier = np.unique(neighbours[candidate_distance < distance[neighbours]])
        np.minimum.at(distance, neighbours, candidate_distance)
    improved = np.flatnonzero(distance < initial_distance)
    found_in = pa.repeat(edges["block"][0], len(improved))
    return pa.table(
        {"node": nodes[improved], "distance": distance[improved], "found_in": found_in}
    )


def _iter_blocks(batches: Batches, max_rows: int) -> Iterator[pa.Table]:
    """Combine a task's batches into tables of about ``max_rows`` rows to bound memory usage."""
    pending, n_rows = [], 0
    for batch in batches:
        pending.append(batch)
        n_rows += batch.num_rows
        if n_rows >= max_rows:
            yield pa.Table.from_batches(pending)
            pending, n_rows = [], 0
    if n_rows:
        yield pa.Table.from_batches(pending)


def _iter_edge_chunks(block: pa.Table) -> Iterator[list[np.ndarray]]:
    """Yield both endpoint arrays of the block's edges in chunks of ``_EDGES_PER_CHUNK``."""
    for start in range(0, block.num_rows, _EDGES_PER_CHUNK):
        yield [
            block[column].slice(start, _EDGES_PER_CHUNK).to_numpy()
            for column in ("a", "b")
        ]


def _index_nodes(block: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the block's distinct nodes and both endpoints of each edge as indices into them."""
    endpoints = np.concatenate([block["a"].to_numpy(), block["b"].to_numpy()])
    nodes, indices = np.unique(endpoints, return_inverse=True)
    return nodes, indices[: block.num_rows], indices[block.num_rows :]


def _hash_node_ids(nodes: np.ndarray, seed: int) -> np.ndarray:
    """Hash 64-bit ids bijectively, using rounds of odd multiplication and xorshift."""
    hashes = nodes.astype(np.uint64)
    for factor in np.random.default_rng(seed).integers(2**64, size=3, dtype=np.uint64):
        hashes = (hashes + factor) * (factor | np.uint64(1))
        hashes ^= hashes >> np.uint64(32)
    return hashes
