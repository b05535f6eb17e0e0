"""Tests for per-task memory usage when merging connected components in a graph block."""

import tracemalloc

import numpy as np
import pyarrow as pa

from quayside.operators.graph_blocks import merge_connected


def test_merge_connected_peak_memory_stays_close_to_edge_table_size():
    n_nodes = 200_000
    n_components = 100
    n_edges = 2_000_000
    src_nodes = np.random.default_rng(1).permutation(n_edges) // (n_edges // n_nodes)
    edges = pa.table({"a": src_nodes, "b": (src_nodes + n_components) % n_nodes})
    tracemalloc.start()
    try:
        (merged,) = merge_connected(edges.to_batches(10_000), n_edges, seed=0)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 1.5 * edges.nbytes
    nodes = merged["node"].to_numpy()
    roots = merged["root"].to_numpy()
    assert np.array_equal(nodes, np.arange(n_nodes)) and merged["home"].false_count == 0
    assert (
        np.array_equal(roots % n_components, nodes % n_components)
        and len(set(roots)) == n_components
    )
