"""The partition-local contraction step of `connected_components`.

This module is pickled by value for the Python workers, so it must not import anything else from the package.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

OFFER_SCHEMA = "node bigint, offer bigint, hash bigint"

# Approximate number of edges per chunk, which bounds task memory. The result is correct however the edges are split.
EDGES_AT_A_TIME = 1_000_000


def local_offers(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each node's `offer`: the lowest-hash node in its connected component within the current chunk of edges.

    The input batches have the columns `a`, `b`, `hash_a` and `hash_b`.
    """
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= EDGES_AT_A_TIME:
            yield _compute_offers(pa.Table.from_batches(buffer))
            buffer = []
    if buffer:
        yield _compute_offers(pa.Table.from_batches(buffer))


def _compute_offers(edges: pa.Table) -> pa.RecordBatch:
    endpoints = np.concatenate([edges["a"], edges["b"]])
    nodes, first_indices, endpoint_indices = np.unique(
        endpoints, return_index=True, return_inverse=True
    )
    hashes = np.concatenate([edges["hash_a"], edges["hash_b"]])[first_indices]
    hash_order = np.argsort(hashes, kind="stable")
    ranks = np.argsort(hash_order)
    root_indices = hash_order[
        _label_components(len(nodes), *ranks[endpoint_indices].reshape(2, -1))[ranks]
    ]
    return pa.record_batch(
        {"node": nodes, "offer": nodes[root_indices], "hash": hashes[root_indices]}
    )


def _label_components(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node in `range(num_nodes)` with the smallest node in its connected component."""
    parents = np.arange(num_nodes)
    while (src != dst).any():
        np.minimum.at(parents, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        src, dst = parents[src], parents[dst]
    return parents
