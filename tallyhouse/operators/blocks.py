"""Partition-local steps of the graph algorithms, run on bounded-size blocks of edges.

Traversing co-located edges requires no shuffle and reduces the number of distributed iterations. Final results do not
depend on how edges are assigned to blocks.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_EDGES_PER_BLOCK = 1_000_000
_SWEEPS_PER_BLOCK = 64


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += batch.num_rows
        if row_count >= _EDGES_PER_BLOCK:
            yield pa.Table.from_batches(buffer)
            buffer, row_count = [], 0
    if row_count:
        yield pa.Table.from_batches(buffer)


def _dictionary_encode(
    block: pa.Table, columns: Sequence[str]
) -> tuple[pa.Array, list[np.ndarray]]:
    """Return a sorted dictionary of the distinct IDs in ``columns``, and each column as indices into it."""
    ids = pc.unique(
        pa.chunked_array([chunk for name in columns for chunk in block[name].chunks])
    ).sort()
    return ids, [pc.index_in(block[name], value_set=ids).to_numpy() for name in columns]


def contract_to_stars(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rewrite each block's ``node``-``parent`` edges to point to the smallest node of their block-local component."""
    for block in _blocks(batches):
        ids, (left, right) = _dictionary_encode(block, ("node", "parent"))
        root = np.arange(len(ids))
        while len(left):
            np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(grandparent := root[root], root):
                root = grandparent
            roots_differ = root[left] != root[right]
            left = root[left[roots_differ]]
            right = root[right[roots_differ]]
        leaves = np.flatnonzero(root != np.arange(len(ids)))
        yield pa.record_batch(
            {"node": ids.take(leaves), "parent": ids.take(root[leaves])}
        )


def pass_smallest_labels(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Propagate minimum labels within each block: ``above`` forward along the edges and ``below`` backward."""
    for block in _blocks(batches):
        columns = ("src", "dst", "src_above", "dst_above", "src_below", "dst_below")
        ids, (src, dst, src_above, dst_above, src_below, dst_below) = (
            _dictionary_encode(block, columns)
        )
        forward_labels = _propagate_labels(len(ids), src, dst, src_above, dst_above)
        backward_labels = _propagate_labels(len(ids), dst, src, dst_below, src_below)
        nodes = np.union1d(src, dst)
        yield pa.record_batch(
            {
                "node": ids.take(nodes),
                "above": ids.take(forward_labels[nodes]),
                "below": ids.take(backward_labels[nodes]),
            }
        )


def _propagate_labels(
    n_ids: int,
    src: np.ndarray,
    dst: np.ndarray,
    src_labels: np.ndarray,
    dst_labels: np.ndarray,
) -> np.ndarray:
    labels = np.zeros(n_ids, src_labels.dtype)
    labels[src], labels[dst] = src_labels, dst_labels
    for _ in range(_SWEEPS_PER_BLOCK):
        needs_update = labels[src] < labels[dst]
        if not needs_update.any():
            break
        np.minimum.at(labels, dst[needs_update], labels[src[needs_update]])
    return labels
