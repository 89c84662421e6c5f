"""Deep-shallow suffix sorting within a single task.

See Manzini and Ferragina, "Engineering a Lightweight Suffix Array Construction Algorithm" (2004). Multikey quicksort
orders the suffixes by their first few bytes. Tied suffixes have long common prefixes and are inserted into one blind
trie per group, which needs only one full suffix comparison per insertion attempt. Each step is vectorized across all
groups with NumPy.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tallyhouse.llm.batches import sliding_uint64

_CHARACTER_BYTES = 8
_COMPARED_BYTES = 1 << 20


def compute_suffix_ranks(
    data: np.ndarray,
    positions: np.ndarray,
    groups: np.ndarray,
    depth: int,
    shallow_depth: int = 16,
) -> np.ndarray:
    """Return each suffix's rank in the suffix array, sorted by group and then by the first ``depth`` bytes.

    Groups are numbered from 0. Tied suffixes share their minimum rank. Every suffix must be at least ``depth`` bytes
    long.
    """
    # Pivot selection and insertion order depend on the input order, so shuffle to guard against sorted input.
    permutation = np.random.default_rng(0).permutation(len(positions))
    positions = positions[permutation]
    shuffled_ranks = _multikey_quicksort(
        data, positions, groups[permutation], min(depth, shallow_depth)
    )
    tied = np.flatnonzero(np.bincount(shuffled_ranks)[shuffled_ranks] > 1)
    tied = tied[np.argsort(shuffled_ranks[tied], kind="stable")]
    shuffled_ranks[tied] += _BlindTries(
        data, positions[tied], shuffled_ranks[tied], depth
    ).ranks()
    ranks = np.empty_like(shuffled_ranks)
    ranks[permutation] = shuffled_ranks
    return ranks


def _multikey_quicksort(
    data: np.ndarray, positions: np.ndarray, partition_ids: np.ndarray, depth: int
) -> np.ndarray:
    """Rank suffixes by three-way partitioning on 8-byte pivots; the equal partition advances to the next 8 bytes."""
    characters = sliding_uint64(data).byteswap()
    sizes = np.bincount(partition_ids)
    starts = np.cumsum(sizes) - sizes
    depths = np.zeros(len(sizes), np.int64)
    ranks = np.empty(len(positions), np.int64)
    suffixes = np.arange(len(positions))
    while len(suffixes):
        unsorted = (sizes > 1) & (depths + _CHARACTER_BYTES <= depth)
        is_active = unsorted[partition_ids]
        ranks[suffixes[~is_active]] = starts[partition_ids[~is_active]]
        suffixes = suffixes[is_active]
        partition_ids = (np.cumsum(unsorted) - 1)[partition_ids[is_active]]
        starts = starts[unsorted]
        depths = depths[unsorted]

        keys = characters[positions[suffixes] + depths[partition_ids]]
        pivots = np.empty(len(starts), np.uint64)
        pivots[partition_ids] = keys
        pivots = pivots[partition_ids]
        partition_ids = 3 * partition_ids + (keys >= pivots) + (keys > pivots)
        split_sizes = np.bincount(partition_ids, minlength=3 * len(starts)).reshape(
            -1, 3
        )
        sizes = split_sizes.ravel()
        starts = (
            starts[:, None] + np.cumsum(split_sizes, axis=1) - split_sizes
        ).ravel()
        depths = (depths[:, None] + [0, _CHARACTER_BYTES, 0]).ravel()
    return ranks


class _BlindTries:
    """One binary trie per run of equal ``groups`` values, with nodes that store only their branching bit position.

    Inserting suffix ``i`` creates node ``i`` and leaf ``~i``. The children of node ``i`` are stored in links ``2i``
    and ``2i + 1``, and the root links are stored after all child links.
    """

    def __init__(
        self, data: np.ndarray, positions: np.ndarray, groups: np.ndarray, depth: int
    ):
        self._data = data
        self._positions = positions
        self._depth = depth
        suffixes = np.arange(len(positions))
        group_starts = np.searchsorted(groups, groups)
        self._roots = 2 * len(positions) + group_starts
        self._links = np.empty(3 * len(positions), np.int64)
        self._branch_bit = np.zeros(len(positions), np.int64)
        self._links[self._roots] = ~group_starts

        # An edge accepts only one new node per round, so each trie's batch size roughly matches its current size.
        index_in_group = suffixes - group_starts
        insert_limit = 2
        pending = suffixes[index_in_group > 0]
        while len(pending):
            in_batch = index_in_group[pending] < insert_limit
            pending = np.concatenate(
                (self._insert(pending[in_batch]), pending[~in_batch])
            )
            insert_limit = min(2 * insert_limit, len(suffixes))

    def ranks(self) -> np.ndarray:
        """Return each suffix's rank: the number of smaller suffixes in the same trie."""
        ranks, left_counts = np.zeros((2, len(self._positions)), np.int64)
        suffixes = np.arange(len(ranks))
        nodes = self._links[self._roots]
        while len(suffixes):
            suffixes = suffixes[nodes >= 0]
            nodes = nodes[nodes >= 0]
            side = self._bit(suffixes, self._branch_bit[nodes])
            np.add.at(left_counts, nodes, 1 - side)
            ranks[suffixes] += side * left_counts[nodes]
            nodes = self._links[2 * nodes + side]
        return ranks

    def _insert(self, suffixes: np.ndarray) -> np.ndarray:
        """Insert suffixes not already in the trie, and return those to retry after a write conflict on an edge."""
        total_bits = 8 * self._depth
        nearest = ~self._links[
            self._descend(suffixes, np.full(len(suffixes), total_bits))
        ]
        bits = self._common_bits(suffixes, nearest)
        suffixes = suffixes[bits < total_bits]
        bits = bits[bits < total_bits]
        edges = self._descend(suffixes, bits)
        old_children = self._links[edges]
        self._links[edges] = suffixes
        is_inserted = self._links[edges] == suffixes
        nodes = suffixes[is_inserted]
        side = self._bit(suffixes[is_inserted], bits[is_inserted])
        self._branch_bit[nodes] = bits[is_inserted]
        self._links[2 * nodes + side], self._links[2 * nodes + 1 - side] = (
            ~nodes,
            old_children[is_inserted],
        )
        return suffixes[~is_inserted]

    def _descend(self, suffixes: np.ndarray, limits: np.ndarray) -> np.ndarray:
        """Return the link where each suffix reaches a leaf, or a node that branches at or after its bit limit."""
        edges = self._roots[suffixes]
        active = np.arange(len(suffixes))
        while len(active):
            nodes = self._links[edges[active]]
            bits = self._branch_bit[nodes]
            to_advance = np.flatnonzero((nodes >= 0) & (bits < limits[active]))
            active = active[to_advance]
            edges[active] = 2 * nodes[to_advance] + self._bit(
                suffixes[active], bits[to_advance]
            )
        return edges

    def _bit(self, suffixes: np.ndarray, bits: np.ndarray) -> np.ndarray:
        return self._data[self._positions[suffixes] + (bits >> 3)] >> (~bits & 7) & 1

    def _common_bits(self, suffixes: np.ndarray, others: np.ndarray) -> np.ndarray:
        prefixes = sliding_window_view(self._data, self._depth)
        lcp_bits = np.empty(len(suffixes), np.int64)
        batch_size = 1 + _COMPARED_BYTES // self._depth
        for start in range(0, len(suffixes), batch_size):
            rows = slice(start, start + batch_size)
            difference = (
                prefixes[self._positions[suffixes[rows]]]
                ^ prefixes[self._positions[others[rows]]]
            )
            byte_index = (difference != 0).argmax(axis=1)
            first_diff = difference[np.arange(len(byte_index)), byte_index]
            lcp_bits[rows] = np.where(
                first_diff,
                8 * byte_index + 8 - np.frexp(first_diff.astype(np.float32))[1],
                8 * self._depth,
            )
        return lcp_bits
