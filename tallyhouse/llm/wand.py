"""Threshold retrieval from an inverted index using block-max WAND, vectorized across queries.

See Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes" (2011). This implementation uses a fixed
threshold and returns every item that scores at or above it.
"""

from __future__ import annotations

import numpy as np

from tallyhouse.llm.batches import lengths_to_offsets, chunk_ranges, ranges

_CURSOR_BATCH_SIZE = 100_000
# Upper bounds and scores are summed in different orders, so allow for floating-point rounding error.
_SCORE_TOLERANCE = 1e-9


class BlockMaxIndex:
    """Inverted index of distinct (term, item) postings with positive weights. Terms and items are numbered from 0.

    A cursor is an index into the postings sorted by item, so sorting cursors orders them by their current item.
    Each posting list ends with a sentinel posting for item ``n_items``, which marks the list as exhausted.
    """

    def __init__(
        self,
        terms: np.ndarray,
        items: np.ndarray,
        weights: np.ndarray,
        block_size: int = 16,
    ):
        n_terms = int(terms.max(initial=0)) + 1
        self.n_items = int(items.max(initial=-1)) + 1
        terms = np.append(terms, np.arange(n_terms)).astype(np.int64)
        items = np.append(items, np.full(n_terms, self.n_items)).astype(np.int64)
        weights = np.append(weights, np.zeros(n_terms))
        by_item = np.lexsort((terms, items))
        self._item = items[by_item]
        self._weight = weights[by_item]
        terms = terms[by_item]

        # Posting lists are stored contiguously, ordered by a composite (term, item) key.
        self._list_key = terms * (self.n_items + 1)
        self._cursor_at = np.argsort(self._list_key + self._item).astype(np.int32)
        self._keys = (self._list_key + self._item)[self._cursor_at]
        self._next = np.empty_like(self._cursor_at)
        self._next[self._cursor_at] = np.roll(self._cursor_at, -1)

        lengths = np.bincount(terms)
        list_weights = self._weight[self._cursor_at]
        self._list_max = np.maximum.reduceat(
            list_weights, lengths_to_offsets(lengths)[:-1]
        )[terms]
        is_block_start = ranges(0, lengths) % block_size == 0
        block_starts = np.flatnonzero(is_block_start)
        block_ids = np.empty_like(terms)
        block_ids[self._cursor_at] = np.cumsum(is_block_start) - 1
        self._block_max = np.maximum.reduceat(list_weights, block_starts)[block_ids]
        self._block_end = (
            np.maximum.reduceat(self._item[self._cursor_at], block_starts)[block_ids]
            + 1
        )

    def search(
        self, terms: np.ndarray, offsets: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, ...]:
        """Return the query, item and score of every pair scoring at least ``threshold``, which must be positive.

        Query ``i`` consists of the distinct terms in ``terms[offsets[i]:offsets[i + 1]]``.
        """
        sizes = np.diff(offsets)
        by_size = np.argsort(sizes)[np.count_nonzero(sizes == 0) :]
        initial_cursors = self._cursor_at[
            np.searchsorted(self._keys, terms.astype(np.int64) * (self.n_items + 1))
        ]
        hits = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        for start, end in chunk_ranges(sizes[by_size], _CURSOR_BATCH_SIZE):
            queries = by_size[start:end]
            counts = sizes[queries]
            # Pad each row with at least one exhausted cursor.
            cursors = np.full(
                (len(queries), counts[-1] + 1), len(self._item) - 1, np.int32
            )
            cursors[np.arange(counts[-1] + 1) < counts[:, None]] = initial_cursors[
                ranges(offsets[queries], counts)
            ]
            while len(queries):
                queries, cursors, step_hits = self._step(queries, cursors, threshold)
                hits.append(step_hits)
        return tuple(map(np.concatenate, zip(*hits)))

    def _step(
        self, queries: np.ndarray, cursors: np.ndarray, threshold: float
    ) -> tuple:
        """Find each query's pivot, score it if it passes the block-max check, and advance. Drop finished queries."""
        cursors.sort(axis=1)
        meets_threshold = (
            np.cumsum(self._list_max.take(cursors), axis=1)
            >= threshold - _SCORE_TOLERANCE
        )
        pivots = self._item[
            cursors[np.arange(len(queries)), meets_threshold.argmax(axis=1)]
        ]
        is_active = meets_threshold[:, -1] & (pivots < self.n_items)
        queries = queries[is_active]
        cursors = cursors[is_active]
        pivots = pivots[is_active]

        # Only posting lists with a cursor at or before the pivot can contain it.
        is_leading = (
            cursors
            < np.searchsorted(self._item, pivots, "right").astype(np.int32)[:, None]
        )
        counts = np.count_nonzero(is_leading, axis=1)
        query_starts = lengths_to_offsets(counts)[:-1]
        target_items = np.repeat(pivots, counts)
        heads = self._seek(cursors[is_leading], target_items)
        is_candidate = (
            np.add.reduceat(self._block_max.take(heads), query_starts)
            >= threshold - _SCORE_TOLERANCE
        )

        matches = np.flatnonzero(
            np.repeat(is_candidate, counts) & (self._item.take(heads) == target_items)
        )
        query_indices = np.repeat(np.arange(len(queries)), counts)[matches]
        scores = np.bincount(query_indices, self._weight[heads[matches]], len(queries))
        is_hit = scores >= threshold

        # If the block-max check fails, no item can qualify until a block ends or another list contributes.
        next_list_items = self._item[cursors[np.arange(len(queries)), counts]]
        skip_to = np.minimum(
            np.minimum.reduceat(self._block_end.take(heads), query_starts),
            next_list_items,
        )
        cursors[is_leading] = self._seek(
            heads, np.repeat(np.where(is_candidate, pivots + 1, skip_to), counts)
        )
        return queries, cursors, (queries[is_hit], pivots[is_hit], scores[is_hit])

    def _seek(self, cursors: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Advance each cursor to its list's first posting at or after the target item. Most need at most one step."""
        behind = np.flatnonzero(self._item.take(cursors) < items)
        cursors[behind] = next_cursors = self._next.take(cursors[behind])
        behind = behind[self._item.take(next_cursors) < items[behind]]
        cursors[behind] = self._cursor_at[
            np.searchsorted(self._keys, self._list_key[cursors[behind]] + items[behind])
        ]
        return cursors
