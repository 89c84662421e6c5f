"""Route each corpus passage, in a single scan, to the index shards with which it shares a word n-gram.

A size-bounded Bloom filter records which shard contains which n-grams. It has no false negatives, and false positives
only cost a little extra work. Only the words of a passage that belong to matching n-grams are sent to a shard.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tallyhouse.llm.batches import lengths_to_offsets, ranges
from tallyhouse.llm.words import mix64, ngram_hashes

# The Bloom filter has one 64-bit cell per n-gram, capped at 64 MiB.
_MOST_CELLS = 1 << 23
# Sentinel for words omitted from an excerpt, so that no n-gram matches across the gap.
_GAP_MARKER = np.uint64(1)


class IndexShard(NamedTuple):
    """A shard of the index, whose items are all matched against passages of the same length."""

    number: int
    passage_words: int
    run_words: Sequence[int]
    """The n-gram lengths in this shard, in words."""


def bloom_filter_size(num_ngrams: int) -> int:
    """Return the number of Bloom filter cells to allocate for ``num_ngrams`` n-grams."""
    return min(max(num_ngrams, 1), _MOST_CELLS)


def build_bloom_entries(
    ngrams: np.ndarray, shard: int, num_cells: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the cell indices and bit masks for a shard's n-grams, under both global and shard-scoped keys."""
    return _locate_bloom_bits(
        np.concatenate((ngrams, _shard_scoped_keys(ngrams, shard))), num_cells
    )


def _shard_scoped_keys(ngrams: np.ndarray, shard: int) -> np.ndarray:
    return mix64(ngrams) + np.uint64(shard)


def _locate_bloom_bits(
    keys: np.ndarray, num_cells: int
) -> tuple[np.ndarray, np.ndarray]:
    hashes = mix64(keys)
    masks = np.zeros(len(keys), np.uint64)
    for shift in range(0, 24, 6):
        masks |= np.uint64(1) << (hashes >> np.uint64(shift) & np.uint64(63))
    return ((hashes >> np.uint64(32)) * np.uint64(num_cells) >> np.uint64(32)).view(
        np.int64
    ), masks


class ShardRouter:
    """Routes passages using a Bloom filter over all shards.

    ``entries`` holds the ``cell`` and ``bits`` values from :func:`build_bloom_entries`, with one row per cell.
    """

    def __init__(self, shards: Sequence[IndexShard], entries: pa.Table, num_cells: int):
        self._shards = shards
        self._cells = np.zeros(num_cells, np.uint64)
        self._cells[entries["cell"].to_numpy()] = (
            entries["bits"].to_numpy().view(np.uint64)
        )

    def excerpts(
        self, keys: pa.Array, words: np.ndarray, text_offsets: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Yield ``key``, ``words`` and ``shard`` for each passage and shard that may have an n-gram in common."""
        hits = {}
        for n in {n for shard in self._shards for n in shard.run_words}:
            ngrams = ngram_hashes(words, n)
            positions = np.flatnonzero(self._may_hold(ngrams))
            hits[n] = positions, ngrams[positions]
        for shard in self._shards:
            hit_starts = {
                n: hits[n][0][
                    self._may_hold(_shard_scoped_keys(hits[n][1], shard.number))
                ]
                for n in shard.run_words
            }
            matched = np.unique(
                np.concatenate(
                    [
                        (pos[:, None] + np.arange(n)).ravel()
                        for n, pos in hit_starts.items()
                    ]
                )
            )
            gaps = np.flatnonzero(np.diff(matched) > 1) + 1
            positions = np.insert(matched, gaps, matched[gaps])
            tokens = np.insert(words[matched], gaps, _GAP_MARKER)

            row_ids, starts, ends = split_into_passages(
                text_offsets, shard.passage_words
            )
            starts, ends = np.searchsorted(positions, starts), np.searchsorted(
                positions, ends
            )
            row_ids, starts, counts = (
                values[ends > starts] for values in (row_ids, starts, ends - starts)
            )
            offsets, values = pa.array(lengths_to_offsets(counts), pa.int32()), tokens[
                ranges(starts, counts)
            ].view(np.int64)
            word_lists = pa.ListArray.from_arrays(offsets, values)
            shard_ids = np.full(len(row_ids), shard.number)
            yield pa.record_batch(
                {"key": keys.take(row_ids), "words": word_lists, "shard": shard_ids}
            )

    def _may_hold(self, keys: np.ndarray) -> np.ndarray:
        cell_ids, masks = _locate_bloom_bits(keys, len(self._cells))
        return self._cells[cell_ids] & masks == masks


def split_into_passages(
    text_offsets: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, start and end of ``length``-word passages that cover each text with 50% overlap."""
    stride = length // 2
    counts = 1 + np.maximum(0, -(-(np.diff(text_offsets) - length) // stride))
    row_ids = np.repeat(np.arange(len(counts)), counts)
    starts = text_offsets[row_ids] + stride * ranges(0, counts)
    return row_ids, starts, np.minimum(starts + length, text_offsets[row_ids + 1])
