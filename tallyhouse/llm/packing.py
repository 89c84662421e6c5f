"""Bin-pack documents into as few fixed-capacity training sequences as possible.

At most two pieces longer than a third of the capacity fit in a sequence, so these are paired first by greedy matching.
The smaller pieces are then placed using best-fit decreasing.

Pieces of equal length are interchangeable, so the plan is computed from a length histogram whose size depends only on
the capacity. Each piece looks up its placement by its rank among pieces of the same length. The result is equivalent
to packing the whole corpus globally, regardless of how it is partitioned.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    ceil,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tallyhouse.llm.batches import (
    chunk_batches,
    to_binary_array,
    lengths_to_offsets,
    ranges,
)
from tallyhouse.llm.corpus import text_or_empty
from tallyhouse.llm.tokenizing import TOKEN_ID_DTYPE, CHUNK_BYTES, broadcast_encoder
from tallyhouse.operators.relational import broadcast_if_small
from tallyhouse.scratch import materialize_and_count, stage

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"

# Pieces of the same length are salted into this many partitions, which are ranked independently.
_NUM_SALTS = 4_096


class Placement(NamedTuple):
    """Assignment of ``pieces`` equal-length pieces to consecutive sequences, ``per_sequence`` each from ``offset``."""

    length: int
    first_rank: int
    pieces: int
    first_sequence: int
    per_sequence: int
    offset: int


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize each ``text`` in full, append ``end_id``, and split the result into pieces of ``capacity`` tokens.

    The first piece holds the remainder. ``ids`` contains little-endian 32-bit token ids, and ``start`` is the piece's
    token offset in its document. A null or empty text yields one piece containing only ``end_id``. Every row is treated
    as a document, even if its ``doc_id`` is null or duplicated. Other columns are ignored.
    """
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunk_batches(batches, CHUNK_BYTES):
            ids, doc_offsets = encoder.value.encode(batch["text"], end_id)
            doc_lengths = np.diff(doc_offsets)
            piece_counts = -(-doc_lengths // capacity)
            row_index = np.repeat(np.arange(len(doc_lengths)), piece_counts)
            piece_index = ranges(0, piece_counts)
            ends = (
                doc_lengths[row_index]
                - (piece_counts[row_index] - 1 - piece_index) * capacity
            )
            starts = np.maximum(ends - capacity, 0)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_index),
                    "piece": piece_index.astype(np.int32),
                    "start": starts,
                    "length": ends - starts,
                    "ids": to_binary_array(
                        ids.view(np.uint8),
                        lengths_to_offsets(ends - starts) * TOKEN_ID_DTYPE.itemsize,
                    ),
                }
            )

    return docs.select(
        col("doc_id").cast("long"), text_or_empty().alias("text")
    ).mapInArrow(tokenize_batches, PIECE_SCHEMA)


def pack(pieces: DataFrame, capacity: int, part_size: int = 10_000_000) -> DataFrame:
    """Assign each (``doc_id``, ``piece``, ``length``) row a ``sequence_id`` and an ``offset`` within that sequence.

    Sequences are numbered from 0 and filled contiguously. Other columns are preserved, except that existing
    ``sequence_id`` and ``offset`` columns are overwritten. Duplicate rows are placed separately, and empty input
    returns no rows. Raises ``ValueError`` if a length is not between 1 and ``capacity``. Each ranking partition holds
    at most roughly ``part_size`` pieces, even if they share an id. Changing this limit can only swap the placements of
    equal-length pieces.
    """
    salted, partition_counts = partition_for_ranking(
        pieces.drop("sequence_id", "offset"), part_size
    )
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(
        partition_counts.groupBy(valid_length).agg(F.sum("count")).collect()
    )
    if None in histogram:
        raise ValueError(f"Every piece needs a length from 1 to {capacity}.")

    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("salt")
    ) - col("count")
    local_rank = row_number().over(
        Window.partitionBy("length", "salt").orderBy("row.doc_id", "row.piece")
    )
    ranked = salted.join(
        partition_counts.select("length", "salt", rank_offset.alias("earlier")),
        ["length", "salt"],
    )
    ranked = ranked.withColumn("rank", col("earlier") + local_rank - 1)

    plan = np.array(plan_packing(histogram, capacity), np.int64).reshape(
        -1, len(Placement._fields)
    )
    placements = pieces.sparkSession.createDataFrame(
        pa.table(dict(zip(Placement._fields, plan.T)))
    )
    placed = ranked.join(broadcast(placements), "length").filter(
        "rank >= first_rank AND rank < first_rank + pieces"
    )
    return placed.selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
        "offset + (rank - first_rank) % per_sequence * length AS offset",
    )


def partition_for_ranking(
    pieces: DataFrame, part_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return the pieces as ``row`` structs keyed by ``length`` and ``salt``, and the ``count`` of each partition.

    Salts are hashed from ids to keep the layout deterministic. Pieces with the same id would share a salt, so
    partitions larger than ``part_size`` are re-salted by row position. The new salts are materialized before use so
    that recomputation cannot change them.
    """
    keys = ["length", "salt"]
    is_skewed = col("count") > part_size
    salt = pmod(xxhash64("doc_id", "piece"), lit(_NUM_SALTS))
    salted = stage(
        pieces.select("length", salt.alias("salt"), struct("*").alias("row"))
    )
    partition_counts, num_skewed = materialize_and_count(
        stage, salted.groupBy(keys).count(), is_skewed
    )
    if not num_skewed:
        return salted, partition_counts
    skewed = broadcast_if_small(partition_counts.filter(is_skewed), num_skewed)
    extra_salt = zeroifnull(
        pmod(xxhash64(monotonically_increasing_id()), ceil(col("count") / part_size))
    )
    resalted = stage(
        salted.join(skewed, keys, "left")
        .withColumn("salt", col("salt") + _NUM_SALTS * extra_salt)
        .drop("count")
    )
    return resalted, stage(resalted.groupBy(keys).count())


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids``, plus its pieces' ``doc_ids`` and ``offsets`` for attention masks."""
    sorted_pieces = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    ids = aggregate("parts.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    grouped = packed.groupBy("sequence_id").agg(sorted_pieces.alias("parts"))
    return grouped.select(
        "sequence_id",
        ids.alias("ids"),
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
    )


def plan_packing(histogram: Mapping[int, int], capacity: int) -> list[Placement]:
    """Compute placements from a histogram of piece lengths.

    Each length adds at most two runs of identically packed sequences, and filling a run at least halves its free space.
    The plan therefore has O(capacity * log(capacity)) placements, regardless of the number of pieces.
    """
    planner = _PackingPlanner(histogram, capacity)
    planner.match_large_pieces()
    for length in sorted(histogram, reverse=True):
        planner.best_fit(length)
    return planner.placements


class _PackingPlanner:
    def __init__(self, histogram: Mapping[int, int], capacity: int):
        self.placements: list[Placement] = []
        self._histogram = histogram
        self._left = dict(histogram)
        self._capacity = capacity
        self._opened = 0
        # Runs of consecutive sequences with equal free space, as sorted (free space, first sequence, count) tuples.
        self._runs: list[tuple[int, int, int]] = []

    def match_large_pieces(self) -> None:
        """Pair the longest remaining piece with the longest large piece that fits, yielding a maximum matching."""
        lengths = sorted(length for length in self._left if 3 * length > self._capacity)
        while lengths:
            longest = lengths[-1]
            num_candidates = bisect_right(
                lengths,
                self._capacity - longest,
                hi=len(lengths) - (self._left[longest] == 1),
            )
            matched_lengths = (
                [longest, lengths[num_candidates - 1]] if num_candidates else [longest]
            )
            num_sequences = min(
                self._left[length] // matched_lengths.count(length)
                for length in matched_lengths
            )
            first_id = self._open(num_sequences)
            free_space = self._capacity
            for length in matched_lengths:
                free_space = self._place(length, first_id, num_sequences, 1, free_space)
                if not self._left[length]:
                    lengths.pop(bisect_left(lengths, length))
            insort(self._runs, (free_space, first_id, num_sequences))

    def best_fit(self, length: int) -> None:
        """Place all remaining pieces of ``length``. A sequence stays the best fit until no more of them fit in it."""
        while remaining := self._left[length]:
            best_index = bisect_left(self._runs, (length,))
            if best_index < len(self._runs):
                free_space, first_id, available = self._runs.pop(best_index)
            else:
                available = -(-remaining // (self._capacity // length))
                free_space = self._capacity
                first_id = self._open(available)
            per_sequence = min(free_space // length, remaining)
            num_sequences = min(available, remaining // per_sequence)
            insort(
                self._runs,
                (
                    self._place(
                        length, first_id, num_sequences, per_sequence, free_space
                    ),
                    first_id,
                    num_sequences,
                ),
            )
            if num_sequences < available:
                insort(
                    self._runs,
                    (free_space, first_id + num_sequences, available - num_sequences),
                )

    def _open(self, num_sequences: int) -> int:
        self._opened += num_sequences
        return self._opened - num_sequences

    def _place(
        self,
        length: int,
        first_id: int,
        num_sequences: int,
        per_sequence: int,
        free_space: int,
    ) -> int:
        """Add ``per_sequence`` pieces to each sequence in a run and return the remaining free space per sequence."""
        rank = self._histogram[length] - self._left[length]
        self.placements.append(
            Placement(
                length,
                rank,
                num_sequences * per_sequence,
                first_id,
                per_sequence,
                self._capacity - free_space,
            )
        )
        self._left[length] -= num_sequences * per_sequence
        return free_space - per_sequence * length
