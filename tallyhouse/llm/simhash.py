"""Near-duplicate document detection using SimHash fingerprints and deletion-variant signatures.

Fingerprints are split into ``d // 2 + 1`` segments, so two fingerprints within Hamming distance ``d`` have a segment
that differs in at most one bit. Each segment is indexed once per bit, with that bit as a wildcard. The two fingerprints
therefore share a signature, and an equi-join on signatures followed by a Hamming distance check finds every match.
The join is a sort-merge join whose tasks contract their edges to spanning stars before writing any output.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import islice, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    format_string,
    isnull,
    struct,
)
from xxhash import xxh64_digest

from tallyhouse.llm.batches import (
    lengths_to_offsets,
    group_offsets,
    ranges,
    rebatch_by_group,
)
from tallyhouse.llm.corpus import (
    KEY_FIELD,
    document_key,
    unique_column_name,
    text_or_empty,
)
from tallyhouse.llm.tiles import CELL_KEY, partition_into_cells
from tallyhouse.operators.blocks import contract_to_stars
from tallyhouse.operators.components import connected_components, with_component
from tallyhouse.operators.relational import lookup_join
from tallyhouse.scratch import materialize_and_count, stage
from tallyhouse.session import shuffle_partitions

_FINGERPRINT_BITS = 64
_SEED = 42
_SHINGLES_AT_ONCE = 50_000


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    tile_size: int = 32_768,
) -> DataFrame:
    """Return each document's hex ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Fingerprints match if they differ in at most ``max_distance`` bits; see :func:`compute_simhash`. Null, empty and
    whitespace-only texts have fingerprint zero and are matched like any other. Each input row produces one output
    row, even if its ``doc_id`` is duplicated or null; ``component_id`` is null only if every id in the component is.
    Other columns are ignored, and empty input returns no rows. Texts are never truncated. ``tile_size`` limits how
    many rows a task holds per signature and does not affect the result.
    """
    clustered = _cluster_documents(docs, shingle_words, max_distance, tile_size)
    component_ids = clustered.groupBy("component").agg(
        F.min("key.doc_id").alias("component_id")
    )
    hex_fingerprint = format_string("%016x", "fingerprint").alias("fingerprint")
    return lookup_join(clustered, component_ids, ["component"]).select(
        "key.doc_id", hex_fingerprint, "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    tile_size: int = 32_768,
) -> DataFrame:
    """Keep only the row with the smallest id in each :func:`find_near_duplicates` component, preserving all columns.

    Ties between rows with the same id and text are broken arbitrarily.
    """
    members = (
        _cluster_documents(docs, shingle_words, max_distance, tile_size)
        .groupBy("component", "key")
        .count()
    )
    min_keys = members.groupBy("component").agg(
        F.min(struct(isnull("key.doc_id"), "key", "count")).alias("first")
    )
    key = unique_column_name(docs, "key")
    is_duplicated = col("count") > 1
    retained_keys, n_duplicated = materialize_and_count(
        stage,
        min_keys.select(col("first.key").alias(key), "first.count"),
        is_duplicated,
    )

    def filter_docs_by_keys(keys_df: DataFrame) -> DataFrame:
        # The retained keys grow with the corpus, so never broadcast them. A shuffle hash join avoids sorting the texts.
        return docs.withColumn(key, document_key()).join(
            keys_df.select(key).hint("shuffle_hash"), key, "left_semi"
        )

    unique_docs = filter_docs_by_keys(retained_keys.filter(~is_duplicated)).drop(key)
    if not n_duplicated:
        return unique_docs
    # Partitioning by the key's fields forces a separate shuffle, to which each task sends only one row per key.
    row_number = F.row_number().over(
        Window.partitionBy(f"{key}.doc_id", f"{key}.text_hash").orderBy(
            f"{key}.text_hash"
        )
    )
    ranked = filter_docs_by_keys(retained_keys.filter(is_duplicated)).withColumn(
        key, row_number
    )
    return unique_docs.unionByName(ranked.filter(col(key) == 1).drop(key))


def compute_simhash(text: bytes, shingle_words: int) -> int:
    """Compute a text's SimHash: the bits set in more than half of its shingles' XXH64 hashes, counting duplicates.

    Words are split on ASCII whitespace and A-Z is lowercased. A text shorter than a shingle counts as one shingle.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, shift, None) for shift in range(width)))
    )
    hashes = map(xxh64_digest, shingles, repeat(_SEED))
    bit_counts = np.zeros(_FINGERPRINT_BITS, np.int64)
    while digests := b"".join(islice(hashes, _SHINGLES_AT_ONCE)):
        bit_counts += (
            np.unpackbits(np.frombuffer(digests, np.uint8))
            .reshape(-1, _FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(words) - width + 1).tobytes()
    )


def build_fingerprint_edges(
    fingerprints: DataFrame, max_distance: int, tile_size: int
) -> DataFrame:
    """Build ``src``-``dst`` edges over distinct ``fingerprint`` values, preserving the connectivity of all matches."""
    if not 0 <= max_distance < _FINGERPRINT_BITS:
        raise ValueError(f"The distance must be from 0 to {_FINGERPRINT_BITS - 1}.")
    index = fingerprints.select(
        explode(_signatures(max_distance)).alias("bucket"), "fingerprint"
    )

    def join_within_cells(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        cells = rebatch_by_group(batches, CELL_KEY)
        return contract_to_stars(
            edges
            for rows in cells
            for edges in _verify_candidate_pairs(rows, max_distance)
        )

    partitioned = partition_into_cells(index, col("fingerprint"), tile_size).select(
        *CELL_KEY, "fingerprint"
    )
    return partitioned.mapInArrow(join_within_cells, "node long, parent long").toDF(
        "src", "dst"
    )


def _cluster_documents(
    docs: DataFrame, shingle_words: int, max_distance: int, tile_size: int
) -> DataFrame:
    """Return each document's ``key``, ``fingerprint`` and ``component``, comparing only distinct fingerprints."""

    def compute_fingerprints(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array(
                [
                    compute_simhash(text.as_py(), shingle_words)
                    for text in batch["text"]
                ],
                np.uint64,
            )
            yield pa.record_batch(
                {"key": batch["key"], "fingerprint": values.view(np.int64)}
            )

    texts = docs.select(
        document_key().alias("key"), text_or_empty().cast("binary").alias("text")
    )
    fingerprinted = stage(
        texts.mapInArrow(compute_fingerprints, f"{KEY_FIELD}, fingerprint long")
    )
    # Each fingerprint is small but explodes into 64 signatures, so input size underestimates the parallelism needed.
    fingerprints = (
        fingerprinted.select("fingerprint")
        .distinct()
        .repartition(shuffle_partitions(docs.sparkSession))
    )
    edges = build_fingerprint_edges(fingerprints, max_distance, tile_size)
    return with_component(fingerprinted, "fingerprint", connected_components(edges))


def _signatures(max_distance: int) -> Column:
    """Build one signature per ``fingerprint`` bit: its segment with that bit masked, followed by the bit position."""
    n_segments = max(2, max_distance // 2 + 1)
    boundaries = [_FINGERPRINT_BITS * i // n_segments for i in range(n_segments + 1)]
    variants = (
        f"(shiftright(fingerprint, {low}) & {(1 << high - low) - 1 - (1 << bit - low)}) * {_FINGERPRINT_BITS} + {bit}"
        for low, high in pairwise(boundaries)
        for bit in range(low, high)
    )
    return array(*map(expr, variants))


def _verify_candidate_pairs(
    rows: pa.RecordBatch, max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield matches among fingerprints 1, 2, ... rows apart. Large cells sort first, so later passes scan a prefix."""
    offsets = group_offsets(rows, CELL_KEY)
    largest_first = np.argsort(-np.diff(offsets), kind="stable")
    sizes = np.diff(offsets)[largest_first]
    values = rows["fingerprint"].to_numpy()[ranges(offsets[largest_first], sizes)]
    ends = lengths_to_offsets(sizes)
    shifts = np.arange(1, sizes[0])
    for shift, end in zip(shifts, ends[np.searchsorted(-sizes, -shifts)]):
        left = values[: end - shift]
        right = values[shift:end]
        matches = np.flatnonzero(
            np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
        )
        if len(matches):
            yield pa.record_batch({"node": left[matches], "parent": right[matches]})
