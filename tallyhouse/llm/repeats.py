"""Exact substring deduplication of a corpus, using a bucketed suffix array.

Suffixes are sorted by their first *window* bytes, and ties are duplicates. The suffix array can be partitioned into
independent buckets as long as the bucket key depends only on the window. The key used here is the window's minimiser:
the smallest hash among its substrings of *anchor* length. Adjacent suffixes usually share a minimiser, so they are
shuffled together as one *segment* of text.

Segments are first represented by metadata only. Most are alone in their bucket and need no sorting, and identical ones
are deduplicated, so text is fetched and sorted only for the remaining variants. A bucket with too many variants for one
task is split again with a longer anchor. The longest anchor is the window itself, which leaves one variant per bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    expr,
    inline,
    length,
    lit,
    sort_array,
    struct,
    transform,
    zeroifnull,
    zip_with,
)
from xxhash import xxh3_128_digest

from tallyhouse.functions.arrays import bind_once
from tallyhouse.llm.batches import (
    chunk_batches,
    to_binary_array,
    sliding_uint64,
    flatten_bytes,
    group_offsets,
    chunk_ranges,
    ranges,
    rebatch_by_group,
)
from tallyhouse.llm.corpus import (
    KEY_FIELD,
    document_key,
    releasing_shuffles,
    text_or_empty,
)
from tallyhouse.llm.suffix_sorting import compute_suffix_ranks
from tallyhouse.llm.words import find_words, mix64, hash_words
from tallyhouse.operators.relational import lookup_join, union_all
from tallyhouse.scratch import materialize_and_count, stage, staging_path, staging_scope

_MAX_CHUNK_BYTES = 4 << 20
_HASH_CHUNK_SIZE = 1 << 15
_SORT_CHUNK_SIZE = 100_000
_IS_WORD_BYTE = np.array([byte not in b" \t\n\v\f\r" for byte in range(256)])
_WORD_CODE_DTYPE = np.dtype(np.uint16)
# A segment covers `windows` consecutive window positions in a document, beginning at offset `start`. `origin` is the
# document offset of the text that the segment was split from.
_SEGMENT_SCHEMA = f"{KEY_FIELD}, origin long, start long, windows long, bucket long, digest binary, periodic boolean"
_SPAN_ARRAY_TYPE = "array<struct<start: long, end: long>>"


def remove_duplicate_substrings(
    docs: DataFrame,
    window: int = 400,
    max_variants: int = 1_000,
    passage_words: int | None = None,
) -> DataFrame:
    """Remove from ``text`` every substring of ``window`` UTF-8 bytes that occurs more than once in the corpus.

    Returns, for each input row, ``doc_id``, ``n_bytes``, the maximal removed ``spans`` (end-exclusive) and the
    remaining bytes in ``kept``. All occurrences are removed, including the first, and they may overlap within a
    document. Null text is treated as empty. Each row is a separate document even if its id is null or duplicated, so
    duplicate rows count as duplicate text. Other columns are ignored, texts are never truncated, and empty input
    returns no rows. ``max_variants`` limits the size of a bucket sorted by one task and does not affect the result.

    A passage of many short words may be shorter than the window, and is then not removed. If ``passage_words`` is set,
    a final column ``n_repeated_words`` counts the input words covered by a duplicate run of that many words.
    """
    texts = docs.select(
        document_key().alias("key"), text_or_empty().cast("binary").alias("text")
    )
    duplicates = _materialise_and_clean_up(
        texts, partial(_find_duplicate_spans, window=window, max_variants=max_variants)
    )
    extra_cols = []
    if passage_words:
        word_counts = _materialise_and_clean_up(
            texts,
            partial(_repeated_words, words=passage_words, max_variants=max_variants),
        )
        duplicates = duplicates.join(word_counts, "key", "full")
        extra_cols.append(zeroifnull("n_repeated_words").alias("n_repeated_words"))
    joined = texts.join(duplicates.hint("shuffle_hash"), "key", "left")
    joined = joined.withColumn(
        "spans", coalesce("spans", array().cast(_SPAN_ARRAY_TYPE))
    )
    deduped = bind_once(
        col("text"), lambda text: _remove_spans(text, col("spans"))
    ).alias("kept")
    return joined.select(
        "key.doc_id",
        length("text").cast("long").alias("n_bytes"),
        "spans",
        deduped,
        *extra_cols,
    )


def _materialise_and_clean_up(
    texts: DataFrame, search_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Materialise the result of ``search_fn`` as Parquet, and delete its intermediate staging and shuffle data."""
    spark = texts.sparkSession
    path = staging_path(texts.sparkSession)
    with staging_scope(spark), releasing_shuffles(spark):
        result = search_fn(texts)
        result.write.parquet(path)
    return spark.read.schema(result.schema).parquet(path)


def _find_duplicate_spans(
    texts: DataFrame, window: int, max_variants: int
) -> DataFrame:
    anchors = sorted({max(1, window // 3), max(1, window - 15), window})
    return _merged(
        _find_covered_ranges(
            texts.withColumn("origin", lit(0).cast("long")),
            window,
            anchors,
            max_variants,
        )
    )


def _repeated_words(texts: DataFrame, words: int, max_variants: int) -> DataFrame:
    """Count the words per document that are covered by a duplicate run of length ``words``.

    Each word is encoded as a two-byte hash before suffix sorting, so collisions extend one run in 32,768 by a word.
    """

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunk_batches(batches, _MAX_CHUNK_BYTES):
            data, offsets = flatten_bytes(batch["text"])
            word_spans = find_words(_IS_WORD_BYTE.take(data), offsets)
            codes = hash_words(data, word_spans).astype(_WORD_CODE_DTYPE).view(np.uint8)
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "text": to_binary_array(codes, word_spans.bounds * width),
                }
            )

    width = _WORD_CODE_DTYPE.itemsize
    spans = _find_duplicate_spans(
        stage(texts.mapInArrow(encode, f"{KEY_FIELD}, text binary")),
        words * width,
        max_variants,
    )
    count_expr = f"aggregate(spans, 0L, (total, span) -> total + span.end DIV {width} - ceil(span.start / {width}))"
    return spans.select("key", expr(count_expr).alias("n_repeated_words"))


def _find_covered_ranges(
    texts: DataFrame, window: int, anchors: Sequence[int], max_variants: int
) -> DataFrame:
    """Return the ``start`` to ``end`` ranges covered by duplicate windows for each ``key``. Ranges may overlap."""
    anchor, *longer_anchors = anchors
    segments = stage(
        texts.mapInArrow(
            partial(_split_into_segments, window=window, anchor=anchor), _SEGMENT_SCHEMA
        )
    )
    may_repeat = bool_or("periodic") | (count("*") > 1)
    candidate_buckets = (
        segments.groupBy("bucket").agg(may_repeat.alias("shared")).filter("shared")
    )
    candidates = stage(
        lookup_join(segments, candidate_buckets, ["bucket"], "left_semi")
    )

    representative = F.min(
        struct("key", "origin", "start", "windows", "periodic")
    ).alias("example")
    deduped = candidates.groupBy("bucket", "digest").agg(
        count("*").alias("copies"), representative
    )
    variants = stage(deduped.select("bucket", "digest", "copies", "example.*"))
    duplicates = lookup_join(
        candidates,
        variants.filter("copies > 1").select("digest"),
        ["digest"],
        "left_semi",
    )
    covered = [
        duplicates.select(
            "key", "start", (col("start") + col("windows") + window - 1).alias("end")
        )
    ]

    needs_sort = (F.min("copies") == 1) & may_repeat
    oversized = (count("*") > max_variants) & lit(bool(longer_anchors))
    buckets = (
        variants.groupBy("bucket")
        .agg(needs_sort.alias("undecided"), oversized.alias("crowded"))
        .filter("undecided")
    )
    to_sort = lookup_join(variants, buckets, ["bucket"])
    with_text, num_oversized = materialize_and_count(
        stage, _join_segment_text(to_sort, texts, window), col("crowded")
    )

    by_bucket = _deduplicate_and_partition(
        with_text.filter("NOT crowded").drop("crowded"), "bucket"
    ).sortWithinPartitions("bucket")
    duplicate_ranges = by_bucket.mapInArrow(
        partial(_sort_buckets, window=window), f"{KEY_FIELD}, start long, end long"
    )
    covered.append(stage(duplicate_ranges))
    if num_oversized:
        covered.append(
            _find_covered_ranges(
                with_text.filter("crowded").select(*texts.columns),
                window,
                longer_anchors,
                max_variants,
            )
        )
    return union_all(covered)


def _deduplicate_and_partition(df: DataFrame, partition_col: str) -> DataFrame:
    """Deduplicate rows and partition them by ``partition_col`` in one shuffle. Each group must fit in memory.

    Duplicates are dropped map-side, so a heavily duplicated document is shuffled only once per task.
    """
    distinct_rows = collect_set(struct(*df.drop(partition_col).columns)).alias(
        "members"
    )
    return (
        df.groupBy(partition_col)
        .agg(distinct_rows)
        .select(partition_col, inline("members"))
    )


def _join_segment_text(segments: DataFrame, texts: DataFrame, window: int) -> DataFrame:
    """Return each segment as a standalone text, with ``key``, ``origin``, ``text``, ``bucket`` and ``crowded``."""

    def extract(text: Column, segment: Column) -> Column:
        excerpt = text.substr(
            segment["start"] - col("origin") + 1, segment["windows"] + window - 1
        )
        passthrough_cols = (segment[name].alias(name) for name in ("bucket", "crowded"))
        return struct(
            segment["start"].alias("origin"), excerpt.alias("text"), *passthrough_cols
        )

    segment_list = collect_list(struct("start", "windows", "bucket", "crowded")).alias(
        "wanted"
    )
    joined = lookup_join(
        texts, segments.groupBy("key", "origin").agg(segment_list), ["key", "origin"]
    )
    excerpts = bind_once(
        col("text"),
        lambda text: transform("wanted", lambda segment: extract(text, segment)),
    )
    return joined.select("key", inline(excerpts))


def _merged(covered: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ranges into a sorted ``spans`` array for each ``key``."""
    window_spec = Window.partitionBy("key").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = _deduplicate_and_partition(covered, "key").withColumn(
        "opens", col("start") > prev_max_end
    )
    flagged = flagged.withColumn("span", count_if("opens").over(window_spec))
    spans = flagged.groupBy("key", "span").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return spans.groupBy("key").agg(
        sort_array(collect_list(struct("start", "end"))).alias("spans")
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], length(text))
    # array_join only accepts strings. The cast preserves the bytes, even where a multi-byte character was split.
    parts = zip_with(
        starts,
        ends,
        lambda start, end: text.substr(start + 1, end - start).cast("string"),
    )
    return array_join(parts, "").cast("binary")


def _split_into_segments(
    batches: Iterable[pa.RecordBatch], window: int, anchor: int
) -> Iterator[pa.RecordBatch]:
    max_windows = window - anchor + 1
    for batch in chunk_batches(batches, _MAX_CHUNK_BYTES):
        data, offsets = flatten_bytes(batch["text"])
        if len(data) < window:
            continue
        changes, minimisers = map(
            np.concatenate, zip(*_find_minimiser_changes(data, window, anchor))
        )
        start_limits = np.maximum(offsets[1:] - window + 1, offsets[:-1])
        splits = np.unique(np.concatenate((changes, offsets, start_limits)))
        row_ids = np.searchsorted(offsets, splits[:-1], "right") - 1
        segment_counts = np.where(
            splits[:-1] < start_limits[row_ids], -(-np.diff(splits) // max_windows), 0
        )
        run_ids = np.repeat(np.arange(len(segment_counts)), segment_counts)
        row_ids = row_ids[run_ids]
        starts = splits[run_ids] + max_windows * ranges(0, segment_counts)
        ends = np.minimum(starts + max_windows, splits[run_ids + 1])

        raw, spans = data.tobytes(), list(zip(starts.tolist(), ends.tolist()))
        digests = [
            xxh3_128_digest(raw[start : end + window - 1]) for start, end in spans
        ]
        # Two windows in a segment can only be equal if the bytes common to all its windows occur again later in it.
        periodic = [
            raw.find(raw[end - 1 : start + window], end, end + window - 1) >= 0
            for start, end in spans
        ]
        origins = batch["origin"].to_numpy()[row_ids]
        yield pa.record_batch(
            {
                "key": batch["key"].take(row_ids),
                "origin": origins,
                "start": origins + starts - offsets[row_ids],
                "windows": ends - starts,
                "bucket": minimisers[
                    np.searchsorted(changes, starts, "right") - 1
                ].view(np.int64),
                "digest": pa.array(digests, pa.binary()),
                "periodic": pa.array(periodic, pa.bool_()),
            }
        )


def _find_minimiser_changes(
    data: np.ndarray, window: int, anchor: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the positions where the sliding window's minimiser changes, and the new minimiser at each."""
    prev_minimiser = None
    for chunk_start in range(0, len(data) - window + 1, _HASH_CHUNK_SIZE):
        chunk = data[chunk_start : chunk_start + _HASH_CHUNK_SIZE + window - 1]
        width = min(anchor, 8)
        hashes = mix64(
            sliding_uint64(chunk)[: len(chunk) - width + 1] << np.uint64(64 - 8 * width)
        )
        while step := min(width, anchor - width):
            hashes = (
                hashes[:-step] * (mix64(np.array([width], np.uint64)) | 1)
                + hashes[step:]
            )
            width += step
        while step := min(width - anchor + 1, window - width):
            hashes = np.minimum(hashes[:-step], hashes[step:])
            width += step
        changes = np.flatnonzero(
            np.append(hashes[0] != prev_minimiser, hashes[1:] != hashes[:-1])
        )
        yield chunk_start + changes, hashes[changes]
        prev_minimiser = hashes[-1]


def _sort_buckets(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_group(batches, ["bucket"]):
        bucket_offsets = group_offsets(batch, ["bucket"])
        suffix_counts = np.diff(flatten_bytes(batch["text"])[1]) - window + 1
        for start, end in chunk_ranges(
            np.add.reduceat(suffix_counts, bucket_offsets[:-1]), _SORT_CHUNK_SIZE
        ):
            yield _find_duplicate_ranges(
                batch[bucket_offsets[start] : bucket_offsets[end]], window
            )


def _find_duplicate_ranges(segments: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Sort the suffixes of complete buckets and return the byte range covered by each run of duplicate windows."""
    data, offsets = flatten_bytes(segments["text"])
    counts = np.diff(offsets) - window + 1
    positions = ranges(offsets[:-1], counts)
    buckets = np.unique(segments["bucket"].to_numpy(), return_inverse=True)[1]
    ranks = compute_suffix_ranks(data, positions, np.repeat(buckets, counts), window)
    is_duplicate = np.zeros(len(data), bool)
    is_duplicate[positions] = np.bincount(ranks)[ranks] > 1
    runs = find_words(is_duplicate, offsets)
    row_ids = np.repeat(np.arange(len(counts)), np.diff(runs.bounds))
    shift = segments["origin"].to_numpy()[row_ids] - offsets[row_ids]
    return pa.record_batch(
        {
            "key": segments["key"].take(row_ids),
            "start": runs.starts + shift,
            "end": runs.ends + shift + window - 1,
        }
    )
