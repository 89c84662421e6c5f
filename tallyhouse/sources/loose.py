"""Read JSON documents stored one per file, the layout that other programs read and write.

There may be billions of these files, so they are both listed and read on the executors. A single filer's array may also
be too large for one task. :mod:`tallyhouse.sources.splitting` then splits it at record boundaries into the slices used
by :mod:`tallyhouse.sources.documents`. The array is valid if and only if every slice forms a valid, non-empty array.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, isnotnull, isnull, min_by, when

from tallyhouse.functions.arrays import string_array_literal
from tallyhouse.functions.decoding import BAD_ENCODING, decode_files
from tallyhouse.operators.relational import lookup_join, union_all
from tallyhouse.scratch import stage
from tallyhouse.sources import grammars
from tallyhouse.sources.documents import BAD_JSON, DocumentFolder, slice_as_json_array
from tallyhouse.sources.files import (
    FRAGMENTS,
    MATRICES,
    find_files,
    read_files,
    read_texts,
)
from tallyhouse.sources.fragments import (
    FRAGMENT_PARTITION_COLUMNS,
    record_count,
    with_fragment_keys,
)
from tallyhouse.sources.listing import has_non_utf8_path
from tallyhouse.sources.splitting import OVERSIZED, Segments, SplittableFolder


class UnpackedFragmentFolder(SplittableFolder):
    """A folder of fragments at ``<type>/<year>/<period>/<filer>.json``."""

    def fragment_slices(self, partition_filter: Column | None = None) -> DataFrame:
        """Read fragments filtered on ``FRAGMENT_PARTITION_COLUMNS``. Each ``body`` is the slice at its ``position``.

        A small file is a single slice, flagged as ``last``. Every slice of an unreadable large file has its ``damage``.
        """
        keyed_files = with_fragment_keys(find_files(self.spark, self.folder, FRAGMENTS))
        listing = (
            keyed_files
            if partition_filter is None
            else keyed_files.filter(partition_filter)
        ).select("file_path", "size_bytes")
        should_split = self.is_large() & ~has_non_utf8_path()
        dfs = [
            read_texts(listing.filter(~should_split), self.folder).selectExpr(
                "*", "0L AS position", "true AS last"
            )
        ]
        if segments := self.segments(listing.filter(should_split), grammars.JSON_ARRAY):
            dfs.append(_validate_segments(segments).select(*dfs[0].columns))
        return union_all(dfs)

    def fragments(self, partition_filter: Column | None = None) -> DataFrame:
        """Like :meth:`fragment_slices`, but convert each slice of a valid array into a standalone JSON array."""
        json_array = slice_as_json_array(col("body"), col("position"), col("last"))
        body = when(isnull("damage"), json_array).otherwise(col("body"))
        return self.fragment_slices(partition_filter).withColumn("body", body)


def _validate_segments(segments: Segments) -> DataFrame:
    """Return the decoded segments, with ``damage`` set to the most severe error in each segment's file."""
    num_records = record_count(
        slice_as_json_array(col("body"), col("position"), col("last"))
    )
    min_records = when((col("position") == 0) & col("last"), 0).otherwise(1)
    reason = (
        when(isnotnull("undecodable"), BAD_ENCODING)
        .when(col("fault") == OVERSIZED, OVERSIZED)
        .when(isnull("fault") & (num_records >= min_records), None)
        .otherwise(BAD_JSON)
    )
    reasons = stage(
        decode_files(segments.read(segments.ranges)).select(
            "file_path", reason.alias("reason")
        )
    )
    most_severe_reason = min_by(
        "reason",
        array_position(
            string_array_literal([BAD_ENCODING, BAD_JSON, OVERSIZED]), col("reason")
        ),
    )
    validated = lookup_join(
        segments.ranges,
        reasons.groupBy("file_path").agg(most_severe_reason.alias("damage")),
        ["file_path"],
    )
    return decode_files(segments.read(validated))


def read_fragments(
    spark: SparkSession, folder: str, partition_filter: Column | None = None
) -> DataFrame:
    """Read the packed or unpacked fragments under ``folder``, opening only those that match ``partition_filter``."""
    packed = DocumentFolder(spark, folder, FRAGMENT_PARTITION_COLUMNS)
    if not packed.versions():
        return UnpackedFragmentFolder(spark, folder).fragments(partition_filter)
    return (
        packed.files()
        if partition_filter is None
        else packed.files().filter(partition_filter)
    )


def read_matrix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the packed or unpacked summary matrices under ``folder`` as ``file_path`` and ``body``."""
    packed = DocumentFolder(spark, folder, ["year"])
    return packed.files() if packed.versions() else read_files(spark, folder, MATRICES)
