"""Read a landing folder that may contain billions of export files, including files too large for a single task.

The folder is listed on the executors. If it has too many files for Spark's built-in scan, which collects all paths in
one place, the executors also read the files directly from that listing. Both approaches produce the same rows.

Large files are split into record-aligned segments by :mod:`tallyhouse.sources.splitting`. A first pass counts and
validates the records to determine each file's rejection reason and each segment's record offset. Consumers of the
delivery then re-read the segments, so only those statistics are ever shuffled or stored.

Files may use UTF-16 or any ASCII-compatible encoding. A byte order mark (BOM) is not part of the first record.
"""

from __future__ import annotations

import codecs
from collections.abc import Iterator
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    concat_ws,
    expr,
    isnotnull,
    lit,
    min_by,
    size,
    when,
)

from tallyhouse.functions import csv
from tallyhouse.functions.arrays import string_array_literal
from tallyhouse.functions.decoding import BOM, UTF_8, decode_files, extends_ascii
from tallyhouse.operators.ordered import running_sum, scan_groups
from tallyhouse.operators.relational import lookup_join, union_all
from tallyhouse.scratch import stage
from tallyhouse.session import shuffle_partitions
from tallyhouse.sources import exports, grammars
from tallyhouse.sources.exports import DEFAULT_FORMAT, Delivery, ExportFormat
from tallyhouse.sources.files import (
    find_files,
    has_content,
    get_skipped_files,
    read_contents,
    read_listed_files,
    should_use_spark_scan,
)
from tallyhouse.sources.ranges import RangeReader
from tallyhouse.sources.splitting import UNFINISHED, Segments, SplittableFolder

_FILE_KEY = ["file_path"]
_UTF_16 = "utf-16"
_UTF_16_LE = "utf-16-le"
_UTF_16_BE = "utf-16-be"
_UTF_16_CODE_UNITS = {
    _UTF_16_LE: grammars.LITTLE_ENDIAN,
    _UTF_16_BE: grammars.BIG_ENDIAN,
}


@dataclass(frozen=True)
class LandingFolder(SplittableFolder):
    """A folder of export files."""

    encoding: str = UTF_8
    """With ``utf-16``, each file's byte order is detected from its BOM and defaults to little-endian."""

    def __post_init__(self) -> None:
        if self._codec not in (_UTF_16, *_UTF_16_CODE_UNITS) and not extends_ascii(
            self._codec
        ):
            raise ValueError(
                f"{self.encoding} is not UTF-16, and does not extend ASCII either."
            )

    @property
    def _codec(self) -> str:
        # A BOM-stripping codec would strip a leading BOM from every segment, not just the first.
        return codecs.lookup(self.encoding).name.removesuffix("-sig")

    def delivery(
        self,
        export_format: ExportFormat = DEFAULT_FORMAT,
        kind: str | None = None,
        *,
        whole_ends: bool = False,
    ) -> Delivery:
        """Read the files and their records. If ``kind`` is given, only files of that filing type are opened.

        In a large file, everything after an unclosed quote is returned in chunks, or as one record with ``whole_ends``.
        """
        return self.delivery_of(
            *self._landed(exports.is_filing_type(kind)),
            export_format,
            whole_ends=whole_ends,
        )

    def delivery_of(
        self,
        small_files: DataFrame,
        file_sizes: DataFrame,
        export_format: ExportFormat,
        *,
        whole_ends: bool = False,
    ) -> Delivery:
        """Build a delivery from the already loaded ``small_files`` and the large files listed in ``file_sizes``."""
        dfs = [exports.parse_exports(small_files, export_format).files]
        for segments, codec in self._large_among(file_sizes, whole_ends):
            dfs.append(
                _validate_segments(segments, codec, export_format).select(
                    *dfs[0].columns
                )
            )
        return Delivery.of_judged(union_all(dfs), export_format)

    def filer_ids(self) -> DataFrame:
        """Return the distinct ``filer_id`` values in the main cover files."""
        small_files, file_sizes = self._landed(exports.is_main_cover_file())
        dfs = [small_files.withColumn("position", lit(0))]
        for segments, codec in self._large_among(file_sizes, whole_ends=True):
            dfs.append(
                _decode_segments(
                    segments, segments.ranges.filter("NOT continues"), codec
                )
            )
        return exports.extract_cover_filer_ids(union_all(dfs))

    def small_among(self, contents: DataFrame) -> DataFrame:
        """Select and decode the files that are small enough for a single task."""
        return self._decoded(contents.filter(~self.is_large()))

    def _landed(self, path_filter: Column) -> tuple[DataFrame, DataFrame]:
        """Return the decoded small files and the sizes of all readable files, both filtered by ``path_filter``."""
        listing = find_files(self.spark, self.folder)
        if should_use_spark_scan(listing, self.folder):
            file_sizes = read_contents(self.spark, self.folder).filter(path_filter)
            small_files = self.small_among(file_sizes)
        else:
            file_sizes = listing.filter(path_filter & has_content())
            small_files = self._decoded(
                read_listed_files(file_sizes.filter(~self.is_large()), self.folder)
            )
        return (
            union_all([small_files, get_skipped_files(listing.filter(path_filter))]),
            file_sizes,
        )

    def _decoded(self, small_files: DataFrame) -> DataFrame:
        if self._codec != _UTF_16:
            return decode_files(small_files, self._codec)
        # The utf-16 codec strips the BOM. Restore it for consistency with large-file segments, which keep it.
        bom = when(
            col("content").substr(1, 2).isin(codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE),
            BOM,
        )
        decoded = decode_files(small_files.withColumn("mark", bom), _UTF_16)
        return decoded.withColumn("body", concat_ws("", "mark", "body")).drop("mark")

    def _large_among(
        self, file_sizes: DataFrame, whole_ends: bool
    ) -> Iterator[tuple[Segments, str]]:
        """Split the large files into segments and yield one ``(segments, codec)`` pair per codec."""
        for codec, files in self._by_codec(
            file_sizes.filter(self.is_large()).select("file_path", "size_bytes")
        ).items():
            code_unit = _UTF_16_CODE_UNITS.get(codec, grammars.BYTE)
            bom = BOM.encode(codec, "ignore")
            if segments := self.segments(
                files,
                grammars.CSV._replace(unit=code_unit, mark=bom),
                whole_ends=whole_ends,
            ):
                yield segments, codec

    def _by_codec(self, large_files: DataFrame) -> dict[str, DataFrame]:
        """Group files by codec. Mid-file segments have no BOM, so the byte order must be detected up front."""
        if self._codec != _UTF_16 or large_files.isEmpty():
            return {self._codec: large_files}
        reader = RangeReader(self.folder, large_files, shuffle_partitions(self.spark))
        leading_bytes = stage(
            reader.read(large_files.selectExpr("*", "0L AS position", "2L AS length"))
        )
        is_big_endian = col("content") == lit(codecs.BOM_UTF16_BE)
        return {
            _UTF_16_LE: leading_bytes.filter(~is_big_endian),
            _UTF_16_BE: leading_bytes.filter(is_big_endian),
        }


def _decode_segments(segments: Segments, ranges: DataFrame, codec: str) -> DataFrame:
    return exports.with_export_keys(decode_files(segments.read(ranges), codec))


def _validate_segments(
    segments: Segments, codec: str, export_format: ExportFormat
) -> DataFrame:
    """Add each segment's record offset, ``records_before``, and the most severe rejection ``reason`` in its file."""
    ranges = segments.ranges.replace(UNFINISHED, exports.UNCLOSED_QUOTE, "fault")
    text = exports.csv_text()
    decoded = _decode_segments(segments, ranges, codec).withColumn(
        "if_later",
        exports.rejection_reason(text, replace(export_format, skip_first_record=False)),
    )
    # The segment containing the header is not known yet, but skipping a record can only remove a rejection reason.
    reason_if_first = when(
        isnotnull("if_later"), exports.rejection_reason(text, export_format)
    ).alias("if_first")
    num_records = (
        when(col("continues"), 0).otherwise(size(csv.records(text))).alias("records")
    )
    segment_stats = stage(
        decoded.select(*ranges.columns, num_records, "if_later", reason_if_first)
    )

    offsets = scan_groups(
        segment_stats, _FILE_KEY, ["position"], reached=running_sum(col("records"))
    )
    offsets = offsets.withColumn(
        "records_before", expr("if(continues, NULL, reached - records)")
    )
    reason = expr("if(records_before = 0, if_first, if_later)")
    most_severe_reason = min_by(
        reason, array_position(string_array_literal(exports.REJECTION_REASONS), reason)
    ).alias("reason")
    validated = lookup_join(
        offsets.select(*ranges.columns, "records_before"),
        offsets.groupBy(*_FILE_KEY).agg(most_severe_reason),
        _FILE_KEY,
    )
    return _decode_segments(segments, stage(validated), codec)
