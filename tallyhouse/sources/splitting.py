"""Split large files across tasks when record boundaries cannot be detected from an arbitrary offset.

A newline may be inside quotes, and a comma inside a nested value. Each file is therefore split into byte blocks, and
:mod:`tallyhouse.sources.grammars` traces each block from every possible initial parser state. A prefix scan over these
small summaries resolves the actual states and record boundaries. The result is a table of *segments*: byte ranges of
complete records, which are read again and parsed like small files. File contents are never shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    get,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    nvl,
    regexp_extract,
    shiftright,
    struct,
    transform,
    when,
)

from tallyhouse.operators.automata import with_entry_states
from tallyhouse.operators.ordered import lead, running_sum, scan_groups
from tallyhouse.operators.relational import union_all
from tallyhouse.scratch import stage
from tallyhouse.session import max_partition_bytes, task_count
from tallyhouse.sources.grammars import (
    BIG_ENDIAN,
    BYTE,
    LITTLE_ENDIAN,
    TRACES_TYPE,
    Grammar,
)
from tallyhouse.sources.ranges import RangeReader

# Reasons for returning a record in chunks: the file ends mid-record, or the record is too large for one row.
UNFINISHED = "unfinished_record"
OVERSIZED = "oversized_record"

# Extra bytes read past the end of a chunk to find the next character boundary.
_MARGIN_BYTES = 256
# Patterns that match the hex-encoded bytes up to that boundary, by code unit.
_CHAR_BOUNDARY_PATTERNS = {
    # Match through a byte below "0", which is never part of a multibyte character; else match UTF-8 continuation bytes.
    BYTE: r"\A(?:(?:..)*?[0-2].|(?:[89AB].){0,3})",
    # The second half of a surrogate pair.
    LITTLE_ENDIAN: r"\A(?:..D[C-F])?",
    BIG_ENDIAN: r"\A(?:D[C-F]..)?",
}


@dataclass(frozen=True)
class Segments:
    """The byte ranges covering a set of files, with the reader and grammar needed to load them."""

    ranges: DataFrame
    """``file_path``, ``size_bytes``, ``position``, ``length``, and a ``last`` flag for each file's final range. A range
    holds complete records, or a chunk of one if ``fault`` is set. ``continues`` marks chunks after the first."""
    reader: RangeReader
    grammar: Grammar

    def read(self, ranges: DataFrame) -> DataFrame:
        """Add ``content``, aligned to character boundaries, to a subset of the ranges. Extra columns are allowed."""
        length = col("length").cast("int")
        margin = col("margin").cast("int")
        loaded = self.reader.read(
            ranges.withColumn("length", length + margin)
        ).withColumn("length", length - margin)

        def bytes_to_char_boundary(offset: Column) -> Column:
            lookahead = F.hex(col("content").substr(offset + 1, lit(_MARGIN_BYTES)))
            return shiftright(
                F.length(
                    regexp_extract(
                        lookahead, _CHAR_BOUNDARY_PATTERNS[self.grammar.unit], 0
                    )
                ),
                1,
            )

        skip_bytes = when(col("continues"), bytes_to_char_boundary(lit(0))).otherwise(0)
        chunk = col("content").substr(
            skip_bytes + 1, length + bytes_to_char_boundary(length) - skip_bytes
        )
        return loaded.withColumn(
            "content", when(isnull("fault"), col("content")).otherwise(chunk)
        )


@dataclass(frozen=True)
class SplittableFolder:
    """A folder whose large files are split across tasks."""

    spark: SparkSession
    folder: str
    split_above: int | None = None
    """File size in bytes above which a file is split. Defaults to ``spark.sql.files.maxPartitionBytes``."""
    block_bytes: int = 8 * 2**20
    """Approximate segment size in bytes. Neither this nor ``split_above`` affects the results."""
    max_record_bytes: int = 128 * 2**20
    """Maximum record size in bytes. Longer records are flagged with a ``fault``."""

    def is_large(self) -> Column:
        """Return whether a file's ``size_bytes`` exceeds the split threshold."""
        return col("size_bytes") > self._most_whole()

    def _most_whole(self) -> int:
        return min(
            self.split_above or max_partition_bytes(self.spark), self.max_record_bytes
        )

    def segments(
        self, files: DataFrame, grammar: Grammar, *, whole_ends: bool = False
    ) -> Segments | None:
        """Split the large files in ``files`` (``file_path``, ``size_bytes``), or return None if there are none.

        An unterminated final record is returned in chunks, unless ``whole_ends`` is set and it fits in one row.
        """
        large_files = files.filter(self.is_large()).select("file_path", "size_bytes")
        total_bytes, max_file_bytes = large_files.agg(
            F.sum("size_bytes"), F.max("size_bytes")
        ).first()
        if not total_bytes:
            return None
        block_size = max(min(self.block_bytes, self._most_whole()), len(grammar.mark))
        block_size += -block_size % grammar.unit.itemsize
        num_tasks = task_count(
            self.spark,
            -(-total_bytes // block_size),
            total_bytes / max_partition_bytes(self.spark),
        )
        reader = RangeReader(
            self.folder, large_files, num_tasks, grammar.separator, block_size
        )
        indexed = large_files.withColumn(
            "step", expr(f"explode(sequence(0, (size_bytes - 1) DIV {block_size}))")
        )
        blocks = indexed.withColumn("position", col("step") * block_size)
        blocks = blocks.withColumn(
            "length", least(col("size_bytes") - col("position"), lit(block_size))
        )
        traced = stage(
            reader.summarise(blocks, grammar.traces, pa.field("traces", TRACES_TYPE))
        )
        boundaries = stage(_cuts(traced, -(-max_file_bytes // block_size), grammar))
        return Segments(
            stage(
                _build_segment_ranges(
                    boundaries, block_size, self.max_record_bytes, whole_ends
                )
            ),
            reader,
            grammar,
        )


def _cuts(blocks: DataFrame, max_blocks: int, grammar: Grammar) -> DataFrame:
    """Return the ``first`` and ``last`` record boundary of each block that has any, plus an end-of-file row."""
    num_states = len(grammar.leads)
    bom_trace = when(col("step") == 0, get("traces", num_states))
    blocks = blocks.withColumn(
        "traces",
        transform(F.slice("traces", 1, num_states), lambda x: nvl(bom_trace, x)),
    )
    resolved = with_entry_states(
        blocks.withColumn("exits", col("traces.exit")), "file_path", max_blocks
    )
    traced = resolved.withColumn("trace", expr("traces[state]")).select(
        *blocks.drop("traces").columns, "trace.*"
    )
    if grammar.record_depth:
        traced = scan_groups(
            traced, ["file_path"], ["step"], reached=running_sum(col("depth"))
        )
    else:
        traced = traced.withColumn("reached", col("depth"))

    def boundary_position(offset_col: str) -> Column:
        is_record_boundary = (
            col("reached") - col("depth") + col("cut_depth") == grammar.record_depth
        )
        return when(is_record_boundary, col("position") + col(offset_col))

    def build_row(
        order: Column, first: Column, last: Column, is_open: Column
    ) -> Column:
        return struct(
            order.alias("order"),
            first.alias("first"),
            last.alias("last"),
            is_open.alias("is_open"),
        )

    start = when(col("step") == 0, col("position"))
    end = when(col("position") + col("length") == col("size_bytes"), col("size_bytes"))
    first = coalesce(start, boundary_position("first_cut"))
    last = coalesce(boundary_position("last_cut"), start)
    rows = array(
        build_row(col("step"), first, last, lit(False)),
        build_row(col("step") + 1, end, end, col("is_open") | (col("reached") != 0)),
    )
    return traced.select("file_path", "size_bytes", inline(rows)).filter(
        isnotnull("first")
    )


def _build_segment_ranges(
    boundaries: DataFrame, block_size: int, max_record_bytes: int, whole_ends: bool
) -> DataFrame:
    """Build segments from each block's first boundary to the next block's. Only the last record's size is unbounded."""
    spans = scan_groups(
        boundaries, ["file_path"], ["order"], next=lead(struct("first", "is_open"))
    )
    fault = when(col("next.is_open") & lit(not whole_ends), UNFINISHED)
    fault = fault.when(col("next.first") - col("last") <= max_record_bytes, None)
    fault = fault.when(col("next.is_open"), UNFINISHED).otherwise(OVERSIZED)
    spans = spans.filter(isnotnull("next")).withColumns(
        {"end": col("next.first"), "fault": fault}
    )

    valid = spans.selectExpr(
        "file_path",
        "size_bytes",
        "first AS position",
        "if(fault IS NULL, end, last) AS stop",
    )
    invalid = spans.filter("fault IS NOT NULL AND last < end")
    chunks = invalid.selectExpr(
        "*", f"explode(sequence(last, end - 1, {block_size})) AS position"
    )
    chunks = chunks.selectExpr(
        "*",
        f"least(position + {block_size}, end) AS stop",
        "position > last AS continues",
    )
    return (
        union_all([valid, chunks])
        .filter("position < stop")
        .selectExpr(
            "file_path",
            "size_bytes",
            "position",
            "stop - position AS length",
            f"least(coalesce(end - stop, 0), {_MARGIN_BYTES}) AS margin",
            "stop = size_bytes AS last",
            "fault",
            "coalesce(continues, false) AS continues",
        )
    )
