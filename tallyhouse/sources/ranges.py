"""Read the file byte ranges specified by a DataFrame.

Only the range metadata is shuffled; each task then fetches its own ranges through Arrow file systems. A job can thus
make several passes over a large file and keep only the results, without shuffling or storing the content itself.
If Arrow cannot access the storage, the files are first copied into a staging table using Spark's parallel scan.
"""

from __future__ import annotations

import codecs
import sys
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import groupby, pairwise
from typing import Any

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    collect_list,
    concat,
    explode,
    expr,
    floor,
    greatest,
    lit,
    monotonically_increasing_id,
    sequence,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from tallyhouse.operators.ordered import group_sum, running_sum, scan_groups
from tallyhouse.operators.relational import collect_bounded
from tallyhouse.scratch import stage
from tallyhouse.sources import storage
from tallyhouse.sources.listing import relative_path

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BYTES_PER_BATCH = 8 * 2**20
_LINES_PER_CHUNK = 10_000
# Spark's built-in scans keep their file list on the driver.
_MAX_SCANNED_FILES = 5_000_000


@dataclass(frozen=True)
class RangeReader:
    """Reads byte ranges from a folder's ``files``, identified by ``file_path``, with parallelism set by ``tasks``.

    ``separator`` and ``block_bytes`` apply only when the files must be copied to a staging table. They set the line
    separator for the scan and the size of the stored blocks.
    """

    folder: str
    files: DataFrame
    tasks: int
    separator: str = "\n"
    block_bytes: int = _BYTES_PER_BATCH

    def read(self, ranges: DataFrame) -> DataFrame:
        """Add a ``content`` column with the ``length`` bytes at offset ``position`` in each row's ``file_path``.

        The job fails if a file's size no longer matches ``size_bytes``, to avoid mixing two versions of the file.
        """
        return self.summarise(ranges, bytes, pa.field("content", pa.binary()))

    def summarise(
        self, ranges: DataFrame, summary: Callable[[bytes], Any], field: pa.Field
    ) -> DataFrame:
        """Like :meth:`read`, but add only the result of ``summary``, so the content itself never leaves its task."""
        result_type = from_arrow_type(field.type)
        if root := storage.arrow_uri(ranges.sparkSession, self.folder):
            repartitioned = ranges.repartition(self.tasks).sortWithinPartitions(
                "file_path", "position"
            )
            schema = ranges.schema.toNullable().add(field.name, result_type)
            return repartitioned.mapInArrow(
                partial(_fetch_ranges, root, summary, field), schema
            )

        def summarise_batch(contents: pa.Array) -> pa.Array:
            return pa.array(map(summary, contents.to_pylist()), field.type)

        range_contents = self._from_copy(ranges)
        return range_contents.select(
            *ranges.columns,
            arrow_udf(summarise_batch, result_type)("content").alias(field.name),
        )

    def _from_copy(self, ranges: DataFrame) -> DataFrame:
        start = col("position")
        end = col("position") + col("length")
        chunks = ranges.withColumn("_block", self._blocks(start, end)).join(
            self._copy, ["file_path", "_block"]
        )
        slices = chunks.withColumn("content", _slice_to_range(start, end)).repartition(
            self.tasks, "file_path", "position"
        )
        return slices.groupBy(*ranges.columns).agg(_concat_chunks("_start"))

    def _blocks(self, start: Column, end: Column) -> Column:
        return explode(
            sequence(
                floor(start / self.block_bytes), floor((end - 1) / self.block_bytes)
            )
        )

    @cached_property
    def _copy(self) -> DataFrame:
        """A staged copy of the files as ``content`` chunks, each at offset ``_start`` and within one ``_block``."""
        spark = self.files.sparkSession
        order_columns = ["split", "chunk"]
        path_rows = collect_bounded(
            self.files.select("file_path"), _MAX_SCANNED_FILES, "files in one scan"
        )
        patterns = [
            storage.escape_glob(f"{self.folder}/{path}") for (path,) in path_rows
        ]
        lines = spark.read.text(patterns, lineSep=self.separator).select(
            relative_path(spark, self.folder, col("_metadata.file_path")).alias(
                "file_path"
            ),
            "_metadata.file_size",
            col("_metadata.file_block_start").alias("split"),
            monotonically_increasing_id().alias("line"),
            concat("value", lit(self.separator)).alias("content"),
        )
        grouped = lines.groupBy(
            "file_path",
            "file_size",
            "split",
            expr(f"line DIV {_LINES_PER_CHUNK} AS chunk"),
        )
        chunks = stage(
            grouped.agg(_concat_chunks("line")).withColumn("bytes", F.length("content"))
        )
        byte_totals = {
            "reached": running_sum(col("bytes")),
            "scanned": group_sum(col("bytes")),
        }
        offsets = scan_groups(
            chunks.drop("content"), ["file_path"], order_columns, **byte_totals
        )

        # Reading by lines strips the BOM and may add a trailing separator. Use the file size to detect a stripped BOM.
        stripped_bom = when(
            col("file_size") > col("scanned"), lit(codecs.BOM_UTF8)
        ).otherwise(lit(b""))
        restored_content = when(
            col("reached") == col("bytes"), concat(stripped_bom, "content")
        ).otherwise(col("content"))
        chunks_with_offsets = (
            chunks.drop("file_size", "bytes")
            .join(offsets, ["file_path", *order_columns])
            .withColumn("content", restored_content)
        )
        end = col("reached") + F.length(stripped_bom)
        block_chunks = chunks_with_offsets.withColumn(
            "_start", end - F.length("content")
        )
        block_chunks = block_chunks.withColumn(
            "_block", self._blocks(col("_start"), end)
        )
        block_start = col("_block") * self.block_bytes
        content = _slice_to_range(block_start, block_start + self.block_bytes).alias(
            "content"
        )
        return stage(
            block_chunks.select(
                "file_path",
                "_block",
                greatest("_start", block_start).alias("_start"),
                content,
            )
        )


def _slice_to_range(start: Column, end: Column) -> Column:
    """Slice ``content``, which begins at file offset ``_start``, to the byte range ``[start, end)``."""
    slice_start = greatest(start, "_start")
    return col("content").substr(
        (slice_start - col("_start") + 1).cast("int"), (end - slice_start).cast("int")
    )


def _concat_chunks(order_column: str) -> Column:
    sorted_chunks = sort_array(
        collect_list(struct(order_column, col("content").cast("string").alias("piece")))
    )
    return array_join(sorted_chunks["piece"], "").cast("binary").alias("content")


def _fetch_ranges(
    root: str,
    summary: Callable[[bytes], Any],
    field: pa.Field,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    file_system, base_path = fs.FileSystem.from_uri(root)

    def read_ranges(ranges: pa.RecordBatch) -> Iterator[bytes]:
        rows = zip(
            *ranges.select(["file_path", "size_bytes", "position", "length"])
            .to_pydict()
            .values()
        )
        for path, file_ranges in groupby(rows, lambda row: row[0]):
            with file_system.open_input_file(f"{base_path}/{path}") as file:
                for _, expected_size, position, length in file_ranges:
                    if (
                        file.size() != expected_size
                        or len(content := file.read_at(length, position)) < length
                    ):
                        raise OSError(f"{path} has changed since it was listed.")
                    yield content

    for batch in batches:
        sub_batch_ids = np.cumsum(batch["length"].to_numpy()) // _BYTES_PER_BATCH
        for start, end in pairwise(
            np.flatnonzero(np.diff(sub_batch_ids, prepend=-1, append=-1))
        ):
            ranges = batch[start:end]
            yield ranges.append_column(
                field, pa.array(map(summary, read_ranges(ranges)), field.type)
            )
