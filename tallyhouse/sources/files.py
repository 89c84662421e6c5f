"""Read folders of text files into DataFrames of ``file_path`` and ``body``, and derive metadata from their paths."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, when
from pyspark.sql.types import BinaryType, LongType

from tallyhouse.functions import paths
from tallyhouse.functions.decoding import UTF_8, decode_files
from tallyhouse.operators.relational import union_all
from tallyhouse.schemas import FILING_TYPES, record
from tallyhouse.session import max_partition_bytes, task_count
from tallyhouse.sources import storage
from tallyhouse.sources.listing import (
    has_non_utf8_path,
    list_files,
    relative_path,
    with_printable_paths,
)
from tallyhouse.sources.ranges import RangeReader
from tallyhouse.sources.tables import UNLIMITED_FILE_AGE

CONTENTS_SCHEMA = record("file_path", content=BinaryType(), size_bytes=LongType())
# Reasons for skipping a file: its path is not valid UTF-8, or it is too large for a single row.
BAD_NAME = "bad_name"
OVERSIZED_FILE = "oversized_file"
MAX_FILE_BYTES = 128 * 2**20

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
# Estimated cost of opening a file, as the number of bytes that could be read in the same time.
_OPEN_COST_BYTES = 32 * 2**10
# Each file in a scan uses about a kilobyte of driver memory.
_FILES_PER_SCAN = 100_000


class FilePattern(NamedTuple):
    """A filter for selecting files in a folder and its subfolders."""

    names: str = "*"
    key_folders: int | None = None
    """Folder depth at which paths encode a key and may start with a dot or underscore. At other depths, such paths
    are treated as hidden."""


PAGES = FilePattern("*.html", 0)
MATRICES = FilePattern("*.json", 1)
FRAGMENTS = FilePattern("*.json", 3)


def _select_contents(scanned: DataFrame, folder: str) -> DataFrame:
    # Take the path from the file metadata so that filters on it prune files without opening them.
    file_path = relative_path(scanned.sparkSession, folder, col("_metadata.file_path"))
    return scanned.select(
        file_path.alias("file_path"), "content", col("length").alias("size_bytes")
    )


def read_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``file_path``, ``content`` and ``size_bytes`` for each non-empty file using Spark's native file scan.

    Paths are relative to ``folder``, and subfolders are included.
    """
    scanned = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(storage.escape_glob(folder))
    )
    return _select_contents(scanned, folder)


def stream_contents(
    spark: SparkSession, folder: str, bytes_per_batch: int
) -> DataFrame:
    """Stream the files that :func:`read_contents` would read, emitting each file once as it arrives."""
    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    reader = reader.options(
        recursiveFileLookup=True,
        maxBytesPerTrigger=bytes_per_batch,
        maxFileAge=UNLIMITED_FILE_AGE,
    )
    return _select_contents(reader.load(folder), folder)


def list_batch_files(
    spark: SparkSession, folder: str, progress: str, batch_id: int
) -> DataFrame:
    """List the ``file_path`` of every file in a :func:`stream_contents` micro-batch, including empty files.

    Paths are read from the stream's checkpoint folder, ``progress``, to avoid listing ``folder`` again.
    """

    def read_checkpoint_log(schema: str, pattern: str) -> DataFrame:
        return spark.read.json(
            f"{storage.escape_glob(progress)}/{pattern}", schema, mode="DROPMALFORMED"
        )

    def get_log_offset(batch: int) -> int:
        return (
            read_checkpoint_log("logOffset long", f"offsets/{batch}")
            .dropna()
            .first()[0]
            if batch >= 0
            else -1
        )

    offsets = range(get_log_offset(batch_id - 1) + 1, get_log_offset(batch_id) + 1)
    log_names = ",".join(f"{offset},{offset}.compact" for offset in offsets)
    log_df = read_checkpoint_log(
        "path string, batchId long", f"sources/0/{{{log_names}}}"
    ).filter(col("batchId").isin(*offsets))
    return log_df.select(relative_path(spark, folder, col("path")).alias("file_path"))


def should_use_spark_scan(listing: DataFrame, folder: str) -> bool:
    """Return whether to read a folder with :func:`read_contents`, given its full file listing.

    Spark's native scan needs no Python workers or shuffle, but keeps the file list on the driver. Larger listings
    should use :func:`read_listed_files`, provided Arrow can access the folder.
    """
    return (
        not storage.arrow_uri(listing.sparkSession, folder)
        or listing.count() <= _FILES_PER_SCAN
    )


def has_content() -> Column:
    """Check whether a listed file is non-empty and can be opened."""
    return ~has_non_utf8_path() & (col("size_bytes") > 0)


def get_skipped_files(listing: DataFrame) -> DataFrame:
    """Return ``file_path``, an empty ``body`` and any ``damage`` for listed files that :func:`read_contents` skips."""
    return _to_unread_rows(
        listing.filter(~has_content()), when(has_non_utf8_path(), BAD_NAME)
    )


def _to_unread_rows(listing: DataFrame, skip_reason: Column) -> DataFrame:
    return with_printable_paths(
        listing.select("file_path", lit("").alias("body"), skip_reason.alias("damage"))
    )


def find_files(
    spark: SparkSession, folder: str, pattern: FilePattern = FilePattern()
) -> DataFrame:
    """List ``file_path`` and ``size_bytes`` for every file under ``folder`` that matches the pattern."""
    if not storage.exists(spark, folder):
        raise FileNotFoundError(f"There is no folder at {folder}.")
    matches_pattern = paths.file_name("file_path").rlike(
        storage.glob_to_regex(spark, pattern.names)
    )
    if pattern.key_folders is None:
        return list_files(spark, folder).filter(matches_pattern)
    is_visible = ~col("file_path").rlike(r"(?:\A|/)[._]") | (
        paths.folder_depth("file_path") == pattern.key_folders
    )
    return list_files(spark, folder, hidden=True).filter(matches_pattern & is_visible)


def read_listed_files(listing: DataFrame, folder: str) -> DataFrame:
    """Read ``file_path`` and full ``content`` for files from :func:`find_files`. Each task opens its assigned files."""
    spark = listing.sparkSession
    size = col("size_bytes")
    count, cost, max_size = (
        listing.agg(F.count("*"), F.sum(size + _OPEN_COST_BYTES), F.max(size))
        .fillna(0)
        .first()
    )
    if storage.arrow_uri(spark, folder):
        reader = RangeReader(
            folder, listing, task_count(spark, count, cost / max_partition_bytes(spark))
        )
        contents = reader.read(
            listing.selectExpr(
                "file_path", "size_bytes", "0L AS position", "size_bytes AS length"
            )
        )
    else:
        contents = listing.join(
            read_contents(spark, folder).filter(size <= max_size), "file_path", "left"
        )
    return contents.select("file_path", coalesce("content", lit(b"")).alias("content"))


def read_texts(
    listing: DataFrame,
    folder: str,
    encoding: str = UTF_8,
    *,
    html: bool = False,
    max_bytes: int | None = None,
) -> DataFrame:
    """Read files from :func:`find_files` and decode them with :func:`~tallyhouse.functions.decoding.decode_files`.

    Files with a non-UTF-8 path or over ``max_bytes`` are not opened. They get an empty body and a reason in ``damage``.
    """
    skip_reason = when(has_non_utf8_path(), BAD_NAME).when(
        col("size_bytes") > lit(max_bytes), OVERSIZED_FILE
    )
    decoded_df = decode_files(
        read_listed_files(listing.filter(skip_reason.isNull()), folder),
        encoding,
        html=html,
    )
    return union_all(
        [
            decoded_df,
            _to_unread_rows(listing.filter(skip_reason.isNotNull()), skip_reason),
        ]
    )


def read_files(
    spark: SparkSession,
    folder: str,
    pattern: FilePattern = FilePattern(),
    encoding: str = UTF_8,
    *,
    html: bool = False,
) -> DataFrame:
    """Read all matching files, including empty ones, with :func:`read_texts` and a ``MAX_FILE_BYTES`` size limit."""
    return read_texts(
        find_files(spark, folder, pattern),
        folder,
        encoding,
        html=html,
        max_bytes=MAX_FILE_BYTES,
    )


def get_file_sizes(files: DataFrame) -> DataFrame:
    """Return each file's ``file_path`` and the byte length of its body as ``size_bytes``."""
    return files.select(
        "file_path", octet_length("body").cast("bigint").alias("size_bytes")
    )


def catalog_files(file_sizes: DataFrame, target_zone: str = "original") -> DataFrame:
    """Catalog landed export files: period, filing type, whether that type has a schema, and target zone folder."""
    filing_type = paths.filing_type("file_path")
    return file_sizes.select(
        "file_path",
        *paths.extract_period_columns("file_path"),
        paths.file_name("file_path").alias("file_name"),
        filing_type.alias("filing_type"),
        filing_type.isin(*FILING_TYPES).alias("routed"),
        "size_bytes",
        paths.rebase_folder("file_path", target_zone).alias("rebased_dir"),
    )
