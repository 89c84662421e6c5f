"""List folders and look up file sizes on the executors.

Spark's built-in listing collects all paths in one place, and its scans skip empty files. This module uses Arrow file
systems on the executors instead, falling back to Spark only for storage that Arrow cannot access.
"""

from __future__ import annotations

import errno
import os
import re
import sys
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import islice
from urllib.parse import unquote_to_bytes

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, regexp_replace, replace, substr
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.functions import paths
from tallyhouse.operators.relational import union_all
from tallyhouse.scratch import materialize_and_count, stage
from tallyhouse.session import shuffle_partitions, task_count
from tallyhouse.sources import storage
from tallyhouse.sources.tables import empty_table

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Folders have a null size.
_LISTING_SCHEMA = pa.schema({"file_path": pa.string(), "size_bytes": pa.int64()})
# Sentinel for a file that was listed without its size. Arrow would treat -1 as null.
_UNKNOWN_SIZE = -2
# The names that Spark's readers ignore.
_HIDDEN_NAME_PATTERN = re.compile(r"\..*|_[^=]*|.*\._COPYING_", re.DOTALL)
# Escape prefix for the two hex digits of an invalid UTF-8 byte. It cannot occur in a real file name.
_INVALID_BYTE_MARKER = "\0"
_FOLDERS_PER_TASK = 200
_PATHS_AT_ONCE = 10_000


def relative_path(spark: SparkSession, folder: str, uri: Column) -> Column:
    """Return the percent-decoded path of a file URI, relative to ``folder``."""
    path = paths.percent_decode(regexp_replace(uri, r"\A[^/]*(?://[^/]*)?", ""))
    return substr(path, lit(len(storage.absolute_path(spark, folder).rstrip("/")) + 2))


def list_files(spark: SparkSession, folder: str, *, hidden: bool = False) -> DataFrame:
    """List ``file_path`` and ``size_bytes`` for all files under ``folder``, including empty ones, without opening them.

    Names starting with a dot or an underscore are included only if ``hidden`` is set and Arrow can access the storage.
    A mounted file system may contain names that are not valid UTF-8; use :func:`has_non_utf8_path` to detect them.
    """
    if not storage.exists(spark, folder):
        return empty_table(spark, from_arrow_schema(_LISTING_SCHEMA))
    if root := storage.arrow_uri(spark, folder):
        return _walk(spark, root, hidden)
    scan = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    )
    file_sizes = scan.select(
        relative_path(spark, folder, col("_metadata.file_path")), "length"
    ).toDF(*_LISTING_SCHEMA.names)
    file_paths = storage.get_input_files(scan).select(
        relative_path(spark, folder, col("value")).alias("file_path")
    )
    return file_paths.join(file_sizes, "file_path", "left").fillna({"size_bytes": 0})


def has_non_utf8_path() -> Column:
    """Check whether a listed ``file_path`` has escaped non-UTF-8 bytes. Neither Arrow nor Spark can open such files."""
    return col("file_path").contains(_INVALID_BYTE_MARKER)


def with_printable_paths(listing: DataFrame) -> DataFrame:
    """Percent-encode the invalid UTF-8 bytes in each listed ``file_path``, for example as ``%E9``."""
    return listing.withColumn(
        "file_path", replace("file_path", lit(_INVALID_BYTE_MARKER), lit("%"))
    )


def lookup_file_sizes(file_paths: DataFrame, folder: str) -> DataFrame:
    """Return ``file_path`` and ``size_bytes`` for each distinct input ``file_path`` that names a file in ``folder``.

    Paths are looked up in batches, so the folder is not listed, however many other files it contains. Paths that fail
    :func:`~tallyhouse.functions.paths.is_safe_path` are ignored, which prevents path traversal outside the folder.
    """
    spark = file_paths.sparkSession
    safe_paths = file_paths.select("file_path").where(paths.is_safe_path("file_path"))
    if root := storage.arrow_uri(spark, folder):
        # Rows are small but slow to process, so set the partition count explicitly rather than by data size.
        repartitioned = safe_paths.repartition(
            shuffle_partitions(spark), "file_path"
        ).distinct()
        return repartitioned.mapInArrow(
            partial(_lookup_paths, root), from_arrow_schema(_LISTING_SCHEMA)
        )
    return list_files(spark, folder).join(safe_paths, "file_path", "left_semi")


def _walk(spark: SparkSession, root: str, hidden: bool) -> DataFrame:
    """List files breadth-first, repartitioning each level so that having few top folders does not limit parallelism.

    The files of a large folder are also repartitioned when each size requires a separate file system request.
    """
    is_folder = isnull("size_bytes")
    is_size_unknown = col("size_bytes") == _UNKNOWN_SIZE
    listings = []
    folders = spark.range(0, 1, 1, 1).selectExpr("'' AS file_path")
    num_folders = 1
    while num_folders:
        children = folders.mapInArrow(
            partial(_list_children, root, hidden), from_arrow_schema(_LISTING_SCHEMA)
        )
        level, num_folders, num_unknown_sizes = materialize_and_count(
            stage, children, is_folder, is_size_unknown
        )
        listings.append(level.where(~is_folder & ~is_size_unknown))
        if num_unknown_sizes:
            repartitioned = level.where(is_size_unknown).repartition(
                task_count(spark, num_unknown_sizes, num_unknown_sizes / _PATHS_AT_ONCE)
            )
            listings.append(
                stage(
                    repartitioned.mapInArrow(
                        partial(_lookup_paths, root), from_arrow_schema(_LISTING_SCHEMA)
                    )
                )
            )
        folders = level.where(is_folder).repartition(
            task_count(spark, num_folders, num_folders / _FOLDERS_PER_TASK)
        )
    return union_all(listings)


def _list_children(
    root: str, hidden: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, base_path = fs.FileSystem.from_uri(root)
    for folder in (
        path for batch in batches for path in batch["file_path"].to_pylist()
    ):
        for entries in _list_entries(file_system, f"{base_path}/{folder}".rstrip("/")):
            included = (
                entry
                for entry in entries
                if hidden or not _HIDDEN_NAME_PATTERN.fullmatch(entry.base_name)
            )
            yield _to_record_batch(
                [
                    entry
                    for entry in included
                    if entry.is_file or entry.type == fs.FileType.Directory
                ],
                base_path,
            )


def _list_entries(
    file_system: fs.FileSystem, folder: str
) -> Iterator[list[fs.FileInfo]]:
    """Yield a folder's entries in batches. For most storage systems, Arrow returns a single list that includes sizes.

    A mounted file system streams names but needs one request per size, so only the first batch includes sizes.
    """
    if not isinstance(file_system, fs.LocalFileSystem):
        yield file_system.get_file_info(fs.FileSelector(folder))
        return
    with os.scandir(
        unquote_to_bytes(folder.replace("%", "%25").replace(_INVALID_BYTE_MARKER, "%"))
    ) as entries:
        file_infos = (
            _to_file_info(entry, sized=index < _PATHS_AT_ONCE)
            for index, entry in enumerate(entries)
        )
        while batch := list(islice(file_infos, _PATHS_AT_ONCE)):
            yield batch


def _to_file_info(entry: os.DirEntry[bytes], *, sized: bool) -> fs.FileInfo:
    escaped = entry.path.decode(errors="surrogateescape")
    path = re.sub(
        r"[\udc80-\udcff]",
        lambda match: f"{_INVALID_BYTE_MARKER}{ord(match[0]) & 0xFF:02X}",
        escaped,
    )
    if (
        not sized
        and _INVALID_BYTE_MARKER not in path
        and entry.is_file(follow_symlinks=False)
    ):
        return fs.FileInfo(path, fs.FileType.File, size=_UNKNOWN_SIZE)
    try:
        stat_result = entry.stat()
    except OSError as error:
        if error.errno not in (errno.ENOENT, errno.ENOTDIR, errno.ELOOP):
            raise
        return fs.FileInfo(path, fs.FileType.NotFound)
    if entry.is_file():
        return fs.FileInfo(path, fs.FileType.File, size=stat_result.st_size)
    return fs.FileInfo(
        path, fs.FileType.Directory if entry.is_dir() else fs.FileType.Unknown
    )


def _lookup_paths(
    root: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, base_path = fs.FileSystem.from_uri(root)
    for batch in batches:
        entries = file_system.get_file_info(
            [f"{base_path}/{path}" for path in batch["file_path"].to_pylist()]
        )
        yield _to_record_batch([entry for entry in entries if entry.is_file], base_path)


def _to_record_batch(entries: list[fs.FileInfo], base_path: str) -> pa.RecordBatch:
    columns = [entry.path[len(base_path) + 1 :] for entry in entries], [
        entry.size for entry in entries
    ]
    return pa.record_batch(list(columns), schema=_LISTING_SCHEMA)
