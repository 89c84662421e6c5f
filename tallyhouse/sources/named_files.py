"""Write rows to files whose paths come from a column.

Spark chooses its own output file names, so here the executors write through Arrow file systems. All slices of a file
are shuffled to one task, which streams them in order to a temporary file and then renames it. Writes are therefore
atomic for readers and idempotent when a task is retried or run twice. Most storage systems allow only one writer per
file, but that task only copies bytes: any number of upstream tasks can produce the slices of a large file.
"""

from __future__ import annotations

import posixpath
import sys
import uuid
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial
from itertools import groupby, islice

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, lit, raise_error, when
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.functions import paths
from tallyhouse.scratch import stage
from tallyhouse.sources import storage

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_WRITE_RESULT_SCHEMA = pa.schema({"file_path": pa.string(), "size_bytes": pa.int64()})
_FILES_PER_BATCH = 10_000


def write_files(slices: DataFrame, folder: str) -> DataFrame:
    """Write each ``file_path`` under ``folder`` by concatenating its binary or text ``content`` in ``part`` order.

    Returns ``file_path`` and ``size_bytes`` for the written files. Same-named files are overwritten; others are kept.
    If any path fails :func:`~tallyhouse.functions.paths.is_safe_path`, the job fails before writing any file.
    """
    spark = slices.sparkSession
    invalid_path_error = raise_error(
        concat_ws(" ", lit("No file can be named"), "file_path")
    )
    validated = slices.select(
        when(paths.is_safe_path("file_path"), col("file_path"))
        .otherwise(invalid_path_error)
        .alias("file_path"),
        "part",
        coalesce(col("content").cast("binary"), lit(b"")).alias("content"),
    )
    sorted_slices = validated.repartition("file_path").sortWithinPartitions(
        "file_path", "part"
    )
    with storage.TemporaryFolder(spark, folder) as temp_folder:
        if not (root := storage.arrow_uri(spark, folder)):
            raise ValueError(
                f"Named files need a store that Arrow can reach, which {folder} is not."
            )
        return stage(
            sorted_slices.mapInArrow(
                partial(_write, root, temp_folder.name),
                from_arrow_schema(_WRITE_RESULT_SCHEMA),
            )
        )


def _write(
    root: str, pending: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, base_path = fs.FileSystem.from_uri(root)
    make_folder = lru_cache(maxsize=1)(file_system.create_dir)

    def write_file(path: str, slices: Iterable[tuple[str, pa.Scalar]]) -> dict:
        temp_path = f"{base_path}/{pending}/{uuid.uuid4().hex}"
        with file_system.open_output_stream(temp_path, compression=None) as file:
            size = sum(file.write(content.as_buffer()) for _, content in slices)
        make_folder(posixpath.dirname(f"{base_path}/{path}"))
        file_system.move(temp_path, f"{base_path}/{path}")
        return {"file_path": path, "size_bytes": size}

    rows = (
        row
        for batch in batches
        for row in zip(batch["file_path"].to_pylist(), batch["content"])
    )
    results = (
        write_file(path, slices) for path, slices in groupby(rows, lambda row: row[0])
    )
    while result_batch := list(islice(results, _FILES_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(result_batch, _WRITE_RESULT_SCHEMA)
