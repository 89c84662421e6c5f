"""Checkpoint and stage intermediate results so that they survive executor loss.

All data is written to the shared directory configured by ``spark.checkpoint.dir``. Only a local session without that
setting falls back to a temporary directory.
"""

from __future__ import annotations

import functools
import posixpath
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from urllib.parse import urlparse
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count_if, lit

from tallyhouse.sources.storage import TemporaryFolder

# Predicate pushdown can only skip whole Parquet pages, which hold 20,000 rows by default.
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "1000"}

_scope: ContextVar[TemporaryFolder | None] = ContextVar("staging_scope", default=None)
_cleanup_callbacks: WeakKeyDictionary[DataFrame, Callable[[], object]] = (
    WeakKeyDictionary()
)


@functools.cache
def _local_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="tallyhouse-", ignore_cleanup_errors=True)


@functools.lru_cache(maxsize=8)
def _staging_folder(spark: SparkSession, parent: str) -> TemporaryFolder:
    return TemporaryFolder(spark, parent)


def shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir() or ""
    if (
        configured_dir
        and posixpath.normpath(urlparse(configured_dir).path or "/") not in current_dir
    ):
        sc.setCheckpointDir(configured_dir)
    elif not current_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        sc.setCheckpointDir(_local_folder().name)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique directory path in shared storage."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def staging_path(spark: SparkSession) -> str:
    """Like :func:`new_scratch_path`, but the path is deleted when its :func:`staging_scope` or the application ends."""
    return _current_staging_folder(spark).new_subfolder()[0]


def _current_staging_folder(spark: SparkSession) -> TemporaryFolder:
    return _scope.get() or _staging_folder(spark, shared_folder(spark))


@contextmanager
def staging_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete all tables staged within this block, including those staged by concurrent jobs it runs."""
    with TemporaryFolder(spark, shared_folder(spark)) as folder:
        token = _scope.set(folder)
        try:
            yield
        finally:
            _scope.reset(token)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in shared storage and truncate the lineage."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame, *, clustered: bool = False) -> DataFrame:
    """Materialize ``rows`` as a Parquet table in shared storage.

    Unlike a checkpoint, the table supports column pruning and has accurate size statistics. Iterative self-joins need
    those statistics, because a checkpoint inherits a size estimate that would be squared on every iteration. The table
    is deleted by :func:`drop_staged`, or when its :func:`staging_scope` or the application ends.

    Set ``clustered`` if the rows are clustered by the columns that readers filter on. They are then written in smaller
    Parquet pages, so that predicate pushdown can skip more rows.
    """
    spark = rows.sparkSession
    path, cleanup = _current_staging_folder(spark).new_subfolder()
    rows.write.options(**(_SMALL_PAGE_OPTIONS if clustered else {})).parquet(path)
    staged_df = spark.read.schema(rows.schema).parquet(path)
    _cleanup_callbacks[staged_df] = cleanup
    return staged_df


def drop_staged(*staged_dfs: DataFrame) -> None:
    """Delete staged tables that will not be read again. Pass the exact DataFrames returned by :func:`stage`."""
    for df in staged_dfs:
        _cleanup_callbacks.pop(df)()


def materialize_and_count(
    materialize: Callable[[DataFrame], DataFrame], rows: DataFrame, *conditions: Column
) -> tuple:
    """Materialize ``rows`` with :func:`checkpoint` or :func:`stage`, and count them in the same pass.

    Returns the materialized DataFrame, followed by the row count for each condition, or the total if none are given.
    """
    observation = Observation()
    counts = {
        f"count_{index}": count_if(condition)
        for index, condition in enumerate(conditions or [lit(True)])
    }
    materialized_df = materialize(
        rows.observe(
            observation, *(count.alias(name) for name, count in counts.items())
        )
    )
    return materialized_df, *(observation.get[name] for name in counts)
