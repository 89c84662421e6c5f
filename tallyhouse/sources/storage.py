"""File system operations not covered by Spark's readers and writers. They work on any Hadoop file system."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def glob_to_regex(spark: SparkSession, pattern: str) -> str:
    """Convert a glob pattern to an equivalent regular expression."""
    return rf"(?s)\A(?:{spark._jvm.org.apache.hadoop.fs.GlobPattern.compile(pattern).pattern()})\z"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a regular file."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.isFile(hadoop_path)


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, without scheme or host."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().getPath()


def uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def arrow_uri(spark: SparkSession, folder: str) -> str | None:
    """Return a URI that Python workers can use to access the folder through Arrow, or None if Arrow cannot find it."""
    folder_uri = re.sub(r"\As3[an]:", "s3:", uri(spark, folder)).rstrip("/")
    try:
        file_system, path = fs.FileSystem.from_uri(folder_uri)
        return (
            folder_uri
            if file_system.get_file_info(path).type == fs.FileType.Directory
            else None
        )
    except (pa.ArrowException, OSError):
        return None


def glob(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the paths matching ``pattern``, relative to ``folder``. Intended for partition folders, not data files."""
    file_system, hadoop_path = _resolve(spark, f"{escape_glob(folder)}/{pattern}")
    depth = pattern.count("/") + 1
    matches = file_system.globStatus(hadoop_path) or []
    return sorted(
        "/".join(status.getPath().toString().split("/")[-depth:]) for status in matches
    )


def get_input_files(df: DataFrame) -> DataFrame:
    """Return the URIs of a DataFrame's input files in a ``value`` column. The list stays in the JVM."""
    spark, jvm = df.sparkSession, df.sparkSession._jvm
    uris = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(df._jdf.inputFiles())
    return DataFrame(
        spark._jsparkSession.createDataset(
            uris, jvm.org.apache.spark.sql.Encoders.STRING()
        ).toDF(),
        spark,
    )


def touch(spark: SparkSession, folder: str, relative_paths: list[str]) -> None:
    """Create empty marker files under ``folder``."""
    file_system, hadoop_path = _resolve(spark, folder)
    for path in relative_paths:
        file_system.createNewFile(hadoop_path.suffix(f"/{path}"))


class TemporaryFolder:
    """A uniquely named hidden folder in ``parent``, deleted on leaving a ``with`` block or at JVM shutdown.

    These folders and their contents are the only paths the library ever deletes.
    """

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self.name = f"_temporary-{uuid.uuid4().hex}"
        self.path = f"{parent}/{self.name}"
        self._file_system, self._root = _resolve(spark, self.path)
        self._file_system.mkdirs(self._root)
        self._file_system.deleteOnExit(self._root)

    def __enter__(self) -> TemporaryFolder:
        return self

    def __exit__(self, *_) -> None:
        self._file_system.delete(self._root, True)
        self._file_system.cancelDeleteOnExit(self._root)

    def new_subfolder(self) -> tuple[str, Callable[[], object]]:
        """Return a unique subfolder path and a cleanup callback that deletes it."""
        name = uuid.uuid4().hex
        return f"{self.path}/{name}", lambda: self._file_system.delete(
            self._root.suffix(f"/{name}"), True
        )
