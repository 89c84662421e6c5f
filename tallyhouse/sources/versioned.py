"""Versioned tables with atomic commits.

Each change is written to a new ``version=<n>`` folder and is committed once Spark writes its ``_SUCCESS`` marker.
Earlier versions are immutable, so an interrupted job leaves the table unchanged, and a job can read the table it is
updating. Only one writer per table is supported at a time. Subclasses differ in how they combine versions on read.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from tallyhouse.operators.relational import get_latest_rows, union_all
from tallyhouse.sources import storage
from tallyhouse.sources.tables import empty_table, partitioned_writer


class VersionedTable:
    """Base class for tables stored as a folder of versions."""

    file_format = "parquet"
    read_options: Mapping[str, str] = {}

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.partition_by = tuple(partition_by)

    def versions(self) -> list[int]:
        """List the committed versions, oldest first."""
        return self._numbers("version=*/_SUCCESS")

    def _numbers(self, pattern: str) -> list[int]:
        matches = storage.glob(self.spark, self.folder, pattern)
        return sorted(
            int(match.split("/")[0].removeprefix("version=")) for match in matches
        )

    def _write(self, df: DataFrame, version: int | None = None) -> None:
        """Write the given version, or the next one by default. Rewriting a committed version leaves it unchanged."""
        if version is None:
            version = max(self._numbers("version=*"), default=-1) + 1
        elif storage.exists(self.spark, f"{self.folder}/version={version}/_SUCCESS"):
            # A replayed micro-batch must still be evaluated so that the stream commits its state.
            df.write.format("noop").mode("append").save()
            return
        writer = partitioned_writer(
            df.to(self.schema.toNullable()), self.partition_by
        ).mode("overwrite")
        options = {
            "partitionOverwriteMode": "static",
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
        }
        writer.options(**options).save(
            f"{self.folder}/version={version}", self.file_format
        )

    def _scan(self, subfolders: Iterable[str]) -> DataFrame:
        schema = StructType([*self.schema.fields, StructField("version", LongType())])
        folders = [
            storage.escape_glob(f"{self.folder}/{subfolder}")
            for subfolder in subfolders
        ]
        if not folders:
            return empty_table(self.spark, schema)
        return self.spark.read.load(
            folders, self.file_format, schema, basePath=self.folder, **self.read_options
        )

    def _scan_versions(self, versions: Iterable[int]) -> DataFrame:
        return self._scan(f"version={version}" for version in versions)


class SnapshotTable(VersionedTable):
    """A table in which each version is a full snapshot."""

    def replace(self, df: DataFrame) -> None:
        """Replace the contents of the table with ``df``."""
        self._write(df)

    def location(self) -> str:
        """Return the folder of the latest snapshot, which is readable as plain Parquet."""
        return f"{self.folder}/version={self.versions()[-1]}"

    def read(self) -> DataFrame:
        """Read the latest snapshot."""
        return self._scan_versions(self.versions()[-1:]).select(*self.schema.names)


class PartitionedTable(VersionedTable):
    """A table updated by replacing individual partitions."""

    def replace_partitions(self, df: DataFrame) -> None:
        """Atomically replace the partitions present in ``df``."""
        self._write(df)

    def read(self) -> DataFrame:
        """Read the latest version of each partition without scanning older versions."""
        pattern = "/".join(f"{name}=*" for name in self.partition_by)
        versions = self.versions()
        if len(versions) < 2:
            return self._scan_versions(versions).select(*self.schema.names)
        latest_versions = {
            partition: version
            for version in versions
            for partition in storage.glob(
                self.spark, f"{self.folder}/version={version}", pattern
            )
        }
        subfolders = (
            f"version={version}/{partition}"
            for partition, version in latest_versions.items()
        )
        return self._scan(subfolders).select(*self.schema.names)


class AppendTable(VersionedTable):
    """An append-only table with one version per micro-batch."""

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch exactly once, even if it is replayed."""
        self._write(df, batch_id)

    def read(self) -> DataFrame:
        """Read all committed batches."""
        return self.read_batches(self.versions())

    def read_batches(self, batch_ids: Iterable[int]) -> DataFrame:
        """Read the given batches."""
        return self._scan_versions(batch_ids).select(*self.schema.names)


class KeyedTable(VersionedTable):
    """A merge-on-read table for streaming upserts by key.

    Each batch writes only its changes, and reads return the latest row per key. A full snapshot is written instead
    every ``snapshot_every`` batches, so a read never merges more than that many versions.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        key: Sequence[str],
        partition_by: Sequence[str] = (),
        snapshot_every: int = 32,
    ) -> None:
        schema_with_tombstone = StructType(
            [*schema.fields, StructField("withdrawn", BooleanType())]
        )
        super().__init__(spark, folder, schema_with_tombstone, partition_by)
        self.columns = schema.names
        self.key = list(key)
        self.snapshot_every = snapshot_every

    def upsert(
        self, df: DataFrame, batch_id: int, withdraw: DataFrame | None = None
    ) -> None:
        """Upsert ``df`` and delete the keys in ``withdraw``. Each key may appear at most once across both."""
        changes = df.withColumn("withdrawn", lit(False))
        if withdraw is not None:
            changes = union_all(
                [changes, withdraw.select(*self.key, lit(True).alias("withdrawn"))]
            )
        if batch_id > 0 and batch_id % self.snapshot_every == 0:
            existing = self._scan_versions(self._live_versions(before=batch_id))
            changes = self._merged(
                union_all([existing, changes.withColumn("version", lit(batch_id))])
            )
        self._write(changes, batch_id)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current rows, or the table as it was just ``before`` the given batch."""
        versions = self._live_versions(before)
        stored = self._scan_versions(versions)
        current = (
            self._merged(stored)
            if len(versions) > 1
            else stored.filter(~col("withdrawn"))
        )
        return current.select(*self.columns)

    def _live_versions(self, before: int | None) -> range:
        latest_version = (
            max(self.versions(), default=-1) if before is None else before - 1
        )
        return range(
            max(0, latest_version - latest_version % self.snapshot_every),
            latest_version + 1,
        )

    def _merged(self, df: DataFrame) -> DataFrame:
        return get_latest_rows(df, self.key, "version").filter(~col("withdrawn"))
