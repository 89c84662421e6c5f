"""Streaming jobs that ingest export files from a landing folder and track when a period has all required files."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    count_if,
    greatest,
    lit,
    size,
    when,
)
from pyspark.sql.types import BinaryType, LongType

from tallyhouse.functions import paths
from tallyhouse.functions.money import row_amount, total
from tallyhouse.operators.relational import lookup_join, union_all
from tallyhouse.plans.periods import missing_types_column, row_counts
from tallyhouse.schemas import (
    FILING_TYPES,
    PERIOD_KEY,
    REQUIRED_TYPES,
    field_types,
    record,
)
from tallyhouse.scratch import stage
from tallyhouse.session import run_concurrently
from tallyhouse.sources.exports import (
    DEFAULT_FORMAT,
    Delivery,
    ExportFormat,
    parse_exports,
    with_export_keys,
)
from tallyhouse.sources.files import list_batch_files, stream_contents
from tallyhouse.sources.landing import LandingFolder
from tallyhouse.sources.listing import lookup_file_sizes
from tallyhouse.sources.versioned import AppendTable
from tallyhouse.streaming.job import KeyedRecomputeJob, StreamJob

_EXPORT_FOLDER_KEY = ("site", *PERIOD_KEY)


class ExportIngest(StreamJob):
    """Ingests incoming export files into five typed ``tables``, loading each file exactly once.

    ``verdicts`` logs every processed file and is partitioned by status. Its ``rejected`` and ``skipped`` partitions
    serve as the quarantine and store each file's reason and body. Large bodies span multiple rows, by ``position``.
    """

    def __init__(
        self,
        files: DataFrame,
        folder: str,
        export_format: ExportFormat = DEFAULT_FORMAT,
    ) -> None:
        super().__init__(files, folder)
        self.export_format = export_format
        self.tables = {
            kind: AppendTable(
                self.spark,
                f"{folder}/{kind}",
                record("file_path", *PERIOD_KEY, **field_types(kind)),
                PERIOD_KEY,
            )
            for kind in FILING_TYPES
        }
        status_schema = record(
            "file_path",
            "status",
            "reason",
            "body",
            position=LongType(),
            undecodable=BinaryType(),
        )
        self.verdicts = AppendTable(
            self.spark, f"{folder}/verdicts", status_schema, ["status"]
        )

    def delivered(self, batch_df: DataFrame, batch_id: int) -> Delivery:
        """Parse the export files in a micro-batch."""
        return parse_exports(batch_df, self.export_format)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        delivery = self.delivered(batch_df, batch_id).staged(parsed=True)
        reason = col("reason")
        status = (
            when(reason.isNull(), "loaded")
            .when(reason == "unknown_type", "skipped")
            .otherwise("rejected")
        )
        file_statuses = delivery.files.filter(
            reason.isNotNull() | (col("position") == 0)
        ).withColumn("status", status)
        writes = [(self.tables[kind], df) for kind, df in delivery.filings().items()]
        writes.append((self.verdicts, file_statuses))
        run_concurrently(
            self.spark,
            *(functools.partial(table.append, df, batch_id) for table, df in writes),
        )

    def summary(self) -> DataFrame:
        """Return each file's ``status``, number of loaded ``records`` and total ``amount``."""
        amounts = union_all(
            table.read().select("file_path", row_amount(kind).alias("amount"))
            for kind, table in self.tables.items()
        )
        file_totals = amounts.groupBy("file_path").agg(
            count("*").alias("records"), total("amount").alias("amount")
        )
        file_statuses = (
            self.verdicts.read().filter("position = 0").select("file_path", "status")
        )
        return file_statuses.join(file_totals, "file_path", "left").fillna(
            {"records": 0}
        )


class FolderIngest(ExportIngest):
    """An :class:`ExportIngest` for a landing folder. Files must land atomically; large ones are split across tasks."""

    def __init__(
        self,
        landing: LandingFolder,
        folder: str,
        export_format: ExportFormat = DEFAULT_FORMAT,
        bytes_per_batch: int = 256 * 2**30,
    ) -> None:
        contents = stream_contents(landing.spark, landing.folder, bytes_per_batch)
        super().__init__(landing.small_among(contents), folder, export_format)
        self.landing = landing

    def delivered(self, batch_df: DataFrame, batch_id: int) -> Delivery:
        # Empty and large files have no rows in the batch, so look up the batch's files by name.
        folder = self.landing.folder
        file_sizes = stage(
            lookup_file_sizes(
                list_batch_files(self.spark, folder, self.progress, batch_id), folder
            )
        )
        empty_files = file_sizes.filter("size_bytes = 0").select(
            "file_path", lit("").alias("body")
        )
        return self.landing.delivery_of(
            union_all([batch_df, empty_files]), file_sizes, self.export_format
        )


def folder_readiness(arrivals: DataFrame) -> DataFrame:
    """Return each export folder's missing types, when it became complete, and how many required files arrived later."""
    filing_type = col("filing_type")
    landed_at = col("landed_at")
    first_arrivals = (
        F.min(when(filing_type == kind, landed_at)) for kind in REQUIRED_TYPES
    )
    folder_stats = arrivals.groupBy(*_EXPORT_FOLDER_KEY).agg(
        *row_counts(REQUIRED_TYPES), greatest(*first_arrivals).alias("latest")
    )
    readiness = folder_stats.select(
        *_EXPORT_FOLDER_KEY,
        array_join(missing_types_column(), ",").alias("missing_types"),
        when(size(missing_types_column()) == 0, col("latest")).alias("ready_at"),
    )
    is_after_ready = filing_type.isin(*REQUIRED_TYPES) & (landed_at > col("ready_at"))
    file_counts = (
        lookup_join(arrivals, readiness, _EXPORT_FOLDER_KEY)
        .groupBy(*readiness.columns)
        .agg(
            count("*").alias("files"),
            count_if(is_after_ready).alias("files_after_ready"),
        )
    )
    return file_counts.select(
        *_EXPORT_FOLDER_KEY, "files", "missing_types", "ready_at", "files_after_ready"
    )


def build_period_readiness_job(files: DataFrame, folder: str) -> KeyedRecomputeJob:
    """Build a job that maintains :func:`folder_readiness` without reading file contents."""
    site = paths.ancestor_folder_name("file_path", 3).alias("site")
    arrivals = with_export_keys(files).select(
        site, *PERIOD_KEY, "filing_type", "landed_at"
    )
    return KeyedRecomputeJob(arrivals, _EXPORT_FOLDER_KEY, folder_readiness, folder)
