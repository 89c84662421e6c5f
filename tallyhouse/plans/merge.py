"""Upsert new deliveries and crawls into stores. Merges are idempotent, and atomic per table."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, every, lit, some, to_json, when

from tallyhouse.operators.partitions import in_partitions, partition_values
from tallyhouse.operators.relational import lookup_join, union_all
from tallyhouse.plans.extract import (
    extract_valid_matrices,
    fragment_folder,
    matrices_to_documents,
    matrix_folder,
)
from tallyhouse.plans.periods import union_filings
from tallyhouse.schemas import FILING_TYPES, PERIOD_KEY, REPORT_KEY, field_types, record
from tallyhouse.scratch import checkpoint, stage
from tallyhouse.session import run_concurrently
from tallyhouse.sources.documents import (
    DocumentFolder,
    damage,
    files_as_documents,
    unreadable,
)
from tallyhouse.sources.exports import Delivery
from tallyhouse.sources.fragments import to_fragments, with_fragment_keys
from tallyhouse.sources.quarantine import quarantine
from tallyhouse.sources.summaries import (
    MATRIX_KEY,
    extract_page_matrices,
    parse_pages,
    get_rejected_pages,
    with_matrix_key,
)
from tallyhouse.sources.tables import Filings
from tallyhouse.sources.versioned import PartitionedTable


def upsert_by_key(
    table: PartitionedTable, incoming: DataFrame, keys: tuple[str, ...]
) -> DataFrame:
    """Upsert ``incoming``, replacing all existing rows with a matching key. Only affected partitions are rewritten.

    Returns each key of the merged table with its ``action``: ``kept``, ``replaced`` or ``added``.
    """
    existing = table.read()
    affected_partitions = partition_values(incoming, table.partition_by)
    if affected_partitions:
        partition_rows = existing.filter(
            in_partitions(table.partition_by, affected_partitions)
        )
        unmatched = lookup_join(
            partition_rows, incoming.select(*keys).distinct(), keys, "left_anti"
        )
        table.replace_partitions(union_all([unmatched, incoming]))
    tagged = union_all(
        df.select(*keys, lit(is_new).alias("new"))
        for df, is_new in ((existing, False), (incoming, True))
    )
    action = when(every("new"), "added").when(some("new"), "replaced").otherwise("kept")
    return tagged.groupBy(*keys).agg(action.alias("action"))


def pack_documents(fragments: DataFrame, summary_docs: DataFrame, out_dir: str) -> None:
    """Initialize an extract folder from fragments and matrices stored one per file, including unparseable ones.

    Files whose corruption would be undetectable in the packed text are quarantined with their raw bytes instead.
    """

    def pack(files: DataFrame, folder: DocumentFolder, source: str) -> None:
        is_corrupt = damage(files).isNotNull()
        folder.replace(files_as_documents(files.filter(~is_corrupt)))
        quarantine(unreadable(files.filter(is_corrupt)), out_dir, source)

    spark = fragments.sparkSession
    run_concurrently(
        spark,
        lambda: pack(
            with_fragment_keys(fragments),
            fragment_folder(spark, out_dir),
            "loose_fragments",
        ),
        lambda: pack(
            with_matrix_key(summary_docs),
            matrix_folder(spark, out_dir),
            "loose_matrices",
        ),
    )


def upsert_filings(delivery: Delivery, out_dir: str) -> DataFrame:
    """Upsert a delivery's fragments into an extract folder. Returns the ``action`` per fragment."""
    delivery = delivery.staged()
    quarantine(delivery.rejected(), out_dir, "export_files", judged=delivery.files)
    return _upsert_documents(
        fragment_folder(delivery.files.sparkSession, out_dir), to_fragments(delivery)
    )


def upsert_summaries(pages: DataFrame, out_dir: str) -> DataFrame:
    """Upsert the pages' matrices into an extract folder. Returns the ``action`` per filer-year."""
    parsed = checkpoint(parse_pages(pages))
    quarantine(get_rejected_pages(parsed), out_dir, "summary_pages", judged=parsed)
    return _upsert_documents(
        matrix_folder(pages.sparkSession, out_dir),
        matrices_to_documents(extract_page_matrices(parsed)),
    )


def _upsert_documents(folder: DocumentFolder, documents: DataFrame) -> DataFrame:
    return upsert_by_key(
        folder, stage(documents.select(*folder.schema.names)), folder.key
    )


class FilingStore:
    """Stores the five filing tables, partitioned by year and period. A redelivered report replaces the existing one."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self.tables = {
            filing_type: PartitionedTable(
                spark,
                f"{folder}/{filing_type}",
                record(*PERIOD_KEY, **field_types(filing_type)),
                PERIOD_KEY,
            )
            for filing_type in FILING_TYPES
        }

    def read(self) -> Filings:
        """Read the current version of each table."""
        return {filing_type: table.read() for filing_type, table in self.tables.items()}

    def load(self, filings: Filings) -> None:
        """Load existing tables into the store, dropping rows with a null ``filerid``."""

        def load_table(filing_type: str) -> None:
            self.tables[filing_type].replace_partitions(
                filings[filing_type].filter(col("filerid").isNotNull())
            )

        run_concurrently(
            self.spark,
            *(functools.partial(load_table, filing_type) for filing_type in filings),
        )

    def merge(self, delivery: Delivery) -> DataFrame:
        """Upsert a delivery and quarantine its rejected files. Returns the ``action`` per filing type and report."""
        delivery = delivery.staged(parsed=True)
        incoming = delivery.filings()

        def merge_table(filing_type: str) -> DataFrame:
            table = self.tables[filing_type]
            return upsert_by_key(
                table, incoming[filing_type].select(*table.schema.names), REPORT_KEY
            )

        *actions, _ = run_concurrently(
            self.spark,
            *(functools.partial(merge_table, filing_type) for filing_type in incoming),
            lambda: quarantine(delivery.rejected(), self.folder, "export_files"),
        )
        return union_filings(
            dict(zip(incoming, actions, strict=True)), *REPORT_KEY, "action"
        )


class MatrixStore:
    """Stores the JSON ``body`` of every summary matrix, keyed by ``year`` and ``filer_id``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.folder = folder
        self.table = PartitionedTable(
            spark, f"{folder}/matrix_store", record(*MATRIX_KEY, "body"), ["year"]
        )

    def read(self) -> DataFrame:
        """Read the current documents."""
        return self.table.read()

    def load(self, docs: DataFrame) -> None:
        """Load files at ``<year>/<filer_id>.json`` into the store, including unreadable ones."""
        self.table.replace_partitions(with_matrix_key(docs))

    def upsert(self, pages: DataFrame) -> DataFrame:
        """Upsert the full matrix of each filer-year in the pages. Returns the ``action`` per filer-year."""
        incoming = extract_valid_matrices(pages, self.folder).select(
            *MATRIX_KEY, to_json("matrix").alias("body")
        )
        return upsert_by_key(self.table, checkpoint(incoming), MATRIX_KEY)
