"""Queries that run the source readers on the tables in an archive folder.

Functions that quarantine files write them to ``out_dir``, which defaults to a new folder in shared storage.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.scratch import new_scratch_path
from tallyhouse.session import run_concurrently
from tallyhouse.sources import fragments, portal, summaries
from tallyhouse.sources.code_lists import code_tables
from tallyhouse.sources.exports import parse_exports
from tallyhouse.sources.files import catalog_files, get_file_sizes
from tallyhouse.sources.quarantine import quarantine, read_quarantine
from tallyhouse.sources.tables import read_for_parsing, read_table


def catalog_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every landed export file with its period, filing type, size and whether it has a matching schema."""
    return catalog_files(get_file_sizes(read_table(spark, data_dir, "export_files")))


def scan_raw_contributions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the raw contribution files into typed records, each traceable to its source file and position."""
    delivery = parse_exports(read_for_parsing(spark, data_dir, "export_files")).only(
        "contrib"
    )
    quarantine(
        delivery.rejected(), out_dir or new_scratch_path(spark, "scan"), "export_files"
    )
    return delivery.table("contrib")


def scan_filing_json(
    spark: SparkSession, data_dir: str, filing_type: str = "contrib"
) -> DataFrame:
    """Parse the JSON fragments of one filing type into typed records."""
    files = read_for_parsing(spark, data_dir, "filing_fragments")
    return fragments.extract_fragment_records(
        fragments.with_fragment_keys(files), filing_type
    )


def scan_summary_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per cell of the stored summary matrices that can be parsed."""
    return summaries.explode_matrix_cells(
        summaries.parse_matrix_documents(
            read_for_parsing(spark, data_dir, "summary_docs")
        )
    )


def quarantine_bad_inputs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine every unreadable CSV, JSON and HTML input, and return its source, path and rejection reason."""
    out_dir = out_dir or new_scratch_path(spark, "screening")
    validators = {
        "export_files": lambda files: parse_exports(files).rejected(),
        "filing_fragments": fragments.rejected_fragments,
        "summary_docs": summaries.rejected_documents,
        "summary_pages": lambda files: summaries.get_rejected_pages(
            summaries.parse_pages(files)
        ),
    }

    def validate_and_quarantine(source: str) -> None:
        quarantine(
            validators[source](read_for_parsing(spark, data_dir, source)),
            out_dir,
            source,
        )

    run_concurrently(
        spark,
        *(functools.partial(validate_and_quarantine, source) for source in validators),
    )
    return read_quarantine(spark, out_dir).select("source", "file_path", "reason")


def load_code_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the records of all code lists, flagging duplicate codes and regular reporting cycles."""
    return code_tables(read_table(spark, data_dir, "code_lists"))


def extract_bucket_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the distinct bucket links from each site's index pages."""
    return portal.parse_bucket_links(
        read_for_parsing(spark, data_dir, "portal_responses")
    )


def extract_file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every export file listed on the saved portal pages and every link that cannot be followed."""
    return portal.build_file_manifest(
        read_for_parsing(spark, data_dir, "portal_responses")
    )
