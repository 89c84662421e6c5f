"""End-to-end pipelines from raw downloads to published results, skipping the intermediate JSON documents."""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import format_string, to_json

from tallyhouse.plans.annual import (
    PROFILE_YEAR,
    SUMMARY_NAME,
    assign_cover_row_ids,
    write_annual_summary,
)
from tallyhouse.plans.consolidate import tables_folder
from tallyhouse.plans.extract import extract_valid_matrices
from tallyhouse.plans.rollup import Rollup, write_reports
from tallyhouse.plans.warehouse import load_summary_table
from tallyhouse.session import run_concurrently
from tallyhouse.sources.csv_tables import write_period_csv
from tallyhouse.sources.exports import Delivery
from tallyhouse.sources.quarantine import quarantine

# Sort columns that define the filing order of records within a period.
DELIVERY_ORDER = ("file_path", "record_no")


def exports_to_reports(delivery: Delivery, out_dir: str) -> Rollup:
    """Consolidate and roll up a delivery, quarantine its rejected files, and write the thirteen reports.

    The files are parsed once, and the records are reused for both the tables and the rollup. Every step fully overwrites
    its own output, so a rerun, even after an interruption, gives the same result as a run into an empty folder.
    """
    delivery = delivery.staged(parsed=True)
    filings = delivery.filings()
    folder = tables_folder(out_dir)

    def write_rollup() -> Rollup:
        rollup = Rollup(filings)
        write_reports(rollup, out_dir)
        return rollup

    def write_table(filing_type: str) -> None:
        write_period_csv(
            filings[filing_type], folder, filing_type, order=DELIVERY_ORDER
        )

    return run_concurrently(
        delivery.files.sparkSession,
        write_rollup,
        *(functools.partial(write_table, filing_type) for filing_type in filings),
        lambda: quarantine(delivery.rejected(), out_dir, "export_files"),
    )[0]


def pages_to_summary(
    pages: DataFrame,
    covers: DataFrame,
    regular_cycles: Sequence[str],
    out_dir: str,
    profile_year: str = PROFILE_YEAR,
) -> DataFrame:
    """Write and return the annual summary of saved pages. Rejected pages and filer-years are quarantined."""
    documents = extract_valid_matrices(pages, out_dir).withColumns(
        {
            "file_path": format_string("%s/%s.json", "year", "filer_id"),
            "body": to_json("matrix"),
        }
    )
    return write_annual_summary(
        documents, covers, regular_cycles, out_dir, profile_year
    )


def landing_to_warehouse(
    delivery: Delivery,
    pages: DataFrame,
    regular_cycles: Sequence[str],
    out_dir: str,
    profile_year: str = PROFILE_YEAR,
    view: str | None = None,
) -> DataFrame:
    """Overwrite the warehouse table with measures from saved pages and profiles from a delivery's cover files.

    The covers are also written in filing order under ``tables``, so that a later transform selects the same profiles.
    Rejected cover files, pages and filer-years are quarantined. Returns the table's contents.
    """
    spark = pages.sparkSession
    cover_files = delivery.only("filer").staged(parsed=True)
    covers = cover_files.attributed().table("filer")
    run_concurrently(
        spark,
        lambda: pages_to_summary(
            pages,
            assign_cover_row_ids(covers, *DELIVERY_ORDER),
            regular_cycles,
            out_dir,
            profile_year,
        ),
        lambda: write_period_csv(
            covers, tables_folder(out_dir), "filer", order=DELIVERY_ORDER
        ),
        lambda: quarantine(cover_files.rejected(), out_dir, "cover_files"),
    )
    return load_summary_table(spark, f"{out_dir}/{SUMMARY_NAME}", out_dir, view)
