"""Pipeline steps called by the CLI, named ``<action>_<source>``. Each reads from and writes to directories.

There are two sources: ``exports`` are the bulk CSV files of itemised filings, and ``summaries`` are the HTML pages with
each filer's annual figures. Steps can share an output directory because each writes to its own subdirectories.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.audits.fields import validate_filings
from tallyhouse.audits.restatements import compare_crawl
from tallyhouse.functions.decoding import UTF_8
from tallyhouse.plans import (
    annual,
    describe,
    download,
    end_to_end,
    extract,
    merge,
    pivot,
    warehouse,
)
from tallyhouse.plans.consolidate import consolidate, is_unfinished
from tallyhouse.plans.plain import publish_filings, publish_summaries
from tallyhouse.plans.rollup import Rollup, write_reports
from tallyhouse.plans.salvage import salvage_records
from tallyhouse.schemas import FILING_TYPES, REPORT_KEY, REQUIRED_TYPES
from tallyhouse.sources import storage
from tallyhouse.sources.code_lists import read_code_lists, regular_cycles
from tallyhouse.sources.csv_tables import read_period_csv
from tallyhouse.sources.dictionaries import DICTIONARY_NAME
from tallyhouse.sources.exports import Delivery, ExportFormat
from tallyhouse.sources.files import (
    MATRICES,
    PAGES,
    FilePattern,
    catalog_files,
    read_files,
)
from tallyhouse.sources.landing import LandingFolder
from tallyhouse.sources.listing import list_files, with_printable_paths
from tallyhouse.sources.loose import (
    UnpackedFragmentFolder,
    read_fragments,
    read_matrix_documents,
)
from tallyhouse.sources.summaries import parse_matrix_documents
from tallyhouse.sources.tables import publish_table, read_table, table_path
from tallyhouse.streaming.exports import FolderIngest

# Sentinel for ``measures`` that selects every measure present in the matrices.
ALL_MEASURES = "all"


def _read_delivery(
    spark: SparkSession,
    landing_dir: str,
    no_header: bool,
    encoding: str,
    **choices: str | bool,
) -> Delivery:
    landing = LandingFolder(spark, landing_dir, encoding=encoding)
    return landing.delivery(ExportFormat(skip_first_record=not no_header), **choices)


def _read_pages(spark: SparkSession, pages_dir: str, encoding: str) -> DataFrame:
    return read_files(spark, pages_dir, PAGES, encoding, html=True)


def _is_archive(spark: SparkSession, tables_dir: str, kind: str) -> bool:
    if not storage.exists(spark, tables_dir):
        raise FileNotFoundError(f"There is no folder of tables at {tables_dir}.")
    return storage.exists(spark, table_path(tables_dir, kind))


def _read_filing_table(spark: SparkSession, tables_dir: str, kind: str) -> DataFrame:
    """Read one filing type from ``tables_dir``, which holds either a Parquet archive or consolidated CSV."""
    return (read_table if _is_archive(spark, tables_dir, kind) else read_period_csv)(
        spark, tables_dir, kind
    )


def _read_covers(spark: SparkSession, tables_dir: str, year: str) -> DataFrame:
    """Read the cover pages for ``year``. CSV has no row ids, so filing order is inferred from period, file and row."""
    year_filter = col("year") == year
    if _is_archive(spark, tables_dir, "filer"):
        return read_table(spark, tables_dir, "filer").filter(year_filter)
    return annual.assign_cover_row_ids(
        read_period_csv(spark, tables_dir, "filer", year_filter, placed=True), "place"
    )


def download_exports(
    spark: SparkSession,
    responses: str,
    landing_dir: str,
    out_dir: str,
    force: bool = False,
) -> None:
    """List the export files to download, based on the Parquet table of saved portal responses and the landed files."""
    download.plan_export_downloads(
        spark.read.parquet(responses), landing_dir, out_dir, force
    )


def download_summaries(
    spark: SparkSession,
    responses: str,
    landing_dir: str,
    pages_dir: str,
    out_dir: str,
    force: bool = False,
    summary_url: str = download.SUMMARY_URL,
    encoding: str = UTF_8,
) -> None:
    """List the summary pages to download, one per filer in the landed cover files."""
    filer_ids = LandingFolder(spark, landing_dir, encoding=encoding).filer_ids()
    download.plan_summary_downloads(
        filer_ids, spark.read.parquet(responses), pages_dir, out_dir, force, summary_url
    )


def catalog_exports(spark: SparkSession, landing_dir: str, out_dir: str) -> None:
    """List the landed files with their period, filing type and size, without reading their contents."""
    publish_table(
        catalog_files(with_printable_paths(list_files(spark, landing_dir))),
        out_dir,
        "landed_files",
    )


def extract_exports(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    no_header: bool = False,
    encoding: str = UTF_8,
    add: bool = False,
    plain: bool = False,
) -> None:
    """Extract landed CSV files to JSON fragments, overwriting all existing fragments or, with --add, upserting by filer.

    With --plain, each fragment is written to its own file under exports/, overwriting only a file of the same name.
    """
    delivery = _read_delivery(spark, landing_dir, no_header, encoding)
    if add and not plain:
        merge.upsert_filings(delivery, out_dir)
    else:
        manifest_df = (
            publish_filings(delivery, out_dir, add)
            if plain
            else extract.extract_filings(delivery, out_dir)
        )
        publish_table(manifest_df, f"{out_dir}/extracted", "source=export_files")


def extract_summaries(
    spark: SparkSession,
    pages_dir: str,
    out_dir: str,
    encoding: str = UTF_8,
    add: bool = False,
    plain: bool = False,
) -> None:
    """Extract saved pages to JSON matrices, overwriting all existing matrices or, with --add, upserting them.

    A page's declared charset overrides the encoding. With --plain, each matrix gets its own file under summaries/.
    """
    pages = _read_pages(spark, pages_dir, encoding)
    if add and not plain:
        merge.upsert_summaries(pages, out_dir)
    else:
        manifest_df = (
            publish_summaries(pages, out_dir, add)
            if plain
            else extract.extract_summaries(pages, out_dir)
        )
        publish_table(manifest_df, f"{out_dir}/extracted", "source=summary_pages")


def pack_documents(
    spark: SparkSession, fragments_dir: str, matrices_dir: str, out_dir: str
) -> None:
    """Compact documents stored one per file into a new extract directory that supports incremental loads."""
    if any(
        storage.exists(spark, f"{out_dir}/{name}") for name in ("fragments", "matrices")
    ):
        raise FileExistsError(f"{out_dir} already holds documents.")
    fragments = UnpackedFragmentFolder(spark, fragments_dir).fragment_slices()
    merge.pack_documents(fragments, read_files(spark, matrices_dir, MATRICES), out_dir)


def salvage_exports(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    no_header: bool = False,
    encoding: str = UTF_8,
) -> None:
    """Recover valid records from rejected files and quarantine only the invalid ones."""
    salvage_records(
        _read_delivery(spark, landing_dir, no_header, encoding, whole_ends=True),
        out_dir,
    )


def compare_summaries(
    spark: SparkSession,
    matrices_dir: str,
    pages_dir: str,
    out_dir: str,
    encoding: str = UTF_8,
) -> None:
    """Diff newly saved pages against the stored matrices and write every restated, added or removed figure."""
    docs = read_matrix_documents(spark, matrices_dir)
    pages = _read_pages(spark, pages_dir, encoding)
    publish_table(
        compare_crawl(docs, pages, f"{out_dir}/restatements"),
        f"{out_dir}/restatements",
        "figures",
    )


def transform_exports(
    spark: SparkSession, fragments_dir: str, out_dir: str, force: bool = False
) -> None:
    """Consolidate fragments into CSV tables. Completed periods are skipped unless --force is set."""
    consolidate(
        read_fragments(
            spark, fragments_dir, None if force else is_unfinished(spark, out_dir)
        ),
        out_dir,
        force,
    )


def transform_summaries(
    spark: SparkSession,
    matrices_dir: str,
    tables_dir: str,
    code_lists: str,
    out_dir: str,
    profile_year: str = annual.PROFILE_YEAR,
    measures: str | None = None,
) -> None:
    """Write the annual summary of the stored matrices, enriched with filer profiles from the cover table.

    Defaults to the seven standard measures. --measures takes a comma-separated list, or "all" for all in each year.
    """
    documents = parse_matrix_documents(read_matrix_documents(spark, matrices_dir))
    covers = _read_covers(spark, tables_dir, profile_year)
    cycles = regular_cycles(read_code_lists(spark, code_lists))
    if measures is None:
        annual.write_annual_summary(documents, covers, cycles, out_dir, profile_year)
    else:
        measure_names = None if measures == ALL_MEASURES else measures.split(",")
        pivot.write_wide_summary(
            documents, covers, cycles, out_dir, profile_year, measure_names
        )


def aggregate_exports(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Write the thirteen cover-page reports for every complete period."""
    write_reports(
        Rollup(
            {
                kind: _read_filing_table(spark, tables_dir, kind)
                for kind in REQUIRED_TYPES
            }
        ),
        out_dir,
    )


def describe_exports(
    spark: SparkSession, landing_dir: str, out_dir: str, encoding: str = UTF_8
) -> None:
    """Write a schema catalog from the data dictionaries at <site>/<year>/<period>/readme.txt."""
    describe.describe_exports(
        read_files(spark, landing_dir, FilePattern(DICTIONARY_NAME), encoding), out_dir
    )


def validate_exports(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Report every filing field that is missing, malformed or inconsistent with its period."""
    filings = {
        kind: _read_filing_table(spark, tables_dir, kind) for kind in FILING_TYPES
    }
    has_row_ids = all("row_id" in df.columns for df in filings.values())
    validate_filings(filings, out_dir, ("row_id",) if has_row_ids else REPORT_KEY)


def load_summaries(
    spark: SparkSession, summary_dir: str, warehouse_dir: str, view: str | None = None
) -> None:
    """Overwrite the typed warehouse table with data from the annual summary CSV."""
    warehouse.load_summary_table(spark, summary_dir, warehouse_dir, view)


def run_exports(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    no_header: bool = False,
    encoding: str = UTF_8,
) -> None:
    """Run the extract, transform and aggregate steps end to end."""
    end_to_end.exports_to_reports(
        _read_delivery(spark, landing_dir, no_header, encoding), out_dir
    )


def run_summaries(
    spark: SparkSession,
    pages_dir: str,
    tables_dir: str,
    code_lists: str,
    out_dir: str,
    profile_year: str = annual.PROFILE_YEAR,
    encoding: str = UTF_8,
) -> None:
    """Run the extract and transform steps end to end."""
    covers = _read_covers(spark, tables_dir, profile_year)
    cycles = regular_cycles(read_code_lists(spark, code_lists))
    end_to_end.pages_to_summary(
        _read_pages(spark, pages_dir, encoding), covers, cycles, out_dir, profile_year
    )


def run_warehouse(
    spark: SparkSession,
    landing_dir: str,
    pages_dir: str,
    code_lists: str,
    out_dir: str,
    profile_year: str = annual.PROFILE_YEAR,
    no_header: bool = False,
    encoding: str = UTF_8,
    view: str | None = None,
) -> None:
    """Run the extract, transform and load steps end to end on the cover files and summary pages."""
    covers = _read_delivery(spark, landing_dir, no_header, encoding, kind="filer")
    pages = _read_pages(spark, pages_dir, encoding)
    cycles = regular_cycles(read_code_lists(spark, code_lists))
    end_to_end.landing_to_warehouse(covers, pages, cycles, out_dir, profile_year, view)


def merge_exports(
    spark: SparkSession,
    landing_dir: str,
    store_dir: str,
    no_header: bool = False,
    encoding: str = UTF_8,
) -> None:
    """Upsert a delivery into the filing store, replacing any redelivered reports."""
    merge.FilingStore(spark, store_dir).merge(
        _read_delivery(spark, landing_dir, no_header, encoding)
    )


def merge_summaries(
    spark: SparkSession, pages_dir: str, store_dir: str, encoding: str = UTF_8
) -> None:
    """Upsert crawled pages into the matrix store, keyed by filer and year."""
    merge.MatrixStore(spark, store_dir).upsert(_read_pages(spark, pages_dir, encoding))


def watch_exports(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    every: str | None = None,
    encoding: str = UTF_8,
) -> None:
    """Ingest files that landed since the last run. Given a trigger interval such as "5 minutes", keep streaming."""
    job = FolderIngest(
        LandingFolder(spark, landing_dir, encoding=encoding), f"{out_dir}/ingest"
    )
    if every:
        job.start(processingTime=every).awaitTermination()
    else:
        job.catch_up()
