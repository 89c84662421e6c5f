"""Job entry points that run on the tables in an archive directory.

Each function returns a DataFrame describing its job's output. Outputs are written to ``out_dir``, which defaults to a
new directory in shared storage.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_compact,
    array_size,
    col,
    count_if,
    flatten,
    map_keys,
    map_values,
    transform,
)

from tallyhouse.functions.money import add_ignoring_nulls, row_amount, total
from tallyhouse.operators.partitions import in_partitions
from tallyhouse.operators.relational import union_all
from tallyhouse.plans import (
    annual,
    download,
    end_to_end,
    extract,
    merge,
    periods,
    pivot,
    plain,
    warehouse,
)
from tallyhouse.plans.consolidate import (
    consolidate,
    list_finished_outputs,
    tables_folder,
)
from tallyhouse.plans.describe import describe_exports
from tallyhouse.plans.refresh import BalanceStore
from tallyhouse.plans.salvage import salvage_records
from tallyhouse.schemas import FILING_TYPES, PERIOD_KEY, REPORT_KEY, REQUIRED_TYPES
from tallyhouse.scratch import checkpoint, new_scratch_path
from tallyhouse.session import run_concurrently
from tallyhouse.sources import summaries
from tallyhouse.sources.code_lists import regular_cycles
from tallyhouse.sources.exports import Delivery, extract_cover_filer_ids, parse_exports
from tallyhouse.sources.files import get_file_sizes
from tallyhouse.sources.fragments import (
    FRAGMENT_PARTITION_COLUMNS,
    compute_fragment_totals,
)
from tallyhouse.sources.tables import (
    Filings,
    read_filings,
    read_for_parsing,
    read_table,
    read_tables,
)

FIRST_CONSOLIDATION = datetime(2015, 7, 1, tzinfo=timezone.utc)
FIRST_ROLLUP = datetime(2014, 7, 1, tzinfo=timezone.utc)


def _union_filing_amounts(filings: Filings) -> DataFrame:
    with_amounts = {
        filing_type: df.withColumn("amount", row_amount(filing_type))
        for filing_type, df in filings.items()
    }
    return periods.union_filings(with_amounts, *REPORT_KEY, "amount")


def _load_regular_cycles(spark: SparkSession, data_dir: str) -> list[str]:
    return regular_cycles(read_table(spark, data_dir, "code_lists"))


def _load_delivery(spark: SparkSession, data_dir: str) -> Delivery:
    return parse_exports(read_for_parsing(spark, data_dir, "export_files"))


def _count_merge_actions(
    df: DataFrame, group_keys: Sequence[str], prefix: str
) -> DataFrame:
    """Count rows per merge ``action`` and sum the amounts in each group. Rows with a null action are stored records."""
    action = col("action")
    return df.groupBy(*group_keys).agg(
        *(
            count_if(action == name).alias(f"{prefix}{name}")
            for name in ("kept", "replaced", "added")
        ),
        count_if(action.isNull()).alias("records"),
        total("amount").alias("amount"),
    )


def plan_export_downloads(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List each export file on the saved portal pages, with its landing path and whether it needs downloading."""
    responses_df = read_for_parsing(spark, data_dir, "portal_responses")
    file_sizes_df = get_file_sizes(read_table(spark, data_dir, "export_files"))
    return download.plan_export_downloads(
        responses_df, file_sizes_df, out_dir or new_scratch_path(spark, "downloads")
    )


def plan_summary_downloads(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List each filer ID in the raw cover files, and whether its summary page needs downloading."""
    return download.plan_summary_downloads(
        extract_cover_filer_ids(read_table(spark, data_dir, "export_files")),
        read_table(spark, data_dir, "portal_responses"),
        get_file_sizes(read_table(spark, data_dir, "summary_pages")),
        out_dir or new_scratch_path(spark, "downloads"),
    )


def extract_filings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the raw exports as JSON fragments, then read back each fragment's record count and total amount."""
    out_dir = out_dir or new_scratch_path(spark, "extract")
    extract.extract_filings(_load_delivery(spark, data_dir), out_dir)
    return compute_fragment_totals(extract.fragment_folder(spark, out_dir).files())


def extract_summaries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the saved summary pages as JSON matrices, then read back their cells."""
    out_dir = out_dir or new_scratch_path(spark, "extract")
    extract.extract_summaries(
        read_for_parsing(spark, data_dir, "summary_pages"), out_dir
    )
    return summaries.explode_matrix_cells(extract.read_matrices(spark, out_dir))


def publish_filer_json(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each filer's filings and yearly summaries as plain JSON files, then read back every file."""
    out_dir = out_dir or new_scratch_path(spark, "plain")
    run_concurrently(
        spark,
        lambda: plain.publish_filings(_load_delivery(spark, data_dir), out_dir),
        lambda: plain.publish_summaries(
            read_for_parsing(spark, data_dir, "summary_pages"), out_dir
        ),
    )
    return plain.read_published_files(spark, out_dir)


def salvage_rejected_exports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Recover valid records from rejected export files and return each record's validation result."""
    return salvage_records(
        _load_delivery(spark, data_dir), out_dir or new_scratch_path(spark, "salvage")
    )


def annual_summary(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    profile_year: str = annual.PROFILE_YEAR,
) -> DataFrame:
    """Return the seven measures and the profile for each filer and year, and write them as CSV partitioned by year."""
    return annual.write_annual_summary(
        summaries.parse_matrix_documents(
            read_for_parsing(spark, data_dir, "summary_docs")
        ),
        read_table(spark, data_dir, "filer"),
        _load_regular_cycles(spark, data_dir),
        out_dir or new_scratch_path(spark, "annual"),
        profile_year,
    )


def pivot_annual_summary(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    profile_year: str = annual.PROFILE_YEAR,
) -> DataFrame:
    """Write each year's summary with one column per measure in that year, then read back the cells."""
    out_dir = out_dir or new_scratch_path(spark, "annual")
    pivot.write_wide_summary(
        summaries.parse_matrix_documents(
            read_for_parsing(spark, data_dir, "summary_docs")
        ),
        read_table(spark, data_dir, "filer"),
        _load_regular_cycles(spark, data_dir),
        out_dir,
        profile_year,
    )
    return pivot.read_wide_summary(spark, f"{out_dir}/{annual.SUMMARY_NAME}")


def pages_to_annual_summary(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    profile_year: str = annual.PROFILE_YEAR,
) -> DataFrame:
    """Build the annual summary directly from the saved HTML pages."""
    return end_to_end.pages_to_summary(
        read_for_parsing(spark, data_dir, "summary_pages"),
        read_table(spark, data_dir, "filer"),
        _load_regular_cycles(spark, data_dir),
        out_dir or new_scratch_path(spark, "annual"),
        profile_year,
    )


def total_or_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the annual value and its source for each heading of every stored matrix."""
    matrices_df = summaries.parse_matrix_documents(
        read_for_parsing(spark, data_dir, "summary_docs")
    )
    return annual.total_or_latest(matrices_df, _load_regular_cycles(spark, data_dir))


def latest_filer_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the profile from the latest cover record for each filer and year."""
    return annual.get_yearly_profiles(read_table(spark, data_dir, "filer"))


def load_summary_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the annual CSV, overwrite the warehouse table from it, and return the table's contents."""
    out_dir = out_dir or new_scratch_path(spark, "warehouse")
    annual_summary(spark, data_dir, out_dir)
    return warehouse.load_summary_table(
        spark, f"{out_dir}/{annual.SUMMARY_NAME}", out_dir
    )


def landing_to_warehouse(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    profile_year: str = annual.PROFILE_YEAR,
) -> DataFrame:
    """Build the warehouse table using only the saved pages and raw cover files, and return its contents."""
    return end_to_end.landing_to_warehouse(
        _load_delivery(spark, data_dir),
        read_for_parsing(spark, data_dir, "summary_pages"),
        _load_regular_cycles(spark, data_dir),
        out_dir or new_scratch_path(spark, "warehouse"),
        profile_year,
    )


def exports_to_cash_balance(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the thirteen reports end to end from the raw exports, and return items A to E of each report."""
    return end_to_end.exports_to_reports(
        _load_delivery(spark, data_dir), out_dir or new_scratch_path(spark, "rollup")
    ).balances()


def describe_schema_catalog(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the schema catalog for every site, and return one row per field definition in the data dictionaries."""
    return describe_exports(
        read_for_parsing(spark, data_dir, "export_files"),
        out_dir or new_scratch_path(spark, "describe"),
    )


def period_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the present and missing filing types for each period."""
    return periods.period_inventory(read_filings(spark, data_dir))


def missing_filing_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing filing types that block each period's rollup."""
    return periods.missing_filing_types(period_inventory(spark, data_dir))


def pending_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the consolidation status (pending, stale or done) of the fragments for each filing type and period."""
    return periods.pending_periods(
        read_table(spark, data_dir, "filing_fragments"), read_filings(spark, data_dir)
    )


def merge_reexported_filings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the raw exports into a copy of the stored filings, and return merge metrics by filing type and period."""
    store = merge.FilingStore(spark, out_dir or new_scratch_path(spark, "filings"))
    store.load(read_filings(spark, data_dir))
    actions_df = store.merge(_load_delivery(spark, data_dir))
    return _count_merge_actions(
        union_all([actions_df, _union_filing_amounts(store.read())]),
        FRAGMENT_PARTITION_COLUMNS,
        "filers_",
    )


def upsert_summary_docs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the saved pages into a copy of the stored matrices, and return each document's merge action and size."""
    store = merge.MatrixStore(spark, out_dir or new_scratch_path(spark, "matrices"))
    store.load(read_table(spark, data_dir, "summary_docs"))
    actions_df = store.upsert(read_for_parsing(spark, data_dir, "summary_pages"))
    values = flatten(
        transform(map_values("matrix"), lambda row: array_compact(map_values(row)))
    )
    sizes_df = (
        store.read()
        .withColumn("matrix", summaries.parse_matrix("body"))
        .select(
            *summaries.MATRIX_KEY,
            array_size(map_keys("matrix")).alias("row_count"),
            array_size(values).alias("value_count"),
        )
    )
    return actions_df.join(sizes_df, list(summaries.MATRIX_KEY))


def refresh_cash_balances(
    spark: SparkSession, data_dir: str, first_run: datetime = FIRST_ROLLUP
) -> DataFrame:
    """Return the balances added or restated by filings that have landed since ``first_run``."""
    filings = read_filings(spark, data_dir, REQUIRED_TYPES)
    store = BalanceStore(spark, new_scratch_path(spark, "balances"))
    store.refresh(
        {
            filing_type: df.filter(col("landed_at") < first_run)
            for filing_type, df in filings.items()
        }
    )
    return store.refresh(filings)
