"""Audit queries over the tables in an archive directory.

Queries that write output use ``out_dir``, which defaults to a new directory in shared storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.audits import balances, fields, gifts, payments, restatements
from tallyhouse.operators.validation import find_format_violations
from tallyhouse.schemas import REQUIRED_TYPES
from tallyhouse.scratch import checkpoint, new_scratch_path
from tallyhouse.sources.code_lists import CODED_FIELDS
from tallyhouse.sources.dictionaries import parse_dictionary_fields
from tallyhouse.sources.exports import parse_exports
from tallyhouse.sources.quarantine import quarantine
from tallyhouse.sources.summaries import parse_matrix_documents
from tallyhouse.sources.tables import read_filings, read_for_parsing, read_table


def validate_uuid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find registration IDs that are not valid hexadecimal or integer UUIDs."""
    return find_format_violations(
        read_table(spark, data_dir, "registrations"),
        ["filerid"],
        "form",
        fields.UUID_RULES,
    )


def validate_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find registration links that are not valid HTTP or FTP URLs."""
    return find_format_violations(
        read_table(spark, data_dir, "registrations"),
        ["filerid"],
        "form",
        fields.URL_RULES,
    )


def validate_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find malformed email addresses in registrations."""
    return find_format_violations(
        read_table(spark, data_dir, "registrations"),
        ["filerid"],
        "form",
        fields.EMAIL_RULES,
    )


def filing_field_violations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find filing fields that are missing, malformed or inconsistent with their partition, and write them to a table."""
    return fields.validate_filings(
        read_filings(spark, data_dir), out_dir or new_scratch_path(spark, "validate")
    )


def unknown_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find codes in use that are missing from or duplicated in the code lists."""
    return fields.find_unknown_codes(
        read_filings(spark, data_dir, CODED_FIELDS),
        read_table(spark, data_dir, "code_lists"),
    )


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fields that differ between each period's data dictionary and the fixed schemas."""
    return fields.detect_schema_drift(
        checkpoint(
            parse_dictionary_fields(read_for_parsing(spark, data_dir, "export_files"))
        )
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every filing field to help choose column widths and constraints."""
    return fields.column_profile(read_filings(spark, data_dir))


def reconcile_annual_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each filer's published annual totals with the sums of its itemised filings."""
    matrices = parse_matrix_documents(read_for_parsing(spark, data_dir, "summary_docs"))
    return balances.reconcile_annual_totals(
        matrices, read_filings(spark, data_dir, REQUIRED_TYPES)
    )


def balance_carry_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each report's opening cash balance matches the previous report's closing balance."""
    return balances.balance_carry_forward(read_filings(spark, data_dir, REQUIRED_TYPES))


def amended_cover_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cover page totals for each report after applying amendments and deduplicating resubmitted rows."""
    return balances.amended_cover_totals(read_filings(spark, data_dir))


def amendment_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the cover fields changed by each report's amendments."""
    return balances.amendment_changes(read_table(spark, data_dir, "filer"))


def summary_arithmetic_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the amounts in each stored matrix that are inconsistent with the rest of their row."""
    return balances.count_summary_arithmetic_errors(
        parse_matrix_documents(read_for_parsing(spark, data_dir, "summary_docs"))
    )


def orphan_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find itemised totals that have no matching cover."""
    return balances.find_orphan_filings(read_filings(spark, data_dir))


def repair_filer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unknown filer IDs in itemised rows and suggest corrections."""
    return balances.repair_filer_ids(read_filings(spark, data_dir))


def missing_annual_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the years for which an active filer has no annual report."""
    return balances.missing_annual_reports(read_table(spark, data_dir, "filer"))


def section_tier_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contributions reported in the wrong section for their amount tier."""
    return gifts.find_section_tier_mismatches(read_table(spark, data_dir, "contrib"))


def rereported_late_gifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each gift in a 24-hour notice with its duplicate in the following full report."""
    return gifts.rereported_late_gifts(read_table(spark, data_dir, "contrib"))


def export_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Summarise, per report, how merging the raw exports would change the stored contributions."""
    parsed_exports = parse_exports(
        read_for_parsing(spark, data_dir, "export_files")
    ).only("contrib")
    quarantine(
        parsed_exports.rejected(),
        out_dir or new_scratch_path(spark, "changes"),
        "export_files",
    )
    return gifts.export_changes(
        parsed_exports.attributed().table("contrib"),
        read_table(spark, data_dir, "contrib"),
    )


def employer_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the dates on which several individuals with the same employer gave to the same filer."""
    return gifts.find_employer_bundles(read_table(spark, data_dir, "contrib"))


def repeated_expenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate payments with the same filer, payee and amount within a week."""
    return payments.find_duplicate_expenses(read_table(spark, data_dir, "expense"))


def expense_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments that are unusually large for their filer."""
    return payments.expense_outliers(read_table(spark, data_dir, "expense"))


def donors_paid_back(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments whose payee contributed to the filer in the preceding 90 days."""
    return payments.find_payments_to_donors(
        read_table(spark, data_dir, "contrib"), read_table(spark, data_dir, "expense")
    )


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic sample of expenses, stratified by filer and year, with sampling weights."""
    return payments.draw_audit_sample(read_table(spark, data_dir, "expense"))


def restated_summary_figures(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find amounts that the saved pages restate, add or withdraw relative to the stored matrices."""
    docs, pages = (
        read_for_parsing(spark, data_dir, name)
        for name in ("summary_docs", "summary_pages")
    )
    return restatements.compare_crawl(
        docs, pages, out_dir or new_scratch_path(spark, "restatements")
    )
