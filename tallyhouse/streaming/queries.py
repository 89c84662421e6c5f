"""Entry points that run the streaming jobs over all available data in an archive directory.

Checkpoints and output tables are written to ``out_dir``, which defaults to a new directory in shared storage.
Rerunning a job with the same ``out_dir`` processes only the files added to the archive since the last run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.schemas import REQUIRED_TYPES
from tallyhouse.scratch import new_scratch_path
from tallyhouse.sources.tables import stream_table
from tallyhouse.streaming import contributions, exports, reports


def stream_export_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest the export files into five typed tables and return the status of each file."""
    job = exports.ExportIngest(
        stream_table(spark, data_dir, "export_files"),
        out_dir or new_scratch_path(spark, "ingest"),
    )
    job.catch_up()
    return job.summary()


def stream_period_readiness(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the time at which each export folder had all the filing types required by the roll-up."""
    job = exports.build_period_readiness_job(
        stream_table(spark, data_dir, "export_files"),
        out_dir or new_scratch_path(spark, "ready"),
    )
    job.catch_up()
    return job.table.read()


def stream_cash_balance(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the current cash position of every report, including those in incomplete periods."""
    filings = {
        filing_type: stream_table(spark, data_dir, filing_type)
        for filing_type in REQUIRED_TYPES
    }
    job = reports.build_cash_balances_job(
        filings, out_dir or new_scratch_path(spark, "balances")
    )
    job.catch_up()
    return job.table.read()


def stream_filer_profiles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the latest profile for each filer and year."""
    job = reports.build_filer_profiles_job(
        stream_table(spark, data_dir, "filer"),
        out_dir or new_scratch_path(spark, "profiles"),
    )
    job.catch_up()
    return job.table.read()


def stream_expense_cover_match(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Match each expense to the covers submitted with it, keeping unmatched expenses."""
    expense = stream_table(spark, data_dir, "expense")
    covers = stream_table(spark, data_dir, "filer")
    job = reports.ExpenseCoverMatch(
        expense, covers, out_dir or new_scratch_path(spark, "matches")
    )
    job.catch_up()
    return job.table.read()


def stream_distinct_contributions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate contributions and return the resulting record count and total amount per report."""
    contrib = stream_table(spark, data_dir, "contrib")
    job = contributions.ContributionDeduplicator(
        contrib, out_dir or new_scratch_path(spark, "distinct")
    )
    job.catch_up()
    return job.summary()


def stream_weekly_fundraising(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate gifts by filer and week given, including how much was disclosed late."""
    contrib = stream_table(spark, data_dir, "contrib")
    job = contributions.build_weekly_fundraising_job(
        contrib, out_dir or new_scratch_path(spark, "weeks")
    )
    job.catch_up()
    return job.table.read()


def stream_donor_threshold(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the donors whose gifts to a filer within one period have crossed the disclosure threshold."""
    contrib = stream_table(spark, data_dir, "contrib")
    job = contributions.build_threshold_alerts_job(
        contrib, out_dir or new_scratch_path(spark, "alerts")
    )
    job.catch_up()
    return job.table.read()
