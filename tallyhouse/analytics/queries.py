"""Entry points that run the analytics reports against the tables in an archive directory.

Output tables are written to ``out_dir``, which defaults to a new scratch directory in shared storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics import donors, filers, fundraising, sketches, spending
from tallyhouse.scratch import new_scratch_path
from tallyhouse.sources.tables import publish_table, read_table, read_tables


def filer_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest profile for each filer, with codes resolved to names."""
    return filers.build_filer_directory(
        *read_tables(spark, data_dir, "filer", "code_lists")
    )


def filer_profile_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return the ``profile_history`` table, which versions each filer's name, office, party and address."""
    history_df = filers.profile_history(read_table(spark, data_dir, "filer"))
    return publish_table(
        history_df, out_dir or new_scratch_path(spark, "history"), "profile_history"
    )


def remap_nested_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reshape the registration forms into contact cards."""
    return filers.build_contact_cards(read_table(spark, data_dir, "registrations"))


def public_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the registration forms with private details redacted."""
    return filers.redact_registrations(read_table(spark, data_dir, "registrations"))


def contribution_ledger(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return the ``ledger`` table: one typed row per contribution, partitioned by year."""
    ledger_df = fundraising.build_contribution_ledger(
        read_table(spark, data_dir, "contrib")
    )
    return publish_table(
        ledger_df, out_dir or new_scratch_path(spark, "ledger"), "ledger", ["year"]
    )


def fundraising_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate itemised cash by year, party and office, including all subtotals."""
    return fundraising.build_fundraising_cube(
        *read_tables(spark, data_dir, "contrib", "filer")
    )


def race_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the filers in each race by cash raised."""
    return fundraising.race_standings(
        *read_tables(spark, data_dir, "filer", "contrib", "expense")
    )


def funding_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each filer's annual contributions by source type."""
    return fundraising.compute_funding_mix(
        *read_tables(spark, data_dir, "filer", "contrib")
    )


def daily_cash_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each filer's daily inflow and outflow, with running totals."""
    return fundraising.daily_cash_flow(
        *read_tables(spark, data_dir, "contrib", "receipt", "expense")
    )


def top_donors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 donors by total amount for each filer and year."""
    return donors.top_donors(read_table(spark, data_dir, "contrib"))


def donor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each filer's annual donor retention by acquisition cohort."""
    return donors.compute_donor_retention(read_table(spark, data_dir, "contrib"))


def donor_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate individual contributions by donor state and ZIP prefix."""
    return donors.compute_donor_geography(read_table(spark, data_dir, "contrib"))


def cross_party_donors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find donors who gave to more than one party in a year."""
    return donors.cross_party_donors(*read_tables(spark, data_dir, "contrib", "filer"))


def top_payees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 payees by total amount for each year."""
    return spending.top_payees(read_table(spark, data_dir, "expense"))


def debt_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare debt balances per filer and creditor across consecutive reports."""
    return spending.debt_movements(*read_tables(spark, data_dir, "filer", "debt"))


def approx_distinct_donors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the ``donor_sketches`` table and use it to estimate distinct donor counts at four grains."""
    sketches_df = sketches.donor_sketches(read_table(spark, data_dir, "contrib"))
    return sketches.estimate_distinct_donors(
        publish_table(
            sketches_df,
            out_dir or new_scratch_path(spark, "sketches"),
            "donor_sketches",
        )
    )


def approx_gift_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate contribution amount quantiles per year and section."""
    return sketches.estimate_gift_quantiles(read_table(spark, data_dir, "contrib"))


def approx_frequent_employers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent donor employers per year, with approximate counts."""
    return sketches.estimate_frequent_employers(read_table(spark, data_dir, "contrib"))
