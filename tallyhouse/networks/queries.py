"""Entry points that run the network analyses on the tables in an archive directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.networks import identities, shared_donors, transfers
from tallyhouse.sources.tables import read_table, read_tables


def committee_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the amount transferred from one filer to another in each year."""
    return transfers.committee_transfers(
        *read_tables(spark, data_dir, "filer", "contrib")
    )


def reconcile_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the transfer amounts reported by the paying and receiving filers."""
    return transfers.reconcile_transfers(
        *read_tables(spark, data_dir, "filer", "contrib", "expense")
    )


def transfer_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each filer's weighted PageRank in the transfer graph."""
    return transfers.transfer_influence(committee_transfers(spark, data_dir))


def transfer_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the shortest transfer path from each filer to the largest recipient."""
    return transfers.transfer_paths(committee_transfers(spark, data_dir))


def circular_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of committees whose transfers form cycles within a single year."""
    return transfers.circular_transfers(committee_transfers(spark, data_dir))


def trace_outside_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much of each filer's funding originated out of state, including through other committees."""
    return transfers.trace_outside_money(
        *read_tables(spark, data_dir, "filer", "contrib")
    )


def donor_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of filers whose individual donors overlap substantially."""
    return shared_donors.donor_overlap(read_table(spark, data_dir, "contrib"))


def cogiving_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets of filers that individuals frequently support together in the same year."""
    return shared_donors.cogiving_sets(read_table(spark, data_dir, "contrib"))


def partisan_lean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each filer's lean between the two major parties based on its donors."""
    return shared_donors.partisan_lean(
        *read_tables(spark, data_dir, "filer", "contrib")
    )


def filer_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of filers that share donors and transfer money mostly among themselves."""
    covers, contrib = read_tables(spark, data_dir, "filer", "contrib")
    affinities = shared_donors.build_filer_affinities(
        contrib, transfers.committee_transfers(covers, contrib)
    )
    return shared_donors.filer_communities(covers, affinities)


def resolve_donors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster individual contributions by person, allowing for name order, typos and address changes."""
    return identities.resolve_donors(read_table(spark, data_dir, "contrib"))


def affiliated_filers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group filers by shared phone numbers and street addresses."""
    return identities.affiliated_filers(read_table(spark, data_dir, "filer"))


def similar_payee_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of similar payee names that likely refer to the same firm."""
    return identities.similar_payee_names(read_table(spark, data_dir, "expense"))
