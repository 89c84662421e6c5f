"""Donor analytics: top donors, retention, geography and cross-party giving."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lit

from tallyhouse.functions.money import safe_ratio, total
from tallyhouse.functions.text import clean_name, zip5
from tallyhouse.operators.ordered import as_of_join
from tallyhouse.operators.relational import arg_max, lookup_join, top_k
from tallyhouse.schemas import INDIVIDUAL_SECTIONS
from tallyhouse.views import (
    DONOR_KEY,
    attributed,
    select_contributions,
    select_donations,
)


def top_donors(contrib: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` donors by total amount for each filer and year."""
    donor_totals = (
        select_donations(contrib)
        .groupBy("year", "filerid", *DONOR_KEY)
        .agg(count("*").alias("records"), total("amount").alias("amount"))
    )
    ranked_df = top_k(
        donor_totals.filter("amount > 0"),
        ["year", "filerid"],
        [desc("amount"), *DONOR_KEY],
        k,
    )
    return ranked_df.select("year", "filerid", "place", *DONOR_KEY, "records", "amount")


def compute_donor_retention(contrib: DataFrame) -> DataFrame:
    """Compute annual retention of each filer's individual donors, with cohorts defined by first donation year."""
    donations = select_donations(contrib, INDIVIDUAL_SECTIONS).filter("amount > 0")
    yearly_totals = donations.groupBy("filerid", *DONOR_KEY, "year").agg(
        total("amount").alias("amount")
    )
    # In both windows, each partition has at most one row per year.
    with_cohort_year = yearly_totals.withColumn(
        "cohort_year", F.min("year").over(Window.partitionBy("filerid", *DONOR_KEY))
    )
    cohorts = with_cohort_year.groupBy("filerid", "cohort_year", "year").agg(
        count("*").alias("donors"), total("amount").alias("amount")
    )
    with_cohort_size = cohorts.withColumn(
        "cohort_size",
        F.max("donors").over(Window.partitionBy("filerid", "cohort_year")),
    )
    retention = safe_ratio("donors", "cohort_size").alias("retention")
    return with_cohort_size.select(
        "filerid", "cohort_year", "year", "donors", "cohort_size", "amount", retention
    )


def compute_donor_geography(contrib: DataFrame) -> DataFrame:
    """Aggregate individual contributions by year, state and three-digit ZIP prefix, with each area's top recipient."""
    contributions = select_contributions(contrib, INDIVIDUAL_SECTIONS)
    unknown = lit("UNKNOWN")
    area_keys = ["year", "donor_state", "zip3"]
    with_location = contributions.withColumns(
        {
            "donor_state": coalesce(clean_name("state"), unknown),
            "zip3": coalesce(zip5("zipcode").substr(1, 3), unknown),
        }
    )
    filer_totals = with_location.groupBy(*area_keys, "filerid").agg(
        count("*").alias("records"), total("amount").alias("amount")
    )
    area_totals = filer_totals.groupBy(*area_keys).agg(
        F.sum("records").alias("records"),
        count("*").alias("filers"),
        total("amount").alias("amount"),
        arg_max("filerid", "amount").alias("top_filerid"),
    )
    yearly_totals = contributions.groupBy("year").agg(
        total("amount").alias("year_total")
    )
    return lookup_join(area_totals, yearly_totals, ["year"]).select(
        *area_totals.columns, safe_ratio("amount", "year_total").alias("year_share")
    )


def cross_party_donors(contrib: DataFrame, covers: DataFrame) -> DataFrame:
    """Find donors who gave to multiple parties in a year, using the filer's party as of each donation's ``landed_at``."""
    as_of_cols = ("filerid", "landed_at", "row_id")
    donations = (
        select_donations(contrib)
        .filter("amount > 0")
        .select(*as_of_cols, "year", *DONOR_KEY, "amount")
    )
    party_history = attributed(covers).select(
        *as_of_cols, clean_name("party").alias("party")
    )
    with_party = as_of_join(
        donations, party_history, ["filerid"], "landed_at", "row_id"
    ).filter(col("party").isNotNull())
    party_totals = with_party.groupBy("year", *DONOR_KEY, "party").agg(
        total("amount").alias("given")
    )
    donor_totals = party_totals.groupBy("year", *DONOR_KEY).agg(
        count("*").cast("int").alias("parties"),
        total("given").alias("amount"),
        arg_max("party", "given").alias("main_party"),
        F.max("given").alias("main_amount"),
    )
    return donor_totals.filter("parties >= 2")
