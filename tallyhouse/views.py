"""Cleaned views of contributions and expenses for downstream analyses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct

from tallyhouse.functions.dates import valid_date
from tallyhouse.functions.money import contribution_amount
from tallyhouse.functions.text import clean_name, upper_trim, has_text, zip_prefix
from tallyhouse.operators.relational import get_latest_rows
from tallyhouse.schemas import CASH_SECTIONS, DATE_AMOUNT_FIELDS

# Filings have no donor ID, so donors are keyed by name and ZIP code.
DONOR_KEY = ("donor", "zip")


def attributed(df: DataFrame) -> DataFrame:
    """Filter a filing table to rows with a non-null ``filerid``."""
    return df.filter(col("filerid").isNotNull())


def in_sections(sections: Sequence[str]) -> Column:
    """Return a predicate for contribution rows whose section exactly matches one of ``sections``."""
    return col("section").isin(*sections)


def select_contributions(
    contrib: DataFrame, sections: Sequence[str] | None = CASH_SECTIONS
) -> DataFrame:
    """Select rows with a filer, optionally filtered by section, and sum their three amounts into ``amount``."""
    contributions = attributed(contrib).withColumn("amount", contribution_amount())
    return contributions.filter(in_sections(sections)) if sections else contributions


def select_donations(
    contrib: DataFrame, sections: Sequence[str] | None = CASH_SECTIONS
) -> DataFrame:
    """Filter :func:`select_contributions` to rows with a contributor name, adding ``donor`` and ``zip``."""
    with_contributor = select_contributions(contrib, sections).filter(
        has_text("contributor")
    )
    return with_contributor.withColumns(
        {"donor": upper_trim("contributor"), "zip": zip_prefix("zipcode")}
    )


def slots(contrib: DataFrame) -> DataFrame:
    """Unpivot contributions to one row per non-null amount, adding ``slot``, ``amount`` and a validated ``given_on``."""
    slot_structs = (
        struct(
            lit(slot).alias("slot"),
            col(date_col).alias("given_on"),
            col(amount_col).alias("amount"),
        )
        for slot, (date_col, amount_col) in enumerate(
            DATE_AMOUNT_FIELDS["contrib"], start=1
        )
    )
    unpivoted = contrib.select("*", inline(array(*slot_structs))).filter(
        col("amount").isNotNull()
    )
    return unpivoted.withColumn("given_on", valid_date("given_on"))


def select_cash_slots(contrib: DataFrame) -> DataFrame:
    """Return the :func:`slots` of cash contributions with a filer and a valid date, regardless of the amount's sign."""
    return slots(attributed(contrib).filter(in_sections(CASH_SECTIONS))).filter(
        col("given_on").isNotNull()
    )


def gifts(contrib: DataFrame) -> DataFrame:
    """Return the :func:`slots` with a filer, a ``donor``, a positive amount and a valid date."""
    with_donor = (
        attributed(contrib)
        .filter(has_text("contributor"))
        .withColumn("donor", upper_trim("contributor"))
    )
    return slots(with_donor).filter((col("amount") > 0) & col("given_on").isNotNull())


def payments(expense: DataFrame) -> DataFrame:
    """Return the expenses with a filer, a ``payee``, a positive amount and a valid ``paid_on`` date."""
    cleaned = expense.withColumns(
        {"payee": clean_name("expname"), "paid_on": valid_date("expdate")}
    )
    return attributed(cleaned).filter(
        has_text("expname") & (col("expamt") > 0) & col("paid_on").isNotNull()
    )


def get_latest_covers(
    covers: DataFrame, keys: Sequence[str], *fields: str
) -> DataFrame:
    """Return ``fields`` from the latest cover per key, by load order. ``keys`` must include ``filerid``."""
    return get_latest_rows(
        attributed(covers).select(*keys, "row_id", *fields), keys, "row_id"
    ).drop("row_id")
