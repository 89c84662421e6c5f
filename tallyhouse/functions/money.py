"""Parse and sum monetary amounts."""

from __future__ import annotations

import functools
import operator

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, translate, when

from tallyhouse.schemas import MONEY, MONEY_FIELDS, TOTAL_TYPE

# An optional minus sign, digits and up to two decimal places. The money type holds at most 16 integer digits.
PLAIN_DECIMAL = r"-?0*[0-9]{1,16}(?:\.[0-9]{1,2})?"


def parse_money(text: Column) -> Column:
    """Parse an amount such as ``-$1,234.50``, returning null for invalid input."""
    cleaned = translate(text, "$,", "")
    return when(cleaned.rlike(rf"\A{PLAIN_DECIMAL}\z"), cleaned.try_cast(MONEY))


def or_zero(amount: Column | str) -> Column:
    """Return the amount, or 0 if it is null."""
    return coalesce(amount, lit(0))


def add_nulls_as_zero(*amounts: Column | str) -> Column:
    """Sum amounts row-wise, treating nulls as 0."""
    return functools.reduce(operator.add, map(or_zero, amounts)).cast(TOTAL_TYPE)


def add_ignoring_nulls(*amounts: Column | str) -> Column:
    """Sum amounts row-wise with SQL ``sum`` semantics: skip nulls, and return null if all inputs are null."""
    return when(coalesce(*amounts).isNotNull(), add_nulls_as_zero(*amounts))


def row_amount(filing_type: str) -> Column:
    """Sum the money columns of a filing row, returning null if all are null."""
    return add_ignoring_nulls(*MONEY_FIELDS[filing_type])


def contribution_amount() -> Column:
    """Sum the three money columns of a contribution row, returning 0 if all are null."""
    return add_nulls_as_zero(*MONEY_FIELDS["contrib"])


def total(amount: Column | str) -> Column:
    """Return the aggregate sum as ``TOTAL_TYPE``, or null if there are no non-null values."""
    return F.sum(amount).cast(TOTAL_TYPE)


def sum_or_zero(amount: Column | str) -> Column:
    """Return the aggregate sum as ``TOTAL_TYPE``, or 0 if there are no non-null values."""
    return or_zero(total(amount))


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator`` as an unrounded double, or null unless ``denominator`` is positive."""
    numerator, denominator = (
        col(operand) if isinstance(operand, str) else operand
        for operand in (numerator, denominator)
    )
    return when(denominator > 0, numerator.cast("double") / denominator.cast("double"))
