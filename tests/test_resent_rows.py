"""Tests for deduplication of resubmitted itemised rows and its shuffle size. All rows are synthetic."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unhex

from tallyhouse.audits.balances import amended_cover_totals
from tallyhouse.audits.queries import amended_cover_totals as totals_of_archive
from tallyhouse.schemas import (
    FILING_FIELDS,
    FILING_TYPES,
    ITEMISED_TYPES,
    MONEY_FIELDS,
    PERIOD_KEY,
)
from tallyhouse.statements import load_sql
from tests.support import (
    assert_matches_sql,
    to_multiset,
    measured,
    rows,
    table,
    write_archive,
)


def compute_single_cover_totals(
    spark: SparkSession, expense_df: DataFrame
) -> DataFrame:
    empty_tables = {kind: table(spark, kind) for kind in FILING_TYPES}
    return amended_cover_totals(
        empty_tables
        | {"filer": table(spark, "filer", "beginning", (0,)), "expense": expense_df}
    )


def test_deduplication_does_not_shuffle_text_columns(spark):
    rng = random.Random(1)
    expenses = [(rng.randbytes(200).hex(), 1) for _ in range(2_000)]
    expense_df = table(spark, "expense", "expdesc expamt", *expenses, *expenses[:100])
    with measured(spark) as stages:
        assert rows(
            compute_single_cover_totals(spark, expense_df), "spent"
        ) == to_multiset([(2_000,)])
    assert sum(stage.shuffled_bytes for stage in stages) < 100 * len(expenses)


def test_rows_differing_only_in_nulls_or_field_boundaries_are_distinct(spark):
    texts = [None, "", " ", "null", "a", "A", ",", "a,", ",a", "a,a", "1,a"]
    expenses = [(7, name, address, 1) for name in texts for address in texts]
    expense_df = table(
        spark, "expense", "row_id expname address1 expamt", *expenses, *expenses
    )
    assert rows(compute_single_cover_totals(spark, expense_df), "spent") == to_multiset(
        [(len(expenses),)]
    )


def test_invalid_utf8_names_are_compared_bytewise(spark):
    # Synthetic names containing invalid UTF-8.
    expense_df = table(
        spark, "expense", "expname expamt", ("FE", 1), ("FF", 1), ("FF", 1)
    )
    invalid_utf8_df = expense_df.withColumn("expname", unhex("expname").cast("string"))
    assert rows(
        compute_single_cover_totals(spark, invalid_utf8_df), "spent"
    ) == to_multiset([(2,)])


@pytest.mark.parametrize("kind", ITEMISED_TYPES)
def test_rows_with_any_changed_or_null_field_are_distinct(spark, tmp_path, kind):
    base_row = dict.fromkeys(FILING_FIELDS[kind], "1") | {"section": "IB"}
    variants = [
        base_row | {name: value}
        for name in FILING_FIELDS[kind]
        for value in ("2", None)
    ]
    variants += [base_row | {name: "2"} for name in PERIOD_KEY] + [
        base_row | dict.fromkeys(MONEY_FIELDS[kind])
    ]
    covers = [
        {"filerid": filerid, "period": period}
        for filerid in ("1", "2", None)
        for period in "12"
    ]
    archive = write_archive(
        tmp_path, {"filer": covers, kind: [base_row, *variants] * 2}
    )
    statement = load_sql("tallyhouse.audits", "amended_cover_totals")
    assert_matches_sql(totals_of_archive(spark, archive), archive, statement)
