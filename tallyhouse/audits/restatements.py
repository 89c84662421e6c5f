"""Change detection for published amounts between crawls of the summary pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, min_by, posexplode, shiftleft, when

from tallyhouse.functions.money import parse_money
from tallyhouse.functions.text import column_name
from tallyhouse.plans.extract import extract_valid_matrices
from tallyhouse.schemas import TOTAL_TYPE
from tallyhouse.scratch import stage
from tallyhouse.session import run_concurrently
from tallyhouse.sources.documents import unreadable
from tallyhouse.sources.quarantine import quarantine
from tallyhouse.sources.summaries import MATRIX_KEY, parse_matrix_documents


def compare_crawl(docs: DataFrame, pages: DataFrame, out_dir: str) -> DataFrame:
    """Compare new pages with stored documents using :func:`find_restated_figures`, quarantining unreadable input."""

    def parse_stored_matrices() -> DataFrame:
        is_unreadable = isnull("matrix")
        parsed = stage(
            parse_matrix_documents(docs).withColumn(
                "body", when(is_unreadable, col("body"))
            )
        )
        quarantine(unreadable(parsed.filter(is_unreadable)), out_dir, "summary_docs")
        return parsed.filter(~is_unreadable)

    old, new = run_concurrently(
        docs.sparkSession,
        parse_stored_matrices,
        lambda: extract_valid_matrices(pages, out_dir),
    )
    return find_restated_figures(old, new)


def find_restated_figures(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return cells whose amount was ``restated``, ``added`` or ``withdrawn``, for filer-years present in both tables.

    Cells are matched on exact row label and normalised heading; for duplicate keys, the first cell is used.
    Amounts are compared numerically, and non-numeric values are treated as null.
    """
    versions = (
        df.select(*MATRIX_KEY, col("matrix").alias(name))
        for name, df in (("old", old), ("new", new))
    )
    joined = next(versions).join(next(versions), list(MATRIX_KEY))
    matrices = joined.selectExpr(
        *MATRIX_KEY, "stack(2, 'old', old, 'new', new) AS (side, matrix)"
    )
    rows = matrices.select(
        *MATRIX_KEY, "side", posexplode("matrix").alias("row", "row_label", "cells")
    )
    cells = rows.select("*", posexplode("cells").alias("column", "heading", "value"))

    def get_first_amount(side: str) -> Column:
        position = when(
            col("side") == side, shiftleft(col("row").cast("long"), 32) + col("column")
        )
        return min_by(parse_money(col("value")), position).alias(f"{side}_amount")

    grouped = cells.groupBy(
        *MATRIX_KEY, "row_label", column_name("heading").alias("measure")
    )
    old_amount = col("old_amount")
    new_amount = col("new_amount")
    changed = grouped.agg(get_first_amount("old"), get_first_amount("new")).filter(
        ~old_amount.eqNullSafe(new_amount)
    )
    change_type = (
        when(old_amount.isNull(), "added")
        .when(new_amount.isNull(), "withdrawn")
        .otherwise("restated")
        .alias("change")
    )
    difference = (new_amount - old_amount).cast(TOTAL_TYPE).alias("amount_change")
    return changed.select(
        *MATRIX_KEY,
        "row_label",
        "measure",
        change_type,
        old_amount,
        new_amount,
        difference,
    )
