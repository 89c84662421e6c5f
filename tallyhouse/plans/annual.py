"""Build the annual summary: one row per filer and year, from its summary matrix and its latest profile.

Flow measures such as expenditures have a yearly total. Point-in-time measures such as the cash balance do not, and use
the value from the most recent reporting cycle.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_max,
    coalesce,
    col,
    flatten,
    inline_outer,
    isnull,
    length,
    lit,
    map_entries,
    map_keys,
    map_values,
    struct,
    transform,
    when,
)

from tallyhouse.functions.arrays import find_first, string_array_literal
from tallyhouse.functions.decoding import undecodable
from tallyhouse.functions.money import parse_money
from tallyhouse.functions.text import column_name
from tallyhouse.operators.relational import get_latest_rows
from tallyhouse.scratch import checkpoint
from tallyhouse.session import run_concurrently
from tallyhouse.sources.csv_tables import write_csv
from tallyhouse.sources.documents import BAD_JSON, damage
from tallyhouse.sources.quarantine import quarantine
from tallyhouse.sources.summaries import MATRIX_KEY

SUMMARY_NAME = "annual_summary"
PROFILE_YEAR = "2014"

# Measures in the annual summary, in output column order.
MEASURES = (
    "total_expenditures",
    "total_monetary_contributions_and_receipts",
    "value_of_inkind_contributions_received",
    "amount_brought_forward_from_last_report",
    "ending_cash_balance",
    "total_funds_available",
    "unpaid_debts_and_obligations",
)

# Maps each profile column to its source cover field.
PROFILE_FIELDS = {
    "filer_name": "filername",
    "filer_type": "filertype",
    "address1": "address1",
    "address2": "address2",
    "city": "city",
    "county": "county",
    "state": "state",
    "zipcode": "zipcode",
    "office": "office",
    "party": "party",
    "district": "district",
    "phone": "phone",
}


def find_totals_row(matrix: Column | str) -> Column:
    """Return the first row whose label contains ``Totals``, or null if there is none."""
    return find_first(map_entries(matrix), lambda row: row["key"].contains("Totals"))[
        "value"
    ]


def most_recent_cycle(matrix: Column | str, regular_cycles: Sequence[str]) -> Column:
    """Return the greatest regular cycle label, falling back to the greatest single-character label.

    Labels are deliberately compared as strings. Cycles 10 and 11 are pre-election notices and must not sort after the
    annual report, cycle 7.
    """
    labels = map_keys(matrix)
    regular_labels = array_intersect(labels, string_array_literal(regular_cycles))
    return coalesce(
        array_max(regular_labels),
        array_max(F.filter(labels, lambda label: length(label) == 1)),
    )


def flatten_matrices(matrices: DataFrame, regular_cycles: Sequence[str]) -> DataFrame:
    """Add ``most_recent_cycle`` and ``measures``, an array of ``(heading, measure, origin, value)`` in document order.

    A matrix that cannot be flattened gets a ``reason`` and null measures.
    """
    totals = col("totals")
    cycle = col("most_recent_cycle")
    enriched = matrices.withColumns(
        {
            "totals": find_totals_row("matrix"),
            "most_recent_cycle": most_recent_cycle("matrix", regular_cycles),
        }
    )
    reason = (
        when(isnull("matrix"), coalesce(damage(matrices), lit(BAD_JSON)))
        .when(totals.isNull(), "no_totals_row")
        .when(cycle.isNull(), "no_cycle")
    )

    def build_measure(heading: Column) -> Column:
        return struct(
            heading.alias("heading"),
            column_name(heading).alias("measure"),
            when(totals[heading].isNotNull(), "total")
            .otherwise("latest")
            .alias("origin"),
            coalesce(totals[heading], col("matrix")[cycle][heading]).alias("value"),
        )

    headings = array_distinct(
        flatten(transform(map_values("matrix"), lambda row: map_keys(row)))
    )
    measures = when(reason.isNull(), transform(headings, build_measure))
    return enriched.withColumns({"reason": reason, "measures": measures}).drop("totals")


def total_or_latest(matrices: DataFrame, regular_cycles: Sequence[str]) -> DataFrame:
    """Return one row per matrix and heading, for any set of headings. Non-numeric values are kept in ``note``."""
    flattened = flatten_matrices(matrices, regular_cycles)
    exploded = flattened.select(
        *MATRIX_KEY, "most_recent_cycle", inline_outer("measures")
    )
    parsed = exploded.filter(col("heading").isNotNull()).withColumn(
        "amount", parse_money(col("value"))
    )
    note = when(col("amount").isNull(), col("value"))
    return parsed.select(
        *MATRIX_KEY,
        "heading",
        "measure",
        "most_recent_cycle",
        "origin",
        "amount",
        note.alias("note"),
    )


def assign_cover_row_ids(covers: DataFrame, *order_cols: str) -> DataFrame:
    """Add a ``row_id`` that sorts by period and then by ``order_cols``, for covers that lack one.

    Periods sort numerically and then as strings, with non-numeric periods first.
    """
    period_number = when(
        col("period").rlike(r"\A[0-9]{1,9}\z"), col("period").try_cast("int")
    ).alias("number")
    return covers.withColumn("row_id", struct(period_number, "period", *order_cols))


def get_yearly_profiles(covers: DataFrame) -> DataFrame:
    """Return the latest cover's ``row_id`` and profile per ``year`` and ``filer_id``. ``covers`` may be a stream."""
    profiles = covers.filter(col("filerid").isNotNull()).select(
        "year",
        col("filerid").alias("filer_id"),
        "row_id",
        *(col(field).alias(name) for name, field in PROFILE_FIELDS.items()),
    )
    return get_latest_rows(profiles, MATRIX_KEY, "row_id")


def with_profiles(df: DataFrame, covers: DataFrame, profile_year: str) -> DataFrame:
    """Left join the ``profile_year`` profiles on ``filer_id``. Filers with no cover in that year get nulls."""
    profiles = get_yearly_profiles(covers.filter(col("year") == profile_year)).select(
        "filer_id", *PROFILE_FIELDS
    )
    return df.join(profiles, "filer_id", "left").select(*df.columns, *PROFILE_FIELDS)


def validate_documents(
    documents: DataFrame, regular_cycles: Sequence[str], measure_cols: Iterable[Column]
) -> tuple[DataFrame, DataFrame]:
    """Flatten the documents once and select ``measure_cols`` from their ``measures``.

    Returns the valid documents, with those columns and ``most_recent_cycle``, and the rejected ones to quarantine.
    """
    is_valid = col("reason").isNull()
    quarantine_cols = [
        "file_path",
        "reason",
        when(~is_valid, col("body")).alias("body"),
        undecodable(documents),
    ]
    flattened = flatten_matrices(documents, regular_cycles)
    validated = checkpoint(
        flattened.select(
            *quarantine_cols, *MATRIX_KEY, *measure_cols, "most_recent_cycle"
        )
    )
    return validated.filter(is_valid).select(
        *validated.columns[len(quarantine_cols) :]
    ), validated.filter(~is_valid)


def _measure_column(name: str) -> Column:
    return find_first("measures", lambda entry: entry["measure"] == name)[
        "value"
    ].alias(name)


def write_annual_summary(
    documents: DataFrame,
    covers: DataFrame,
    regular_cycles: Sequence[str],
    out_dir: str,
    profile_year: str = PROFILE_YEAR,
) -> DataFrame:
    """Write the summary under ``annual_summary`` as CSV partitioned by year, and return it.

    ``documents`` has ``year``, ``filer_id`` and ``matrix``, plus ``file_path`` and ``body`` for quarantining. All years
    use the profile from ``profile_year``; filers with no cover in that year are kept with a null profile.
    """
    accepted, rejected = validate_documents(
        documents, regular_cycles, map(_measure_column, MEASURES)
    )
    amounts = accepted.withColumns({name: parse_money(col(name)) for name in MEASURES})

    def write_summary() -> DataFrame:
        summary = checkpoint(with_profiles(amounts, covers, profile_year))
        write_csv(summary, out_dir, SUMMARY_NAME, ["year"])
        return summary

    return run_concurrently(
        documents.sparkSession,
        write_summary,
        lambda: quarantine(rejected, out_dir, "summary_docs"),
    )[0]
