"""Balance reconciliation within reports, between consecutive reports, and against published totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    arrays_zip,
    col,
    collect_set,
    count,
    count_if,
    equal_null,
    explode,
    explode_outer,
    inline,
    isnull,
    lag,
    lead,
    lit,
    lower,
    ltrim,
    map_entries,
    max_by,
    min_by,
    negative,
    size,
    struct,
    when,
)

from tallyhouse.functions.arrays import find_first, string_array_literal
from tallyhouse.functions.money import (
    add_nulls_as_zero,
    contribution_amount,
    parse_money,
    row_amount,
    total,
    sum_or_zero,
)
from tallyhouse.functions.text import column_name, fingerprint, upper_trim
from tallyhouse.operators.partitions import partition_values
from tallyhouse.operators.relational import lookup_join, union_all
from tallyhouse.plans.annual import find_totals_row
from tallyhouse.plans.periods import union_filings
from tallyhouse.schemas import (
    ANNUAL_PERIOD,
    CASH_SECTIONS,
    FILING_FIELDS,
    FULL_REPORT_PERIODS,
    IN_KIND_SECTIONS,
    ITEMISED_TYPES,
    MONEY_FIELDS,
    PERIOD_KEY,
    REPORT_KEY,
    TOTAL_TYPE,
)
from tallyhouse.sources.summaries import MATRIX_KEY
from tallyhouse.sources.tables import Filings
from tallyhouse.views import attributed, in_sections

# The portal's column headings for a filer's annual raised and spent totals.
_PUBLISHED_LABELS = {
    "raised": "total monetary contributions and receipts",
    "spent": "total expenditures",
}
# The portal's measure names for cover page items A to E.
_PUBLISHED_ITEMS = {
    "a": "amount_brought_forward_from_last_report",
    "b": "total_monetary_contributions_and_receipts",
    "c": "total_funds_available",
    "d": "total_expenditures",
    "e": "ending_cash_balance",
}


def _to_transactions(itemised: Filings) -> DataFrame:
    """Union the itemised tables, mapping each row's amount to ``raised``, ``in_kind``, ``spent`` or ``debts``."""
    amount_columns = {
        "contrib": [
            when(in_sections(CASH_SECTIONS), contribution_amount()).alias("raised"),
            when(in_sections(IN_KIND_SECTIONS), contribution_amount()).alias("in_kind"),
        ],
        "receipt": [col("recamt").alias("raised")],
        "expense": [col("expamt").alias("spent")],
        "debt": [col("dbtamt").alias("debts")],
    }
    return union_all(
        attributed(df).select(*REPORT_KEY, *amount_columns[filing_type])
        for filing_type, df in itemised.items()
    )


def _cash_transactions(filings: Filings) -> DataFrame:
    return _to_transactions(
        {
            filing_type: filings[filing_type]
            for filing_type in ("contrib", "receipt", "expense")
        }
    )


def _join_latest_cover(
    transactions: DataFrame, covers: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Return the cover count, latest cover and summed ``measures`` for each report that has a cover."""
    cover = struct("row_id", "beginning", "monetary", "inkind").alias("cover")
    combined = union_all(
        [
            attributed(covers).select(*REPORT_KEY, cover),
            transactions.groupBy(*REPORT_KEY).agg(*_sum_columns(measures)),
        ]
    )
    reports = combined.groupBy(*REPORT_KEY).agg(
        count("cover").alias("covers"),
        F.max("cover").alias("cover"),
        *_sum_columns(measures),
    )
    return reports.filter("covers > 0")


def _sum_columns(measures: Sequence[str]) -> list[Column]:
    return [sum_or_zero(name).alias(name) for name in measures]


def _ending_cash_balance() -> Column:
    return add_nulls_as_zero(
        "cover.beginning", "cover.monetary", "raised", negative("spent")
    )


def _deduplicate_itemised(df: DataFrame, filing_type: str) -> DataFrame:
    """Deduplicate an itemised table, keeping only the columns that :func:`_to_transactions` needs.

    Names, addresses and other columns only distinguish rows, so they are shuffled as a single fingerprint.
    """
    required_columns = [
        name
        for name in FILING_FIELDS[filing_type]
        if name in ("filerid", "section", *MONEY_FIELDS[filing_type])
    ]
    other_columns = [
        name for name in FILING_FIELDS[filing_type] if name not in required_columns
    ]
    return (
        df.select(
            *PERIOD_KEY, *required_columns, fingerprint(*other_columns).alias("others")
        )
        .distinct()
        .drop("others")
    )


def amended_cover_totals(filings: Filings) -> DataFrame:
    """Compute cover page totals for each report from its latest cover and deduplicated itemised rows."""
    deduplicated = {
        filing_type: _deduplicate_itemised(filings[filing_type], filing_type)
        for filing_type in ITEMISED_TYPES
    }
    return _join_latest_cover(
        _to_transactions(deduplicated),
        filings["filer"],
        ["raised", "spent", "in_kind", "debts"],
    ).select(
        *REPORT_KEY,
        "covers",
        col("cover.row_id").alias("cover_row_id"),
        add_nulls_as_zero("cover.beginning").alias("brought_forward"),
        add_nulls_as_zero("cover.monetary", "raised").alias("raised"),
        "spent",
        _ending_cash_balance().alias("ending_cash"),
        add_nulls_as_zero("cover.inkind", "in_kind").alias("in_kind"),
        "debts",
    )


def amendment_changes(covers: DataFrame) -> DataFrame:
    """Return the fields that differ between each report's first and latest cover, ignoring the amendment flag."""
    fields = [
        name for name in FILING_FIELDS["filer"] if name not in ("filerid", "ammend")
    ]
    values = array(*(col(name).cast("string") for name in fields))
    reports = (
        attributed(covers)
        .groupBy(*REPORT_KEY)
        .agg(
            count("*").alias("covers"),
            min_by(values, "row_id").alias("original"),
            max_by(values, "row_id").alias("amended"),
        )
    )
    field_versions = inline(
        arrays_zip(string_array_literal(fields), "original", "amended")
    ).alias("field", "original", "amended")
    return (
        reports.filter("covers > 1")
        .select(*REPORT_KEY, "covers", field_versions)
        .filter(~equal_null("original", "amended"))
    )


def balance_carry_forward(filings: Filings) -> DataFrame:
    """Compare each full report's opening cash balance with the closing balance of the filer's previous full report."""
    reports = _join_latest_cover(
        _cash_transactions(filings), filings["filer"], ["raised", "spent"]
    )
    # Each filer has one row per period, so the window partition size is bounded by the number of periods.
    filer_window = Window.partitionBy("filerid").orderBy(*PERIOD_KEY)
    with_previous = reports.filter(col("period").isin(*FULL_REPORT_PERIODS)).select(
        *REPORT_KEY,
        lag("year").over(filer_window).alias("previous_year"),
        lag("period").over(filer_window).alias("previous_period"),
        lag(_ending_cash_balance()).over(filer_window).alias("expected"),
        "cover.beginning",
    )
    gap = (col("beginning") - col("expected")).cast(TOTAL_TYPE)
    status = when(gap.isNull(), "unreported").when(gap == 0, "match").otherwise("break")
    return with_previous.filter(col("previous_year").isNotNull()).withColumns(
        {"gap": gap, "status": status}
    )


def reconcile_annual_totals(matrices: DataFrame, filings: Filings) -> DataFrame:
    """Reconcile each summary matrix's raised and spent totals with the sums of the filer's filings, as filed."""
    unitemised = attributed(filings["filer"]).select(
        *REPORT_KEY, col("monetary").alias("raised")
    )
    transactions = union_all(
        [_cash_transactions(filings), unitemised]
    ).withColumnRenamed("filerid", "filer_id")
    filed_totals = transactions.groupBy(*MATRIX_KEY).agg(
        *_sum_columns(list(_PUBLISHED_LABELS))
    )

    # Use explode to drop matrices without a totals row; a filter would be pushed down and parse every document twice.
    totals = explode(
        array_compact(array(map_entries(find_totals_row("matrix"))))
    ).alias("totals")
    published_totals = matrices.select(*MATRIX_KEY, totals).select(
        *MATRIX_KEY, *map(_parse_published_amount, _PUBLISHED_LABELS)
    )
    columns = []
    for figure in _PUBLISHED_LABELS:
        reported = col(f"reported_{figure}")
        computed = add_nulls_as_zero(figure)
        columns += [
            reported,
            computed.alias(f"itemised_{figure}"),
            (reported - computed).cast(TOTAL_TYPE).alias(f"{figure}_gap"),
        ]
    raised_gap = col("raised_gap")
    spent_gap = col("spent_gap")
    status = (
        when((raised_gap != 0) | (spent_gap != 0), "differs")
        .when(raised_gap.isNull() | spent_gap.isNull(), "unreported")
        .otherwise("match")
    )
    return (
        published_totals.join(filed_totals, list(MATRIX_KEY), "left")
        .select(*MATRIX_KEY, *columns)
        .withColumn("status", status)
    )


def _parse_published_amount(figure: str) -> Column:
    cell = find_first(
        "totals", lambda entry: lower(entry["key"]) == _PUBLISHED_LABELS[figure]
    )
    return parse_money(cell["value"]).alias(f"reported_{figure}")


def count_summary_arithmetic_errors(matrices: DataFrame) -> DataFrame:
    """Count, per matrix, the funds available and ending cash amounts that are inconsistent with their row."""

    def parse_measure(measure: str) -> Column:
        return parse_money(
            find_first("cells", lambda cell: column_name(cell["key"]) == measure)[
                "value"
            ]
        )

    rows = matrices.select(
        *MATRIX_KEY, explode_outer("matrix").alias("row_label", "cells")
    )
    amounts = rows.withColumn("cells", map_entries("cells")).withColumns(
        {item: parse_measure(measure) for item, measure in _PUBLISHED_ITEMS.items()}
    )
    gaps = amounts.selectExpr(
        *MATRIX_KEY, "explode(array(abs(a + b - c), abs(c - d - e))) AS gap"
    )
    return gaps.groupBy(*MATRIX_KEY).agg(
        count("gap").alias("checked"),
        count_if(col("gap") > 0).alias("errors"),
        F.max("gap").cast(TOTAL_TYPE).alias("largest_gap"),
    )


def _aggregate_itemised(filings: Filings, *keys: str) -> DataFrame:
    with_amounts = {
        filing_type: filings[filing_type].withColumn("amount", row_amount(filing_type))
        for filing_type in ITEMISED_TYPES
    }
    grouped = union_filings(with_amounts, *REPORT_KEY, "amount").groupBy(*keys)
    return grouped.agg(count("*").alias("records"), total("amount").alias("amount"))


def find_orphan_filings(filings: Filings) -> DataFrame:
    """Return itemised totals that have no matching cover, with the reason they are excluded from the roll-up."""
    totals = _aggregate_itemised(filings, "filing_type", *REPORT_KEY)
    cover_keys = attributed(filings["filer"]).select(*REPORT_KEY).distinct()
    known_filers = cover_keys.select("filerid", lit(True).alias("known")).distinct()
    orphans = lookup_join(
        lookup_join(totals, cover_keys, REPORT_KEY, "left_anti"),
        known_filers,
        ["filerid"],
        "left",
    )
    reason = (
        when(isnull("filerid"), "no_id")
        .when(isnull("known"), "unknown_filer")
        .otherwise("no_cover")
    )
    return orphans.select(
        "filing_type", *REPORT_KEY, reason.alias("reason"), "records", "amount"
    )


def repair_filer_ids(filings: Filings) -> DataFrame:
    """Return the filer IDs of itemised rows that match no cover, with a suggested correction if it is unambiguous.

    Spreadsheets drop leading zeros and forms add spaces, so matching ignores both and is case-insensitive.
    """
    normalised_id = ltrim(upper_trim("filerid"), lit("0")).alias("core")
    known_ids = attributed(filings["filer"]).select("filerid").distinct()
    unknown_ids = attributed(_aggregate_itemised(filings, "filerid")).join(
        known_ids, "filerid", "left_anti"
    )
    candidates = known_ids.groupBy(normalised_id).agg(
        F.min("filerid").alias("meant_filerid"), count("*").alias("filers")
    )
    matched = lookup_join(
        unknown_ids.select("*", normalised_id),
        candidates.filter("filers = 1 AND core <> ''"),
        ["core"],
        "left",
    )
    return matched.select("filerid", "meant_filerid", "records", "amount")


def missing_annual_reports(covers: DataFrame) -> DataFrame:
    """Return the years, from a filer's first to its last, in which it had not terminated but filed no annual report."""
    covers = attributed(covers)
    known_years = string_array_literal(
        year for (year,) in partition_values(covers, ["year"])
    )
    # The collected sets and window partitions are bounded by the number of periods and years.
    filer_years = covers.groupBy("filerid", col("year").alias("filed_year")).agg(
        collect_set("period").alias("periods"),
        F.max(struct("row_id", "year", "period", "terminate")).alias("last"),
    )
    filer_window = Window.partitionBy("filerid").orderBy("filed_year")
    year_ranges = filer_years.withColumns(
        {
            "last": F.max("last").over(filer_window),
            "next_year": lead("filed_year").over(filer_window),
        }
    )

    filed_year = col("filed_year")
    years_in_range = F.filter(
        known_years,
        lambda year: (year == filed_year)
        | ((year > filed_year) & (year < col("next_year"))),
    )
    active_years = year_ranges.filter(
        ~col("last.terminate").eqNullSafe("Y")
    ).withColumn("year", explode(years_in_range))
    periods = when(col("year") == filed_year, col("periods")).otherwise(
        string_array_literal([])
    )
    return active_years.filter(~array_contains(periods, ANNUAL_PERIOD)).select(
        "filerid",
        "year",
        size(periods).cast("bigint").alias("periods_filed"),
        col("last.year").alias("last_year"),
        col("last.period").alias("last_period"),
    )
