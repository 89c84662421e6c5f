"""Tests for audits and reports on small inputs, checked against hand-computed results."""

from __future__ import annotations

from datetime import date

import pytest

from tallyhouse.cli import discover_queries
from tests.support import to_multiset, rows, write_archive

QUERIES = discover_queries()


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a query on archive tables, each given as a header followed by rows."""

    def run_query(name: str, **tables: list):
        records = {
            table: [dict(zip(header.split(), row)) for row in data]
            for table, (header, *data) in tables.items()
        }
        return rows(QUERIES[name](spark, write_archive(tmp_path, records)))

    return run_query


def test_reconciles_opening_balance_with_previous_closing_balance(run):
    covers = [
        ("2013", "7", 1, 1),
        ("2013", "7", 100, 5),
        ("2014", "1", 132, None),
        ("2014", "10", 9, 9),
    ]
    covers += [("2014", "3", 100, None), ("2014", "4", None, None)]
    # 2013/7 closes at 100 + 5 + 20 + 20 + 2 - 15 (in-kind contributions are not cash). 2014/1 closes at 132 - 30.
    assert run(
        "balance_carry_forward",
        filer=["year period beginning monetary", *covers],
        contrib=[
            "year period section contamt2",
            *[("2013", "7", "IB", 20)] * 2,
            ("2013", "7", "IIF", 500),
        ],
        receipt=["year period recamt", ("2013", "7", 2)],
        expense=["year period expamt", ("2013", "7", 15), ("2014", "1", 30)],
    ) == to_multiset(
        [
            ("2014", "1", "001", "2013", "7", 132, 132, 0, "match"),
            ("2014", "3", "001", "2014", "1", 102, 100, -2, "break"),
            ("2014", "4", "001", "2014", "3", 100, None, None, "unreported"),
        ]
    )


def test_amended_totals_use_latest_cover_and_deduplicate_records(run):
    contributions = [
        ("A", "IB", 20),
        ("A", "IB", 20),
        ("B", "IB", 20),
        ("C", "IIG", 7),
        ("D", "ib", 1_000),
    ]
    assert run(
        "amended_cover_totals",
        filer=["beginning monetary inkind", (1, 1, 1), (100, 5, 3)],
        contrib=["contributor section contamt1", *contributions],
        expense=["expamt", (15,), (15,), (None,)],
        debt=["dbtamt", (40,)],
    ) == to_multiset([("2014", "1", "001", 2, 2, 100, 45, 15, 130, 10, 40)])


def test_classifies_debt_balance_changes(run):
    debts = [
        ("1", "Bank", 50),
        ("1", " bank ", 50),
        ("1", None, 5),
        ("2", "BANK", 80),
        ("2", None, 5),
    ]
    debts += [("3", "Bank", 999), ("4", "Bank", 90)]
    expected = [
        ("1", "BANK", 0, 100, "new"),
        ("1", "", 0, 5, "new"),
        ("2", "BANK", 100, 80, "down"),
    ]
    expected += [
        ("2", "", 5, 5, "same"),
        ("4", "BANK", 80, 90, "up"),
        ("4", "", 5, 0, "cleared"),
    ]
    assert run(
        "debt_movements",
        filer=["period", *"124"],
        debt=["period dbtname dbtamt", *debts],
    ) == to_multiset(("2014", period, "001", *rest) for period, *rest in expected)


def test_annual_reports_are_required_until_filer_terminates(run):
    covers = [
        ("a", "2012", "7", "N"),
        ("a", "2014", "1", None),
        ("a", "2014", "2", "N"),
    ]
    covers += [
        ("b", "2012", "1", "Y"),
        ("b", "2014", "7", "N"),
        ("c", "2013", "7", "N"),
    ]
    assert run(
        "missing_annual_reports", filer=["filerid year period terminate", *covers]
    ) == to_multiset([("a", "2013", 0, "2012", "7"), ("a", "2014", 2, "2014", "2")])


def test_full_report_contribution_matches_at_most_one_late_notice(run):
    contributions = [
        ("10", "Ann", 500),
        ("10", "ann ", 500),
        ("3", "ANN", 500),
        ("6", "Ann", 500),
        ("11", "Ann", 400),
    ]
    dated_rows = [(*contribution, "20140501") for contribution in contributions]
    contribution_date = date(2014, 5, 1)
    assert run(
        "rereported_late_gifts",
        contrib=["period contributor contamt2 contdate2", *dated_rows],
    ) == to_multiset(
        [
            (1, 2, "001", "ANN", contribution_date, 500, 3, 2),
            (2, 2, "001", "ANN", contribution_date, 500, None, None),
            (5, 2, "001", "ANN", contribution_date, 400, None, None),
        ]
    )


def test_amendment_changes_compare_first_and_last_cover(run):
    covers = [
        ("1", "N", "Old", 1),
        ("1", "Y", "Passing", 2),
        ("1", "Y", "Old", 3, "555"),
        ("2", "N", "Other", 9),
    ]
    assert run(
        "amendment_changes", filer=["period ammend filername beginning phone", *covers]
    ) == to_multiset(
        [
            ("2014", "1", "001", 3, "beginning", "1.00", "3.00"),
            ("2014", "1", "001", 3, "phone", None, "555"),
        ]
    )


def test_filer_id_is_repaired_only_on_unique_match(run):
    payments = [("7", 1), ("7", 2), ("007 ", 4), ("007", 8), ("8", 16), ("9", 32)]
    assert run(
        "repair_filer_ids",
        filer=["filerid", ("007",), ("08",), ("008",)],
        expense=["filerid expamt", *payments],
    ) == to_multiset(
        [
            ("7", "007", 2, 3),
            ("007 ", "007", 1, 4),
            ("8", None, 1, 16),
            ("9", None, 1, 32),
        ]
    )
