"""Tests for the annual summary with measures other than the default seven, read back with the stdlib CSV reader."""

from __future__ import annotations

import csv
import json
from decimal import Decimal
from pathlib import Path

from tallyhouse.cli import main
from tallyhouse.plans import pivot
from tallyhouse.plans.annual import PROFILE_FIELDS
from tallyhouse.sources.quarantine import read_quarantine
from tallyhouse.sources.summaries import parse_matrix_documents
from tests.support import to_multiset, files, rows, table, write_files
from tests.test_summaries import CODE_LISTS, REGULAR_CYCLES

TRAILING_COLUMNS = ["most_recent_cycle", *PROFILE_FIELDS]


def matrix(values: dict) -> str:
    return json.dumps({"1": values, "Totals:": {}})


def read_yearly_tables(folder: Path) -> dict[str, list[list[str]]]:
    """Return the header and sorted records of each year partition, excluding the columns after the measures."""
    tables_by_partition = {}
    for path in folder.glob("annual_summary/*/part-*.csv"):
        with path.open(newline="") as file:
            header, *records = csv.reader(file)
        assert (
            header[-len(TRAILING_COLUMNS) :] == TRAILING_COLUMNS
            and path.parent.name not in tables_by_partition
        )
        tables_by_partition[path.parent.name] = [
            row[: -len(TRAILING_COLUMNS)] for row in (header, *sorted(records))
        ]
    return tables_by_partition


def test_schema_is_derived_per_year_from_valid_documents(spark, tmp_path):
    # Synthetic documents with edge-case column headers. The last two are rejected.
    docs = {
        "2013/a.json": matrix(
            {
                "Year": "$1,200.5",
                "YEAR": 9,
                "É": "see annex",
                'a.b `c`,\n"d"': None,
                "City": 2,
            }
        ),
        "2013/b.json": matrix({"Z": -3, "Filer Id": 4, "": 1}),
        "20:14/a.json": matrix({f"m{number:03}": number for number in range(600)}),
        "2015/a.json": matrix({}),
        "2013/untotalled.json": '{"1": {"Never": 1}}',
        "2016/cut.json": "{",
    }
    filers_df = table(spark, "filer", "filerid city zipcode", ("a", "Here", "01234"))
    pivot.write_wide_summary(
        parse_matrix_documents(files(spark, docs)),
        filers_df,
        REGULAR_CYCLES,
        str(tmp_path),
    )
    assert read_yearly_tables(tmp_path) == {
        "year=2013": [
            ["filer_id", 'a.b_`c`,\n"d"', "year", "z", "é"],
            ["a", "", "1200.50", "", "see annex"],
            ["b", "", "", "-3.00", ""],
        ],
        "year=20%3A14": [
            ["filer_id", *(f"m{n:03}" for n in range(600))],
            ["a", *(f"{n}.00" for n in range(600))],
        ],
        "year=2015": [["filer_id"], ["a"]],
    }
    assert rows(read_quarantine(spark, str(tmp_path)), "reason") == to_multiset(
        [("no_totals_row",), ("bad_json",)]
    )

    cells_df = pivot.read_wide_summary(spark, f"{tmp_path}/annual_summary").filter(
        "filer_id = 'a'"
    )
    assert rows(cells_df, "year") == {("2013",): 17, ("20:14",): 613, ("2015",): 13}
    non_null_df = cells_df.filter(
        "year = '2013' AND (amount IS NOT NULL OR text_value IS NOT NULL)"
    )
    assert rows(non_null_df, "column_no column_name amount text_value") == to_multiset(
        [
            (3, "year", Decimal("1200.5"), None),
            (5, "é", None, "see annex"),
            (6, "most_recent_cycle", None, "1"),
            (11, "city", None, "Here"),
            (14, "zipcode", None, "01234"),
        ]
    )


def test_measures_option_selects_columns_and_rerun_removes_stale_rows(spark, tmp_path):
    def run_transform(docs: dict[str, str], measures: str) -> dict:
        root = write_files(
            tmp_path, {**docs, "codes.json": CODE_LISTS, "tables/filer/2014/1.csv": ""}
        )
        input_paths = (
            f"{root}/{name}" for name in ("matrices", "tables", "codes.json")
        )
        main(["transform", "summaries", *input_paths, root, "--measures", measures])
        return read_yearly_tables(tmp_path)

    docs = {
        "matrices/2013/a.json": matrix({"A": 1, "B": 2}),
        "matrices/2014/a.json": matrix({"C": 3}),
    }
    assert run_transform(docs, "all") == {
        "year=2013": [["filer_id", "a", "b"], ["a", "1.00", "2.00"]],
        "year=2014": [["filer_id", "c"], ["a", "3.00"]],
    }
    assert run_transform({"matrices/2014/a.json": "{"}, "c,b") == {
        "year=2013": [["filer_id", "c", "b"], ["a", "", "2.00"]],
        "year=2014": [["filer_id"]],
    }
