"""Tests for parsing summary pages into matrices, building the annual summary and loading the warehouse."""

from __future__ import annotations

import html
import json
import re
from decimal import Decimal

import pytest
from pyspark.sql.functions import to_json

from tallyhouse.audits.balances import count_summary_arithmetic_errors
from tallyhouse.audits.queries import restated_summary_figures
from tallyhouse.plans import annual, queries, warehouse
from tallyhouse.plans.extract import extract_summaries, read_matrices
from tallyhouse.plans.merge import MatrixStore
from tallyhouse.sources import queries as source_queries
from tallyhouse.sources.code_lists import regular_cycles
from tallyhouse.sources.quarantine import read_quarantine
from tallyhouse.sources.summaries import SUMMARY_DIV_ID, parse_matrix_documents
from tallyhouse.sources.tables import read_table
from tallyhouse.statements import load_sql
from tests.support import to_multiset, files, rows, run_sql, read_stored_files, table

REGULAR_CYCLES = ["1", "2", "3", "4", "5", "6", "7", "10", "11"]
CODE_LISTS = json.dumps(
    {"report_cycles": [{"report_cycle_code": "1", "report_cycle_group": "PRIMARY"}]}
)


def page(*tables: str) -> str:
    return f"<table><tr><td>outside</table><div id='{SUMMARY_DIV_ID}'>{''.join(tables)}</div><table></table>"


def year_table(year: str) -> str:
    return f"<table><tr><td><span>Year</span></td><td><span>{year}</span></td></tr></table>"


def data_table(*lines: str) -> str:
    return (
        "<table><tr><td>Caption"
        + "".join("<tr><td>" + line.replace("|", "<td>") for line in lines)
        + "</table>"
    )


def parse_sample_page(body: str) -> dict | str:
    """Parse a sample archive page with regexes and return its matrices by year, or the rejection reason."""

    def extract_text(markup: str) -> str:
        return html.unescape(re.sub("<[^>]*>", "", markup)).strip()

    def parse_table(markup: str) -> list[list[str]]:
        return [
            re.findall("(?is)<t[dh][^>]*>(.*?)</t[dh]>", row)
            for row in re.findall("(?is)<tr>(.*?)</tr>", markup)
        ]

    div = re.search(f'(?s)<div id="{SUMMARY_DIV_ID}">(.*?)</div>', body)
    if not div:
        return "no_summary_div"
    tables = [
        parse_table(markup) for markup in re.findall("(?s)<table.*?</table>", div[1])
    ]
    if len(tables) % 2:
        return "odd_tables"
    if any("<span>" not in title[0][1] for title in tables[::2]):
        return "no_year"
    matrices = {}
    for title, (_, header, *lines) in zip(tables[::2], tables[1::2], strict=True):
        matrix = {}
        for label, *cells in ([extract_text(cell) for cell in line] for line in lines):
            pairs = zip(
                map(extract_text, header[1:]),
                [*cells, *[""] * len(header)],
                strict=False,
            )
            matrix.setdefault(
                label,
                {
                    heading: value or None
                    for heading, value in reversed(list(pairs))
                    if heading
                },
            )
        matrix.pop("", None)
        non_empty_columns = {
            heading
            for row in matrix.values()
            for heading, value in row.items()
            if value
        }
        matrices[extract_text(title[0][1])] = {
            label: {name: row[name] for name in non_empty_columns}
            for label, row in matrix.items()
        }
    return {year: matrix for year, matrix in matrices.items() if year}


def parse_json_or_none(body: str):
    try:
        return json.loads(body)
    except ValueError:
        return None


@pytest.fixture(scope="module")
def sample_pages(archive) -> dict:
    return {
        path: parse_sample_page(body)
        for path, body in read_stored_files(archive, "summary_pages").items()
    }


@pytest.fixture(scope="module")
def sample_matrices(sample_pages) -> dict:
    valid_pages = {
        path.removesuffix(".html"): years
        for path, years in sample_pages.items()
        if isinstance(years, dict)
    }
    return {
        (year, filer_id): matrix
        for filer_id, years in valid_pages.items()
        for year, matrix in years.items()
    }


def test_extracted_cells_match_reference_on_sample_archive(
    spark, archive, sample_matrices
):
    assert rows(queries.extract_summaries(spark, archive)) == to_multiset(
        (filer_id, year, label, heading, value)
        for (year, filer_id), matrix in sample_matrices.items()
        for label, row in matrix.items()
        for heading, value in row.items()
    )


def test_html_pages_and_json_documents_produce_same_summary(
    spark, archive, sample_matrices, tmp_path
):
    docs_df = files(
        spark,
        {
            f"{year}/{filer_id}.json": json.dumps(matrix)
            for (year, filer_id), matrix in sample_matrices.items()
        },
    )
    cycles = regular_cycles(read_table(spark, archive, "code_lists"))
    expected_df = annual.write_annual_summary(
        parse_matrix_documents(docs_df),
        read_table(spark, archive, "filer"),
        cycles,
        str(tmp_path),
    )
    assert rows(queries.pages_to_annual_summary(spark, archive)) == rows(expected_df)


def test_upsert_matches_reference_on_sample_archive(spark, archive, sample_matrices):
    docs = read_stored_files(archive, "summary_docs")
    existing = {
        tuple(path.removesuffix(".json").split("/")): parse_json_or_none(body)
        for path, body in docs.items()
    }
    expected = []
    for key, matrix in (existing | sample_matrices).items():
        action = (
            "kept"
            if key not in sample_matrices
            else "replaced" if key in existing else "added"
        )
        values = [
            value
            for row in (matrix or {}).values()
            for value in row.values()
            if value is not None
        ]
        expected.append(
            (
                *key,
                action,
                *((None, None) if matrix is None else (len(matrix), len(values))),
            )
        )
    assert rows(queries.upsert_summary_docs(spark, archive)) == to_multiset(expected)


def test_quarantine_matches_reference_on_sample_archive(
    spark, archive, sample_pages, tmp_path
):
    _, validation_results = run_sql(
        archive, load_sql("tallyhouse.sources", "export_verdicts")
    )
    expected = [
        ("export_files", path, reason) for path, reason in validation_results if reason
    ]
    expected += [
        ("summary_pages", path, reason)
        for path, reason in sample_pages.items()
        if isinstance(reason, str)
    ]
    for source in ("filing_fragments", "summary_docs"):
        expected += [
            (source, path, "bad_json")
            for path, body in read_stored_files(archive, source).items()
            if parse_json_or_none(body) is None
        ]
    assert rows(
        source_queries.quarantine_bad_inputs(spark, archive, str(tmp_path))
    ) == to_multiset(expected)
    bodies = rows(read_quarantine(spark, str(tmp_path)), "file_path body")
    assert bodies == to_multiset(
        (path, read_stored_files(archive, source)[path]) for source, path, _ in expected
    )


def test_cleans_messy_pages_and_quarantines_malformed_pages(spark, tmp_path):
    messy_table = data_table(
        "Cycle|B|A &amp; C||B|Empty",
        "<b>9</b>|&nbsp;1 |<table><tr><td>in<td>ner</table>|x|y",
        "|dropped|dropped|x|y|z",
        "1|2",
        "9|again|again|x|y|z",
    )
    # Synthetic pages, three of them deliberately malformed.
    pages = {
        "a.1.html": page(
            year_table("2014"),
            data_table("Cycle|Old", "1|1"),
            year_table(" "),
            messy_table,
            year_table("2014"),
            messy_table,
        ),
        "bare.html": page(
            year_table("2013"), "<table></table><div><table></table></div>"
        ),
        "none.html": "<p>Closed",
        "odd.html": page(year_table("2014")),
        "unmarked.html": page(
            year_table("2014"),
            messy_table,
            "<table><tr><td>Year<td>2013</table>",
            messy_table,
        ),
    }
    extract_summaries(files(spark, pages), str(tmp_path))
    matrices_df = read_matrices(spark, str(tmp_path)).withColumn(
        "matrix", to_json("matrix")
    )
    page_order_json = '{"9":{"B":"1","A & C":"inner"},"1":{"B":"2","A & C":null}}'
    assert rows(matrices_df) == to_multiset(
        [("2014", "a.1", page_order_json), ("2013", "bare", "{}")]
    )
    assert rows(
        read_quarantine(spark, str(tmp_path)), "file_path reason"
    ) == to_multiset(
        [
            ("none.html", "no_summary_div"),
            ("odd.html", "odd_tables"),
            ("unmarked.html", "no_year"),
        ]
    )


def test_latest_cycle_uses_lexicographic_order_and_prefers_regular_cycles(
    spark, tmp_path
):
    cases = {"2 10": "2", "1 10 11": "11", "1 9": "1", "8 9 12": "9"}
    docs = {
        f"2013/{labels}.json": json.dumps(
            dict.fromkeys([*labels.split(), "Totals:"], {})
        )
        for labels in [*cases, "12"]
    }
    # Synthetic documents that cannot be summarised.
    docs |= {
        "2013/cut.json": '{"1": {',
        "2013/flat.json": '{"Totals": 1}',
        "2013/untotalled.json": '{"1": {}}',
    }
    covers_df = table(
        spark,
        "filer",
        "year filerid filername city",
        ("2012", "2 10", "Old", "Here"),
        ("2012", "2 10", "New", None),
        ("2014", "1 9", "Late", None),
    )
    summary_df = annual.write_annual_summary(
        parse_matrix_documents(files(spark, docs)),
        covers_df,
        REGULAR_CYCLES,
        str(tmp_path),
        "2012",
    )
    assert rows(
        summary_df, "filer_id most_recent_cycle filer_name city"
    ) == to_multiset(
        (labels, cycle, "New" if labels == "2 10" else None, None)
        for labels, cycle in cases.items()
    )
    reasons = {
        "12": "no_cycle",
        "cut": "bad_json",
        "flat": "bad_json",
        "untotalled": "no_totals_row",
    }
    assert rows(
        read_quarantine(spark, str(tmp_path)), "file_path reason"
    ) == to_multiset((f"2013/{name}.json", reason) for name, reason in reasons.items())


def test_value_uses_first_total_and_falls_back_to_latest_cycle(spark):
    body = """{
        "1": {"Stock": 90, "Gone": 90},
        "2": {"Stock": 1234567890123456.78, "Gone": null, "In-Kind Note": "see $ annex"},
        "Totals:": {"Flow": "-$1,000.5", "Stock": null}, "Amended Totals": {"Flow": 7, "Stock": 7}
    }"""
    values_df = annual.total_or_latest(
        parse_matrix_documents(files(spark, {"2014/1.json": body})), REGULAR_CYCLES
    )
    assert rows(values_df, "measure origin amount note") == to_multiset(
        [
            ("flow", "total", Decimal("-1000.5"), None),
            ("stock", "latest", Decimal("1234567890123456.78"), None),
            ("gone", "latest", None, None),
            ("in-kind_note", "latest", None, "see $ annex"),
        ]
    )


def test_counts_arithmetic_errors(spark):
    headings = [
        "Amount Brought Forward From Last Report",
        "Total Monetary Contributions And Receipts",
    ]
    headings += ["Total Funds Available", "Total Expenditures", "Ending Cash Balance"]
    figures = {"1": [1, 2, 3, 1, 2], "2": [2, 2, "$1,004.00", 4, "pending"]}
    body = json.dumps(
        {
            label: dict(zip(headings, values, strict=True))
            for label, values in figures.items()
        }
    )
    errors_df = count_summary_arithmetic_errors(
        parse_matrix_documents(files(spark, {"2014/a.json": body}))
    )
    assert rows(errors_df) == to_multiset([("2014", "a", 3, 1, 1000)])


def test_upsert_replaces_document_without_leaving_stale_cells(spark, tmp_path):
    store = MatrixStore(spark, str(tmp_path))
    store.load(
        files(
            spark,
            {
                "2014/a.json": '{"old": {"X": 1}}',
                "2014/b.json": "{cut",
                "2013/a.json": "{}",
            },
        )
    )
    pages_df = files(
        spark,
        {
            "a.html": page(year_table("2014"), data_table("Cycle|Y", "1|2")),
            "b.html": "Closed",
        },
    )
    for _ in range(2):
        store.upsert(pages_df)
        assert rows(store.read()) == to_multiset(
            [
                ("2014", "a", '{"1":{"Y":"2"}}'),
                ("2014", "b", "{cut"),
                ("2013", "a", "{}"),
            ]
        )


def reference_figures(matrix: dict) -> dict:
    figures = {}
    for label, row in matrix.items():
        for heading, value in row.items():
            text = str(value).replace("$", "").replace(",", "")
            figure = (
                Decimal(text)
                if re.fullmatch(r"-?[0-9]+(\.[0-9]{1,2})?", text)
                else None
            )
            figures.setdefault((label, heading.lower().replace(" ", "_")), figure)
    return figures


def test_restated_figures_match_reference_on_sample_archive(
    spark, archive, sample_matrices
):
    expected = []
    for path, body in read_stored_files(archive, "summary_docs").items():
        key = tuple(path.removesuffix(".json").split("/"))
        if parse_json_or_none(body) is None or key not in sample_matrices:
            continue
        before = reference_figures(json.loads(body))
        after = reference_figures(sample_matrices[key])
        for cell in before | after:
            old, new = before.get(cell), after.get(cell)
            if old != new:
                change = (
                    "added"
                    if old is None
                    else "withdrawn" if new is None else "restated"
                )
                expected.append(
                    (
                        *key,
                        *cell,
                        change,
                        old,
                        new,
                        new - old if change == "restated" else None,
                    )
                )
    assert rows(restated_summary_figures(spark, archive)) == to_multiset(expected) != {}
