"""Tests for portal page parsing, download planning and data dictionary parsing."""

from __future__ import annotations

import html
import json
import re

import pytest

from tallyhouse.audits.fields import detect_schema_drift
from tallyhouse.plans.describe import describe_exports
from tallyhouse.plans.download import plan_export_downloads, plan_summary_downloads
from tallyhouse.sources.files import get_file_sizes
from tallyhouse.sources.portal import parse_bucket_links, build_file_manifest
from tallyhouse.sources.queries import extract_bucket_links, extract_file_manifest
from tests.support import to_multiset, files, create_df, rows, read_stored_rows, table

# Synthetic portal pages.
INDEX_PAGE = """
<td class=listText><a href="b1?x&amp;y">2014_1</a></td>
<div id="pt-portlet-content-17448"><table><tr>
  <td class="listText"><a href="b1?x&amp;y">2014_1</a><a href="all">more...</a><a href="b1?x&y"></a>
  <td class="listText"><a href="b1?x&y">2014_1_b</a><a>2014_2</a><a href="unsaved">2014_3</a><a href="b2">2014_4</a>
  <td class="listText"><b><a href="b1?x&y">2014_5</a></b>
</table></div>
"""
MAINTENANCE_PAGE = """
<table><tr><td class="listText"><a href="b2">1908_1</a></table>
<div id="pt-portlet-content-17448">Closed<!-- <table> --><script>if (1 < 2) show("<table>")</script></div>
"""
BUCKET_PAGE = """
<span class="listSubtitle"><a>Back</a></span>
<TABLE id=outerTable><tr><td><span class="listSubtitle">
  <a onclick="open('f1'); track(1)"> Filer.txt&nbsp; 12KB extra</a><a onclick="open('f1')">Filer.txt 12KB</a>
  <a onclick="open('f2')">Debt.txt</a><a onclick="open('f3'">Receipt.txt</a><a onclick="open('f4')">Expense.txt</a>
  <a onclick="open('f5')">Contrib.txt</a><a>readme.txt</a><a onclick="return false"></a>
</span></TABLE>
"""


@pytest.fixture
def responses(spark):
    pages = [
        ("i", "index", INDEX_PAGE),
        ("closed", "index", MAINTENANCE_PAGE),
        ("lost", "index", None),
        ("b1?x&y", "bucket", BUCKET_PAGE),
        ("b2", "bucket", ""),
    ]
    sizes = [("f1", 2), ("f2", 6), ("f3", None), ("f4", 1)]
    records = [(*page, None, "s") for page in pages] + [
        (url, "file", None, size, "s") for url, size in sizes
    ]
    return table(spark, "portal_responses", "url kind body remote_size site", *records)


def test_manifest_lists_files_and_broken_links(responses):
    links = [
        ("2014_1", "b1?x&y"),
        ("2014_1_b", "b1?x&y"),
        ("2014_2", ""),
        ("2014_3", "unsaved"),
        ("2014_4", "b2"),
    ]
    assert rows(parse_bucket_links(responses)) == to_multiset(
        ("s", *link) for link in links
    )
    file_entries = [("Filer.txt", "12KB", "f1")] * 2 + [
        ("Debt.txt", None, "f2"),
        ("Receipt.txt", None, "f3"),
        ("Expense.txt", None, "f4"),
    ]
    file_entries += [("Contrib.txt", None, "f5"), ("readme.txt", None, None)]
    link_errors = [
        ("2014_1_b", "bad_label"),
        ("2014_2", "no_page"),
        ("2014_3", "no_page"),
    ]
    assert rows(build_file_manifest(responses)) == to_multiset(
        [
            *(("s", "2014_1", "2014", "1", *entry, None) for entry in file_entries),
            ("s", "2014_1", "2014", "1", None, None, None, "bad_onclick"),
            *(("s", label, *[None] * 5, error) for label, error in link_errors),
        ]
    )


def test_manifest_matches_reference_on_sample_archive(spark, archive):
    pages_by_url = {
        row["url"]: row
        for row in read_stored_rows(archive, "portal_responses")
        if row["body"] is not None
    }
    buckets = {
        (row["site"], label, html.unescape(href))
        for row in pages_by_url.values()
        if row["kind"] == "index" and re.search(r'17448">\s*<table', row["body"])
        for href, label in re.findall(
            '<td class="listText"><a(?: href="(.*?)")?>(.*?)</a>', row["body"]
        )
        if label not in ("", "more...")
    }
    assert rows(extract_bucket_links(spark, archive)) == to_multiset(buckets)
    expected = []
    for site, label, href in buckets:
        if label.count("_") != 1 or href not in pages_by_url:
            expected.append(
                (
                    site,
                    label,
                    *[None] * 5,
                    "no_page" if label.count("_") == 1 else "bad_label",
                )
            )
            continue
        listing = html.unescape(pages_by_url[href]["body"].partition("outerTable")[2])
        for onclick, text in re.findall(
            '"listSubtitle"><a href="#"(?: onclick="(.*?)")?>(.*?)</a>', listing
        ):
            url = onclick.split("'")[1] if "(" in onclick else None
            error = "bad_onclick" if onclick and not url else None
            expected.append(
                (
                    site,
                    label,
                    *label.split("_"),
                    *[*text.split(), None, None][:2],
                    url,
                    error,
                )
            )
    assert rows(extract_file_manifest(spark, archive)) == to_multiset(expected)


@pytest.mark.parametrize(
    ("force", "unchanged"), [(False, "cached"), (True, "fetch_forced")]
)
def test_files_are_fetched_if_new_changed_or_forced(
    spark, responses, tmp_path, force, unchanged
):
    bodies = {
        "Filer.txt": "é",
        "Debt.txt": "12345",
        "Receipt.txt": "1",
        "expense.txt": "1",
        "Contrib.txt": "",
    }
    local_sizes_df = get_file_sizes(
        files(spark, {f"s/2014/1/{name}": body for name, body in bodies.items()})
    )
    actions = {
        "f1": unchanged,
        "f2": "fetch_changed",
        "f3": "fetch_changed",
        "f4": "fetch_new",
        "f5": unchanged,
    }
    assert rows(
        plan_export_downloads(responses, local_sizes_df, str(tmp_path), force),
        "url action",
    ) == to_multiset(actions.items())
    to_fetch_df = spark.read.parquet(f"{tmp_path}/exports_to_fetch")
    assert rows(to_fetch_df, "url") == to_multiset(
        (url,) for url, action in actions.items() if action != "cached"
    )
    assert spark.read.parquet(f"{tmp_path}/link_errors").count() == 4


def test_filer_ids_are_form_encoded(spark, responses, tmp_path):
    local_sizes_df = get_file_sizes(files(spark, {"0&1 .html": ""}))
    plan_df = plan_summary_downloads(
        create_df(spark, "filer_id", [("0&1 ",)]),
        responses,
        local_sizes_df,
        str(tmp_path),
        summary_url="q=",
    )
    assert rows(plan_df) == to_multiset(
        [("0&1 ", "q=0%261+", "0&1 .html", 0, 0, "cached")]
    )


def test_parses_data_dictionaries_into_ordered_nested_catalog(spark, tmp_path):
    # Synthetic data dictionary with malformed lines.
    lines = [
        "Guide",
        "-----",
        "prose",
        " Debt ",
        "--",
        "ZED\tMONEY owed",
        "FILER_ID DATE",
        "---",
        "EYEAR  INTEGER",
        " \t",
    ]
    body = "\r\n".join(
        [*lines, "Empty", "-", "", "Debt", "-", "FILERID MONEY", "ZED INT", "a int"]
    )
    fields_df = describe_exports(
        files(spark, {"s/2014/1/readme.txt": body, "s/2014/2/README.TXT": body}),
        str(tmp_path),
    )
    assert rows(fields_df, "table_no field_no name bad_line") == to_multiset(
        [
            (1, 1, "ZED", None),
            (1, 2, None, "FILER_ID DATE"),
            (1, 3, None, "---"),
            (1, 4, "EYEAR", None),
        ]
        + [(3, 1, "FILERID", None), (3, 2, "ZED", None), (3, 3, None, "a int")]
    )
    (site,) = (
        json.loads(line)
        for path in (tmp_path / "catalog").glob("part-*")
        for line in path.read_text().splitlines()
    )
    first_table, second_table = site["catalog"]["2014"]["1"]
    assert first_table["columns"][0] == {
        "name": "ZED",
        "sql_type": "MONEY",
        "dtype": "float64",
    }
    assert [
        [column["name"] for column in entry["columns"]]
        for entry in (first_table, second_table)
    ] == [["ZED", "EYEAR"], ["FILERID", "ZED"]]
    assert spark.read.parquet(f"{tmp_path}/malformed_lines").count() == 3

    drift = rows(detect_schema_drift(fields_df), "name drift found_position")
    assert {row for row in drift if row[1] != "missing"} == {
        ("ZED", "added", 1),
        ("EYEAR", "moved", 4),
        ("FILERID", "retyped", 1),
    }
    assert drift.total() == 81
