"""Tests that tasks process documents in small batches to bound Python memory use. All files are synthetic."""

from __future__ import annotations

import sys
from collections.abc import Callable
from decimal import Decimal

import pytest

from tallyhouse.functions import decoding
from tallyhouse.plans import end_to_end, plain
from tallyhouse.plans.annual import MEASURES
from tallyhouse.sources import markup, summaries
from tallyhouse.sources.exports import parse_exports
from tests.support import to_multiset, files, create_df, rows

PAGE_COUNT = 600


def with_object_limit(func: Callable, max_objects: int) -> Callable:
    """Wrap `func` to raise MemoryError if allocated blocks grow by more than `max_objects` after the first call."""
    baseline = []

    def wrapper(document):
        allocated_blocks = sys.getallocatedblocks()
        baseline[:] = baseline or [allocated_blocks]
        if allocated_blocks - baseline[0] > max_objects:
            raise MemoryError("The results of earlier documents are piling up.")
        return func(document)

    return wrapper


@pytest.fixture
def many_pages(spark, monkeypatch):
    """Return one partition of pages with ten times more cells than the object limit. The last page has no summary."""
    monkeypatch.setattr(markup, "_parse", with_object_limit(markup._parse, 36_000))
    figures = (
        "<tr><td>Figures<tr><td>Cycle<td>"
        + "<td>".join(MEASURES)
        + "<tr><td>1"
        + "<td>$12.50" * 600
    )
    figures += "<tr><td>Totals:" + "<td>$12.50" * len(MEASURES)
    page = f'<div id="{summaries.SUMMARY_DIV_ID}"><table><tr><td><td><span>2014</span></table><table>{figures}</table>'
    return files(
        spark, {f"{n}.html": page for n in range(PAGE_COUNT)} | {"blank.html": "<p>"}
    ).coalesce(1)


def test_publishing_parses_pages_in_batches(many_pages, tmp_path):
    plain.publish_summaries(many_pages, str(tmp_path))
    assert {path.stem for path in tmp_path.glob("summaries/2014/*.json")} == set(
        map(str, range(PAGE_COUNT))
    )


def test_warehouse_load_parses_pages_in_batches(spark, many_pages, tmp_path):
    exports = parse_exports(
        files(spark, {"site/2014/1/filer.txt": "header\n0,2014,1\n"})
    )
    loaded_df = end_to_end.landing_to_warehouse(
        exports, many_pages, ["1"], str(tmp_path)
    )
    assert rows(loaded_df, "filer_id total_expenditures") == to_multiset(
        (str(n), Decimal("12.50")) for n in range(PAGE_COUNT)
    )


def test_files_are_decoded_in_batches(spark, monkeypatch):
    monkeypatch.setattr(
        decoding, "page_codec", with_object_limit(lambda content: None, 3_000)
    )
    texts = [f"{n:é>200}" for n in range(9_000)] + ["", "long" * 100_000, "last"]
    encoded_df = create_df(
        spark,
        "id content",
        [(n, text.encode("utf-16")) for n, text in enumerate(texts)],
    )
    assert rows(
        decoding.decode_files(encoded_df.coalesce(1), "utf-16", html=True), "id body"
    ) == to_multiset(enumerate(texts))


def test_validation_parses_pages_in_batches(many_pages):
    rejected_df = summaries.get_rejected_pages(summaries.parse_pages(many_pages))
    assert rows(rejected_df, "file_path reason body") == to_multiset(
        [("blank.html", "no_summary_div", "<p>")]
    )
