"""Tests for Python worker memory use, serialization and call counts in page parsing. All pages are synthetic."""

from __future__ import annotations

import os
import resource
import uuid
from collections import Counter

from pyspark.sql.functions import col, concat, format_string, lit, md5, repeat

from tallyhouse.plans.extract import parse_and_quarantine_pages
from tallyhouse.sources import markup, summaries
from tallyhouse.sources.quarantine import quarantine, read_quarantine
from tests.support import to_multiset, files, rows

PAGE_PREFIX = f'<div id="{summaries.SUMMARY_DIV_ID}"><table><tr><td><td><span>2014</span></table><table><tr><td>'


def test_worker_peak_memory_is_stable_at_ten_times_the_page_count(
    spark, monkeypatch, tmp_path
):
    original_parse = markup._parse

    def measure_peak_memory(page_count: int) -> int:
        samples_dir = tmp_path / f"peaks-{page_count}"
        samples_dir.mkdir()

        def record_rss_and_parse(page):
            (
                samples_dir / str(resource.getrusage(resource.RUSAGE_SELF).ru_maxrss)
            ).touch()
            return original_parse(page)

        monkeypatch.setattr(markup, "_parse", record_rss_and_parse)
        # Changing the environment forces new Python workers, so earlier jobs do not affect peak RSS.
        monkeypatch.setitem(
            spark.sparkContext.environment, "WORKER_POOL", uuid.uuid4().hex
        )
        body = concat(
            lit(f"{PAGE_PREFIX}Figures</table>"),
            repeat(md5(col("id").cast("string")), 300),
        )
        pages_df = spark.range(page_count, numPartitions=1).select(
            format_string("%d.html", "id"), body
        )
        parsed_df = parse_and_quarantine_pages(
            pages_df.toDF("file_path", "body"), str(tmp_path / "out")
        )
        assert (
            parsed_df.filter(
                "reason IS NULL AND tables[1].rows[0][0] = 'Figures'"
            ).count()
            == page_count
        )
        return max(int(sample.name) for sample in samples_dir.iterdir())

    assert measure_peak_memory(6_000) < 1.2 * measure_peak_memory(600)


def test_cell_values_round_trip_through_worker_unchanged(spark):
    cells = [
        "",
        "null",
        '"a\\n" \\u0041',
        "a\0\x1f\n b",
        "\N{BYTE ORDER MARK}é😀",
        "007",
        "x" * 20_000_001,
    ]
    parsed = summaries.parse_pages(
        files(spark, {"1.html": PAGE_PREFIX + "<td>".join(cells)})
    ).first()
    assert [(table.title, table.rows) for table in parsed.tables] == [
        ("2014", [["", "2014"]]),
        (None, [cells]),
    ]


def test_validation_parses_each_page_once_in_a_single_worker(
    spark, monkeypatch, tmp_path
):
    original_parse = markup._parse
    call_log_path = tmp_path / "calls"

    def log_pid_and_parse(page):
        with call_log_path.open("a") as log:
            print(os.getpid(), file=log)
        return original_parse(page)

    monkeypatch.setattr(markup, "_parse", log_pid_and_parse)
    pages_df = files(
        spark,
        {
            "1.html": PAGE_PREFIX,
            "2.html": "<p>",
            "3.html": PAGE_PREFIX + "</table><table>",
        },
    ).coalesce(1)
    quarantine(
        summaries.get_rejected_pages(summaries.parse_pages(pages_df)),
        str(tmp_path),
        "summary_pages",
    )
    quarantined = rows(read_quarantine(spark, str(tmp_path)), "file_path reason")
    assert quarantined == to_multiset(
        [("2.html", "no_summary_div"), ("3.html", "odd_tables")]
    )
    assert list(Counter(call_log_path.read_text().split()).values()) == [3]
