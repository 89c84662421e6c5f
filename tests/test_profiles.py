"""Tests that all pipelines from raw cover files to the annual summary pick the same cover. All files are synthetic."""

from __future__ import annotations

import random
import re

from tallyhouse.cli import main
from tallyhouse.plans import annual, queries, warehouse
from tallyhouse.plans.end_to_end import pages_to_summary
from tallyhouse.schemas import FILING_FIELDS
from tallyhouse.sources.quarantine import read_quarantine
from tallyhouse.sources.tables import read_table
from tallyhouse.statements import load_sql
from tests.support import to_multiset, rows, run_sql, settings, table, write_files
from tests.test_summaries import (
    CODE_LISTS,
    REGULAR_CYCLES,
    data_table,
    page,
    year_table,
)

FULL_PAGE = page(
    year_table("2012"),
    data_table("|".join(["Cycle", *annual.MEASURES]), "1" + "|5" * 7, "Totals:"),
)
MANY_SMALL_TASKS_CONF = {
    "spark.sql.shuffle.partitions": "13",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.files.maxPartitionBytes": "20000",
}


def cover_file(*covers: tuple[str, str]) -> str:
    return "header\n" + "".join(f"{filerid},,,,,,{name}\n" for filerid, name in covers)


def filing_sort_key(period: str, path: str, record_no: int) -> tuple:
    return (
        int(period) if re.fullmatch("[0-9]{1,9}", period) else -1,
        period,
        path,
        record_no,
    )


def test_unloadable_profile_does_not_fall_back_to_earlier_version(spark, tmp_path):
    bodies = {
        "landing/2014/1/filer.txt": cover_file(
            ("long", "fits"), ("blank", "named"), ("cut", "sound")
        ),
        "landing/2014/2/filer.txt": cover_file(("long", "x" * 115), ("blank", "")),
        "landing/2014/3/filer.txt": cover_file(("cut", '"cut off')),
        "landing/2014/3/debt.txt": '"cut off',
        "pages/closed.html": "<p>Closed",
        "pages/untotalled.html": FULL_PAGE.replace("Totals:", ""),
        "codes.json": CODE_LISTS,
    }
    bodies |= {
        f"pages/{name}.html": FULL_PAGE for name in ("long", "blank", "cut", "none")
    }
    root = write_files(tmp_path, bodies)
    main(
        [
            "run",
            "warehouse",
            f"{root}/landing",
            f"{root}/pages",
            f"{root}/codes.json",
            f"{root}/out",
        ]
    )
    loaded_df = warehouse.summary_table(spark, f"{root}/out").read()
    assert rows(loaded_df, "filer_id filer_name") == to_multiset(
        [("blank", None), ("cut", "sound"), ("none", None)]
    )
    rejected_df = spark.read.parquet(f"{root}/out/unloadable_summaries")
    assert rows(rejected_df, "filer_id field rule") == {
        ("long", "filer_name", "max_length_114"): 1
    }
    assert rows(
        read_quarantine(spark, f"{root}/out"), "file_path reason"
    ) == to_multiset(
        [
            ("2014/3/filer.txt", "unclosed_quote"),
            ("closed.html", "no_summary_div"),
            ("2012/untotalled.json", "no_totals_row"),
        ]
    )


def test_warehouse_profiles_match_reference_cover_order_on_sample_archive(
    spark, archive, tmp_path
):
    covers_sql = f"({load_sql('tallyhouse.sources', 'export_records')}) WHERE filing_type = 'filer' AND year = '2014'"
    _, records = run_sql(
        archive, f"SELECT period, file_path, record_no, f FROM {covers_sql}"
    )
    columns = FILING_FIELDS["filer"][:17]
    sorted_rows = [
        (*fields, *[None] * 17)[:17]
        for *_, fields in sorted(records, key=lambda row: filing_sort_key(*row[:3]))
    ]
    covers_df = table(spark, "filer", " ".join(columns), *sorted_rows)
    pages_to_summary(
        read_table(spark, archive, "summary_pages"),
        covers_df,
        REGULAR_CYCLES,
        str(tmp_path),
    )
    expected_df = warehouse.load_summary_table(
        spark, f"{tmp_path}/annual_summary", str(tmp_path)
    )
    assert not expected_df.filter("filer_name IS NOT NULL").isEmpty()
    assert rows(queries.landing_to_warehouse(spark, archive)) == rows(expected_df)
