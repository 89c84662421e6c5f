"""Read amplification when processing a delivery into CSV tables. All test files are synthetic."""

from __future__ import annotations

import json

from tallyhouse.plans.consolidate import consolidate, list_finished_outputs
from tallyhouse.plans.merge import upsert_filings
from tallyhouse.schemas import ITEMISED_TYPES
from tallyhouse.sources.exports import parse_exports
from tallyhouse.sources.quarantine import read_quarantine
from tests.support import to_multiset, files, measured, rows
from tests.test_exports import HEADER, receipt


def test_rejected_files_are_quarantined_without_reading_accepted_records(
    spark, tmp_path
):
    inputs = {
        f"s/2014/1/receipt{i}.txt": HEADER + f"{receipt()}\n" * 500 for i in range(40)
    }
    malformed_files = dict.fromkeys(list(inputs)[::2], HEADER + receipt(amount="five"))
    with measured(spark) as stages:
        upsert_filings(
            parse_exports(files(spark, inputs | malformed_files).coalesce(1)),
            str(tmp_path),
        )
    assert rows(read_quarantine(spark, str(tmp_path)), "file_path body") == to_multiset(
        malformed_files.items()
    )
    # Expect two passes: one to detect oversized reports and one to serialize the arrays.
    assert sum(stage.rows_read for stage in stages) < 2.5 * 20 * 500


def test_forced_consolidation_reads_each_parsed_record_about_once(spark, tmp_path):
    body = json.dumps([{"FILERID": "001"}] * 4_500)
    fragments = {
        f"{filing_type}/2014/1/001.json": body for filing_type in ITEMISED_TYPES
    } | {"debt/2014/2/001.json": "[{"}
    with measured(spark) as stages:
        consolidate(files(spark, fragments).coalesce(1), str(tmp_path), force=True)
    assert list_finished_outputs(spark, str(tmp_path)) == [
        (filing_type, "2014", "1") for filing_type in sorted(ITEMISED_TYPES)
    ]
    assert rows(read_quarantine(spark, str(tmp_path)), "file_path") == to_multiset(
        [("debt/2014/2/001.json",)]
    )
    assert sum(stage.rows_read for stage in stages) < 1.5 * 4_500 * len(ITEMISED_TYPES)
