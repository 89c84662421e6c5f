"""Empty-input handling for jobs that iterate, train models or read back their own output."""

from __future__ import annotations

import pytest

from tallyhouse.cli import discover_queries

QUERIES = discover_queries()


@pytest.mark.parametrize(
    "name",
    [
        "extract_summaries",
        "load_summary_table",
        "landing_to_warehouse",
        "publish_filer_json",
        "pivot_annual_summary",
        "transfer_paths",
        "affiliated_filers",
        "segment_filers",
        "predict_donor_return",
        "stream_filer_profiles",
    ],
)
def test_empty_input_returns_no_rows(spark, empty_archive, name):
    assert QUERIES[name](spark, empty_archive).collect() == []


def test_column_profile_includes_empty_tables(spark, empty_archive):
    profile = QUERIES["column_profile"](spark, empty_archive).collect()
    assert len(profile) == 80 and {
        (row.records, row.distinct_values, row.max_length) for row in profile
    } == {(0, 0, None)}
