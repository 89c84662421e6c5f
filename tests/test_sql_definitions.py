"""Tests that each query with a SQL definition returns exactly the same rows as that SQL."""

from __future__ import annotations

import re
from importlib import resources

import pytest

from tallyhouse.cli import discover_queries
from tallyhouse.statements import load_sql
from tests.support import assert_matches_sql, settings

QUERIES = discover_queries()
FILING_TABLE_PATTERN = re.compile(r"FROM (filer|contrib|receipt|expense|debt)\b")


def get_query_package(name: str) -> str:
    return QUERIES[name].__module__.rpartition(".")[0]


QUERIES_WITH_SQL = [
    name
    for name in QUERIES
    if (resources.files(get_query_package(name)) / "sql" / f"{name}.sql").is_file()
]
FILING_QUERIES = [
    name
    for name in QUERIES_WITH_SQL
    if FILING_TABLE_PATTERN.search(load_sql(get_query_package(name), name))
]
# The edge-case dataset has too few filers and donors to exercise these queries properly.
LARGE_SAMPLE_QUERIES = [
    "annual_summary",
    "pivot_annual_summary",
    "load_summary_table",
    "reconcile_annual_totals",
    "export_changes",
    "expense_outliers",
    "top_donors",
    "top_payees",
    "transfer_paths",
    "circular_transfers",
    "cogiving_sets",
    "affiliated_filers",
]


def assert_query_matches_sql(spark, data_dir: str, name: str) -> None:
    assert_matches_sql(
        QUERIES[name](spark, data_dir),
        data_dir,
        load_sql(get_query_package(name), name),
    )


@pytest.mark.parametrize(
    "name",
    [
        name
        for name in QUERIES_WITH_SQL
        if name not in FILING_QUERIES or name in LARGE_SAMPLE_QUERIES
    ],
)
def test_query_matches_sql_on_sample_archive(spark, archive, name):
    assert_query_matches_sql(spark, archive, name)


@pytest.mark.parametrize("name", FILING_QUERIES)
def test_query_matches_sql_on_edge_cases(spark, odd_archive, name):
    assert_query_matches_sql(spark, odd_archive, name)


@pytest.mark.parametrize(
    "name",
    [
        "cross_party_donors",
        "expense_outliers",
        "filer_profile_history",
        "race_standings",
        "donor_overlap",
    ],
)
def test_query_matches_sql_when_skewed_groups_are_split(
    spark, archive, everything_is_hot, name
):
    assert_query_matches_sql(spark, archive, name)


@pytest.mark.parametrize("name", ["daily_cash_flow", "stream_weekly_fundraising"])
def test_results_are_independent_of_session_time_zone(spark, tiny_archive, name):
    with settings(spark, {"spark.sql.session.timeZone": "Pacific/Apia"}):
        assert_query_matches_sql(spark, tiny_archive, name)
