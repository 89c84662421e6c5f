"""End-to-end CLI tests, from input files to published results."""

from __future__ import annotations

import json
from pathlib import Path

import pytest

from tallyhouse.cli import main
from tallyhouse.plans import queries
from tallyhouse.plans.merge import FilingStore
from tallyhouse.plans.warehouse import summary_table
from tallyhouse.statements import load_sql
from tests.support import (
    assert_matches_sql,
    to_multiset,
    rows,
    run_sql,
    read_stored_rows,
    read_stored_files,
    write_files,
)


@pytest.fixture(scope="module")
def disk(spark, tiny_archive, tmp_path_factory) -> Path:
    """Stage the tiny archive's files, processing exports stepwise into ``steps`` and end to end into ``at_once``."""
    root = tmp_path_factory.mktemp("disk")
    write_files(root / "landing", read_stored_files(tiny_archive, "export_files"))
    write_files(root / "pages", read_stored_files(tiny_archive, "summary_pages"))
    code_lists = {
        row["list_name"]: json.loads(row["body"])
        for row in read_stored_rows(tiny_archive, "code_lists")
    }
    write_files(root, {"codes.json": json.dumps(code_lists, indent=1)})
    main(["extract", "exports", f"{root}/landing", f"{root}/steps"])
    main(["transform", "exports", f"{root}/steps/fragments", f"{root}/steps"])
    main(["run", "exports", f"{root}/landing", f"{root}/at_once"])
    return root


def read_csv_lines(data_dir: Path) -> list[tuple[str, str]]:
    paths = data_dir.rglob("part-*")
    return sorted(
        (str(path.parent.relative_to(data_dir)), line)
        for path in paths
        for line in path.read_text().splitlines()
    )


def test_run_exports_matches_individual_steps(disk):
    main(["aggregate", "exports", f"{disk}/steps/tables", f"{disk}/steps"])
    assert len(list((disk / "steps/reports").glob("*/year=*"))) >= 13
    for output in ("tables", "reports"):
        assert read_csv_lines(disk / "steps" / output) == read_csv_lines(
            disk / "at_once" / output
        )


def test_run_summaries_matches_individual_steps_and_output_loads(spark, disk):
    profile_args = [f"{disk}/steps/tables", f"{disk}/codes.json"]
    main(["extract", "summaries", f"{disk}/pages", f"{disk}/steps"])
    main(
        [
            "transform",
            "summaries",
            f"{disk}/steps/matrices",
            *profile_args,
            f"{disk}/steps",
            "--profile-year",
            "2015",
        ]
    )
    profile_args[0] = f"{disk}/at_once/tables"
    main(
        [
            "run",
            "summaries",
            f"{disk}/pages",
            *profile_args,
            f"{disk}/at_once",
            "--profile-year",
            "2015",
        ]
    )
    assert read_csv_lines(disk / "steps/annual_summary") == read_csv_lines(
        disk / "at_once/annual_summary"
    )
    main(["load", "summaries", f"{disk}/steps/annual_summary", f"{disk}/warehouse"])
    assert (
        not summary_table(spark, f"{disk}/warehouse")
        .read()
        .filter("filer_name IS NOT NULL")
        .isEmpty()
    )


def test_download_plans_match_for_directory_and_table_inputs(spark, tiny_archive, disk):
    responses_path = f"{tiny_archive}/portal_responses.parquet"
    main(
        [
            "download",
            "exports",
            responses_path,
            f"{disk}/landing",
            f"{disk}/steps",
            "--force",
        ]
    )
    main(
        [
            "download",
            "summaries",
            responses_path,
            f"{disk}/landing",
            f"{disk}/pages",
            f"{disk}/steps",
        ]
    )
    exports_df, pages_df = (
        spark.read.parquet(f"{disk}/steps/{name}")
        for name in ("exports_to_fetch", "pages_to_fetch")
    )
    assert rows(exports_df.drop("action")) == rows(
        queries.plan_export_downloads(spark, tiny_archive).drop("action")
    )
    assert rows(pages_df) == rows(
        queries.plan_summary_downloads(spark, tiny_archive).filter("action <> 'cached'")
    )


def test_catalog_describe_validate_and_watch_commands(spark, tiny_archive, disk):
    main(["catalog", "exports", f"{disk}/landing", f"{disk}/steps"])
    landed_files_df = spark.read.parquet(f"{disk}/steps/landed_files")
    assert_matches_sql(
        landed_files_df,
        tiny_archive,
        load_sql("tallyhouse.sources", "catalog_raw_files"),
    )
    main(["describe", "exports", f"{disk}/landing", f"{disk}/steps"])
    assert spark.read.json(f"{disk}/steps/catalog").count() > 0
    main(["validate", "exports", f"{disk}/steps/tables", f"{disk}/steps"])
    assert spark.read.parquet(f"{disk}/steps/violations").columns[:4] == [
        "filing_type",
        "year",
        "period",
        "filerid",
    ]
    main(["watch", "exports", f"{disk}/landing", f"{disk}/steps"])
    _, expected_verdicts = run_sql(
        tiny_archive, load_sql("tallyhouse.sources", "export_verdicts")
    )
    actual_verdicts = rows(
        spark.read.parquet(f"{disk}/steps/ingest/verdicts"), "file_path reason"
    )
    assert actual_verdicts == to_multiset(expected_verdicts)


def test_merge_into_new_store_inserts_all_rows(spark, tmp_path):
    landing_dir = write_files(
        tmp_path / "landing", {"site/2014/1/Debt.txt": "001,2014\n002,2014\n"}
    )
    main(["merge", "exports", landing_dir, f"{tmp_path}/store", "--no-header"])
    assert rows(
        FilingStore(spark, f"{tmp_path}/store").read()["debt"], "filerid"
    ) == to_multiset([("001",), ("002",)])


def test_query_command_writes_parquet_table(spark, tiny_archive, tmp_path):
    main(["query", "top_payees", tiny_archive, str(tmp_path)])
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/top_payees"),
        tiny_archive,
        load_sql("tallyhouse.analytics", "top_payees"),
    )


@pytest.mark.parametrize(
    "command", [[], ["aggregate", "summaries"], ["query", "no_such_query", "a", "b"]]
)
def test_rejects_unknown_commands(command):
    with pytest.raises(SystemExit):
        main(command)
