"""Tests for per-filer plain JSON output, read back with the stdlib JSON parser. The small test files are synthetic."""

from __future__ import annotations

import json
from collections import defaultdict
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from tallyhouse.operators.ordered import HOT_GROUP_ROWS
from tallyhouse.plans import plain, queries
from tallyhouse.schemas import FILING_FIELDS, MONEY_FIELDS
from tallyhouse.sources import named_files
from tallyhouse.sources.exports import parse_exports
from tallyhouse.statements import load_sql
from tests.support import (
    collect_dicts,
    files,
    create_df,
    rows,
    run_sql,
    settings,
    read_stored_files,
    write_files,
)
from tests.test_summaries import parse_sample_page

VALID_NAMES = [
    "007",
    "7",
    "7 ",
    "a",
    "A",
    "_x",
    ".x",
    "a.b",
    "a:b",
    "50%41",
    "[a]*",
    "é" * 125,
    "version=1",
    "a\\b",
]
INVALID_NAMES = [".", "..", "../up", "a/b", "a\tb", "é" * 125 + "x"]


def read_files_on_disk(folder: Path) -> dict[str, bytes]:
    return {
        str(path.relative_to(folder)): path.read_bytes()
        for path in folder.rglob("*")
        if path.is_file()
    }


def test_publish_filer_json_matches_reference_on_sample_archive(
    spark, archive, tmp_path
):
    expected = defaultdict(list)
    valid_records_sql = f"({load_sql('tallyhouse.sources', 'export_records')}) WHERE filerid IS NOT NULL"
    _, records = run_sql(
        archive,
        f"SELECT filing_type, year, period, f FROM {valid_records_sql} ORDER BY file_path, record_no",
    )
    for filing_type, year, period, fields in records:
        values = dict.fromkeys(FILING_FIELDS[filing_type]) | dict(
            zip(FILING_FIELDS[filing_type], fields)
        )
        values |= {
            name: Decimal(values[name])
            for name in MONEY_FIELDS[filing_type]
            if values[name]
        }
        expected[f"exports/{filing_type}/{year}/{period}/{fields[0]}.json"].append(
            {n.upper(): v for n, v in values.items()}
        )
    for path, body in read_stored_files(archive, "summary_pages").items():
        if isinstance(summaries_by_year := parse_sample_page(body), dict):
            expected |= {
                f"summaries/{year}/{path.removesuffix('.html')}.json": summary
                for year, summary in summaries_by_year.items()
            }

    published = collect_dicts(queries.publish_filer_json(spark, archive, str(tmp_path)))
    written = {
        path: content
        for path, content in read_files_on_disk(tmp_path).items()
        if not path.startswith("quarantine/")
    }
    assert {
        path: json.loads(content, parse_float=Decimal)
        for path, content in written.items()
    } == expected
    assert sorted(
        (row["file_path"], row["body"].encode()) for row in published
    ) == sorted(written.items())
    for row in published:
        document = expected[row["file_path"]]
        items = (
            document
            if isinstance(document, list)
            else [{} for cells in document.values() for _ in cells]
        )
        amounts = [
            field
            for item in items
            for field in item.values()
            if isinstance(field, Decimal)
        ]
        assert (row["items"], row["amount"]) == (
            len(items),
            sum(amounts) if amounts else None,
        )


def test_publish_filings_writes_large_filer_to_one_ordered_file_and_preserves_others(
    spark, tmp_path
):
    def make_debt_csv(numbers) -> str:
        return "header\n" + "".join(f"001,{number}\n" for number in numbers)

    write_files(
        tmp_path / "exports/debt/2014/1", {"001.json": "outdated", "002.json": "[]"}
    )
    input_files = {
        "b/2014/1/debt.txt": make_debt_csv(range(20_000, 35_001)),
        "a/2014/1/debt.txt": make_debt_csv(range(20_000)),
    }
    with settings(
        spark,
        {HOT_GROUP_ROWS: "8000", "spark.sql.execution.arrow.maxRecordsPerBatch": "3"},
    ):
        plain.publish_filings(parse_exports(files(spark, input_files)), str(tmp_path))
    written = {
        path: json.loads(content)
        for path, content in read_files_on_disk(tmp_path / "exports").items()
    }
    assert [record["EYEAR"] for record in written.pop("debt/2014/1/001.json")] == list(
        map(str, range(35_001))
    )
    assert written == {"debt/2014/1/002.json": []}


def test_failed_task_leaves_no_partial_file_and_retry_is_idempotent(tmp_path):
    def generate_batches(should_fail: bool):
        yield pa.record_batch(
            {"file_path": ["d/a", "d/b"], "content": [b"whole", b"first "]}
        )
        if should_fail:
            raise ConnectionError
        yield pa.record_batch({"file_path": ["d/b"], "content": [b"second"]})

    (tmp_path / "_pending").mkdir()
    with pytest.raises(ConnectionError):
        list(
            named_files._write(
                tmp_path.as_uri(), "_pending", generate_batches(should_fail=True)
            )
        )
    assert read_files_on_disk(tmp_path / "d") == {"a": b"whole"}
    list(
        named_files._write(
            tmp_path.as_uri(), "_pending", generate_batches(should_fail=False)
        )
    )
    assert read_files_on_disk(tmp_path / "d") == {"a": b"whole", "b": b"first second"}


def test_write_files_rejects_path_traversal(spark, tmp_path):
    chunks_df = create_df(
        spark, "file_path part content", [("sound", 0, "x"), ("../outside", 0, "x")]
    )
    with pytest.raises(PySparkException, match="No file can be named ../outside"):
        named_files.write_files(chunks_df, f"{tmp_path}/in")
    assert list(tmp_path.rglob("*")) == [tmp_path / "in"]
