"""Redelivered, malformed, partial and differently encoded deliveries. All test files are synthetic."""

from __future__ import annotations

import csv
import io
import json
import random
import re
from collections import Counter
from decimal import Decimal
from pathlib import Path

import pytest

from tallyhouse.audits.restatements import compare_crawl
from tallyhouse.cli import main
from tallyhouse.plans import queries
from tallyhouse.plans.consolidate import consolidate, list_finished_outputs
from tallyhouse.plans.end_to_end import exports_to_reports
from tallyhouse.plans.extract import (
    extract_filings,
    extract_summaries,
    fragment_folder,
    matrix_folder,
)
from tallyhouse.plans.salvage import salvage_records
from tallyhouse.schemas import FILING_FIELDS, MONEY_FIELDS
from tallyhouse.sources.exports import parse_exports
from tallyhouse.sources.fragments import record_count
from tallyhouse.sources.landing import LandingFolder
from tallyhouse.sources.quarantine import read_quarantine
from tallyhouse.sources.queries import scan_filing_json
from tallyhouse.sources.summaries import parse_matrix
from tallyhouse.statements import load_sql
from tallyhouse.streaming.exports import FolderIngest
from tests.support import (
    to_multiset,
    files,
    create_df,
    rows,
    run_sql,
    read_stored_files,
    write_files,
)
from tests.test_exports import HEADER, receipt
from tests.test_streaming import delete_last_commit
from tests.test_summaries import data_table, parse_json_or_none, page, year_table

NULL_TOKENS = ("", "NA", "N/A", "NULL", "NaN")


def summary_page(*lines: str, year: str = "2013") -> str:
    return page(year_table(year), data_table(*lines))


def count_lines_on_disk(folder: Path) -> Counter:
    paths = (
        path
        for path in folder.rglob("*")
        if path.suffix in (".csv", ".json") or path.name == "_FINISHED"
    )
    return Counter(
        (path.parent.relative_to(folder), line)
        for path in paths
        for line in path.read_text().split("\n")
    )


COMPLETE_PERIOD = {
    "s/2014/1/filer.txt": "header\n001" + "," * 17 + "100",
    "s/2014/1/contrib.txt": "header\n001",
    "s/2014/1/receipt.txt": HEADER + receipt(),
    "s/2014/1/expense.txt": "header\n001" + "," * 10 + "30",
}
MALFORMED_EXPENSE = {"s/2014/1/expense.txt": "header\n001" + "," * 10 + "thirty"}
RERUN_CASES = {
    "reports": (
        lambda df, out: exports_to_reports(parse_exports(df), out),
        COMPLETE_PERIOD,
        MALFORMED_EXPENSE,
    ),
    "fragments": (
        lambda df, out: extract_filings(parse_exports(df), out),
        COMPLETE_PERIOD,
        MALFORMED_EXPENSE,
    ),
    "matrices": (
        extract_summaries,
        {"A.html": summary_page("Cycle|Cash", "1|5")},
        {"A.html": "<p>gone"},
    ),
    "tables": (
        lambda df, out: consolidate(df, out, force=True),
        dict.fromkeys(
            ["debt/2014/1/a.json", "debt/2014/2/a.json", "filer/2014/1/a.json"],
            '[{"FILERID": "a"}]',
        ),
        {"debt/2014/1/a.json": "[]", "filer/2014/1/a.json": "[{"},
    ),
}


@pytest.mark.parametrize("output", RERUN_CASES)
def test_rerun_with_malformed_input_matches_fresh_run(spark, tmp_path, output):
    job, valid_files, malformed_files = RERUN_CASES[output]
    job(files(spark, valid_files), f"{tmp_path}/used")
    before = count_lines_on_disk(tmp_path / "used")
    for folder in ("used", "new"):
        job(files(spark, valid_files | malformed_files), f"{tmp_path}/{folder}")
    assert (
        before
        != count_lines_on_disk(tmp_path / "used")
        == count_lines_on_disk(tmp_path / "new")
    )
    assert (
        rows(read_quarantine(spark, f"{tmp_path}/used"))
        == rows(read_quarantine(spark, f"{tmp_path}/new"))
        != {}
    )
    assert list_finished_outputs(spark, f"{tmp_path}/used") == list_finished_outputs(
        spark, f"{tmp_path}/new"
    )


def test_adding_delivery_replaces_only_its_filers_and_is_idempotent(spark, tmp_path):
    first = {
        "s/2014/1/debt.txt": "h\nA,old\nB,old\nB,old",
        "s/2014/2/debt.txt": "h\nA,old",
        "s/2014/3/debt.txt": '"',
    }
    second = {
        "t/2014/1/debt.txt": "h\nB,new\nC/1,new",
        "t/2014/2/debt.txt": 'h\nA,"cut off',
    }
    out_dir = f"{tmp_path}/out"
    main(["extract", "exports", write_files(tmp_path / "first", first), out_dir])
    # Simulate partial output from an interrupted --add run.
    write_files(
        tmp_path / "out/fragments",
        {"version=1/filing_type=debt/year=2014/period=1/part-0.json": "{"},
    )
    for _ in range(2):
        main(
            [
                "extract",
                "exports",
                write_files(tmp_path / "second", second),
                out_dir,
                "--add",
            ]
        )
        stored = fragment_folder(spark, out_dir).files().collect()
        assert to_multiset(
            (row.period, row.name, [record["EYEAR"] for record in json.loads(row.body)])
            for row in stored
        ) == to_multiset(
            [
                ("1", "A", ["old"]),
                ("1", "B", ["new"]),
                ("1", "C/1", ["new"]),
                ("2", "A", ["old"]),
            ]
        )
        quarantined = rows(read_quarantine(spark, out_dir), "file_path")
        assert quarantined == to_multiset(
            [("s/2014/3/debt.txt",), ("t/2014/2/debt.txt",)]
        )


def test_unpacked_documents_are_packed_and_never_overwritten(spark, tmp_path):
    unpacked_dir = write_files(
        tmp_path / "old",
        {"fragments/debt/2014/1/A.json": "[\n{}]", "matrices/2013/A.json": ""},
    )
    with pytest.raises(FileExistsError):
        extract_filings(parse_exports(files(spark, {})), unpacked_dir)
    main(
        [
            "pack",
            "documents",
            f"{unpacked_dir}/fragments",
            f"{unpacked_dir}/matrices",
            str(tmp_path),
        ]
    )
    assert rows(fragment_folder(spark, str(tmp_path)).files(), "period name body") == {
        ("1", "A", "[\n{}]"): 1
    }
    assert rows(matrix_folder(spark, str(tmp_path)).files(), "file_path body") == {
        ("2013/A.json", ""): 1
    }


def test_valid_records_are_salvaged_from_rejected_files(spark, tmp_path):
    records = [
        receipt("007", '"two\nlines"', "5.5"),
        receipt(amount='"$1,200.00"'),
        receipt(amount="1,2"),
    ]
    records += [receipt("NA"), receipt(amount="1\r"), "008,short", '009,"cut\noff\r\n']
    inputs = {
        "2014/1/receipt.txt": HEADER + "\r\n\r\n".join(records),
        "2014/1/receipt2.txt": HEADER + receipt(),
    }
    inputs["2014/1/notes.txt"] = 'of no\nknown type"'
    verdicts = [
        "recovered",
        "bad_amount",
        "too_many_fields",
        "no_id",
        "bad_amount",
        "recovered",
        "unclosed_quote",
    ]
    recovered = {1: ("007", Decimal("5.5")), 6: ("008", None)}
    for _ in range(2):
        result_df = salvage_records(parse_exports(files(spark, inputs)), str(tmp_path))
    assert rows(result_df, "record_no verdict filerid amount") == to_multiset(
        (record_no, verdict, *recovered.get(record_no, (None, None)))
        for record_no, verdict in enumerate(verdicts, 1)
    )
    assert rows(
        spark.read.parquet(f"{tmp_path}/recovered/receipt"), "recdesc"
    ) == to_multiset([("two\nlines",), (None,)])
    assert rows(
        read_quarantine(spark, str(tmp_path)), "position reason body"
    ) == to_multiset(
        (record_no, *pair)
        for record_no, pair in enumerate(zip(verdicts, records), 1)
        if record_no not in recovered
    )


def test_restated_figures_are_compared_as_numbers(spark, tmp_path):
    old = {
        "1": {"Cash In": 1200.5, "CASH IN": 7, "Debts": "$3", "Spent": 4},
        "Totals:": {"Cash In": "n/a"},
    }
    docs = {
        "2013/a.json": json.dumps(old),
        "2013/b.json": json.dumps(old),
        "2013/c.json": "{",
        "2012/a.json": "{}",
    }
    new = summary_page(
        "Cycle|cash in|Debts|Spent", "1|$1,200.50|-$2.00|none", "Totals:|9||"
    )
    pages = {"a.html": new, "b.html": "", "c.html": new}
    changes = compare_crawl(files(spark, docs), files(spark, pages), str(tmp_path))
    assert rows(changes) == to_multiset(
        [
            ("2013", "a", "1", "debts", "restated", 3, -2, -5),
            ("2013", "a", "1", "spent", "withdrawn", 4, None, None),
            ("2013", "a", "Totals:", "cash_in", "added", None, 9, None),
        ]
    )
    assert rows(read_quarantine(spark, str(tmp_path)), "file_path") == to_multiset(
        [("2013/c.json",), ("b.html",)]
    )


@pytest.mark.parametrize("split_above", [10, 10_000])
def test_exports_are_decoded_or_quarantined_with_raw_bytes(
    spark, tmp_path, split_above
):
    valid_bytes = (HEADER + f"{receipt(description='Zoé €')}\n" * 3).encode("cp1252")
    folder = write_files(
        tmp_path,
        {
            "2014/1/receipt.txt": valid_bytes,
            "2014/2/receipt.txt": valid_bytes + b"\x81",
        },
    )
    delivery = LandingFolder(
        spark, folder, split_above, block_bytes=64, encoding="cp1252"
    ).delivery()
    assert rows(delivery.table("receipt"), "period recdesc") == {("1", "Zoé €"): 3}
    chunks = delivery.rejected().orderBy("position").collect()
    assert {chunk.reason for chunk in chunks} == {"bad_encoding"}
    assert (
        b"".join(chunk.undecodable or chunk.body.encode("cp1252") for chunk in chunks)
        == valid_bytes + b"\x81"
    )


def test_page_is_decoded_with_declared_charset(spark, tmp_path):
    body = summary_page("Cycle|Note", "1|Zoé")
    pages = {
        "default.html": body.encode("cp1252"),
        "declared.html": f'<META http-equiv="Content-Type" content="text/html; charset=UTF-8">{body}'.encode(),
        "unknown.html": f"<meta charset='no-such'>{body}".encode("cp1252"),
        "false.html": f"<meta charset=utf-8>{body}".encode("cp1252"),
        "empty.html": b"",
        "empty.txt": b"",
    }
    main(
        [
            "extract",
            "summaries",
            write_files(tmp_path / "pages", pages),
            str(tmp_path),
            "--encoding",
            "cp1252",
        ]
    )
    assert rows(
        spark.read.parquet(f"{tmp_path}/extracted"), "file_path status items non_ascii"
    ) == to_multiset(
        [
            (f"{name}.html", "loaded", 1, "é")
            for name in ("default", "declared", "unknown")
        ]
        + [("false.html", "bad_encoding", 0, ""), ("empty.html", "rejected", 0, "")]
    )
    assert json.loads(
        "".join(matrix_folder(spark, str(tmp_path)).text_of("2013", "default"))
    ) == {"1": {"Note": "Zoé"}}
    assert rows(
        read_quarantine(spark, str(tmp_path)), "file_path reason undecodable"
    ) == to_multiset(
        [
            ("false.html", "bad_encoding", pages["false.html"]),
            ("empty.html", "no_summary_div", None),
        ]
    )


def test_folder_ingest_loads_large_and_empty_files_exactly_once(spark, tmp_path):
    def ingest(bodies: dict[str, str]):
        landing = LandingFolder(
            spark,
            write_files(tmp_path / "in", bodies),
            split_above=300,
            block_bytes=150,
        )
        job = FolderIngest(landing, f"{tmp_path}/out")
        job.catch_up()
        return job

    large_body = HEADER + f"{receipt()}\n" * 30
    ingest(
        {
            "2014/1/receipt1.txt": large_body,
            "2014/1/receipt2.txt": "",
            "2014/1/receipt3.txt": HEADER + receipt(),
        }
    )
    delete_last_commit(tmp_path / "out")
    ingest({"[a]/2014/1/receipt.txt": f'{large_body}"'})
    job = ingest({"2014/1/receipt4.txt": ""})
    assert rows(job.summary()) == to_multiset(
        [
            (f"2014/1/receipt{n}.txt", "loaded", count, count or None)
            for n, count in enumerate((30, 0, 1, 0), 1)
        ]
        + [("[a]/2014/1/receipt.txt", "rejected", 0, None)]
    )
    chunks = (
        job.verdicts.read().filter("status = 'rejected'").orderBy("position").collect()
    )
    assert (
        len(chunks) > 1 and "".join(chunk.body for chunk in chunks) == f'{large_body}"'
    )


def test_json_validation_matches_stdlib_parser_on_fuzzed_documents(spark):
    rng = random.Random(0)
    valid_docs = [
        '[{"FILERID": "1", "X": [1.5, null]}, {}]',
        '{"1": {"a": "2"}, "Totals:": {"a": 3}}',
    ]
    insertions = [
        *'[]{},:"\\ \n01e-',
        "",
        "null",
        ',"x":1',
        ',"complete":true}',
        '],"x":[',
    ]
    bodies = {
        '{"1":{"a":"2"}},"Totals:":{"a":"3"}',
        '[{"FILERID":"1"}],"x":1',
        "",
        "null",
        "[[]]",
        '[""]',
        '{"1":""}',
    }
    for _ in range(6_000):
        body = rng.choice(valid_docs)
        for _ in range(rng.randint(1, 2)):
            offset = rng.choice([len(body), rng.randrange(len(body))])
            body = (
                body[:offset]
                + rng.choice(insertions)
                + body[offset + rng.randint(0, 2) :]
            )
        bodies.add(body)
    docs_df = create_df(spark, "body", [(body,) for body in bodies])
    for body, *results in docs_df.select(
        "body", record_count("body"), parse_matrix("body")
    ).collect():
        value = parse_json_or_none(body)
        is_fragment = isinstance(value, list) and all(
            isinstance(item, dict) for item in value
        )
        is_matrix = isinstance(value, dict) and all(
            isinstance(item, dict) for item in value.values()
        )
        assert [result is not None for result in results] == [
            is_fragment,
            is_matrix,
        ], body


def test_scan_filing_json_returns_sample_fragment_records(spark, archive):
    expected = [
        (*path.split("/")[1:3], record.get("FILERID"), record.get("CONTRIBUTOR"))
        for path, body in read_stored_files(archive, "filing_fragments").items()
        for record in (path.startswith("contrib/") and parse_json_or_none(body)) or []
    ]
    assert (
        rows(scan_filing_json(spark, archive), "year period filerid contributor")
        == to_multiset(expected)
        != {}
    )


def test_salvage_of_sample_exports_matches_python_reference(spark, archive):
    bodies = read_stored_files(archive, "export_files")
    expected = []
    for path, reason in run_sql(
        archive, load_sql("tallyhouse.sources", "export_verdicts")
    )[1]:
        if reason in (None, "unknown_type"):
            continue
        filing_type = re.sub("[0-9]", "", path.split("/")[-1].split(".")[0]).lower()
        # The appended sentinel line parses as its own record only if every quote is closed.
        _, *records, last = filter(
            None, csv.reader(io.StringIO(f"{bodies[path]}\nend", newline=""))
        )
        for record_no, record in enumerate(records, 1):
            non_null = {
                name: text
                for name, text in zip(FILING_FIELDS[filing_type], record)
                if text not in NULL_TOKENS
            }
            amounts = [
                non_null[name] for name in MONEY_FIELDS[filing_type] if name in non_null
            ]
            if len(record) > len(FILING_FIELDS[filing_type]):
                outcome = ("too_many_fields", None, None)
            elif not all(
                re.fullmatch(r"-?[0-9]+(\.[0-9]{1,2})?", text) for text in amounts
            ):
                outcome = ("bad_amount", None, None)
            elif "filerid" not in non_null:
                outcome = ("no_id", None, None)
            else:
                outcome = (
                    "recovered",
                    non_null["filerid"],
                    sum(map(Decimal, amounts)) if amounts else None,
                )
            expected.append((path, record_no, *outcome))
        if last != ["end"]:
            expected.append((path, len(records) + 1, "unclosed_quote", None, None))
    result_df = queries.salvage_rejected_exports(spark, archive)
    assert (
        rows(result_df, "file_path record_no verdict filerid amount")
        == to_multiset(expected)
        != {}
    )
