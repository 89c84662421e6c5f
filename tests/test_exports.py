"""Raw export files: CSV dialect, validation, and splitting of files too large for one task."""

from __future__ import annotations

import csv
import io
import itertools
import random
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, transform

from tallyhouse.functions import csv as dialect
from tallyhouse.schemas import FILING_FIELDS
from tallyhouse.sources.exports import (
    ExportFormat,
    extract_cover_filer_ids,
    parse_exports,
)
from tallyhouse.sources.landing import LandingFolder
from tests.support import (
    to_multiset,
    files,
    get_final_plan,
    create_df,
    rows,
    settings,
    write_files,
)

HEADER = ",".join(FILING_FIELDS["receipt"]).upper() + "\n"


def receipt(filerid: str = "001", description: str = "", amount: str = "1") -> str:
    return f"{filerid},2014,1,,,,,,,{description},,{amount}"


# Synthetic files, most of them deliberately malformed, each with its expected rejection reason (None if valid).
VALIDATION_CASES = {
    "Receipt1.txt": ("", None),
    "receipt2.txt": (HEADER, None),
    "receipt3.txt": (
        f"\r\n{receipt(amount='header,is,ignored')}\r\n\r\n001,short\r\n{receipt(amount='N/A')}\r",
        None,
    ),
    "receipt4.txt": (HEADER + receipt(description='24" banner', amount='"-5.5"'), None),
    "receipt5.txt": (
        f"{HEADER}{receipt(amount='abc')}\n{receipt()},\n001,\"cut off",
        "unclosed_quote",
    ),
    "receipt6.txt": (
        f"{HEADER}{receipt(amount='abc')}\n{receipt()}\n{receipt()}\n{receipt()},",
        "too_many_fields",
    ),
    "receipt7.txt": (HEADER + receipt(amount="1.234"), "bad_amount"),
    "receipt8.txt": (HEADER + receipt(amount='"1,000"'), "bad_amount"),
    "receipt9.txt": (HEADER + receipt(amount=" 1"), "bad_amount"),
    "receipt10.txt": ('"open in the header', "unclosed_quote"),
    "receipt_old.txt": (HEADER, "unknown_type"),
}
MALFORMED_FILES = {
    f"a site/2014/1/{name}": body for name, (body, _) in VALIDATION_CASES.items()
}


def make_edge_case_csv(seed: int, ending: str) -> tuple[str, list[tuple]]:
    """Return a synthetic receipt CSV with embedded quotes, commas and line breaks, and its expected parsed values."""
    rng = random.Random(seed)
    buffer = io.StringIO()
    expected = []
    for record_no in range(1, 60):
        description = "x" + "".join(
            rng.choices(
                ['"', '""', ",", "\n", "\r\n", "\n\n", "\\", " ", "é", "a"],
                k=rng.randrange(9),
            )
        )
        quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        csv.writer(buffer, lineterminator=ending, quoting=quoting).writerow(
            ["007", *[""] * 8, description, "", record_no]
        )
        buffer.write(ending * rng.randrange(2))
        expected.append((record_no, "007", description, Decimal(record_no)))
    return HEADER + buffer.getvalue(), expected


def test_each_file_gets_first_matching_rejection_reason(spark):
    delivery = parse_exports(files(spark, MALFORMED_FILES))
    assert rows(delivery.files, "file_path reason") == to_multiset(
        zip(
            MALFORMED_FILES,
            (reason for _, reason in VALIDATION_CASES.values()),
            strict=True,
        )
    )
    assert rows(
        delivery.table("receipt"), "record_no eyear recdesc recamt"
    ) == to_multiset(
        [
            (1, "short", None, None),
            (2, "2014", None, None),
            (1, "2014", '24" banner', Decimal("-5.5")),
        ]
    )


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_values_round_trip_through_csv_writer(spark, ending):
    body, expected = make_edge_case_csv(1, ending)
    records = parse_exports(files(spark, {"2014/1/Receipt.txt": body})).table("receipt")
    assert rows(records, "record_no filerid recdesc recamt") == to_multiset(expected)


def test_parsing_matches_stdlib_csv_reader(spark):
    tokens = ["a", ",", '"', "\n", "\r\n"]
    texts = [
        "".join(parts)
        for size in range(7)
        for parts in itertools.product(tokens, repeat=size)
    ]
    text = col("text")
    parsed = transform(
        dialect.records(text),
        lambda record: transform(dialect.fields(record), dialect.unquote),
    )
    results = create_df(spark, "text", ((body,) for body in texts)).select(
        text, dialect.has_balanced_quotes(text), parsed
    )
    for body, is_balanced, records in results.collect():
        # The appended sentinel line parses as its own record only if every quote is closed.
        *expected, last = (
            record
            for record in csv.reader(io.StringIO(f"{body}\nend", newline=""))
            if record
        )
        assert is_balanced == (last == ["end"]), repr(body)
        assert not is_balanced or records == expected, repr(body)


def test_null_tokens_and_header_skipping_are_configurable(spark):
    files_df = files(
        spark,
        {
            "2014/1/receipt.txt": "\n".join(
                map(receipt, ["first", '"NULL"', "NA ", "-"])
            )
        },
    )
    assert rows(parse_exports(files_df).filings()["receipt"], "filerid") == to_multiset(
        [("NA ",), ("-",)]
    )
    custom = parse_exports(
        files_df, ExportFormat(skip_first_record=False, null_tokens=("", "-"))
    )
    assert rows(custom.table("receipt"), "record_no filerid") == to_multiset(
        [(1, "first"), (2, "NULL"), (3, "NA "), (4, None)]
    )


def test_parsing_uses_no_shuffle_or_python_udf(spark, tmp_path):
    body = HEADER + receipt(description='"' + 'long ""text"" ' * 100_000 + '"')
    records = (
        LandingFolder(spark, write_files(tmp_path, {"2014/1/receipt.txt": body}))
        .delivery()
        .table("receipt")
    )
    plan = get_final_plan(records)
    assert "Exchange" not in plan and "Python" not in plan
    assert records.first().recdesc == 'long "text" ' * 100_000


def test_filer_ids_are_read_leniently(spark):
    # A synthetic cover file truncated inside a quoted field.
    bodies = {
        "2014/1/Filer.Txt": 'FILERID,X\r\n"0""1","a\nb"\r\n\r\n,x\r\nNA\r\n02 ,x\n"cut,\noff',
        "2014/1/Filer2.txt": "9,x",
    }
    assert rows(extract_cover_filer_ids(files(spark, bodies))) == to_multiset(
        [("FILERID",), ('0"1',), ("NA",), ("02 ",), ("cut,\noff",)]
    )


def test_split_reads_match_whole_file_reads(spark, tmp_path, through_arrow):
    edge_case_files = {
        f"a site/2014/{seed}/{name}": make_edge_case_csv(seed, "\r\n")[0]
        for seed, name in enumerate(["receipt.txt", "filer.txt"], 2)
    }
    bodies = (
        MALFORMED_FILES
        | edge_case_files
        | {"a site/2014/1/debt.txt": f"\N{BYTE ORDER MARK}{HEADER * 9}"}
    )
    folder = write_files(tmp_path, bodies)
    whole = LandingFolder(spark, folder)
    split = LandingFolder(spark, folder, split_above=100, block_bytes=61)
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        delivery = split.delivery()
        filer_ids = split.filer_ids()
    verdicts = rows(whole.delivery().files, "file_path year reason")
    assert set(rows(delivery.files, "file_path year reason")) == set(verdicts) and len(
        verdicts
    ) == len(bodies)
    reassembled = defaultdict(str)
    for chunk in delivery.rejected().orderBy("position").collect():
        reassembled[chunk.file_path] += chunk.body
    assert reassembled == {path: bodies[path] for path, _, reason in verdicts if reason}
    assert rows(delivery.table("receipt")) == rows(whole.delivery().table("receipt"))
    assert (
        rows(filer_ids)
        == rows(whole.filer_ids())
        == to_multiset([("FILERID",), ("007",)])
    )
