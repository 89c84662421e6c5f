"""Job reruns: incremental loads, failure recovery and idempotency."""

from __future__ import annotations

import json

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from tallyhouse.operators.ordered import HOT_GROUP_ROWS
from tallyhouse.plans.extract import extract_filings, fragment_folder
from tallyhouse.plans.merge import FilingStore
from tallyhouse.schemas import FILING_FIELDS, record
from tallyhouse.sources.exports import parse_exports
from tallyhouse.sources.fragments import extract_fragment_records, with_fragment_keys
from tallyhouse.sources.versioned import AppendTable, KeyedTable, PartitionedTable
from tests.support import (
    to_multiset,
    get_data_file_mtimes,
    files,
    create_df,
    rows,
    settings,
    table,
)


def test_large_filer_is_written_as_one_ordered_array_in_slices(spark, tmp_path):
    def make_debt_csv(numbers) -> str:
        return "header\n" + "".join(f"001,{number}\n" for number in numbers)

    inputs = {
        "b/2014/1/debt.txt": make_debt_csv(range(30_000, 50_001)),
        "a/2014/1/debt.txt": make_debt_csv(range(30_000)),
    }
    with settings(spark, {HOT_GROUP_ROWS: "8000"}):
        extract_filings(parse_exports(files(spark, inputs)), str(tmp_path))
    slices = list(
        fragment_folder(spark, str(tmp_path)).text_of("debt", "2014", "1", "001")
    )
    debts = json.loads("".join(slices))
    assert len(slices) == 6
    assert [debt["EYEAR"] for debt in debts] == [
        str(number) for number in range(50_001)
    ]
    assert list(debts[0]) == [name.upper() for name in FILING_FIELDS["debt"]]
    assert (
        extract_fragment_records(
            fragment_folder(spark, str(tmp_path)).files(), "debt"
        ).count()
        == 50_001
    )


def test_fragment_fields_are_resolved_by_name(spark):
    body = """[
        {"DBTAMT": 1234567890123456.78, "EXTRA": [1], "EYEAR": 2014, "FILERID": "007"},
        {"DBTAMT": "n/a", "filerid": "x"}
    ]"""
    fragments = with_fragment_keys(
        files(spark, {"debt/2014/1/a.json": body, "old/debt/2014/1/a.json": body})
    )
    records = extract_fragment_records(fragments, "debt").selectExpr(
        "filerid", "eyear", "string(dbtamt)"
    )
    assert rows(records) == to_multiset(
        [("007", "2014", "1234567890123456.78"), (None, None, None)]
    )


def test_merge_replaces_whole_reports_and_is_idempotent(spark, tmp_path):
    store = FilingStore(spark, str(tmp_path))
    existing = [
        ("1", "a", "old"),
        ("1", "a", "old"),
        ("1", "a ", "old"),
        ("2", "a", "old"),
        ("1", None, "old"),
    ]
    store.load({"debt": table(spark, "debt", "period filerid eyear", *existing)})
    # The second synthetic file is truncated.
    delivery = parse_exports(
        files(
            spark,
            {
                "s/2014/1/debt.txt": "header\na,new\nb,new\nb,new",
                "s/2014/2/debt.txt": 'header\na,"',
            },
        )
    )
    expected = to_multiset(
        [
            ("1", "a", "new"),
            ("1", "a ", "old"),
            ("1", "b", "new"),
            ("1", "b", "new"),
            ("2", "a", "old"),
        ]
    )

    actions = rows(store.merge(delivery), "period filerid action")
    assert actions == to_multiset(
        [
            ("1", "a", "replaced"),
            ("1", "a ", "kept"),
            ("1", "b", "added"),
            ("2", "a", "kept"),
        ]
    )
    assert rows(store.read()["debt"], "period filerid eyear") == expected
    store.merge(delivery)
    assert rows(store.read()["debt"], "period filerid eyear") == expected
    assert sum("period=2" in path for path in get_data_file_mtimes(tmp_path)) == 1


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    partitioned_table = PartitionedTable(
        spark, f"{tmp_path}/a [table]", record("year", "value"), ["year"]
    )
    partitioned_table.replace_partitions(
        create_df(spark, "year value", [("013", "a"), ("2014/15", "a")])
    )
    with pytest.raises(PySparkException, match="stopped"):
        partitioned_table.replace_partitions(
            partitioned_table.read().withColumn(
                "value", raise_error("stopped").cast("string")
            )
        )
    # Simulate a job that crashed after writing its data but before committing.
    uncommitted_dir = tmp_path / "a [table]/version=7/year=013"
    uncommitted_dir.mkdir(parents=True)
    (uncommitted_dir / "part-0.parquet").write_text("incomplete")
    assert rows(partitioned_table.read()) == to_multiset(
        [("013", "a"), ("2014/15", "a")]
    )

    partitioned_table.replace_partitions(create_df(spark, "year value", [("013", "b")]))
    assert rows(partitioned_table.read()) == to_multiset(
        [("013", "b"), ("2014/15", "a")]
    )


def test_replayed_batch_is_appended_once(spark, tmp_path):
    append_table = AppendTable(spark, str(tmp_path), record("value"))
    for batch_id in (0, 1, 1):
        append_table.append(create_df(spark, "value", [str(batch_id)]), batch_id)
    assert rows(append_table.read()) == to_multiset([("0",), ("1",)])
    assert rows(append_table.read_batches([0])) == to_multiset([("0",)])


def test_keyed_changes_are_compacted_into_snapshots(spark, tmp_path):
    keyed_table = KeyedTable(
        spark, str(tmp_path), record("key", "value"), ["key"], snapshot_every=2
    )
    keyed_table.upsert(create_df(spark, "key value", ["a0", "b0", "c0"]), 0)
    keyed_table.upsert(
        create_df(spark, "key value", ["a1"]),
        1,
        withdraw=create_df(spark, "key", ["b"]),
    )
    keyed_table.upsert(create_df(spark, "key value", ["d2"]), 2)
    keyed_table.upsert(
        create_df(spark, "key value", ["b3"]),
        3,
        withdraw=create_df(spark, "key", ["d"]),
    )
    assert rows(keyed_table.read(before=2)) == to_multiset(map(tuple, ["a1", "c0"]))
    assert rows(keyed_table.read()) == to_multiset(map(tuple, ["a1", "b3", "c0"]))
    assert not any(
        "version=0" in path or "version=1" in path
        for path in keyed_table.read().inputFiles()
    )
