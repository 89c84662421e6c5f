"""Tests that streaming results are independent of input order, batching, restarts and replays."""

from __future__ import annotations

import os
import random
from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyhouse.scratch import shared_folder
from tallyhouse.sources import files, listing
from tallyhouse.sources.landing import LandingFolder
from tallyhouse.statements import load_sql
from tallyhouse.streaming import queries
from tallyhouse.streaming.exports import FolderIngest
from tests.support import (
    arrow_table,
    assert_matches_sql,
    at,
    to_multiset,
    rows,
    write_files,
)

INPUT_TABLES = {
    "stream_export_ingest": ["export_files"],
    "stream_period_readiness": ["export_files"],
    "stream_cash_balance": ["filer", "contrib", "receipt", "expense"],
    "stream_filer_profiles": ["filer"],
    "stream_expense_cover_match": ["filer", "expense"],
    "stream_distinct_contributions": ["contrib"],
    "stream_weekly_fundraising": ["contrib"],
    "stream_donor_threshold": ["contrib"],
}


def land_file(landing_dir: Path, table_name: str, batch: pa.Table) -> None:
    """Append a Parquet file to a table. Each mtime is a month before the last, as can happen with copied files."""
    table_dir = landing_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(table_dir.iterdir()))
    path = table_dir / f"delivery-{file_index}.parquet"
    mtime = at(-720 * file_index).timestamp()
    pq.write_table(batch, path)
    os.utime(path, (mtime, mtime))


def delete_last_commit(out_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash after writing output, so the last batch is replayed."""
    commits_dir = out_dir / "progress/commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.mark.parametrize("name", INPUT_TABLES)
def test_out_of_order_input_and_replay_do_not_affect_results(
    spark, tiny_archive, tmp_path, name
):
    landing_dir = tmp_path / "landing"
    out_dir = tmp_path / "out"
    tables = {
        source: pq.read_table(f"{tiny_archive}/{source}.parquet")
        for source in INPUT_TABLES[name]
    }
    for batch_index in range(2):
        for source, table in tables.items():
            land_file(
                landing_dir,
                source,
                table.take(
                    random.Random(1).sample(range(len(table)), len(table))[
                        batch_index::2
                    ]
                ),
            )
        if batch_index:
            delete_last_commit(out_dir)
        result_df = getattr(queries, name)(spark, str(landing_dir), str(out_dir))
    assert_matches_sql(result_df, tiny_archive, load_sql("tallyhouse.streaming", name))


def test_late_rows_update_and_retract_alerts_without_duplicates(spark, tmp_path):
    def run_batch(*contributions: tuple):
        records = (
            {
                "row_id": row_id,
                "contributor": donor,
                "contamt1": amount,
                "landed_at": at(row_id),
                "section": "IB",
            }
            for row_id, donor, amount in contributions
        )
        land_file(tmp_path, "contrib", arrow_table("contrib", records))
        alerts_df = queries.stream_donor_threshold(
            spark, str(tmp_path), f"{tmp_path}/out"
        )
        return rows(alerts_df, "donor crossing_row_id amount_then amount_now")

    initial_alerts = run_batch(
        (10, "moved", 200),
        (11, "moved", 100),
        (12, "refunded", 300),
        (13, "steady", 300),
        (14, "level", 250),
    )
    assert initial_alerts == to_multiset(
        [("MOVED", 11, 300, 300), ("REFUNDED", 12, 300, 300), ("STEADY", 13, 300, 300)]
    )
    updated_alerts = run_batch(
        (1, "moved", 60), (2, "refunded", -100), (20, "steady", 0)
    )
    assert updated_alerts == to_multiset(
        [("MOVED", 10, 260, 360), ("STEADY", 13, 300, 300)]
    )
    changes_df = spark.read.parquet(f"{tmp_path}/out/table/version=1")
    assert rows(changes_df, "donor withdrawn") == to_multiset(
        [("MOVED", False), ("REFUNDED", True)]
    )


def test_expense_is_unmatched_until_cover_within_one_day_arrives(spark, tmp_path):
    def run_match_job():
        return rows(
            queries.stream_expense_cover_match(spark, str(tmp_path), f"{tmp_path}/out"),
            "expense_row_id cover_row_id",
        )

    land_file(
        tmp_path,
        "expense",
        arrow_table(
            "expense", [{"landed_at": at(48)}, {"landed_at": at(48), "filerid": None}]
        ),
    )
    land_file(
        tmp_path,
        "filer",
        arrow_table(
            "filer", [{"landed_at": at(72.001)}, {"landed_at": at(48), "filerid": None}]
        ),
    )
    assert run_match_job() == to_multiset([(1, None), (2, None)])
    land_file(
        tmp_path,
        "filer",
        arrow_table(
            "filer",
            [{"row_id": 7, "landed_at": at(24)}, {"row_id": 8, "landed_at": at(72)}],
        ),
    )
    assert run_match_job() == to_multiset([(1, 7), (1, 8), (2, None)])


def test_batch_reads_history_only_for_affected_periods(spark, tmp_path):
    def run_batch(*contributions: tuple):
        records = (
            {"row_id": row_id, "period": period, "contamt1": 200, **donor}
            for row_id, period in contributions
        )
        land_file(tmp_path, "contrib", arrow_table("contrib", records))
        return rows(
            queries.stream_donor_threshold(spark, str(tmp_path), f"{tmp_path}/out"),
            "period crossing_row_id",
        )

    donor = {"contributor": "a", "section": "IB", "landed_at": at(0)}
    assert run_batch((1, "1"), (2, "2/a")) == {}
    for path in (tmp_path / "out/history").rglob("part-*"):
        if pq.ParquetFile(path).read()["period"].to_pylist() == ["1"]:
            # Deliberately corrupt the file to prove that the next batch never opens it.
            path.write_bytes(b"spoilt")
    assert run_batch((3, "2/a")) == {("2/a", 3): 1}


def test_folder_ingest_does_not_relist_input_or_leak_staged_files(
    spark, tmp_path, monkeypatch
):
    def list_staged_files() -> set[Path]:
        return {
            path
            for path in Path(urlparse(shared_folder(spark)).path).rglob("*")
            if path.is_file()
        }

    for module in (files, listing):
        monkeypatch.setattr(module, "list_files", None)
    # Each file fills a micro-batch, and Spark compacts the file source log on the tenth batch.
    bodies = {f"2014/{period}/debt.txt": "header\n001" for period in range(11)} | {
        "2014/1/debt2.txt": ""
    }
    landing = LandingFolder(spark, write_files(tmp_path / "in", bodies))
    staged_before = list_staged_files()
    job = FolderIngest(landing, f"{tmp_path}/out", bytes_per_batch=10)
    job.catch_up()
    assert len(job.verdicts.versions()) == 11 and list_staged_files() <= staged_before
    assert rows(job.summary(), "file_path records") == to_multiset(
        (path, int(bool(body))) for path, body in bodies.items()
    )
