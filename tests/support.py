"""Helpers for building test tables and comparing results."""

from __future__ import annotations

import contextlib
import os
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path
from typing import Any, NamedTuple

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema

from tallyhouse.schemas import MONEY_FIELDS, TABLE_SCHEMAS
from tallyhouse.session import LOCAL_SETTINGS, build_session

START = datetime(2014, 1, 1, tzinfo=timezone.utc)
JVM_OPTIONS = (
    "-Xms3g",
    "-XX:+UseParallelGC",
    "-XX:+UseTransparentHugePages",
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:+IgnoreUnrecognizedVMOptions",
)


def sample_folder(name: str) -> str:
    """Return the path of a sample archive under ``TEST_DATA_DIR``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds the sample archives sf0.001 and sf0.01.",
            returncode=2,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


def start_session() -> SparkSession:
    """Start a local Spark session tuned for startup time rather than throughput."""
    return build_session(
        "local[*]",
        {
            **LOCAL_SETTINGS,
            "spark.sql.shuffle.partitions": "8",
            "spark.default.parallelism": "3",
            "spark.sql.ui.explainMode": "simple",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": " ".join(JVM_OPTIONS),
            "spark.log.level": "ERROR",
        },
    )


@contextlib.contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the session config, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def at(hours: float) -> datetime:
    """Return an ingestion timestamp the given number of hours after ``START``."""
    return START + timedelta(hours=hours)


def arrow_table(name: str, records: Iterable[Mapping[str, Any]]) -> pa.Table:
    """Build an archive table in Arrow. Rows default to sequential IDs, filer ``001`` and period 1 of 2014."""
    populated_rows = []
    for row_id, record in enumerate(records, start=1):
        row = {
            "row_id": row_id,
            "year": "2014",
            "period": "1",
            "filerid": "001",
            "landed_at": at(row_id),
            **record,
        }
        amounts = {
            field: Decimal(str(row[field]))
            for field in MONEY_FIELDS.get(name, ())
            if row.get(field) is not None
        }
        populated_rows.append(row | amounts)
    return pa.Table.from_pylist(populated_rows, to_arrow_schema(TABLE_SCHEMAS[name]))


def table(
    spark: SparkSession, name: str, columns: str = "", *records: tuple
) -> DataFrame:
    """Create a DataFrame via :func:`arrow_table` from space-separated column names and row tuples."""
    return spark.createDataFrame(
        arrow_table(
            name,
            (dict(zip(columns.split(), values, strict=True)) for values in records),
        )
    )


def files(spark: SparkSession, contents_by_path: Mapping[str, str]) -> DataFrame:
    """Create an ``export_files`` DataFrame from file paths and contents."""
    return table(spark, "export_files", "file_path body", *contents_by_path.items())


def create_df(spark: SparkSession, columns: str, records: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame with an inferred schema from space-separated column names and row tuples."""
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(columns.split(), values, strict=True)) for values in records]
        )
    )


def write_files(output_dir: Path, contents_by_path: Mapping[str, str | bytes]) -> str:
    """Write files under ``output_dir`` and return its path."""
    for path, body in contents_by_path.items():
        (output_dir / path).parent.mkdir(parents=True, exist_ok=True)
        (output_dir / path).write_bytes(
            body if isinstance(body, bytes) else body.encode()
        )
    return str(output_dir)


def write_archive(output_dir: Path, tables: Mapping[str, list[dict[str, Any]]]) -> str:
    """Write an archive as Parquet files and return its path. Omitted tables are written empty."""
    for name in TABLE_SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def read_stored_rows(data_dir: str, name: str) -> list[dict[str, Any]]:
    """Read an archive table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def read_stored_files(data_dir: str, name: str) -> dict[str, str]:
    """Read one of an archive's file tables as a mapping of path to contents."""
    return {row["file_path"]: row["body"] for row in read_stored_rows(data_dir, name)}


def get_data_file_mtimes(data_dir: Path) -> dict[str, int]:
    """Return the modification time of each data file under ``data_dir``, keyed by relative path."""
    return {
        str(path.relative_to(data_dir)): path.stat().st_mtime_ns
        for path in data_dir.rglob("part-*")
    }


def _normalize_value(value: Any) -> Any:
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, dict):
        return _normalize_value(list(value.values()))
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, list | tuple)
        else value
    )


def to_multiset(records: Iterable[tuple]) -> Counter:
    """Normalize rows into a multiset for order-independent comparison."""
    return Counter(map(_normalize_value, records))


def collect_dicts(df: DataFrame) -> list[dict[str, Any]]:
    """Collect a DataFrame as a list of dicts."""
    return df.toArrow().to_pylist()


def rows(df: DataFrame, columns: str = "*") -> Counter:
    """Collect the given space-separated columns as a multiset of tuples."""
    return to_multiset(collect_dicts(df.select(*columns.split())))


def run_sql(data_dir: str, statement: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the Parquet tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        result = connection.sql(statement)
        return list(result.columns), result.fetchall()


def assert_matches_sql(df: DataFrame, data_dir: str, statement: str) -> None:
    """Assert that a DataFrame has the same columns and rows as a DuckDB query, ignoring row order."""
    columns, records = run_sql(data_dir, statement)
    assert df.columns == columns, f"Columns are {df.columns}, not {columns}."
    actual, expected = rows(df), to_multiset(records)
    assert (
        actual == expected
    ), f"Extra: {list(actual - expected)[:3]}\nMissing: {list(expected - actual)[:3]}"


def get_final_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


class StageMetrics(NamedTuple):
    tasks: int
    shuffled_bytes: int
    shuffled_rows: int
    written_bytes: int
    bytes_to_driver: int
    rows_read: int


@contextlib.contextmanager
def measured(spark: SparkSession) -> Iterator[list[StageMetrics]]:
    """Yield a list that is populated on exit with metrics for each Spark stage in the block."""
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    stages = []
    sc.addJobTag(tag)
    try:
        yield stages
    finally:
        sc.removeJobTag(tag)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    job_ids = jvm_sc.statusTracker().getJobIdsForTag(tag)
    # Spark quickly evicts skipped stages from its status store.
    for stage_id in filter(
        tracker.getStageInfo,
        sorted({n for job_id in job_ids for n in tracker.getJobInfo(job_id).stageIds}),
    ):
        attempt = jvm_sc.statusStore().lastStageAttempt(stage_id)
        metrics = (
            attempt.numCompleteTasks(),
            attempt.shuffleWriteBytes(),
            attempt.shuffleWriteRecords(),
            attempt.outputBytes(),
        )
        stages.append(
            StageMetrics(*metrics, attempt.resultSize(), attempt.inputRecords())
        )


def count_output_tasks(df: DataFrame) -> int:
    """Count the tasks that produce output rows, i.e. the non-empty partitions."""
    return df.select(spark_partition_id()).distinct().count()


def find_components(edges: Iterable[tuple], nodes: Iterable = ()) -> dict:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find(node):
        while parent.setdefault(node, node) != node:
            node = parent[node]
        return node

    for src, dst in edges:
        low, high = sorted((find(src), find(dst)))
        parent[high] = low
    return {node: find(node) for node in parent}
