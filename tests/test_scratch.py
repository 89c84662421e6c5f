"""Tests for checkpointing and staging intermediate results."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col

from tallyhouse.scratch import (
    checkpoint,
    materialize_and_count,
    drop_staged,
    shared_folder,
    stage,
    staging_scope,
)
from tallyhouse.session import run_concurrently


class FakeSparkContext:
    """SparkContext stub with only the members needed to resolve the checkpoint directory."""

    def __init__(self, master: str) -> None:
        self.master = master
        self.folder = None

    def getCheckpointDir(self) -> str | None:
        return self.folder

    def setCheckpointDir(self, checkpoint_dir: str) -> None:
        self.folder = f"{checkpoint_dir}/application"


@pytest.mark.parametrize("master", ["yarn", "local[8]"])
def test_uses_configured_checkpoint_dir(master):
    session = SimpleNamespace(
        sparkContext=FakeSparkContext(master),
        conf={"spark.checkpoint.dir": "hdfs://cluster/shared"},
    )
    assert (
        shared_folder(session)
        == shared_folder(session)
        == "hdfs://cluster/shared/application"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_does_not_fall_back_to_local_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=FakeSparkContext(master), conf={}))


@pytest.mark.parametrize("store", [checkpoint, stage])
def test_counts_rows_during_materialization(spark, store):
    df = spark.range(10).groupBy("id").count()
    materialized_df, small_count, even_count = materialize_and_count(
        store, df, col("id") < 3, col("id") % 2 == 0
    )
    assert (materialized_df.count(), small_count, even_count) == (10, 3, 5)
    assert (
        materialize_and_count(
            store, df.join(df.filter("count > 1"), "id", "left_semi")
        )[1]
        == 0
    )


def is_on_disk(staged) -> bool:
    return all(Path(urlparse(uri).path).exists() for uri in staged.inputFiles())


def test_staging_scope_drops_only_its_own_tables_even_on_failure(spark):
    unscoped_df = stage(spark.range(3))
    with pytest.raises(ZeroDivisionError), staging_scope(spark):
        scoped_dfs = [
            stage(spark.range(3)),
            *run_concurrently(spark, lambda: stage(spark.range(3))),
        ]
        assert all(map(is_on_disk, scoped_dfs))
        raise ZeroDivisionError
    assert (
        not any(map(is_on_disk, scoped_dfs))
        and is_on_disk(unscoped_df)
        and is_on_disk(stage(spark.range(3)))
    )


def test_only_staged_tables_can_be_dropped(spark, tmp_path):
    staged_df = stage(spark.range(3))
    staged_df.write.parquet(f"{tmp_path}/own")
    drop_staged(staged_df)
    with pytest.raises(KeyError):
        drop_staged(unstaged_df := spark.read.parquet(f"{tmp_path}/own"))
    assert is_on_disk(unstaged_df) and not is_on_disk(staged_df)
