"""Base classes for streaming jobs with checkpointing and idempotent writes."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, xxhash64
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.operators.partitions import in_partitions, partition_values
from tallyhouse.operators.relational import lookup_join
from tallyhouse.schemas import PERIOD_KEY
from tallyhouse.scratch import stage, staging_scope
from tallyhouse.sources import storage
from tallyhouse.sources.tables import empty_table, partitioned_writer
from tallyhouse.sources.versioned import KeyedTable


class StreamJob(ABC):
    """A streaming job with its checkpoint and tables in ``folder``. Reusing the folder resumes from the checkpoint."""

    output_mode = "append"

    def __init__(self, stream: DataFrame, folder: str) -> None:
        self.spark = stream.sparkSession
        self.stream = stream
        self.folder = folder
        self.progress = f"{folder}/progress"

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's tables. Implementations must be idempotent.

        Staged data is cleaned up after each batch, so the job can run indefinitely.
        """

    def start(self, **trigger: bool | str) -> StreamingQuery:
        """Start the job in the background with a Spark trigger, such as ``processingTime="1 minute"``."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with staging_scope(self.spark):
                self.process(batch_df, batch_id)

        writer = self.stream.writeStream.outputMode(self.output_mode).foreachBatch(
            process_batch
        )
        return (
            writer.option("checkpointLocation", self.progress)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self) -> None:
        """Process all available data, then stop."""
        self.start(availableNow=True).awaitTermination()


class RunningAggregate(StreamJob):
    """Upserts a streaming aggregation into a table. Spark keeps a state row per key; only changed keys are written."""

    output_mode = "update"

    def __init__(self, aggregated: DataFrame, key: Sequence[str], folder: str) -> None:
        super().__init__(aggregated, folder)
        self.table = KeyedTable(self.spark, f"{folder}/table", aggregated.schema, key)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch_df, batch_id)


class KeyedRecomputeJob(StreamJob):
    """Maintains results that depend on each key's full history and can change when late data arrives.

    History is unbounded, so it is stored in Parquet, partitioned by period and batch, rather than in a state row. Each
    micro-batch recomputes the affected keys with the batch function ``compute`` and writes only the changed results.
    ``key`` must include year and period, and ``compute`` must return at most one row per key.
    """

    def __init__(
        self,
        stream: DataFrame,
        key: Sequence[str],
        compute: Callable[[DataFrame], DataFrame],
        folder: str,
    ) -> None:
        super().__init__(stream, folder)
        self.key = key
        self.compute = compute
        self.history = f"{folder}/history"
        schema = compute(empty_table(self.spark, stream.schema)).schema
        self.table = KeyedTable(self.spark, f"{folder}/table", schema, key, PERIOD_KEY)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        # Partition by a hash so the folder name is valid regardless of the characters in year and period.
        staged_batch = stage(batch_df.withColumn("period_hash", xxhash64(*PERIOD_KEY)))
        writer = partitioned_writer(
            staged_batch.withColumn("batch", lit(batch_id)), ["period_hash", "batch"]
        )
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            self.history
        )
        periods = (
            partition_values(staged_batch, ["period_hash", *PERIOD_KEY])
            if batch_id
            else []
        )
        if not periods:
            self.table.upsert(
                self.compute(staged_batch.select(*batch_df.columns)), batch_id
            )
            return

        affected_keys = stage(staged_batch.select(*self.key).distinct())
        folders = {
            storage.escape_glob(f"{self.history}/period_hash={period_hash}")
            for period_hash, *_ in periods
        }
        history = self.spark.read.schema(batch_df.schema).parquet(
            *folders, recursiveFileLookup=True
        )
        stored = self.table.read(before=batch_id).filter(
            in_partitions(PERIOD_KEY, [period[1:] for period in periods])
        )
        history, previous = (
            lookup_join(df, affected_keys, self.key, "left_semi")
            for df in (history, stored)
        )
        current = stage(self.compute(stage(history)))
        updates = lookup_join(current, previous, current.columns, "left_anti")
        self.table.upsert(
            updates,
            batch_id,
            withdraw=lookup_join(
                previous, current.select(*self.key), self.key, "left_anti"
            ),
        )
