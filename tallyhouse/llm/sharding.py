"""Sharding by jump consistent hashing.

See Lamping and Veach, "A Fast, Minimal Memory, Consistent Hash Algorithm" (2014). A key seeds a pseudorandom sequence
of increasing shard ids, and is assigned to the last one below the shard count. The assignment depends only on the key
and the shard count, so no lookup table is needed. New shards take a proportional share of rows from every existing
shard, and no rows move between existing shards.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    col,
    explode,
    raise_error,
    struct,
    when,
    xxhash64,
)

from tallyhouse.llm.positions import with_positions
from tallyhouse.sources import storage
from tallyhouse.sources.tables import partitioned_writer

# The multiplier of the 64-bit linear congruential generator that defines the algorithm.
_JUMP_HASH_MULTIPLIER = np.uint64(2_862_933_555_777_941_757)
# An empty marker file named <prefix><shard count> is created once the table is fully written at that shard count.
_COMMIT_MARKER_PREFIX = "_SHARDS_"


def jump_hash(seeds: np.ndarray, num_shards: int) -> np.ndarray:
    """Return the shard id for each unsigned 64-bit seed. Each seed takes about ``ln(num_shards)`` jumps."""
    shard_ids = np.zeros(len(seeds), np.int64)
    active = np.arange(len(seeds))
    while len(active):
        seeds = seeds * _JUMP_HASH_MULTIPLIER + np.uint64(1)
        targets = (
            (shard_ids[active] + 1) * (2.0**31 / ((seeds >> np.uint64(33)) + 1))
        ).astype(np.int64)
        in_range = targets < num_shards
        active, seeds = active[in_range], seeds[in_range]
        shard_ids[active] = targets[in_range]
    return shard_ids.astype(np.int32)


def shard_for_key(key: Column | str, num_shards: int) -> Column:
    """Return the zero-based shard id for a key.

    The seed is the key's XXH64 hash, so the key's data type must not change. Null is a valid key.
    """
    if not 0 < num_shards < 2**31:
        raise ValueError(f"There cannot be {num_shards} shards.")

    def assign_shards(hashes: pa.Array) -> pa.Array:
        return pa.array(jump_hash(hashes.to_numpy().view(np.uint64), num_shards))

    return arrow_udf(assign_shards, "int")(xxhash64(key))


def assign_shard_slots(
    df: DataFrame, key: Column | str, num_shards: int, tie_break: Sequence[str] = ()
) -> DataFrame:
    """Add or replace the columns ``shard`` and ``slot``, a contiguous zero-based position within the shard.

    Slots are ordered by key hash, a stable pseudorandom order: rows keep their relative order when shards are added.
    Rows with the same key, including null, get consecutive slots ordered by the ``tie_break`` columns. No shard has to
    be sorted by a single task. Empty input returns no rows.
    """
    sort_key = struct(xxhash64(key), *tie_break).alias("order")
    packed = df.select(
        struct("*").alias("row"),
        shard_for_key(key, num_shards).alias("shard"),
        sort_key,
    )
    numbered, _ = with_positions(packed, "shard", ["order"])
    output_row = (
        col("row").withField("shard", col("shard")).withField("slot", col("position"))
    )
    return numbered.select(output_row.alias("row")).select("row.*")


def write_shards(df: DataFrame, path: str, key: Column | str, num_shards: int) -> None:
    """Write a new Parquet table with a ``shard=<n>`` partition for each non-empty shard.

    Large shards are written by multiple tasks. All columns are preserved, except that an existing ``shard`` column is
    replaced. An empty table can still be read and resharded.
    """
    partitioned_writer(
        df.withColumn("shard", shard_for_key(key, num_shards)), ["shard"]
    ).parquet(path)
    if not storage.glob(df.sparkSession, path, "shard=*"):
        df.drop("shard").limit(0).write.parquet(f"{path}/shard=0")
    storage.touch(df.sparkSession, path, [f"{_COMMIT_MARKER_PREFIX}{num_shards}"])


def list_shard_counts(spark: SparkSession, path: str) -> list[int]:
    """Return a table's committed shard counts in ascending order. Interrupted writes and reshards are excluded."""
    return sorted(
        int(name.removeprefix(_COMMIT_MARKER_PREFIX))
        for name in storage.glob(spark, path, f"{_COMMIT_MARKER_PREFIX}*")
    )


def append_rows(df: DataFrame, path: str, key: Column | str) -> None:
    """Append rows without reading or moving existing data. Rows are not deduplicated, and empty input is allowed.

    Each row is written to its shard for every count in :func:`list_shard_counts`, as if it were in the initial write.
    """
    if not (shard_counts := list_shard_counts(df.sparkSession, path)):
        raise ValueError(f"There is no sharded table at {path}.")
    target_shards = array_distinct(
        array(*(shard_for_key(key, num_shards) for num_shards in shard_counts))
    )
    partitioned_writer(df.withColumn("shard", explode(target_shards)), ["shard"]).mode(
        "append"
    ).parquet(path)


def append_shards(
    spark: SparkSession,
    path: str,
    key: Column | str,
    num_shards: int,
    new_num_shards: int,
) -> None:
    """Reshard a table from ``num_shards`` up to ``new_num_shards``, writing only the rows that move. Idempotent.

    Existing shards are not modified, so the table can be read at the old and new shard counts concurrently. To allow
    this, resharding must start from the largest count in :func:`list_shard_counts`.
    """
    shard_counts = list_shard_counts(spark, path)
    if num_shards <= new_num_shards and new_num_shards in shard_counts:
        return
    if new_num_shards < num_shards or shard_counts[-1:] != [num_shards]:
        raise ValueError(
            f"A table that has had {shard_counts} shards cannot grow from {num_shards} to {new_num_shards}."
        )
    resharded = read_shards(spark, path, key, num_shards).withColumn(
        "shard", shard_for_key(key, new_num_shards)
    )
    writer = partitioned_writer(resharded.filter(col("shard") >= num_shards), ["shard"])
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)
    storage.touch(spark, path, [f"{_COMMIT_MARKER_PREFIX}{new_num_shards}"])


def read_shards(
    spark: SparkSession, path: str, key: Column | str, num_shards: int
) -> DataFrame:
    """Read each row once, at a shard count from :func:`list_shard_counts`. Filtering on ``shard`` prunes partitions.

    Any other shard count would lose rows and is rejected. A different key would also lose rows. It fails the job on
    the first row that hashes to a lower shard than the one storing it, since rows only ever move to higher shards.
    """
    if num_shards not in (shard_counts := list_shard_counts(spark, path)):
        raise ValueError(
            f"The table at {path} has had {shard_counts} shards, but never {num_shards}."
        )
    stored = col("shard")
    expected = shard_for_key(key, num_shards)
    error = raise_error(f"The table at {path} was sharded by another key.")
    return (
        spark.read.parquet(path)
        .filter(stored < num_shards)
        .filter(when(expected < stored, error).otherwise(expected == stored))
    )
