"""Skew-aware partitioning for pairwise comparisons within buckets that may be too large for a single task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tallyhouse.operators.relational import broadcast_if_small
from tallyhouse.scratch import materialize_and_count, stage

CELL_KEY = ("bucket", "cell")


def partition_into_cells(df: DataFrame, hash_key: Column, tile_size: int) -> DataFrame:
    """Repartition and sort rows with a non-null ``bucket`` into ``CELL_KEY`` groups of at most about two tiles.

    A bucket of up to two tiles forms a single cell. Larger buckets are hashed into tiles by ``hash_key`` and get one
    cell per pair of tiles, so any two rows in a bucket share a cell. Each row is assigned a ``tile`` and is flagged
    ``at_home`` in exactly one cell. Count same-tile pairs only in that cell to count every pair exactly once.
    """
    sizes = df.groupBy("bucket").count().filter(col("count") > 2 * tile_size)
    oversized, n_oversized = materialize_and_count(
        stage, sizes.select("bucket", ceil(col("count") / tile_size).alias("tiles"))
    )
    tiled = df.join(
        broadcast_if_small(oversized, n_oversized), "bucket", "left"
    ).fillna({"tiles": 1})

    n_tiles = col("tiles")
    tile = col("tile")
    step = col("step")
    steps = sequence(lit(1), greatest(n_tiles - 1, lit(1)))
    replicated = tiled.withColumn("tile", pmod(xxhash64(hash_key), n_tiles)).withColumn(
        "step", explode(steps)
    )
    other_tile = (tile + step) % n_tiles
    cell = least(tile, other_tile) * n_tiles + greatest(tile, other_tile)
    cells = replicated.select(
        *df.columns, cell.alias("cell"), "tile", (step == 1).alias("at_home")
    )
    return cells.repartition(*CELL_KEY).sortWithinPartitions(*CELL_KEY)
