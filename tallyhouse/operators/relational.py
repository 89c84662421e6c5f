"""Skew-tolerant joins, unions and per-group selections."""

from __future__ import annotations

import functools
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, max_by, min_by, negative, struct

# Broadcast threshold in rows: at most a few megabytes for narrow tables of IDs and numbers.
_BROADCAST_ROWS = 200_000


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables by column name, filling missing columns with nulls."""
    return functools.reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to ``lookup`` on null-safe keys, so that adaptive query execution can split skewed partitions.

    Spark splits a skewed join partition only if both sides come directly from a shuffle. A table that was just
    aggregated by the join keys does not, because its partitioning is reused, so all rows of a hot key would go to one
    task. A null-safe comparison hashes differently, which forces a separate exchange for the lookup table. Spark still
    broadcasts it if its runtime size is small enough.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    condition = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    return rows.join(lookup.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def is_broadcastable(row_count: int) -> bool:
    """Return whether a narrow table with ``row_count`` rows is small enough to broadcast."""
    return row_count <= _BROADCAST_ROWS


def broadcast_if_small(table: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a narrow table if ``row_count`` is within the threshold; otherwise return it as is."""
    return broadcast(table) if is_broadcastable(row_count) else table


def hint_shuffle_join(table: DataFrame) -> DataFrame:
    """Add a sort-merge join hint so that a table that grows with the data is never broadcast.

    Spark estimates a stored table's size from its compressed files, and every broadcast passes through the driver. In
    an iterative algorithm, that would send the entire state to the driver on each iteration.
    """
    return table.hint("merge")


def get_latest_rows(
    rows: DataFrame, keys: Sequence[str], order: Column | str, *aggregates: Column
) -> DataFrame:
    """Return the full row with the highest ``order`` per key, preserving nulls, plus any ``aggregates`` of its group.

    This uses an aggregate rather than a window, so each task shuffles at most one row per key.
    """
    value_cols = [name for name in rows.columns if name not in keys]
    grouped = rows.groupBy(*keys).agg(
        max_by(struct(*value_cols), order).alias("_latest"), *aggregates
    )
    return grouped.select(*keys, "_latest.*", *grouped.columns[len(keys) + 1 :])


def top_k(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their 1-based row number in ``place``.

    Spark also applies the row number limit before the shuffle, so each task sends at most ``k`` rows of a hot group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("place", row_number).filter(col("place") <= k)


def arg_max(name: Column | str, score: Column | str) -> Column:
    """Return an aggregate that selects the ``name`` with the highest ``score``, breaking ties by smallest name."""
    return min_by(name, struct(negative(score), name))


def collect_bounded(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small result, such as the reporting periods. Raise ``ValueError`` above ``limit``; never truncate."""
    collected = rows.limit(limit + 1).collect()
    if len(collected) > limit:
        raise ValueError(f"Expected at most {limit} {description}.")
    return collected
