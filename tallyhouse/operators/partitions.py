"""Filter a table to selected partitions without a join."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_join, col, isnull

from tallyhouse.operators.relational import collect_bounded

# Partitions are time-based, so their number does not grow with data volume.
MAX_PARTITIONS = 100_000

_SEPARATOR, _NULL = "\0", "\1"


def partition_values(rows: DataFrame, columns: Sequence[str]) -> list[tuple[str, ...]]:
    """Collect the distinct combinations of partition column values in ``rows``."""
    return [
        tuple(row)
        for row in collect_bounded(
            rows.select(*columns).distinct(), MAX_PARTITIONS, "partitions"
        )
    ]


def in_partitions(
    columns: Sequence[str], partitions: Collection[tuple[str | None, ...]]
) -> Column:
    """Build a predicate for the given partitions, with per-column filters that let Parquet skip row groups."""
    partition_key = array_join(array(*columns), _SEPARATOR, _NULL)
    predicate = partition_key.isin(
        [
            _SEPARATOR.join(_NULL if value is None else value for value in partition)
            for partition in partitions
        ]
    )
    for index, column in enumerate(columns):
        values = {partition[index] for partition in partitions}
        in_values = col(column).isin(sorted(values - {None}))
        predicate &= in_values | isnull(column) if None in values else in_values
    return predicate
