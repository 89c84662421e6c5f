"""Skew-tolerant window functions for groups of any size.

A Spark window processes each group in a single task. :func:`scan_groups` gives the same results, but detects oversized
groups and range-partitions them into slices. Each slice is scanned independently, and its results are then merged with
a one-row carry that summarizes the preceding or following slices.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    last,
    lit,
    max_by,
    min_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from tallyhouse.operators.relational import broadcast_if_small, lookup_join, union_all
from tallyhouse.scratch import checkpoint, materialize_and_count, stage
from tallyhouse.session import shuffle_partitions

# Session config key for the row count above which a group is split into slices.
HOT_GROUP_ROWS = "spark.tallyhouse.hotGroupRows"
_DEFAULT_HOT_GROUP_ROWS = "500000"
# Hash buckets average a tenth of that threshold, so it takes a large group to push one over it.
_BUCKETS_PER_LIMIT = 10

_ENTIRE_GROUP_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)
_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)


@dataclass(frozen=True)
class Scan:
    """A window function decomposed so that it can be computed slice by slice."""

    within: Callable[[WindowSpec], Column]
    """Compute each row's slice-local result, given the window over its slice."""
    summary: Callable[[Column], Column]
    """Aggregate a slice into the summary used by other slices, given each row's sort key."""
    across: Callable[[Column, WindowSpec], Column]
    """Compute a slice's carry, given the summaries and the window over its group's slices."""
    merge: Callable[[Column, Column], Column]
    """Combine a row's slice-local result with its slice's carry to produce the final result."""


def _null_safe_add(own: Column, inherited: Column) -> Column:
    return coalesce(own + inherited, own, inherited)


def running_sum(value: Column) -> Scan:
    """Return a scan for the cumulative sum of ``value``, including the current row."""
    return Scan(
        within=lambda rows: F.sum(value).over(rows.rowsBetween(*_CUMULATIVE_FRAME)),
        summary=lambda sort_key: F.sum(value),
        across=lambda summary, slices: F.sum(summary).over(
            slices.rowsBetween(*_PRECEDING_FRAME)
        ),
        merge=_null_safe_add,
    )


def row_number() -> Scan:
    """Return a scan for the 1-based row number within each group, as a 64-bit integer."""
    return running_sum(lit(1))


def _group_aggregate(agg_func: Callable[[Column], Column], value: Column) -> Scan:
    return Scan(
        within=lambda rows: agg_func(value).over(
            rows.rowsBetween(*_ENTIRE_GROUP_FRAME)
        ),
        summary=lambda sort_key: agg_func(value),
        across=lambda summary, slices: agg_func(summary).over(
            slices.rowsBetween(*_ENTIRE_GROUP_FRAME)
        ),
        merge=lambda own, inherited: coalesce(inherited, own),
    )


def group_sum(value: Column) -> Scan:
    """Return a scan that gives each row the sum of ``value`` over its entire group."""
    return _group_aggregate(F.sum, value)


def group_min(value: Column) -> Scan:
    """Return a scan that gives each row the minimum ``value`` of its entire group."""
    return _group_aggregate(F.min, value)


def group_max(value: Column) -> Scan:
    """Return a scan that gives each row the maximum ``value`` of its entire group."""
    return _group_aggregate(F.max, value)


def lag(value: Column) -> Scan:
    """Return a scan for the previous row's ``value``, which must be non-null; wrap nullable values in a struct."""
    return Scan(
        within=lambda rows: F.lag(value).over(rows),
        summary=lambda sort_key: max_by(value, sort_key),
        across=lambda summary, slices: F.lag(summary).over(slices),
        merge=coalesce,
    )


def lead(value: Column) -> Scan:
    """Return a scan for the next row's ``value``, which must be non-null; wrap nullable values in a struct."""
    return Scan(
        within=lambda rows: F.lead(value).over(rows),
        summary=lambda sort_key: min_by(value, sort_key),
        across=lambda summary, slices: F.lead(summary).over(slices),
        merge=coalesce,
    )


def forward_fill(value: Column) -> Scan:
    """Return a scan for the last non-null ``value`` up to and including the current row."""
    return Scan(
        within=lambda rows: last(value, ignorenulls=True).over(
            rows.rowsBetween(*_CUMULATIVE_FRAME)
        ),
        summary=lambda sort_key: max_by(value, when(value.isNotNull(), sort_key)),
        across=lambda summary, slices: last(summary, ignorenulls=True).over(
            slices.rowsBetween(*_PRECEDING_FRAME)
        ),
        merge=coalesce,
    )


def scan_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    row_count: int | None = None,
    **scans: Scan,
) -> DataFrame:
    """Add one column per scan, evaluated over each group in ascending ``order``, which must have no ties.

    ``rows`` is read more than once, so stage it first if it is expensive to compute. If ``row_count`` is given, skew
    detection shuffles one count per hash bucket instead of one per group.
    """
    group_window = Window.partitionBy(*keys).orderBy(*order)
    unsliced = rows.withColumns(
        {name: scan.within(group_window) for name, scan in scans.items()}
    )
    threshold = int(rows.sparkSession.conf.get(HOT_GROUP_ROWS, _DEFAULT_HOT_GROUP_ROWS))
    # Count rows by key hash. A collision may slice a group unnecessarily, but does not affect the results.
    group_hash = xxhash64(*keys)
    if row_count:
        group_hash = pmod(
            group_hash, lit(_BUCKETS_PER_LIMIT * row_count // threshold + 1)
        )
    hashed = rows.withColumn("_group", group_hash)
    oversized, n_oversized = materialize_and_count(
        checkpoint, hashed.groupBy("_group").count().filter(col("count") > threshold)
    )
    if not n_oversized:
        return unsliced

    hot_groups = broadcast_if_small(oversized.select("_group"), n_oversized)
    hot_rows, other_rows = (
        lookup_join(hashed, hot_groups, ["_group"], how)
        for how in ("left_semi", "left_anti")
    )
    # Range boundaries are sampled, so stage the result to ensure that rows and summaries use the same slices.
    range_partitioned = hot_rows.repartitionByRange(
        shuffle_partitions(rows.sparkSession), *keys, *order
    )
    slice_id = expr(f"monotonically_increasing_id() DIV {threshold}")
    sliced = stage(
        range_partitioned.sortWithinPartitions(*keys, *order).withColumn(
            "_slice", slice_id
        )
    )
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(*order)
    scanned = union_all([sliced, other_rows]).withColumns(
        {name: scan.within(slice_window) for name, scan in scans.items()}
    )
    with_carry = lookup_join(
        scanned,
        stage(_compute_slice_carry(sliced, keys, order, scans)),
        [*keys, "_slice"],
        "left",
    )
    result_types = {name: unsliced.schema.toNullable()[name].dataType for name in scans}
    results = {
        name: scan.merge(col(name), col(f"_inherited_{name}")).cast(result_types[name])
        for name, scan in scans.items()
    }
    return with_carry.withColumns(results).select(*unsliced.columns)


def _compute_slice_carry(
    sliced: DataFrame, keys: Sequence[str], order: Sequence[str], scans: dict[str, Scan]
) -> DataFrame:
    sort_key = struct(*order)
    summaries = sliced.groupBy(*keys, "_slice").agg(
        *(scan.summary(sort_key).alias(name) for name, scan in scans.items())
    )
    summary_window = Window.partitionBy(*keys).orderBy("_slice")
    return summaries.select(
        *keys,
        "_slice",
        *(
            scan.across(col(name), summary_window).alias(f"_inherited_{name}")
            for name, scan in scans.items()
        ),
    )


def as_of_join(
    rows: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tiebreaker_col: str,
) -> DataFrame:
    """Join each row to its key's latest version at or before its ``time_col``, with nulls if there is none.

    Both tables must have ``keys``, ``time_col`` and ``tiebreaker_col``. The tiebreaker must be unique within each
    table; among versions with the same timestamp, the highest is used. The tables are unioned and forward-filled, which
    avoids generating row-version pairs.
    """
    shared_cols = [*keys, time_col, tiebreaker_col]
    version_values = struct(
        *(name for name in versions.columns if name not in shared_cols)
    )
    combined = union_all(
        [
            rows.withColumn("_is_row", lit(True)),
            versions.select(
                *shared_cols,
                version_values.alias("_version"),
                lit(False).alias("_is_row"),
            ),
        ]
    )
    filled = scan_groups(
        stage(combined),
        keys,
        [time_col, "_is_row", tiebreaker_col],
        _current=forward_fill(col("_version")),
    )
    return filled.filter("_is_row").select(*rows.columns, "_current.*")


def lower_medians(value_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each group's exact lower ``median`` and ``size`` from the ``count`` of each distinct ``value``."""
    count = col("count")
    scanned = scan_groups(
        value_counts, keys, ["value"], reached=running_sum(count), size=group_sum(count)
    )
    is_median = (2 * col("reached") >= col("size")) & (
        2 * (col("reached") - count) < col("size")
    )
    return scanned.filter(is_median).select(*keys, col("value").alias("median"), "size")
