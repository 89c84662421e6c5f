"""Distributed row numbering for groups that are too large for a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id, spark_partition_id

from tallyhouse.operators.relational import broadcast_if_small, lookup_join
from tallyhouse.scratch import materialize_and_count, stage
from tallyhouse.session import shuffle_partitions


def with_positions(
    df: DataFrame, group_col: str, order_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Add ``group_size`` and a consecutive 0-based ``position`` within each group, in ascending ``order_cols`` order.

    Rows are range-partitioned evenly, regardless of group boundaries or ties. Each partition numbers its rows locally,
    and the cumulative sum needs only one count per partition and group. Also returns a DataFrame with the
    ``group_size`` of each group.
    """
    with_tiebreaker = stage(df.withColumn("_tie", monotonically_increasing_id()))
    keys = [group_col, *order_cols, "_tie"]
    partitioned = with_tiebreaker.repartitionByRange(
        shuffle_partitions(df.sparkSession), *keys
    ).sortWithinPartitions(*keys)
    # Range boundaries are sampled, so materialize the result to ensure the rows and counts use the same partitioning.
    id_cols = {"_range": spark_partition_id(), "_number": monotonically_increasing_id()}
    numbered = stage(partitioned.drop("_tie").withColumns(id_cols))

    range_stats = numbered.groupBy(group_col, "_range").agg(
        F.count("*").alias("rows"), F.min("_number").alias("first")
    )
    group_window = Window.partitionBy(group_col)
    offset = (
        F.sum("rows").over(group_window.orderBy("_range")) - col("rows") - col("first")
    )
    range_stats = range_stats.select(
        group_col,
        "_range",
        offset.alias("_shift"),
        F.sum("rows").over(group_window).alias("group_size"),
    )
    range_stats, count = materialize_and_count(stage, range_stats)
    with_offsets = lookup_join(
        numbered, broadcast_if_small(range_stats, count), [group_col, "_range"]
    )
    position = (col("_number") + col("_shift")).alias("position")
    return (
        with_offsets.select(*df.columns, position, "group_size"),
        range_stats.select(group_col, "group_size").distinct(),
    )
