"""Compact per-filer fragments into one CSV table per filing type and period.

An output partition is finished once it contains a marker file, which is written only after Spark commits the data.
Finished partitions are skipped unless forced, so an interrupted run can simply be restarted. A forced run overwrites
the tables in full, which removes the output of any period whose fragments no longer contain records.
"""

from __future__ import annotations

import functools
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    posexplode_outer,
    when,
)

from tallyhouse.functions.decoding import undecodable
from tallyhouse.functions.paths import NULL_PARTITION
from tallyhouse.operators.partitions import in_partitions, partition_values
from tallyhouse.operators.relational import union_all
from tallyhouse.schemas import FILING_TYPES, PERIOD_KEY
from tallyhouse.scratch import checkpoint, stage
from tallyhouse.session import run_concurrently
from tallyhouse.sources import storage
from tallyhouse.sources.csv_tables import write_period_csv
from tallyhouse.sources.documents import damage, position, valid_body, unreadable
from tallyhouse.sources.fragments import (
    FRAGMENT_PARTITION_COLUMNS,
    parse_records,
    build_cast_expressions,
    with_fragment_keys,
)
from tallyhouse.sources.quarantine import quarantine, read_quarantine

_FINISHED = "_FINISHED"
_PERIOD_PARTITION_GLOB = "year=*/period=*"


def tables_folder(out_dir: str) -> str:
    """Return the root path of the consolidated tables."""
    return f"{out_dir}/tables"


def _parse_partition_values(path: str) -> tuple[str, ...]:
    return tuple(unquote(segment.rpartition("=")[2]) for segment in path.split("/"))


def list_finished_outputs(spark: SparkSession, out_dir: str) -> list[tuple[str, ...]]:
    """List the filing type, year and period of every finished partition."""
    markers = storage.glob(
        spark, tables_folder(out_dir), f"*/{_PERIOD_PARTITION_GLOB}/{_FINISHED}"
    )
    return [_parse_partition_values(marker)[:-1] for marker in markers]


def is_unfinished(spark: SparkSession, out_dir: str) -> Column:
    """Build a predicate matching unfinished partitions, whose fragments still need to be read."""
    return ~in_partitions(
        FRAGMENT_PARTITION_COLUMNS, list_finished_outputs(spark, out_dir)
    )


def consolidate(fragments: DataFrame, out_dir: str, force: bool = False) -> DataFrame:
    """Write non-empty partitions, skipping finished ones unless ``force`` is set, and quarantine unreadable fragments.

    Returns the ``fragments`` and ``unreadable`` counts for each filing type and period processed.
    """
    spark = fragments.sparkSession
    skipped_partitions = [] if force else list_finished_outputs(spark, out_dir)
    is_skipped = in_partitions(FRAGMENT_PARTITION_COLUMNS, skipped_partitions)
    pending = with_fragment_keys(fragments).filter(~is_skipped)

    is_unreadable = isnotnull("body")
    is_record = isnotnull("index")
    # Sort by filing type so that each step below reads only its own part of the staged table.
    parsed = pending.sortWithinPartitions("filing_type").withColumn(
        "records", parse_records(valid_body(pending))
    )
    pruned = parsed.withColumn("body", when(isnull("records"), col("body")))
    columns = (
        *FRAGMENT_PARTITION_COLUMNS,
        "file_path",
        position(pending),
        "body",
        damage(pending).alias("damage"),
        undecodable(pending),
    )
    exploded = pruned.select(
        *columns, posexplode_outer("records").alias("index", "record")
    )
    staged = stage(
        exploded.selectExpr("* EXCEPT (record)", *build_cast_expressions("record")),
        clustered=True,
    )
    rejected = unreadable(staged.filter(is_unreadable))
    if skipped_partitions:
        previously_rejected = read_quarantine(spark, out_dir).filter(
            col("source") == "filing_fragments"
        )
        rejected = union_all(
            [
                rejected,
                checkpoint(with_fragment_keys(previously_rejected).filter(is_skipped)),
            ]
        )
    # Write the quarantine first: once a partition is marked finished, later runs do not read its fragments again.
    _, pending_partitions = run_concurrently(
        spark,
        lambda: quarantine(rejected, out_dir, "filing_fragments"),
        lambda: (
            set()
            if force
            else set(
                partition_values(staged.filter(is_record), FRAGMENT_PARTITION_COLUMNS)
            )
        ),
    )

    def is_new(partition: tuple[str, ...]) -> bool:
        # A forced run leaves only the partitions it wrote, so there is no need to scan the records to identify them.
        return (
            NULL_PARTITION not in partition
            if force
            else partition in pending_partitions
        )

    def write_table(filing_type: str) -> None:
        folder = tables_folder(out_dir)
        records = staged.filter(is_record & (col("filing_type") == filing_type))
        write_period_csv(
            records,
            folder,
            filing_type,
            keep_others=not force,
            order=["file_path", "position", "index"],
        )
        paths = storage.glob(spark, folder, f"{filing_type}/{_PERIOD_PARTITION_GLOB}")
        storage.touch(
            spark,
            folder,
            [
                f"{path}/{_FINISHED}"
                for path in paths
                if is_new(_parse_partition_values(path))
            ],
        )

    filing_types = (
        FILING_TYPES
        if force
        else {filing_type for filing_type, *_ in pending_partitions}
    )
    run_concurrently(
        spark,
        *(functools.partial(write_table, filing_type) for filing_type in filing_types),
    )
    return (
        staged.filter("position = 0 AND zeroifnull(index) = 0")
        .groupBy("filing_type", *PERIOD_KEY)
        .agg(count("*").alias("fragments"), count_if(is_unreadable).alias("unreadable"))
    )
