"""Extract data to one plain JSON file per filer, readable without Spark.

The files have the same content as the packed output of :mod:`tallyhouse.plans.extract`. Each is written atomically. A
run overwrites the files of the filers in its input and deletes none, so partial deliveries can be loaded the same way.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    concat_ws,
    forall,
    lit,
    map_values,
    size,
)

from tallyhouse.functions import paths
from tallyhouse.functions.money import add_ignoring_nulls
from tallyhouse.operators.relational import union_all
from tallyhouse.plans.extract import (
    audit_filings,
    matrices_to_documents,
    audit_summaries,
)
from tallyhouse.schemas import TOTAL_TYPE
from tallyhouse.scratch import checkpoint, stage
from tallyhouse.session import run_concurrently
from tallyhouse.sources import summaries
from tallyhouse.sources.exports import Delivery
from tallyhouse.sources.files import (
    FRAGMENTS,
    MATRICES,
    FilePattern,
    find_files,
    read_texts,
)
from tallyhouse.sources.fragments import (
    FRAGMENT_PARTITION_COLUMNS,
    record_amounts,
    to_fragments,
)
from tallyhouse.sources.named_files import write_files
from tallyhouse.sources.quarantine import quarantine

EXPORTS, SUMMARIES = "exports", "summaries"

_EXTENSION = ".json"


def publish_filings(
    delivery: Delivery, out_dir: str, incremental: bool = False
) -> DataFrame:
    """Write ``exports/<type>/<year>/<period>/<filer>.json`` and return an audit report of the delivered files.

    Rejected files are quarantined, replacing all previous entries or, if ``incremental``, only those for these files.
    """
    delivery = delivery.staged()
    run_concurrently(
        delivery.files.sparkSession,
        lambda: _publish_documents(
            to_fragments(delivery),
            FRAGMENT_PARTITION_COLUMNS,
            out_dir,
            EXPORTS,
            incremental,
        ),
        lambda: quarantine(
            delivery.rejected(),
            out_dir,
            "export_files",
            delivery.files if incremental else None,
        ),
    )
    return audit_filings(delivery)


def publish_summaries(
    pages_df: DataFrame, out_dir: str, incremental: bool = False
) -> DataFrame:
    """Write ``summaries/<year>/<filer>.json`` and return a page audit. Quarantines like :func:`publish_filings`."""
    parsed_df = checkpoint(summaries.parse_pages(pages_df))
    run_concurrently(
        pages_df.sparkSession,
        lambda: _publish_documents(
            matrices_to_documents(summaries.extract_page_matrices(parsed_df)),
            ["year"],
            out_dir,
            SUMMARIES,
            incremental,
        ),
        lambda: quarantine(
            summaries.get_rejected_pages(parsed_df),
            out_dir,
            "summary_pages",
            parsed_df if incremental else None,
        ),
    )
    return audit_summaries(parsed_df)


def _publish_documents(
    chunks_df: DataFrame,
    partition_columns: Sequence[str],
    out_dir: str,
    zone: str,
    incremental: bool,
) -> None:
    """Write the documents under ``zone``, quarantining any whose key is not a valid file path."""
    segments = [coalesce(column, lit("")) for column in (*partition_columns, "name")]
    is_valid = forall(
        array(*segments),
        lambda name: paths.is_safe_name(name, paths.MAX_NAME_BYTES - len(_EXTENSION)),
    )
    file_path = concat(concat_ws("/", *segments), lit(_EXTENSION))
    staged_df = stage(
        chunks_df.select(
            file_path.alias("file_path"), "part", "text", is_valid.alias("fits")
        )
    )
    invalid_df = staged_df.filter("NOT fits").selectExpr(
        "file_path", "'bad_name' AS reason", "part AS position", "text AS body"
    )
    run_concurrently(
        chunks_df.sparkSession,
        lambda: write_files(
            staged_df.filter("fits").withColumnRenamed("text", "content"),
            f"{out_dir}/{zone}",
        ),
        lambda: quarantine(
            invalid_df, out_dir, f"plain_{zone}", staged_df if incremental else None
        ),
    )


def read_published_files(spark: SparkSession, out_dir: str) -> DataFrame:
    """Return each published file's ``file_path``, ``body``, record or cell count (``items``) and total ``amount``."""

    def read_zone(zone: str, pattern: FilePattern) -> DataFrame:
        files_df = read_texts(
            find_files(spark, f"{out_dir}/{zone}", pattern), f"{out_dir}/{zone}"
        )
        return files_df.select(
            concat(lit(f"{zone}/"), "file_path").alias("file_path"), "body"
        )

    fragments_df, matrices_df = run_concurrently(
        spark,
        lambda: read_zone(EXPORTS, FRAGMENTS),
        lambda: read_zone(SUMMARIES, MATRICES),
    )
    total_amount = aggregate(
        "amounts", lit(None).cast(TOTAL_TYPE), lambda acc, x: add_ignoring_nulls(acc, x)
    )
    fragments_df = fragments_df.withColumn("amounts", record_amounts("body"))
    fragments_df = fragments_df.select(
        "file_path",
        "body",
        size("amounts").alias("items"),
        total_amount.alias("amount"),
    )
    matrix_rows = map_values(summaries.parse_matrix("body"))
    cell_count = aggregate(
        matrix_rows, lit(0).cast("long"), lambda acc, row: acc + size(row)
    )
    return union_all([fragments_df, matrices_df.withColumn("items", cell_count)])
