"""Extract JSON documents from raw downloads: fragments from export files, and matrices from summary pages.

Extraction fully overwrites the folder, so a rerun gives the same result as a run into an empty one. To keep filers that
are absent from a delivery, upsert it with :mod:`tallyhouse.plans.merge` instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    collect_set,
    count_if,
    lit,
    posexplode_outer,
    regexp_extract_all,
    sort_array,
    to_json,
    when,
    zeroifnull,
)

from tallyhouse.operators.relational import union_all
from tallyhouse.scratch import checkpoint
from tallyhouse.session import run_concurrently
from tallyhouse.sources import summaries
from tallyhouse.sources.documents import DocumentFolder, rows_as_documents
from tallyhouse.sources.exports import Delivery
from tallyhouse.sources.fragments import FRAGMENT_PARTITION_COLUMNS, to_fragments
from tallyhouse.sources.quarantine import quarantine


def fragment_folder(spark: SparkSession, out_dir: str) -> DocumentFolder:
    """Return the ``fragments`` folder, which stores one JSON array per filing type, period and filer."""
    return DocumentFolder(spark, f"{out_dir}/fragments", FRAGMENT_PARTITION_COLUMNS)


def matrix_folder(spark: SparkSession, out_dir: str) -> DocumentFolder:
    """Return the ``matrices`` folder, which stores one JSON document per year and filer."""
    return DocumentFolder(spark, f"{out_dir}/matrices", ["year"])


def extract_filings(delivery: Delivery, out_dir: str) -> DataFrame:
    """Overwrite :func:`fragment_folder` with a delivery, and return its :func:`audit_files` report.

    Records are combined across all files and sites. Rejected files and files of unknown type are quarantined.
    """
    spark, delivery = delivery.files.sparkSession, delivery.staged()
    run_concurrently(
        spark,
        lambda: fragment_folder(spark, out_dir).replace(to_fragments(delivery)),
        lambda: quarantine(delivery.rejected(), out_dir, "export_files"),
    )
    return audit_filings(delivery)


def audit_filings(delivery: Delivery) -> DataFrame:
    """Run :func:`audit_files` on a staged delivery, counting records as items."""
    return audit_files(
        delivery.files,
        delivery.attributed().records.withColumnRenamed("record", "value"),
    )


def parse_and_quarantine_pages(pages: DataFrame, out_dir: str) -> DataFrame:
    """Parse the pages once, and quarantine the rejected ones."""
    parsed = checkpoint(summaries.parse_pages(pages))
    quarantine(summaries.get_rejected_pages(parsed), out_dir, "summary_pages")
    return parsed


def extract_valid_matrices(pages: DataFrame, out_dir: str) -> DataFrame:
    """Extract matrices from the pages that :func:`parse_and_quarantine_pages` accepts."""
    return summaries.extract_page_matrices(parse_and_quarantine_pages(pages, out_dir))


def matrices_to_documents(matrices: DataFrame) -> DataFrame:
    """Serialize matrices to JSON documents for :func:`matrix_folder`."""
    return rows_as_documents(matrices, col("filer_id"), to_json("matrix"))


def extract_summaries(pages: DataFrame, out_dir: str) -> DataFrame:
    """Overwrite :func:`matrix_folder` with the pages' matrices, and return their :func:`audit_files` report."""
    parsed = parse_and_quarantine_pages(pages, out_dir)
    matrix_folder(pages.sparkSession, out_dir).replace(
        matrices_to_documents(summaries.extract_page_matrices(parsed))
    )
    return audit_summaries(parsed)


def audit_summaries(parsed: DataFrame) -> DataFrame:
    """Run :func:`audit_files` on parsed pages, counting matrix cells as items."""
    return audit_files(
        parsed,
        summaries.explode_matrix_cells(
            summaries.extract_page_matrices(parsed, "file_path"), "file_path"
        ),
    )


def read_matrices(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the ``year``, ``filer_id`` and ``matrix`` of each document in :func:`matrix_folder`."""
    documents = matrix_folder(spark, out_dir).read()
    return documents.select(
        "year",
        col("name").alias("filer_id"),
        summaries.parse_matrix("text").alias("matrix"),
    )


def audit_files(files: DataFrame, items: DataFrame) -> DataFrame:
    """Report each file's ``status``, the number of ``items`` loaded, and the ``non_ascii`` characters in their values.

    Decoding with the wrong encoding often raises no error. Mojibake such as ``Ã©`` reveals the mismatch.
    """
    reason = F.max("reason")
    status = when(reason.isNull(), "loaded").when(reason == "unknown_type", "skipped")
    status = status.when(reason == "bad_encoding", reason).otherwise("rejected")
    non_ascii = array_distinct(regexp_extract_all("value", lit(r"[^\x00-\x7F]"), 0))
    exploded = items.select(
        "file_path",
        lit(True).alias("is_item"),
        posexplode_outer(non_ascii).alias("n", "sign"),
    )
    return (
        union_all([files.select("file_path", "reason"), exploded])
        .groupBy("file_path")
        .agg(
            status.alias("status"),
            count_if(col("is_item") & (zeroifnull("n") == 0)).alias("items"),
            array_join(sort_array(collect_set("sign")), "").alias("non_ascii"),
        )
    )
