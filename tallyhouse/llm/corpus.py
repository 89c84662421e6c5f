"""Training corpus tables, and helpers for joining results back to their documents."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from tallyhouse.scratch import stage
from tallyhouse.sources.tables import table_path

CORPUS_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "embeddings": "vec_id long, embedding array<float>, label int",
    "pages": "page_id long, url string, html string",
    "conversations": "conv_id long, turn long, role string, text string",
}

# DDL for the column returned by :func:`document_key`, for use in schemas.
KEY_FIELD = "key struct<doc_id: long, text_hash: long>"

# Number of 64-bit cells in the Bloom filter of documents with findings. Only non-empty cells are broadcast.
_BLOOM_FILTER_CELLS = 1 << 20
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus folder. It is expected to have at least the columns in ``CORPUS_SCHEMAS``."""
    return spark.read.parquet(table_path(data_dir, name))


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def document_key() -> Column:
    """Build a document's join key. It is never null and distinguishes different texts that share a ``doc_id``."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(text_or_empty()).alias("text_hash"),
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def join_findings(docs: DataFrame, findings: DataFrame) -> tuple[DataFrame, str]:
    """Left-join ``docs`` to ``findings``, whose ``key`` column must hold unique :func:`document_key` values.

    Returns the joined DataFrame and the name of the added column, which holds the matching row as a struct, or null.
    """
    findings_column = unique_column_name(docs, "findings")
    nested_findings = findings.select(struct(*findings.columns).alias(findings_column))
    return (
        docs.join(
            nested_findings, document_key() == col(findings_column)["key"], "left"
        ),
        findings_column,
    )


def join_sparse_findings(docs: DataFrame, findings: DataFrame) -> tuple[DataFrame, str]:
    """Like :func:`join_findings`, for findings that grow with the corpus but match only a small fraction of it.

    Documents ruled out by a fixed-size Bloom filter bypass the join and are not shuffled.
    """

    def get_cell_and_mask(key: Column) -> tuple[Column, Column]:
        key_hash = xxhash64(key)
        one = lit(1).cast("long")
        first_bit, second_bit = (
            call_function("shiftleft", one, shiftright(key_hash, shift).cast("int"))
            for shift in (32, 38)
        )
        return pmod(key_hash, lit(_BLOOM_FILTER_CELLS)), first_bit.bitwiseOR(second_bit)

    cell, mask = get_cell_and_mask(col("key"))
    bloom_filter = stage(
        findings.groupBy(cell.alias("cell")).agg(bit_or(mask).alias("bits"))
    )
    cell, mask = get_cell_and_mask(document_key())
    might_match = (bloom_filter["cell"] == cell) & (
        bloom_filter["bits"].bitwiseAND(mask) == mask
    )
    candidate_docs, unmatched_docs = (
        docs.join(broadcast(bloom_filter), might_match, how)
        for how in ("left_semi", "left_anti")
    )
    # Use a shuffle hash join with the findings as the build side to avoid sorting the documents.
    joined, findings_column = join_findings(
        candidate_docs, findings.hint("shuffle_hash")
    )
    return (
        joined.union(unmatched_docs.withColumn(findings_column, lit(None))),
        findings_column,
    )


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within this block, delete shuffle files as soon as each query ends instead of waiting for garbage collection.

    Use this for steps whose results are staged: their shuffle files are never read again, even if an executor is lost.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
