"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the corpus directory. All stages except the last
preserve the input columns. See the operators' docstrings for edge-case handling.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tallyhouse.llm import decontamination, pii, quality, queries, simhash
from tallyhouse.llm.corpus import read_corpus
from tallyhouse.scratch import stage


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the corpus labels. Null text is scored as empty."""
    return quality.filter_by_quality(
        docs, queries.quality_model(spark, sf_dir), queries.MIN_QUALITY
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping the row with the smallest id per group. Null and blank texts form one group."""
    return simhash.drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item from ``sf_dir``. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, queries.benchmark_items(spark, sf_dir)
    )


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact PII and terms that disclose it, and recompute ``n_chars`` if present. No rows are dropped."""
    redacted_df = pii.sanitise(docs)
    return (
        redacted_df.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else redacted_df
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a sequence. Null or empty text yields only the end-of-document token."""
    return queries.packing_layout(docs)


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("pii", hide_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materialising each stage's output to shared storage."""
    return _apply_stages(STAGES, spark, sf_dir)


def write_training_set(spark: SparkSession, sf_dir: str, out_dir: str) -> None:
    """Run the pipeline and write the training data to two new Parquet tables in ``out_dir``.

    ``documents`` holds the sanitised texts, and ``sequences`` holds their token ids in the layout from :func:`run`.
    """
    docs = _apply_stages(STAGES[:-1], spark, sf_dir)
    docs.write.parquet(f"{out_dir}/documents")
    queries.training_sequences(docs).write.parquet(f"{out_dir}/sequences")


def _apply_stages(
    stages: Sequence[tuple[str, Callable]], spark: SparkSession, sf_dir: str
) -> DataFrame:
    docs = read_corpus(spark, sf_dir, "documents")
    for _, stage_fn in stages:
        docs = stage(stage_fn(spark, docs, sf_dir))
    return docs
