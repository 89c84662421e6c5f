"""Queries that run each corpus operator with its production parameters on a full table in a corpus directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    inline,
    length,
    lit,
    sha2,
    size,
    struct,
    transform,
)

from tallyhouse.llm import (
    chat,
    decontamination,
    embeddings,
    filter_audit,
    merkle,
    packing,
    pii,
    quality,
    repeats,
    sharding,
    simhash,
    token_files,
    url_filters,
)
from tallyhouse.llm.corpus import read_corpus, text_or_empty
from tallyhouse.llm.tokenizing import resolve_tokenizer_path
from tallyhouse.llm.url_filters import ALLOW, BLOCK
from tallyhouse.scratch import new_scratch_path, stage

TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 2_048
MIN_QUALITY = 0.3
SHINGLE_WORDS, MAX_BIT_DISTANCE = 4, 4
NUM_SHARDS = 8

# Fields hashed into each leaf of the Merkle manifest, in this order.
LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

AUDITED_FILTERS = {
    "A": filter_audit.fewer_words_than(100),
    "B": filter_audit.distinct_words_below(80),
    "C": filter_audit.capitals_above(10),
    "D": filter_audit.contains_any_of("#$%&*|"),
    "E": filter_audit.REPEATED_TEXT,
}

# Site-level allow and block rules for the crawl, as (verdict, host, path).
SITE_RULES = (
    (BLOCK, "net", "/"),
    (ALLOW, "example.net", "/en/"),
    (BLOCK, "example.com", "/de/"),
    (ALLOW, "org", "/fr/"),
)

# URLs that rarely point to prose: advertising, gambling and adult sites, account pages, shops, listings and binaries.
URL_PATTERNS = (
    (BLOCK, "||ads."),
    (BLOCK, "||adserver."),
    (BLOCK, "/adclick^"),
    (BLOCK, "/banners/*.gif^"),
    (BLOCK, "||casino."),
    (BLOCK, "-casino-"),
    (BLOCK, ".xxx^"),
    (BLOCK, "/wp-login.php"),
    (BLOCK, "/login^"),
    (BLOCK, "/signup^"),
    (BLOCK, "/cart^"),
    (BLOCK, "/checkout^"),
    (BLOCK, "^sessionid="),
    (BLOCK, "/search?*q="),
    (BLOCK, "/tag/*/page/"),
    (BLOCK, "?page=*&ref="),
    (BLOCK, ".exe|"),
    (BLOCK, ".zip|"),
    (ALLOW, "/docs/*/login^"),
    (ALLOW, "/wiki/"),
)


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return simhash.find_near_duplicates(
        read_corpus(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII entity counts, a digest of the entity spans, and all spans that would be redacted."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    return pii.find_personal_data(read_corpus(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pii.ENTITY_KINDS
        ),
        sha2(format_spans(filter_spans(*pii.ENTITY_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        (size("spans") > 0).alias("has_personal_data"),
    )


def benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus's benchmark and split its items into questions and answers."""
    return decontamination.split_items(read_corpus(spark, data_dir, "benchmark"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item, with the supporting evidence."""
    docs = read_corpus(spark, data_dir, "documents")
    return decontamination.build_contamination_report(
        docs, benchmark_items(spark, data_dir)
    )


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% holdout set, whose labels are excluded from training."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def quality_model(spark: SparkSession, data_dir: str) -> quality.QualityModel:
    """Train the quality classifier on the corpus's labels, excluding the holdout set."""
    labels = read_corpus(spark, data_dir, "labels").filter(~is_held_out())
    return quality.train_quality(read_corpus(spark, data_dir, "documents"), labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and predicted label."""
    scored = quality.with_quality_score(
        read_corpus(spark, data_dir, "documents"), quality_model(spark, data_dir)
    )
    predicted = (col("score") >= MIN_QUALITY).cast("int")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Stage conversations as training windows and compute digests from the staged data."""
    return chat.compute_conversation_digests(
        stage(chat.format_conversations(turns, resolve_tokenizer_path(TOKENIZER)))
    )


def token_id_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each document's token ids to ORC, terminated by EOS id 2, and return a manifest of the files."""
    docs = read_corpus(spark, data_dir, "documents")
    output_dir = new_scratch_path(spark, "token-ids")
    token_files.write_token_files(
        docs, output_dir, resolve_tokenizer_path(TOKENIZER), end_id=2
    )
    return token_files.build_token_manifest(spark, output_dir)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, and report the matching site rule or pattern."""
    sites = url_filters.compile_site_rules(
        _literal_table(spark, SITE_RULES).toDF("verdict", "host", "path")
    )
    patterns = url_filters.compile_pattern_rules(
        _literal_table(spark, URL_PATTERNS).toDF("verdict", "pattern")
    )
    classified = url_filters.classify_urls(
        read_corpus(spark, data_dir, "pages"), sites.unionByName(patterns)
    )
    return classified.select("page_id", "host", "path", "rule", "verdict", "pattern")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is covered by duplicate 400-byte passages, and a digest of the remaining text.

    ``has_repeats`` is true if it has such a passage, or a duplicate run of over 50 words, which may be under 400 bytes.
    """
    removed_bytes = aggregate(
        "spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return repeats.remove_duplicate_substrings(
        read_corpus(spark, data_dir, "documents"), window=400, passage_words=51
    ).select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        expr("size(spans) > 0 OR n_repeated_words > 0").alias("has_repeats"),
        "n_repeated_words",
    )


def packing_layout(docs: DataFrame) -> DataFrame:
    """Return the position and checksum of each document chunk in 2,048-token sequences, using EOS id 0."""
    return packing.pack(
        _tokenize_documents(docs).withColumn("ids_crc32", crc32("ids")).drop("ids"),
        SEQUENCE_TOKENS,
    )


def training_sequences(docs: DataFrame) -> DataFrame:
    """Build the sequences that :func:`packing_layout` describes, including their token ids."""
    return packing.assemble_sequences(
        packing.pack(_tokenize_documents(docs), SEQUENCE_TOKENS)
    )


def _tokenize_documents(docs: DataFrame) -> DataFrame:
    return packing.tokenize_and_split(
        docs, resolve_tokenizer_path(TOKENIZER), end_id=0, capacity=SEQUENCE_TOKENS
    )


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the :func:`packing_layout` of all documents."""
    return packing_layout(read_corpus(spark, data_dir, "documents"))


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's neighbour count at a cosine similarity of at least 0.95, and its connected component."""
    return embeddings.find_near_duplicate_vectors(
        read_corpus(spark, data_dir, "embeddings"), threshold=0.95
    )


def manifest_verdicts(docs: DataFrame) -> DataFrame:
    """Build a Merkle manifest partitioned by language, and verify each document's ``presented`` record against it."""
    manifest = merkle.build_manifest(
        docs,
        key=col("doc_id"),
        part=col("lang"),
        leaf=merkle.leaf_digest(map(col, LEAF_FIELDS)),
        presented=merkle.leaf_digest(map(col("presented").getField, LEAF_FIELDS)),
    )
    proof = sha2(array_join("siblings", ""), 256).alias("proof_sha256")
    return manifest.select(
        col("key").alias("doc_id"),
        "leaf",
        "subroot",
        "root",
        proof,
        "folded_root",
        "verified",
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot by id, and compute its shard after one more shard is added.

    ``size`` is the length of the full text in UTF-8 bytes plus 1. Null or empty text counts as zero bytes.
    """
    key = col("doc_id").cast("long")
    text = text_or_empty().cast("binary")
    metadata = read_corpus(spark, data_dir, "documents").select(
        "doc_id",
        (length(text).cast("long") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
    )
    layout = sharding.assign_shard_slots(
        metadata.withColumn("law", lit("key")),
        key,
        NUM_SHARDS,
        tie_break=metadata.columns,
    )
    return layout.withColumn("grown_shard", sharding.shard_for_key(key, NUM_SHARDS + 1))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what each of the five audited filters keeps and removes per language, for every filter ordering."""
    docs, labels = (
        read_corpus(spark, data_dir, name) for name in ("documents", "labels")
    )
    return filter_audit.audit_filters(docs, labels, AUDITED_FILTERS, part=col("lang"))


def _literal_table(spark: SparkSession, rows: Sequence[Sequence[str]]) -> DataFrame:
    return spark.range(0, 1, 1, 1).select(
        inline(array(*(struct(*map(lit, row)) for row in rows)))
    )
