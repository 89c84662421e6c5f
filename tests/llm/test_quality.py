"""Tests for the quality classifier: held-out accuracy and agreement with reference features and FTRL updates."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from tallyhouse.llm import quality, queries
from tallyhouse.llm.corpus import read_corpus
from tallyhouse.llm.quality import TrainingConfig
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    documents,
    make_edge_case_documents,
    prose,
    create_typed_df,
    with_conflicting_columns,
)
from tests.llm.test_sharding import seed_of
from tests.support import collect_dicts, rows, read_stored_rows

LABEL_SCHEMA = "doc_id long, quality int"


def make_junk_text(text: str) -> str:
    """Return a synthetic low-quality version of the text."""
    return " | ".join(text.upper().split())


def test_held_out_recall_meets_threshold_for_each_class(spark, archive):
    true_labels = {
        row["doc_id"]: row["quality"] for row in read_stored_rows(archive, "labels")
    }
    scored = collect_dicts(queries.quality_scores(spark, archive))
    assert len(scored) == len(read_stored_rows(archive, "documents"))
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0)
        for row in scored
    )
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
        for row in scored
    )
    for label in (0, 1):
        predictions = [
            row["predicted"]
            for row in scored
            if row["held_out"] and true_labels.get(row["doc_id"]) == label
        ]
        assert predictions.count(label) >= 0.85 * len(predictions) > 0


def test_held_out_labels_do_not_leak_into_training(spark, tiny_archive, tmp_path):
    (tmp_path / "documents.parquet").symlink_to(f"{tiny_archive}/documents.parquet")
    flipped = when(queries.is_held_out(), 1 - col("quality")).otherwise(col("quality"))
    labels = read_corpus(spark, tiny_archive, "labels")
    labels.withColumn("quality", flipped).write.parquet(f"{tmp_path}/labels.parquet")
    models = [
        queries.quality_model(spark, path) for path in (tiny_archive, str(tmp_path))
    ]
    assert np.array_equal(models[0].weights, models[1].weights)


def reference_hash_mix(value: int) -> int:
    value = value * 0x9E3779B97F4A7C15 % 2**64
    value = (value ^ value >> 32) * 0xBF58476D1CE4E5B9 % 2**64
    return value ^ value >> 29


def reference_features(
    text: str | None, config: TrainingConfig
) -> list[tuple[int, float]]:
    def hash_word(word: bytes) -> int:
        head, *tails = (
            reference_hash_mix(int.from_bytes(word[offset : offset + 8], "little"))
            for offset in range(0, len(word), 8)
        )
        return head + sum(
            reference_hash_mix(tail + 8 * i) for i, tail in enumerate(tails, 1)
        )

    def hash_word_shape(word: bytes, previous_word: bytes | None) -> int:
        char_classes = re.sub(
            rb"[a-z\x80-\xff]",
            b"a",
            re.sub(b"[A-Z]", b"A", re.sub(b"[0-9]", b"0", word)),
        )
        return reference_hash_mix(
            ~(
                char_classes[0]
                | char_classes[-1] << 8
                | min(len(word) // 4, 8) << 16
                | (word == previous_word) << 24
            )
        )

    words, ngrams = re.findall(rb"[^\x00-\x20]+", (text or "").encode()), []
    for tokens in (
        list(map(hash_word, words)),
        list(map(hash_word_shape, words, [None, *words])),
    ):
        ngrams += tokens + [
            first * 0x9E3779B97F4A7C15 + second
            for first, second in zip(tokens, tokens[1:])
        ]
    buckets = [
        reference_hash_mix(feature) >> 64 - config.hash_bits
        for feature in (0, len(words).bit_length() + 1, *ngrams)
    ]
    ngram_features = [
        (bucket, math.sqrt(count / len(words)))
        for bucket, count in Counter(buckets[2:]).items()
    ]
    return [(buckets[0], 0.5), (buckets[1], 0.5), *ngram_features]


def train_reference_scorer(examples: list[tuple], config: TrainingConfig):
    """Train each shard with online FTRL-Proximal, average shard states after each pass, and return a scorer."""

    def compute_weight(z: float, n: float) -> float:
        thresholded_z = z - math.copysign(config.l1, z) if abs(z) > config.l1 else 0
        return -thresholded_z / (
            (config.beta + math.sqrt(n)) / config.alpha + config.l2
        )

    def score(features: list[tuple], state: dict) -> float:
        return 1 / (
            1
            + math.exp(
                -sum(
                    compute_weight(*state[bucket]) * value for bucket, value in features
                )
            )
        )

    shuffled = sorted(
        (seed_of(doc_id) ^ 2**63, reference_features(text, config), label)
        for doc_id, text, label in examples
    )
    n_shards = math.ceil(len(shuffled) / config.shard_examples)
    global_state = defaultdict(lambda: (0, 0))
    for _ in range(config.passes):
        shard_states = [global_state.copy() for _ in range(n_shards)]
        for doc_hash, features, label in shuffled:
            state = shard_states[(doc_hash - 2**63) % n_shards]
            error = score(features, state) - label
            for bucket, value in features:
                (z, n), gradient = state[bucket], error * value
                sigma = (math.sqrt(n + gradient**2) - math.sqrt(n)) / config.alpha
                state[bucket] = (
                    z + gradient - sigma * compute_weight(z, n),
                    n + gradient**2,
                )
        for bucket in set().union(*shard_states):
            global_state[bucket] = tuple(
                sum(values) / n_shards
                for values in zip(*(state[bucket] for state in shard_states))
            )
    return lambda text: score(reference_features(text, config), global_state)


def test_sharded_training_matches_reference_ftrl(spark):
    examples = [
        (i, prose(i, 20) if i % 3 else make_junk_text(prose(i, 20)), int(i % 3 > 0))
        for i in range(40)
    ]
    docs = documents(
        spark, [example[:2] for example in examples] + make_edge_case_documents()
    )
    config = TrainingConfig(shard_examples=15)
    model = quality.train_quality(
        docs,
        create_typed_df(spark, LABEL_SCHEMA, [example[::2] for example in examples]),
        config,
    )
    scored = collect_dicts(quality.with_quality_score(docs, model))
    reference_scorer = train_reference_scorer(examples, config)
    assert [row["score"] for row in scored] == pytest.approx(
        [reference_scorer(row["text"]) for row in scored], abs=1e-5
    )


def test_query_scores_match_reference(spark, tiny_archive):
    texts = {
        row["doc_id"]: row["text"]
        for row in read_stored_rows(tiny_archive, "documents")
    }
    training_labels = (
        row
        for row in read_stored_rows(tiny_archive, "labels")
        if zlib.crc32(str(row["doc_id"]).encode()) % 5
    )
    reference_scorer = train_reference_scorer(
        [
            (row["doc_id"], texts[row["doc_id"]], row["quality"])
            for row in training_labels
        ],
        TrainingConfig(),
    )
    scores = {
        row["doc_id"]: row["score"]
        for row in collect_dicts(queries.quality_scores(spark, tiny_archive))
    }
    assert scores == pytest.approx(
        {doc_id: reference_scorer(text) for doc_id, text in texts.items()}, abs=1e-5
    )


def test_sharded_model_generalises_and_edge_case_scores_are_batch_independent(spark):
    examples = [
        (i, prose(i, 60) if i % 3 else make_junk_text(prose(i, 60))) for i in range(300)
    ]
    labels = [(i, int(i % 3 > 0)) for i in range(200)]
    labels += [(1, 1), (None, 0), (900, 0), (903, None), (905, 7)]
    docs = documents(spark, examples + make_edge_case_documents())
    config = TrainingConfig(max_examples=150, shard_examples=40)
    model = quality.train_quality(
        docs,
        with_conflicting_columns(create_typed_df(spark, LABEL_SCHEMA, labels)),
        config,
    )

    filtered = quality.filter_by_quality(docs, model, 0.3)
    assert filtered.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert set(rows(filtered.filter("doc_id BETWEEN 200 AND 299"), "doc_id score")) == {
        (i, "mine") for i in range(200, 300) if i % 3
    }
    scored = collect_dicts(quality.with_quality_score(docs, model))
    assert len(scored) == len(examples + make_edge_case_documents())
    for row in scored:
        assert row["score"] == pytest.approx(
            model.probabilities(pa.array([row["text"] or ""]))[0]
        )


def test_scores_are_one_half_without_training_examples(spark):
    model = quality.train_quality(
        documents(spark, []), create_typed_df(spark, LABEL_SCHEMA, [])
    )
    assert rows(
        quality.with_quality_score(documents(spark, [(1, None), (2, "a b")]), model),
        "score",
    ) == {(0.5,): 2}
    assert quality.with_quality_score(documents(spark, []), model).isEmpty()
