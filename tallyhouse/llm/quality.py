"""Document quality classifier: logistic regression on hashed word n-grams, trained with FTRL.

The optimiser is FTRL-Proximal (McMahan et al., "Ad Click Prediction: a View from the Trenches", 2013). In each epoch,
every shard of the training set starts from the broadcast optimiser state, and Spark averages the updates. Only that
state, whose size is fixed by the number of hash bits, is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, avg, col, lit, pmod, xxhash64

from tallyhouse.llm.batches import chunk_batches, flatten_bytes, chunk_texts
from tallyhouse.llm.corpus import unique_column_name, releasing_shuffles, text_or_empty
from tallyhouse.llm.sharing import broadcast_with_code
from tallyhouse.llm.words import WordSpans, find_words, mix64, ngram_hashes, hash_words
from tallyhouse.operators.relational import broadcast_if_small
from tallyhouse.scratch import materialize_and_count, stage

_MAX_CHUNK_BYTES = 256 << 10

# Lookup table for word shape features: letters and digits map to their character class, other bytes to themselves.
_BYTE_CLASS = np.arange(256, dtype=np.uint64)
_BYTE_CLASS[ord("a") : ord("z") + 1] = _BYTE_CLASS[128:] = ord("a")
_BYTE_CLASS[ord("A") : ord("Z") + 1] = ord("A")
_BYTE_CLASS[ord("0") : ord("9") + 1] = ord("0")


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training the classifier."""

    max_examples: int = 20_000
    """Maximum number of labelled documents to train on. They are sampled by id hash and are not truncated."""
    shard_examples: int = 2_500
    passes: int = 3
    hash_bits: int = 20
    max_ngram: int = 2
    alpha: float = 2.0
    beta: float = 0.05
    l1: float = 0.02
    l2: float = 0.01


class SparseRows(NamedTuple):
    """Feature vectors in CSR format. Row ``i`` holds the entries from ``bounds[i]`` up to ``bounds[i + 1]``."""

    slots: np.ndarray
    values: np.ndarray
    bounds: np.ndarray


@dataclass(frozen=True)
class QualityModel:
    """Logistic regression model with one weight per hash slot."""

    weights: np.ndarray
    training: TrainingConfig

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text. Texts must not be null."""
        slots, values, offsets = extract_hashed_features(texts, self.training)
        return _sigmoid(np.add.reduceat(self.weights[slots] * values, offsets[:-1]))


def extract_hashed_features(texts: pa.Array, config: TrainingConfig) -> SparseRows:
    """Extract hashed features from each text: word and word shape n-grams, a bias term and a log-scale word count.

    Words are split on whitespace, so they keep their case and punctuation. An n-gram's value is the square root of
    its relative frequency, which normalises for text length.
    """
    data, text_offsets = flatten_bytes(texts)
    words = find_words(data > ord(" "), text_offsets)
    word_hashes = hash_words(data, words)
    word_counts = np.diff(words.bounds)
    hash_bits = np.uint64(config.hash_bits)
    row_ids = np.arange(len(texts), dtype=np.uint64)
    word_rows = np.repeat(row_ids, word_counts)

    def pack_keys(rows: np.ndarray, features: np.ndarray) -> np.ndarray:
        return rows << hash_bits | mix64(features) >> np.uint64(64) - hash_bits

    shapes = _compute_word_shapes(data, words, word_hashes)
    ngram_keys = []
    for n in range(1, config.max_ngram + 1):
        end_rows = word_rows[n - 1 :]
        within_text = word_rows[: len(end_rows)] == end_rows
        for tokens in (word_hashes, shapes):
            ngram_keys.append(pack_keys(end_rows, ngram_hashes(tokens, n))[within_text])
    keys, counts = np.unique(np.concatenate(ngram_keys), return_counts=True)
    values = np.sqrt(counts / word_counts[keys >> hash_bits])

    length_bins = np.frexp(word_counts)[1].astype(np.uint64) + np.uint64(1)
    extra_keys = np.stack(
        [pack_keys(row_ids, np.zeros_like(row_ids)), pack_keys(row_ids, length_bins)],
        axis=1,
    ).ravel()
    row_starts = np.searchsorted(keys, row_ids << hash_bits)
    keys = np.insert(keys, row_starts.repeat(2), extra_keys)
    values = np.insert(values, row_starts.repeat(2), 0.5)
    slots = (keys & np.uint64((1 << config.hash_bits) - 1)).view(np.int64)
    return SparseRows(
        slots, values, np.append(row_starts + 2 * np.arange(len(texts)), len(keys))
    )


def _compute_word_shapes(
    data: np.ndarray, words: WordSpans, word_hashes: np.ndarray
) -> np.ndarray:
    """Hash each word's shape: first and last byte class, binned length, and whether it repeats the previous word."""
    is_repeat = np.zeros(len(word_hashes) + 1, np.uint64)
    is_repeat[1:-1] = word_hashes[1:] == word_hashes[:-1]
    is_repeat[words.bounds] = 0
    length_bin = np.minimum((words.ends - words.starts) // 4, 8).astype(np.uint64)
    first = _BYTE_CLASS[data[words.starts]]
    last = _BYTE_CLASS[data[words.ends - 1]]
    return mix64(
        ~(
            first
            | last << np.uint64(8)
            | length_bin << np.uint64(16)
            | is_repeat[:-1] << np.uint64(24)
        )
    )


def train_quality(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Train the classifier on the documents that have a ``quality`` of 0 or 1 in ``labels``.

    Labels that are null or have a null id are ignored, and multiple labels for one document are averaged. Null text
    is treated as empty. With no training examples, every text scores 0.5.
    """
    valid = labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)")
    targets = (
        valid.groupBy("doc_id")
        .agg(avg("quality").alias("target"))
        .withColumn("draw", xxhash64("doc_id"))
    )
    sampled, count = materialize_and_count(
        stage, targets.orderBy("draw", "doc_id").limit(config.max_examples)
    )
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    examples, count = materialize_and_count(
        stage, texts.join(broadcast_if_small(sampled, count), "doc_id")
    )

    num_shards = max(1, -(-count // config.shard_examples))
    partitioned = examples.repartitionById(
        num_shards, pmod("draw", lit(num_shards)).cast("int")
    )
    ordered = partitioned.sortWithinPartitions("draw", "text").select("text", "target")
    state = np.zeros((2, 1 << config.hash_bits))
    with releasing_shuffles(docs.sparkSession):
        for _ in range(config.passes if count else 0):
            state += _sum_partition_updates(ordered, state, config) / num_shards
    return QualityModel(
        _compute_ftrl_weights(*state, config).astype(np.float32), config
    )


def _sum_partition_updates(
    examples: DataFrame, state: np.ndarray, config: TrainingConfig
) -> np.ndarray:
    """Run one epoch of online FTRL on each partition and return the sum of the deltas to ``state``."""
    broadcast_state = examples.sparkSession.sparkContext.broadcast(state)

    def train_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        z, n = local_state = broadcast_state.value.copy()
        for batch in chunk_batches(batches, _MAX_CHUNK_BYTES):
            features = extract_hashed_features(batch["text"], config)
            for (start, end), target in zip(
                pairwise(features.bounds), batch["target"].to_pylist()
            ):
                slots = features.slots[start:end]
                values = features.values[start:end]
                weights = _compute_ftrl_weights(z[slots], n[slots], config)
                gradient = (_sigmoid((weights * values).sum()) - target) * values
                sum_squares = n[slots] + gradient**2
                z[slots] += (
                    gradient
                    - (np.sqrt(sum_squares) - np.sqrt(n[slots]))
                    / config.alpha
                    * weights
                )
                n[slots] = sum_squares
        local_state -= broadcast_state.value
        changed = np.flatnonzero(local_state.any(axis=0))
        yield pa.record_batch(
            [changed, *local_state[:, changed].astype(np.float32, "C")],
            names=["slot", "z", "n"],
        )

    deltas = (
        examples.mapInArrow(train_partition, "slot long, z float, n float")
        .groupBy("slot")
        .sum("z", "n")
        .toArrow()
    )
    broadcast_state.destroy()
    slots, *sums = (column.to_numpy() for column in deltas.columns)
    total_delta = np.zeros_like(state)
    total_delta[:, slots] = sums
    return total_delta


def _compute_ftrl_weights(
    z: np.ndarray, n: np.ndarray, config: TrainingConfig
) -> np.ndarray:
    """Compute the closed-form FTRL weights from the summed adjusted gradients ``z`` and squared gradients ``n``."""
    soft_thresholded = np.clip(z, -config.l1, config.l1) - z
    return soft_thresholded / ((config.beta + np.sqrt(n)) / config.alpha + config.l2)


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)


def with_quality_score(
    docs: DataFrame, model: QualityModel, output_col: str = "score"
) -> DataFrame:
    """Add or replace ``output_col`` with the probability that the full ``text`` has label 1.

    The score depends only on the text, and null text is treated as empty. All rows and other columns are preserved,
    and empty input returns no rows.
    """
    broadcast_model = broadcast_with_code(docs.sparkSession, model)

    def score(texts: pa.Array) -> pa.Array:
        chunk_scores = map(
            broadcast_model.value.probabilities, chunk_texts(texts, _MAX_CHUNK_BYTES)
        )
        return pa.array(np.concatenate([np.zeros(0), *chunk_scores]))

    return docs.withColumn(output_col, arrow_udf(score, "double")(text_or_empty()))


def filter_by_quality(
    docs: DataFrame, model: QualityModel, min_score: float
) -> DataFrame:
    """Keep the rows that score at least ``min_score``, preserving the schema. Empty input returns no rows."""
    score_col = unique_column_name(docs, "score")
    return (
        with_quality_score(docs, model, score_col)
        .filter(col(score_col) >= min_score)
        .drop(score_col)
    )
