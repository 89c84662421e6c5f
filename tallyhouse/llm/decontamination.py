"""Detect training documents that contain benchmark items.

Spark builds a BM25 inverted index of the items. Each passage of each document queries the index using block-max WAND.
Candidate items are then verified by the n-gram overlap of their question and answer with the passage. An item is
matched against passages at least twice its length, with 50% overlap between passages, so it always fits entirely in
one passage and its results are independent of the other items.

The corpus is scanned once, regardless of the number of index shards: :mod:`tallyhouse.llm.routing` routes a passage to
the shards it shares an n-gram with. Retrieval has no false negatives, because verification ignores words outside shared
n-grams, and each item's retrieval threshold is a lower bound on the score of any passage that passes verification.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    array_union,
    arrow_udf,
    bit_or,
    btrim,
    col,
    collect_list,
    collect_set,
    concat_ws,
    explode,
    floor,
    isnull,
    least,
    length,
    lit,
    log1p,
    ltrim,
    pmod,
    regexp_count,
    regexp_instr,
    reverse,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tallyhouse.llm.batches import (
    chunk_batches,
    lengths_to_offsets,
    flatten_bytes,
    chunk_ranges,
    ranges,
)
from tallyhouse.llm.corpus import KEY_FIELD, document_key, text_or_empty, join_findings
from tallyhouse.llm.routing import (
    ShardRouter,
    IndexShard,
    bloom_filter_size,
    build_bloom_entries,
)
from tallyhouse.llm.sharing import broadcast_with_code
from tallyhouse.llm.wand import BlockMaxIndex
from tallyhouse.llm.words import find_words, ngram_hashes, hash_words
from tallyhouse.operators.relational import broadcast_if_small, lookup_join, union_all
from tallyhouse.scratch import materialize_and_count, stage, staging_path

_MAX_CHUNK_BYTES = 2 << 20
_WORDS_PER_CHUNK = _RUNS_AT_ONCE = 500_000
# Floating-point tolerance, needed because scores and their lower bounds are summed in different orders.
_EPSILON = 1e-6
_IS_WORD_BYTE = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])
# Matches a character (with its combining marks) from a script written without spaces, or full-width punctuation.
_UNSPACED_SCRIPT_PATTERN = (
    r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tibetan}]\p{M}*)"
    r"|[\x{FF01}-\x{FF0F}\x{FF1A}-\x{FF20}\x{FF3B}-\x{FF40}\x{FF5B}-\x{FF65}]"
)
_LEAK_FIELDS = (
    "item_id long, score double, question_overlap double, answer_overlap double"
)


@dataclass(frozen=True)
class MatchConfig:
    """Criteria for matching a passage to a benchmark item."""

    run_words: int = 4
    """N-gram size. A word matches if it is in a shared n-gram. A shorter question or answer must match in full."""
    min_question_overlap: float = 0.5
    min_answer_overlap: float = 0.8
    """A leak requires either the question or the answer to reach its minimum overlap."""
    min_words: int = 8
    """A leak also requires at least this many matched words."""
    min_letters: int = 20
    """An item shorter than ``min_words`` has leaked if it occurs in full as one contiguous sequence and has at least
    this many letters and digits. This excludes common phrases such as "yes or no"."""
    passage_words: int = 256
    """Passage length in words. For a long item, it is doubled until it is at least twice the item's length."""
    k1: float = 1.2
    b: float = 0.75
    shard_words: int = 500_000
    """Approximate number of item words per index shard. Each shard is broadcast to search the passages routed to it."""


def split_items(benchmark: DataFrame) -> DataFrame:
    """Split each ``text`` into a ``question`` and an ``answer``: the last sentence or line, if there is more than one.

    Null text yields an empty question and answer. All rows are preserved, and other columns are ignored.
    """
    text = btrim(text_or_empty(), lit(" \t\r\n"))
    last_break = regexp_instr(reverse(text), lit(r"\s[.?!:]|\n"))
    with_split_offset = benchmark.select(
        "item_id", text.alias("text"), last_break.alias("n")
    )
    return with_split_offset.selectExpr(
        "item_id",
        "left(text, length(text) - n) AS question",
        "right(text, n - 1) AS answer",
    )


def find_leaks(
    docs: DataFrame, items: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row per document ``key`` and leaked ``item_id``, with the score and overlaps of the best passage.

    ``items`` has ``item_id``, ``question`` and ``answer``. Words are case-insensitive sequences of letters and digits,
    or single characters in scripts without spaces. A null text, question or answer has no words, so its overlap is 0.
    Texts are never truncated. Duplicate rows in either input do not affect the result.
    """
    tokenized = stage(_tokenize_items(items))
    size = F.size("words")
    n_items, total_words = tokenized.agg(F.count("*"), zeroifnull(F.sum(size))).first()
    shard_number, shards = _plan_shards(tokenized, config)
    indexed = stage(
        _with_postings(
            tokenized, n_items, total_words / max(n_items, 1), config
        ).withColumn("shard", shard_number)
    )
    routed = _route_passages_to_shards(
        docs, indexed, shards, bloom_filter_size(total_words), config
    )

    def search_shard(shard: IndexShard) -> DataFrame:
        entries, queries = (
            df.where(col("shard") == shard.number) for df in (indexed, routed)
        )
        # Items of the same length have similar weights, so sorting by length keeps the block-max bounds tight.
        sorted_entries = entries.withColumn("size", size).toArrow().sort_by("size")
        searcher = broadcast_with_code(
            docs.sparkSession, _ShardSearcher(sorted_entries, config)
        )
        shard_leaks = stage(
            queries.mapInArrow(
                lambda batches: searcher.value.leaks(batches),
                f"{KEY_FIELD}, {_LEAK_FIELDS}",
            )
        )
        searcher.destroy()
        return shard_leaks

    best = F.max(struct("question_overlap", "answer_overlap", "score")).alias("best")
    per_item = union_all(map(search_shard, shards)).groupBy("key", "item_id").agg(best)
    return per_item.select("key", "item_id", "best.*")


def build_contamination_report(
    docs: DataFrame, items: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Report whether each row of ``docs`` is ``contaminated``, its number of leaked items, and its best match.

    Matches are ranked by question overlap, then answer overlap; ties go to the higher score, then the higher id.
    Rows with null or duplicate ids are preserved, and other columns are ignored. If ``items`` is empty, every document
    is clean. If ``docs`` is empty, so is the result.
    """
    best_match = F.max(
        struct("question_overlap", "answer_overlap", "score", "item_id")
    ).alias("fullest")
    per_document = (
        find_leaks(docs, items, config)
        .groupBy("key")
        .agg(F.count("*").alias("n_items"), best_match)
    )
    joined = docs.select(document_key().alias("key")).join(per_document, "key", "left")
    contaminated = col("n_items").isNotNull().alias("contaminated")
    return joined.select(
        "key.doc_id", contaminated, zeroifnull("n_items").alias("n_items"), "fullest.*"
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the documents flagged by :func:`find_leaks`, preserving all columns."""
    contaminated_keys, count = materialize_and_count(
        stage, find_leaks(docs, items, config).select("key").distinct()
    )
    joined, leak_col = join_findings(docs, broadcast_if_small(contaminated_keys, count))
    return joined.where(isnull(leak_col)).drop(leak_col)


def _hash_normalised_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize non-null texts and return the word hashes and each text's offsets into them."""
    data, text_offsets = flatten_bytes(
        pc.replace_substring_regex(
            pc.utf8_lower(texts), _UNSPACED_SCRIPT_PATTERN, r" \1 "
        )
    )
    in_word = _IS_WORD_BYTE.take(data)
    # Non-ASCII word separators (spaces and punctuation): U+0080 to U+00BF, U+2000 to U+203F and U+3000 to U+303F.
    leads = np.flatnonzero(data >= 0xC2)
    two_byte = leads[data[leads] == 0xC2]
    three_byte = leads[np.isin(data[leads], (0xE2, 0xE3)) & (data[leads + 1] == 0x80)]
    in_word[
        np.concatenate(
            (two_byte, two_byte + 1, three_byte, three_byte + 1, three_byte + 2)
        )
    ] = False
    words = find_words(in_word, text_offsets)
    return hash_words(data, words), words.bounds


def _tokenize_items(items: DataFrame) -> DataFrame:
    """Return one ``entry`` per distinct item with non-empty ``words``. The first ``asked`` words are the question."""

    def tokenize(texts: pa.Array) -> pa.Array:
        hashes, offsets = _hash_normalised_words(texts.fill_null(""))
        return pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), hashes.view(np.int64)
        )

    tokenize_udf = arrow_udf(tokenize, "array<long>")
    distinct = items.select(
        col("item_id").cast("long"), "question", "answer"
    ).distinct()
    n_letters = regexp_count(
        concat_ws(" ", "question", "answer"), lit(r"[\p{L}\p{M}\p{N}]")
    )
    entries = distinct.withColumns({"entry": xxhash64("*"), "letters": n_letters})
    parts = entries.withColumns(
        {"question": tokenize_udf("question"), "answer": tokenize_udf("answer")}
    )
    tokenized = parts.selectExpr(
        "entry",
        "item_id",
        "letters",
        "size(question) AS asked",
        "concat(question, answer) AS words",
    )
    return tokenized.where("size(words) > 0")


def _with_postings(
    tokenized: DataFrame, n_items: int, mean_length: float, config: MatchConfig
) -> DataFrame:
    """Add a ``postings`` column with each item's BM25 term weights, normalised to sum to 1."""
    occurrences = tokenized.select(
        "entry", F.size("words").alias("length"), explode("words").alias("term")
    )
    frequencies = occurrences.groupBy("entry", "length", "term").agg(
        F.count("*").alias("tf")
    )
    terms = lookup_join(
        frequencies, frequencies.groupBy("term").agg(F.count("*").alias("df")), ["term"]
    )
    term_freq, doc_freq = col("tf"), col("df")
    idf = log1p((n_items - doc_freq + 0.5) / (doc_freq + 0.5))
    length_norm = config.k1 * (1 - config.b + config.b * col("length") / mean_length)
    bm25 = idf * term_freq * (config.k1 + 1) / (term_freq + length_norm)
    weighted = terms.withColumn(
        "weight", bm25 / F.sum(bm25).over(Window.partitionBy("entry"))
    )
    postings = collect_list(struct("term", "weight")).alias("postings")
    return tokenized.join(weighted.groupBy("entry").agg(postings), "entry")


def _plan_shards(
    tokenized: DataFrame, config: MatchConfig
) -> tuple[Column, list[IndexShard]]:
    """Return an expression for each entry's ``shard``, and all shards. Passage lengths double, so there are few."""
    size = F.size("words")
    base_length = config.passage_words
    doublings = length(ltrim(F.bin(floor((2 * size - 1) / base_length)), lit("0")))
    ngram_size_cols = (
        least(part_length, lit(config.run_words))
        for part_length in (col("asked"), size - col("asked"))
    )
    groups = tokenized.groupBy(doublings).agg(
        F.sum(size), array_remove(array_union(*map(collect_set, ngram_size_cols)), 0)
    )
    shard_number, shards = lit(0).cast("long"), []
    for n_doublings, n_words, ngram_sizes in sorted(groups.collect()):
        first_shard, n_shards = len(shards), -(-n_words // config.shard_words)
        shard_number = when(
            doublings == n_doublings, first_shard + pmod("entry", lit(n_shards))
        ).otherwise(shard_number)
        shards += [
            IndexShard(first_shard + i, base_length << n_doublings, ngram_sizes)
            for i in range(n_shards)
        ]
    return shard_number, shards or [IndexShard(0, base_length, [config.run_words])]


def _route_passages_to_shards(
    docs: DataFrame,
    indexed: DataFrame,
    shards: list[IndexShard],
    bloom_size: int,
    config: MatchConfig,
) -> DataFrame:
    """Stage and return all passage excerpts, partitioned by ``shard``. This is the only scan of the document texts."""

    def generate_bloom_entries(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _chunk_by_word_count(batches):
            entries = [
                build_bloom_entries(
                    ngram_hashes(part, min(len(part), config.run_words)),
                    shard,
                    bloom_size,
                )
                for words, question_length, shard in zip(*batch.to_pydict().values())
                for part in np.split(
                    np.array(words, np.int64).view(np.uint64), [question_length]
                )
            ]
            cell, bits = map(np.concatenate, zip(*entries))
            yield pa.record_batch({"cell": cell, "bits": bits.view(np.int64)})

    def extract_excerpts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunk_batches(batches, _MAX_CHUNK_BYTES):
            yield from router.value.excerpts(
                batch["key"], *_hash_normalised_words(batch["text"])
            )

    spark = docs.sparkSession
    schema = f"{KEY_FIELD}, words array<long>, shard long"
    bloom_entries = indexed.select("words", "asked", "shard").mapInArrow(
        generate_bloom_entries, "cell long, bits long"
    )
    router = broadcast_with_code(
        spark,
        ShardRouter(
            shards,
            bloom_entries.groupBy("cell").agg(bit_or("bits").alias("bits")).toArrow(),
            bloom_size,
        ),
    )
    texts = docs.select(document_key().alias("key"), text_or_empty().alias("text"))
    path = staging_path(spark)
    texts.mapInArrow(extract_excerpts, schema).write.partitionBy("shard").parquet(path)
    router.destroy()
    return spark.read.schema(schema).parquet(path)


class _ShardSearcher:
    """Searches one index shard and verifies candidates against the words of its items."""

    def __init__(self, entries: pa.Table, config: MatchConfig):
        self._matching = config
        self._item_ids = entries["item_id"].combine_chunks()
        self._asked = entries["asked"].to_numpy()
        self._letters = entries["letters"].to_numpy()
        words = entries["words"].combine_chunks()
        postings = entries["postings"].combine_chunks()
        self._words = words.values.to_numpy().view(np.uint64)
        self._word_bounds = words.offsets.to_numpy()
        hashes, self._weights = (
            column.to_numpy() for column in postings.flatten().flatten()
        )
        self._terms = hashes.view(np.uint64)
        self._term_bounds = postings.offsets.to_numpy()
        vocabulary, term_ids = np.unique(self._terms, return_inverse=True)
        self._vocabulary = pd.Index(vocabulary)

        # Divide weights by their item's score lower bound, so the retrieval threshold is 1 for every item.
        items = range(entries.num_rows)
        posting_items = postings.value_parent_indices().to_numpy()
        min_scores = np.fromiter(map(self._least_score, items), float)
        self._index = BlockMaxIndex(
            term_ids, posting_items, self._weights / min_scores[posting_items]
        )

        # The question of item i is part 2i, and its answer is part 2i + 1.
        parts = [
            part
            for item in items
            for part in np.split(self._item_words(item), [self._asked[item]])
        ]
        self._part_words = np.fromiter(map(len, parts), np.int64)
        self._run_words = np.clip(self._part_words, 1, config.run_words)
        ngrams = list(map(ngram_hashes, parts, self._run_words))
        self._run_bounds = lengths_to_offsets(np.fromiter(map(len, ngrams), np.int64))
        unique_ngrams, self._runs = np.unique(
            np.concatenate([self._words[:0], *ngrams]), return_inverse=True
        )
        self._known_runs = pd.Index(unique_ngrams)

    def leaks(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield batches with one row per retrieved (passage, item) pair that passes verification."""
        config = self._matching
        for batch in _chunk_by_word_count(batches):
            words = batch["words"].flatten().to_numpy().view(np.uint64)
            offsets = lengths_to_offsets(batch["words"].value_lengths().to_numpy())
            starts, ends = offsets[:-1], offsets[1:]
            in_ngram, passage_ngrams = self._shared_runs(words, starts, ends)
            term_ids = np.full(len(words), -1)
            term_ids[in_ngram] = self._vocabulary.get_indexer(words[in_ngram])
            query_terms = _distinct_per_passage(term_ids, starts, ends)
            query_offsets = np.searchsorted(
                query_terms, np.arange(len(starts) + 1) << 32
            )
            passages, items, _ = self._index.search(
                query_terms & 0xFFFFFFFF, query_offsets, 1 - _EPSILON
            )

            n_matched = self._repeated_words(passage_ngrams, passages, items)
            lengths = self._part_words.reshape(-1, 2)[items]
            question_overlap, answer_overlap = (n_matched / np.maximum(lengths, 1)).T
            meets_overlap = (question_overlap >= config.min_question_overlap) | (
                answer_overlap >= config.min_answer_overlap
            )
            meets_length = n_matched.sum(axis=1) >= config.min_words
            for i in np.flatnonzero(~meets_length & (n_matched == lengths).all(axis=1)):
                meets_length[i] = self._quotes_distinctly(
                    words[starts[passages[i]] : ends[passages[i]]], items[i]
                )
            is_leak = meets_overlap & meets_length
            passages, items = passages[is_leak], items[is_leak]
            passage_words = (
                words[start:end] for start, end in zip(starts[passages], ends[passages])
            )
            leaks = {
                "key": batch["key"].take(passages),
                "item_id": self._item_ids.take(items),
                "score": np.fromiter(
                    map(self._score, passage_words, items), float
                ).round(9),
                "question_overlap": question_overlap[is_leak],
                "answer_overlap": answer_overlap[is_leak],
            }
            yield pa.record_batch(leaks)

    def _shared_runs(
        self, words: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, pd.Index]:
        """Return a mask of the words covered by any item's n-grams, and the matching n-grams in each passage."""
        in_ngram = np.zeros(len(words), bool)
        passage_ngrams = np.zeros(0, np.int64)
        for n in np.unique(self._run_words):
            ngram_ids = self._known_runs.get_indexer(ngram_hashes(words, n))
            in_ngram[np.flatnonzero(ngram_ids >= 0)[:, None] + np.arange(n)] = True
            passage_ngrams = np.union1d(
                passage_ngrams,
                _distinct_per_passage(
                    ngram_ids, starts, np.maximum(starts, ends - n + 1)
                ),
            )
        return in_ngram, pd.Index(passage_ngrams)

    def _item_words(self, item: int) -> np.ndarray:
        return self._words[self._word_bounds[item] : self._word_bounds[item + 1]]

    def _postings(self, item: int) -> tuple[np.ndarray, np.ndarray]:
        item_slice = slice(self._term_bounds[item], self._term_bounds[item + 1])
        return self._terms[item_slice], self._weights[item_slice]

    def _least_score(self, item: int) -> float:
        """Return a positive lower bound on the score of any passage that leaks the item.

        A term's weight is split evenly among its occurrences. A leak must match some minimum number of words, k, so
        its score is at least the sum of the k smallest word weights.
        """
        config, (terms, weights) = self._matching, self._postings(item)
        _, term_indices, occurrences = np.unique(
            self._item_words(item), return_inverse=True, return_counts=True
        )
        word_weights = (weights[np.argsort(terms)] / occurrences)[term_indices]

        def sum_smallest(values: np.ndarray, count: float) -> float:
            return np.sort(values)[: max(1, int(count))].sum()

        part_thresholds = zip(
            np.split(word_weights, [self._asked[item]]),
            (config.min_question_overlap, config.min_answer_overlap),
        )
        overlap_bound = min(
            sum_smallest(part, overlap * len(part))
            for part, overlap in part_thresholds
            if len(part)
        )
        requires_overlap = (
            min(config.min_question_overlap, config.min_answer_overlap) > 0
        )
        return max(
            overlap_bound if requires_overlap else 0,
            sum_smallest(word_weights, config.min_words),
        )

    def _score(self, passage: np.ndarray, item: int) -> float:
        """Return the BM25 score of the passage's matched words, as a fraction of the item's score against itself."""
        (terms, weights), matched_words = self._postings(item), []
        for part, n in zip(
            np.split(self._item_words(item), [self._asked[item]]),
            self._run_words[2 * item :],
        ):
            match_starts = np.flatnonzero(
                np.isin(ngram_hashes(part, n), ngram_hashes(passage, n))
            )
            matched_words.append(part[match_starts[:, None] + np.arange(n)].ravel())
        return weights[np.isin(terms, np.concatenate(matched_words))].sum()

    def _quotes_distinctly(self, passage: np.ndarray, item: int) -> bool:
        """Return whether the item meets ``min_letters`` and occurs in the passage as one contiguous sequence."""
        words = self._item_words(item)
        (item_hash,) = ngram_hashes(words, len(words))
        return self._letters[
            item
        ] >= self._matching.min_letters and item_hash in ngram_hashes(
            passage, len(words)
        )

    def _repeated_words(
        self, passage_ngrams: pd.Index, passages: np.ndarray, items: np.ndarray
    ) -> np.ndarray:
        """Count the question words and answer words covered by shared n-grams for each (passage, item) pair."""
        parts = (2 * items[:, None] + (0, 1)).ravel()
        passages = np.repeat(passages, 2)
        ngram_counts = np.diff(self._run_bounds)[parts]
        n_matched = np.zeros(len(parts), np.int64)
        for start, end in chunk_ranges(ngram_counts, _RUNS_AT_ONCE):
            part_indices = np.repeat(np.arange(start, end), ngram_counts[start:end])
            positions = ranges(
                self._run_bounds[parts[start:end]], ngram_counts[start:end]
            )
            is_match = (
                passage_ngrams.get_indexer(
                    passages[part_indices] << 32 | self._runs[positions]
                )
                >= 0
            )
            part_indices = part_indices[is_match]
            positions = positions[is_match]
            # Count only the words not already covered by the previous matching n-gram in the same part.
            n = self._run_words[parts[part_indices]]
            same_part = np.diff(part_indices, prepend=-1) == 0
            np.add.at(
                n_matched,
                part_indices,
                np.where(same_part, np.minimum(np.diff(positions, prepend=0), n), n),
            )
        return n_matched.reshape(-1, 2)


def _chunk_by_word_count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end in chunk_ranges(
            batch["words"].value_lengths().to_numpy(), _WORDS_PER_CHUNK
        ):
            yield batch[start:end]


def _distinct_per_passage(
    ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the distinct non-negative ``ids`` in each passage, packed as ``passage << 32 | id`` and sorted."""
    valid_positions = np.flatnonzero(ids >= 0)
    valid_starts = np.searchsorted(valid_positions, starts)
    counts = np.searchsorted(valid_positions, ends) - valid_starts
    pairs = np.sort(
        np.repeat(np.arange(len(starts)), counts) << 32
        | ids[valid_positions[ranges(valid_starts, counts)]]
    )
    return pairs[np.diff(pairs, prepend=-1) != 0]
