"""Tests for block-max WAND against brute-force scoring, and for detecting injected leaks. All items are synthetic."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from tallyhouse.llm import decontamination, queries, routing
from tallyhouse.llm.batches import lengths_to_offsets
from tallyhouse.llm.decontamination import MatchConfig
from tallyhouse.llm.wand import BlockMaxIndex
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    documents,
    make_edge_case_documents,
    prose,
    create_typed_df,
    with_conflicting_columns,
)
from tests.support import to_multiset, collect_dicts, rows, read_stored_rows

ITEM_SCHEMA = "item_id long, question string, answer string"
ITEMS = [
    (item_id, prose(item_id, 30), prose(-1_000 - item_id, 20)) for item_id in range(40)
]


@pytest.mark.parametrize("block_size", [1, 4, 64])
@pytest.mark.parametrize("threshold", [0.25, 1.5, 4.0])
def test_wand_matches_brute_force_scoring(block_size, threshold):
    rng = np.random.default_rng(block_size)
    # Weights are multiples of 1/16, so that many scores meet the threshold exactly.
    weights = (
        rng.integers(1, 17, (80, 300))
        / 16
        * (rng.random((80, 300)) < 1 / np.arange(1, 81)[:, None])
    )
    weights[-1, 0] = 1
    query_mask = rng.random((200, 80)) < np.linspace(0, 0.8, 200)[:, None]
    index = BlockMaxIndex(*np.nonzero(weights), weights[weights > 0], block_size)
    hits = index.search(
        np.nonzero(query_mask)[1], lengths_to_offsets(query_mask.sum(axis=1)), threshold
    )
    scores = query_mask @ weights
    assert len(hits[0]) > 0
    assert sorted(zip(*hits)) == list(
        zip(*np.nonzero(scores >= threshold), scores[scores >= threshold])
    )


def make_contaminated_documents() -> tuple[list[tuple], dict[int, int]]:
    item_texts = {
        item_id: f"{question} {answer}" for item_id, question, answer in ITEMS
    }
    records = [
        (
            offset,
            f"{prose(2_000 + offset, offset)} {item_texts[1]} {prose(3_000 + offset, 200)}",
        )
        for offset in range(150, 300, 5)
    ]
    edited_words = item_texts[5].split()
    edited_words[10] = edited_words[40] = "changed"
    leaks = {doc_id: 1 for doc_id, _ in records} | {2: 2, 3: 3, 4: 4, 5: 5}
    return [
        *records,
        (2, f"“{item_texts[2].upper().replace(' ', ', ')}”"),
        (3, f"{prose(4_000, 20_000)}\n{item_texts[3]}"),
        (4, f"{ITEMS[4][1]} and no answer"),
        (5, " ".join(edited_words)),
        (6, " ".join(sorted(item_texts[6].split()))),
        (7, " ".join(item_texts[7].split()[:9])),
        (8, "yes or no"),
        *make_edge_case_documents(),
    ], leaks


@pytest.mark.parametrize("matching", [MatchConfig(), MatchConfig(shard_words=900)])
def test_detects_injected_leaks_at_any_offset(spark, matching):
    records, leaks = make_contaminated_documents()
    items = with_conflicting_columns(
        create_typed_df(
            spark,
            ITEM_SCHEMA,
            [*ITEMS, ITEMS[1], (50, None, None), (None, "yes or no", "")],
        )
    )
    report = collect_dicts(
        decontamination.build_contamination_report(
            documents(spark, records), items, matching
        )
    )
    assert to_multiset(
        (row["doc_id"], row["contaminated"], row["n_items"], row["item_id"])
        for row in report
    ) == to_multiset(
        (doc_id, doc_id in leaks, int(doc_id in leaks), leaks.get(doc_id))
        for doc_id, _ in records
    )
    overlaps = {
        row["doc_id"]: (row["question_overlap"], row["answer_overlap"])
        for row in report
    }
    assert {overlaps[doc_id] for doc_id in leaks if doc_id not in (4, 5)} == {(1, 1)}
    assert (overlaps[4], overlaps[5]) == ((1, 0), (29 / 30, 19 / 20))


def test_detects_leak_of_only_the_lower_weight_part(spark):
    stop_words = "the of and to in a is that"
    items = [
        (1, prose(1, 80), prose(2, 9)),
        (2, prose(3, 9), prose(4, 80)),
        (3, f"{stop_words} {prose(5, 8)}", ""),
    ]
    items += [
        (item_id, f"{' '.join(sorted(stop_words.split()))} {prose(item_id, 30)}", "")
        for item_id in range(10, 40)
    ]
    quotes = {1: items[0][2], 2: items[1][1], 3: stop_words}
    docs = documents(
        spark,
        [
            (doc_id, f"{prose(50, 60)} {quote} {prose(51, 60)}")
            for doc_id, quote in quotes.items()
        ],
    )
    report = decontamination.build_contamination_report(
        docs, create_typed_df(spark, ITEM_SCHEMA, items)
    )
    expected = [(1, 1, 0, 1), (2, 2, 1, 0), (3, 3, 0.5, 0)]
    assert rows(
        report, "doc_id item_id question_overlap answer_overlap"
    ) == to_multiset(expected)


def count_repeated_words(words: list[str], text: str) -> int:
    n = min(4, len(words))
    starts = [
        start
        for start in range(len(words) - n + 1)
        if f" {' '.join(words[start : start + n])} " in f" {text} "
    ]
    return len({start + offset for start in starts for offset in range(n)})


def test_retrieval_matches_brute_force_verification(spark):
    rng = random.Random(0)
    sizes = [1, 3, 8, 12, 20, 70]
    lengths = [
        (question_len, answer_len)
        for question_len in sizes
        for answer_len in sizes
        if question_len + answer_len >= 8
    ]
    qa_pairs = [
        (prose(i, pair[0]).split(), prose(100 + i, pair[1]).split())
        for i, pair in enumerate(lengths)
    ]

    def sample_excerpt(words: list[str]) -> str:
        size = math.ceil(len(words) * rng.choice([0, 0, 0.3, 0.5, 0.8, 1]))
        return " ".join(words[rng.randint(0, len(words) - size) :][:size])

    def has_leaked(question: list[str], answer: list[str], text: str) -> bool:
        question_hits = count_repeated_words(question, text)
        answer_hits = count_repeated_words(answer, text)
        return (
            question_hits / len(question) >= 0.5 or answer_hits / len(answer) >= 0.8
        ) and question_hits + answer_hits >= 8

    records = [
        (
            doc_id,
            f" {prose(1_000 + doc_id, 40)} ".join(
                map(sample_excerpt, rng.choice(qa_pairs))
            ),
        )
        for doc_id in range(400)
    ]
    expected = [
        (doc_id, item_id)
        for doc_id, text in records
        for item_id, pair in enumerate(qa_pairs)
        if has_leaked(*pair, text)
    ]
    items = create_typed_df(
        spark,
        ITEM_SCHEMA,
        [(item_id, *map(" ".join, pair)) for item_id, pair in enumerate(qa_pairs)],
    )
    actual = decontamination.find_leaks(documents(spark, records), items).select(
        "key.doc_id", "item_id"
    )
    assert actual.count() == len(expected) > 100
    assert rows(actual, "doc_id item_id") == to_multiset(expected)


def test_long_documents_match_brute_force_with_per_item_passage_length(spark):
    rng = random.Random(1)
    lengths = [(12, 4), (10, 20), (40, 24), (41, 24), (100, 50), (2, 300)]
    qa_pairs = [
        (prose(i, pair[0]).split(), prose(100 + i, pair[1]).split())
        for i, pair in enumerate(lengths)
    ]

    def make_fragmented_leak(seed: int) -> str:
        words = [word for part in rng.choice(qa_pairs) for word in part]
        chunk_size = math.ceil(len(words) / 4)
        chunks = (
            " ".join(words[start : start + chunk_size])
            for start in range(0, len(words), chunk_size)
        )
        return " ".join(
            f"{prose(seed + i, rng.randrange(24 * chunk_size))} {chunk}"
            for i, chunk in enumerate(chunks)
        )

    def find_max_overlap(
        question: list[str], answer: list[str], words: list[str]
    ) -> tuple | None:
        passage_len = next(
            n for n in (32, 64, 128, 256, 512, 1_024) if n >= 2 * len(question + answer)
        )
        leaks = []
        for start in range(0, len(words), passage_len // 2):
            question_hits, answer_hits = (
                count_repeated_words(part, " ".join(words[start:][:passage_len]))
                for part in (question, answer)
            )
            if (
                question_hits / len(question) >= 0.5 or answer_hits / len(answer) >= 0.8
            ) and question_hits + answer_hits >= 8:
                leaks.append((question_hits / len(question), answer_hits / len(answer)))
        return max(leaks, default=None)

    records = [
        (doc_id, make_fragmented_leak(1_000 + 10 * doc_id)) for doc_id in range(150)
    ]
    candidates = (
        (doc_id, item_id, find_max_overlap(*pair, text.split()))
        for doc_id, text in records
        for item_id, pair in enumerate(qa_pairs)
    )
    expected = [
        (doc_id, item_id, *overlaps)
        for doc_id, item_id, overlaps in candidates
        if overlaps
    ]
    items = create_typed_df(
        spark,
        ITEM_SCHEMA,
        [(item_id, *map(" ".join, pair)) for item_id, pair in enumerate(qa_pairs)],
    )
    actual = decontamination.find_leaks(
        documents(spark, records), items, MatchConfig(passage_words=32)
    )
    assert rows(
        actual, "key.doc_id item_id question_overlap answer_overlap"
    ) == to_multiset(expected)
    assert 30 < len(expected) < 120


def test_unrelated_long_item_does_not_affect_results_and_corpus_is_scanned_once(spark):
    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    question = ITEMS[1][1].split()
    rows_read = spark.sparkContext.accumulator(0)
    records = [
        (gap, f"{' '.join(question[:10])} {prose(99, gap)} {' '.join(question[20:])}")
        for gap in (100, 900)
    ]
    docs = create_typed_df(spark, "doc_id long, text string", records)
    items = create_typed_df(spark, ITEM_SCHEMA, [*ITEMS, (77, prose(77, 600), "")])
    actual = decontamination.find_leaks(
        docs.mapInArrow(count_rows, docs.schema), items, MatchConfig(shard_words=700)
    )
    assert rows(actual, "key.doc_id item_id") == {
        (100, 1): 1
    } and rows_read.value == len(records)


def test_saturated_routing_filter_does_not_affect_results(spark, monkeypatch):
    docs = documents(spark, make_contaminated_documents()[0])
    items = create_typed_df(spark, ITEM_SCHEMA, ITEMS)
    expected = rows(decontamination.find_leaks(docs, items))
    monkeypatch.setattr(routing, "_MOST_CELLS", 1)
    assert rows(decontamination.find_leaks(docs, items)) == expected


def test_short_item_is_flagged_only_if_distinctive_and_fully_quoted(spark):
    items = create_typed_df(
        spark,
        ITEM_SCHEMA,
        [(1, "Who synthesised zorblatine?", "Quillon Marsh"), (2, "Is it so?", "Yes")],
    )
    quotes = [
        "who synthesised Zorblatine: Quillon Marsh",
        "Quillon Marsh, who synthesised zorblatine",
        "Who synthesised zorblatine?",
        "Is it so? Yes",
    ]
    docs = documents(
        spark,
        [
            (doc_id, f"{prose(doc_id, 300)} {quote} {prose(9, 30)}")
            for doc_id, quote in enumerate(quotes)
        ],
    )
    report = decontamination.build_contamination_report(docs, items)
    assert rows(report, "doc_id item_id") == to_multiset(
        [(0, 1), (1, None), (2, None), (3, None)]
    )


def test_detects_items_in_unsegmented_cjk_text(spark):
    items = [
        (1, "哪一条河流经过紫石山，最后流入北海？", "青柳河"),
        (2, "むらさき山のふもとを流れる川はどれですか", ""),
    ]
    texts = [
        "老师问哪一条河流经过紫石山,最后流入北海?青柳河是答案",
        f"さて{items[1][1]}と聞いた",
        "北海的河流很多，山也很多",
    ]
    report = decontamination.build_contamination_report(
        documents(spark, enumerate(texts)), create_typed_df(spark, ITEM_SCHEMA, items)
    )
    assert rows(report, "doc_id item_id question_overlap") == to_multiset(
        [(0, 1, 1), (1, 2, 1), (2, None, None)]
    )


def test_score_is_normalized_by_item_bm25_self_score(spark):
    items = create_typed_df(
        spark, ITEM_SCHEMA, [(1, "a b c d e f g h", "x x"), (2, "a", "z")]
    )
    (leak,) = collect_dicts(
        decontamination.find_leaks(documents(spark, [(1, "a b c d e f g h")]), items)
    )
    length_norm = 1.2 * (0.25 + 0.75 * 10 / 6)
    question_score = (7 * math.log(2) + math.log(1.2)) * 2.2 / (1 + length_norm)
    answer_score = math.log(2) * 4.4 / (2 + length_norm)
    assert leak["score"] == pytest.approx(
        question_score / (question_score + answer_score)
    )


def test_only_contaminated_rows_are_dropped(spark):
    records, leaks = make_contaminated_documents()
    clean_docs = decontamination.drop_contaminated(
        documents(spark, records), create_typed_df(spark, ITEM_SCHEMA, ITEMS)
    )
    assert clean_docs.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert rows(clean_docs, "doc_id text") == to_multiset(
        record for record in records if record[0] not in leaks
    )


def test_split_items_uses_last_sentence_as_answer(spark):
    texts = ["One. Two? Three!\n", "Only one.", "Asked\nanswered", None]
    actual = decontamination.split_items(
        create_typed_df(spark, "item_id long, text string", enumerate(texts))
    )
    expected = [
        ("One. Two?", "Three!"),
        ("Only one.", ""),
        ("Asked", "answered"),
        ("", ""),
    ]
    assert rows(actual, "question answer") == to_multiset(expected)


def test_query_flags_documents_that_quote_the_benchmark(spark, archive):
    items = [row["text"] for row in read_stored_rows(archive, "benchmark")]
    expected = [
        (row["doc_id"], any(item in row["text"] for item in items))
        for row in read_stored_rows(archive, "documents")
    ]
    assert any(is_contaminated for _, is_contaminated in expected)
    assert rows(
        queries.benchmark_contamination(spark, archive), "doc_id contaminated"
    ) == to_multiset(expected)


def test_handles_empty_documents_or_items(spark):
    assert decontamination.build_contamination_report(
        documents(spark, []), create_typed_df(spark, ITEM_SCHEMA, ITEMS)
    ).isEmpty()
    report = decontamination.build_contamination_report(
        documents(spark, [(1, "a text")]), create_typed_df(spark, ITEM_SCHEMA, [])
    )
    assert rows(report, "doc_id contaminated") == {(1, False): 1}
