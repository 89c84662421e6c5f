"""Tests for suffix sorting against Python's sort, and substring deduplication against brute-force window counts."""

from __future__ import annotations

import hashlib
import random
import re
from bisect import bisect_left
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import queries, repeats
from tallyhouse.llm.suffix_sorting import compute_suffix_ranks
from tests.llm.support import documents, make_edge_case_documents, prose
from tests.support import to_multiset, rows, read_stored_rows

BLOCKS = [
    b"\x00",
    b"\xff",
    b"a",
    b"ab" * 12,
    b"a" * 30,
    b"the same long stretch of text",
]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.sampled_from(BLOCKS), max_size=25).map(b"".join),
    st.integers(1, 70),
    st.integers(1, 3),
)
def test_deep_shallow_suffix_sort_matches_builtin_sort(text, depth, n_groups):
    text += bytes(depth)
    positions = np.arange(len(text) - depth + 1)
    keys = [(i % n_groups, text[i : i + depth]) for i in positions]
    sorted_keys = sorted(keys)
    ranks = compute_suffix_ranks(
        np.frombuffer(text, np.uint8), positions, positions % n_groups, depth
    )
    assert ranks.tolist() == [bisect_left(sorted_keys, key) for key in keys]


def reference_removal(records: list[tuple], window: int) -> list[tuple]:
    texts = [(text or "").encode() for _, text in records]
    counts = Counter(
        text[i : i + window] for text in texts for i in range(len(text) - window + 1)
    )
    results = []
    for (doc_id, _), text in zip(records, texts):
        removal_mask = bytearray(len(text))
        for i in range(len(text) - window + 1):
            if counts[text[i : i + window]] > 1:
                removal_mask[i : i + window] = b"x" * window
        deduplicated = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        results.append(
            (
                doc_id,
                len(text),
                [match.span() for match in re.finditer(b"x+", removal_mask)],
                deduplicated,
            )
        )
    return results


@pytest.mark.parametrize("max_variants", [1_000, 2])
def test_duplicate_passages_are_removed_at_exact_byte_offsets(spark, max_variants):
    shared_passage = prose(1, 150)
    ascii_text = prose(2, 200).replace("é", "e")
    records = [
        (10 + i, prose(100 + i, 40) + shared_passage[i:] + prose(200 + i, 40))
        for i in range(40)
    ]
    records += [(50 + i, f"{i}{shared_passage}{i}") for i in range(40)]
    at_threshold = ascii_text[:400]
    below_threshold = ascii_text[500:899]
    records += [
        (1, f"<{at_threshold}>"),
        (2, f"({at_threshold})"),
        (3, f"<{below_threshold}>"),
        (4, f"({below_threshold})"),
    ]
    records += [
        (5, "z" * 401),
        (6, "y" * 400),
        (7, f"{prose(3, 90)}!{prose(3, 90)}"),
        (8, "ab cd " * 70),
    ]
    records += [
        (100, prose(4, 80)[:250]),
        (101, prose(4, 80)[250:]),
        (102, prose(4, 80)),
    ]
    records += [
        (103, f"é{prose(5, 80)}é"),
        (104, f"©{prose(5, 80)}è"),
        *make_edge_case_documents(),
    ]
    result = repeats.remove_duplicate_substrings(
        documents(spark, records), max_variants=max_variants
    )
    assert rows(result) == to_multiset(reference_removal(records, 400))


@pytest.mark.parametrize(("window", "max_variants"), [(1, 1_000), (14, 1_000), (40, 3)])
def test_removes_overlapping_duplicate_substrings(spark, window, max_variants):
    rng = random.Random(window)
    fragments = ["a", "b", "abab", "aaaaaaaa", "bbabaabbaba"]
    records = [
        (i, "".join(rng.choices(fragments, k=rng.randint(0, 60)))) for i in range(400)
    ]
    result = repeats.remove_duplicate_substrings(
        documents(spark, records).coalesce(1), window, max_variants
    )
    assert rows(result) == to_multiset(reference_removal(records, window))


def reference_repeated_word_counts(records: list[tuple], n: int) -> list[int]:
    tokenised_texts = [tuple((text or "").encode().split()) for _, text in records]
    counts = Counter(
        words[i : i + n] for words in tokenised_texts for i in range(len(words) - n + 1)
    )
    starts_by_doc = (
        [i for i in range(len(words)) if counts[words[i : i + n]] > 1]
        for words in tokenised_texts
    )
    return [
        len({start + offset for start in starts for offset in range(n)})
        for starts in starts_by_doc
    ]


def test_repeated_word_passage_below_byte_threshold_is_reported_but_not_removed(spark):
    short_words = [str(i) for i in range(101)]
    records = [
        (1, " ".join(["a", *short_words[:51]])),
        (2, "\n ".join([*short_words[:51], "b"])),
        *make_edge_case_documents(),
    ]
    records += [
        (3, " ".join(["a", *short_words[51:]])),
        (4, " ".join([*short_words[51:], "b"])),
    ]
    counts = reference_repeated_word_counts(records, 51)
    assert counts[:2] + counts[-2:] == [51, 51, 0, 0]
    result = repeats.remove_duplicate_substrings(
        documents(spark, records), passage_words=51
    )
    assert rows(result) == to_multiset(
        (*removal, count)
        for removal, count in zip(reference_removal(records, 400), counts)
    )


def test_query_matches_brute_force_window_counts(spark, tiny_archive):
    records = [
        (row["doc_id"], row["text"])
        for row in read_stored_rows(tiny_archive, "documents")
    ]
    assert rows(queries.repeated_passages(spark, tiny_archive)) == to_multiset(
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
            bool(spans or n_repeated_words),
            n_repeated_words,
        )
        for (doc_id, size, spans, deduplicated), n_repeated_words in zip(
            reference_removal(records, 400), reference_repeated_word_counts(records, 51)
        )
    )


def test_empty_input_returns_no_rows(spark):
    assert repeats.remove_duplicate_substrings(documents(spark, [])).isEmpty()
